"""Build safely escaped SQL identifiers and literals.

Expressions that repeat for every feature or tree node are built as SQL strings, which Spark parses in
one call; the Column API would need a JVM round trip for each operand.
"""

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Return a SQL literal that round-trips a finite double exactly, or a typed NULL for ``None``."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def string_array(values: Iterable[str]) -> str:
    """Build a SQL array of string literals, cast so that it keeps its type when empty."""
    return f"CAST({array(map(string, values))} AS ARRAY<STRING>)"


def struct(fields: Mapping[str, str]) -> str:
    """Build a SQL struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{string(name)}, {sql}' for name, sql in fields.items())})"


def present(name: str) -> str:
    """Return SQL that casts a column to double and replaces NaN with NULL.

    Spark orders NaN above every number, so it would otherwise be clipped to the upper cap or land in the top bin.
    """
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"
