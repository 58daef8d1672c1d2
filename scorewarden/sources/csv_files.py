"""CSV ingestion of borrower files and lossless CSV export of evidence."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewarden.features import FEATURES, LABEL
from scorewarden.functions import sqltext as sql

BORROWER_COLUMNS = ("borrower_id", LABEL, *FEATURES)
BORROWER_SCHEMA = ", ".join(
    ["borrower_id bigint", f"{LABEL} int", *(f"{name} double" for name in FEATURES)]
)

# Validation patterns for the fields of an input line.
_ID_PATTERN = r"[0-9]{1,18}+"
_LABEL_PATTERN = r"[01]"
_MISSING_PATTERN = r"(?:NA)?"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# RFC 4180 quoting, no whitespace trimming, and microsecond-precision timestamps.
_EVIDENCE_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable, so limit their size.
_MAX_ROWS_PER_FILE = 2_000_000


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed CSV files with a header, mapping the ID, label and ten features by position.

    Empty fields and ``NA`` are read as NULL. A malformed line fails the read; use
    ``parse_borrower_lines`` for untrusted input.
    """
    return spark.read.csv(
        path, schema=BORROWER_SCHEMA, header=True, nullValue="NA", mode="FAILFAST"
    )


def parse_borrower_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each ``raw_line`` and add an ``accepted`` flag, a rejection ``reason`` and the typed columns.

    Spark's CSV parser is lenient: it accepts ``NaN``, ``1d`` and stray quotes. The fields are
    therefore validated against strict patterns first, and only valid lines are parsed.
    """
    # The patterns allow quotes, spaces and a carriage return only around values, so they are safe to strip.
    cleaned_line = F.when(
        F.col("reason").isNull(), F.regexp_replace("raw_line", r'[" \r]', "")
    )
    overflow_cases = " ".join(
        f"WHEN abs(parsed.{name}) = double('inf') THEN '{name} is too large'"
        for name in FEATURES
    )
    return (
        lines_df.withColumn("fields", F.split("raw_line", ","))
        .withColumn("reason", _first_format_error())
        .withColumn(
            "parsed", F.from_csv(cleaned_line, BORROWER_SCHEMA, {"nullValue": "NA"})
        )
        .withColumn(
            "reason", F.coalesce("reason", F.expr(f"CASE {overflow_cases} END"))
        )
        .withColumn("parsed", F.when(F.col("reason").isNull(), F.col("parsed")))
        .select(
            *lines_df.columns,
            F.col("reason").isNull().alias("accepted"),
            "reason",
            "parsed.*",
        )
    )


def split_parsed_lines(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Split parsed lines into the ``labelled``, ``unlabelled`` and ``quarantine`` tables."""
    lineage_columns = ("line_id", "file_name", "line_no")
    return {
        "labelled": parsed_df.filter("accepted AND labelled").select(
            *lineage_columns, *BORROWER_COLUMNS
        ),
        "unlabelled": parsed_df.filter("accepted AND NOT labelled").select(
            *lineage_columns, *BORROWER_COLUMNS
        ),
        "quarantine": parsed_df.filter("NOT accepted").select(
            *lineage_columns, "raw_line", "reason"
        ),
    }


def write_evidence(df: DataFrame, path: str) -> None:
    """Overwrite the CSV files at ``path``, writing NULL as an empty field and the empty string as ``""``."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", _MAX_ROWS_PER_FILE)
    writer.options(**_EVIDENCE_CSV_OPTIONS).csv(path)


def read_evidence(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_evidence`` losslessly.

    Spark converts every field equal to ``nullValue`` to NULL, quoted or not, and reads an unquoted
    empty field as ``nullValue``. A random sentinel therefore matches only those fields, never real text.
    """
    reader = spark.read.schema(schema).options(**_EVIDENCE_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST")


def _first_format_error() -> Column:
    """Return the first validation error for the ``fields`` array, or NULL if it is valid."""
    num_fields = len(BORROWER_COLUMNS)

    def build_mismatch_sql(position: int, value_pattern: str) -> str:
        end_anchor = r"\r?\z" if position == num_fields - 1 else r"\z"
        field_pattern = (
            rf'\A *+(?:" *+(?:{value_pattern}) *+"|(?:{value_pattern})) *+{end_anchor}'
        )
        return f"fields[{position}] NOT RLIKE {sql.string(field_pattern)}"

    errors = {
        f"size(fields) <> {num_fields}": f"the line does not have {num_fields} fields",
        build_mismatch_sql(0, _ID_PATTERN): "borrower_id is not 1 to 18 digits",
        f"labelled AND {build_mismatch_sql(1, _LABEL_PATTERN)}": f"{LABEL} is not 0 or 1",
        f"NOT labelled AND {build_mismatch_sql(1, _MISSING_PATTERN)}": f"{LABEL} is set in an unlabelled file",
    }
    for position, name in enumerate(FEATURES, start=2):
        errors[
            build_mismatch_sql(position, f"{_NUMBER_PATTERN}|{_MISSING_PATTERN}")
        ] = f"{name} is not a number"
    cases = " ".join(
        f"WHEN {condition} THEN {sql.string(reason)}"
        for condition, reason in errors.items()
    )
    return F.expr(f"CASE {cases} END")
