"""Detect and redact e-mail addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the raw text and again on its deobfuscated form. Spans from the second pass are
mapped back to source offsets and unioned with those from the first, so deobfuscation never drops a
plain-text match. Offsets are zero-based code point indices, and the end is exclusive.

Both operators are column expressions: they need no shuffle, process each row independently and leave
other columns unchanged. Runtime is linear in the text length.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from scorewarden.llm.arrays import chunk_slices, iter_text_chunks
from scorewarden.llm.deobfuscation import deobfuscate


class PiiSpan(NamedTuple):
    """A PII match. ``disguised`` is true if it was found only in the deobfuscated text."""

    kind: str
    start: int
    end: int
    disguised: bool


class _Detector(NamedTuple):
    cue: re.Pattern
    pattern: re.Pattern
    accepts: Callable[[re.Match], bool]


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card_number(match: re.Match) -> bool:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# The email and IP patterns consume a leading run even if the rest does not match. This finds the same
# matches as the naive pattern without retrying from every character of a long run.
_DETECTORS = {
    "email": _Detector(
        re.compile("@"),
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: bool(match[1]),
    ),
    "ip": _Detector(
        re.compile(r"\.[0-9]"),
        re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
        _is_ip_address,
    ),
    "card": _Detector(
        re.compile("[0-9]"), re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number
    ),
    "phone": _Detector(
        re.compile(r"\+"),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
PII_KINDS = tuple(_DETECTORS)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


def detect_pii(text: Column | str) -> Column:
    """Return an array of ``PiiSpan`` structs sorted by start, then kind. NULL or empty text gives an empty array."""

    @F.arrow_udf("array<struct<kind string, start int, end int, disguised boolean>>")
    def detect_pii_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array([find_spans(x) for x in texts.to_pylist()], _SPANS_TYPE)

    return detect_pii_udf(text)


def redact_pii(text: Column | str) -> Column:
    """Replace each PII match with a placeholder such as ``[EMAIL]``. NULLs are preserved."""

    @F.arrow_udf("string")
    def redact_pii_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts):
                yield pa.array(
                    [x and redact_text(x) for x in texts[chunk].to_pylist()],
                    pa.string(),
                )

    return redact_pii_udf(text)


def find_spans(text: str) -> list[PiiSpan]:
    """Return the plain and obfuscated PII spans in a string. Spans may overlap."""
    plain_spans = set(_detect(text))
    normalised = deobfuscate(text)
    normalised_spans = _detect(normalised.text) if normalised.alignments else ()
    remapped_spans = {
        (kind, *normalised.source_span(start, end))
        for kind, start, end in normalised_spans
    }
    spans = [
        PiiSpan(*span, disguised=span not in plain_spans)
        for span in plain_spans | remapped_spans
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def redact_text(text: str) -> str:
    """Replace the PII in a string with placeholders. Overlapping spans share the first span's placeholder."""
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches for each PII kind. A match that fails validation is dropped entirely."""
    for kind, detector in _DETECTORS.items():
        if detector.cue.search(text):
            yield from (
                (kind, *match.span())
                for match in detector.pattern.finditer(text)
                if detector.accepts(match)
            )
