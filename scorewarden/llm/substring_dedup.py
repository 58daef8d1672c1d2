"""Deduplicate passages that already occur in another document or earlier in the same one.

A window is a fixed number of consecutive words, split on ASCII whitespace and compared without normalisation.
A word is removed if it is covered by a window that also occurs earlier: in a document with a smaller id, or at a
lower offset in the same document (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022).
Duplicates are detected on the original input, not on the text that remains after removal.

``doubling`` prunes the corpus to candidate segments that may contain a duplicate window. Their windows get 128-bit
fingerprints, and an aggregation finds the first occurrence of each. All other windows are duplicates. Windows are
never used as a join key, so even a passage that makes up a third of the corpus causes no skew.

* NULL texts, empty texts and texts shorter than a window are returned unchanged.
* A task holds a very long text entirely in memory, plus about 100 bytes per word.
* Rows with the same id and text are treated as one document and get the same result. Different texts with the
  same id are ordered by text hash, and NULL ids sort last.
* Other columns pass through unchanged regardless of their names, and empty input produces empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.llm.arrays import chunk_slices, concat_ranges
from scorewarden.llm.columns import WORD_PATTERN, let, null_to_empty
from scorewarden.llm.corpus import release_shuffles, stored
from scorewarden.llm.doubling import (
    WINDOWS_PER_SEGMENT,
    Windows,
    find_candidate_segments,
)

WINDOW_WORDS = 20
# Most shorter windows repeat by chance, so counting them would prune few candidates.
FIRST_LENGTH = 5

_SPACES = r"[\x20\x09-\x0D]*"
_DOCUMENT_KEYS = ["id", "digest"]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    first_length: int = FIRST_LENGTH,
) -> DataFrame:
    """Return every row with duplicate passages removed from its text and a ``removed`` column added or replaced.

    ``removed`` lists the passages in order as zero-based word offsets, from ``start`` (inclusive) to ``end``
    (exclusive). Each word is removed with its trailing whitespace; all other characters are preserved.
    ``first_length`` is the maximum window length in words at the first doubling level and only affects performance.
    """
    if window < 1 or first_length < 1:
        raise ValueError("windows need at least one word")
    text = null_to_empty(text_column)
    removed = F.col("removed")
    segments = docs.select(id_column, F.xxhash64(text), F.lit(0), text).toDF(
        *_DOCUMENT_KEYS, "start", "text"
    )
    spans = _find_repeated_spans(
        find_candidate_segments(segments, window, first_length), window
    )
    join_condition = F.col(id_column).eqNullSafe(removed["id"]) & (
        F.xxhash64(text) == removed["digest"]
    )
    joined = docs.drop("removed").join(
        spans.select(F.struct("*").alias("removed")), join_condition, "left"
    )
    deduped_text = F.when(removed.isNull(), F.col(text_column)).otherwise(
        _remove_spans(text, removed["spans"])
    )
    return joined.withColumns(
        {text_column: deduped_text, "removed": F.coalesce(removed["spans"], F.array())}
    )


def _find_repeated_spans(segments: DataFrame, window: int) -> DataFrame:
    """Return the merged duplicate ``spans`` of each document that contains a previously seen window."""
    spark = segments.sparkSession
    ordered = segments.orderBy(F.asc_nulls_last("id"), "digest", "start")
    ordered = ordered.withColumn(
        "n_words",
        F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "))) + 1,
    )
    # A window's global position (``place``) is its segment's plus its offset, so the minimum is the first occurrence.
    segments = stored(
        ordered.withColumn(
            "place", F.monotonically_increasing_id() * WINDOWS_PER_SEGMENT
        ),
        "stretches",
    )
    release_shuffles(spark)

    windows = segments.select("text", "place").mapInArrow(
        lambda batches: _fingerprint_windows(batches, window),
        "high long, low long, place long",
    )
    first_seen = windows.groupBy("high", "low").agg(F.min("place").alias("place"))
    offset = F.col("place") % WINDOWS_PER_SEGMENT
    first_seen = first_seen.groupBy((F.col("place") - offset).alias("place")).agg(
        F.collect_list(offset).alias("firsts")
    )
    # Only one copy of a duplicated row holds the first occurrences, so share them across all copies.
    joined = (
        segments.drop("text")
        .join(first_seen, "place", "left")
        .repartition(*_DOCUMENT_KEYS)
    )
    joined = joined.groupBy(*_DOCUMENT_KEYS, "start", "n_words").agg(
        F.flatten(F.collect_list("firsts")).alias("firsts")
    )
    spans = F.sort_array(
        F.flatten(F.collect_list(_spans_between_first_occurrences(window)))
    )
    spans = (
        joined.groupBy(*_DOCUMENT_KEYS)
        .agg(spans.alias("spans"))
        .filter("size(spans) > 0")
    )
    spans = stored(
        spans.withColumn("spans", _merge_spans(F.col("spans"))), "repeated-spans"
    )
    release_shuffles(spark)
    return spans


def _fingerprint_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            windows = Windows.of(batch["text"][rows], window, window)
            digests = b"".join(
                map(
                    xxhash.xxh3_128_digest,
                    windows.words.cast(pa.large_binary()).to_pylist(),
                )
            )
            high, low = (
                windows.hashes(np.frombuffer(digests, np.uint64).reshape(-1, 2))
                .view(np.int64)
                .T.copy()
            )
            positions = concat_ranges(
                batch["place"][rows].to_numpy(), windows.places.lengths
            )
            yield pa.record_batch({"high": high, "low": low, "place": positions})


def _spans_between_first_occurrences(window: int) -> Column:
    """Return the word span covered by each run of duplicate windows between a segment's first occurrences."""

    def build_span(prev_offset: Column, next_offset: Column) -> Column:
        start = (F.col("start") + prev_offset + 1).cast("int")
        end = (F.col("start") + next_offset + window - 1).cast("int")
        return F.when(
            next_offset > prev_offset + 1,
            F.struct(start.alias("start"), end.alias("end")),
        )

    offsets = F.sort_array("firsts")
    n_windows = F.col("n_words").cast("long") - window + 1
    return F.array_compact(
        F.zip_with(
            F.array_prepend(offsets, -1), F.array_append(offsets, n_windows), build_span
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    opening = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1)["end"] < span["start"])
    )
    closing = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(
        opening, closing, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN + _SPACES), 0)
    return F.concat_ws(
        "", F.regexp_extract(text, _SPACES, 0), let(words, get_remaining_words)
    )
