"""Filter a corpus to the segments that may contain a repeated window, by doubling the window length.

A window can only be repeated if every shorter window inside it is (Karp, Miller and Rosenberg, "Rapid
Identification of Repeated Patterns", 1972). Each level therefore counts the windows of one length and keeps only
the segments in which all of them are repeated. The next level checks those segments at twice the window length.

Windows are counted by hash cell rather than by content. Collisions can cause false positives, which a later level
may drop, but never false negatives, so three bytes per window are enough:

1. Segments are stored in compressed blocks of a few megabytes.
2. Each block shuffles its distinct cells to the buckets that own them, as one message per bucket.
3. Each bucket streams its messages and replies to each block with the cells that also occur in another block.
4. Each block is cogrouped with its replies to extract the remaining candidate segments.

A passage that occurs in every document adds one cell per window and block, and each bucket uses a fixed-size table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewarden.llm.arrays import (
    Ragged,
    chunk_slices,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    runs,
    split_words,
    utf8_bytes,
)
from scorewarden.llm.corpus import release_shuffles, get_shuffle_partitions, stored
from scorewarden.llm.prefixes import mix64

# Longer segments are split into overlapping segments of at most this many windows.
WINDOWS_PER_SEGMENT = 1024

# At this load factor about a fifth of the windows collide, but rarely all windows of a segment.
_CELLS_PER_WORD = 4
_MAX_BUCKET_CELLS = 1 << 23
_CELL_BYTES = 3
_MESSAGE_SCHEMA = "bucket int, block long, cells binary"


class Windows(NamedTuple):
    """Sliding windows over texts encoded as indexes into ``words``. ``places`` holds the window start positions."""

    words: pa.Array
    texts: Ragged
    places: Ragged
    length: int

    @classmethod
    def of(cls, texts: pa.Array, length: int, min_words: int) -> "Windows":
        """Build windows of ``length`` words for the texts that have at least ``min_words`` words."""
        words, word_ids = split_words(texts)
        counts = np.where(
            word_ids.lengths >= min_words, word_ids.lengths - length + 1, 0
        )
        return cls(
            words,
            word_ids,
            Ragged(
                concat_ranges(lengths_to_offsets(word_ids.lengths)[:-1], counts), counts
            ),
            length,
        )

    def hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Hash each window by combining the hashes of its two halves, once per column of ``word_hashes``."""
        hashes, span = word_hashes[self.texts.values], 1
        while span < self.length:
            step = min(span, self.length - span)
            hashes = mix64(mix64(hashes[:-step]) + hashes[step:])
            span = span + step
        return hashes[self.places.values]


def doubled_lengths(window: int, first_length: int) -> list[int]:
    """Return ascending level lengths, found by halving ``window`` (rounding up) to ``first_length`` or less."""
    lengths = [(window + 1) // 2]
    while lengths[0] > first_length:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def find_candidate_segments(
    stretches: DataFrame, window: int, first_length: int
) -> DataFrame:
    """Return subsegments that together contain each occurrence of every repeated window exactly once.

    Each row of ``stretches`` is a segment: a non-NULL ``text``, its word offset ``start`` in the document, and any
    other columns. Filtering stops at half the ``window`` length, or as soon as no segments remain.
    """
    spark = stretches.sparkSession
    for length in doubled_lengths(window, first_length):
        blocks = stretches.mapInArrow(_serialize_blocks, "words long, stretches binary")
        blocks = stored(
            blocks.withColumn("block", F.monotonically_increasing_id()),
            f"stretches-{length}",
        )
        release_shuffles(spark)
        if not (n_words := blocks.agg(F.sum("words")).first()[0]):
            return stretches.limit(0)
        n_cells = n_words * _CELLS_PER_WORD
        n_buckets = max(n_cells // _MAX_BUCKET_CELLS + 1, get_shuffle_partitions(spark))
        stretches = _Level(length, window, n_buckets, n_cells // n_buckets + 1).narrow(
            blocks, stretches.schema.toNullable()
        )
    return stretches


@dataclass(frozen=True)
class _Level:
    """One pass that counts windows of ``length`` words in a hash table of ``buckets * bucket_cells`` cells."""

    length: int
    window: int
    buckets: int
    bucket_cells: int

    def narrow(self, blocks: DataFrame, schema: StructType) -> DataFrame:
        """Return the segments in ``blocks`` that remain candidates after this level."""
        requests = blocks.mapInArrow(self._ask, _MESSAGE_SCHEMA)
        requests = requests.repartitionById(
            get_shuffle_partitions(blocks.sparkSession), "bucket"
        )

        def build_replies(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return _find_shared_cells(key[0].as_py(), batches, self.bucket_cells)

        replies = requests.groupBy("bucket").applyInArrow(
            build_replies, _MESSAGE_SCHEMA
        )
        cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_replies: self._survivors(block, block_replies), schema
        )

    def _cells(self, stretches: pa.RecordBatch) -> tuple[Windows, np.ndarray]:
        windows = Windows.of(stretches["text"], self.length, self.window)
        return windows, (
            windows.hashes(hash_words(windows.words))
            % (self.buckets * self.bucket_cells)
        ).view(np.int64)

    def _ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, payload in zip(batch["block"].to_pylist(), batch["stretches"]):
                cells = np.sort(self._cells(_deserialize_block(payload))[1])
                bucket, cells = np.divmod(cells[runs(cells)[0]], self.bucket_cells)
                starts, lengths = runs(bucket)
                yield _encode_messages(bucket[starts], block, Ragged(cells, lengths))

    def _survivors(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        segments = _deserialize_block(block["stretches"][0])
        windows, cells = self._cells(segments)
        unique_cells, inverse, counts = np.unique(
            cells, return_inverse=True, return_counts=True
        )
        shared_cells = _decode_message_cells(replies["cells"].combine_chunks())
        bucket_offsets = replies["bucket"].to_numpy() * np.int64(self.bucket_cells)
        counts[
            np.searchsorted(
                unique_cells,
                bucket_offsets[shared_cells.owners()] + shared_cells.values,
            )
        ] += 1
        is_repeated = (counts > 1)[inverse]
        text_ids, first_word, n_words = self._unbroken(
            windows.places.owners()[is_repeated], windows.places.values[is_repeated]
        )

        words = Ragged(
            windows.words.take(
                windows.texts.values[concat_ranges(first_word, n_words)]
            ),
            n_words,
        )
        start = (
            segments["start"].to_numpy()[text_ids]
            + first_word
            - lengths_to_offsets(windows.texts.lengths)[text_ids]
        )
        updates = {
            "start": start.astype(np.int32),
            "text": pc.binary_join(words.to_arrow(), " "),
        }
        return pa.table(
            {
                x: updates[x] if x in updates else segments[x].take(text_ids)
                for x in segments.schema.names
            }
        )

    def _unbroken(
        self, text_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word and word count of consecutive window runs covering a full ``window``."""
        starts, lengths = runs(positions + text_ids - np.arange(len(positions)))
        full_windows = np.maximum(lengths + self.length - self.window, 0)
        n_segments = -(-full_windows // WINDOWS_PER_SEGMENT)
        run_ids = np.repeat(np.arange(len(starts)), n_segments)
        offsets = concat_ranges(0, n_segments) * WINDOWS_PER_SEGMENT
        n_words = (
            np.minimum(full_windows[run_ids] - offsets, WINDOWS_PER_SEGMENT)
            + self.window
            - 1
        )
        return text_ids[starts[run_ids]], positions[starts[run_ids]] + offsets, n_words


def _find_shared_cells(
    bucket: int, batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield messages listing each block's shared cells. The first block seen for a cell is notified last."""

    def encode_replies(blocks: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
        starts, lengths = runs(blocks)
        return _encode_messages(bucket, blocks[starts], Ragged(cells, lengths))

    first_block = np.full(size, -1)
    is_shared = np.zeros(size, bool)
    for batch in batches:
        cells, lengths = _decode_message_cells(batch["cells"])
        blocks = np.repeat(batch["block"].to_numpy(), lengths)
        is_new = first_block[cells] < 0
        first_block[cells[is_new]] = blocks[is_new]
        is_duplicate = first_block[cells] != blocks
        is_shared[cells[is_duplicate]] = True
        yield encode_replies(blocks[is_duplicate], cells[is_duplicate])
    cells = np.flatnonzero(is_shared)
    cells = cells[np.argsort(first_block[cells])]
    yield encode_replies(first_block[cells], cells)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each chunk of segments as one compressed value, with an upper bound on its word count."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            chunk, sink = batch[rows], pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                writer.write_batch(chunk)
            max_words = np.count_nonzero(
                utf8_bytes(chunk["text"]).values <= ord(" ")
            ) + len(chunk)
            yield pa.record_batch(
                {"words": [max_words], "stretches": [sink.getvalue().to_pybytes()]}
            )


def _deserialize_block(block: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(block.as_py()).read_next_batch()


def _encode_messages(
    bucket: np.ndarray | int, block: np.ndarray | int, cells: Ragged
) -> pa.RecordBatch:
    count = len(cells.lengths)
    packed = (
        cells.values.astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)[:, :_CELL_BYTES]
        .ravel()
    )
    key_columns = {
        "bucket": np.full(count, bucket, np.int32),
        "block": np.full(count, block, np.int64),
    }
    return pa.record_batch(
        {
            **key_columns,
            "cells": Ragged(packed, cells.lengths * _CELL_BYTES).to_binary(),
        }
    )


def _decode_message_cells(payloads: pa.Array) -> Ragged:
    packed, lengths = utf8_bytes(payloads)
    padded = np.pad(packed.reshape(-1, _CELL_BYTES), ((0, 0), (0, 4 - _CELL_BYTES)))
    return Ragged(padded.view("<u4").ravel().astype(np.int64), lengths // _CELL_BYTES)
