"""Arrow and NumPy helpers used inside tasks: text chunking, ragged arrays and integer compression."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

CHUNK_BYTES = 4 << 20
_ROW_BYTES = 64


class Ragged(NamedTuple):
    """Variable-length rows, stored as a flat array of values and the length of each row."""

    values: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in that order."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[
                concat_ranges(lengths_to_offsets(self.lengths)[indices], lengths)
            ],
            lengths,
        )

    def sums(self) -> np.ndarray:
        """Sum each row of integers."""
        return np.diff(
            lengths_to_offsets(self.values)[lengths_to_offsets(self.lengths)]
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(self.lengths), pa.int32()), self.values
        )

    def to_binary(self) -> pa.BinaryArray:
        """Convert each row's raw bytes to one Arrow binary value."""
        offsets = pa.array(
            lengths_to_offsets(self.lengths) * self.values.itemsize, pa.int32()
        ).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self.lengths), [None, offsets, pa.py_buffer(self.values)]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    result = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=result[1:])
    return result


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def distinct_rows(*columns: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return the sorted distinct rows of non-negative integer columns, and each input row's index into them."""
    keys = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >> 63:
            # Replace the keys with dense ranks, which preserve order, so the next column does not overflow int64.
            _, keys = np.unique(keys, return_inverse=True)
        keys = keys * radix + column
    keys, inverse = np.unique(keys, return_inverse=True)
    row_indices = np.empty(len(keys), np.int64)
    row_indices[inverse] = np.arange(len(inverse))
    return tuple(column[row_indices] for column in columns), inverse


def partition_by_shard(
    shard: np.ndarray, *columns: np.ndarray
) -> dict[int, tuple[np.ndarray, ...]]:
    """Partition the columns by shard, preserving row order within each shard."""
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    starts, _ = runs(shard[order])
    return dict(
        zip(
            shard[order[starts]].tolist(),
            zip(*(np.split(x[order], starts[1:]) for x in columns)),
        )
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of about ``chunk_bytes`` each, to bound a task's working memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    for start, length in zip(*runs(lengths_to_offsets(sizes)[:-1] // chunk_bytes)):
        yield slice(start, start + length)


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts of all batches in size-bounded chunks, replacing NULL with the empty string."""
    for texts in batches:
        for rows in chunk_slices(texts, chunk_bytes):
            yield texts[rows].fill_null("")


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain NULLs."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and return the distinct words, and each text as indices into them."""
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pieces.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    non_empty = indices != encoded.dictionary.index("").as_py()
    return encoded.dictionary, Ragged(
        indices[non_empty], Ragged(non_empty, pieces.value_lengths().to_numpy()).sums()
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers into one blob, which is much cheaper to shuffle than one row per value.

    Each byte plane is compressed as a separate block, so small numbers take little more than their entropy.
    """
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        compressor.compress(x.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for x in planes
    ]
    return b"".join([bytes([width]), *blocks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers serialised by ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for position, plane in enumerate(planes):
        values[:, position] = plane
    return values.view("<i8").ravel()
