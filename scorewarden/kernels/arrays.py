"""Conversion and batching helpers for Arrow columns and NumPy matrices."""

from collections.abc import Iterable, Iterator, Sequence
from math import prod

import numpy as np
import pyarrow as pa


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def column_products(
    columns: pa.StructArray, factor_indices: Sequence[Sequence[int]]
) -> np.ndarray:
    """Multiply the fields in each entry of ``factor_indices``, returning one row per entry. NULL becomes NaN."""
    fields = [field.to_numpy(zero_copy_only=False) for field in columns.flatten()]
    return np.array(
        [prod(fields[i] for i in indices) for indices in factor_indices], float
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least ``min_rows`` rows; the last one may have fewer."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_rows := buffered_rows + len(batch)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def iter_group_indices(
    keys: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ``keys``, in chunks of at most ``chunk_size``."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    for key, start, end in zip(
        unique_keys.tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]
    ):
        for offset in range(start, end, chunk_size):
            yield key, order[offset : min(offset + chunk_size, end)]
