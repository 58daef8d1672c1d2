"""Pool adjacent violators algorithm (PAVA): merge adjacent steps until default rates are strictly increasing."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def pool_sorted_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Apply PAVA to steps sorted by ``keys`` and score, buffering only the last group between batches.

    Each step has ``score_low``, ``score_high``, a row count ``n`` and a ``defaulters`` count. Other columns keep
    their first value.
    """
    pending = []
    for batch in batches:
        steps, is_group_start = _pool_adjacent_violators(
            pa.concat_batches([*pending, batch]), keys
        )
        last_group_start = np.flatnonzero(is_group_start)[-1]
        yield steps[:last_group_start]
        pending = [steps[last_group_start:]]
    yield from pending


def _pool_adjacent_violators(
    steps: pa.RecordBatch, keys: Sequence[str]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the pooled steps and a group-start mask. Merge order is irrelevant, so each pass pools all violators."""
    is_group_start = np.arange(len(steps)) == 0
    for key in keys:
        is_group_start[1:] |= (
            np.diff(steps[key].dictionary_encode("encode").indices.to_numpy()) != 0
        )
    starts, n, defaulters = (
        np.arange(len(steps)),
        steps["n"].to_numpy(),
        steps["defaulters"].to_numpy(),
    )
    while len(
        breaks := np.flatnonzero(
            is_group_start[starts] | (np.diff(defaulters / n, prepend=0) > 0)
        )
    ) < len(starts):
        starts, n, defaulters = (
            starts[breaks],
            np.add.reduceat(n, breaks),
            np.add.reduceat(defaulters, breaks),
        )
    ends = np.append(starts[1:], len(steps)) - 1
    merged = {
        "score_high": steps["score_high"].take(ends),
        "n": n,
        "defaulters": defaulters,
    }
    columns = {name: steps[name].take(starts) for name in steps.schema.names} | merged
    return pa.record_batch(columns, schema=steps.schema), is_group_start[starts]
