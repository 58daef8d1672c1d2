"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). Pieces are processed longest first, and each is assigned to the open sequence, of
any length, with the least free space that still fits it. If none fits, a new sequence is opened at the length
with the lowest cost per token among those that fit the piece. Finally, each sequence is resized to the
cheapest length that fits its contents.

Pieces are hash-partitioned into pools of bounded size, which are packed independently. Each pool is a
representative sample of the lengths, so the overhead relative to global packing is about one partially
filled sequence per pool.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.llm.corpus import stored
from scorewarden.operators.frames import join_groups

# Cost in tokens for each sequence length: fixed overhead + token count + quadratic attention term.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65536 for length in (512, 1024, 2048, 4096, 8192)
}
POOL_SIZE = 4096


class Packing(NamedTuple):
    """Packing result: sequence index and offset per piece, and token count and capacity per sequence."""

    sequence: list[int]
    offset: list[int]
    filled: list[int]
    capacity: list[int]


def pack_sequences(
    docs: DataFrame,
    n_tokens: Column | str,
    id_column: str = "doc_id",
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return one row per document piece with its sequence assignment. The keys of ``costs`` are the allowed lengths.

    * The id column and ``n_tokens``: the document's id and total token count.
    * ``piece``: zero-based index; ``piece_start`` and ``piece_tokens``: its token range in the document.
    * ``sequence_id``: unique but not consecutive; ``offset``: where the piece starts in the sequence.
    * ``sequence_tokens`` and ``capacity``: the sequence's token count and padded length.

    Every token is assigned exactly once. Rows with a NULL, zero or negative count are dropped. Rows with
    a NULL or duplicate id are packed normally, and pieces of equal length are ordered by id. Other columns
    are ignored, empty input gives empty output, and the result does not depend on input partitioning.
    """
    token_counts = docs.select(id_column, n_tokens).toDF("id", "n_tokens")
    return _plan_packing(token_counts, costs, pool_size).withColumnRenamed(
        "id", id_column
    )


def _plan_packing(
    token_counts: DataFrame, costs: Mapping[int, float], pool_size: int
) -> DataFrame:
    """Assign pieces to sequences by ``id`` and ``n_tokens``. Extra columns pass through and act only as final tie-breakers."""
    if not costs or min(costs) < 1:
        raise ValueError("at least one positive sequence length is needed")
    max_length = max(costs)
    tie_breakers = ["id", "n_tokens", "piece", *token_counts.columns[2:]]
    n_tokens = F.col("n_tokens").cast("long")
    start = F.col("piece") * max_length
    pieces = (
        stored(token_counts, "token-counts")
        .filter("n_tokens > 0")
        .withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.ceil(n_tokens / max_length) - 1))
        )
        .withColumns(
            {
                "n_tokens": n_tokens,
                "piece_start": start,
                "piece_tokens": F.least(n_tokens - start, F.lit(max_length)),
            }
        )
    )
    n_pools = pieces.count() // pool_size + 1

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("piece_tokens", "descending"),
            *((name, "ascending") for name in tie_breakers),
        ]
        pool = pool.drop_columns("pool").sort_by(sort_keys)
        sequence, offset, filled, capacity = map(
            np.array, best_fit(pool["piece_tokens"].to_pylist(), costs)
        )
        assignments = [
            sequence * n_pools + key[0].as_py(),
            offset,
            filled[sequence],
            capacity[sequence],
        ]
        return pa.table([*pool.columns, *assignments], schema.names)

    assignment_columns = dict.fromkeys(
        ("sequence_id", "offset", "sequence_tokens", "capacity"),
        F.lit(None).cast("long"),
    )
    schema = pieces.withColumns(assignment_columns).schema.toNullable()
    pooled = pieces.withColumn(
        "pool", F.pmod(F.xxhash64("id", "n_tokens", "piece"), F.lit(n_pools))
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def pack_tokens(
    docs: DataFrame,
    tokens: Column | str,
    pad_id: int,
    id_column: str = "doc_id",
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Pack arrays of token ids into padded training sequences, laid out as in ``pack_sequences``.

    * ``sequence_id`` and ``input_ids``: the concatenated pieces, right-padded with ``pad_id`` to the sequence length.
    * ``sequence_tokens``: the number of non-padding tokens.
    * ``pieces``: the id, ``piece`` and ``offset`` of each piece, in order, for building attention masks.

    NULL and empty arrays are dropped. Rows with a NULL or duplicate id each keep their own tokens. Other
    columns are ignored, and empty input gives empty output. No aggregation group exceeds one sequence.
    """
    doc_tokens = docs.select(id_column, tokens).toDF("id", "tokens")
    doc_tokens = stored(doc_tokens, "token-ids").withColumn(
        "digest", F.xxhash64("tokens")
    )
    plan = _plan_packing(
        doc_tokens.select("id", F.array_size("tokens").alias("n_tokens"), "digest"),
        costs,
        pool_size,
    )

    starts = F.sequence(F.lit(1), F.array_size("tokens"), F.lit(max(costs)))
    token_slices = F.posexplode(
        F.transform(starts, lambda start: F.slice("tokens", start, max(costs)))
    )
    pieces = doc_tokens.filter(F.array_size("tokens") > 0).select(
        "id", "digest", token_slices.alias("piece", "tokens")
    )
    join_keys = ["id", "digest", "piece"]
    assigned_pieces = join_groups(plan, pieces.dropDuplicates(join_keys), join_keys)
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "piece", "id", "tokens"))
    ).alias("parts")
    sequences = (
        assigned_pieces.repartition("sequence_id")
        .groupBy("sequence_id", "capacity", "sequence_tokens")
        .agg(parts)
    )

    padding = F.array_repeat(
        F.lit(pad_id), (F.col("capacity") - F.col("sequence_tokens")).cast("int")
    )
    piece_metadata = F.transform(
        "parts",
        lambda part: F.struct(
            part["id"].alias(id_column), part["piece"], part["offset"]
        ),
    )
    input_ids = F.concat(F.flatten("parts.tokens"), padding)
    return sequences.select(
        "sequence_id",
        input_ids.alias("input_ids"),
        "sequence_tokens",
        piece_metadata.alias("pieces"),
    )


def best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Apply best-fit bin packing to one pool's pieces in the given order."""
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    packing = Packing([], [], [], [])
    open_sequences: list[tuple[int, int]] = []
    for size in sizes:
        best_idx = bisect_left(open_sequences, (size, 0))
        if best_idx < len(open_sequences):
            free_space, sequence = open_sequences.pop(best_idx)
        else:
            free_space = next(length for length in by_unit_cost if length >= size)
            sequence = len(packing.filled)
            packing.filled.append(0)
        packing.sequence.append(sequence)
        packing.offset.append(packing.filled[sequence])
        packing.filled[sequence] += size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence))
    packing.capacity.extend(
        next(length for length in by_cost if length >= filled)
        for filled in packing.filled
    )
    return packing
