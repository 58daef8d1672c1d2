"""Partition similar rows into weight-balanced shards using a k-d tree over their metadata.

Each node is split along its widest dimension at the weighted median. All medians in a tree level are
found together by radix selection: each pass sums the weights by the next bits of the key, and the following
pass refines only the bucket containing the median. The search never sorts or collects the rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scorewarden.llm.columns import constant_array, null_to_empty
from scorewarden.llm.corpus import Counted, get_shuffle_partitions, stored

MAX_SHARDS = 1 << 18

# A split key has three fields: the coordinate, then the group hash and the id hash as tie-breakers.
_FIELD_BITS = 20
_KEY_BITS = 3 * _FIELD_BITS
_PASS_BITS = 10
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


@dataclass
class _NodeSplit:
    """Median search state for one node. Keys at or above ``threshold`` go to the right child."""

    dimension: int = 0
    weight_wanted: float = 0.0
    prefix: int | None = None
    threshold: int = 1 << _KEY_BITS


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    weight_column: str,
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    id_column: str = "doc_id",
    group: str | None = None,
    tolerance: float = 0.05,
) -> DataFrame:
    """Add each row's zero-based ``shard`` id and ``slot``, its contiguous zero-based index within the shard.

    Specify either ``target_bytes`` per shard or the number of ``shards``. The split search reads only
    the dimensions and weights; other columns, such as the text, are materialized and shuffled once.
    A node with an odd number of leaves is split in proportion to its children's leaf counts. Dimensions
    can be numeric or string columns, and each is quantized to 2^20 steps over its global range before
    widths are compared. Strings are encoded by their dense rank. Slots are ordered by a hash of the id,
    so a shard is read in pseudorandom order.

    Rows with the same coordinates and ``group`` are colocated, unless that would move the split away from
    the median by more than ``tolerance`` times a shard's weight. Duplicate rows share a shard and get
    distinct slots. NULL and non-finite coordinates are treated as the minimum, NULL and negative weights
    as 0, and a NULL id like any other id. Existing ``shard`` or ``slot`` columns are overwritten. Empty
    input produces empty output, and small inputs or very heavy rows may leave some shards empty.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("give either target_bytes or shards")
    points = df.select(
        F.struct("*").alias("row"),
        F.greatest(F.col(weight_column).cast("long"), F.lit(0)).alias("weight"),
        F.xxhash64(id_column).alias("order"),
        F.xxhash64(group or id_column).alias("group"),
        *(_coordinate(df, name).alias(f"x{i}") for i, name in enumerate(dimensions)),
    )
    points = stored(points, "points")
    for axis in (name for name, dtype in points.dtypes if dtype == "binary"):
        points = stored(_dense_rank_axis(points, axis), "points")
    points, total_weight = _quantize_to_grid(points, len(dimensions))
    if shards is None:
        shards = max(math.ceil(total_weight / target_bytes), 1)
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards are not between 1 and {MAX_SHARDS}")

    leaf_counts = [shards]
    while max(leaf_counts) > 1:
        splits = _init_splits(points, leaf_counts, len(dimensions))
        _find_medians(points, splits, tolerance * total_weight / shards)
        is_right = _split_key(splits) >= _lookup_by_node(
            [split.threshold for split in splits], "bigint"
        )
        points = points.withColumn("node", 2 * F.col("node") + is_right.cast("int"))
        leaf_counts = [
            child_count
            for count in leaf_counts
            for child_count in (count - count // 2, count // 2)
        ]
    shard_ids = iter(range(shards))
    points = points.withColumn(
        "shard",
        _lookup_by_node(
            [next(shard_ids) if count else None for count in leaf_counts], "int"
        ),
    )
    assigned_df = _assign_slots(points, shards)
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return assigned_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, with a ``shard=N`` partition for each non-empty shard.

    Reading a shard's files in name order yields its rows in slot order. Rows are range-partitioned, so a
    large shard is written by multiple tasks. Fails without modifying ``output_dir`` if it already exists.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _coordinate(df: DataFrame, column_name: str) -> Column:
    """Cast a string column to binary, or any other column to double with non-finite values as NULL."""
    if isinstance(df.schema[column_name].dataType, StringType):
        return null_to_empty(column_name).cast("binary")
    value = F.col(column_name).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _dense_rank_axis(points: DataFrame, axis: str) -> DataFrame:
    """Replace each value in ``axis`` with its dense rank. Each task ranks one range of the distinct values."""
    distinct_df = (
        points.select(axis)
        .distinct()
        .repartitionByRange(axis)
        .sortWithinPartitions(axis)
    )
    distinct_df = stored(
        distinct_df.withColumn("place", F.monotonically_increasing_id()), "values"
    )
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    partition_sizes = dict(distinct_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    rank = constant_array(offsets, "bigint")[partition_id] + F.col("place") % (
        1 << _ROW_BITS
    )
    ranks = Counted(
        distinct_df.select(axis, rank.cast("double").alias("rank")),
        sum(partition_sizes.values()),
    )
    return ranks.attach_to(points, axis).drop(axis).withColumnRenamed("rank", axis)


def _quantize_to_grid(points: DataFrame, num_dimensions: int) -> tuple[DataFrame, int]:
    """Return the points, min-max scaled to integer ``cells`` and assigned to the root node, and their total weight."""
    axes = [F.col(f"x{i}") for i in range(num_dimensions)]
    extents = (
        F.struct(F.coalesce(F.min(x), F.lit(0.0)), F.max(x) - F.min(x)) for x in axes
    )
    total_weight, *extents = points.agg(F.sum("weight"), *extents).first()
    normalized = ((x - low) / (width or 1.0) for x, (low, width) in zip(axes, extents))
    cells = F.array(
        *(
            F.coalesce(F.floor(value * (2**_FIELD_BITS - 1)), F.lit(0))
            for value in normalized
        )
    )
    return points.withColumns({"cells": cells, "node": F.lit(0)}), total_weight or 0


def _init_splits(
    points: DataFrame, leaf_counts: list[int], num_dimensions: int
) -> list[_NodeSplit]:
    """Initialize a split for each node in a level with its widest dimension and its left child's target weight."""
    cells = [F.col("cells")[i] for i in range(num_dimensions)]
    node_stats_df = points.groupBy("node").agg(
        F.sum("weight"), F.array(*(F.max(x) - F.min(x) for x in cells))
    )
    splits = [_NodeSplit() for _ in leaf_counts]
    for node, weight, widths in node_stats_df.collect():
        if (num_leaves := leaf_counts[node]) > 1:
            splits[node] = _NodeSplit(
                widths.index(max(widths)),
                weight * (num_leaves - num_leaves // 2) / num_leaves,
                prefix=0,
            )
    return splits


def _find_medians(
    points: DataFrame, splits: list[_NodeSplit], max_imbalance: float
) -> None:
    """Set each split's threshold in place by radix selection, refining all key prefixes in the same passes."""
    keyed_df = points.select("node", "weight", _split_key(splits).alias("key"))
    for shift in range(_KEY_BITS - _PASS_BITS, -1, -_PASS_BITS):
        if all(split.prefix is None for split in splits):
            return
        matches_prefix = F.shiftright("key", shift + _PASS_BITS) == _lookup_by_node(
            [split.prefix for split in splits], "bigint"
        )
        buckets_df = keyed_df.filter(matches_prefix).groupBy(
            "node", F.shiftright("key", shift).alias("prefix")
        )
        buckets_df = buckets_df.agg(
            F.sum("weight").alias("weight"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        preceding_weight = F.sum("weight").over(
            Window.partitionBy("node").orderBy("prefix")
        ) - F.col("weight")
        buckets_df = buckets_df.withColumn(
            "wanted",
            _lookup_by_node([split.weight_wanted for split in splits], "double")
            - preceding_weight,
        )
        for bucket in buckets_df.filter("wanted >= 0 AND wanted < weight").collect():
            split, excess = splits[bucket.node], bucket.weight - bucket.wanted
            split.threshold = bucket.low if bucket.wanted <= excess else bucket.high + 1
            is_single_group = bucket.low >> _FIELD_BITS == bucket.high >> _FIELD_BITS
            converged = bucket.low == bucket.high or (
                is_single_group and min(bucket.wanted, excess) <= max_imbalance
            )
            split.prefix, split.weight_wanted = (
                None if converged else bucket.prefix
            ), bucket.wanted


def _split_key(splits: list[_NodeSplit]) -> Column:
    cell = F.col("cells")[_lookup_by_node([split.dimension for split in splits], "int")]
    group_hash, id_hash = (
        F.pmod(name, F.lit(1 << _FIELD_BITS)) for name in ("group", "order")
    )
    return (
        F.shiftleft(cell, 2 * _FIELD_BITS)
        + F.shiftleft(group_hash, _FIELD_BITS)
        + id_hash
    )


def _lookup_by_node(values: list, dtype: str) -> Column:
    return constant_array(values, dtype)[F.col("node")]


def _assign_slots(points: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows in hash order, bucketing by hash range so no task processes an entire large shard."""
    bucket_bits = max(
        (8 * get_shuffle_partitions(points.sparkSession) // shards).bit_length(), 1
    )
    points = points.select(
        "row",
        "shard",
        "order",
        "group",
        F.shiftright("order", 64 - bucket_bits).alias("stretch"),
    )
    counts_df = points.groupBy("shard", "stretch").count()
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stretch")
    ) - F.col("count")
    # Small enough to broadcast: at most two rows per shard, or sixteen per shuffle partition.
    offsets_df = F.broadcast(
        counts_df.select("shard", "stretch", offset.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stretch").orderBy("order", "group")
    )
    return points.join(offsets_df, ["shard", "stretch"]).withColumn(
        "slot", F.col("start") + row_number - 1
    )
