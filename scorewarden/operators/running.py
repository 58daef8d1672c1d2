"""Running totals within groups that may each be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.operators.frames import checkpoint


def add_running_totals(
    df: DataFrame, by: Sequence[str], sort_key: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``<count>_so_far`` and ``<count>_total`` per group, in descending ``sort_key`` order.

    ``sort_key`` must be non-null and unique within a group. Each group also gets an initial row with a
    NULL key and counts of 0.

    A window over a whole group would run in one task. Instead, the data is range-partitioned into
    roughly equal partitions, regardless of group sizes or key skew. An offset row at the start of
    each partition holds the group's sum over the preceding partitions.
    """
    partitioned = df.repartitionByRange(*by, F.desc(sort_key)).withColumn(
        "range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to give both uses below the same partitioning.
    partitioned = checkpoint(partitioned)

    group_window = Window.partitionBy(*by).orderBy("range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*by, "range")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *by,
            "range",
            (F.row_number().over(group_window) == 1).alias("starts_group"),
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
                for name in count_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in count_cols
            ),
        )
    )

    running_window = (
        Window.partitionBy(*by, "range")
        .orderBy(F.desc_nulls_first(sort_key))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {f"{name}_so_far": F.sum(name).over(running_window) for name in count_cols}
    totals |= {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in count_cols
    }
    with_offsets = partitioned.unionByName(offsets, allowMissingColumns=True)
    if (num_partitions := partitioned.rdd.getNumPartitions()) > 1:
        # Use one task per range; hash partitioning would give some tasks several ranges and others none.
        with_offsets = with_offsets.repartitionById(num_partitions, "range")
    return (
        with_offsets.withColumns(totals)
        .filter(F.col(sort_key).isNotNull() | F.col("starts_group"))
        .drop("range", "starts_group")
    )
