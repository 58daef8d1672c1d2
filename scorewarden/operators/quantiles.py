"""Exact order statistics and quantiles for groups of any size, without a global sort.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module instead
counts values in narrow buckets to locate the bucket containing each target rank. Later passes split
only those buckets, until a single distinct value remains. Every pass aggregates before the shuffle,
so a task processes at most a group's bucket counts or ``MAX_SORTED_ROWS`` of its values.

The input is read once per pass, so it should be a scan or a checkpoint rather than an expensive join.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.functions import sqltext as sql
from scorewarden.operators.frames import checkpoint, join_lookup

MAX_SORTED_ROWS = 250_000
_BUCKETS_PER_SPLIT = 1024

# Log-scale buckets, each 3% wide. Fewer than 100,000 buckets cover the full range of doubles.
_LOG_BUCKET_EXPR = "coalesce(CAST(signum(value) * (ln(abs(CAST(value AS DOUBLE))) + 750) * 32 AS INT), 0)"

# True if a bucket of ``size`` values, preceded by ``below`` values, contains the target rank or the next one.
_CONTAINS_RANK = "below <= rank + 1 AND rank < below + size AND size > 0"


def compute_order_statistics(
    values: DataFrame, by: Sequence[str], num_targets: int, rank_expr: str
) -> DataFrame:
    """Select values by zero-based rank from each group's sorted, non-null ``value`` column.

    ``rank_expr`` is a SQL expression over the group size ``n`` and ``target``, which ranges from 0 to
    ``num_targets - 1``. Returns one row per group with ``n`` and the array ``picks``. Each element holds
    its ``target``, the ``value``, the ``next`` value in sort order, and the counts of smaller (``below``)
    and equal (``tied``) values. Out-of-range ranks are omitted.
    """
    values = values.select(*by, "value", F.expr(_LOG_BUCKET_EXPR).alias("cell"))
    brackets = (
        _split_into_buckets(values.withColumn("below", F.lit(0)), by, ["below", "cell"])
        .withColumn("n", F.sum("size").over(Window.partitionBy(*by)))
        .withColumn("target", F.expr(f"explode(sequence(0, {num_targets - 1}))"))
        .withColumn("rank", F.expr(rank_expr))
        .filter(f"({_CONTAINS_RANK}) OR (below + size = n AND (n = 0 OR rank >= n))")
    )
    order_stats = (
        _refine_brackets(values, brackets, by)
        .repartition(*by, "n")
        .groupBy(*by, "n", "target", "rank")
        .agg(
            F.expr("min(low) AS value"),
            F.expr("max(low) AS next"),
            F.expr("min(below) AS below"),
            F.expr("min(below + size) - min(below) AS tied"),
        )
    )
    stat_expr = (
        "CASE WHEN rank < n AND n > 0 THEN struct(target, value, next, below, tied) END"
    )
    return order_stats.groupBy(*by, "n").agg(
        F.expr(f"sort_array(collect_list({stat_expr})) AS picks")
    )


def exact_quantiles(
    values: DataFrame, by: Sequence[str], fractions: Sequence[Fraction]
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's ``value``, at positions ``(n - 1) * f``.

    Returns one row per group with ``n``, the ``quantiles``, and ``counts_below``, the number of values
    strictly below each quantile. Both arrays are empty for a group with no non-null values.
    """
    denom = lcm(*(fraction.denominator for fraction in fractions))
    numerators = sql.array(str(int(fraction * denom)) for fraction in fractions)
    order_stats = compute_order_statistics(
        values, by, len(fractions), f"(n - 1) * {numerators}[target] DIV {denom}"
    )
    quantile_expr = f"p.value + (p.next - p.value) * ((n - 1) * {numerators}[p.target] % {denom}) / {denom}"
    return order_stats.withColumn(
        "quantiles", F.expr(f"transform(picks, p -> {quantile_expr})")
    ).select(
        *by,
        "n",
        "quantiles",
        F.expr(
            "zip_with(picks, quantiles, (p, q) -> p.below + IF(q > p.value, p.tied, 0)) counts_below"
        ),
    )


def exact_medians(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``median`` of ``value``, averaging the two middle values for an even count."""
    quantiles = exact_quantiles(values, by, [Fraction(1, 2)])
    return quantiles.select(*by, F.get("quantiles", 0).alias("median"))


def _split_into_buckets(
    values: DataFrame, group_cols: Sequence[str], bucket_cols: Sequence[str]
) -> DataFrame:
    """Split each group by ``bucket_cols`` into contiguous value buckets with ``size``, ``low`` and ``high``.

    On input, ``below`` counts the values preceding the group. On output, it counts those preceding the bucket.
    """
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        values.groupBy(*group_cols, *bucket_cols)
        .agg(
            F.expr("count(value) AS size"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .withColumn(
            "below", F.expr("below - size") + F.sum("size").over(running_window)
        )
    )


def _refine_brackets(
    values: DataFrame, brackets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Split the buckets that bracket the target ranks until each contains a single distinct value."""
    needs_split = "size > 0 AND low < high AND rank < n"
    while True:
        brackets = checkpoint(brackets)
        num_to_split, max_size = (
            brackets.filter(needs_split).selectExpr("count(*)", "max(size)").first()
        )
        if num_to_split == 0:
            return brackets
        candidates = (
            join_lookup(
                values, brackets.filter(needs_split), [*by, "cell"], size=num_to_split
            )
            .filter("value BETWEEN low AND high")
            .selectExpr(
                "*",
                f"floor((value - low) / (high - low) * {_BUCKETS_PER_SPLIT}) AS part",
                f"IF(size <= {MAX_SORTED_ROWS}, value, NULL) AS own_part",
            )
        )
        bracket_cols = [*by, "cell", "n", "target", "rank", "below"]
        refined = _split_into_buckets(
            candidates, bracket_cols, ["part", "own_part"]
        ).filter(_CONTAINS_RANK)
        brackets = brackets.filter(f"NOT ({needs_split})").union(
            refined.select(brackets.columns)
        )
        if max_size <= MAX_SORTED_ROWS:
            return brackets
