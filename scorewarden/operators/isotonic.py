"""Isotonic recalibration: fit the non-decreasing function of the score that minimises squared error to the labels.

The solution is a step function. Adjacent scores that are pooled into one step by a fit on any score range also
share a step in the global fit. Counts per distinct score are therefore range-partitioned, each task pools adjacent
violators in its partition, and adjacent ranges are merged and pooled again in a tree reduction. Only steps reach
the next level, and their rates are distinct fractions, so n rows yield at most about n^(2/3), and usually n^(1/3).

MLlib's estimator is unsuitable because it fits one group at a time and interpolates between steps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions.numeric import logit
from scorewarden.kernels.pooling import pool_sorted_batches
from scorewarden.operators.frames import checkpoint, join_lookup

MERGED_RANGES = 64

# The step lookup buckets scores into log-odds cells. Scores within the margin of 0 or 1 fall in the outermost cells.
_CELLS_PER_UNIT = 16
_SCORE_MARGIN = 1e-7


def fit_isotonic_steps(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit each group's steps, returning score range, ``n``, ``defaulters`` and ``value`` per 1-based ``step_no``."""
    score_counts = scored.groupBy(*by, "score").agg(
        F.count("*").alias("n"), F.sum(LABEL).alias("defaulters")
    )
    steps = score_counts.repartitionByRange(*by, "score").selectExpr(
        *by,
        "spark_partition_id() AS range",
        "score AS score_low",
        "score AS score_high",
        "n",
        "defaulters",
    )
    # Range boundaries are sampled, so checkpoint to keep them stable across task retries.
    steps = checkpoint(_pooled(steps, by))
    max_range_id = steps.rdd.getNumPartitions() - 1
    while max_range_id > 0:
        merged = steps.withColumn(
            "range", F.expr(f"int(range DIV {MERGED_RANGES})")
        ).repartition(*by, "range")
        steps = _pooled(merged, by)
        max_range_id = max_range_id // MERGED_RANGES
    step_no = (
        F.row_number()
        .over(Window.partitionBy(*by).orderBy("score_low"))
        .alias("step_no")
    )
    return steps.select(
        *by,
        step_no,
        "score_low",
        "score_high",
        "n",
        "defaulters",
        F.expr("defaulters / n AS value"),
    )


def calibrate(rows: DataFrame, steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``calibrated_score``: the value of the last step starting at or below ``score``, defaulting to the first.

    The result is NULL for a NULL score or a group without steps. Each step is exploded to every score cell it
    overlaps, so the lookup is an equi-join that matches a row with only the few steps in its cell.
    """
    step_window = Window.partitionBy(*by).orderBy("step_no")
    infinity = float("inf")
    start = F.col("_start")
    end = F.col("_end")
    score = F.col("score")
    intervals = steps.select(
        *by,
        F.when(F.col("step_no") == 1, -infinity)
        .otherwise(F.col("score_low"))
        .alias("_start"),
        F.lead("score_low", 1, infinity).over(step_window).alias("_end"),
        F.col("value").alias("calibrated_score"),
    )
    lookup = intervals.withColumn(
        "_cell", F.explode(F.sequence(_cell(start), _cell(end)))
    )
    joined = join_lookup(
        rows.withColumn("_cell", _cell(score)), lookup, [*by, "_cell"], "left"
    )
    return joined.filter(start.isNull() | ((start <= score) & (score < end))).drop(
        "_start", "_end", "_cell"
    )


def compare_brier_scores(calibrated: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n`` and the Brier score before and after ``calibrate`` for each group of labelled rows."""
    return calibrated.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr(f"avg(pow(score - {LABEL}, 2)) AS brier_before"),
        F.expr(f"avg(pow(calibrated_score - {LABEL}, 2)) AS brier_after"),
    )


def _pooled(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = [*by, "range"]
    sorted_steps = steps.sortWithinPartitions(*keys, "score_low")
    return sorted_steps.mapInArrow(
        lambda batches: pool_sorted_batches(batches, keys), steps.schema.toNullable()
    )


def _cell(score: Column) -> Column:
    clipped = F.least(F.greatest(score, F.lit(_SCORE_MARGIN)), F.lit(1 - _SCORE_MARGIN))
    return F.when(
        score.isNotNull() & ~F.isnan(score), F.floor(logit(clipped) * _CELLS_PER_UNIT)
    )
