"""Estimate the sampling variability of model metrics with the Poisson bootstrap.

Each resample weights every row by a Poisson(1) draw, so rows are sampled independently and need no coordination
(Hanley and MacGibbon, "Creating non-parametric bootstrap samples using Poisson frequencies", 2006). The n rows sharing
a class and score then have a total weight of Poisson(n), so only the counts per distinct score are shuffled. Resamples
are never materialised: draws are seeded by a hash of the group and score, so they are the same on any executor or retry.

The counts are split into equal-sized range partitions. A first pass computes each range's class counts per resample,
and a second offsets each range by the totals of the higher-scoring ranges. Even a single large model uses all tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewarden.features import LABEL, SEED
from scorewarden.functions.numeric import lookup
from scorewarden.kernels.resampling import resampled_figures, bootstrap_class_counts
from scorewarden.operators.frames import checkpoint

REPLICATES = 400
CONFIDENCE = 0.95


def bootstrap_metrics(
    scored: DataFrame, by: Sequence[str], replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Compute exact ``auc``, ``ks`` and ``brier`` per group and ``replicate``. Replicate 0 is the original sample.

    Rows without a score or label are dropped. The ranking metrics are NULL in a resample that lacks a class.
    """
    if replicates < 1:
        raise ValueError("a bootstrap needs at least one replicate")
    score_counts = scored.dropna(subset=["score", LABEL]).groupBy(*by, "score")
    score_counts = score_counts.agg(
        F.sum(LABEL).alias("bad"), F.sum(1 - F.col(LABEL)).alias("good")
    )
    sampling_cols = {
        "range": F.spark_partition_id(),
        "dice": F.xxhash64(F.lit(seed), *by, "score"),
    }
    # Range boundaries are sampled, so checkpoint to ensure both passes see the same partitioning.
    ranges_df = checkpoint(
        score_counts.repartitionByRange(*by, F.desc("score")).withColumns(sampling_cols)
    )
    keys = [*by, "range"]

    def build_schema(ddl: str) -> StructType:
        return StructType(
            [
                *ranges_df.select(keys).schema.toNullable(),
                *StructType.fromDDL(f"replicate int, {ddl}"),
            ]
        )

    class_counts = ranges_df.groupBy(keys).applyInArrow(
        lambda table: bootstrap_class_counts(table, keys, replicates),
        build_schema("bad long, good long"),
    )
    cogrouped = ranges_df.groupBy(keys).cogroup(
        _compute_range_offsets(class_counts, by).groupBy(keys)
    )
    partial_metrics = cogrouped.applyInArrow(
        lambda tbl, offsets: resampled_figures(tbl, offsets, keys),
        build_schema("auc double, ks double, brier double"),
    )
    agg_exprs = (
        F.sum("auc").alias("auc"),
        F.max("ks").alias("ks"),
        F.sum("brier").alias("brier"),
    )
    return partial_metrics.groupBy(*by, "replicate").agg(*agg_exprs)


def compute_percentile_intervals(
    metrics_df: DataFrame, by: Sequence[str], confidence: float = CONFIDENCE
) -> DataFrame:
    """Compute the ``estimate``, ``std_error`` and confidence interval (``low``, ``high``) per group and ``metric``.

    Only ``replicates`` in which the metric is defined are counted. Groups are small, with one row per replicate.
    """
    if not 0 < confidence < 1:
        raise ValueError("the confidence must lie between 0 and 1")
    resampled = F.expr("IF(replicate > 0, value, NULL)")
    tail_prob = (1 - confidence) / 2
    long_df = metrics_df.unpivot([*by, "replicate"], None, "metric", "value")
    return long_df.groupBy(*by, "metric").agg(
        F.expr("max(value) FILTER (WHERE replicate = 0) AS estimate"),
        F.count(resampled).alias("replicates"),
        F.stddev_samp(resampled).alias("std_error"),
        F.percentile(resampled, tail_prob).alias("low"),
        F.percentile(resampled, 1 - tail_prob).alias("high"),
    )


def check_policy_limits(
    intervals: DataFrame, floors: Mapping[str, float], ceilings: Mapping[str, float]
) -> DataFrame:
    """Add each metric's ``policy_limit`` and a ``verdict``, which is 'undecided' if the interval straddles the limit.

    A metric 'meets' its limit if above a floor, or at or below a ceiling. A missing limit or interval gives NULL.
    """
    limit = F.col("policy_limit")
    has_floor = F.col("metric").isin(*floors)
    above = F.col("low") > limit
    below = F.col("high") <= limit
    verdict = (
        F.when(~above & ~below, "undecided")
        .when(above == has_floor, "meets")
        .when(above != has_floor, "breaks")
    )
    return intervals.withColumn(
        "policy_limit", lookup("metric", {**floors, **ceilings})
    ).withColumn("verdict", verdict)


def _compute_range_offsets(class_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute, per range and replicate, the class counts in higher-scoring ranges (``tp``, ``fp``) and in total."""
    replicate_window = Window.partitionBy(*by, "replicate")
    return class_counts.select(
        *by,
        "range",
        "replicate",
        (F.sum("bad").over(replicate_window.orderBy("range")) - F.col("bad")).alias(
            "tp"
        ),
        (F.sum("good").over(replicate_window.orderBy("range")) - F.col("good")).alias(
            "fp"
        ),
        *(
            F.sum(name).over(replicate_window).alias(f"{name}_total")
            for name in ("bad", "good")
        ),
    )
