"""Score cutoffs and approval decisions. Scores strictly below the threshold are approved."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.operators.frames import join_lookup
from scorewarden.operators.profile import SKETCH_ACCURACY
from scorewarden.operators.quantiles import exact_quantiles

# Scores between these validation percentiles are too close to the median for an automatic decision.
REVIEW_BAND = (45, 55)


def compute_score_percentiles(
    scores: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute the exact ``percentiles`` of ``score`` per group, as a ``quantiles`` array."""
    values = scores.select(*by, F.col("score").alias("value"))
    fractions = [Fraction(percentile, 100) for percentile in percentiles]
    return exact_quantiles(values, by, fractions).select(*by, "quantiles")


def compute_median_cutoffs(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's median score as ``cutoff``."""
    return compute_score_percentiles(scores, by, [50]).select(
        *by, F.expr("quantiles[0] AS cutoff")
    )


def add_median_approval(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the group's median score as ``threshold``, and an ``approved`` flag for scores below it."""
    cutoffs = compute_median_cutoffs(scores, by).withColumnRenamed(
        "cutoff", "threshold"
    )
    return join_lookup(scores, cutoffs, by).withColumn(
        "approved", F.expr("score < threshold")
    )


def approx_median_approval(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's approximate median ``threshold`` and the exact approval count and rate at it."""
    thresholds = scores.groupBy(*by).agg(
        F.percentile_approx("score", 0.5, SKETCH_ACCURACY).alias("threshold")
    )
    return (
        join_lookup(scores, thresholds, by)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("max(threshold) AS threshold"),
            F.expr("count_if(score < threshold) AS approved"),
        )
        .withColumn("approval_rate", F.expr("approved / n"))
    )


def find_cost_optimal_cutoff(
    thresholds: DataFrame,
    by: Sequence[str],
    approved_bad_cost: int,
    declined_good_cost: int,
) -> DataFrame:
    """Return each group's lowest-cost cutoff from a threshold table. A NULL threshold approves everyone.

    Ties are broken in favour of the higher approval rate.
    """
    cost = approved_bad_cost * F.col("approved_bad") + declined_good_cost * F.col(
        "declined_good"
    )
    candidate = F.struct(
        "threshold", "total_cost", "approved_bad", "declined_good", "approval_rate"
    )
    return (
        thresholds.selectExpr(
            "*",
            "bad_total - tp AS approved_bad",
            "fp AS declined_good",
            "(bad_total + good_total - tp - fp) / (bad_total + good_total) AS approval_rate",
        )
        .withColumn("total_cost", cost)
        .groupBy(*by)
        .agg(F.min_by(candidate, F.struct("total_cost", "point_no")).alias("best"))
        .select(*by, "best.*")
    )


def route_for_review(
    live_scores: DataFrame,
    validation_scores: DataFrame,
    by: Sequence[str],
    review_band: Sequence[int] = REVIEW_BAND,
) -> DataFrame:
    """Add the review band bounds and a ``route`` (approve, decline or review) to each live score.

    A row goes to manual review if its score is borderline, missing or invalid, or its model has no review band.
    """
    bounds = compute_score_percentiles(validation_scores, by, review_band).select(
        *by, F.expr("quantiles[0] AS band_low"), F.expr("quantiles[1] AS band_high")
    )
    route_expr = """
        CASE WHEN score >= 0 AND score < band_low THEN 'approve'
             WHEN score <= 1 AND score > band_high THEN 'decline'
             ELSE 'review' END"""
    return join_lookup(live_scores, bounds, by, "left").withColumn(
        "route", F.expr(route_expr)
    )
