"""Monitors for a live population: data quality, segment mix and staff overrides.

Each monitor has a count step and a report step. Counts are additive across batches, so batch and
streaming jobs share them. The report compares the counts with a baseline or the previous period.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.features import Caps
from scorewarden.functions import sqltext as sql
from scorewarden.functions.numeric import rate_difference, rate_ratio
from scorewarden.operators.frames import aggregate_features
from scorewarden.operators.stability import EMPTY_BIN_SHARE, psi_term

# How far a missing or cap-hit rate may deviate from its baseline before it raises an alert.
MAX_RATE_CHANGE = 0.05

DECISIONS = ("approve", "decline")

# Schemas of the stored counts, excluding the grouping columns.
QUALITY_COUNT_SCHEMA = "feature string, n bigint, missing_n bigint, cap_hits bigint"
SEGMENT_COUNT_SCHEMA = "segment_id bigint, n bigint"


def quality_counts(
    df: DataFrame, features: Sequence[str], caps: Caps, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n``), ``missing_n`` and ``cap_hits`` (strictly outside the caps) per group and feature."""

    def build_count_exprs(feature: str) -> dict[str, str]:
        value, (lower, upper) = sql.present(feature), map(
            sql.double, caps.get(feature, (None, None))
        )
        return {
            "n": "count(*)",
            "missing_n": f"count(*) - count({value})",
            "cap_hits": f"count_if({value} < {lower} OR {value} > {upper})",
        }

    return aggregate_features(df, features, build_count_exprs, by)


def data_quality(
    counts: DataFrame,
    baseline: DataFrame,
    by: Sequence[str],
    max_change: float = MAX_RATE_CHANGE,
) -> DataFrame:
    """Compare rates from grouped ``quality_counts`` with the ungrouped ``baseline`` and set ``alert``."""
    baseline = baseline.selectExpr(
        "feature", "n base_n", "missing_n base_missing_n", "cap_hits base_hits"
    )
    missing_change = rate_difference("missing_n", "n", "base_missing_n", "base_n")
    cap_change = rate_difference("cap_hits", "n", "base_hits", "base_n")
    return counts.join(baseline, "feature").select(
        *by,
        "feature",
        "n",
        F.expr("missing_n / n AS missing_rate"),
        F.expr("cap_hits / n AS cap_rate"),
        F.expr("try_divide(base_missing_n, base_n) AS base_missing_rate"),
        F.expr("try_divide(base_hits, base_n) AS base_cap_rate"),
        (
            F.greatest(F.abs(missing_change), F.abs(cap_change), F.lit(0)) > max_change
        ).alias("alert"),
    )


def segment_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows (``n``) per group and ``segment_id``."""
    return df.groupBy(*by, "segment_id").agg(F.count("*").alias("n"))


def compute_segment_drift(
    counts: DataFrame,
    baseline: DataFrame,
    segment_ids: Collection[int],
    by: Sequence[str],
) -> DataFrame:
    """Compare grouped ``segment_counts`` with the ungrouped ``baseline``, including empty segments.

    ``status`` indicates whether a segment's share emptied, doubled, halved or stayed steady, and
    ``membership_psi`` is the group's population stability index over all segments.
    """

    def fill_missing_segments(
        observed_counts: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        sizes = F.expr("map_from_entries(collect_list((segment_id, n)))").alias("sizes")
        return (
            observed_counts.groupBy(*keys)
            .agg(sizes, F.sum("n").alias("total"))
            .withColumn(
                "segment_id", F.explode(F.lit(list(segment_ids)).cast("array<bigint>"))
            )
            .select(
                *keys,
                "segment_id",
                F.expr("coalesce(sizes[segment_id], 0) AS n"),
                "total",
            )
        )

    status = """
        CASE WHEN n = 0 THEN IF(base_n = 0, 'steady', 'emptied')
             WHEN base_n = 0 OR share_ratio >= 2 THEN 'doubled'
             WHEN share_ratio <= 0.5 THEN 'halved'
             ELSE 'steady' END"""
    psi_contribution = psi_term(
        F.when(F.col("n") > 0, F.col("share")).otherwise(EMPTY_BIN_SHARE),
        F.when(F.col("base_n") > 0, F.col("base_share")).otherwise(EMPTY_BIN_SHARE),
    )
    return (
        fill_missing_segments(counts, by)
        .join(
            fill_missing_segments(baseline, []).toDF(
                "segment_id", "base_n", "base_total"
            ),
            "segment_id",
        )
        .select(
            *by,
            "segment_id",
            "n",
            "base_n",
            F.expr("n / total AS share"),
            F.expr("try_divide(base_n, base_total) AS base_share"),
            rate_ratio("n", "total", "base_n", "base_total").alias("share_ratio"),
        )
        .withColumn("status", F.expr(status))
        .withColumn(
            "membership_psi", F.sum(psi_contribution).over(Window.partitionBy(*by))
        )
        .drop("base_n")
    )


def get_valid_decisions(decisions: DataFrame) -> DataFrame:
    """Normalise the model and final decisions and keep rows where both are in ``DECISIONS``.

    Staff enter decisions manually, so case and surrounding spaces are ignored.
    """
    normalised_cols = {
        name: F.lower(F.trim(name)) for name in ("model_decision", "final_decision")
    }
    is_model_valid, is_final_valid = (
        F.col(name).isin(*DECISIONS) for name in normalised_cols
    )
    return decisions.withColumns(normalised_cols).filter(
        is_model_valid & is_final_valid
    )


def count_overrides(decisions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count valid decisions (``n``) and overrides (``to_approve``, ``to_decline``) per group."""
    model_decision = F.col("model_decision")
    final_decision = F.col("final_decision")
    return (
        get_valid_decisions(decisions)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if((model_decision != d) & (final_decision == d)).alias(
                    f"to_{d}"
                )
                for d in DECISIONS
            ),
        )
    )


def add_override_trend(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the override rate and month-over-month trend to ``count_overrides`` output grouped by ``month_start``."""
    month_window = Window.partitionBy(*by).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    trend = """
        CASE WHEN override_rate > previous_rate THEN 'up'
             WHEN override_rate < previous_rate THEN 'down'
             WHEN override_rate = previous_rate THEN 'flat' END"""
    return (
        counts.withColumn("override_rate", F.expr("(to_approve + to_decline) / n"))
        .withColumn(
            "previous_rate",
            F.when(is_consecutive, F.lag("override_rate").over(month_window)),
        )
        .withColumn("trend", F.expr(trend))
    )


def recommend_period_actions(
    feature_report: DataFrame,
    segment_report: DataFrame,
    order: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Summarise each period by its highest PSI, alert counts and recommended ``next_step``.

    ``feature_report`` has each feature's ``n``, ``psi``, drift ``status`` and quality ``alert``, and
    ``segment_report`` is the output of ``compute_segment_drift``. PSI ties go to the earliest feature in ``order``.
    """
    position = F.array_position(F.lit(list(order)), F.col("feature"))
    drift_sort_key = F.when(
        F.col("psi").isNotNull(), F.struct("psi", -position, "feature")
    )
    feature_summary = feature_report.groupBy(*by).agg(
        F.max("n").alias("n"),
        F.max(drift_sort_key).alias("worst"),
        F.expr("int(count_if(alert)) AS quality_alerts"),
        F.expr("bool_or(status = 'Re-validate') AS revalidate"),
        F.expr("bool_or(status = 'Alert') AS drifting"),
    )
    segment_summary = segment_report.groupBy(*by).agg(
        F.expr("int(count_if(status <> 'steady')) AS segment_alerts")
    )
    next_step = """
        CASE WHEN revalidate THEN 'Re-validate'
             WHEN drifting OR quality_alerts > 0 OR segment_alerts > 0 THEN 'Review'
             ELSE 'None' END"""
    return feature_summary.join(segment_summary, list(by)).select(
        *by,
        "n",
        F.col("worst.psi").alias("max_psi"),
        F.col("worst.feature").alias("worst_feature"),
        "quality_alerts",
        "segment_alerts",
        F.expr(next_step).alias("next_step"),
    )
