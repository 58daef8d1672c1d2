"""Fair-lending tests on scored data with a ``band`` column for a protected attribute.

The disparate impact ratio (``dir``) is a band's approval rate divided by the highest rate of any band.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions.numeric import rounded_sort_key, rate_ratio, round_half_even
from scorewarden.operators.cutoffs import (
    add_median_approval,
    compute_median_cutoffs,
    compute_score_percentiles,
)
from scorewarden.operators.frames import (
    broadcast_if_small,
    checkpoint,
    join_groups,
    join_lookup,
)
from scorewarden.operators.metrics import auc, build_threshold_table
from scorewarden.session import run_concurrently

# The four-fifths rule threshold, and the minimum sample size for a band's rates to be reliable.
MIN_IMPACT_RATIO = 0.80
MIN_BAND_ROWS = 30

# An alternative model is comparable if its AUC differs by less than this.
MAX_AUC_CHANGE = 0.02


def violates_four_fifths_rule(ratio_col: str) -> Column:
    """Check whether an impact ratio violates the four-fifths rule. A NULL ratio is not a violation."""
    return F.coalesce(F.col(ratio_col) < MIN_IMPACT_RATIO, F.lit(False))


def fairness_table(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each band's rounded default rate, approval rate at the model's median, AUC and impact ratio."""
    cutoffs, thresholds = run_concurrently(
        scored.sparkSession,
        lambda: checkpoint(compute_median_cutoffs(scored, by)),
        lambda: build_threshold_table(scored.filter("band IS NOT NULL"), [*by, "band"]),
    )
    approved_count = F.expr("sum(IF(threshold < cutoff, bad + good, 0))")
    row_count = F.expr("sum(bad + good)")
    band_stats = (
        join_lookup(thresholds, cutoffs, by, size=cutoffs.count())
        .groupBy(*by, "band")
        .agg(
            row_count.alias("n"),
            round_half_even(F.sum("bad") / row_count).alias("default_rate"),
            round_half_even(approved_count / row_count).alias("approval_rate"),
            round_half_even(auc()).alias("auc"),
        )
    )
    return add_disparate_impact(band_stats.filter(F.col("n") >= MIN_BAND_ROWS), by)


def add_disparate_impact(band_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``dir`` and ``flagged`` to bands whose ``approval_rate`` is rounded to 4 decimals.

    The ratio uses the rounded rates so that readers can reproduce it from the report.
    """
    rate = rounded_sort_key(F.col("approval_rate"), 4)
    ratio = F.try_divide(rate, F.max(rate).over(Window.partitionBy(*by)))
    with_ratio = band_stats.withColumn("dir", round_half_even(ratio))
    return with_ratio.withColumn("flagged", violates_four_fifths_rule("dir"))


def compute_approval_parity(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each band's unrounded approval rate and impact ratio at the group's median. Requires no labels."""
    band_stats = (
        add_median_approval(scores, by)
        .groupBy(*by, "band")
        .agg(F.count("*").alias("n"), F.count_if("approved").alias("approvals"))
        .filter(_is_eligible_band())
    )
    return (
        band_stats.withColumn(
            "best", F.max(_approval_stats_struct()).over(Window.partitionBy(*by))
        )
        .select(
            *by,
            "band",
            "n",
            F.expr("approvals / n AS approval_rate"),
            rate_ratio("approvals", "n", "best.approvals", "best.n").alias("dir"),
        )
        .withColumn("flagged", violates_four_fifths_rule("dir"))
    )


def compute_cutoff_tradeoff(
    scored: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute the approval rate, bad rate and minimum impact ratio using each score percentile as the threshold."""
    band_stats = (
        join_lookup(scored, compute_score_percentiles(scored, by, percentiles), by)
        .select("*", F.posexplode("quantiles").alias("step", "threshold"))
        .groupBy(*by, "step", "threshold", "band")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(score < threshold) AS approvals"),
            F.expr(f"count_if(score < threshold AND {LABEL} = 1) AS losses"),
        )
    )
    eligible_stats = F.when(_is_eligible_band(), _approval_stats_struct())
    return (
        band_stats.groupBy(
            *by,
            F.lit(list(percentiles))[F.col("step")].alias("target_pct"),
            "threshold",
        )
        .agg(
            F.expr("sum(approvals) / sum(n) AS approval_rate"),
            F.expr("try_divide(sum(losses), sum(approvals)) AS bad_rate"),
            F.min(eligible_stats).alias("worst"),
            F.max(eligible_stats).alias("best"),
        )
        .withColumn(
            "min_dir",
            rate_ratio("worst.approvals", "worst.n", "best.approvals", "best.n"),
        )
        .drop("worst", "best")
    )


def check_proportionality(
    scored: DataFrame,
    by: Sequence[str],
    high_risk_band: str = "young",
    low_risk_band: str = "senior",
) -> DataFrame:
    """Check whether the approval rate disparity between two bands exceeds their default rate disparity."""

    def build_count_exprs(band: str) -> list[Column]:
        in_band = F.col("band") == band
        return [
            F.count_if(in_band).alias(f"n_{band}"),
            F.count_if(in_band & F.col("approved")).alias(f"approved_{band}"),
            F.count_if(in_band & (F.col(LABEL) == 1)).alias(f"bad_{band}"),
        ]

    def build_ratio_expr(metric: str, band: str, reference_band: str) -> Column:
        ratio = rate_ratio(
            f"{metric}_{band}",
            f"n_{band}",
            f"{metric}_{reference_band}",
            f"n_{reference_band}",
        )
        return F.when(
            F.least(f"n_{band}", f"n_{reference_band}") >= MIN_BAND_ROWS, ratio
        )

    return (
        add_median_approval(scored, by)
        .groupBy(*by)
        .agg(*build_count_exprs(high_risk_band), *build_count_exprs(low_risk_band))
        .select(
            *by,
            f"n_{high_risk_band}",
            f"n_{low_risk_band}",
            build_ratio_expr("approved", low_risk_band, high_risk_band).alias(
                "approval_ratio"
            ),
            build_ratio_expr("bad", high_risk_band, low_risk_band).alias(
                "default_ratio"
            ),
        )
        .withColumn("amplifies", F.expr("approval_ratio > default_ratio"))
    )


def alternative_summary(metrics: DataFrame, fairness: DataFrame) -> DataFrame:
    """Return the rounded validation AUC and KS and the minimum impact ratio per ``model_id``."""
    ranking_metrics = metrics.select(
        "model_id", *(round_half_even(x).alias(x) for x in ("auc", "ks"))
    )
    min_ratios = fairness.groupBy("model_id").agg(F.min("dir").alias("min_dir"))
    return ranking_metrics.join(min_ratios, "model_id", "left")


def alternative_verdict(model_pairs: DataFrame, summary: DataFrame) -> DataFrame:
    """Compare each pair of ``model_id`` and ``blind_id`` using their ``alternative_summary`` rows.

    The blind model is 'viable' if it improves the minimum impact ratio at a comparable AUC, else a 'trade-off'.
    """

    def select_role_metrics(role: str, join_key: str) -> DataFrame:
        metric_cols = (
            F.col(name).alias(f"{role}_{name}") for name in ("auc", "ks", "min_dir")
        )
        return summary.select(F.col("model_id").alias(join_key), *metric_cols)

    is_viable = (F.col("dir_delta") > 0) & (F.abs("auc_delta") < MAX_AUC_CHANGE)
    has_deltas = F.expr("dir_delta IS NOT NULL AND auc_delta IS NOT NULL")
    with_champion = join_groups(
        model_pairs, select_role_metrics("champion", "model_id"), ["model_id"], "left"
    )
    return (
        join_groups(
            with_champion,
            select_role_metrics("blind", "blind_id"),
            ["blind_id"],
            "left",
        )
        .withColumn("auc_delta", round_half_even(F.expr("blind_auc - champion_auc")))
        .withColumn(
            "dir_delta", round_half_even(F.expr("blind_min_dir - champion_min_dir"))
        )
        .withColumn(
            "verdict",
            F.when(has_deltas, F.when(is_viable, "viable").otherwise("trade-off")),
        )
    )


def compute_swap_sets(scored: DataFrame, model_pairs: DataFrame, key: str) -> DataFrame:
    """Summarise the decisions that differ between each ``model_id`` and its ``blind_id``, per band.

    Each model approves scores below its own median. Of the ``n`` rows scored by both, ``gained`` are
    approved only by the blind model and ``lost`` only by the champion.
    """
    decisions = add_median_approval(scored, ["model_id"])
    blind_decisions = decisions.selectExpr(
        key, "model_id AS blind_id", "approved AS blind_approved"
    )
    swap_conditions = {
        "gained": "blind_approved AND NOT approved",
        "lost": "approved AND NOT blind_approved",
    }
    return (
        decisions.join(broadcast_if_small(model_pairs), "model_id")
        .join(blind_decisions, [key, "blind_id"])
        .groupBy("model_id", "blind_id", "band")
        .agg(
            F.count("*").alias("n"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in swap_conditions.items()
            ),
            *(
                F.expr(
                    f"avg({LABEL}) FILTER (WHERE {condition}) AS {name}_default_rate"
                )
                for name, condition in swap_conditions.items()
            ),
        )
    )


def _is_eligible_band() -> Column:
    return F.col("band").isNotNull() & (F.col("n") >= MIN_BAND_ROWS)


def _approval_stats_struct() -> Column:
    """Build a struct of a band's counts that sorts by approval rate."""
    return F.expr("struct(approvals / n AS rate, approvals, n)")
