"""Compare live scores with observed outcomes: labels, performance decay and recalibration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions.numeric import logit, sigmoid
from scorewarden.functions.periods import month_start
from scorewarden.operators.frames import (
    checkpoint,
    join_groups,
    join_lookup,
    latest,
    iterate_until_converged,
)

# Alert thresholds: drops from the validation AUC and KS, and the relative error of the mean score.
MAX_AUC_DROP = 0.02
MAX_KS_DROP = 0.05
MAX_DEVIATION = 0.10

# Metric values that a production model is expected to exceed.
PERFORMANCE_THRESHOLDS = {"auc": 0.75, "ks": 0.40, "gini": 0.60}

LATEST_REPORT_SCHEMA = (
    f"application_id bigint, report_id bigint, reported_at timestamp, {LABEL} int"
)

# Tolerance so that floating-point error cannot push a difference that equals a threshold over it.
_EPSILON = 1e-14

_SHIFT_TOLERANCE = 1e-10
_MAX_SHIFT_ITERATIONS = 100


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each application. Its label is NULL if the bureau withdrew it."""
    reports = reports.select("application_id", "report_id", "reported_at", LABEL)
    return latest(reports, ["application_id"], ["reported_at", "report_id"])


def get_current_labels(reports: DataFrame) -> DataFrame:
    """Return each application's latest label, omitting applications where it is NULL."""
    return (
        latest_reports(reports)
        .select("application_id", LABEL)
        .filter(F.col(LABEL).isNotNull())
    )


def compute_default_vintages(
    applications: DataFrame, reports: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each cohort's size ``n`` and cumulative default rate at every ``months_on_book`` with defaults.

    Months are calendar months from ``applied_at`` to the latest report, if that report indicates default.
    """
    defaults = latest_reports(reports).filter(F.col(LABEL) == 1)
    months = F.months_between(
        month_start("reported_at"), month_start("applied_at")
    ).cast("int")
    cohort_window = Window.partitionBy(*by)
    cumulative_defaults = F.sum("defaults").over(
        cohort_window.orderBy("months_on_book")
    )
    return (
        applications.join(defaults, "application_id", "left")
        .groupBy(*by, months.alias("months_on_book"))
        .agg(F.count("*").alias("n"), F.count(LABEL).alias("defaults"))
        .withColumn("n", F.sum("n").over(cohort_window))
        .withColumn("cumulative_rate", cumulative_defaults / F.col("n"))
        .filter("defaults > 0")
    )


def meets_standard() -> Column:
    """Return whether a row's metrics exceed all ``PERFORMANCE_THRESHOLDS``; false if any is NULL."""
    return F.expr(
        " AND ".join(
            f"({name} > {minimum}D) IS TRUE"
            for name, minimum in PERFORMANCE_THRESHOLDS.items()
        )
    )


def needs_recalibration(predicted: Column, actual: Column) -> Column:
    """Return whether the default rate's relative deviation from the mean score exceeds ``MAX_DEVIATION``."""
    return F.abs(actual - predicted) > predicted * (MAX_DEVIATION + _EPSILON)


def compare_actual_vs_predicted(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare each group's mean score with its observed default rate."""
    rates = scored.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg("score").alias("predicted_rate"),
        F.avg(LABEL).alias("actual_rate"),
    )
    predicted = F.col("predicted_rate")
    actual = F.col("actual_rate")
    return rates.withColumns(
        {
            "deviation": F.try_divide(actual - predicted, predicted),
            "recalibrate": needs_recalibration(predicted, actual),
        }
    )


def performance_decay(
    live_metrics: DataFrame, validation_metrics: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the degradation of ``live_metrics`` from the model's ``validation_metrics``, with alert flags."""
    baseline = validation_metrics.select(
        *by, F.struct("auc", "ks", "brier").alias("validated")
    )
    return (
        join_groups(live_metrics, baseline, by, "left")
        .selectExpr(
            "* EXCEPT (validated)",
            "validated.auc - auc AS auc_drop",
            "validated.ks - ks AS ks_drop",
            "brier - validated.brier AS brier_rise",
        )
        .withColumns(
            {
                "auc_alert": _exceeds("auc_drop", MAX_AUC_DROP),
                "ks_alert": _exceeds("ks_drop", MAX_KS_DROP),
                "brier_worse": _exceeds("brier_rise", 0.0),
            }
        )
    )


def recalibrate(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Solve for the ``odds_factor`` that makes each group's mean score equal its default rate.

    Multiplying all odds by one factor preserves the ranking. Scores of exactly 0 or 1 have no finite
    log-odds and are excluded. All groups are solved together by Newton's method on the log of the
    factor, falling back to bisection whenever a step leaves the interval that brackets the root.
    """
    valid_scores = scored.filter("score > 0 AND score < 1")
    log_odds_df = checkpoint(
        valid_scores.select(
            *by, "score", logit(F.col("score")).alias("log_odds"), LABEL
        )
    )
    target_logit = logit(F.col("default_rate"))
    initial_state = (
        log_odds_df.groupBy(*by)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"avg({LABEL}) AS default_rate"),
            F.expr("avg(score) AS mean_score"),
            F.expr(f"avg(pow(score - {LABEL}, 2)) AS brier_before"),
            F.expr("max(log_odds) AS low"),
            F.expr("min(log_odds) AS high"),
        )
        .withColumns(
            {
                "low": target_logit - F.col("low") - 1,
                "high": target_logit - F.col("high") + 1,
                "shift": target_logit - logit(F.col("mean_score")),
                "brier_after": F.lit(None).cast("double"),
                "done": target_logit.isNull(),
            }
        )
    )

    def update_shift(active_groups: DataFrame, active_count: int) -> DataFrame:
        mean, shift = F.col("mean"), F.col("shift")
        newton_shift = shift + (target_logit - logit(mean)) * F.try_divide(
            mean * (1 - mean), F.col("slope")
        )
        next_shift = F.expr("IF(newton BETWEEN low AND high, newton, (low + high) / 2)")
        return (
            join_lookup(log_odds_df, active_groups, by, size=active_count)
            .withColumn("adjusted", sigmoid(F.col("log_odds") + shift))
            .groupBy(active_groups.drop("brier_after").columns)
            .agg(
                F.expr("avg(adjusted) AS mean"),
                F.expr("avg(adjusted * (1 - adjusted)) AS slope"),
                F.expr(f"avg(pow(adjusted - {LABEL}, 2)) AS brier_after"),
            )
            .withColumns(
                {
                    "low": F.expr("IF(mean < default_rate, shift, low)"),
                    "high": F.expr("IF(mean < default_rate, high, shift)"),
                    "newton": newton_shift,
                }
            )
            .withColumns(
                {
                    "shift": next_shift,
                    "done": F.abs(next_shift - shift) < _SHIFT_TOLERANCE,
                }
            )
        )

    return iterate_until_converged(
        initial_state, update_shift, _MAX_SHIFT_ITERATIONS
    ).select(
        *by,
        "n",
        "default_rate",
        "mean_score",
        F.exp("shift").alias("odds_factor"),
        "brier_before",
        "brier_after",
    )


def _exceeds(change_col: str, threshold: float) -> Column:
    return F.coalesce(F.col(change_col) > threshold + _EPSILON, F.lit(False))
