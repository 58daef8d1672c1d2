"""Jobs on the live score and decision logs: routing, performance, calibration and overrides."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions.periods import month_start, quarter_start
from scorewarden.operators import (
    comparison,
    cutoffs,
    isotonic,
    metrics,
    monitoring,
    outcomes,
    survival,
)
from scorewarden.operators.frames import broadcast_if_small, checkpoint
from scorewarden.session import run_concurrently
from scorewarden.sources.batches import UpsertTable
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import MATURITY_CUTOFF, Tables

_MODEL_KEYS = ["model_id"]
_MODEL_MONTH_KEYS = ["model_id", "month_start"]
_MODEL_QUARTER_KEYS = ["model_id", "quarter_start"]

_DECAY_SCHEMA = """
    model_id bigint, quarter_start date, n bigint, auc double, ks double, brier double, auc_drop double,
    ks_drop double, brier_rise double, auc_alert boolean, ks_alert boolean, brier_worse boolean"""


def manual_review_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each live score, writing borderline and invalid scores to ``review_queue``."""
    tables = Tables(spark, data_dir)
    live_scores = (
        tables.read("score_log")
        .select("application_id", "model_id", "score")
        .distinct()
    )
    validation_scores = checkpoint(
        tables.submitted_scores().select("model_id", "score")
    )
    routed = cutoffs.route_for_review(live_scores, validation_scores, _MODEL_KEYS)
    outputs = Outputs.of_job(tables, "manual_review_routing", output_dir)
    outputs.table("review_queue", routed.filter("route = 'review'"))
    return routed.drop("score")


def approx_approval_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's approximate monthly median score and the exact approval count at that threshold."""
    live_scores = (
        Tables(spark, data_dir)
        .live_scores()
        .withColumn("month_start", month_start("scored_at"))
    )
    scores = checkpoint(live_scores.select(*_MODEL_MONTH_KEYS, "score"))
    return cutoffs.approx_median_approval(scores, _MODEL_MONTH_KEYS)


def metrics_by_branch(
    spark: SparkSession, data_dir: str, matured_before: datetime = MATURITY_CUTOFF
) -> DataFrame:
    """Compute exact AUC, Gini, KS and Brier score per model and branch on matured scores."""
    scored = Tables(spark, data_dir).matured_scores("branch_id", before=matured_before)
    return metrics.evaluate(scored, ["model_id", "branch_id"]).select(
        "model_id", "branch_id", "n", "defaulters", "auc", "gini", "ks", "brier"
    )


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, matured_before: datetime = MATURITY_CUTOFF
) -> DataFrame:
    """Estimate each model's matured AUC and KS to within 0.002, without sorting the scores."""
    scored = Tables(spark, data_dir).matured_scores(before=matured_before)
    return metrics.approx_ranking_metrics(scored, _MODEL_KEYS)


def champion_lift_test(
    spark: SparkSession, data_dir: str, matured_before: datetime = MATURITY_CUTOFF
) -> DataFrame:
    """Test whether each champion's AUC lift over its baseline is significant and justifies its complexity.

    Runs a paired DeLong test on the matured applications scored by both models.
    """
    tables = Tables(spark, data_dir)
    champions = tables.champions()
    scored = checkpoint(tables.matured_scores(before=matured_before).drop("scored_at"))
    baselines = scored.selectExpr(
        "application_id", "model_id AS baseline_id", "score AS baseline_score"
    )
    paired = scored.join(broadcast_if_small(champions), _MODEL_KEYS).join(
        baselines, ["application_id", "baseline_id"]
    )
    test_results = comparison.run_delong_test(
        paired.withColumnRenamed("score", "champion_score"), _MODEL_KEYS
    )
    return (
        champions.join(test_results, _MODEL_KEYS, "left")
        .fillna(0, ["n", "defaulters"])
        .fillna(False)
    )


def performance_decay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    matured_before: datetime = MATURITY_CUTOFF,
) -> DataFrame:
    """Compare each model's quarterly AUC, KS and Brier score with its validation metrics.

    ``decay_history`` stores the results by quarter. A rerun replaces all quarters that start before the cutoff,
    dropping any whose labels were withdrawn. Later quarters are preserved, and an interrupted run changes nothing.
    The history is then exported to ``performance_decay/current`` so that any Parquet reader can load it.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "performance_decay", output_dir)
    decay = checkpoint(quarterly_decay(tables, matured_before))
    last_matured_date = (matured_before - timedelta.resolution).astimezone(UTC).date()
    history = decay_history(outputs)
    history.replace(F.col("quarter_start") <= last_matured_date, decay)
    outputs.table("performance_decay/current", history.read())
    return decay


def decay_history(outputs: Outputs) -> UpsertTable:
    """Return the history table for ``performance_decay``, with one row per model and quarter.

    Migrates any legacy history stored under ``performance_decay``, including all its snapshots.
    """
    history, legacy_history = (
        UpsertTable(
            outputs,
            name,
            _DECAY_SCHEMA,
            lambda df: df.orderBy("quarter_start", *_MODEL_KEYS),
        )
        for name in ("decay_history", "performance_decay")
    )
    for batch_id in range(history.next_batch(), legacy_history.next_batch()):
        history.replace(F.lit(True), legacy_history.read(before=batch_id + 1))
    return history


def quarterly_decay(tables: Tables, matured_before: datetime) -> DataFrame:
    """Compute matured metrics per model and quarter, with their degradation since validation and alert flags."""
    live_metrics, validation_metrics = run_concurrently(
        tables.spark,
        lambda: metrics.evaluate(
            _get_quarterly_scores(tables, matured_before), _MODEL_QUARTER_KEYS
        ),
        lambda: metrics.evaluate(tables.backtest(), _MODEL_KEYS),
    )
    live_metrics = live_metrics.select(*_MODEL_QUARTER_KEYS, "n", "auc", "ks", "brier")
    return outcomes.performance_decay(live_metrics, validation_metrics, _MODEL_KEYS)


def early_concordance(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute each model's quarterly concordance index from time to default, without waiting two years for labels.

    Uses outcomes reported up to ``as_of``, or all reports if it is omitted. Only compare quarters with
    similar ``months`` on book.
    """
    tables = Tables(spark, data_dir)
    reports = tables.read("outcome_reports")
    until = (
        reports.select(F.max("reported_at")).scalar() if as_of is None else F.lit(as_of)
    )
    scores = tables.live_scores().withColumn(
        "quarter_start", quarter_start("scored_at")
    )
    durations = checkpoint(
        survival.compute_survival_durations(scores, reports, until).drop(
            "application_id", "scored_at"
        )
    )
    concordance = survival.concordance(durations, _MODEL_QUARTER_KEYS)
    return survival.kaplan_meier(durations, _MODEL_QUARTER_KEYS).join(
        concordance, _MODEL_QUARTER_KEYS
    )


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, matured_before: datetime = MATURITY_CUTOFF
) -> DataFrame:
    """Flag quarters in which the actual default rate deviates from a model's prediction by more than 10%."""
    scored = _get_quarterly_scores(Tables(spark, data_dir), matured_before)
    return outcomes.compare_actual_vs_predicted(scored, _MODEL_QUARTER_KEYS)


def recalibrate_scores(
    spark: SparkSession, data_dir: str, matured_before: datetime = MATURITY_CUTOFF
) -> DataFrame:
    """Find the odds factor that aligns each model's mean score with its observed default rate."""
    return outcomes.recalibrate(
        Tables(spark, data_dir).matured_scores(before=matured_before), _MODEL_KEYS
    )


def isotonic_recalibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    matured_before: datetime = MATURITY_CUTOFF,
) -> DataFrame:
    """Fit an isotonic regression per model on matured outcomes and use it to recalibrate all scores.

    Writes the fitted steps to ``calibration_map`` and the in-sample Brier scores to the ``brier_scores`` report.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "isotonic_recalibration", output_dir)
    in_fit = F.col(LABEL).isNotNull() & (F.col("scored_at") < matured_before)
    live_scores = tables.live_scores().join(tables.labels(), "application_id", "left")
    live_scores = checkpoint(live_scores.withColumn("in_fit", in_fit).drop("scored_at"))
    steps = outputs.table(
        "calibration_map",
        isotonic.fit_isotonic_steps(live_scores.filter("in_fit"), _MODEL_KEYS),
    )
    calibrated = isotonic.calibrate(live_scores, steps, _MODEL_KEYS)
    outputs.report(
        "brier_scores",
        isotonic.compare_brier_scores(calibrated.filter("in_fit"), _MODEL_KEYS),
        *_MODEL_KEYS,
    )
    return calibrated.drop(LABEL)


def override_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly manual override rate, counts by direction and month-over-month trend."""
    decisions = Tables(spark, data_dir).decisions()
    monthly = decisions.withColumn("month_start", month_start("decided_at"))
    return monitoring.add_override_trend(
        monitoring.count_overrides(monthly, _MODEL_MONTH_KEYS), _MODEL_KEYS
    )


def override_outcomes(
    spark: SparkSession, data_dir: str, matured_before: datetime = MATURITY_CUTOFF
) -> DataFrame:
    """Compute matured default rates by model decision and final decision to evaluate overrides."""
    tables = Tables(spark, data_dir)
    matured_decisions = tables.decisions("application_id").filter(
        F.col("decided_at") < matured_before
    )
    return (
        monitoring.get_valid_decisions(matured_decisions)
        .groupBy("application_id", "model_id", "model_decision", "final_decision")
        .count()
        .join(tables.labels(), "application_id")
        .groupBy("model_id", "model_decision", "final_decision")
        .agg(
            F.expr("sum(count) AS n"),
            F.expr(f"sum(count * {LABEL}) / sum(count) AS default_rate"),
        )
    )


def default_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative default rates per quarterly application vintage to show when labels mature."""
    tables = Tables(spark, data_dir)
    cohorts = tables.applications("applied_at").withColumn(
        "vintage", quarter_start("applied_at")
    )
    return outcomes.compute_default_vintages(
        cohorts, tables.read("outcome_reports"), ["vintage"]
    )


def _get_quarterly_scores(tables: Tables, matured_before: datetime) -> DataFrame:
    matured_scores = tables.matured_scores(before=matured_before)
    return matured_scores.withColumn("quarter_start", quarter_start("scored_at"))
