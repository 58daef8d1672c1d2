"""Governance jobs for stages three and four: model validation, risk tiering and escalation."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import INPUTS, LABEL
from scorewarden.operators import governance, metrics
from scorewarden.operators.cleaning import assign_bands
from scorewarden.operators.fairness import fairness_table
from scorewarden.operators.frames import checkpoint, latest, create_parameter_table
from scorewarden.plans.drift import (
    psi_by_month,
    compute_sample_stability,
    write_stability_table,
)
from scorewarden.plans.fair_lending import fairness_by_half_year
from scorewarden.plans.live import quarterly_decay
from scorewarden.session import run_concurrently
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import BACKTEST_SPLITS, MATURITY_CUTOFF, Tables

_MODEL_KEYS = ["model_id"]


class ValidationResults(NamedTuple):
    """Stage-three benchmark and fairness tables, plus an evidence summary with one row per champion."""

    benchmark: DataFrame
    fairness: DataFrame
    evidence: DataFrame


def validate(
    scored: DataFrame,
    stability: Callable[[], DataFrame],
    champions: DataFrame,
    outputs: Outputs,
) -> ValidationResults:
    """Write the performance tables, fairness table and control checklist for the scored models.

    ``scored`` must include ``model_id``, ``split`` and age ``band``. ``stability`` returns the PSI of
    each model's inputs and runs concurrently with the performance and fairness computations.
    """
    validation_scores = scored.filter("split = 'validation'")

    def write_performance_tables() -> DataFrame:
        split_keys = [*_MODEL_KEYS, "split"]
        thresholds = checkpoint(metrics.build_threshold_table(scored, split_keys))
        validation_thresholds = thresholds.filter("split = 'validation'")
        outputs.tables(
            roc_curve=metrics.roc_curve(validation_thresholds, _MODEL_KEYS),
            pr_curve=metrics.pr_curve(validation_thresholds, _MODEL_KEYS),
            ks_curve=metrics.ks_curve(validation_thresholds, _MODEL_KEYS),
            confusion_matrix=metrics.confusion_matrix(validation_scores, _MODEL_KEYS),
            calibration_curve=metrics.calibration_curve(validation_scores, _MODEL_KEYS),
        )
        benchmark_metrics = metrics.benchmark_table(
            metrics.compute_model_metrics(thresholds, split_keys), _MODEL_KEYS
        )
        return outputs.report("benchmark_table", benchmark_metrics, *_MODEL_KEYS)

    benchmark, drift, fairness = run_concurrently(
        outputs.spark,
        write_performance_tables,
        stability,
        lambda: outputs.report(
            "fairness_table",
            fairness_table(validation_scores, _MODEL_KEYS),
            *_MODEL_KEYS,
            "band"
        ),
    )
    evidence = governance.champion_evidence(
        champions, benchmark, drift, fairness, INPUTS
    )
    evidence = outputs.table("champion_evidence", evidence)
    outputs.report(
        "control_checklist",
        governance.control_checklist(evidence),
        *_MODEL_KEYS,
        "control"
    )
    return ValidationResults(benchmark, fairness, evidence)


def model_validation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stage three: validate the submitted models and evaluate each champion against four controls.

    Writes the benchmark, stability and fairness reports, the curve, KS, confusion and calibration
    tables, and the ``control_checklist``. A failed control is reported and does not fail the job.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "model_validation_run", output_dir)
    validation = validate(
        _load_submitted_scores(tables),
        lambda: write_stability_table(outputs, compute_sample_stability(tables)),
        tables.champions(),
        outputs,
    )
    return governance.control_checklist(validation.evidence).drop("standard")


def risk_tiering_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stage four: sum each model's risk points and assign its risk tier.

    Writes the ``scorecard`` and ``findings`` reports.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_job(tables, "risk_tiering_run", output_dir)
    inventory = tables.read("model_inventory")
    reviews = tables.read("model_reviews")
    tiers = checkpoint(governance.assign_risk_tiers(inventory, reviews))
    findings = governance.get_open_findings(reviews).join(
        inventory, _MODEL_KEYS, "left_semi"
    )
    run_concurrently(
        spark,
        lambda: outputs.report(
            "scorecard", governance.scorecard(tiers), *_MODEL_KEYS, "dimension"
        ),
        lambda: outputs.report("findings", findings, *_MODEL_KEYS, "finding_no"),
    )
    return tiers.drop(*governance.MAX_POINTS)


def findings_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's open findings by risk category and severity."""
    reviews = Tables(spark, data_dir).read("model_reviews")
    return governance.count_findings_by_severity(governance.get_open_findings(reviews))


def executive_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per champion with its performance, drift, fairness and risk tier."""
    tables = Tables(spark, data_dir)
    summary = governance.build_validation_summary(
        _build_evidence(tables), _load_risk_tiers(tables)
    )
    outputs = Outputs.of_job(tables, "executive_summary", output_dir)
    return outputs.report("executive_summary", summary, *_MODEL_KEYS)


def publish_dossier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    attestations: str | None = None,
    justifications: str | None = None,
) -> DataFrame:
    """Publish each champion's evidence with manual attestations and justifications; see ``write_governance_report``.

    ``attestations`` and ``justifications`` are Parquet paths. An omitted path is treated as an empty table.
    """

    def read_or_empty(path: str | None, schema: str) -> DataFrame:
        return (
            spark.read.schema(schema).parquet(path)
            if path
            else create_parameter_table(spark, [], schema)
        )

    tables = Tables(spark, data_dir)
    return write_governance_report(
        tables,
        read_or_empty(
            attestations,
            "model_id bigint, control string, status string, statement string",
        ),
        read_or_empty(
            justifications, "model_id bigint, dimension string, justification string"
        ),
        Outputs.of_job(tables, "publish_dossier", output_dir),
    )


def write_governance_report(
    tables: Tables, attestations: DataFrame, justifications: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write every champion's seven-control ``checklist`` and its ``written_scorecard``.

    Returns their union: one row per model and ``item``, with ``status``, ``figure``, ``statement`` and ``tier``.
    """
    tiers = checkpoint(
        _load_risk_tiers(tables).join(tables.champions(), _MODEL_KEYS, "left_semi")
    )
    checklist = governance.build_full_checklist(
        checkpoint(_build_evidence(tables)), attestations
    )
    scorecard = governance.written_scorecard(tiers, justifications)
    checklist, scorecard = run_concurrently(
        tables.spark,
        partial(outputs.report, "checklist", checklist, *_MODEL_KEYS, "control"),
        partial(
            outputs.report, "written_scorecard", scorecard, *_MODEL_KEYS, "dimension"
        ),
    )
    items = checklist.selectExpr(
        *_MODEL_KEYS, "control AS item", "status", "evidence AS figure", "statement"
    )
    items = items.union(
        scorecard.selectExpr(
            *_MODEL_KEYS, "dimension", "NULL", "double(points)", "justification"
        )
    )
    return items.join(tiers.select(*_MODEL_KEYS, "tier"), _MODEL_KEYS)


def revalidation_queue(
    spark: SparkSession, data_dir: str, matured_before: datetime = MATURITY_CUTOFF
) -> DataFrame:
    """Rank champions for escalation by their latest monitoring triggers and risk tier."""
    tables = Tables(spark, data_dir)

    def has_population_drift() -> bool:
        latest_drift_flag = F.expr(
            "max(struct(month_start, status = 'Re-validate' AS hit)).hit"
        )
        return bool(psi_by_month(spark, data_dir).agg(latest_drift_flag).first()[0])

    def get_latest_trigger(
        trigger_col: str, history: DataFrame, period_col: str, condition: Column
    ) -> DataFrame:
        flags = history.select(*_MODEL_KEYS, period_col, condition.alias(trigger_col))
        return checkpoint(
            latest(flags, _MODEL_KEYS, [period_col, trigger_col]).drop(period_col)
        )

    has_drift, performance_triggers, fairness_triggers = run_concurrently(
        spark,
        has_population_drift,
        lambda: get_latest_trigger(
            "performance_trigger",
            quarterly_decay(tables, matured_before),
            "quarter_start",
            F.expr("auc_alert OR ks_alert"),
        ),
        lambda: get_latest_trigger(
            "fairness_trigger",
            fairness_by_half_year(spark, data_dir),
            "half_start",
            F.col("flagged"),
        ),
    )
    champions = (
        _load_risk_tiers(tables)
        .join(tables.champions(), _MODEL_KEYS, "left_semi")
        .select(*_MODEL_KEYS, "tier", F.lit(has_drift).alias("drift_trigger"))
        .join(performance_triggers, _MODEL_KEYS, "left")
        .join(fairness_triggers, _MODEL_KEYS, "left")
    )
    return governance.build_escalation_queue(
        champions, champions.drop(*_MODEL_KEYS, "tier").columns
    )


def _build_evidence(tables: Tables) -> DataFrame:
    """Compute ``champion_evidence`` from the submitted scores without writing the intermediate tables."""
    scored = _load_submitted_scores(tables)
    model_metrics, drift, fairness = run_concurrently(
        tables.spark,
        lambda: checkpoint(metrics.evaluate(scored, [*_MODEL_KEYS, "split"])),
        lambda: compute_sample_stability(tables),
        lambda: checkpoint(
            fairness_table(scored.filter("split = 'validation'"), _MODEL_KEYS)
        ),
    )
    benchmark = metrics.benchmark_table(model_metrics, _MODEL_KEYS)
    return governance.champion_evidence(
        tables.champions(), benchmark, drift, fairness, INPUTS
    )


def _load_submitted_scores(tables: Tables) -> DataFrame:
    scored = assign_bands(tables.backtest("age", splits=BACKTEST_SPLITS))
    return checkpoint(scored.select(*_MODEL_KEYS, "split", "band", "score", LABEL))


def _load_risk_tiers(tables: Tables) -> DataFrame:
    return governance.assign_risk_tiers(
        tables.read("model_inventory"), tables.read("model_reviews")
    )
