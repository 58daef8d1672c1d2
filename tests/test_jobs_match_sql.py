"""Every deterministic job matches its DuckDB reference query on tables with edge-case rows."""

import pytest

from scorewarden.plans import (
    downturn,
    downturn_sql,
    drift,
    drift_sql,
    engineering,
    engineering_sql,
    explanation,
    explanation_sql,
    fair_lending,
    fair_lending_sql,
    governance,
    governance_sql,
    intake,
    intake_sql,
    live,
    live_sql,
    monthly,
    monthly_sql,
    performance,
    performance_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
)
from scorewarden.streaming import arrivals, arrivals_sql, monitors, monitors_sql
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    intake.load_borrower_files: intake_sql.PARSED_BORROWER_LINES,
    intake.merge_outcome_reports: intake_sql.CURRENT_REPORTS,
    intake.export_decision_evidence: intake_sql.DISTINCT_DECISIONS,
    intake.score_feed_integrity: intake_sql.SCORE_FEED_INTEGRITY,
    profiling.class_balance: profiling_sql.CLASS_BALANCE,
    profiling.feature_profile: profiling_sql.FEATURE_PROFILE,
    profiling.capped_histogram: profiling_sql.CAPPED_HISTOGRAM,
    profiling.tail_clipped_histogram: profiling_sql.TAIL_CLIPPED_HISTOGRAM,
    profiling.cap_audit: profiling_sql.CAP_AUDIT,
    profiling.missingness_by_branch: profiling_sql.MISSINGNESS_BY_BRANCH,
    preparation.imputation_report: preparation_sql.IMPUTATION_REPORT,
    preparation.balanced_weights: preparation_sql.BALANCED_WEIGHTS,
    drift.quantile_edges: drift_sql.QUANTILE_EDGES,
    drift.psi_bin_shares: drift_sql.PSI_BIN_SHARES,
    drift.psi_report: drift_sql.SAMPLE_PSI,
    drift.applicant_psi_report: drift_sql.APPLICANT_PSI,
    drift.psi_by_month: drift_sql.PSI_BY_MONTH,
    drift.psi_open_and_categorical: drift_sql.OPEN_AND_CATEGORICAL_PSI,
    drift.score_psi_by_month: drift_sql.SCORE_PSI_BY_MONTH,
    drift.data_quality_by_month: drift_sql.DATA_QUALITY_BY_MONTH,
    drift.segment_drift: drift_sql.SEGMENT_DRIFT,
    engineering.standardize_inputs: engineering_sql.STANDARDIZED_INPUTS,
    engineering.yeo_johnson_transform: engineering_sql.TRANSFORMED_INPUTS,
    engineering.segment_woe_table: engineering_sql.SEGMENT_WOE,
    engineering.woe_encode_branches: engineering_sql.BRANCH_WOE,
    engineering.polynomial_terms: engineering_sql.TERM_SUMMARY,
    engineering.anova_term_selection: engineering_sql.TERM_SELECTION,
    scoring.score_applications: scoring_sql.APPLICATION_SCORES,
    scoring.out_of_time_backtest: scoring_sql.OUT_OF_TIME_BACKTEST,
    performance.benchmark_table: performance_sql.BENCHMARK_TABLE,
    performance.roc_curve: performance_sql.ROC_CURVE,
    performance.pr_curve: performance_sql.PR_CURVE,
    performance.ks_cutoff: performance_sql.KS_CUTOFF,
    performance.score_deciles: performance_sql.SCORE_DECILES,
    performance.confusion_matrix: performance_sql.CONFUSION_MATRIX,
    performance.calibration_curve: performance_sql.CALIBRATION_CURVE,
    performance.cost_optimal_cutoff: performance_sql.COST_OPTIMAL_CUTOFF,
    explanation.shap_values: explanation_sql.SCORE_BREAKDOWNS,
    explanation.shap_importance: explanation_sql.TERM_IMPORTANCE,
    explanation.shap_top_risk: explanation_sql.RISKIEST_BORROWER,
    explanation.shap_direction_check: explanation_sql.DIRECTION_CHECK,
    explanation.age_attribution_by_band: explanation_sql.AGE_ATTRIBUTION_BY_BAND,
    explanation.high_risk_reasons: explanation_sql.HIGH_RISK_REASONS,
    explanation.perturbation_deltas: explanation_sql.PERTURBATION_DELTAS,
    explanation.sensitivity_rank: explanation_sql.SENSITIVITY_RANK,
    explanation.auc_sensitivity: explanation_sql.AUC_SENSITIVITY,
    fair_lending.median_approval: fair_lending_sql.MEDIAN_APPROVAL,
    fair_lending.fairness_table: fair_lending_sql.FAIRNESS_TABLE,
    fair_lending.alternative_summary: fair_lending_sql.ALTERNATIVE_SUMMARY,
    fair_lending.alternative_verdict: fair_lending_sql.ALTERNATIVE_VERDICT,
    fair_lending.blind_swap_sets: fair_lending_sql.BLIND_SWAP_SETS,
    fair_lending.fairness_proportionality: fair_lending_sql.FAIRNESS_PROPORTIONALITY,
    fair_lending.cutoff_tradeoff: fair_lending_sql.CUTOFF_TRADEOFF,
    fair_lending.fairness_by_half_year: fair_lending_sql.FAIRNESS_BY_HALF_YEAR,
    governance.model_validation_run: governance_sql.CONTROL_CHECKLIST,
    governance.risk_tiering_run: governance_sql.RISK_TIERS,
    governance.findings_by_severity: governance_sql.FINDINGS_BY_SEVERITY,
    governance.executive_summary: governance_sql.EXECUTIVE_SUMMARY,
    governance.revalidation_queue: governance_sql.REVALIDATION_QUEUE,
    live.manual_review_routing: live_sql.REVIEW_ROUTES,
    live.metrics_by_branch: live_sql.METRICS_BY_BRANCH,
    live.performance_decay: live_sql.PERFORMANCE_DECAY,
    live.actual_vs_predicted: live_sql.ACTUAL_VS_PREDICTED,
    live.override_rate_by_month: live_sql.OVERRIDE_RATE_BY_MONTH,
    live.override_outcomes: live_sql.OVERRIDE_OUTCOMES,
    live.default_vintages: live_sql.DEFAULT_VINTAGES,
    live.early_concordance: live_sql.CENSORED_CONCORDANCE,
    profiling.input_screening: profiling_sql.INPUT_SCREENING,
    explanation.monotonicity_check: explanation_sql.MONOTONICITY,
    live.champion_lift_test: live_sql.CHAMPION_LIFT,
    drift.drift_root_causes: drift_sql.DRIFT_ROOT_CAUSES,
    live.isotonic_recalibration: live_sql.ISOTONIC_SCORES,
    explanation.shap_interactions: explanation_sql.TERM_INTERACTIONS,
    explanation.reason_code_validation: explanation_sql.REASON_TESTS,
    explanation.similar_borrower_check: explanation_sql.SIMILAR_BORROWERS,
    downturn.stress_migration: downturn_sql.SEGMENT_MIGRATION,
    fair_lending.cross_band_auc: fair_lending_sql.CROSS_BAND_AUC,
    monthly.monthly_monitoring_run: monthly_sql.MONITORING_HISTORY,
    arrivals.stream_file_intake: arrivals_sql.FILE_COUNTS,
    arrivals.stream_score_applications: arrivals_sql.SCORED_APPLICATIONS,
    monitors.stream_psi_alerts: monitors_sql.PSI_ALERTS,
    monitors.stream_daily_data_quality: monitors_sql.DAILY_DATA_QUALITY,
    monitors.stream_segment_mix: monitors_sql.SEGMENT_MIX,
    monitors.stream_override_rate: monitors_sql.SLIDING_OVERRIDE_RATE,
    monitors.stream_actual_vs_predicted: monitors_sql.MONTHLY_ACTUAL_VS_PREDICTED,
}


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "statement",
    [
        pytest.param(
            statement, id=job.__name__, marks=pytest.mark.job(job, "awkward_dir")
        )
        for job, statement in SQL_BY_JOB.items()
    ],
)
def test_job_matches_reference_sql(run, awkward_dir, statement):
    assert_same_rows(run.table, run_sql(statement, awkward_dir))
