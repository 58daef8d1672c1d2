"""Tests against hand-computed results, including boundary values at each rule's threshold."""

from datetime import UTC, date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from scorewarden.features import Cap
from scorewarden.operators import (
    attribution,
    cleaning,
    comparison,
    cutoffs,
    fairness,
    governance,
    metrics,
    monitoring,
    outcomes,
    profile,
    sensitivity,
    terms,
    weights,
)
from scorewarden.operators.trees import Node, TreeEnsemble
from scorewarden.plans import live, preparation
from scorewarden.plans.governance import publish_dossier
from tests.support import create_df_from_columns, pairwise_auc, read_report, to_pandas

# Reports on precomputed attributions only use the ensemble's term names.
TERMS = ["age", "income", "age*income"]
ENSEMBLE = TreeEnsemble([[Node(term, 0.0, 1, 2, None, 2)] for term in TERMS], TERMS)


def lines(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def create_single_model_df(spark, **columns):
    return create_df_from_columns(
        spark, model_id=[1] * len(next(iter(columns.values()))), **columns
    )


def test_class_balance_counts_per_split_and_overall(spark):
    df = create_df_from_columns(
        spark, split=["train"] * 3 + ["validation"], defaulted=[1, 0, 0, 1]
    )
    expected = [
        ("all", 4, 2, 2, 0.5),
        ("train", 3, 1, 2, 1 / 3),
        ("validation", 1, 1, 0, 1),
    ]
    assert lines(profile.class_balance(df)) == expected


def test_histogram_clips_outliers_to_last_bin_and_reports_unclipped_mean(spark):
    df = create_df_from_columns(spark, x=[0.0, 1.0, 2.0, 4.0, 93.0])
    histogram_df = profile.compute_clipped_histogram(df, ["x"], bins=2, percentile=75)
    assert lines(histogram_df, "bin_no", "n", "mean", "median") == [
        (1, 2, 20, 2),
        (2, 3, 20, 2),
    ]


def test_cap_audit_does_not_count_value_at_cap_as_hit(spark):
    df = create_df_from_columns(
        spark,
        x=[17.0, 18.0, 100.0, 101.0, float("nan")],
        y=[1.0, 5.0, None, None, None],
    )
    audit_df = cleaning.cap_audit(df, {"x": Cap(18, 100), "y": Cap(upper=5)})
    assert lines(audit_df) == [
        ("x", 4, 1, 1, 101, 100, True),
        ("y", 2, 0, 0, 5, 5, False),
    ]


def test_polynomial_features_returns_inputs_and_products_in_order(spark):
    expanded_df = terms.polynomial_features(
        create_df_from_columns(spark, a=[2.0], b=[-3.0]),
        terms.polynomial_terms(["a", "b"]),
        [],
    )
    assert list(expanded_df.first().asDict().items()) == [
        ("a", 2),
        ("b", -3),
        ("a*a", 4),
        ("a*b", -6),
        ("b*b", 9),
    ]


def test_weights_balance_each_portfolio_with_custom_label_column(spark):
    df = create_df_from_columns(spark, portfolio=[*"aaaab"], bad=[1, 0, 0, 0, 0])
    weighted_df = weights.add_balanced_weights(
        df, ["portfolio"], label="bad"
    ).distinct()
    assert lines(weighted_df) == [("a", 0, 2 / 3), ("a", 1, 2), ("b", 0, 1)]


def test_pr_curve_starts_at_precision_one_and_recall_zero(spark):
    scored_df = create_single_model_df(
        spark, score=[0.9, 0.5, 0.5, 0.1], defaulted=[0, 1, 1, 0]
    )
    curve_df = metrics.pr_curve(
        metrics.build_threshold_table(scored_df, ["model_id"]), ["model_id"]
    ).drop("model_id")
    assert lines(curve_df) == [
        (0, None, 1, 0, 0.5),
        (1, 0.9, 0, 0, 0.5),
        (2, 0.5, 2 / 3, 1, 0.5),
        (3, 0.1, 0.5, 1, 0.5),
    ]


def test_calibration_bins_are_closed_on_the_right(spark):
    scored_df = create_df_from_columns(
        spark, risk=[0.0, 0.1, 0.3, 0.31, 1.0], bad=[0, 1, 0, 1, 1]
    )
    curve_df = metrics.calibration_curve(scored_df, [], score="risk", label="bad")
    assert sorted(lines(curve_df)) == [
        (1, 2, 0.05, 0.5),
        (3, 1, 0.3, 0),
        (4, 1, 0.31, 1),
        (10, 1, 1, 1),
    ]


def test_tied_scores_are_assigned_to_midrank_decile(spark):
    scored_df = create_single_model_df(
        spark, score=[0.9, *[0.5] * 7, 0.2, 0.1], defaulted=[1, *[0] * 7, 1, 1]
    )
    deciles_df = metrics.compute_score_deciles(
        metrics.build_threshold_table(scored_df, ["model_id"]), ["model_id"]
    )
    expected = [
        (1, 1, 1 / 3, False),
        (5, 7, 1 / 3, False),
        (9, 1, 2 / 3, True),
        (10, 1, 1, False),
    ]
    assert sorted(lines(deciles_df, "decile", "n", "captured", "inversion")) == expected


def test_cost_optimal_cutoff_breaks_ties_by_higher_approval_rate(spark):
    scored_df = create_single_model_df(
        spark, score=[0.9, 0.7, 0.6, 0.5, 0.1], defaulted=[1, 0, 0, 1, 0]
    )
    cutoff_df = cutoffs.find_cost_optimal_cutoff(
        metrics.build_threshold_table(scored_df, ["model_id"]), ["model_id"], 2, 1
    )
    assert lines(cutoff_df) == [(1, 0.9, 2, 1, 0, 0.8)]


@pytest.fixture(scope="module")
def banded(spark):
    """Scores by age band, with 12/30 young, 15/30 senior and 0/29 middle-aged rows below the median of 0.5."""
    scores = [0.1] * 12 + [0.5] * 18 + [0.1] * 15 + [0.5] * 15 + [0.9] * 29
    defaulted = [1] * 5 + [0] * 25 + [1] * 4 + [0] * 55
    return create_single_model_df(
        spark,
        band=["young"] * 30 + ["senior"] * 30 + ["middle"] * 29,
        score=scores,
        defaulted=defaulted,
    )


def test_approval_parity_passes_at_exactly_four_fifths_and_excludes_small_bands(banded):
    parity_df = fairness.compute_approval_parity(banded, ["model_id"])
    assert lines(parity_df) == [
        (1, "senior", 30, 0.5, 1, False),
        (1, "young", 30, 0.4, 0.8, False),
    ]


def test_only_scores_strictly_below_cutoff_are_approved(banded):
    tradeoff_df = fairness.compute_cutoff_tradeoff(banded, ["model_id"], [10, 50])
    assert lines(tradeoff_df) == [
        (1, 10, 0.1, 0, None, None),
        (1, 50, 0.5, 27 / 89, 1 / 3, 0.8),
    ]


def test_approval_gap_equal_to_default_gap_is_not_flagged_as_amplification(banded):
    assert lines(fairness.check_proportionality(banded, ["model_id"])) == [
        (1, 30, 30, 1.25, 1.25, False)
    ]


def test_swap_sets_contain_rows_approved_by_only_one_model(spark):
    scores = [0.1, 0.5, 0.9, 0.5, 0.1, 0.9]
    scored_df = create_df_from_columns(
        spark,
        model_id=[1] * 3 + [2] * 3,
        id=[1, 2, 3] * 2,
        score=scores,
        defaulted=[0, 1, 0] * 2,
    )
    swap_sets_df = fairness.compute_swap_sets(
        scored_df.withColumn("band", F.lit("young")),
        create_single_model_df(spark, blind_id=[2]),
        "id",
    )
    assert lines(swap_sets_df) == [(1, 2, "young", 3, 1, 1, 1, 0)]


@pytest.fixture(scope="module")
def explained(spark):
    values = [[1.0, 1.0, 5.0], [2.0, 2.0, 5.0]]
    attributions = [[2.0, 0.0, 2.0], [-4.0, 1.0, -4.0]]
    return create_df_from_columns(
        spark, id=[1, 2], term_values=values, attributions=attributions
    )


def test_importance_is_mean_absolute_attribution_with_ties_in_term_order(explained):
    effects_df = attribution.compute_term_effects(explained, ENSEMBLE)
    assert lines(attribution.rank_shap_importance(effects_df, top=2)) == [
        (1, "age", 3, -1),
        (2, "age*income", 3, None),
    ]
    verdicts_df = attribution.check_effect_directions(
        effects_df, {"age": -1, "income": -1, "late_90": 1}
    )
    expected = [
        ("age", "confirmed"),
        ("income", "contradicted"),
        ("late_90", "unknown"),
    ]
    assert lines(verdicts_df, "feature", "verdict") == expected


def test_feature_effect_includes_interaction_terms(explained):
    assert lines(
        attribution.compute_feature_effect(explained, ENSEMBLE, "age", [])
    ) == [(2, -2, 6, 0.5)]


def test_top_reasons_include_only_positive_attributions(explained):
    reasons_df = attribution.get_top_reasons(explained, ENSEMBLE, 3)
    assert lines(reasons_df) == [
        (1, 1, "age", 2),
        (1, 2, "age*income", 2),
        (2, 1, "income", 1),
    ]


def test_auc_sensitivity_matches_full_rescoring(spark):
    pdf = pd.DataFrame(
        {"a": [0.0, 10, 10, 20, 30, 0, 5], "b": [11.0, 0, 1, 9, 0, 27, 5], "c": 0.0}
    )
    pdf["defaulted"] = [1, 0, 1, 0, 1, 0, 0]
    scorer = lambda df: df.withColumn(
        "score", F.expr("double(floor(a + b + c + 0.5D))")
    )
    results = sensitivity.compute_auc_sensitivity(
        create_df_from_columns(spark, **pdf), scorer, ["a", "b", "c"]
    ).collect()
    assert len(results) == 3
    for row in results:
        scores = (
            (pdf.a + pdf.b + perturbation * pdf[row.feature] + 0.5) // 1
            for perturbation in (0, 0.1, -0.1)
        )
        assert row[1:4] == approx(
            [pairwise_auc(pdf.defaulted, score) for score in scores]
        )


def test_monotonicity_check_counts_violations_of_expected_direction(spark):
    input_df = create_df_from_columns(
        spark,
        id=range(10),
        x=[1.0] * 5 + [2.0] * 4 + [3.0],
        slope=[1.0] * 7 + [0.0, -1.0, -1e-10],
    )
    output_exprs = {
        "log_odds": "x * slope",
        "tree_score": "x / 4",
        "segment_id": "int(x > 2)",
    }
    scorer = lambda df: df.withColumns(
        {name: F.expr(expr) for name, expr in output_exprs.items()}
    )
    expected = [
        ("x", 1, 1, 0.25, None, None, None),
        ("x", 2, 2, 0.5, 1, 0, 0),
        ("x", 3, 3, 0.75, 1, 10, 1),
    ]
    assert (
        lines(sensitivity.check_monotonicity(input_df, scorer, {"x": 1}, "id"))
        == expected
    )


def test_screening_handles_reversed_and_missing_scores(spark):
    df = create_df_from_columns(
        spark,
        x=[-5.0, 7.0, 7.0, None],
        gaps=[float("nan")] * 4,
        flag=[True, True, False, True],
    )
    actual = lines(comparison.screen_scores(df, ["x", "gaps"], ["flag"]))
    assert actual == [
        ("gaps", "flag", 0, 0, *[None] * 5),
        ("x", "flag", 3, 2, 0.25, -0.5, 0, 0.5, approx(7 / 12)),
    ]


def test_delong_standard_error_of_auc_lift_uses_placement_values(spark):
    # Placement values differ by 1/4 and 1/2 for defaulters, and by 3/4 and 0 for non-defaulters.
    paired_df = create_single_model_df(
        spark,
        defaulted=[1, 1, 0, 0],
        champion_score=[0.9, 0.8, 0.2, 0.1],
        baseline_score=[0.6, 0.4, 0.6, 0.1],
    )
    expected = [(1, 4, 2, 1, 0.625, 0.375, approx(10**0.5 / 8), False, True)]
    assert lines(comparison.run_delong_test(paired_df, ["model_id"])) == expected
    small_sample_result_df = comparison.run_delong_test(
        paired_df.where("champion_score < 0.9"), ["model_id"]
    )
    assert lines(small_sample_result_df) == [
        (1, 3, 1, None, None, None, None, False, False)
    ]


def test_data_quality_does_not_alert_on_rate_change_at_threshold(spark):
    baseline_df = create_df_from_columns(
        spark, feature=["x"], n=[100], missing_n=[15], cap_hits=[0]
    )
    monthly_df = create_df_from_columns(
        spark,
        month=[1, 2, 3],
        feature=["x"] * 3,
        n=[100] * 3,
        missing_n=[20, 9, 15],
        cap_hits=[5, 0, 6],
    )
    expected = [(1, False), (2, True), (3, True)]
    assert (
        lines(
            monitoring.data_quality(monthly_df, baseline_df, ["month"]),
            "month",
            "alert",
        )
        == expected
    )


def test_override_trend_is_null_after_month_without_decisions(spark):
    months = [
        date(2023, 11, 1),
        date(2023, 12, 1),
        date(2024, 1, 1),
        date(2024, 2, 1),
        date(2024, 4, 1),
    ]
    counts_df = create_single_model_df(
        spark,
        month_start=months,
        n=[10, 20, 10, 10, 10],
        to_approve=[1, 2, 1, 0, 5],
        to_decline=[0, 0, 1, 0, 0],
    )
    trend_df = monitoring.add_override_trend(counts_df, ["model_id"]).orderBy(
        "month_start"
    )
    assert [row.trend for row in trend_df.collect()] == [
        None,
        "flat",
        "up",
        "down",
        None,
    ]


def test_performance_decay_does_not_alert_on_drop_at_threshold(spark):
    quarterly_df = create_single_model_df(
        spark,
        quarter=[1, 2],
        auc=[0.78, 0.7799],
        ks=[0.45, 0.4499],
        brier=[0.1, 0.1001],
    )
    decay_df = outcomes.performance_decay(
        quarterly_df,
        create_single_model_df(spark, auc=[0.8], ks=[0.5], brier=[0.1]),
        ["model_id"],
    )
    assert lines(decay_df, "quarter", "auc_alert", "ks_alert", "brier_worse") == [
        (1, *[False] * 3),
        (2, *[True] * 3),
    ]


def test_deviation_of_exactly_ten_percent_does_not_trigger_recalibration(spark):
    defaulted = [
        int(i < default_count) for default_count in (11, 9, 8, 1) for i in range(20)
    ]
    scored_df = create_df_from_columns(
        spark,
        quarter=sorted([1, 2, 3, 4] * 20),
        score=[0.5] * 60 + [0.0] * 20,
        defaulted=defaulted,
    )
    actual = lines(
        outcomes.compare_actual_vs_predicted(scored_df, ["quarter"]),
        "quarter",
        "deviation",
        "recalibrate",
    )
    assert actual == [
        (1, approx(0.1), False),
        (2, approx(-0.1), False),
        (3, approx(-0.2), True),
        (4, None, True),
    ]


def utc_datetime(month, day=1):
    return datetime(2024, month, day, tzinfo=UTC)


@pytest.fixture(scope="module")
def reports(spark):
    """Outcome reports where applications 1 and 2 default, 3 has its default corrected, and 4 has it withdrawn."""
    timestamps = [
        utc_datetime(2),
        utc_datetime(4),
        utc_datetime(2),
        utc_datetime(3),
        utc_datetime(2),
        utc_datetime(3),
    ]
    df = create_df_from_columns(
        spark,
        report_id=range(6),
        application_id=[1, 2, 3, 3, 4, 4],
        reported_at=timestamps,
        defaulted=[1, 1, 1, 0, 1, None],
    )
    return df.withColumn("defaulted", F.col("defaulted").cast("int"))


def test_vintages_count_calendar_months_and_only_current_defaults(spark, reports):
    applications_df = create_df_from_columns(
        spark,
        application_id=range(1, 6),
        vintage=[1] * 5,
        applied_at=[utc_datetime(1, 31)] * 5,
    )
    expected = [(1, 1, 5, 1, 0.2), (1, 3, 5, 1, 0.4)]
    assert (
        lines(outcomes.compute_default_vintages(applications_df, reports, ["vintage"]))
        == expected
    )


def test_override_outcomes_count_each_valid_matured_decision_once(
    spark, reports, tmp_path
):
    create_single_model_df(
        spark,
        decision_id=[1, 1, 2, 3, 4, 5],
        application_id=[1, 1, 3, 2, 2, 4],
        decided_at=[
            utc_datetime(1),
            utc_datetime(1),
            utc_datetime(6, 30),
            utc_datetime(7),
            utc_datetime(1),
            utc_datetime(1),
        ],
        model_decision=["decline"] * 6,
        final_decision=[
            " Approve",
            " Approve",
            "approve",
            "approve",
            "withdrawn",
            "approve",
        ],
    ).write.parquet(str(tmp_path / "credit_decisions.parquet"))
    reports.write.parquet(str(tmp_path / "outcome_reports.parquet"))
    assert lines(live.override_outcomes(spark, tmp_path)) == [
        (1, "decline", "approve", 2, 0.5)
    ]


def test_only_findings_from_latest_review_are_counted(spark):
    def make_findings(*severities):
        return [
            None,
            *({"category": "Data", "severity": severity} for severity in severities),
        ]

    reviews_df = create_single_model_df(
        spark,
        review_id=[9, 1, 2],
        reviewed_at=[utc_datetime(1), utc_datetime(2), utc_datetime(2)],
        findings=[
            make_findings("High"),
            make_findings("High"),
            make_findings(" MEDIUM ", "Low", "Low", "Critical", None),
        ],
    )
    assert lines(
        governance.count_findings_by_severity(governance.get_open_findings(reviews_df))
    ) == [(1, "Data", 5, 0, 1, 2, 2, 2)]


def test_summary_reports_top_three_drifted_features_and_min_impact_ratio_of_both_models(
    spark,
):
    benchmark_df = create_df_from_columns(
        spark,
        model_id=[1, 2],
        auc=[0.9, 0.8],
        ks=[0.6, 0.5],
        gini=[0.8, 0.6],
        auc_gap=[0.0, 0.0],
    )
    drift_df = create_single_model_df(
        spark, feature=[*"abcde"], psi=[0.10004, 0.2, 0.3, 0.2, 0.1001]
    )
    impact_ratios_df = create_df_from_columns(
        spark, model_id=[1, 2, 3], dir=[0.9, 0.8, 0.1]
    )
    evidence_df = governance.champion_evidence(
        create_single_model_df(spark, baseline_id=[2]),
        benchmark_df,
        drift_df,
        impact_ratios_df,
        "abcde",
    )
    summary_df = governance.build_validation_summary(
        evidence_df, create_single_model_df(spark, total_points=[50], tier=[2])
    )
    assert lines(summary_df) == [
        (1, 0.9, 0.6, 0.8, 0.8, 0.5, 0.6, 4, "c, b, d", 0.8, False, 50, 2)
    ]


def test_escalation_queue_is_ordered_by_triggers_then_tier_then_model_id(spark):
    models_df = create_df_from_columns(
        spark,
        model_id=[1, 2, 3, 4, 5],
        tier=[None, 2, 1, 3, 2],
        drift=[False, None, False, True, False],
    )
    queue_df = governance.build_escalation_queue(models_df, ["drift"]).orderBy("place")
    assert [row.model_id for row in queue_df.collect()] == [4, 3, 2, 5, 1]


def test_withdrawn_attestation_is_removed_from_dossier(spark, small_dir, tmp_path):
    text = 'Signed off, "in full",\nby the committee'
    model_id = int(
        pd.read_parquet(f"{small_dir}/model_inventory.parquet")
        .dropna(subset="baseline_id")
        .model_id.min()
    )
    record = {
        "control": "governance",
        "status": "Pass",
        "statement": text,
        "dimension": "regulatory",
        "justification": text,
    }
    pd.DataFrame([{"model_id": model_id, **record}] * 2).to_parquet(
        path := str(tmp_path / "given.parquet")
    )

    def publish_and_read_attestation(attestations_path):
        dossier_df = publish_dossier(
            spark, small_dir, tmp_path, attestations_path, justifications=path
        )
        assert dossier_df.where(F.col("model_id") == model_id).count() == 11
        checklist_pdf = read_report(tmp_path / "checklist").query(
            "attested and control == 'governance'"
        )
        return (
            checklist_pdf.fillna("")
            .set_index("model_id")
            .loc[model_id, ["status", "statement"]]
            .tolist()
        )

    assert [publish_and_read_attestation(path), publish_and_read_attestation(None)] == [
        ["Pass", text],
        ["Review", ""],
    ]
    assert read_report(
        tmp_path / "written_scorecard"
    ).justification.dropna().tolist() == [text]


def test_stratified_folds_are_balanced_and_assign_each_borrower_once(spark, small_dir):
    folds_pdf = to_pandas(preparation.stratified_folds(spark, small_dir))
    class_counts = pd.crosstab(folds_pdf.fold, folds_pdf.defaulted)
    assert sorted(folds_pdf.borrower_id) == sorted(
        pd.read_parquet(f"{small_dir}/borrowers.parquet").borrower_id
    )
    assert (
        list(class_counts.index) == [1, 2, 3, 4, 5]
        and (class_counts.max() - class_counts.min()).max() <= 1
    )
