"""Test ranking metrics, stability, fairness and governance against hand-computed or brute-force results."""

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from scorewarden.operators import fairness, governance, metrics, monitoring, stability
from scorewarden.operators.frames import unpivot_features
from tests.support import (
    brute_force_ks,
    create_df_from_columns,
    pairwise_auc,
    to_pandas,
)


def tied_scores(spark):
    return create_df_from_columns(
        spark,
        score=[0.9, 0.8, 0.8, 0.5, 0.5, 0.3, 0.1, 0.1],
        defaulted=[1, 0, 1, 1, 0, 0, 0, 0],
    )


def test_metrics_of_tied_scores(spark):
    actual = metrics.evaluate(tied_scores(spark), []).first()
    assert actual == approx(
        (8, 3, 0.8667, 0.6, 0, 0.7333, 0.7556, 0.8824, 0.1625), abs=1e-4
    )
    assert metrics.confusion_matrix(tied_scores(spark), []).first()[:4] == (3, 2, 0, 3)
    thresholds_df = metrics.build_threshold_table(
        tied_scores(spark).withColumn("model", F.lit(1)), ["model"]
    )
    curve = metrics.ks_curve(thresholds_df, ["model"]).collect()
    assert len(curve) == 6 and [row for row in curve if row.peak] == [
        (1, 0.5, 1.0, 0.4, 0.6, True)
    ]


def test_grouped_metrics_match_brute_force_and_depend_only_on_score_order(
    spark, many_partitions
):
    rng = np.random.default_rng(3)
    scores = rng.random(3000).round(3)
    groups = rng.choice(np.array(["hot", "cold", None]), 3000, p=[0.8, 0.1, 0.1])
    df = create_df_from_columns(
        spark, key=groups, score=scores, defaulted=rng.binomial(1, scores / 2)
    )
    pdf = to_pandas(df).fillna("none")
    for scored_df in (df, df.withColumn("score", F.pow("score", 9))):
        for row in metrics.evaluate(scored_df, ["key"]).collect():
            group = pdf[pdf.key == (row.key or "none")]
            assert row.auc == approx(
                pairwise_auc(group.defaulted, group.score), abs=1e-12
            )
            assert row.ks == approx(
                brute_force_ks(group.defaulted, group.score), abs=1e-12
            )


def test_psi_ignores_out_of_range_values_and_floors_empty_bins(spark):
    expected_df = create_df_from_columns(
        spark, x=range(11), flag=[0] * 6 + [1] * 5, gone=range(11), one=[1] * 11
    )
    actual_df = create_df_from_columns(
        spark, x=[-1, 0, 0, 10, 11], flag=[1] * 5, gone=[50] * 5, one=[2] * 5
    )
    result = {
        x[0]: x[1:]
        for x in stability.compute_feature_psi(
            expected_df, actual_df, actual_df.columns
        ).collect()
    }
    assert result == {
        "x": (approx(6.1881, abs=1e-4), "Re-validate"),
        "flag": (0, "Stable"),
        "gone": (None, "Re-validate"),
        "one": (0, "Stable"),
    }
    categorical_psi_df = stability.compute_categorical_psi(
        unpivot_features(expected_df, ["flag"]),
        unpivot_features(actual_df, ["flag"]),
        [],
    )
    assert categorical_psi_df.first().psi > 5


def test_psi_of_identical_samples_is_zero(spark):
    df = create_df_from_columns(spark, x=np.random.default_rng(4).poisson(3, 500))
    assert stability.compute_feature_psi(df, df, ["x"]).first().psi == 0


def test_segment_drift_status_at_exact_thresholds(spark):
    baseline_df = create_df_from_columns(
        spark, segment_id=[0, 1, 2, 3], n=[7, 14, 7, 42]
    )
    month_df = create_df_from_columns(
        spark, segment_id=[0, 1, 3, 4], n=[6, 3, 20, 1], month=[1] * 4
    )
    drift_df = monitoring.compute_segment_drift(
        month_df, baseline_df, range(6), ["month"]
    ).orderBy("segment_id")
    statuses = [row.status for row in drift_df.collect()]
    assert statuses == ["doubled", "halved", "emptied", "steady", "doubled", "steady"]


def test_disparate_impact_ratio_uses_rounded_rates(spark):
    rates_df = create_df_from_columns(
        spark, model=[1, 1, 1, 2, 2], approval_rate=[0.247, 0.3994, 0.7372, 0.56, 0.7]
    )
    actual = to_pandas(fairness.add_disparate_impact(rates_df, ["model"])).sort_values(
        ["model", "dir"]
    )
    assert actual.dir.tolist() == [0.3351, 0.5418, 1, 0.8, 1]
    assert actual.flagged.tolist() == [True, True, False, False, False]


def test_fairness_drops_small_bands_but_includes_them_in_median(spark):
    bands = ["young"] * 29 + ["senior"] * 30
    df = create_df_from_columns(
        spark,
        model=[1] * 59,
        band=bands,
        score=np.linspace(1, 0, 59),
        defaulted=[0] * 59,
    )
    (senior,) = fairness.fairness_table(df, ["model"]).collect()
    assert senior == (1, "senior", 30, 0, 0.9667, None, 1, False)


def test_alternative_is_viable_only_if_fairer_with_similar_auc(spark):
    summary_df = create_df_from_columns(
        spark,
        model_id=range(5),
        auc=[0.8601, 0.8229, 0.8402, 0.8801, 0.86],
        ks=[0.5] * 5,
        min_dir=[0.3351, 0.5081, 0.3352, 0.9, None],
    )
    pairs_df = create_df_from_columns(spark, model_id=[0] * 4, blind_id=[1, 2, 3, 4])
    actual = sorted(fairness.alternative_verdict(pairs_df, summary_df).collect())
    assert [row.verdict for row in actual] == ["trade-off", "viable", "trade-off", None]
    assert (actual[0].auc_delta, actual[0].dir_delta) == (-0.0372, 0.173)


def test_checklist_grades_each_control_at_its_threshold(spark):
    evidence_df = create_df_from_columns(
        spark,
        model_id=[1, 2],
        auc=[0.8601, 0.8],
        baseline_auc=[0.8317, 0.8],
        auc_gap=[0.0644, -0.03],
        max_psi=[0.0005, 0.1],
        min_dir=[0.3051, 0.8],
    )
    attestations_df = create_df_from_columns(
        spark,
        model_id=[1],
        control=["purpose_scope"],
        status=["Pass"],
        statement=["Seen"],
    )
    statuses = (
        to_pandas(governance.build_full_checklist(evidence_df, attestations_df))
        .set_index(["model_id", "control"])
        .status
    )
    controls = [*governance.CONTROL_STANDARDS, "purpose_scope"]
    assert statuses[1][controls].tolist() == ["Pass", "Review", "Pass", "Issue", "Pass"]
    assert statuses[2][controls].tolist() == [
        "Review",
        "Pass",
        "Monitor",
        "Pass",
        "Review",
    ]


def test_risk_tier_thresholds_are_50_and_80_points(spark):
    reviews_df = create_df_from_columns(
        spark, model_id=range(4), regulatory=[0, 0, 30, 30], complexity=[9, 10, 9, 10]
    )
    reviews_df = reviews_df.selectExpr(
        "*", "1 review_id", "now() reviewed_at", "30 materiality", "10 operational"
    )
    tiers = sorted(
        governance.assign_risk_tiers(
            create_df_from_columns(spark, model_id=range(5)), reviews_df
        ).collect()
    )
    assert [row[-2:] for row in tiers] == [
        (49, 3),
        (50, 2),
        (79, 2),
        (80, 1),
        (None, None),
    ]
