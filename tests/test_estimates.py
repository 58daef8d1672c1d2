"""Approximate and numerically solved results stay within their documented error bounds."""

import numpy as np
from pytest import approx

from scorewarden.operators import metrics, outcomes, profile
from scorewarden.plans import explanation, live, profiling, shared_sql
from scorewarden.plans.explanation_sql import TERM_EFFECTS
from tests.support import create_df_from_columns, run_sql, to_pandas


def assert_near_rank(values, estimate, quantile):
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def assert_recalibrated(result, scores, labels):
    assert result.n == len(scores)
    assert result.brier_before == approx(((scores - labels) ** 2).mean())
    if labels.min() == labels.max():
        assert result.odds_factor is None and result.brier_after is None
        return
    adjusted = (
        result.odds_factor * scores / (result.odds_factor * scores + (1 - scores))
    )
    assert adjusted.mean() == approx(labels.mean(), rel=1e-9)
    assert result.brier_after == approx(((adjusted - labels) ** 2).mean(), rel=1e-8)


def test_approx_quantiles_of_large_group(spark):
    df = spark.range(0, 400_000, numPartitions=16).selectExpr("pow(id, 3) AS x")
    values = np.arange(400_000.0) ** 3
    for row in profile.approx_quantiles(df, ["x"], [10, 50, 99]).collect():
        assert abs(np.searchsorted(values, row.estimate) - 4000 * row.pct) <= 400


def test_monthly_feature_quantiles(spark, awkward_dir):
    source = shared_sql.unpivot_features_sql(shared_sql.APPLICATIONS, "month_start")
    query = f"SELECT month_start, feature, list(raw) FROM {source} WHERE raw IS NOT NULL GROUP BY ALL"
    groups = run_sql(query, awkward_dir)
    values = {
        (month, name): x for month, name, x in map(dict.values, groups.to_pylist())
    }
    actual = profiling.approx_feature_quantiles(spark, awkward_dir).collect()
    assert len(actual) == 10 * len(values)
    for row in actual:
        assert row.n == len(values[row[:2]])
        assert_near_rank(values[row[:2]], row.estimate, row.pct / 100)


def test_monthly_approval_threshold(spark, awkward_dir):
    query = f"SELECT model_id, month_start, list(score) FROM {shared_sql.LIVE_SCORES} GROUP BY ALL"
    scores = {
        (a, b): x
        for a, b, x in map(dict.values, run_sql(query, awkward_dir).to_pylist())
    }
    actual = live.approx_approval_threshold(spark, awkward_dir).collect()
    assert {row[:2]: row.n for row in actual} == {
        key: len(x) for key, x in scores.items()
    }
    for row in actual:
        assert_near_rank(scores[row[:2]], row.threshold, 0.5)
        assert row.approved == sum(score < row.threshold for score in scores[row[:2]])


def test_approx_ranking_metrics_with_skewed_or_tied_scores(spark):
    df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "id % 3 kind", "rand(1) x", "rand(2) y"
    )
    scored_df = df.selectExpr(
        "kind",
        "int(y < x * x / 4) AS defaulted",
        "array(x, pow(x, 80), round(x, 1))[int(kind)] score",
    )
    exact = {row.kind: row for row in metrics.evaluate(scored_df, ["kind"]).collect()}
    for actual in metrics.approx_ranking_metrics(scored_df, ["kind"]).collect():
        assert actual == approx(exact[actual.kind][:5], abs=0.002)


def test_approx_ranking_metrics_of_live_models(spark, awkward_dir):
    metrics_subquery = shared_sql.metrics_sql(shared_sql.MATURED_SCORES, "model_id")
    query = f"SELECT model_id, n, defaulters, auc, ks FROM {metrics_subquery}"
    exact = sorted(
        tuple(row.values()) for row in run_sql(query, awkward_dir).to_pylist()
    )
    actual = sorted(live.approx_ranking_metrics(spark, awkward_dir).collect())
    assert actual == [approx(row, abs=0.002) for row in exact]


def test_sampled_shap_importance_is_within_sampling_error(spark, small_dir):
    exact = run_sql(TERM_EFFECTS, small_dir).to_pandas().set_index("term")
    actual = to_pandas(
        explanation.sampled_shap_importance(spark, small_dir, size=400)
    ).set_index("term")
    assert set(actual.index) == set(exact.index) and set(actual.sample_n) == {400}
    assert (
        (actual.mean_abs - exact.mean_abs).abs().le(0.001 + 6 * exact.spread / 20).all()
    )


def test_recalibration_of_live_models(spark, awkward_dir):
    query = f"FROM {shared_sql.MATURED_SCORES} WHERE score > 0 AND score < 1"
    models = dict(list(run_sql(query, awkward_dir).to_pandas().groupby("model_id")))
    actual = live.recalibrate_scores(spark, awkward_dir).collect()
    assert sorted(row.model_id for row in actual) == sorted(models)
    for row in actual:
        assert_recalibrated(
            row, models[row.model_id].score, models[row.model_id].defaulted
        )


def test_recalibration_of_extreme_scores(spark):
    df = create_df_from_columns(
        spark,
        model=[1, 1, 1, 1, 2, 2, 2, 3, 3],
        score=[1e-200, 1e-12, 0.5, 1 - 1e-15, 1e-30, 1e-30, 1 - 1e-9, 1e-40, 1 - 1e-16],
        defaulted=[1, 1, 1, 0, 1, 1, 0, 1, 0],
    )
    pdf = to_pandas(df)
    for row in outcomes.recalibrate(df, ["model"]).collect():
        model_pdf = pdf[pdf.model == row.model]
        assert_recalibrated(row, model_pdf.score, model_pdf.defaulted)
