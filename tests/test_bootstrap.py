"""Test bootstrap metrics against explicitly materialised resamples."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from scorewarden.features import SEED
from scorewarden.kernels import resampling
from scorewarden.operators.bootstrap import (
    check_policy_limits,
    bootstrap_metrics,
    compute_percentile_intervals,
)
from scorewarden.plans import performance, performance_sql
from tests.support import (
    brute_force_ks,
    create_df_from_columns,
    pairwise_auc,
    run_sql,
    to_pandas,
)


@pytest.mark.parametrize("mean", [0, 1, 5, 32, 33, 10**9])
def test_draws_have_poisson_moments_and_are_uncorrelated_across_adjacent_seeds(mean):
    counts = resampling.poisson_counts(
        np.full(500, mean), np.arange(500, dtype=np.uint64), 200
    )
    deviations = (counts[:, 1:] - mean) / max(mean, 1) ** 0.5
    assert (counts[:, 0] == mean).all()
    assert (deviations.mean(), deviations.var()) == approx((0, min(mean, 1)), abs=0.02)
    assert (deviations[1:] * deviations[:-1]).mean() == approx(0, abs=0.02)


def test_replicate_metrics_match_resamples_across_partitions_and_blocks(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(resampling, "_WEIGHTS_AT_ONCE", 100)
    rng = np.random.default_rng(0)
    n = 900
    num_replicates = 20
    label = (rng.random(n) < 0.3).astype(int)
    score = np.round(np.clip(rng.normal(0.2 + 0.3 * label, 0.25), 0, 1), 2)
    model = [None] * n + [1] * 3
    label = [*label.tolist(), 0, 1, None]
    score = [*score, 0.5, np.nan, 0.5]
    scored_df = create_df_from_columns(spark, model=model, defaulted=label, score=score)
    result = to_pandas(
        bootstrap_metrics(scored_df, ["model"], num_replicates)
    ).set_index("replicate")

    single_class = result[result.model == 1]
    assert (
        single_class.auc.isna().all()
        and single_class.ks.isna().all()
        and set(single_class.brier.dropna()) == {0.25}
    )
    score_counts = (
        scored_df.where("model IS NULL").groupBy("model", "score", "defaulted").count()
    )
    score_counts = to_pandas(
        score_counts.withColumn("dice", F.xxhash64(F.lit(SEED), "model", "score"))
    )
    seeds = np.where(
        score_counts.defaulted, score_counts.dice, ~score_counts.dice
    ).view(np.uint64)
    resampled_counts = resampling.poisson_counts(
        score_counts["count"].to_numpy(), seeds, num_replicates
    )
    for replicate, repeats in enumerate(resampled_counts.T):
        labels, scores = (
            np.repeat(score_counts[name].to_numpy(), repeats)
            for name in ("defaulted", "score")
        )
        expected = [
            pairwise_auc(labels, scores),
            brute_force_ks(labels, scores),
            np.mean((labels - scores) ** 2),
        ]
        assert result[result.model.isna()].loc[
            replicate, ["auc", "ks", "brier"]
        ].tolist() == approx(expected)


def test_policy_verdict_requires_entire_interval_on_one_side_of_limit(spark):
    values = np.append(50.0, np.arange(101))
    metrics = [
        "low_floor",
        "high_floor",
        "low_ceiling",
        "high_ceiling",
        "straddled",
        "free",
    ]
    replicates_df = create_df_from_columns(
        spark, model=[1] * 102, replicate=range(102), **dict.fromkeys(metrics, values)
    )
    lower_limits = {"low_floor": 4.0, "high_floor": 96.0, "straddled": 40.0}
    intervals_df = compute_percentile_intervals(replicates_df, ["model"], 0.9)
    rows = check_policy_limits(
        intervals_df, lower_limits, {"low_ceiling": 4.0, "high_ceiling": 96.0}
    ).collect()
    assert {row.metric: row.verdict for row in rows} == dict(
        zip(metrics, ["meets", "breaks", "breaks", "meets", "undecided", None])
    )
    assert all(
        (row.estimate, row.replicates, row.low, row.high) == approx((50, 101, 5, 95))
        for row in rows
    )


def test_empty_input_returns_empty_result(spark):
    assert bootstrap_metrics(
        spark.createDataFrame([], "model int, defaulted int, score double"), ["model"]
    ).isEmpty()


@pytest.mark.job(performance.metric_intervals, "awkward_dir")
def test_estimates_match_benchmark_and_some_auc_gaps_are_undecided(run, awkward_dir):
    intervals = run.table.to_pandas()
    benchmark = (
        run_sql(performance_sql.BENCHMARK_TABLE, awkward_dir)
        .to_pandas()
        .set_index("model_id")
        .sort_index()
    )
    estimates = intervals.pivot(index="model_id", columns="metric", values="estimate")
    assert (
        list(estimates.index) == list(benchmark.index) and len(estimates.columns) == 5
    )
    assert estimates.to_numpy() == approx(
        benchmark[estimates.columns].to_numpy(), abs=1.1e-4, nan_ok=True
    )
    assert not (intervals.low > intervals.high).any()
    assert "undecided" in set(intervals.verdict[intervals.metric == "auc_gap"])
