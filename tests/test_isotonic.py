"""Test isotonic recalibration against the max-min formula, with ties and varying range partitioning."""

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from scorewarden.kernels.pooling import pool_sorted_batches
from scorewarden.operators import isotonic
from scorewarden.plans.live import isotonic_recalibration
from scorewarden.plans.live_sql import ISOTONIC_SCORES
from tests.support import (
    assert_same_rows,
    create_df_from_columns,
    read_report,
    run_sql,
    to_pandas,
)


def max_min_fit(n, defaulters):
    """Return the isotonic fit at each point i: max over start <= i of min over end >= i of the interval mean."""
    n = np.cumsum([0, *n])
    defaulters = np.cumsum([0, *defaulters])
    means = (defaulters[1:] - defaulters[:-1, None]) / np.maximum(
        n[1:] - n[:-1, None], 1
    )
    return [means[: point + 1, point:].min(axis=1).max() for point in range(len(means))]


@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 2]), st.integers(0, 4), st.integers(0, 4))
    ),
    st.integers(1, 9),
)
def test_pooling_matches_max_min_fit_per_group_for_any_batch_size(counts, batch_size):
    rows = [
        {"key": key, "n": bad + good, "defaulters": bad}
        for key, bad, good in counts
        if bad + good
    ]
    rows = [
        row | {"score_low": i, "score_high": i}
        for i, row in enumerate(sorted(rows, key=lambda x: x["key"] or 0))
    ]
    schema = pa.schema(
        dict.fromkeys(["key", "score_low", "score_high", "n", "defaulters"], pa.int64())
    )
    batches = pa.Table.from_pylist(rows, schema).to_batches(batch_size)
    steps = pa.Table.from_batches(
        pool_sorted_batches(batches, ["key"]), schema
    ).to_pylist()
    for key in (None, 1, 2):
        group = [row for row in rows if row["key"] == key]
        rates = [
            (x["defaulters"] / x["n"], x["score_high"] - x["score_low"] + 1)
            for x in steps
            if x["key"] == key
        ]
        fitted = [rate for rate, n_points in rates for _ in range(n_points)]
        assert fitted == approx(
            max_min_fit([x["n"] for x in group], [x["defaulters"] for x in group])
        )
        assert len(rates) == len(set(fitted))


def test_fit_is_exact_for_model_spanning_all_ranges(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(isotonic, "MERGED_RANGES", 2)
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"model": rng.choice(["huge", "tiny", "wrong"], 6000, p=[0.9, 0.01, 0.09])}
    )
    pdf["score"] = (rng.integers(0, 401, 6000) / 400) ** 9
    pdf["defaulted"] = (
        (rng.random(6000) < pdf.score**0.2) ^ (pdf.model == "wrong")
    ).astype(int)

    max_range_sizes = []
    original_pooled = isotonic._pooled

    def pooled_spy(steps_df, by):
        max_range_sizes.append(
            max(row["count"] for row in steps_df.groupBy("range").count().collect())
        )
        return original_pooled(steps_df, by)

    monkeypatch.setattr(isotonic, "_pooled", pooled_spy)
    scored_df = create_df_from_columns(spark, **pdf.to_dict("list"))
    steps_df = isotonic.fit_isotonic_steps(scored_df, ["model"])
    actual = to_pandas(isotonic.calibrate(scored_df, steps_df, ["model"]))
    assert (
        len(actual) == 6000
        and len(max_range_sizes) == 4
        and max(max_range_sizes) < 401 / 2
    )
    for _, group in actual.groupby("model"):
        labels_by_score = group.groupby("score").defaulted
        expected = dict(
            zip(
                labels_by_score.groups,
                max_min_fit(labels_by_score.size(), labels_by_score.sum()),
            )
        )
        assert group.calibrated_score.tolist() == approx(
            group.score.map(expected).tolist()
        )


def test_unseen_scores_use_preceding_step_or_fall_back_to_first(spark):
    train_df = create_df_from_columns(
        spark,
        model=[1] * 5 + [2],
        score=[0.2, 0.2, 0.3, 0.3, 0.7, 0.5],
        defaulted=[0, 1, 0, 0, 1, 1],
    )
    steps_df = isotonic.fit_isotonic_steps(train_df, ["model"])
    assert sorted(steps_df.where("model = 1").collect()) == [
        (1, 1, 0.2, 0.3, 4, 1, 0.25),
        (1, 2, 0.7, 0.7, 1, 1, 1.0),
    ]
    expected = [
        (1, 0.0, 0.25),
        (1, 0.6999, 0.25),
        (1, 0.7, 1),
        (1, 1.0, 1),
        (2, 0.1, 1),
        (3, 0.5, None),
        (1, None, None),
    ]
    models, scores, _ = zip(*expected)
    live_df = create_df_from_columns(spark, model=models, score=scores)
    assert set(isotonic.calibrate(live_df, steps_df, ["model"]).collect()) == set(
        expected
    )
    assert isotonic.fit_isotonic_steps(train_df.limit(0), ["model"]).count() == 0


def test_written_calibration_map_and_brier_scores_match_fitted_rows(
    spark, small_dir, tmp_path
):
    fitted = (
        to_pandas(isotonic_recalibration(spark, small_dir, tmp_path))
        .query("in_fit")
        .groupby("model_id")
    )
    steps = pd.read_parquet(tmp_path / "calibration_map").groupby("model_id")
    assert steps.n.sum().to_dict() == fitted.size().to_dict()
    assert steps.defaulters.sum().to_dict() == approx(
        fitted.calibrated_score.sum().to_dict()
    )
    brier = read_report(tmp_path / "brier_scores").set_index("model_id")
    expected = fitted.calibrated_score.apply(lambda p: (p * (1 - p)).mean())
    assert (
        brier.brier_after.to_dict() == approx(expected.to_dict())
        and (brier.brier_after <= brier.brier_before).all()
    )


def test_pools_group_across_batches_with_non_nullable_schema():
    schema = pa.schema(
        pa.field(x, pa.int64(), False)
        for x in ("key", "score_low", "score_high", "n", "defaulters")
    )
    counts = pa.table(
        [[7] * 4, [1, 2, 3, 4], [1, 2, 3, 4], [2] * 4, [0, 2, 1, 2]], schema=schema
    )
    steps = pa.Table.from_batches(pool_sorted_batches(counts.to_batches(2), ["key"]))
    assert [tuple(step.values()) for step in steps.to_pylist()] == [
        (7, 1, 1, 2, 0),
        (7, 2, 3, 4, 3),
        (7, 4, 4, 2, 2),
    ]


def test_fit_is_exact_for_range_spanning_multiple_arrow_batches(spark):
    scored_df = spark.range(25_000).selectExpr(
        "1 AS model", "id / 25000 AS score", "int(id >= 20000) AS defaulted"
    )
    steps_df = isotonic.fit_isotonic_steps(scored_df, ["model"]).select(
        "step_no", "n", "value"
    )
    assert sorted(steps_df.collect()) == [(1, 20_000, 0.0), (2, 5000, 1.0)]


def test_recalibration_matches_sql_on_medium_dataset(spark, medium_dir, tmp_path):
    actual = isotonic_recalibration(spark, medium_dir, tmp_path).toArrow()
    assert_same_rows(actual, run_sql(ISOTONIC_SCORES, medium_dir))
