"""Tests that check censored durations against hand-computed values, and concordance against all pairs."""

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from scorewarden.operators.survival import (
    concordance,
    kaplan_meier,
    compute_survival_durations,
)
from tests.support import create_df_from_columns


def test_concordance_matches_brute_force_with_tied_scores_and_durations(
    spark, many_partitions
):
    rng, n = np.random.default_rng(0), 1500
    model = rng.choice(np.array([1, None, 3]), n, p=[0.7, 0.2, 0.1])
    score = np.round(rng.random(n), 1)
    default_time = rng.exponential(10 / (score + 0.1)).astype(int)
    censor_time = rng.integers(0, 25, n)
    label = (default_time <= censor_time) & (model != 3)
    months = np.minimum(default_time, censor_time)
    df = create_df_from_columns(
        spark, model=model, score=score, defaulted=label.astype(int), months=months
    )
    actual = {
        row.model: (row.pairs, row.concordance)
        for row in concordance(df, ["model"]).collect()
    }

    is_comparable = label[:, None] & (
        (months[:, None] < months) | ((months[:, None] == months) & ~label)
    )
    pair_concordance = (np.sign(score[:, None] - score) + 1) / 2
    for model_id in (1, None):
        pair_mask = is_comparable & np.outer(model == model_id, model == model_id)
        assert actual[model_id] == approx(
            (pair_mask.sum(), pair_concordance[pair_mask].mean())
        )
    assert actual[3] == (0, None) and actual[1][1] > 0.6


def test_durations_ignore_future_reports_and_censored_rows_leave_risk_set(spark):
    def mid_month(month):
        return datetime(2024, month, 15, tzinfo=UTC)

    scores_df = create_df_from_columns(
        spark,
        application_id=range(6),
        model=[1] * 6,
        scored_at=[*map(mid_month, (1, 1, 1, 1, 5, 8))],
    )
    reports_df = create_df_from_columns(
        spark,
        application_id=[0, 1, 2, 2],
        report_id=range(4),
        reported_at=[*map(mid_month, (3, 9, 2, 4))],
        defaulted=[1, 1, 1, None],
    )
    durations_df = compute_survival_durations(
        scores_df, reports_df, F.lit(mid_month(6))
    )
    assert {
        row.application_id: (row.defaulted, row.months)
        for row in durations_df.collect()
    } == {
        0: (1, 2),
        1: (0, 5),
        3: (0, 5),
        4: (0, 1),
    }
    assert tuple(kaplan_meier(durations_df, ["model"]).first()) == approx(
        (1, 4, 1, 5, 1 / 3)
    )
