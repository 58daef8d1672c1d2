"""Tests that compare monotone binning with exhaustive search, and the scorecard fit with Newton's method."""

from fractions import Fraction
from itertools import combinations, pairwise
from math import log

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from scorewarden.features import DEFAULT_CAPS, FEATURES
from scorewarden.models.scorecard import BASE, fit_scorecard, apply_scorecard
from scorewarden.operators.monotone_bins import BinLimits, fit_monotone_bins
from scorewarden.plans import challenger
from tests.support import (
    brute_force_ks,
    create_df_from_columns,
    pairwise_auc,
    read_report,
)


def exhaustive_bins(values, labels, limits):
    """Return the optimal bins as tuples matching the ``fit_monotone_bins`` columns after ``feature``."""
    non_null = np.sort(values[~np.isnan(values)])
    class_counts = np.maximum(np.bincount(labels, minlength=2), 1)
    ranks = {
        -(-len(non_null) * k // limits.quantiles) - 1
        for k in range(1, limits.quantiles)
    } - {-1}
    candidate_cuts = sorted({non_null[rank] for rank in ranks})

    def build_bin(bin_no, low, high, mask):
        good, bad = np.bincount(labels[mask], minlength=2).tolist()
        p = (bad + 0.5) / class_counts[1]
        q = (good + 0.5) / class_counts[0]
        return bin_no, low, high, bad, good, log(p / q), (p - q) * log(p / q)

    binnings = []
    for cuts in (
        x
        for size in range(limits.max_bins)
        for x in combinations(candidate_cuts, size)
        if len(non_null)
    ):
        bin_ids = np.where(np.isnan(values), 0, np.searchsorted(cuts, values) + 1)
        bins = [
            build_bin(i, *bounds, bin_ids == i)
            for i, bounds in enumerate(pairwise([None, *cuts, None]), start=1)
        ]
        odds = [Fraction(2 * x[3] + 1, 2 * x[4] + 1) for x in bins]
        meets_min_size = all(
            100 * (x[3] + x[4]) >= limits.min_percent * len(non_null) for x in bins
        )
        if meets_min_size and sorted(set(odds)) in (odds, odds[::-1]):
            binnings.append((sum(x[-1] for x in bins), bins))
    best_bins = next(
        (
            bins
            for iv, bins in binnings
            if iv >= max(binnings, key=lambda x: x[0])[0] - 1e-12
        ),
        [],
    )
    bins = [build_bin(0, None, None, np.isnan(values))] * (
        len(non_null) < len(values)
    ) + best_bins
    return [(*x[:-1], sum(y[-1] for y in bins)) for x in bins]


@pytest.mark.parametrize(
    ("n", "limits"),
    [(400, BinLimits(11, 4, 12)), (400, BinLimits(9, 10, 2)), (12, BinLimits())],
)
def test_bins_match_exhaustive_search(spark, n, limits):
    rng = np.random.default_rng(n)
    labels = (np.arange(n) % 3 == 0).astype(int)
    columns = {
        f"x{i}": (rng.normal(size=n) + labels * (i - 6) / 6).round(i % 3)
        for i in range(12)
    }
    columns |= {
        "gaps": np.where(rng.random(n) < 0.3, np.nan, columns["x1"]),
        "u_shape": rng.normal(size=n) * (1 + 3 * labels),
        "mirror_ties": np.minimum(np.arange(n) % 6, 3.0) + (np.arange(n) % 6 == 3),
        "constant": np.ones(n),
        "unknown": np.full(n, np.nan),
    }
    bins = fit_monotone_bins(
        create_df_from_columns(spark, defaulted=labels, **columns),
        list(columns),
        limits,
    ).collect()
    for name, values in columns.items():
        feature_bins = sorted(row[1:] for row in bins if row.feature == name)
        assert feature_bins == [
            approx(expected) for expected in exhaustive_bins(values, labels, limits)
        ], name


def lookup_bin_values(pdf, scorecard, value_col):
    columns = []
    for name in FEATURES:
        bins = scorecard[scorecard.feature == name].set_index("bin_no").sort_index()
        values = pdf[name].astype(float).clip(*DEFAULT_CAPS[name])
        bin_ids = np.where(
            values.isna(), 0, np.searchsorted(bins.bin_high.dropna(), values) + 1
        )
        columns.append(bins[value_col].reindex(bin_ids, fill_value=0.0).to_numpy())
    return np.column_stack(columns)


def exact_minimiser(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    weight = 0.1 * len(y) / (2 * np.bincount(y)[y])
    beta = np.zeros(x.shape[1])
    penalty = np.diag([0] + [1] * len(FEATURES))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            (x.T * weight * p * (1 - p)) @ x + penalty,
            (weight * (p - y)) @ x + penalty @ beta,
        )
    return beta


@pytest.mark.job(challenger.scorecard_challenger_run, "awkward_dir")
def test_scores_match_newton_solution_and_points_match_saved_scorecard(
    run, awkward_dir
):
    scorecard = pd.read_parquet(run.folder / "scorecard")
    scores = run.table.to_pandas().set_index(["origin", "row_id"])
    borrowers = pd.read_parquet(f"{awkward_dir}/borrowers.parquet").set_index(
        "borrower_id"
    )
    applications = (
        pd.read_parquet(f"{awkward_dir}/applications.parquet")
        .drop_duplicates()
        .set_index("application_id")
    )
    beta = exact_minimiser(
        lookup_bin_values(borrowers, scorecard, "woe"), borrowers.defaulted.to_numpy()
    )
    assert len(scores) == len(borrowers) + len(applications)
    for origin, pdf in (("borrowers", borrowers), ("applications", applications)):
        actual = scores.loc[origin].loc[pdf.index]
        log_odds = beta[0] + lookup_bin_values(pdf, scorecard, "woe") @ beta[1:]
        assert actual.score.to_numpy() == approx(1 / (1 + np.exp(-log_odds)), rel=1e-5)
        assert actual.points.to_numpy() == approx(
            600 - 20 * log_odds / log(2), rel=1e-6
        )
        expected = scorecard.set_index("feature").points[BASE] + lookup_bin_values(
            pdf, scorecard, "points"
        ).sum(axis=1)
        assert actual.points.to_numpy() == approx(expected, rel=1e-12)

    comparison = read_report(run.folder / "comparison").set_index(
        ["model_id", "cohort"]
    )
    metric_args = borrowers.defaulted, scores.score["borrowers"][borrowers.index]
    assert len(comparison) == 6
    assert comparison.loc["scorecard", "development"].tolist()[1:] == approx(
        [pairwise_auc(*metric_args), brute_force_ks(*metric_args)]
    )


@pytest.mark.job(challenger.monotone_woe_bins, "medium_dir")
def test_saved_bins_satisfy_limits_and_are_no_worse_than_coarser_bins(run, medium_dir):
    borrowers = pd.read_parquet(f"{medium_dir}/borrowers.parquet")
    woe_map = pd.read_parquet(run.folder / "woe_map").sort_values("bin_no")
    assert set(woe_map.feature) == set(FEATURES) and len(woe_map) == len(run.table)
    for name, bins in woe_map.groupby("feature"):
        values = borrowers[name].astype(float).clip(*DEFAULT_CAPS[name])
        value_bins = bins.query("bin_no > 0")
        labels_by_bin = borrowers.defaulted.groupby(
            pd.cut(values, [-np.inf, *value_bins.bin_high.fillna(np.inf)], labels=False)
        )
        assert (
            value_bins.defaulters.tolist() == labels_by_bin.sum().tolist()
            and len(value_bins) <= 10
        )
        assert (
            50 * labels_by_bin.size().min() >= values.count()
            and len(set(np.sign(np.diff(value_bins.woe)))) <= 1
        )
        coarser_bins = exhaustive_bins(
            values.to_numpy(), borrowers.defaulted.to_numpy(), BinLimits(quantiles=5)
        )
        assert bins.information_value.min() >= coarser_bins[0][-1] - 1e-12


def test_single_class_or_empty_training_data_produces_no_scores(spark):
    single_class_df = create_df_from_columns(
        spark, x=[1.0, 2.0, None], defaulted=[0, 0, 0]
    )
    for df in (single_class_df, single_class_df.limit(0)):
        assert (
            apply_scorecard(
                single_class_df, fit_scorecard(df, fit_monotone_bins(df, ["x"]))
            ).count()
            == 0
        )
