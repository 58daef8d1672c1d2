"""Tests that the level-wise slice search detects injected drift and matches exhaustive enumeration."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pytest import approx

from scorewarden.operators import stability
from scorewarden.operators.slices import find_drift_root_causes
from tests.support import create_df_from_columns

DIMENSIONS = ["portfolio", "branch", "band", "channel"]


def make_population(seed, n):
    rng = np.random.default_rng(seed)
    return pd.DataFrame(
        {
            "feature": "x",
            "value": rng.normal(size=n),
            "month": rng.integers(1, 3, n),
            "portfolio": rng.choice(["card", "loan"], n),
            "branch": np.where(rng.random(n) < 0.5, 7, rng.integers(100, 400, n)),
            "band": rng.choice(["young", "senior", None], n),
            "channel": rng.choice(
                ["web", "shop", f"only in sample {seed}"], n, p=[0.6, 0.36, 0.04]
            ),
        }
    )


def reference_psi(expected, actual):
    if len(expected) and len(actual):
        e, a = (
            np.bincount(pdf.bin, minlength=10) / len(pdf) for pdf in (expected, actual)
        )
        e = np.where(e > 0, e, 1e-4)
        a = np.where(a > 0, a, 1e-4)
        return (a - e) @ np.log(a / e)


def enumerate_slices(expected, actual):
    edges = np.quantile(expected.value, np.linspace(0, 1, 11))
    expected, actual = (
        pdf[pdf.value.between(*edges[[0, -1]])] for pdf in (expected, actual)
    )
    expected, actual = (
        pdf.assign(bin=np.searchsorted(edges[1:-1], pdf.value, "right"))
        for pdf in (expected, actual)
    )
    for slice_cols in (
        list(cols) for size in range(1, 5) for cols in combinations(DIMENSIONS, size)
    ):
        for values, group in actual.groupby(slice_cols):
            if 100 * len(group) >= len(actual):
                mask = (expected[slice_cols] == values).all(axis=1)
                psi_values = reference_psi(expected[mask], group), reference_psi(
                    expected[~mask], actual.drop(group.index)
                )
                yield tuple(map(dict(zip(slice_cols, values)).get, DIMENSIONS)), (
                    mask.sum(),
                    len(group),
                    *psi_values,
                )


def collect_root_causes(spark, expected, actual):
    expected, actual = (
        create_df_from_columns(
            spark, **pa.Table.from_pandas(pdf, preserve_index=False).to_pydict()
        )
        for pdf in (expected, actual)
    )
    baseline = stability.fit_baseline_bins(expected, ["feature"])
    return find_drift_root_causes(
        expected.drop("month"), actual, baseline, ["month"], DIMENSIONS
    ).collect()


def test_drifted_slice_is_among_top_ranked_and_pruning_misses_no_slices(spark):
    expected, actual = make_population(0, 20_000), make_population(1, 20_000)
    is_drifted = (
        (actual.month == 2)
        & (actual.portfolio == "card")
        & (actual.branch == 7)
        & (actual.channel == "web")
    )
    actual.loc[is_drifted, "value"] = 2.5
    actual = pd.concat([actual, actual[is_drifted]], ignore_index=True)

    slices = {
        tuple(row[name] for name in DIMENSIONS): row
        for row in collect_root_causes(spark, expected, actual)
    }
    reference_slices = dict(enumerate_slices(expected, actual[actual.month == 2]))
    assert slices.keys() == reference_slices.keys() and {
        row.month for row in slices.values()
    } == {2}
    for key, row in slices.items():
        assert (row.expected_n, row.actual_n, row.slice_psi, row.psi_without) == approx(
            reference_slices[key]
        )
    # Every superset of the drifted slice also explains the alert; the drifted slice is the smallest of them.
    top_slices = [row for row in slices.values() if row.place <= 7]
    assert (
        max(row.psi_without for row in top_slices)
        < 0.02
        < min(x.psi_without for x in slices.values() if x.place > 7)
    )
    assert (
        min(top_slices, key=lambda row: row.actual_n) == slices["card", 7, None, "web"]
    )


def test_returns_no_root_causes_without_alert(spark):
    assert (
        collect_root_causes(spark, make_population(0, 3000), make_population(1, 3000))
        == []
    )
