"""Tests for exact quantiles and running totals, including the code paths used only for large tables."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewarden.operators import frames, quantiles
from scorewarden.operators.quantiles import exact_medians, exact_quantiles
from scorewarden.operators.running import add_running_totals
from tests.support import create_df_from_columns, to_pandas

FRACTIONS = [Fraction(k, 10) for k in range(11)] + [Fraction(99, 100)]


def check_quantiles(spark, groups, partitions=3):
    keys = [key for key, values in groups.items() for _ in values]
    df = create_df_from_columns(
        spark, key=keys, value=np.concatenate(list(groups.values()))
    )
    rows_by_key = {
        row.key: row
        for row in exact_quantiles(
            df.coalesce(partitions), ["key"], FRACTIONS
        ).collect()
    }
    assert set(rows_by_key) == set(groups)
    for key, values in groups.items():
        sorted_values, row = sorted(values), rows_by_key[key]
        assert row.n == len(values)
        for fraction, quantile, count_below in zip(
            FRACTIONS, row.quantiles, row.counts_below, strict=True
        ):
            rank, remainder = divmod((len(values) - 1) * fraction, 1)
            low = sorted_values[rank]
            high = sorted_values[rank + (remainder > 0)]
            assert low <= quantile <= high
            assert quantile == pytest.approx(
                low + (high - low) * remainder, rel=1e-14, abs=(high - low) * 1e-14
            )
            assert count_below == sum(value < quantile for value in values)


@pytest.mark.parametrize(
    "size", ["one partition", "several partitions", "beyond every limit"]
)
def test_quantiles_of_skewed_clustered_and_tied_values(spark, monkeypatch, size):
    if size == "beyond every limit":
        monkeypatch.setattr(quantiles, "MAX_SORTED_ROWS", 4)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rng = np.random.default_rng(1)
    check_quantiles(
        spark,
        {
            "wide": rng.standard_cauchy(3000) ** 3,
            "crowded": np.append(0.06 + rng.random(2000) * 1e-9, 0.06001),
            "tied": rng.poisson(0.2, 1000).astype(float),
            None: np.array([-0.0, 0.0, 5e-324]),
            "single": np.array([7.0]),
        },
        partitions=1 if size == "one partition" else 3,
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.floats(-1e100, 1e100), min_size=1, max_size=40),
        min_size=8,
        max_size=8,
    )
)
def test_quantiles_of_arbitrary_values(spark, groups):
    check_quantiles(
        spark, {str(key): np.array(values) for key, values in enumerate(groups)}
    )


def test_median_interpolates_skips_nulls_and_keeps_empty_groups(spark):
    df = create_df_from_columns(
        spark, key=list("aaaaab"), value=[1.0, 2.0, 4.0, 10.0, None, None]
    )
    assert dict(exact_medians(df, ["key"]).collect()) == {"a": 3.0, "b": None}


def test_running_totals_span_range_partitions_and_split_hot_keys(
    spark, many_partitions
):
    rng = np.random.default_rng(2)
    keys = ["hot"] * 1600 + [None] * 300 + [f"small{i % 20}" for i in range(100)]
    df = create_df_from_columns(
        spark, key=keys, x=rng.permutation(2000), n=rng.integers(0, 9, 2000)
    )
    totals_df = add_running_totals(df, ["key"], "x", ["n"]).selectExpr(
        "*", "spark_partition_id() task"
    )
    totals_pdf = to_pandas(totals_df)

    assert totals_pdf.task.value_counts().max() < 500
    for _, group in totals_pdf.groupby("key", dropna=False):
        group = group.sort_values("x", ascending=False, na_position="first")
        assert group.x.isna().tolist() == [True] + [False] * (len(group) - 1)
        assert group.n_so_far.tolist() == [0, *group.n.iloc[1:].cumsum()]
        assert set(group.n_total) == {group.n.sum()}
