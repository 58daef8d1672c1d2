"""Test cleaning, profiling, missingness checks, splits and the end-to-end data preparation stage."""

from math import erfc, nan, sqrt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from scorewarden.features import DEFAULT_CAPS, INPUTS
from scorewarden.functions.numeric import chi2_p_value, round_half_even
from scorewarden.operators import cleaning, missingness, profile
from scorewarden.plans import preparation
from scorewarden.plans.preparation_sql import PREPARED_INPUTS
from tests.support import (
    assert_same_rows,
    create_df_from_columns,
    read_report,
    run_sql,
    to_pandas,
)


def test_caps_clip_both_bounds_preserve_nulls_and_skip_absent_columns(spark):
    df = create_df_from_columns(spark, id=range(5), age=[0.0, 18.0, 105.0, None, nan])
    capped_df = cleaning.cap_outliers(df, DEFAULT_CAPS)
    assert [row.age for row in sorted(capped_df.collect())] == [18, 18, 100, None, None]
    assert sorted(cleaning.cap_outliers(capped_df, DEFAULT_CAPS).collect()) == sorted(
        capped_df.collect()
    )


def test_flags_and_imputes_missing_values_with_special_characters_in_column_name(spark):
    col_name = "times 30-59 `days`.late"
    df = create_df_from_columns(
        spark, **{"id": range(4), col_name: [1.0, nan, None, 4.0]}
    )
    imputed_df = cleaning.impute_missing(
        cleaning.add_missing_indicators(df, [col_name]),
        cleaning.fit_medians(df, [col_name]),
    )
    assert sorted(imputed_df.collect()) == [
        (0, 1, 0),
        (1, 2.5, 1),
        (2, 2.5, 1),
        (3, 4, 0),
    ]


def test_age_bands_include_their_lower_bound(spark):
    banded_df = cleaning.assign_bands(
        create_df_from_columns(spark, age=[29, 30, 59, 60, None])
    )
    expected = {29: "young", 30: "middle", 59: "middle", 60: "senior", None: None}
    assert dict(banded_df.collect()) == expected


def test_profile_of_typical_constant_and_mostly_null_features(spark):
    df = create_df_from_columns(
        spark,
        x=[1, 2, 4, 10, None],
        constant=[0.1] * 5,
        short=[3.0, nan, None, None, None],
    )
    actual = {
        row[0]: row[1:] for row in profile.feature_profile(df, df.columns).collect()
    }
    assert actual["x"] == approx((4, 20, 4.25, 4.0311, 1, 10, 1.4693), abs=1e-4)
    assert actual["constant"] == (5, 0, 0.1, 0, 0.1, 0.1, 0)
    assert actual["short"] == (1, 80, 3, None, 3, 3, None)


def test_histogram_puts_edge_values_in_upper_bin(spark):
    df = create_df_from_columns(
        spark, x=[k / 60 for k in range(61)], constant=[5] * 61, empty=[nan] * 61
    )
    bins = to_pandas(profile.compute_histogram(df, df.columns)).sort_values("bin_no")
    assert bins.groupby("feature").n.agg(list).to_dict() == {
        "x": [1] * 59 + [2],
        "constant": [61],
    }


def test_missingness_test_applies_continuity_correction(spark):
    crosstab_df = create_df_from_columns(
        spark,
        missing_bad=[0, 10, 179, 1669, 10**11],
        missing_good=[0, 20, 3745, 28062, 10**11],
        present_bad=[5, 10, 9847, 8357, 10**11],
        present_good=[5, 60, 136229, 111912, 10**11],
    )
    actual = to_pandas(missingness.run_missingness_tests(crosstab_df)).sort_values(
        "missing_bad"
    )
    assert actual.chi2.tolist() == approx([0, 3.65, 28.75, 67.89, 0], abs=0.005)
    assert actual.informative.tolist() == [False, False, True, True, False]
    assert actual.rate_ratio.tolist() == approx(
        [nan, 2.333, 0.677, 0.808, 1], abs=5e-4, nan_ok=True
    )


def test_chi2_p_value_matches_erfc(spark):
    df = create_df_from_columns(
        spark, x=[0.0, 1e-9, 0.5, 3.84, 12.0, 40.0, 69.9, 70.1, 1e9]
    )
    for x, p_value in df.select("x", chi2_p_value(F.col("x"))).collect():
        assert p_value == approx(erfc(sqrt(x / 2)), abs=1e-14)


def test_round_half_even_tolerates_floating_point_error(spark):
    df = create_df_from_columns(spark, x=[0.03125, 0.84375 - 0.8, 0.12345, 0.12355])
    assert sorted(x for (x,) in df.select(round_half_even("x")).collect()) == [
        0.0312,
        0.0438,
        0.1234,
        0.1236,
    ]


def test_consistency_check_detects_single_incorrect_imputation(spark):
    raw_df = create_df_from_columns(
        spark, id=range(3), a=[1.0, None, None], b=[None, 2.0, 8.0]
    )
    imputed_df = create_df_from_columns(
        spark, id=range(3), a=[1.0, 1.0, 1.1], b=[5.0, 2.0, 8.0]
    )
    consistency_df = missingness.check_imputation_consistency(
        raw_df, imputed_df, "id", {"a": 1.0, "b": 5.0}
    )
    assert {row.feature: row.consistent for row in consistency_df.collect()} == {
        "a": False,
        "b": True,
    }


def test_split_has_exact_sizes_and_ignores_id_order(spark, medium_dir):
    pdf = to_pandas(preparation.stratified_split(spark, medium_dir)).sort_values(
        "borrower_id"
    )
    is_validation = pdf.split == "validation"
    assert pdf.borrower_id.is_unique and set(pdf.split) == {"train", "validation"}
    for _, stratum in is_validation.groupby([pdf.portfolio, pdf.defaulted]):
        assert stratum.sum() == (3 * len(stratum) + 5) // 10
    assert is_validation[: len(pdf) // 2].mean() == approx(0.3, abs=0.03)


def test_preparation_run_imputes_splits_and_overwrites_outputs(
    spark, small_dir, awkward_dir, tmp_path
):
    preparation.data_preparation_run(spark, small_dir, tmp_path)
    result_df = preparation.data_preparation_run(spark, awkward_dir, tmp_path)
    inputs_df = result_df.select("origin", "row_id", *INPUTS)
    assert_same_rows(inputs_df.toArrow(), run_sql(PREPARED_INPUTS, awkward_dir))

    pdf = to_pandas(result_df)
    assert (pdf.split.isna() == (pdf.origin == "applications")).all()
    for _, stratum in pdf.groupby("defaulted"):
        assert (stratum.split == "validation").sum() == (3 * len(stratum) + 5) // 10
    outputs = [
        pd.read_parquet(tmp_path / name)
        for name in ("train", "validation", "unlabelled")
    ]
    assert sum(map(len, outputs)) == len(pdf)
    expected_counts = {
        "feature_profile": 10,
        "cap_audit": 8,
        "medians": 2,
        "imputation_report": 2,
    }
    assert {
        name: len(read_report(tmp_path / name)) for name in expected_counts
    } == expected_counts
    stability = read_report(tmp_path / "stability_table")
    assert (
        set(stability.feature) == set(INPUTS) and stability.psi.is_monotonic_decreasing
    )
