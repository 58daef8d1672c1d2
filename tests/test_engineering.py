"""Test power transforms, segmentation, weight of evidence and feature selection against brute force."""

from collections import Counter
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pytest import approx

from scorewarden.features import INPUTS
from scorewarden.operators import scaling, terms
from scorewarden.operators.weights import woe_encode, build_woe_table
from scorewarden.plans import engineering
from scorewarden.plans.shared_sql import (
    APPLICANT_FACTORS,
    BORROWER_FACTORS,
    unpivot_inputs_sql,
)
from tests.support import create_df_from_columns, run_sql, to_pandas


def log_likelihood(values, power):
    """Compute the Yeo-Johnson log-likelihood directly, at high precision to avoid catastrophic cancellation."""
    with localcontext(prec=40 + 6 * int(abs(power))):
        power, counts = Decimal(power), Counter(map(Decimal, map(float, values)))
        transformed = {
            x: (
                ((1 + x) ** power - 1) / power
                if x >= 0
                else (1 - (1 - x) ** (2 - power)) / (2 - power)
            )
            for x in counts
        }
        mean = sum(transformed[x] * n for x, n in counts.items()) / len(values)
        variance = sum(
            (transformed[x] - mean) ** 2 * n for x, n in counts.items()
        ) / len(values)
        jacobian = sum((1 + abs(x)).ln().copy_sign(x) * n for x, n in counts.items())
        return (power - 1) * jacobian - variance.ln() * len(values) / 2


def assert_maximum(values, power, likelihood):
    max_likelihood = log_likelihood(values, power)
    assert likelihood == approx(float(max_likelihood), rel=1e-9)
    step = 1e-5 * max(1, abs(power))
    assert all(
        log_likelihood(values, x) < max_likelihood
        for x in (power - step, power + step)
        if abs(x) <= 100
    )


def transformed_inputs(factors_sql, data_dir):
    table = run_sql(f"FROM {factors_sql} ORDER BY 1", data_dir)
    return np.array(table["factors"].to_pylist())[:, : len(INPUTS)]


def squared_distances(points, centroids):
    return ((points[:, None] - np.stack(centroids)) ** 2).sum(axis=2)


def test_yeo_johnson_fit_maximises_likelihood_on_borrower_features(spark, awkward_dir):
    inputs = run_sql(
        f"FROM {unpivot_inputs_sql('borrowers', 'borrower_id')}", awkward_dir
    ).to_pandas()
    rows = engineering.yeo_johnson_fit(spark, awkward_dir).collect()
    assert [row.feature for row in rows] == list(INPUTS)
    for feature, power, likelihood in rows:
        assert_maximum(inputs.x[inputs.feature == feature], power, likelihood)


def test_yeo_johnson_fit_and_transform_handle_extreme_distributions(spark):
    rng = np.random.default_rng(5)
    columns = {
        "rare_flag": np.arange(400) == 0,
        "left_tail": np.where(np.arange(400) < 3, 18, 100),
        "negative": -rng.lognormal(3, 1, 400).round(),
        "both_signs": (rng.standard_cauchy(400) * 1e6).round(),
        "constant": np.full(400, 0.1),
    }
    df = create_df_from_columns(
        spark, **{name: x.astype(float) for name, x in columns.items()}
    )
    fits = scaling.fit_yeo_johnson(df, df.columns)
    transforms = {name: fit.transform for name, fit in fits.items()}
    transformed = to_pandas(scaling.yeo_johnson_transform(df, transforms))

    assert fits.pop("constant") == (1, None, approx((1, 0.1, 1)))
    assert transformed.mean().tolist() == approx([0] * 5, abs=1e-9)
    for name, fit in fits.items():
        assert_maximum(columns[name], fit.power, fit.log_likelihood)
        assert transformed[name].std(ddof=0) == approx(1)


def test_kmeans_assigns_nearest_centroid_with_inertia_comparable_to_stored_model(
    spark, medium_dir, tmp_path
):
    result = to_pandas(
        engineering.kmeans_segments(spark, medium_dir, tmp_path)
    ).sort_values("borrower_id")
    centroids = pd.read_parquet(tmp_path / "centres").sort_values("segment_id").centre
    distances = squared_distances(
        transformed_inputs(BORROWER_FACTORS, medium_dir), centroids
    )
    assert result.cluster_no.tolist() == distances.argmin(axis=1).tolist()
    assert result.squared_distance.to_numpy() == approx(distances.min(axis=1))
    assert result.cluster_no.nunique() == 11
    assert result.squared_distance.sum() <= 1.1 * result.stored_distance.sum()


def test_refit_matches_reference_kmeans_from_stored_centroids(
    spark, awkward_dir, tmp_path
):
    points = transformed_inputs(APPLICANT_FACTORS, awkward_dir)
    stored_centroids = run_sql("FROM segment_centres ORDER BY segment_id", awkward_dir)
    centroids = np.array(stored_centroids["centre"].to_pylist())
    for _ in range(10):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        for segment in set(assignments):
            centroids[segment] = points[assignments == segment].mean(axis=0)

    result = to_pandas(engineering.refit_segments(spark, awkward_dir, tmp_path))
    refitted_centroids = result.pivot(
        index="segment_id", columns="feature", values="new_value"
    )[list(INPUTS)]
    assert refitted_centroids.to_numpy() == approx(centroids)
    sizes = np.bincount(assignments, minlength=len(centroids))
    assert result.groupby("segment_id").n.max().tolist() == sizes.tolist()
    assert len(pd.read_parquet(tmp_path / "centres")) == len(centroids)


def test_woe_encodes_populated_empty_and_unseen_categories(spark):
    df = create_df_from_columns(
        spark, key=list("AAAABBBBBB"), defaulted=[1, 1, 1] + [0] * 7
    )
    woe_table = build_woe_table(df, "key", always=["C"])
    encoded_df = woe_encode(
        create_df_from_columns(spark, key=["A", "B", "C", "D", None]), woe_table, "key"
    )
    expected = {"A": 1.6946, "B": -1.7177, "C": 0.8473, "D": 0, None: 0}
    assert dict(encoded_df.collect()) == approx(expected, abs=1e-4)


def test_selection_ranks_undefined_scores_last_and_breaks_ties_by_position(spark):
    x = np.array([1.0, 2, 3, 4, 6, 8])
    df = create_df_from_columns(
        spark, flat=[0.1] * 6, x=x, twin=x / 3 + 0.7, defaulted=[0, 0, 0, 1, 1, 1]
    )
    scores = terms.anova_f(df, ["flat", "x", "twin"])
    assert sorted(terms.select_percentile(scores, 3, percent=34).collect()) == [
        (1, "flat", None, False),
        (2, "x", approx(9.6), True),
        (3, "twin", approx(9.6), False),
    ]
