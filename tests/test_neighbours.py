"""Test nearest-neighbour search against brute-force pairwise distances."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from scorewarden.kernels.boxes import BoxTree, find_nearest_neighbours
from scorewarden.operators import neighbours
from scorewarden.operators.neighbours import nearest_neighbours
from tests.support import create_df_from_columns


def brute_force_neighbours(points):
    distances = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    nearest = np.rint(distances * 1e9).argmin(axis=1)
    return nearest, distances[np.arange(len(points)), nearest]


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 2**32), st.integers(1, 6), st.sampled_from([0, 1e-12, 0.3]))
def test_single_region_search_matches_brute_force_on_grids_with_ties(
    seed, dimensions, noise
):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 5, (300, dimensions)) + noise * rng.normal(
        size=(300, dimensions)
    )
    points = rng.permutation(np.unique(points, axis=0))
    nearest, distance = find_nearest_neighbours(
        points, np.full(len(points), np.inf), points
    )
    assert nearest.tolist() == brute_force_neighbours(points)[
        0
    ].tolist() and distance == approx(brute_force_neighbours(points)[1])


def test_leaf_visits_per_point_stay_roughly_constant_with_10x_data():
    def mean_leaf_visits(n):
        points = np.random.default_rng(0).normal(size=(n, 4))
        _, distance = find_nearest_neighbours(points, np.full(n, np.inf), points)
        return (
            len(BoxTree.grow(points, 100).other_leaves_within(points, distance)[0]) / n
        )

    assert mean_leaf_visits(30_000) < 2 * mean_leaf_visits(3000) < 4


def test_cross_region_search_matches_brute_force_with_duplicate_points_and_near_ties(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "REGION_SITES", 40)
    rng = np.random.default_rng(1)
    duplicates = np.zeros((600, 3))
    near_duplicates = [[1e-11, 0, -0.0], [-0.0, 0, 0]]
    outliers = [[50, 0, 0], [0, 900, 0]]
    points = np.vstack(
        [
            rng.normal(size=(900, 3)),
            rng.integers(-3, 4, (300, 3)),
            duplicates,
            near_duplicates,
            outliers,
        ]
    )
    points = np.vstack([near_duplicates[0], rng.permutation(points)])
    df = create_df_from_columns(
        spark,
        key=range(len(points)),
        point=-np.arange(len(points)),
        **dict(zip("xyz", points.T.copy())),
    )
    actual = sorted(nearest_neighbours(df, list("xyz"), "key", ["point"]).collect())
    nearest, distance = brute_force_neighbours(points)
    assert [row.neighbour for row in actual] == [(key, -key) for key in nearest]
    assert [row.distance for row in actual] == approx(distance.tolist(), abs=1e-14)


@pytest.mark.parametrize(
    ("count", "expected"),
    [
        (0, []),
        (1, [(0, None, None)]),
        (3, [(0, (1,), 0.0), (1, (0,), 0.0), (2, (0,), 0.0)]),
    ],
)
def test_handles_empty_single_row_and_all_duplicate_inputs(spark, count, expected):
    df = spark.range(count).selectExpr("id", "1D AS x")
    assert sorted(nearest_neighbours(df, ["x"], "id").collect()) == expected


def test_cross_region_queries_are_split_into_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHIFT_VISITORS", 40)
    batched_dfs = []
    assign_batches = neighbours._in_shifts
    monkeypatch.setattr(
        neighbours,
        "_in_shifts",
        lambda *args: batched_dfs.extend(assign_batches(*args)) or batched_dfs,
    )
    points = np.random.default_rng(2).normal(size=(1000, 6))
    df = create_df_from_columns(
        spark, key=range(len(points)), **dict(zip("uvwxyz", points.T.copy()))
    )
    actual = sorted(nearest_neighbours(df, list("uvwxyz"), "key").collect())
    assert [row.neighbour.key for row in actual] == brute_force_neighbours(points)[
        0
    ].tolist()
    batch_sizes = batched_dfs[0].groupBy("visited", "shift").count().collect()
    assert (
        max(row["count"] for row in batch_sizes) < 80
        and max(row.shift for row in batch_sizes) > 1
    )


def test_memory_is_bounded_when_every_box_is_within_search_radius():
    points = np.random.default_rng(3).normal(size=(4000, 16))
    tracemalloc.start()
    find_nearest_neighbours(points, np.full(len(points), np.inf), points)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 120e6
