"""Test pivot-based k-means against brute-force k-means using Python's arbitrary-precision integers."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorewarden.llm.clustering import ClusterSettings, cluster_vectors
from scorewarden.llm.pivots import nearest_centroids, pivot_distances, select_pivots
from tests.llm.support import CONFLICTING_COLUMNS, sort_rows

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0, 4.0],
    *([1.0, x, 0.0] for x in (None, math.nan, -math.inf, 1e300)),
]


def create_vectors_df(spark, rows, partitions=3):
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    return df.repartition(partitions).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def nearest(vector, centroids):
    return min(
        (sum((x - y) ** 2 for x, y in zip(vector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )[::-1]


def brute_force_kmeans(rows, clusters, rounds):
    def sampling_key(row):
        return (
            "z"
            if row[0] is None
            else hashlib.sha256(f"3:{row[0]}".encode()).hexdigest()
        ), row[1]

    rows = [(vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows]
    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:clusters]]
    for _ in range(rounds):
        labels = [nearest(vector, centroids)[0] for _, vector in rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(rows, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [(vec_id, *nearest(vector, centroids)) for vec_id, vector in rows], centroids


def as_bigint(value):
    return value if value < 2**63 else None


def assert_matches_brute_force(spark, rows, clusters, rounds, unusable=()):
    vectors_df = create_vectors_df(spark, [*rows, *enumerate(unusable, start=10_000)])
    actual = cluster_vectors(vectors_df, 3, ClusterSettings(clusters, rounds, pivots=4))
    members, centroids = brute_force_kmeans(rows, clusters, rounds)
    expected = [
        (vec_id, cluster, as_bigint(distance)) for vec_id, cluster, distance in members
    ]
    assert sort_rows(actual.members.drop("measured").collect()) == sort_rows(expected)
    cluster_distances = [
        [distance for _, label, distance in members if label == i]
        for i in range(len(centroids))
    ]
    summary = [
        (i, centroids[i], len(distances), as_bigint(sum(distances)))
        for i, distances in enumerate(cluster_distances)
    ]
    assert sort_rows(actual.clusters.collect()) == sort_rows(summary)
    return actual


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 2**32), st.integers(1, 4), st.sampled_from([1, 3, 10**6, 10**18]))
def test_bounds_never_prune_nearest_or_tied_centroids(seed, dimensions, scale):
    points = np.random.default_rng(seed).integers(-3, 4, (40, dimensions)) * scale
    centroids = points[:9]
    pivots = select_pivots(points[5:], 3)
    actual = nearest_centroids(
        points,
        pivot_distances(points, pivots),
        centroids,
        pivot_distances(centroids, pivots),
    )
    assert list(zip(actual.cluster, actual.distance)) == [
        nearest(x, centroids.tolist()) for x in points.tolist()
    ]


def test_clusters_match_brute_force_and_most_centroids_are_pruned(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(12, 3))[rng.integers(12, size=600)]
        + rng.normal(size=(600, 3)) / 10
    ).tolist()
    skewed_rows = [(1000 + i, [0.5, -0.25, 0.0]) for i in range(300)]
    rows = [
        *enumerate(points),
        *skewed_rows,
        (None, [-0.0, 1e-9, -1e-9]),
        (7, points[7]),
        (7, [1.0, 1.0, 1.0]),
    ]
    actual = assert_matches_brute_force(
        spark, rows, clusters=16, rounds=4, unusable=INVALID_EMBEDDINGS
    )
    assert actual.members.agg(F.avg("measured")).first()[0] < 4


def test_assignments_are_exact_when_distances_overflow_bigint(spark):
    rows = list(
        enumerate(
            [[x, 0.5, -x] for x in (4e15, 4e15, 4e15, -4e15, 3e15, 1.0, 2.0, 1e6)]
        )
    )
    assert_matches_brute_force(spark, rows, clusters=3, rounds=2)


@pytest.mark.parametrize("count", [0, 2])
def test_cluster_count_is_capped_at_vector_count(spark, count):
    assert_matches_brute_force(
        spark, [(i, [1.0, 2.0, 3.0]) for i in range(count)], 8, 10, INVALID_EMBEDDINGS
    )
