"""K-means over embeddings in integer arithmetic, so results do not depend on partitioning or rounding error.

The vectors are materialised once along with their distances to a few fixed pivots. Each round is then one scan of
that table: ``pivots`` prunes centroids where it can and computes distances to the rest, and each task emits only
one partial sum per centroid. The vectors are never shuffled, so skewed cluster sizes are safe. The driver holds
only the centroids and a bounded sample of vectors.

A vector is dropped if it is NULL, has the wrong length, or has a component that is NULL, not finite, or too
large for a bigint once scaled. Rows with a NULL or duplicate id are clustered like any other. Other columns
are ignored, and empty input produces no centroids and no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.llm.arrays import Ragged, runs
from scorewarden.llm.corpus import stored
from scorewarden.llm.pivots import (
    ClusterAssignment,
    nearest_centroids,
    pivot_distances,
    select_pivots,
    upcast_to_avoid_overflow,
)
from scorewarden.operators.frames import create_parameter_table

# Sample size for pivot selection. The choice of pivots affects only performance.
PIVOT_CANDIDATES = 256

_MAX_BOUNDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ClusterSettings:
    """The number of clusters and rounds, and the ``scale`` by which components are multiplied before flooring.

    The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<id>``, in that order. Ties between
    duplicate ids are broken by vector, and NULL ids sort last. The cluster count is capped at the vector count.
    """

    clusters: int = 8
    rounds: int = 10
    scale: int = 1024
    seed: int = 3
    pivots: int = 8

    def __post_init__(self):
        if min(self.clusters, self.scale, self.pivots) < 1 or self.rounds < 0:
            raise ValueError(
                "clusters, scale and pivots must be positive, and rounds must not be negative"
            )


class Clustering(NamedTuple):
    """The result of ``cluster_vectors``. A distance or inertia that overflows a bigint is NULL.

    * ``members``: each vector's id, ``cluster``, squared ``distance`` and number of centroids ``measured``.
    * ``clusters``: each ``cluster`` with its ``centroid``, ``size`` and ``inertia`` (sum of squared distances).
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    df: DataFrame,
    dimensions: int,
    settings: ClusterSettings = ClusterSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Run k-means: assign vectors to the nearest centroid, then update each centroid to its cluster's floored mean.

    Ties go to the lowest cluster index, and an empty cluster keeps its centroid. A final assignment pass runs
    after the last round, or as soon as the centroids converge.
    """
    vectors = _quantize_vectors(
        df.select(id_column, vector_column).toDF("id", "vector"),
        dimensions,
        settings.scale,
    )
    sample = _sample_vectors(
        vectors, max(settings.clusters, PIVOT_CANDIDATES), settings.seed, df.count()
    )
    sample = np.array(sample, np.int64).reshape(-1, dimensions)
    # Fall back to the origin as a pivot when there are no vectors.
    pivots = select_pivots(
        sample if len(sample) else np.zeros((1, dimensions), np.int64), settings.pivots
    )
    indexed_df = stored(_with_pivot_distances(vectors, pivots), "pivot-table")

    search = _Search.of(sample[: settings.clusters], pivots)
    for _ in range(settings.rounds):
        new_centroids = search.moved_centroids(indexed_df)
        if np.array_equal(new_centroids, search.centroids):
            break
        search = _Search.of(new_centroids, pivots)
    members = stored(search.members(indexed_df), "cluster-members")
    return Clustering(
        members.withColumnRenamed("id", id_column),
        _summarize_clusters(members, search.centroids),
    )


class _Search(NamedTuple):
    """The centroids of one round with their distances to the pivots."""

    centroids: np.ndarray
    to_pivots: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, pivots: np.ndarray) -> "_Search":
        return cls(centroids, pivot_distances(centroids, pivots))

    def moved_centroids(self, df: DataFrame) -> np.ndarray:
        """Compute each cluster's floored mean. Sums use decimals to avoid overflow at any row count."""
        schema = "cluster long, component long, size long, total decimal(38, 0)"
        sums = (
            df.drop("id")
            .mapInArrow(self._sum_up, schema)
            .groupBy("cluster", "component")
            .sum("size", "total")
        )
        new_centroids = self.centroids.copy()
        for cluster, component, size, total in sums.collect():
            new_centroids[cluster, component] = int(total) // size
        return new_centroids

    def members(self, df: DataFrame) -> DataFrame:
        """Return each vector's id with its ``ClusterAssignment``."""

        def assign_clusters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, _, (cluster, distance, measured) in self._assigned(batches):
                fits_int64 = (distance < 2**63).astype(bool)
                distance = pa.array(
                    np.where(fits_int64, distance, 0).astype(np.int64), mask=~fits_int64
                )
                columns = {
                    "cluster": cluster.astype(np.int32),
                    "distance": distance,
                    "measured": measured,
                }
                yield pa.record_batch({"id": chunk["id"], **columns})

        id_field = f"id {df.schema['id'].dataType.simpleString()}"
        return df.mapInArrow(
            assign_clusters, f"{id_field}, cluster int, distance long, measured long"
        )

    def _assigned(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, ClusterAssignment]]:
        step = _MAX_BOUNDS_PER_BATCH // (len(self.centroids) + 1) + 1
        for chunk in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            vectors = _to_matrix(chunk["vector"])
            yield chunk, vectors, nearest_centroids(
                vectors, _to_matrix(chunk["to_pivots"]), *self
            )

    def _sum_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(self.centroids.shape, np.int64)
        totals = np.zeros(self.centroids.shape, object)
        for _, vectors, assignment in self._assigned(batches):
            order = np.argsort(assignment.cluster)
            starts, lengths = runs(assignment.cluster[order])
            clusters = assignment.cluster[order[starts]]
            sizes[clusters] += lengths[:, None]
            totals[clusters] += np.add.reduceat(
                *upcast_to_avoid_overflow(vectors[order]), starts
            ).astype(object)
        cluster, component = non_empty = np.nonzero(sizes)
        total = pa.array(totals[non_empty].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch(
            {
                "cluster": cluster,
                "component": component,
                "size": sizes[non_empty],
                "total": total,
            }
        )


def _quantize_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Scale and floor the valid vectors. Spark orders NaN above all numbers, so the range check also drops NaN."""
    in_range = F.forall("vector", lambda x: F.abs(x.cast("double") * scale) < 2.0**63)
    quantized = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter((F.array_size("vector") == dimensions) & in_range).withColumn(
        "vector", quantized
    )


def _sample_vectors(
    vectors: DataFrame, sample_size: int, seed: int, total_rows: int
) -> list[list[int]]:
    """Sample the vectors with the lowest id hashes. A threshold filter avoids fetching a full top-k from every task."""
    hashed = vectors.withColumn(
        "lot", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    )
    threshold = (2 * sample_size << 256) // (total_rows + 1)
    while True:
        candidates = (
            hashed
            if threshold >> 256
            else hashed.filter(F.col("lot") < f"{threshold:064x}")
        )
        sample = candidates.orderBy(F.asc_nulls_last("lot"), "vector").take(sample_size)
        if len(sample) == sample_size or candidates is hashed:
            return [row.vector for row in sample]
        threshold *= 4


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        return Ragged(
            pivot_distances(_to_matrix(vectors), pivots).ravel(),
            np.full(len(vectors), len(pivots)),
        ).to_arrow()

    return vectors.withColumn("to_pivots", compute_distances("vector"))


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    inertia = F.when(F.count("distance") == F.count("*"), F.try_sum("distance"))
    stats = {
        cluster: rest
        for cluster, *rest in members.groupBy("cluster")
        .agg(F.count("*"), inertia)
        .collect()
    }
    rows = [
        (cluster, centroid, *stats.get(cluster, (0, 0)))
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    return create_parameter_table(
        members.sparkSession,
        rows,
        "cluster int, centroid array<long>, size long, inertia long",
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
