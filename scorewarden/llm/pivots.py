"""Exact nearest-centroid search for integer vectors, pruned using precomputed distances to fixed pivots.

By the triangle inequality, the difference between a vector's and a centroid's distances to any pivot is a lower bound
on their distance. Centroids are visited in ascending order of this bound, and pruned if it exceeds the best distance
found so far (Micó, Oncina and Vidal, "A New Version of the Nearest-Neighbour Approximating and Eliminating
Search Algorithm", 1994). Bounds are doubles with a safety margin; assignments use exact integer distances.
"""

from typing import NamedTuple

import numpy as np

# Well above the relative error of a double-precision square root.
_PRUNING_TOLERANCE = 1e-12


class ClusterAssignment(NamedTuple):
    """Each vector's ``cluster``, squared ``distance`` and number of centroids evaluated (``measured``)."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


def upcast_to_avoid_overflow(*vectors: np.ndarray) -> list[np.ndarray]:
    """Upcast the vectors to Python ints if a squared distance could exceed 63 bits; otherwise return them unchanged."""
    max_abs = max(max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in vectors)
    return [
        x.astype(object) if (x.shape[-1] * (2 * max_abs) ** 2) >> 63 else x
        for x in vectors
    ]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise squared Euclidean distances."""
    diffs = np.subtract(*upcast_to_avoid_overflow(left, right))
    return (diffs * diffs).sum(axis=-1)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from every vector to every pivot."""
    return np.sqrt(
        np.stack(
            [squared_distances(vectors, pivot).astype(float) for pivot in pivots],
            axis=1,
        )
    )


def select_pivots(candidates: np.ndarray, max_pivots: int) -> np.ndarray:
    """Greedily select up to ``max_pivots`` candidates, each maximising the sum of distances to those already selected."""
    selected = [0]
    distance_sums = np.zeros(len(candidates))
    while len(selected) < min(max_pivots, len(candidates)):
        distance_sums += pivot_distances(candidates, candidates[selected[-1:]])[:, 0]
        distance_sums[selected] = -np.inf
        selected.append(int(distance_sums.argmax()))
    return candidates[selected]


def nearest_centroids(
    vectors: np.ndarray,
    vectors_to_pivots: np.ndarray,
    centroids: np.ndarray,
    centroids_to_pivots: np.ndarray,
) -> ClusterAssignment:
    """Assign each vector to its nearest centroid. Ties go to the lowest centroid index."""
    lower_bounds = np.zeros((len(vectors), len(centroids)))
    for vector_dist, centroid_dist in zip(
        vectors_to_pivots.T[:, :, None], centroids_to_pivots.T
    ):
        np.maximum(
            lower_bounds,
            np.abs(vector_dist - centroid_dist)
            - _PRUNING_TOLERANCE * (vector_dist + centroid_dist),
            out=lower_bounds,
        )
    order = np.argsort(lower_bounds, axis=1)
    active = np.arange(len(vectors))
    vectors, centroids = upcast_to_avoid_overflow(vectors, centroids)

    best = ClusterAssignment(
        order[:, 0].copy(),
        squared_distances(vectors, centroids[order[:, 0]]),
        np.ones_like(active),
    )
    for candidates in order.T[1:]:
        active = active[
            lower_bounds[active, candidates[active]] ** 2
            <= best.distance[active].astype(float)
        ]
        if not len(active):
            break
        cluster = candidates[active]
        best_distance = best.distance[active]
        distance = squared_distances(vectors[active], centroids[cluster])
        is_better = (distance < best_distance) | (
            (distance == best_distance) & (cluster < best.cluster[active])
        )
        best.cluster[active[is_better]], best.distance[active[is_better]] = (
            cluster[is_better],
            distance[is_better],
        )
        best.measured[active] += 1
    return best
