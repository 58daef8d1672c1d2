"""A k-d tree with bounding boxes, for spatial partitioning and nearest-neighbour search within a partition."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from scorewarden.kernels.arrays import iter_group_indices

# Distances that are equal when rounded to this many decimal places are treated as ties.
DECIMALS = 9

_LEAF_SIZE = 48
_QUERY_BATCH_SIZE = 4096

# Batch sizes in (point, box) pairs. An outlier's search radius can overlap most boxes.
_DISTANCE_CHECK_BATCH_SIZE = 8192
_MAX_CANDIDATES_PER_BATCH = 500_000


class BoxTree(NamedTuple):
    """Array-backed k-d tree. Parents precede children, siblings are adjacent, and a leaf's ``first_child`` is 0."""

    dimension: np.ndarray
    cut: np.ndarray
    first_child: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int) -> "BoxTree":
        """Build a tree from distinct points, with at most ``leaf_size`` points per leaf.

        Each node splits its highest-variance dimension between the two distinct values closest to the median rank.
        """
        partitions, splits, boxes = [points], [], []
        for node, subset in enumerate(partitions):
            boxes.append((subset.min(axis=0), subset.max(axis=0)))
            if len(subset) <= leaf_size:
                splits.append((0, 0.0, 0))
                continue
            dimension = np.where(
                boxes[-1][0] < boxes[-1][1], subset.var(axis=0), -1
            ).argmax()
            values = np.sort(subset[:, dimension])
            split_candidates = np.flatnonzero(np.diff(values))
            split_idx = split_candidates[
                np.abs(split_candidates + 1 - len(subset) / 2).argmin()
            ]
            threshold = min(
                values[split_idx : split_idx + 2].mean(),
                np.nextafter(values[split_idx + 1], -np.inf),
            )
            splits.append((dimension, threshold, len(partitions)))
            partitions += [
                subset[subset[:, dimension] <= threshold],
                subset[subset[:, dimension] > threshold],
            ]
            partitions[node] = None
        return cls(*map(np.array, (*zip(*splits), *zip(*boxes))))

    def around(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> "BoxTree":
        """Return a tree with the same splits and boxes rebuilt from the given leaf bounds. Other leaves are empty."""
        tree = self._replace(
            low=np.full_like(self.low, np.inf), high=np.full_like(self.high, -np.inf)
        )
        tree.low[leaves], tree.high[leaves] = low, high
        for node in np.flatnonzero(self.first_child)[::-1]:
            children = slice(self.first_child[node], self.first_child[node] + 2)
            tree.low[node], tree.high[node] = tree.low[children].min(axis=0), tree.high[
                children
            ].max(axis=0)
        return tree

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index for each point."""
        node = np.zeros(len(points), np.int64)
        while len(active := np.flatnonzero(self.first_child[node])):
            parent = node[active]
            node[active] = self.first_child[parent] + (
                points[active, self.dimension[parent]] > self.cut[parent]
            )
        return node

    def other_leaves_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point and leaf indices for boxes within each point's ``radius``, excluding the point's own leaf."""
        return tuple(np.hstack(list(self.pairs_within(points, radius))))

    def pairs_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield ``other_leaves_within`` pairs in bounded batches. Depth-first traversal keeps the stack small."""
        radius_sq = (radius + 2 * 10.0**-DECIMALS) ** 2
        matches = []
        own_leaf, n_matches = self.leaf_of(points), 0
        stack = [np.stack([np.arange(len(points)), np.zeros(len(points), np.int64)])]
        while stack:
            point, node = pairs = stack.pop()
            deltas = np.maximum(
                np.maximum(
                    self.low[node] - points[point], points[point] - self.high[node]
                ),
                0,
            )
            in_range = np.einsum("ij,ij->i", deltas, deltas) < radius_sq[point]
            child = self.first_child[node]
            matches.append(
                pairs[:, in_range & (child == 0) & (node != own_leaf[point])]
            )
            descend = in_range & (child > 0)
            child_pairs = np.stack(
                [np.repeat(point[descend], 2), (child[descend, None] + [0, 1]).ravel()]
            )
            stack += [
                child_pairs[:, i : i + _DISTANCE_CHECK_BATCH_SIZE]
                for i in range(0, child_pairs.shape[1], _DISTANCE_CHECK_BATCH_SIZE)
            ]
            if (
                n_matches := n_matches + matches[-1].shape[1]
            ) >= _MAX_CANDIDATES_PER_BATCH or not stack:
                yield np.hstack(matches)
                matches, n_matches = [], 0


def find_nearest_neighbours(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of each query's nearest neighbour in distinct ``points``, excluding exact matches.

    Ties are broken by lowest index. If no point is within the query's radius, a farther one or an infinite distance
    may be returned.
    """
    tree = BoxTree.grow(points, _LEAF_SIZE)
    indices_by_leaf = dict(iter_group_indices(tree.leaf_of(points), _LEAF_SIZE))
    nearest_idx = np.zeros(len(queries), np.int64)
    nearest_dist = np.full(len(queries), np.inf)

    def search_leaves(query_indices: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, chunk in iter_group_indices(leaves, _QUERY_BATCH_SIZE):
            rows = query_indices[chunk]
            deltas = queries[rows, None] - points[indices_by_leaf[leaf]]
            distances = np.sqrt(np.einsum("ijk,ijk->ij", deltas, deltas))
            distances[distances == 0] = np.inf
            best = np.rint(distances * 10.0**DECIMALS).argmin(axis=1)
            candidate_idx = indices_by_leaf[leaf][best]
            candidate_dist = distances[np.arange(len(rows)), best]
            new_key, current_key = np.rint(
                np.stack([candidate_dist, nearest_dist[rows]]) * 10.0**DECIMALS
            )
            better = (new_key < current_key) | (
                (new_key == current_key) & (candidate_idx < nearest_idx[rows])
            )
            nearest_idx[rows[better]], nearest_dist[rows[better]] = (
                candidate_idx[better],
                candidate_dist[better],
            )

    for batch in np.array_split(
        np.argsort(tree.leaf_of(queries)), len(queries) // _QUERY_BATCH_SIZE + 1
    ):
        search_leaves(batch, tree.leaf_of(queries[batch]))
        for positions, leaves in tree.pairs_within(
            queries[batch], np.minimum(radii[batch], nearest_dist[batch])
        ):
            search_leaves(batch[positions], leaves)
    return nearest_idx, nearest_dist
