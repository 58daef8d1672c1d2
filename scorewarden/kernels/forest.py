"""Decision trees stored as flat arrays and evaluated in small blocks of trees.

Throughout this module, ``values`` has one row per model term and one column per observation.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Sized to keep the traversal arrays in the CPU cache.
_TRAVERSAL_BATCH_ROWS = 1024
_TRAVERSAL_BATCH_NODES = 1 << 14


class Forest(NamedTuple):
    """Concatenated node arrays for all trees, 36 bytes per node. Both ``children`` of a leaf point to the leaf."""

    roots: np.ndarray
    term: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def is_leaf(self) -> np.ndarray:
        """Return a boolean mask of the leaf nodes."""
        return self.children[:, 0] == np.arange(len(self.term))

    def blocks(self, block_starts: np.ndarray) -> Iterator["Forest"]:
        """Split the forest into sub-forests starting at the given tree indices."""
        offsets = np.append(self.roots, len(self.term))
        for start, end in pairwise([*block_starts, len(self.roots)]):
            term, threshold, children, value, cover = (
                x[offsets[start] : offsets[end]] for x in self[1:]
            )
            roots, children = (
                x.astype(np.intp) - offsets[start]
                for x in (offsets[start:end], children)
            )
            yield Forest(roots, term.astype(np.intp), threshold, children, value, cover)

    def leaf_values(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's leaf values for all observations. Trees in a block are traversed together."""
        columns = np.arange(n_samples := values.shape[1])
        for block in self.blocks(
            np.arange(0, len(self.roots), _TRAVERSAL_BATCH_NODES // n_samples + 1)
        ):
            # Each node has two entries (right, left), so adding the comparison result selects the child.
            row_offsets = np.repeat(block.term * n_samples, 2)
            threshold = np.repeat(block.threshold, 2)
            idx = np.repeat(2 * block.roots[:, None], n_samples, axis=1)
            child_idx = 2 * block.children[:, ::-1].ravel()
            for _ in block.levels():
                idx += values.take(row_offsets.take(idx) + columns) <= threshold.take(
                    idx
                )
                idx = child_idx.take(idx)
            yield from block.value.take(idx >> 1)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``leaf_values`` across trees using pairwise summation."""

        def sum_pairwise(leaves: Iterator[np.ndarray], n: int) -> np.ndarray:
            return (
                next(leaves)
                if n == 1
                else sum_pairwise(leaves, n // 2) + sum_pairwise(leaves, n - n // 2)
            )

        batches = np.array_split(
            values, values.shape[1] // _TRAVERSAL_BATCH_ROWS + 1, axis=1
        )
        return np.concatenate(
            [
                sum_pairwise(self.leaf_values(batch.copy()), len(self.roots))
                for batch in batches
            ]
        )

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the internal nodes at each depth, starting from the roots."""
        nodes, is_leaf = self.roots, self.is_leaf()
        while len(nodes := nodes[~is_leaf[nodes]]):
            yield nodes
            nodes = self.children[nodes].ravel()
