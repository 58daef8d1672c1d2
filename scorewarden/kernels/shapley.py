"""Exact Shapley values and interaction values for a forest, accumulated block by block.

Each leaf defines a cooperative game among the distinct terms on its path, called *slots*. Let ``satisfied`` be 1 if
an observation meets the leaf's conditions on a slot, and ``fraction`` the fraction of the cover that does. The game's
multilinear extension is the leaf value times the product over slots of ``satisfied * t + fraction * (1 - t)``. Its
partial derivative with respect to one slot, integrated over t in [0, 1], is that slot's Shapley value (Owen, 1972);
the mixed derivative for two slots gives their interaction index (Grabisch and Roubens, 1999). Gauss-Legendre
quadrature evaluates these integrals exactly.

Each block precomputes lookup tables for every bitmask of failed conditions, and observations are looked up by their
bitmask. The tables are then discarded, so memory does not grow with the number of trees.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from scorewarden.kernels.arrays import iter_group_indices
from scorewarden.kernels.forest import Forest

# A leaf's lookup tables double in size with every slot.
MAX_SLOTS = 12

_BLOCK_NODES = 1024
# Fixed so that an observation's summation order is the same in any batch.
_LOOKUP_BATCH_SIZE = 16


def attributions(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Compute the Shapley value of every term for every observation, in the same shape as ``values``."""
    totals = np.zeros(values.shape)
    for games in _blocks(forest):
        games.add_effects(totals, games.failed(values), np.arange(len(values)))
    return totals


def term_pairs(forest: Forest, n_terms: int) -> np.ndarray:
    """Return the pairs of terms that share a path, lower index first, including self-pairs."""
    cooccurs = np.zeros((n_terms + 1, n_terms + 1), bool)
    for games in _blocks(forest):
        cooccurs[games.terms[:, None], games.terms] = True
    return np.argwhere(np.triu(cooccurs[:n_terms, :n_terms]))


def compute_interaction_values(
    forest: Forest, values: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute SHAP interaction values for the pairs returned by ``term_pairs``.

    Distinct terms get half their interaction index. Self-pairs get the main effect: Shapley value minus interactions.
    """
    pair_index = np.zeros((len(values), len(values)), np.intp)
    pair_index[*pairs.T] = pair_index[*pairs.T[::-1]] = np.arange(len(pairs))
    totals = np.zeros((len(pairs), values.shape[1]))
    for games in _blocks(forest):
        failed_masks = games.failed(values)
        games.add_effects(totals, failed_masks, pair_index.diagonal())
        games.add_effects(totals, failed_masks, pair_index)
    for interaction, (i, j) in zip(totals, pairs.tolist()):
        if i != j:
            interaction /= 2
            totals[pair_index[i, i]] -= interaction
            totals[pair_index[j, j]] -= interaction
    return totals


class _LeafGames:
    """Per-leaf games for one block of trees.

    ``terms`` and ``shares`` (cover fractions) are indexed by slot and leaf. Unused slots have term -1.
    """

    def __init__(self, block: Forest):
        self._block = block
        self._leaves = np.flatnonzero(block.is_leaf())
        self._splits = []
        terms = np.full((len(block.term), MAX_SLOTS + 1), -1)
        fractions = np.ones((len(block.term), MAX_SLOTS + 1))
        for nodes in block.levels():
            slots = (
                (terms[nodes] == block.term[nodes, None]) | (terms[nodes] < 0)
            ).argmax(axis=1)
            if slots.max() == MAX_SLOTS:
                raise ValueError(
                    f"a path through a tree may split on at most {MAX_SLOTS} different terms"
                )
            for children in block.children[nodes].T:
                terms[children], fractions[children] = terms[nodes], fractions[nodes]
                terms[children, slots] = block.term[nodes]
                fractions[children, slots] *= block.cover[children] / block.cover[nodes]
            self._splits.append((nodes, slots))
        n_slots = (terms >= 0).any(axis=0).sum()
        self.terms, self.shares = (
            terms[self._leaves, :n_slots].T.copy(),
            fractions[self._leaves, :n_slots].T.copy(),
        )

    def failed(self, values: np.ndarray) -> np.ndarray:
        """Return a bitmask per leaf and observation, with a bit set for each slot whose path conditions fail."""
        block = self._block
        dtype = np.min_scalar_type((1 << len(self.terms)) - 1)
        masks = np.zeros((len(block.term), values.shape[1]), dtype)
        for nodes, slots in self._splits:
            bits, (left, right) = (1 << slots[:, None]).astype(dtype), block.children[
                nodes
            ].T
            left_bits = (
                values[block.term[nodes]] <= block.threshold[nodes, None]
            ) * bits
            masks[left], masks[right] = (
                masks[nodes] | (left_bits ^ bits),
                masks[nodes] | left_bits,
            )
        return masks[self._leaves]

    def add_effects(
        self, totals: np.ndarray, failed_masks: np.ndarray, row_index: np.ndarray
    ) -> None:
        """Add Shapley values (1-D ``row_index``) or interaction indices (2-D) to ``totals`` in place.

        ``row_index`` maps each term or combination of terms to its row in ``totals``.
        """
        subsets = np.array(list(combinations(range(len(self.terms)), row_index.ndim)))
        if not len(subsets):
            return
        tables = self._tables(subsets)
        subset_idx, leaves = np.nonzero(self.terms[subsets[:, -1]] >= 0)
        offsets = (subset_idx * len(self._leaves) + leaves)[:, None] << len(self.terms)
        for row, chunk in iter_group_indices(
            row_index[*self.terms[subsets[subset_idx].T, leaves]], _LOOKUP_BATCH_SIZE
        ):
            totals[row] += tables.take(
                failed_masks[leaves[chunk]] + offsets[chunk], mode="wrap"
            ).sum(axis=0)

    def _tables(self, subsets: np.ndarray) -> np.ndarray:
        """Tabulate the integrated partial derivative of the multilinear extension per slot subset, leaf and bitmask.

        Products for the low and high bits are computed separately, so the quadrature sum is a matrix multiplication.
        """
        low_bits = (len(self.terms) + 1) // 2
        nodes, weights = np.polynomial.legendre.leggauss(low_bits)
        t = (nodes[:, None] + 1) / 2
        satisfied = np.array([1, 0])[:, None, None]
        fractions = self.shares[:, None, None]
        factors = satisfied * t + fractions * (1 - t)
        scale = self._block.value[self._leaves] * weights[:, None] / 2
        tables = np.empty(
            (
                len(subsets),
                len(self._leaves),
                1 << len(self.terms) - low_bits,
                1 << low_bits,
            )
        )
        for slots, table in zip(subsets.tolist(), tables):
            deriv_factors = [
                satisfied - fractions[slot] if slot in slots else factor
                for slot, factor in enumerate(factors)
            ]
            high = _products_by_pattern(deriv_factors[low_bits:], scale)
            low = _products_by_pattern(deriv_factors[:low_bits], np.ones_like(scale))
            np.matmul(high.transpose(2, 0, 1).copy(), low.T.copy(), out=table)
        return tables


def _products_by_pattern(factors: list[np.ndarray], scale: np.ndarray) -> np.ndarray:
    """Multiply ``scale`` by the slot factors for every combination of satisfied and failed slots."""
    products = scale[None]
    for factor in factors:
        products = (factor[:, None] * products).reshape(-1, *scale.shape)
    return products


def _blocks(forest: Forest) -> Iterator[_LeafGames]:
    return map(
        _LeafGames,
        forest.blocks(np.unique(forest.roots // _BLOCK_NODES, return_index=True)[1]),
    )
