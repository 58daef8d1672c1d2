"""Optimal binning: merge adjacent pre-bins to maximize information value with monotonic weight of evidence."""

import numpy as np

# Information values within this tolerance are treated as ties.
TIE_TOLERANCE = 1e-12


def find_optimal_bin_edges(
    gain: np.ndarray, odds: np.ndarray, max_bins: int
) -> list[int]:
    """Return the bin edges, from 0 to the number of pre-bins, that maximize total ``gain``.

    Entry ``[i, j]`` of each matrix describes the bin from edge i to edge j; disallowed bins have gain ``-inf``.
    The ``odds`` must be strictly monotonic across bins. Ties are broken by fewest bins, then lowest edges.
    """
    directions = [
        (trend, _compute_suffix_gains(gain, trend, max_bins)) for trend in (odds, -odds)
    ]
    target = max(best[:, 0].max() for _, best in directions) - TIE_TOLERANCE
    candidates = [
        _reconstruct_edges(gain, trend, best, target)
        for trend, best in directions
        if best[:, 0].max() >= target
    ]
    return min(candidates, key=lambda edges: (len(edges), edges))


def _compute_suffix_gains(
    gain: np.ndarray, trend: np.ndarray, max_bins: int
) -> np.ndarray:
    """Build the dynamic programming table of maximum gains for strictly increasing ``trend``.

    Entry ``[k, i, j]`` is the best total gain of the bin from i to j plus k more bins that extend to the last edge.
    """
    best = np.full((max_bins, *gain.shape), -np.inf)
    best[0, :, -1] = gain[:, -1]
    is_increasing = trend[:, :, None] < trend
    for remaining_bins in range(1, max_bins):
        best[remaining_bins] = gain + np.where(
            is_increasing, best[remaining_bins - 1], -np.inf
        ).max(axis=2)
    return best


def _reconstruct_edges(
    gain: np.ndarray, trend: np.ndarray, best: np.ndarray, target: float
) -> list[int]:
    """Recover edges that reach the ``target`` gain with the fewest bins, always taking the lowest feasible edge."""
    edges, prev_trend = [0], -np.inf
    for remaining_bins in range((best[:, 0].max(axis=1) >= target).argmax(), -1, -1):
        candidate_gains = np.where(
            trend[edges[-1]] > prev_trend, best[remaining_bins, edges[-1]], -np.inf
        )
        edge = int((candidate_gains >= min(target, candidate_gains.max())).argmax())
        target = target - gain[edges[-1], edge]
        prev_trend = trend[edges[-1], edge]
        edges.append(edge)
    return edges
