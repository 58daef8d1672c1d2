"""Poisson bootstrap over one score range.

Input rows contain a ``score``, its ``bad`` and ``good`` counts, and a hashed random seed in ``dice``.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

_WEIGHTS_AT_ONCE = 1 << 19

# Means up to this limit use a CDF lookup table. Counts beyond its width have probability below 1e-18.
_CDF_TABLE_MAX_MEAN = 32
_CDF_TABLE_WIDTH = 96


def bootstrap_class_counts(
    score_counts: pa.Table, keys: Sequence[str], replicates: int
) -> pa.Table:
    """Return the score range's ``bad`` and ``good`` row counts per ``replicate``."""
    totals = sum(
        np.array([bad.sum(axis=0), good.sum(axis=0)])
        for _, bad, good in _iter_bootstrap_blocks(score_counts, replicates)
    )
    return _build_replicate_table(
        score_counts, keys, {"bad": totals[0], "good": totals[1]}
    )


def resampled_figures(
    score_counts: pa.Table, offsets: pa.Table, keys: Sequence[str]
) -> pa.Table:
    """Compute the range's contribution to the group's ``auc`` and ``brier``, and its maximum ``ks``, per ``replicate``.

    ``offsets`` holds each replicate's cumulative counts from higher score ranges (``tp``, ``fp``) and group totals.
    """
    offsets = offsets.sort_by("replicate")
    tp, fp, n_bad, n_good = (
        offsets[name].to_numpy().astype(float)
        for name in ("tp", "fp", "bad_total", "good_total")
    )
    concordant_pairs, max_separation, squared_error = np.zeros((3, len(offsets)))
    for score, bad, good in _iter_bootstrap_blocks(score_counts, len(offsets) - 1):
        tps = tp + bad.cumsum(axis=0)
        fps = fp + good.cumsum(axis=0)
        concordant_pairs += (good * (tps - bad / 2)).sum(axis=0)
        max_separation = np.maximum(
            max_separation, (tps * n_good - fps * n_bad).max(axis=0)
        )
        squared_error += (bad * (1 - score) ** 2 + good * score**2).sum(axis=0)
        tp, fp = tps[-1], fps[-1]
    n_pairs = n_bad * n_good
    rank_metrics = {
        "auc": _safe_divide(concordant_pairs, n_pairs),
        "ks": _safe_divide(max_separation, n_pairs),
    }
    return _build_replicate_table(
        score_counts,
        keys,
        {**rank_metrics, "brier": _safe_divide(squared_error, n_bad + n_good)},
    )


def poisson_counts(means: np.ndarray, dice: np.ndarray, replicates: int) -> np.ndarray:
    """Return one row per integer mean: the mean itself, followed by ``replicates`` Poisson samples.

    The samples depend only on the mean and its 64-bit seed in ``dice``.
    """
    counts = np.repeat(means[:, None], replicates + 1, axis=1)
    use_table = (means > 0) & (means <= _CDF_TABLE_MAX_MEAN)
    lookup_keys = means[use_table, None] + _generate_uniforms(
        dice[use_table], replicates
    )
    counts[use_table, 1:] = (
        np.searchsorted(_build_poisson_cdf_table(), lookup_keys, side="right")
        % _CDF_TABLE_WIDTH
    )
    for row in np.flatnonzero(means > _CDF_TABLE_MAX_MEAN):
        counts[row, 1:] = np.random.default_rng(int(dice[row])).poisson(
            means[row], replicates
        )
    return counts


def _iter_bootstrap_blocks(
    score_counts: pa.Table, replicates: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of scores in descending order, with their bad and good counts for every replicate."""
    for block in score_counts.sort_by([("score", "descending")]).to_batches(
        _WEIGHTS_AT_ONCE // replicates + 1
    ):
        score, bad, good, seeds = (
            block[name].to_numpy() for name in ("score", "bad", "good", "dice")
        )
        seeds = seeds.view(np.uint64)
        yield score[:, None], poisson_counts(bad, seeds, replicates), poisson_counts(
            good, ~seeds, replicates
        )


def _build_poisson_cdf_table() -> np.ndarray:
    """Build a flat table of Poisson CDFs, each offset by its mean so that one binary search covers all means."""
    means = np.arange(_CDF_TABLE_MAX_MEAN + 1.0)[:, None]
    counts = np.arange(_CDF_TABLE_WIDTH)
    pmf = np.exp(-means) * means**counts / np.cumprod(np.maximum(counts, 1.0))
    return (means + np.minimum(pmf.cumsum(axis=1), 1)).ravel()


def _generate_uniforms(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` uniform values in [0, 1) per seed from the upper 32 bits of its SplitMix64 outputs."""
    state = seeds[:, None] + np.arange(1, count + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return (state >> 32) / 2.0**32


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> pa.Array:
    return pa.array(numerator / np.maximum(denominator, 1), mask=denominator == 0)


def _build_replicate_table(
    score_counts: pa.Table,
    keys: Sequence[str],
    metrics: Mapping[str, np.ndarray | pa.Array],
) -> pa.Table:
    replicate = np.arange(len(next(iter(metrics.values()))), dtype=np.int32)
    key_columns = {
        key: score_counts[key].take(np.zeros_like(replicate)) for key in keys
    }
    return pa.table({**key_columns, "replicate": replicate, **metrics})
