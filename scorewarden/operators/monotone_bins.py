"""Supervised binning: maximise each feature's information value subject to a monotone weight of evidence (WoE).

Spark computes each feature's exact percentiles and the class counts of the resulting pre-bins. Dynamic programming
then selects the best cut points from one feature's counts, so a task handles at most a hundred pre-bins at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.kernels.monotone import find_optimal_bin_edges
from scorewarden.operators.frames import join_lookup, unpivot_features
from scorewarden.operators.quantiles import compute_order_statistics
from scorewarden.operators.weights import WOE_SMOOTHING

BIN_SCHEMA = """
    feature string, bin_no int, bin_low double, bin_high double, defaulters bigint, non_defaulters bigint,
    woe double, information_value double"""


@dataclass(frozen=True)
class BinLimits:
    """Binning constraints.

    Cut points are chosen from the edges of ``quantiles`` equal-frequency pre-bins. Each bin must contain at least
    ``min_percent`` percent of the non-missing values.
    """

    quantiles: int = 100
    max_bins: int = 10
    min_percent: int = 2

    def __post_init__(self) -> None:
        if self.quantiles < 2 or self.max_bins < 1 or not 0 <= self.min_percent <= 100:
            raise ValueError(
                "at least two quantiles, one bin and a percentage are needed"
            )


def fit_monotone_bins(
    df: DataFrame, features: Sequence[str], limits: BinLimits = BinLimits()
) -> DataFrame:
    """Return one row per feature and bin ``(bin_low, bin_high]``, with its class counts and weight of evidence.

    Missing values form bin 0, which is exempt from monotonicity, and the outer bounds are NULL. ``woe`` is smoothed
    as in ``build_woe_table``. ``information_value`` is the feature's total over all its bins.
    """
    values = unpivot_features(df, features, [LABEL])
    n_bins = limits.quantiles
    quantiles = compute_order_statistics(
        values,
        ["feature"],
        n_bins - 1,
        f"(n * (target + 1) + {n_bins - 1}) DIV {n_bins} - 1",
    )
    binned = join_lookup(
        values,
        quantiles.select("feature", F.array_distinct("picks.value").alias("cuts")),
        ["feature"],
    )
    # Binary search for the number of cut points below the value.
    binned = binned.withColumn("below", F.lit(0))
    for step in (1 << bit for bit in reversed(range(n_bins.bit_length()))):
        binned = binned.withColumn(
            "below",
            F.expr(f"below + IF(get(cuts, below + {step - 1}) < value, {step}, 0)"),
        )
    high = F.expr(
        "IF(value IS NULL, NULL, coalesce(get(cuts, below), double('inf'))) AS high"
    )
    counts = binned.groupBy("feature", high).agg(
        F.expr(f"sum({LABEL}) AS bad"), F.expr(f"sum(1 - {LABEL}) AS good")
    )
    return _select_bins(counts, limits.max_bins, limits.min_percent)


def _select_bins(counts: DataFrame, max_bins: int, min_percent: int) -> DataFrame:
    """Merge each feature's pre-bins into optimal bins using their ``bad`` and ``good`` counts.

    ``high`` is the upper bound of a pre-bin, or NULL for missing values.
    """

    def merge_prebins(prebins: pa.Table) -> pa.Table:
        prebins = prebins.sort_by("high", null_placement="at_start")
        n_null_bins = prebins["high"].null_count
        highs = prebins["high"].drop_null().to_pylist()
        cum_counts = np.cumsum(
            [[0, *prebins[name].to_pylist()] for name in ("bad", "good")], axis=1
        )
        totals = np.maximum(cum_counts[:, -1], 1)

        def compute_woe_iv(
            bad: np.ndarray, good: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            bad = (bad + WOE_SMOOTHING) / totals[0]
            good = (good + WOE_SMOOTHING) / totals[1]
            return np.log(bad / good), (bad - good) * np.log(bad / good)

        bad, good = np.maximum(
            cum_counts[:, None, n_null_bins:] - cum_counts[:, n_null_bins:, None], 0
        )
        is_valid = (bad + good > 0) & (
            100 * (bad + good) >= min_percent * (bad + good).max()
        )
        gain = np.where(is_valid, compute_woe_iv(bad, good)[1], -np.inf)
        odds = (bad + WOE_SMOOTHING) / (good + WOE_SMOOTHING)
        edges = find_optimal_bin_edges(gain, odds, max_bins) if highs else [0]

        class_counts = np.diff(
            cum_counts[:, [0] * n_null_bins + [n_null_bins + edge for edge in edges]]
        )
        bounds = [None] * n_null_bins + [
            highs[edge - 1] if 0 < edge < len(highs) else None for edge in edges
        ]
        woe, iv_terms = compute_woe_iv(*class_counts)
        return pa.table(
            {
                "feature": prebins["feature"][: len(woe)],
                "bin_no": np.arange(len(woe), dtype=np.int32) + 1 - n_null_bins,
                "bin_low": pa.array(bounds[:-1], pa.float64()),
                "bin_high": pa.array(bounds[1:], pa.float64()),
                "defaulters": class_counts[0].tolist(),
                "non_defaulters": class_counts[1].tolist(),
                "woe": woe,
                "information_value": np.full(len(woe), iv_terms.sum()),
            }
        )

    return counts.groupBy("feature").applyInArrow(merge_prebins, BIN_SCHEMA)
