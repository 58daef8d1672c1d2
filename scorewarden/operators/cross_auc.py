"""Decompose a model's AUC by defaulter band and payer band to show which bands its ranking errors affect.

A model can rank equally well within every band and still score one band's good payers above another's defaulters
far more often than the reverse (Kallus and Zhou, "The Fairness of Risk Scores Beyond Classification", 2019).
Unlike an impact ratio, cross-AUC needs no cutoff and does not penalise a model for real differences in default rates.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions import sqltext as sql
from scorewarden.operators.running import add_running_totals


def compute_cross_auc(
    scored: DataFrame, by: Sequence[str], bands: Sequence[str]
) -> DataFrame:
    """Compute the exact probability that a defaulter outscores a payer, per group and ordered pair of ``bands``.

    Weighted by ``pair_share``, the ``auc`` values sum to the group's AUC. ``gap`` is ``auc`` minus the AUC with the
    bands swapped; a negative gap disadvantages ``payer_band``. Ties count as half, an AUC with no pairs is NULL, and
    rows outside ``bands`` are ignored. To avoid a pairwise join, rows are counted per score and the running totals
    for all bands are computed together.
    """
    band_indices = range(len(bands))
    count_exprs = [
        F.count_if((F.col("band") == bands[i]) & (F.col(LABEL) == label)).alias(
            f"{outcome}_{i}"
        )
        for i, (label, outcome) in product(band_indices, enumerate(("good", "bad")))
    ]
    score_counts = (
        scored.filter(F.col("band").isin(*bands))
        .groupBy(*by, "score")
        .agg(*count_exprs)
    )
    totals = add_running_totals(
        score_counts, by, "score", [f"bad_{i}" for i in band_indices]
    )

    def count_pairs(bad: str, good: str) -> str:
        return f"double(sum({bad})) * sum({good})"

    def build_auc_expr(i: int, j: int) -> str:
        return f"try_divide(sum(good_{j} * (bad_{i}_so_far - bad_{i} / 2)), {count_pairs(f'bad_{i}', f'good_{j}')})"

    total_pairs = count_pairs(
        *(
            " + ".join(f"{outcome}_{i}" for i in band_indices)
            for outcome in ("bad", "good")
        )
    )
    pair_metrics = (
        {
            "defaulter_band": sql.string(bands[i]),
            "payer_band": sql.string(bands[j]),
            "defaulters": f"sum(bad_{i})",
            "payers": f"sum(good_{j})",
            "pair_share": f"try_divide({count_pairs(f'bad_{i}', f'good_{j}')}, {total_pairs})",
            "auc": build_auc_expr(i, j),
            "gap": f"{build_auc_expr(i, j)} - {build_auc_expr(j, i)}",
        }
        for i, j in product(band_indices, repeat=2)
    )
    wide_df = totals.groupBy(*by).agg(
        F.expr(sql.array(map(sql.struct, pair_metrics))).alias("lines")
    )
    return wide_df.select(*by, F.inline_outer("lines"))
