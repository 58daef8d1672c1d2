"""Test cross-band AUC against brute-force pairwise comparison."""

import numpy as np
from pytest import approx

from scorewarden.operators.cross_auc import compute_cross_auc
from tests.support import create_df_from_columns, pairwise_auc


def test_matches_pairwise_and_overall_auc_with_ties_in_multiple_partitions(
    spark, many_partitions
):
    rng, n = np.random.default_rng(0), 3000
    band = rng.choice(np.array(["marked", "plain", "spotless", None]), n)
    label = ((rng.random(n) < 0.3) & (band != "spotless")).astype(int)
    score = np.round(rng.normal(label + (band == "marked")), 1)
    scored_df = create_df_from_columns(
        spark, model_id=[7] * n, band=band, defaulted=label, score=score
    )
    rows = compute_cross_auc(
        scored_df, ["model_id"], ["marked", "plain", "spotless"]
    ).collect()

    assert len(rows) == 9
    for row in rows:
        pair_mask = np.where(
            label == 1, band == row.defaulter_band, band == row.payer_band
        )
        assert (row.defaulters, row.payers) == (
            label[pair_mask].sum(),
            (1 - label[pair_mask]).sum(),
        )
        assert row.auc == (
            approx(pairwise_auc(label[pair_mask], score[pair_mask]))
            if row.defaulters
            else None
        )
    has_band = band.astype(bool)
    assert sum(x.pair_share * (x.auc or 0) for x in rows) == approx(
        pairwise_auc(label[has_band], score[has_band])
    )
    gaps = {(row.defaulter_band, row.payer_band): row.gap for row in rows}
    assert (
        gaps["plain", "marked"] == -gaps["marked", "plain"] < -0.3
        and gaps["plain", "plain"] == 0
    )
