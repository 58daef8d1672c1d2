"""Tests that saved models are verified against the persisted scores rather than recomputed ones."""

import pytest
from pyspark.sql import functions as F

from scorewarden.models.logistic import fit_baseline
from scorewarden.models.steps import score_models
from scorewarden.plans.training import verify_saved_models
from scorewarden.sources.outputs import Outputs
from tests.support import create_df_from_columns


def test_detects_incorrect_or_missing_score_with_duplicate_and_null_ids(
    spark, tmp_path
):
    raw_df = create_df_from_columns(
        spark,
        borrower_id=[1, 1, None, None, 2],
        x=[0.0, 1, 2, 3, 4],
        defaulted=[0, 0, 1, 0, 1],
    )
    outputs = Outputs(spark, str(tmp_path))
    model = fit_baseline(raw_df, ["x"])
    outputs.model("baseline", model)
    scores_df = outputs.table("scores", score_models(raw_df, {"baseline": model}))
    verify_saved_models(raw_df, scores_df, ["baseline"], outputs)
    perturbed_dfs = (
        scores_df.withColumn(
            "baseline_score", F.expr(f"baseline_score + IF(x = {x}, 1e-9, 0)")
        )
        for x in (0, 3, 4)
    )
    for invalid_df in (*perturbed_dfs, scores_df.filter("x < 4")):
        with pytest.raises(RuntimeError, match="the saved baseline"):
            verify_saved_models(raw_df, invalid_df, ["baseline"], outputs)
