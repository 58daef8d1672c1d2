"""Test that the training partition count scales with the row count and does not affect the model."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from scorewarden.features import DEFAULT_CAPS, INPUTS
from scorewarden.models.imputers import RegressorSettings, fit_model_imputer
from scorewarden.models.steps import score
from scorewarden.operators import frames
from scorewarden.session import run_concurrently
from scorewarden.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return Tables(spark, medium_dir)


@pytest.fixture(scope="module")
def many_borrowers(tables):
    """Return over 10,000 rows, the threshold above which MLlib samples the data to find split points."""
    borrowers_df = tables.borrowers()
    older_df = borrowers_df.withColumns(
        {"borrower_id": F.expr("-1 - borrower_id"), "age": F.expr("age + 1")}
    )
    return borrowers_df.union(older_df)


def collect_sorted_values(df, *columns):
    return np.array(sorted(df.select(df.columns[0], *columns).collect()))[:, 1:]


def test_imputations_match_for_4_and_64_partitions(spark, many_borrowers):
    def impute(num_partitions):
        settings = RegressorSettings(trees=3, partitions=num_partitions)
        imputer = fit_model_imputer(
            many_borrowers, DEFAULT_CAPS, dict.fromkeys(INPUTS, 0.0), settings
        )
        assert imputer.stages[2].trees[0].depth == 6
        return collect_sorted_values(
            imputer.transform(many_borrowers), "income_estimate", "dependents_estimate"
        )

    np.testing.assert_allclose(
        *run_concurrently(spark, partial(impute, 4), partial(impute, 64)), rtol=1e-9
    )


def test_training_partition_count_scales_with_row_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(frames, "MIN_TRAINING_ROWS", 10)
    monkeypatch.setattr(frames, "MAX_TRAINING_ROWS", 100)
    partitioned_dfs = (
        frames.partition_for_training(spark.range(n), "id")
        for n in (15, 50 * cores, 300 * cores)
    )
    assert [df.rdd.getNumPartitions() for df in partitioned_dfs] == [
        1,
        cores,
        3 * cores + 1,
    ]
