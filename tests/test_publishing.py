"""Tests for tree ensemble scoring with compiled expressions and tree traversal."""

import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from scorewarden.models.release import Release
from scorewarden.models.steps import score
from scorewarden.operators import trees
from scorewarden.plans.publishing import publish_release
from scorewarden.plans.rollout import monitor_new_release
from scorewarden.plans.shared_sql import APPLICATIONS
from scorewarden.sources.tables import Tables
from scorewarden.streaming.arrivals import stream_score_applications
from tests.support import to_pandas


def copy_tables_with_release(data_dir, release_dir, target_dir):
    """Copy the input tables, replacing the stored release with the one in ``release_dir``."""
    release_tables = (
        "feature_specs.parquet",
        "segment_centres.parquet",
        "boosted_trees.parquet",
    )
    shutil.copytree(
        data_dir, target_dir, ignore=shutil.ignore_patterns(*release_tables)
    )
    for name in release_tables:
        shutil.copytree(release_dir / name, target_dir / name)
    return target_dir


def test_tree_traversal_matches_compiled_expression_exactly(
    spark, awkward_dir, monkeypatch
):
    tables = Tables(spark, awkward_dir)

    def collect_log_odds():
        return sorted(
            Release(tables)
            .with_tree_score(tables.borrowers())
            .select("borrower_id", "log_odds")
            .collect()
        )

    compiled_log_odds = collect_log_odds()
    monkeypatch.setattr(trees, "MAX_FORMULA_NODES", 0)
    assert collect_log_odds() == compiled_log_odds
    with pytest.raises(ValueError, match="at most 5 rows"):
        Release(tables, max_trees=5).with_tree_score(tables.borrowers())


def test_champion_sized_ensemble_is_not_compiled(spark):
    splits = [
        trees.Node("x", i + 0.5, 22 + i, i + 1 if i < 21 else 44, None, 23 - i)
        for i in range(22)
    ]
    leaves = [trees.Node(None, None, None, None, float(i), 1) for i in range(23)]
    ensemble = trees.TreeEnsemble([splits + leaves] * 100, ["x"])
    scored_df = trees.with_log_odds(
        spark.range(23).selectExpr("double(id) AS x"), ensemble
    )
    assert len(scored_df._jdf.queryExecution().analyzed().toString()) < 5000
    assert sorted(scored_df.collect()) == [(x, 100 * x) for x in range(23)]
