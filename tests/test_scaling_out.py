"""Tests for query plan properties that only matter on a cluster and would go unnoticed on small tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scorewarden.models.release import Release
from scorewarden.operators import frames
from scorewarden.plans import engineering, performance, preparation
from scorewarden.session import run_concurrently, shared_folder
from scorewarden.sources.tables import Tables
from tests.support import assert_same_rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan = get_query_plan(performance.confusion_matrix(spark, small_dir), capsys)
    assert "ReadSchema: struct<borrower_id:bigint,defaulted:int>" in plan
    assert re.search(
        r"PushedFilters: .*EqualTo\(split,validation\).*LessThanOrEqual\(score,1.0\)",
        plan,
    )


def test_scoring_avoids_shuffles_joins_python_udfs_and_recomputation_in_filters(
    spark, small_dir, capsys
):
    tables = Tables(spark, small_dir)
    scored_df = Release(tables).with_both_scores(tables.borrowers())
    plan = get_query_plan(scored_df, capsys)
    assert not re.search("Exchange|Join|Python", plan)
    assert len(
        get_query_plan(scored_df.filter("predicted_default = 1"), capsys)
    ) < 1.1 * len(plan)


def test_stratified_split_does_not_shuffle_table(spark, small_dir, capsys):
    assert "hashpartitioning" not in get_query_plan(
        preparation.stratified_split(spark, small_dir), capsys
    )


def test_plan_check_detects_cross_join_before_checkpoint(spark, scalable_plans):
    with pytest.raises(AssertionError, match="NestedLoop|Cartesian"):
        frames.checkpoint(spark.range(2).crossJoin(spark.range(2)))


def test_only_small_tables_get_broadcast_hint(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    plans = (
        frames.broadcast_if_small(spark.range(n))._jdf.queryExecution().analyzed()
        for n in (10, 11)
    )
    assert ["broadcast" in plan.toString() for plan in plans] == [True, False]


@pytest.fixture
def only_marked_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def treat_lookups_as_large(monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr(frames, "HOT_GROUPS", 3)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_preserves_rows_and_keeps_hot_keys_distributed(
    spark, monkeypatch, only_marked_broadcasts, how
):
    """Three hot keys each hold a quarter of the rows: 0, NULL and -1. The lookup has no entry for -1."""
    treat_lookups_as_large(monkeypatch)
    df = spark.range(800, numPartitions=4).selectExpr(
        "id", "array(0, NULL, -1, id)[id % 4] AS key"
    )
    values = {None: -7, **{key: 2 * key for key in range(400)}}
    lookup_df = frames.create_parameter_table(
        spark, list(values.items()), "key bigint, value bigint"
    )
    actual = (
        frames.join_lookup(df, lookup_df, ["key"], how)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [
        (i, key, values.get(key))
        for i, key in df.collect()
        if how == "left" or key in values
    ]
    assert sorted(row[:3] for row in actual) == expected
    for key in (0, None):
        assert len({row.task for row in actual if row.key == key}) == 4


@pytest.mark.parametrize(
    "job",
    [
        engineering.woe_encode_branches,
        preparation.balanced_weights,
        performance.ks_cutoff,
    ],
)
def test_results_are_independent_of_lookup_size(spark, awkward_dir, monkeypatch, job):
    broadcast_result = job(spark, awkward_dir).toArrow()
    treat_lookups_as_large(monkeypatch)
    assert_same_rows(job(spark, awkward_dir).toArrow(), broadcast_result)


def test_collect_at_most_rejects_oversized_table(spark):
    with pytest.raises(ValueError, match="at most 3 rows"):
        frames.collect_at_most(spark.range(4), 3)


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_concurrent_actions_inherit_job_tags(spark):
    sc = spark.sparkContext
    sc.addJobTag("monthly")
    try:
        tags_per_action = run_concurrently(spark, sc.getJobTags, sc.getJobTags)
        assert [set(tags) for tags in tags_per_action] == [{"monthly"}] * 2
    finally:
        sc.clearJobTags()
