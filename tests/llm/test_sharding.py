"""Test that k-d tree sharding produces balanced shards with contiguous slots, even on skewed data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from scorewarden.llm.sharding import assign_shards, write_shards
from tests.support import create_df_from_columns, to_pandas


def assert_contiguous_slots(result):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result.groupby("shard").slot
    )


def test_shards_match_reference_kd_tree_leaves(spark):
    rng = np.random.default_rng(0)
    x = rng.random(600)
    y = rng.random(600) ** 3
    size = rng.integers(1, 1000, 600)
    scaled = np.column_stack([x / np.ptp(x), y / np.ptp(y)])

    def build_leaves(indices, num_leaves):
        if num_leaves == 1:
            return [set(indices)]
        indices = indices[
            np.argsort(
                scaled[indices, np.ptp(scaled[indices], axis=0).round(9).argmax()]
            )
        ]
        split = np.abs(np.cumsum(size[indices]) - size[indices].sum() / 2).argmin() + 1
        return build_leaves(indices[:split], num_leaves // 2) + build_leaves(
            indices[split:], num_leaves // 2
        )

    df = create_df_from_columns(
        spark, doc_id=range(600), x=x, y=y, size=size, shard=["replaced"] * 600, node=x
    )
    result = to_pandas(
        assign_shards(df, ["x", "y"], "size", target_bytes=size.sum() // 4 + 1)
    )
    assert [set(ids) for _, ids in result.groupby("shard").doc_id] == build_leaves(
        np.arange(600), 4
    )
    assert (result.node == result.x).all()
    assert_contiguous_slots(result)


def test_splits_hot_group_and_keeps_small_groups_together(spark):
    group_ids = [0] * 500 + [1 + i // 2 for i in range(400)]
    sources = ["hot" if g == 0 else f"site{g % 9}" for g in group_ids]
    df = create_df_from_columns(
        spark, doc_id=range(900), source=sources, text_id=group_ids, size=[10] * 900
    )
    result = to_pandas(assign_shards(df, ["source"], "size", shards=3, group="text_id"))
    assert result.groupby("shard").size().between(298, 302).tolist() == [True] * 3
    assert result[result.text_id > 0].groupby("text_id").shard.nunique().max() == 1
    assert_contiguous_slots(result)


def test_strings_with_long_common_prefix_are_sharded_in_sort_order(
    spark, many_partitions
):
    # The URLs are synthetic.
    urls = [None, *(f"https://example.org/päges/{i:03d}" for i in range(399))]
    df = create_df_from_columns(
        spark, doc_id=range(400), url=urls, site=["same"] * 400, size=[10] * 400
    )
    result = to_pandas(assign_shards(df, ["site", "url"], "size", shards=4))
    assert result.sort_values("doc_id").shard.tolist() == [i // 100 for i in range(400)]
    assert_contiguous_slots(result)
    assert assign_shards(df.limit(0), ["url"], "size", shards=2).count() == 0


def test_assigns_shards_to_null_non_finite_and_duplicate_rows(spark):
    x = [None, float("nan"), float("inf"), 1.0, 1.0, 2.0]
    df = create_df_from_columns(
        spark, doc_id=[None, 1, 2, 3, 3, 4], x=x, size=[5, None, -1, 7, 7, 10**12]
    )
    result = to_pandas(assign_shards(df, ["x"], "size", shards=2))
    assert len(result) == 6 and result[result.doc_id == 3].shard.nunique() == 1
    assert_contiguous_slots(result)
    assert assign_shards(df.limit(0), ["x"], "size", shards=2).count() == 0
    with pytest.raises(ValueError, match="either"):
        assign_shards(df, ["x"], "size")


def test_write_shards_writes_texts_in_slot_order(spark, tmp_path):
    texts = [f"text {i}" for i in range(200)]
    df = create_df_from_columns(
        spark, doc_id=range(200), text=texts, x=range(200), size=[10] * 200
    )
    sharded_df = assign_shards(df, ["x"], "size", shards=2)
    output_dir = tmp_path / "shards"
    write_shards(sharded_df, str(output_dir))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df.limit(0), str(output_dir))
    for shard in (0, 1):
        written = pd.concat(
            map(pd.read_parquet, sorted(output_dir.glob(f"shard={shard}/*.parquet")))
        )
        assert written.slot.tolist() == list(range(100))
        assert set(written.text) == set(texts[100 * shard : 100 * shard + 100])
