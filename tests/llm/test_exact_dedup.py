"""Test sort-based exact deduplication against in-memory grouping by normalised text."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from scorewarden.llm import exact_dedup
from scorewarden.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
    words,
)


def make_corpus():
    skewed_rows = [(i, "the hot text" + " " * (i % 7 == 3)) for i in range(1000, 1700)]
    shared_prefix_rows = [
        (i, generate_text(0, 60) + generate_text(i // 2, 3)) for i in range(300)
    ]
    return [
        *skewed_rows,
        *shared_prefix_rows,
        (400, "a b"),
        (401, "ab"),
        (402, "a b"),
        (None, "ab "),
        *make_edge_case_rows(),
    ]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[b"".join(words(row[1]))].append(row)
    for content, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, hashlib.sha256(
                content
            ).hexdigest()


def test_groups_match_brute_force_and_keep_longest_text(spark):
    actual = find_exact_duplicates(
        table(spark, make_corpus()), priority=F.length(F.coalesce("text", F.lit("")))
    )
    assert sort_rows(actual.collect()) == sort_rows(brute_force_dedup(make_corpus()))


def test_drop_duplicates_keeps_smallest_id_and_all_columns(spark):
    docs = table(spark, make_corpus())
    deduplicated = drop_exact_duplicates(docs)
    expected_by_content = {}
    for row in sorted(make_corpus(), key=lambda row: (row[0] is None, row[0] or 0)):
        expected_by_content.setdefault(b"".join(words(row[1])), row)
    assert deduplicated.columns == docs.columns
    assert sort_rows(
        deduplicated.filter("range = 'extra'").select("doc_id", "text").collect()
    ) == sort_rows(expected_by_content.values())


def test_large_duplicate_group_spans_multiple_range_partitions(spark):
    sorted_df = exact_dedup._flag_run_starts(
        table(spark, make_corpus()), ["text"], "doc_id", "text", None
    )
    assert sorted_df.filter("id >= 1000").select("range").distinct().count() > 1


def test_range_count_scales_with_data_size_without_changing_groups(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_RANGE_BYTES", 10_000)
    monkeypatch.setattr(exact_dedup, "_SAMPLES_PER_RANGE", 8)
    docs = table(spark, make_corpus())
    sorted_df = exact_dedup._flag_run_starts(docs, ["text"], "doc_id", "text", None)
    assert sorted_df.select("range").distinct().count() > 3 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    actual = find_exact_duplicates(
        docs, priority=F.length(F.coalesce("text", F.lit("")))
    )
    assert sort_rows(actual.collect()) == sort_rows(brute_force_dedup(make_corpus()))


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(table(spark, [])).count()
        == drop_exact_duplicates(table(spark, [])).count()
        == 0
    )
