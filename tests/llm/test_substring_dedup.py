"""Test substring deduplication against a brute-force sliding-window scan. All texts are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from scorewarden.llm import doubling
from scorewarden.llm.doubling import find_candidate_segments, doubled_lengths
from scorewarden.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
)


def brute_force_dedup(rows, window):
    """Return each row's ID, deduplicated text and removed spans. Identical rows share one result."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        tokens = re.findall(r"[^ \t-\r]+[ \t-\r]*", text or "")
        words, removal_mask = [token.rstrip(" \t\n\v\f\r") for token in tokens], [
            "-"
        ] * len(tokens)
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removal_mask[start : start + window] = "x" * window
            seen.add(ngram)
        deduped_text = "".join(
            token for token, flag in zip(tokens, removal_mask) if flag == "-"
        )
        spans = [match.span() for match in re.finditer("x+", "".join(removal_mask))]
        results[doc_id, text] = (
            text and re.match(r"[ \t-\r]*", text)[0] + deduped_text,
            spans,
        )
    return [(row[0], *results[row]) for row in rows]


def collect_dedup_results(docs_df, window, **kwargs):
    deduped_df = remove_repeated_passages(docs_df, window, **kwargs)
    assert deduped_df.columns == [*docs_df.drop("removed").columns, "removed"]
    rows = deduped_df.collect()
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} <= {"extra"}
    return [
        (row.doc_id, row.text, [tuple(span) for span in row.removed]) for row in rows
    ]


def make_corpus():
    passage = generate_text(2, 60).split()
    long_text = generate_text(3, 5000)
    texts = [
        *(
            f"{generate_text(10 + n, 30)} {' '.join(passage[:n])} {generate_text(50 + n, 30)}"
            for n in (19, 20, 21, 39, 40, 41, 60)
        ),
        "  " + "\n\t".join(passage) + " \r\n",
        " ".join(passage).upper(),
        " ".join([*passage[:25], "gap", *passage[26:]]),
        " ".join([*passage[:20], *passage[30:50], *passage[5:25]]),
        f"{generate_text(4, 25)} and {generate_text(4, 25)}",
        "la " * 3000,
        "a b c " * 7 + "a",
        long_text,
        f"é {long_text} 😀",
        *[generate_text(5, 45)] * 40,
    ]
    rows = list(zip(random.Random(0).sample(range(800), len(texts)), texts))
    return [
        *rows,
        (850, f"{generate_text(6, 30)} {long_text}"),
        (850, f"{generate_text(6, 30)} {long_text}"),
        (None, long_text),
        *make_edge_case_rows(),
    ]


def test_texts_and_spans_match_brute_force(spark):
    docs_df = table(spark, make_corpus(), partitions=5).withColumn(
        "removed", F.lit("replaced")
    )
    assert sort_rows(collect_dedup_results(docs_df, 20)) == sort_rows(
        brute_force_dedup(make_corpus(), 20)
    )


@pytest.mark.parametrize(("window", "first_length"), [(1, 5), (7, 1), (13, 5)])
def test_two_word_vocabulary_matches_brute_force_for_any_window(
    spark, window, first_length
):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(60)))) for i in range(60)]
    docs_df = table(spark, rows)
    assert sort_rows(
        collect_dedup_results(docs_df, window, first_length=first_length)
    ) == sort_rows(brute_force_dedup(rows, window))


def test_lengths_at_most_double_per_level():
    assert [doubled_lengths(window, 5) for window in (20, 50, 3)] == [
        [5, 10],
        [4, 7, 13, 25],
        [2],
    ]


def stretches(spark, texts):
    segments_df = table(spark, list(enumerate(texts))).select(
        "doc_id", F.lit(0).alias("start"), "text"
    )
    return find_candidate_segments(segments_df, 40, 5).collect()


def make_unique_words(prefix, count):
    return " ".join(f"{prefix}-{i}" for i in range(count))


def test_only_segments_around_shared_passage_remain_candidates(spark):
    passage = make_unique_words("shared", 50)
    texts = [
        f"{make_unique_words(i, 500)} {passage if i % 3 == 0 else ''} {make_unique_words(-i - 1, 500)}"
        for i in range(30)
    ]
    candidates = stretches(spark, texts)
    assert sorted(row.doc_id for row in candidates) == list(range(0, 30, 3))
    assert all(
        passage in row.text and 495 <= row.start and len(row.text.split()) < 60
        for row in candidates
    )


def test_doubling_stops_early_when_no_candidates_remain(spark, monkeypatch):
    stored_names = []
    original_stored = doubling.stored
    monkeypatch.setattr(
        doubling,
        "stored",
        lambda df, name: stored_names.append(name) or original_stored(df, name),
    )
    assert stretches(spark, [make_unique_words(i, 300) for i in range(10)]) == []
    assert stored_names == ["stretches-5", "stretches-10"]


def test_deduplicates_passage_across_texts_with_same_id(spark):
    rows = [(1, f"{word} {generate_text(0, 30)}") for word in ("one", "two")]
    assert sorted(
        spans for _, _, spans in collect_dedup_results(table(spark, rows), 20)
    ) == [[], [(1, 31)]]


def test_handles_empty_input_and_rejects_zero_window(spark):
    assert collect_dedup_results(table(spark, []), 20) == []
    with pytest.raises(ValueError, match="at least one word"):
        remove_repeated_passages(table(spark, []), 0)
