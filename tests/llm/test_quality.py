"""Test quality counts against a brute-force reference, and the likelihood ratio on held-out texts."""

import math
import random
from collections import Counter

from pytest import approx

from scorewarden.llm.quality import LikelihoodRatio, fit_likelihood_ratio, score_quality
from tests.llm.support import (
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
    words,
)

COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
]


def reference_quality_verdict(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    word_chars, n_symbols = len(b"".join(tokens).decode()), sum(
        x in "#*$%&|<>" for x in text or ""
    )
    return (
        doc_id,
        len(tokens),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_counts_and_base_rules_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a", "b#", " ", " ", "\n", "\r\n", "<é>"], k=k))
        for k in range(0, 400, 7)
    ]
    unique_words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    rows = [
        *enumerate([*random_texts, *map(" ".join, boundary_cases)]),
        *make_edge_case_rows(),
    ]
    scored_df = score_quality(table(spark, rows), LikelihoodRatio((0.0,)))
    assert sort_rows(scored_df.select(COLUMNS).collect()) == sort_rows(
        reference_quality_verdict(*row) for row in rows
    )


def test_log_ratio_matches_exact_counts_without_hash_collisions(spark):
    def ngrams(text):
        tokens = words(text)
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices("abcde", [1, 2, 3, i % 7, i], k=5 * i)))
        for i in range(40)
    ]
    trusted, raw = (
        Counter(x for _, text in corpus for x in ngrams(text))
        for corpus in (rows[:15], rows)
    )
    ratios = {
        x: math.log((trusted[x] + 16) / (raw[x] * trusted.total() / raw.total() + 16))
        for x in raw
    }
    expected = {
        i: sum(map(ratios.get, ngrams(text))) / max(len(ngrams(text)), 1)
        for i, text in rows
    }
    docs = table(spark, rows)
    scored_df = score_quality(
        docs, fit_likelihood_ratio(docs.filter("doc_id < 15"), docs)
    )
    assert dict(scored_df.select("doc_id", "log_ratio").collect()) == approx(
        expected, abs=5e-4
    )
    assert min(expected.values()) < -0.1 < 0.1 < max(expected.values())


def test_rejects_out_of_distribution_text_without_python_udfs(spark, capsys):
    low_quality_rows = [
        (1000 + i, generate_text(i, 80).upper().replace(" ", "!! ")) for i in range(150)
    ]
    docs = table(
        spark, [*((i, generate_text(i, 80)) for i in range(600)), *low_quality_rows]
    )
    scored_df = score_quality(
        docs, fit_likelihood_ratio(docs.filter("doc_id < 300"), docs, buckets=1 << 14)
    )
    assert {row.doc_id for row in scored_df.filter("kept").collect()} == set(range(600))
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_log_ratio_is_zero_without_trusted_or_raw_text(spark):
    docs = table(spark, make_edge_case_rows())
    empty_df = table(spark, [])
    for trusted, raw in ((empty_df, docs), (empty_df, empty_df)):
        assert set(fit_likelihood_ratio(trusted, raw, buckets=16).log_ratios) == {0}
    assert score_quality(empty_df, LikelihoodRatio((0.0,))).count() == 0
