"""Test the Levenshtein automaton against reference edit distances, and toxicity scoring on synthetic text."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_pipeline import remove_toxic
from scorewarden.llm.levenshtein import LexiconTrie
from scorewarden.llm.queries import toxicity_scores
from scorewarden.llm.toxicity import TOXICITY_THRESHOLD, Lexicon, Term, fit_lexicon
from tests.llm.support import make_edge_case_rows, generate_text, table
from tests.support import create_df_from_columns

INSULTS = ["nitwit", "dunce", "blockhead", "loser"]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), unique=True),
    st.lists(st.text("abéz", max_size=40)),
)
def test_automaton_finds_nearest_term_within_max_edit_distance(terms, words):
    words = [
        *words,
        *(term[1:] + "z" for term in terms),
        *("b" + term for term in terms),
    ]
    for word, term_index, edits in zip(words, *LexiconTrie(terms).nearest(words)):
        candidates = [(edit_distance(word, x), i) for i, x in enumerate(terms)]
        candidates = [
            (d, i)
            for d, i in candidates
            if d <= min(min(len(word), len(terms[i])) // 4, 2)
        ]
        assert (
            (edits, term_index) == min(candidates) if candidates else term_index == -1
        )


@pytest.mark.parametrize("length", [28, 30, 31, 64, 2000])
def test_matches_terms_of_any_length(length):
    term = "".join(random.Random(0).choices("abcdefgh", k=length))
    words = [term, term + "zz", term[1:], f"z{term[1:-1]}z", term + "zzz", "short"]
    nearest, edits = LexiconTrie(["other", term]).nearest(words)
    assert nearest.tolist() == [1, 1, 1, 1, -1, -1] and edits[:4].tolist() == [
        0,
        2,
        1,
        2,
    ]


@pytest.fixture(scope="module")
def lexicon(spark):
    rng = random.Random(0)
    toxic = [
        " ".join(
            f"{generate_text(3 * i + k, 9)} {rng.choice(INSULTS)}" for k in range(3)
        )
        for i in range(60)
    ]
    near_duplicates = [
        f"{generate_text(5, 20)} zeppelin {generate_text(6, 20)} nitwit dunce {i}"
        for i in range(30)
    ]
    clean = [f"{generate_text(1000 + i, 40)} closer dance" for i in range(300)]
    labels = [1] * 90 + [0] * 300 + [None, 0]
    return fit_lexicon(
        create_df_from_columns(
            spark, text=[*toxic, *near_duplicates, *clean, "nitwit", None], label=labels
        )
    )


def scores(spark, lexicon, *texts):
    rows = (
        table(spark, list(enumerate(texts)))
        .select("doc_id", lexicon.score("text"))
        .collect()
    )
    return [score for _, score in sorted(rows)]


def test_lexicon_learns_insults_but_not_other_words_from_near_duplicates(lexicon):
    assert all(lexicon.terms[word].severity > 0.9 for word in INSULTS)
    assert "zeppelin" not in lexicon.terms
    assert {"closer", "dance"} <= lexicon.innocent


def test_flags_abuse_when_misspelled_or_at_end_of_long_text(spark, lexicon):
    abusive = [
        "you NITWIT!",
        "what a nitwitt, what a blokheed",
        "n1tw1t and l0ser",
        "la " * 20_000 + "dunce, loser",
    ]
    assert min(scores(spark, lexicon, *abusive)) >= TOXICITY_THRESHOLD


def test_does_not_flag_quotes_mentions_allowlisted_words_or_sparse_matches(
    spark, lexicon
):
    harmless = [
        'The note read "what a nitwit, what a dunce" and was removed',
        "> what a nitwit, what a dunce\nplease be polite",
        "the word nitwit, and the term dunce",
        "come closer and dance, closer, dance",
        ("loser " + "la " * 500) * 5,
    ]
    assert max(scores(spark, lexicon, *harmless)) < TOXICITY_THRESHOLD


def test_downweights_quotes_of_any_length_but_not_direct_abuse_near_cue_word(
    spark, lexicon
):
    quotes = [f'It read "{"la " * n}nitwit {"la " * n}" and ended' for n in (5, 900)]
    short_score, long_score, direct_score, cued_score = scores(
        spark, lexicon.calibrated(), *quotes, "you nitwit", "mark my words you nitwit"
    )
    assert short_score == long_score < TOXICITY_THRESHOLD <= direct_score == cued_score


def reference_score(tokens, terms, allowlist):
    """Score tokens (words and standalone quote marks) using edit distances and a scan of every window."""
    quote_positions = [pos for pos, token in enumerate(tokens) if token == '"']
    inside_quotes = {
        pos
        for start, end in zip(quote_positions[::2], quote_positions[1::2])
        for pos in range(start, end)
    }
    words, is_quoted = zip(
        ("", False),
        *(
            (token, pos in inside_quotes)
            for pos, token in enumerate(tokens)
            if token != '"'
        ),
    )
    weights = []
    for pos, word in enumerate(words):
        candidates = [
            (edit_distance(word, term), index, term) for index, term in enumerate(terms)
        ]
        candidates = [
            (edits, *rest)
            for edits, *rest in candidates
            if edits <= min(min(len(word), len(rest[1])) // 4, 2)
        ]
        weight = (
            terms[min(candidates)[2]][min(candidates)[0] > 0]
            if candidates and word not in allowlist
            else 0
        )
        context = words[max(pos - 3, 0) : pos + 4]
        if "said" in context and (is_quoted[pos] or "you" not in context):
            weight *= 0.4
        elif "you" in context:
            weight *= 1.5
        weights.append(weight * 0.25 ** is_quoted[pos])
    return 1 - math.exp(
        -max(sum(weights[start : start + 150]) for start in range(len(weights)))
    )


def test_scores_match_reference_implementation(spark):
    rng = random.Random(2)
    terms = {word: Term(0.1 + i / 20, 0.05) for i, word in enumerate(INSULTS)}
    tokens = [
        *INSULTS,
        "nitwt",
        "blokheed",
        "lose",
        "closer",
        "dun",
        "you",
        "said",
        '"',
        *["la"] * 30,
    ]
    texts = [rng.choices(tokens, k=length) for length in range(0, 600, 15)]
    actual = scores(spark, Lexicon(terms, frozenset({"closer"})), *map(" ".join, texts))
    assert actual == pytest.approx(
        [reference_score(text, terms, {"closer"}) for text in texts]
    )


def test_learns_large_lexicon_long_terms_and_severities_despite_shared_footer(spark):
    rng = random.Random(3)
    long_stem = "zorgzorgzorgzorg"
    insults = [
        "".join(rng.choices("bcfghjqwxz", k=40 if i == 0 else 9)) for i in range(2100)
    ]
    bodies = [
        [*insults[i % 20 :: 20], long_stem + "".join(rng.choices("abcdefgh", k=4))]
        for i in range(200)
    ]
    bodies = [words + ["nitwit"] * (i < 40) for i, words in enumerate(bodies)]
    bodies = [
        " ".join(
            f"{word} {generate_text(rng.random(), 2)}"
            for word in rng.sample(words, len(words))
        )
        for words in bodies
    ]
    clean = [generate_text(1000 + i, 900) + " nitwit" * (i < 2) for i in range(200)]
    footer = generate_text(5, 3000)
    toxic = [f"{generate_text(i, 1)} {text} {footer}" for i, text in enumerate(bodies)]
    fitted = fit_lexicon(
        create_df_from_columns(
            spark, text=[*toxic, *clean], label=[1] * 200 + [0] * 200
        )
    )
    assert set(insults) <= set(fitted.terms) and long_stem in fitted.stems
    # Each insult occurs in ten toxic texts; smoothing adds a pseudocount of two average texts.
    assert {fitted.terms[word].severity for word in insults} == {10 / 12}
    assert 38 / 44 < fitted.terms["nitwit"].severity < 40 / 44


def test_flags_single_unquoted_use_of_term_exclusive_to_toxic_documents(
    spark, tmp_path
):
    # All texts, including the insults, are synthetic.
    toxic = [
        f"{generate_text(i, 9)} nitwit {generate_text(100 + i, 9)} dunce {generate_text(200 + i, 9)}"
        for i in range(90)
    ]
    clean = [generate_text(1000 + i, 30) + " dunce" * (i < 9) for i in range(300)]
    abusive = ["what a nitwit", ("nitwit " + "la " * 500) * 5]
    harmless = [
        'It read "a nitwit, such a nitwit"',
        "the word nitwit",
        "what a dunce",
        ("dunce " + "la " * 500) * 5,
    ]
    docs_df = table(
        spark, list(enumerate([*toxic, *clean, *abusive, *harmless]))
    ).select("doc_id", "text")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.range(390).selectExpr(
        "id AS doc_id", "CAST(id < 90 AS int) AS toxic"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    flagged_df = toxicity_scores(spark, str(tmp_path)).filter(
        "doc_id >= 390 AND predicted = 1"
    )
    assert sorted(row.doc_id for row in flagged_df.collect()) == [390, 391]
    filtered_df = remove_toxic(spark, docs_df.filter("doc_id >= 390"), str(tmp_path))
    assert {row.text for row in filtered_df.collect()} == set(harmless)


def test_stem_matches_unseen_inflections_but_not_unrelated_words_with_same_prefix(
    spark,
):
    rng = random.Random(1)

    def make_inflection():
        return "zorg" + "".join(rng.choices("abcdefgh", k=5))

    toxic = [
        " ".join(f"{generate_text(3 * i + k, 9)} {make_inflection()}" for k in range(3))
        for i in range(40)
    ]
    clean = [
        generate_text(1000 + i, 30) + " zorgon zorro" * (i < 8) for i in range(200)
    ]
    fitted = fit_lexicon(
        create_df_from_columns(spark, text=[*toxic, *clean], label=[1] * 40 + [0] * 200)
    )
    assert min(fitted.stems, key=len) == "zorg" and len(fitted.terms) < 5
    abusive_score, harmless_score = scores(
        spark, fitted, "zorgywyx and z0rgxyxy", "zorgon zorro zorba zorgon zorg"
    )
    assert abusive_score >= TOXICITY_THRESHOLD and harmless_score == 0


def test_does_not_flag_single_inflection_if_stem_occurs_in_clean_documents(spark):
    toxic = [
        f"{generate_text(i, 9)} zorg{'abcdef'[i % 6]} {generate_text(100 + i, 9)} nitwit {generate_text(200 + i, 9)}"
        for i in range(90)
    ]
    clean = [generate_text(1000 + i, 30) + " zorgon" * (i < 4) for i in range(300)]
    fitted = fit_lexicon(
        create_df_from_columns(spark, text=[*toxic, *clean], label=[1] * 90 + [0] * 300)
    )
    ambiguous_score, abusive_score = scores(
        spark, fitted.calibrated(), "zorga", "nitwit"
    )
    assert (
        "zorga" in fitted.terms
        and ambiguous_score < TOXICITY_THRESHOLD <= abusive_score
    )


def test_many_toxic_near_duplicates_do_not_cause_false_positives(spark):
    toxic = [
        f"{generate_text(i, 40)} nitwit {generate_text(100 + i, 40)} dunce {generate_text(200 + i, 3)}"
        for i in range(60)
    ]
    near_duplicates = [f"{generate_text(7, 400)} nitwit dunce {i}" for i in range(130)]
    clean = [generate_text(1000 + i, 40) for i in range(200)]
    fitted = fit_lexicon(
        create_df_from_columns(
            spark, text=[*toxic, *near_duplicates, *clean], label=[1] * 190 + [0] * 200
        )
    )
    *harmless_scores, abusive_score = scores(
        spark,
        fitted,
        *(generate_text(2000 + i, 200) for i in range(20)),
        near_duplicates[0],
    )
    assert max(harmless_scores) < TOXICITY_THRESHOLD <= abusive_score


def test_edge_cases_score_in_range_and_texts_without_words_score_zero(spark, lexicon):
    actual = scores(spark, lexicon, *(text for _, text in make_edge_case_rows()))
    assert actual[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in actual)
    assert scores(spark, lexicon) == []


def test_lexicon_is_empty_without_both_classes(spark):
    examples_df = create_df_from_columns(spark, text=["a b", "c d"], label=[0, 0])
    assert fit_lexicon(examples_df) == fit_lexicon(examples_df.limit(0)) == Lexicon({})
    assert scores(spark, Lexicon({}), "you nitwit", "a") == [0, 0]
