"""Test the succinct data structures against NumPy arrays, and the model against a dict-based Kneser-Ney reference."""

import math
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from scorewarden.llm.arrays import distinct_rows, pack, unpack
from scorewarden.llm.elias_fano import EliasFano, PackedInts
from scorewarden.llm.language_model import (
    LanguageModel,
    ModelSettings,
    fit_language_model,
)
from scorewarden.llm.mapped import map_arrays
from scorewarden.session import shared_folder
from tests.llm.support import make_edge_case_rows, generate_text, table

INTEGERS = st.lists(
    st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=200
) | st.lists(st.integers(0, 99))


@settings(deadline=None)
@given(INTEGERS, INTEGERS)
def test_packed_and_elias_fano_lookups_match_numpy(values, targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        targets + values, np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    all_indices = np.arange(len(values))
    for decoded in (
        sequence[all_indices],
        PackedInts(PackedInts.encode(values))[all_indices],
        unpack(pack(values)),
    ):
        assert np.array_equal(decoded, values)
    positions, is_match = sequence.successor(targets)
    assert np.array_equal(positions, np.searchsorted(values, targets))
    assert np.array_equal(is_match, np.isin(targets, values))


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 2**24, 2**16))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 10.1


def test_distinct_rows_handles_trigrams_too_wide_to_pack_into_one_integer():
    rows = np.random.default_rng(0).choice([0, 1, 2**18, 2**39, 2**40], (500, 3))
    distinct, inverse_indices = distinct_rows(*rows.T)
    assert np.array_equal(np.column_stack(distinct), np.unique(rows, axis=0))
    assert np.array_equal(np.column_stack(distinct)[inverse_indices], rows)


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKneserNey:
    """Reference implementation of the Kneser-Ney model, without sharding, hashing or tries."""

    def __init__(self, texts):
        self.counts = Counter(token for text in texts for token in tokens(text))
        self.total = self.counts.total() + 0.1 * (len(self.counts) + 1)
        self.rare = 0.1 + sum(
            n + 0.1 for token, n in self.counts.items() if self.kind(token) == "rare"
        )
        self.after = defaultdict(Counter)
        for text in texts:
            for first, second, word in self.trigrams(text):
                self.after[second,][word] += word not in self.after[first, second]
                self.after[first, second][word] += 1

    def kind(self, token):
        return token if token == "end" or self.counts[token] > 1 else "rare"

    def trigrams(self, text):
        padded_tokens = ["end", "end", *map(self.kind, tokens(text))]
        return zip(padded_tokens, padded_tokens[1:], padded_tokens[2:])

    def probability(self, history, word):
        if not history:
            return (
                self.rare if word == "rare" else self.counts[word] + 0.1
            ) / self.total
        next_counts = self.after[history]
        return (
            next_counts[word]
            - 0.75
            + 0.75 * len(next_counts) * self.probability(history[1:], word)
        ) / next_counts.total()

    def quantised(self, history, word):
        next_counts = self.after[history]
        if not history or word in next_counts:
            return round(64 * math.log10(self.probability(history, word))) / 64
        backoff = (
            round(64 * math.log10(0.75 * len(next_counts) / next_counts.total())) / 64
            if next_counts
            else 0
        )
        return backoff + self.quantised(history[1:], word)

    def row(self, text):
        counts = [self.counts[token] for token in tokens(text)]
        score = sum(
            self.quantised(trigram[:2], trigram[2]) for trigram in self.trigrams(text)
        )
        score += sum(
            math.log10((self.counts[x] + 0.1) / self.rare)
            for x in tokens(text)
            if self.kind(x) == "rare"
        )
        base_score = sum(math.log10((n + 0.1) / self.total) for n in counts)
        return (
            len(counts),
            sum(n > 0 for n in counts),
            self.counts.total(),
            base_score,
            score,
        )


def sort_by_id(rows):
    return sorted(map(tuple, rows), key=lambda row: repr(row[:2]))


@pytest.mark.parametrize("shard_tokens", [2000, 1 << 20])
def test_scores_match_reference_across_shard_sizes(spark, tmp_path, shard_tokens):
    train = [
        *((i, generate_text(i, 40, "ta ne ri")) for i in range(150)),
        *make_edge_case_rows(),
    ]
    rows = [
        *train,
        *((200 + i, generate_text(500 + i, 40, "ta ne ri new")) for i in range(30)),
    ]
    fit_language_model(
        table(spark, train),
        folder=str(tmp_path),
        settings=ModelSettings(shard_tokens=shard_tokens),
    )
    reference = ReferenceKneserNey([text for _, text in train])
    actual = (
        LanguageModel(str(tmp_path)).score(table(spark, rows, partitions=2)).collect()
    )
    assert sort_by_id(actual) == [
        approx(row)
        for row in sort_by_id((doc_id, *reference.row(text)) for doc_id, text in rows)
    ]
    shards = sorted(tmp_path.glob("shard-*"))
    assert (len(shards) > 5) == (shard_tokens == 2000)
    assert not any(
        array.flags.writeable for array in map_arrays(str(shards[0])).values()
    )


@pytest.mark.parametrize(
    ("context_tokens", "shard_tokens"), [(7, 300), (200, 250), (200, 1 << 20)]
)
def test_scores_match_reference_when_hot_words_are_split(
    spark, context_tokens, shard_tokens
):
    train = [
        *(generate_text(i, 40, "ta ne ri") + f" once{i}" for i in range(150)),
        "",
        None,
    ]
    texts = [*train, *(generate_text(500 + i, 40, "ta ne ri new") for i in range(30))]
    model_settings = ModelSettings(
        context_tokens=context_tokens, shard_tokens=shard_tokens
    )
    model = fit_language_model(
        table(spark, list(enumerate(train))), settings=model_settings
    )
    reference = ReferenceKneserNey(train)
    actual = sorted(model.score(table(spark, list(enumerate(texts)))).collect())
    assert [row[1:] for row in actual] == [
        approx(reference.row(text)) for text in texts
    ]


def test_text_probabilities_sum_to_one_when_hot_words_are_split(spark):
    train = [(i, ["", "a", "b", "a b", "b a", ""][i % 6]) for i in range(300)]
    model = fit_language_model(
        table(spark, train), settings=ModelSettings(context_tokens=60, shard_tokens=100)
    )
    texts = [
        " ".join(f"{n:b}"[1:].replace("0", "a").replace("1", "b"))
        for n in range(1, 512)
    ]
    scored = model.score(table(spark, list(enumerate(texts)))).collect()
    assert sum(10**row.score for row in scored) == approx(1, abs=0.03)


def test_counts_and_scores_match_reference_with_multiple_vocabulary_pages(spark):
    rows = [(i, generate_text(i, 30, "ta ne ri")) for i in range(40)]
    model = fit_language_model(table(spark, rows), settings=ModelSettings(page_words=5))
    reference = ReferenceKneserNey([text for _, text in rows])
    actual = sorted(model.score(table(spark, rows)).collect())
    assert [row[1:] for row in actual] == [
        approx(reference.row(text)) for _, text in rows
    ]


def test_scores_match_reference_with_multi_stage_shuffles(spark):
    train = [
        *(generate_text(i, 40, "ta ne ri") + f" once{i}" for i in range(150)),
        "",
        None,
    ]
    texts = [*train, *(generate_text(500 + i, 40, "ta ne ri new") for i in range(30))]
    model_settings = ModelSettings(
        page_words=10, context_tokens=50, shard_tokens=200, fan_out=3
    )
    model = fit_language_model(
        table(spark, list(enumerate(train)), partitions=5), settings=model_settings
    )
    vocabulary = model.vocabulary()
    reference = ReferenceKneserNey(train)
    assert (
        min(vocabulary.pages, vocabulary.split_shards) > 3**2
        and vocabulary.shards > 3**3
    )
    actual = sorted(
        model.score(table(spark, list(enumerate(texts)), partitions=10)).collect()
    )
    assert [row[1:] for row in actual] == [
        approx(reference.row(text)) for text in texts
    ]


def test_large_vocabulary_retains_ngrams_for_all_repeated_words(spark):
    common_texts = [
        " ".join(f"w{i}" for i in range(start, start + 1000))
        for start in range(0, 263_000, 1000)
    ]
    phrase, shuffled = "a b c d e f", "d b f a e c"
    train = common_texts * 3 + [phrase] * 2
    texts = [phrase, shuffled, *common_texts[::50]]
    model = fit_language_model(table(spark, list(enumerate(train))))
    reference = ReferenceKneserNey(train)
    actual = sorted(model.score(table(spark, list(enumerate(texts)))).collect())
    assert actual[0].score > actual[1].score + 10
    assert [row[1:] for row in actual] == [
        approx(reference.row(text)) for text in texts
    ]


def test_fit_writes_model_and_cleans_up_temporary_files(spark, tmp_path):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    paths_before = set(shared_dir.iterdir())
    fit_language_model(table(spark, [(1, "a b a b c")]), folder=str(tmp_path))
    assert set(shared_dir.iterdir()) <= paths_before and list(tmp_path.glob("shard-*"))


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(table(spark, []))
    assert model.score(table(spark, [])).count() == 0
    (row,) = model.score(table(spark, [(1, "never seen")])).collect()
    assert row[:5] == (1, 3, 0, 0, 0) and row.score < 0
