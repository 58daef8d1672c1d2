"""Test backpropagation against finite differences, and accuracy on held-out texts in synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from scorewarden.llm import gru
from scorewarden.llm.language_id import (
    LanguageIdentifier,
    NetworkSettings,
    fit_language_identifier,
)
from tests.llm.support import make_edge_case_rows, generate_text, table
from tests.support import create_df_from_columns

# The first two languages have identical letter frequencies, so only letter order distinguishes them.
LANGUAGES = {
    "forward": "abc def ghi",
    "reverse": "cba fed ihg",
    "cyrillic": "да нет мир",
}
SMALL = NetworkSettings(window_bytes=32, steps=60, max_documents=60)


def make_float64_network():
    return gru.Network(
        *(x.astype(float) for x in gru.Network.random(3, 2, np.random.default_rng(0)))
    )


def test_gradients_match_finite_differences():
    network = make_float64_network()
    labels = np.array([0, 1])
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 1, gru.PAD, gru.PAD]]).T
    rng = np.random.default_rng(1)

    def loss(**overrides):
        true_class_probs = network._replace(**overrides).probabilities(windows)[
            :, labels, [0, 1]
        ]
        return -np.log(true_class_probs[windows != gru.PAD]).mean()

    for name, weights, gradient in zip(
        network._fields, network, network.gradients(windows, labels)
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        loss_delta = loss(**{name: weights + step}) - loss(**{name: weights - step})
        assert loss_delta / 2 == approx((gradient * step).sum(), rel=1e-5)


def test_network_uses_bidirectional_context_and_ignores_padding():
    def predict(*symbols):
        return make_float64_network().probabilities(np.array(symbols)[:, None])[:, 0, 0]

    assert predict(1, 2, 3, gru.PAD, gru.PAD) == approx([*predict(1, 2, 3), 0, 0])
    assert len({predict(1, 2, 3)[1], predict(9, 2, 3)[1], predict(1, 2, 9)[1]}) == 3


def reference_probabilities(network, symbols):
    """Compute class probabilities one byte at a time using the standard GRU equations."""

    def iter_logits(direction, symbols):
        state = np.zeros(3)
        for symbol in symbols:
            (x_z, x_r, x_n), (u_z, u_r, u_n) = (
                network.inputs[direction, :, symbol],
                network.recurrent[direction],
            )
            z = 1 / (1 + np.exp(-x_z - state @ u_z))
            r = 1 / (1 + np.exp(-x_r - state @ u_r))
            state = z * state + (1 - z) * np.tanh(x_n + r * (state @ u_n))
            yield network.output[direction] @ state

    exp_logits = np.exp(
        np.add(list(iter_logits(0, symbols)), list(iter_logits(1, symbols[::-1]))[::-1])
        + network.bias[:, 0]
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def test_pooled_probabilities_match_reference_over_all_windows():
    network = make_float64_network()._replace(bias=np.array([[0.3], [-0.2]]))
    texts = ["a", "12345678", "да нет " * 700]
    actual = LanguageIdentifier(
        ("one", "other"), network, window_bytes=8
    ).pooled_probabilities(pa.array(texts))
    for pooled, text in zip(actual, map(str.encode, texts)):
        window_probs = [
            reference_probabilities(network, text[start : start + 8])
            for start in range(0, len(text), 8)
        ]
        assert pooled == approx(np.concatenate(window_probs).mean(axis=0))


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (generate_text(i, 20, syllables), language)
        for language, syllables in LANGUAGES.items()
        for i in range(40)
    ]
    texts, languages = zip(
        *rows, *[rows[0]] * 100, (None, "forward"), ("123", "digits"), ("abc", None)
    )
    return create_df_from_columns(spark, text=texts, lang=languages)


@pytest.fixture(scope="module")
def identifier(examples):
    return fit_language_identifier(examples, settings=SMALL)


def collect_predictions(spark, identifier, rows):
    return {
        doc_id: tuple(prediction)
        for doc_id, prediction in table(spark, rows)
        .select("doc_id", identifier.predict("text"))
        .collect()
    }


def test_held_out_texts_are_classified_using_all_bytes(spark, identifier):
    texts = [
        (generate_text(100 + i, 15, syllables), language)
        for language, syllables in LANGUAGES.items()
        for i in range(20)
    ]
    texts.append(
        (
            generate_text(0, 300, LANGUAGES["forward"])
            + generate_text(0, 900, LANGUAGES["reverse"]),
            "reverse",
        )
    )
    predictions = collect_predictions(
        spark, identifier, [(i, text) for i, (text, _) in enumerate(texts)]
    )
    assert identifier.languages == tuple(sorted(LANGUAGES))
    assert [predictions[i][0] for i in range(len(texts))] == [
        language for _, language in texts
    ]
    assert predictions[len(texts) - 1][1] == approx(0.75, abs=0.08)


def test_spans_cover_text_and_split_at_language_boundaries(spark, examples, identifier):
    segments = {
        language: generate_text(7, 60, syllables) + " "
        for language, syllables in reversed(LANGUAGES.items())
    }
    docs = table(spark, [(1, "".join(segments.values())), *make_edge_case_rows()])
    actual = {
        row[0]: row[1:]
        for row in docs.select("doc_id", "text", identifier.spans("text")).collect()
    }
    assert [span.language for span in actual[1][1]] == list(segments)
    assert [span.end for span in actual[1][1]] == approx(
        np.cumsum(list(map(len, segments.values()))), abs=12
    )
    for text, spans in actual.values():
        covered_text = "".join(text[span.start : span.end] for span in spans)
        assert covered_text == (text if any(map(str.isalpha, text or "")) else "")
    untrained = fit_language_identifier(examples.limit(0))
    assert docs.filter(F.size(untrained.spans("text")) > 0).isEmpty()


def test_training_does_not_depend_on_order_or_partitioning(examples, identifier):
    retrained = fit_language_identifier(
        examples.orderBy(F.desc("text")).coalesce(1), settings=SMALL
    )
    assert all(map(np.array_equal, retrained.network, identifier.network))


def test_predicts_und_for_text_without_letters_or_untrained_identifier(
    spark, examples, identifier
):
    predictions = collect_predictions(
        spark, identifier, [(1, "12 + 😀"), *make_edge_case_rows()]
    )
    assert [predictions[i] for i in (1, 900, 901, 902)] == [("und", 0)] * 4
    assert all(
        predictions[i][0] in LANGUAGES and 0 < predictions[i][1] <= 1
        for i in range(903, 909)
    )
    assert collect_predictions(spark, identifier, []) == {}
    assert collect_predictions(
        spark, fit_language_identifier(examples.limit(0)), [(1, "abc")]
    ) == {1: ("und", 0)}
