"""Language identification with a byte-level bidirectional recurrent network.

Spark draws a bounded, balanced sample of byte windows, and the network is trained on it in NumPy. For
inference, tasks split each text into consecutive windows, classify each byte using context from both
directions, and average the byte probabilities per document. The per-byte labels show where a text
switches language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.llm import gru
from scorewarden.llm.arrays import (
    Ragged,
    iter_text_chunks,
    lengths_to_offsets,
    runs,
    utf8_bytes,
)
from scorewarden.llm.columns import constant_array, uniform_hash
from scorewarden.operators.frames import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
# Sized so that the arrays for one step fit in the CPU cache.
_WINDOWS_PER_PASS = 512
_SPANS_TYPE = pa.list_(
    pa.struct({"language": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class NetworkSettings:
    """Network and training hyperparameters. The sample is capped at ``max_documents * windows_per_document``."""

    hidden: int = 16
    window_bytes: int = 128
    max_documents: int = 4096
    windows_per_document: int = 4
    steps: int = 200
    batch: int = 64
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its language labels. Without training data, it has no network and no labels."""

    languages: tuple[str, ...]
    network: gru.Network | None
    window_bytes: int

    def predict(self, text: Column | str) -> Column:
        """Return a struct of each full text's most likely ``language`` and its mean probability as ``score``.

        NULL texts, texts without letters, and all texts if the identifier is untrained get "und" and 0.
        Ties are broken alphabetically by language. This is a column expression: it evaluates each
        row independently and needs no shuffle.
        """
        names = np.array([UNDETERMINED, *self.languages], object)

        @F.arrow_udf("struct<language string, score double>")
        def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_chunks(batches):
                probs = np.zeros((len(texts), len(names)))
                if (valid_mask := self._readable(texts)).any():
                    probs[valid_mask, 1:] = self.pooled_probabilities(
                        texts.filter(valid_mask)
                    )
                predictions = [
                    pa.array(names[probs.argmax(axis=1)]),
                    pa.array(probs.max(axis=1).clip(0, 1)),
                ]
                yield pa.StructArray.from_arrays(predictions, ["language", "score"])

        return language(text)

    def spans(self, text: Column | str, radius: int = 64) -> Column:
        """Segment each full text into spans of one ``language``, with [``start``, ``end``) offsets in code points.

        Character labels are smoothed by majority vote within ``radius``, so that a loanword does not
        start a new span. Texts that ``predict`` labels "und" have no spans.
        """

        def labels_to_spans(labels: np.ndarray) -> list[tuple[str, int, int]]:
            labels = _sliding_majority_vote(labels, radius)
            return [
                (self.languages[labels[start]], start, start + length)
                for start, length in zip(*runs(labels))
            ]

        @F.arrow_udf("array<struct<language string, start int, end int>>")
        def language_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_chunks(batches):
                valid_mask = self._readable(texts)
                labels = iter(
                    self._character_labels(texts.filter(valid_mask))
                    if valid_mask.any()
                    else ()
                )
                yield pa.array(
                    [
                        labels_to_spans(next(labels)) if is_valid else []
                        for is_valid in valid_mask
                    ],
                    _SPANS_TYPE,
                )

        return language_spans(text)

    def pooled_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each language's mean probability over the bytes of each text. Texts must be non-empty."""
        encoded = utf8_bytes(texts)
        windows, text_indices = _split_into_windows(encoded, self.window_bytes)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_slice, byte_probs in self._read(windows):
            np.add.at(
                sums,
                text_indices[batch_slice],
                byte_probs.sum(axis=0, dtype=np.float64).T,
            )
        return sums / encoded.lengths[:, None]

    def _readable(self, texts: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        ) & (self.network is not None)

    def _read(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, windows.shape[1], _WINDOWS_PER_PASS):
            batch_slice = slice(start, start + _WINDOWS_PER_PASS)
            yield batch_slice, self.network.probabilities(
                np.ascontiguousarray(windows[:, batch_slice], np.intp)
            )

    def _character_labels(self, texts: pa.Array) -> list[np.ndarray]:
        """Return, for each text, the most likely language at the first byte of every character."""
        windows, _ = _split_into_windows(utf8_bytes(texts), self.window_bytes)
        labels = np.hstack(
            [
                byte_probs.argmax(axis=1).astype(np.int16)
                for _, byte_probs in self._read(windows)
            ]
        )
        is_lead_byte = (windows != gru.PAD) & (windows >> 6 != 0b10)
        return np.split(
            labels.T[is_lead_byte.T],
            lengths_to_offsets(pc.utf8_length(texts).to_numpy())[1:-1],
        )


def fit_language_identifier(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageIdentifier:
    """Train on rows that have a language label and at least one letter. Duplicate texts count once.

    Sampling is based on text hashes, so the result is independent of other columns, row order
    and partitioning.
    """
    labelled = docs.select(
        F.col(text_column).alias("text"), F.col(language_column).alias("language")
    )
    sample = _sample_windows(
        labelled.dropna().filter(F.col("text").rlike(_LETTER)), settings
    ).toArrow()
    if not sample.num_rows:
        return LanguageIdentifier((), None, settings.window_bytes)
    languages, labels = np.unique(sample["language"].to_numpy(), return_inverse=True)
    windows, _ = _split_into_windows(
        utf8_bytes(sample["window"].combine_chunks()), settings.window_bytes
    )
    network = gru.train(
        windows,
        labels,
        settings.hidden,
        settings.steps,
        settings.batch,
        settings.rate,
        settings.seed,
    )
    return LanguageIdentifier(tuple(languages), network, settings.window_bytes)


def _sample_windows(labelled: DataFrame, settings: NetworkSettings) -> DataFrame:
    """Sample windows at pseudorandom offsets from a roughly equal number of distinct texts per language."""
    text_hash = uniform_hash("text")
    stats = labelled.groupBy("language").agg(
        F.count_distinct(text_hash).alias("texts"), F.min(text_hash).alias("lowest")
    )
    stats = collect_at_most(stats, MAX_LANGUAGES)
    cutoffs = F.map_from_arrays(
        constant_array([row.language for row in stats], "string"),
        constant_array(
            [
                max(settings.max_documents / len(stats) / row.texts, row.lowest)
                for row in stats
            ],
            "double",
        ),
    )
    sampled = labelled.filter(text_hash <= cutoffs[F.col("language")])
    window_index = F.explode(F.sequence(F.lit(1), F.lit(settings.windows_per_document)))
    num_offsets = F.greatest(
        F.octet_length("text") - settings.window_bytes + 1, F.lit(1)
    )
    start = F.pmod(F.hash("turn", "text"), num_offsets) + 1
    window = F.col("text").cast("binary").substr(start, F.lit(settings.window_bytes))
    windows = (
        sampled.withColumn("turn", window_index)
        .select("language", window.alias("window"))
        .distinct()
    )
    max_windows = settings.max_documents * settings.windows_per_document
    return windows.orderBy(F.xxhash64("window"), "language").limit(max_windows)


def _split_into_windows(texts: Ragged, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into consecutive windows, padding the last. Return the windows and their text indices."""
    counts = -(-texts.lengths // width)
    run_lengths = np.column_stack(
        [texts.lengths, counts * width - texts.lengths]
    ).ravel()
    text_mask = np.repeat(np.tile([True, False], len(counts)), run_lengths)
    symbols = np.full(len(text_mask), gru.PAD, np.uint16)
    symbols[text_mask] = texts.values
    return symbols.reshape(-1, width).T, np.repeat(np.arange(len(counts)), counts)


def _sliding_majority_vote(labels: np.ndarray, radius: int) -> np.ndarray:
    """Return the most frequent label within ``radius`` of each position. Ties go to the lowest label."""
    positions = np.arange(len(labels))
    low = np.maximum(positions - radius, 0)
    high = np.minimum(positions + radius + 1, len(labels))
    best_labels = np.zeros_like(labels)
    max_votes = np.zeros_like(positions)
    for label in np.unique(labels):
        prefix_sums = lengths_to_offsets(labels == label)
        votes = prefix_sums[high] - prefix_sums[low]
        best_labels[votes > max_votes] = label
        max_votes = np.maximum(max_votes, votes)
    return best_labels
