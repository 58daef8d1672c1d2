"""Quality filtering with heuristic rules and a likelihood ratio against trusted text, in pure Spark SQL.

Unigrams and bigrams are hashed into buckets, preserving case and punctuation. One multinomial over the
buckets is fitted on trusted documents and one on the raw corpus (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023). A document's score is the mean log-likelihood ratio of its n-grams.
Documents are filtered by a threshold instead of being resampled, so the result depends only on the text.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    constant_array,
    let,
    null_to_empty,
    replace_characters,
    extract_words,
)

SYMBOLS = "#*$%&|<>"
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeated_percent: int = 50
    # In nats per n-gram. Text similar to the trusted documents scores around 0 or above.
    min_log_ratio: float = -0.125


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratios of the probability in trusted text to the probability in the raw corpus."""

    log_ratios: tuple[float, ...]

    def per_ngram(self, words: Column) -> Column:
        """Return the mean log ratio over all unigrams and bigrams, or 0 if there are no words."""
        lookup_table = constant_array(self.log_ratios, "double")

        def mean_log_ratio(tokens: Column) -> Column:
            def add_log_ratios(acc: Column, pos: Column) -> Column:
                unigram_bucket, bigram_bucket = _ngram_buckets(
                    tokens[pos], F.get(tokens, pos + 1), len(self.log_ratios)
                )
                return acc + lookup_table[unigram_bucket] + lookup_table[bigram_bucket]

            positions = F.sequence(F.lit(0), F.size(tokens) - 1)
            return F.when(
                F.size(tokens) > 0,
                F.aggregate(positions, F.lit(0.0), add_log_ratios)
                / (2 * F.size(tokens)),
            ).otherwise(0.0)

        return let(words, mean_log_ratio)


def fit_likelihood_ratio(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    text_column: str = "text",
    buckets: int = 1 << 17,
    smoothing: float = 16.0,
) -> LikelihoodRatio:
    """Fit the model from the hashed n-gram counts of both DataFrames.

    Counts are aggregated map-side, so only bucket totals are shuffled. Every bucket gets ``smoothing``
    trusted pseudocounts and a proportional number of raw ones. Sparse buckets therefore have a log
    ratio near 0, and all log ratios are 0 if either DataFrame has no words.
    """

    def count_ngrams(docs: DataFrame, is_trusted: bool) -> DataFrame:
        words_df = docs.select(extract_words(text_column).alias("words"))
        bigrams_df = words_df.select(
            F.inline(F.arrays_zip("words", _slice_after(F.col("words"), 1)))
        ).toDF("word", "next")
        buckets_df = bigrams_df.select(
            F.stack(
                F.lit(2), *_ngram_buckets(F.col("word"), F.col("next"), buckets)
            ).alias("bucket")
        )
        return (
            buckets_df.groupBy("bucket")
            .count()
            .withColumn("trusted", F.lit(is_trusted))
        )

    trusted_counts = [0] * buckets
    raw_counts = [0] * buckets
    for bucket, count, is_trusted in (
        count_ngrams(trusted_df, True).union(count_ngrams(raw_df, False)).collect()
    ):
        (trusted_counts if is_trusted else raw_counts)[bucket] = count
    if not any(raw_counts):
        return LikelihoodRatio((0.0,) * buckets)
    scale = sum(trusted_counts) / sum(raw_counts)
    ratios = (
        (trusted + smoothing) / (scale * raw + smoothing)
        for trusted, raw in zip(trusted_counts, raw_counts)
    )
    return LikelihoodRatio(tuple(round(math.log(ratio), 3) for ratio in ratios))


def score_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    text_column: str = "text",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics, the model score and filter flags to each row, without a shuffle.

    * ``n_words``, ``word_chars``: the number of words and their total length in code points.
    * ``n_symbols``: characters that are in ``SYMBOLS``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    * ``base_failed``: whether the text has too few words or too many repeated words.
    * ``log_ratio``: the model score.
    * ``kept``: whether the text passes both the rules and the score threshold.

    NULL or empty text gets 0 for all counts and is rejected. Duplicate rows get the same result,
    existing columns with these names are overwritten, and empty input produces empty output.
    """
    text = null_to_empty(text_column)
    # Hold the words in a temporary column, overwritten below, so the text is split only once.
    docs = docs.withColumn("n_words", extract_words(text_column))
    words = F.col("n_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(replace_characters(text, WHITESPACE)),
        "n_symbols": F.octet_length(text)
        - F.octet_length(replace_characters(text, SYMBOLS)),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": let(words, _repeated_words),
    }
    metrics_df = docs.withColumns(
        {
            **{name: count.cast("long") for name, count in counts.items()},
            "log_ratio": model.per_ngram(words),
        }
    )
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeated_percent * F.col("n_words")
    flagged_df = metrics_df.withColumn(
        "base_failed", (F.col("n_words") < thresholds.min_words) | too_repetitive
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= thresholds.min_log_ratio)
    )


def _ngram_buckets(word: Column, next_word: Column, buckets: int) -> list[Column]:
    """Return the unigram and bigram hash buckets for a word. ``next_word`` is NULL at the end of the text."""
    hashes = F.hash(word), F.xxhash64(word, next_word)
    return [F.pmod(ngram_hash, F.lit(buckets)).cast("int") for ngram_hash in hashes]


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes equal trigrams adjacent, which avoids a quadratic search. Trigrams are sorted by
    hash first, and only the few that share a hash are then sorted by their text.
    """

    def encode_key(third_word: Column, start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(words[start], words[start + 1], third_word), _POSITION_BITS
        ).bitwiseOR(start)

    def filter_candidates(keys: Column) -> Column:
        def has_same_hash(key: Column, i: Column) -> Column:
            return F.shiftright(key.bitwiseXOR(F.get(keys, i)), _POSITION_BITS) == 0

        return F.filter(
            keys, lambda key, i: has_same_hash(key, i - 1) | has_same_hash(key, i + 1)
        )

    def get_trigram(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        trigram = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(trigram.alias("words"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def get_duplicate_starts(next_trigram: Column, i: Column) -> Column:
            return F.when(
                trigrams[i]["words"] == next_trigram["words"],
                F.array(trigrams[i]["start"], next_trigram["start"]),
            )

        starts = F.flatten(
            F.array_compact(
                F.transform(_slice_after(trigrams, 1), get_duplicate_starts)
            )
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(starts, lambda x: F.array(x, x + 1, x + 2)))
            )
        )

    candidate_keys = let(
        F.sort_array(F.transform(_slice_after(words, 2), encode_key)), filter_candidates
    )
    return let(
        F.sort_array(F.transform(candidate_keys, get_trigram)), count_covered_words
    )


def _slice_after(array: Column, offset: int) -> Column:
    return F.slice(array, offset + 1, F.size(array))
