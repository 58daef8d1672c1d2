"""Score toxicity with a learned lexicon, fuzzy matching and context weighting.

1. ``fit_lexicon`` finds the words that indicate toxic documents, and the stems that do so across many
   different suffixes. Each gets a severity from 0 to 1.
2. Every word of a text is matched against the lexicon's trie by a Levenshtein automaton. Benign words within
   a small edit distance of a term, like "closer" and "loser", are allowlisted from the clean examples.
3. Each hit is weighted by its context: quoted or reported terms count less, and terms aimed at the reader
   count more. Outside a quotation, reported speech never discounts a hit that is aimed at the reader.
4. The evidence is the maximum sum of hits over a sliding window of ``PASSAGE_WORDS`` words, so a long text
   neither dilutes an abusive passage nor accumulates isolated hits. The score is ``1 - exp(-evidence)``.
5. On that scale a single unweighted hit never reaches the threshold. ``Lexicon.calibrated`` makes one hit
   sufficient for terms that occur only in documents labelled toxic.
"""

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from scorewarden.llm.arrays import chunk_slices, iter_text_chunks
from scorewarden.llm.columns import constant_array, let, extract_words
from scorewarden.llm.corpus import stored
from scorewarden.llm.levenshtein import LexiconTrie
from scorewarden.operators.frames import checkpoint

TOXICITY_THRESHOLD = 0.7
PASSAGE_WORDS = 150
CONTEXT_WORDS = 3

# Words that address the reader and words that report speech, in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself dich dein deine bist toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called calling quoted quote word words term insult slur "
    "sagte nannte wort disait traité mot dijo llamó palabra".split()
)
_ADDRESSED, _REPORTED, _QUOTED = 1.5, 0.4, 0.25

# Leetspeak digits and symbols, mapped to the letters they replace.
_LEET = str.maketrans("013457@$", "oieastas")
_WORD = re.compile(r"[^\W_]++(?:[@$*!][^\W_]++)*+")
# Matches a quotation of any length within a line. Each attempt stops at the next quote mark, so the scan is linear.
_QUOTATION = re.compile(r'"[^"\n]++"|[“„«][^“”„«»\n]++[“”»]|^>.*', re.MULTILINE)

# Smoothing prior: severities are estimated with this many extra pseudo-documents of average toxicity.
_PRIOR_DOCUMENTS = 2
# The expected misspelling rate of a term, and the maximum fraction of its severity that a misspelling retains.
_MISSPELLING_RATE, _MISSPELLED = 0.05, 0.8
_MIN_STEM, _LONG_STEM = 3, 11
_SHINGLE_WORDS = 5
# The evidence needed to score ``TOXICITY_THRESHOLD``, plus a margin for floating-point error in sums.
_EVIDENCE_THRESHOLD = -math.log1p(-TOXICITY_THRESHOLD) + 1e-6


class Term(NamedTuple):
    """A term's severity for an exact match and for a misspelling."""

    severity: float
    misspelled: float


@dataclass(frozen=True)
class Lexicon:
    """Lower-case toxic ``terms``, severities of toxic ``stems``, and an allowlist of similar ``innocent`` words.

    ``only_toxic`` holds the terms that occur in no clean example, even as another inflection of their stem.
    """

    terms: Mapping[str, Term]
    innocent: frozenset[str] = frozenset()
    stems: Mapping[str, float] = field(default_factory=dict)
    only_toxic: frozenset[str] = frozenset()

    def calibrated(self) -> "Lexicon":
        """Return a copy in which one exact match of an ``only_toxic`` term scores ``TOXICITY_THRESHOLD``.

        Quoted or reported hits are still discounted. Misspellings, stems and other terms keep their weights.
        """
        boosted_terms = {
            word: self.terms[word]._replace(severity=_EVIDENCE_THRESHOLD)
            for word in self.only_toxic
        }
        return replace(self, terms={**self.terms, **boosted_terms})

    def score(self, text: Column | str) -> Column:
        """Score the toxicity of each full text from 0 to 1. A NULL or empty text, or an empty lexicon, gives 0.

        The result is a column expression that scores each row independently, without a shuffle.
        """
        trie = LexiconTrie(list(self.terms))

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in iter_text_chunks(batches, 2 << 20):
                texts = [x.lower() for x in chunk.to_pylist()]
                word_sets = [set(_WORD.findall(x)) for x in texts]
                severities = self._match(
                    trie, list(set().union(*word_sets) - self.innocent)
                )
                matched = set(severities)
                evidence = [
                    (
                        0.0
                        if matched.isdisjoint(w)
                        else _max_passage_evidence(x, severities)
                    )
                    for x, w in zip(texts, word_sets)
                ]
                yield pa.array(1 - np.exp(-np.array(evidence)))

        return toxicity(text)

    def _match(self, trie: LexiconTrie, words: Sequence[str]) -> dict[str, float]:
        """Return the severity of each word that is a term, a misspelled term or an inflection of a stem."""
        decoded = [_decode_leetspeak(word) for word in words]
        nearest, edits = trie.nearest(decoded)
        terms = np.array([*self.terms.values(), Term(0.0, 0.0)])
        severities = np.maximum(
            terms[nearest, np.minimum(edits, 1)], _stem_severities(decoded, self.stems)
        )
        return {words[i]: severities[i] for i in np.flatnonzero(severities)}


def fit_lexicon(examples: DataFrame, min_share: float = 0.003) -> Lexicon:
    """Fit a lexicon on the ``text`` and 0/1 ``label`` columns of the examples, ignoring NULL labels.

    A term or stem must occur mostly in toxic documents, beyond what chance explains in a large vocabulary.
    It must also occur in at least ``min_share`` of those documents and next to varied words, so that shared
    boilerplate yields no terms. Passages duplicated across toxic texts count once. The model holds every
    qualifying term and stem, of any length, and every benign word that resembles one, so its size is bounded
    only by the training data. The lexicon is empty unless both classes are present.
    """
    examples = examples.filter(F.col("label").isNotNull()).select(
        "text", (F.col("label") == 1).alias("toxic")
    )
    examples = examples.filter("NOT toxic").unionByName(
        _with_candidate_originals(examples.filter("toxic")), True
    )
    counts = examples.mapInArrow(
        _count_words, "word string, toxic long, clean long, left long, right long"
    )
    counts = stored(counts.groupBy("word").agg(*_count_aggregates()), "word-labels")
    totals = counts.filter("word = ''").first()
    if not (totals and totals.toxic and totals.clean):
        return Lexicon({})
    vocab_size, toxic_share = counts.agg(
        F.count("*"), F.expr("sum(toxic) / sum(toxic + clean)")
    ).first()

    # A word's toxic document count minus the count expected from its clean documents. The baseline odds
    # are computed over words rather than documents, because one class may simply have longer texts.
    excess = F.col("toxic") - F.col("clean") * (toxic_share / (1 - toxic_share))
    doc_freq = F.col("toxic") + F.col("clean")
    context_diversity = F.least(F.bit_count("left"), F.bit_count("right"))
    indicates_toxicity = (
        (F.col("toxic") >= max(math.ceil(min_share * totals.toxic), 2))
        & (
            context_diversity
            >= F.least(F.greatest(F.col("toxic") / 4, F.lit(2)), F.lit(32))
        )
        & (F.col("severity") >= 0.5)
        & _is_significant(toxic_share, vocab_size)
        & (F.length("word") > 1)
    )

    def collect_indicators(candidates: DataFrame) -> list[Row]:
        selected = candidates.withColumn(
            "severity", excess / (doc_freq + _PRIOR_DOCUMENTS)
        ).filter(indicates_toxicity)
        return selected.orderBy(F.desc("toxic"), "word").collect()

    terms = collect_indicators(counts)
    stem_rows = collect_indicators(_count_stems(counts))
    stems = {stem.word: stem.severity for stem in stem_rows}
    # If a stem occurs in clean documents, some of its many inflections will be absent from them purely by chance.
    never_clean = [term.word for term in terms if not term.clean]
    clean_stem_severities = _stem_severities(
        never_clean, {stem.word: stem.severity for stem in stem_rows if stem.clean}
    )
    variants = checkpoint(
        _find_term_variants(counts, [term.word for term in terms], stems)
    )
    # Inflections are presumed toxic, so allowlisting one takes more clean documents than an accidental fuzzy match.
    is_benign = (
        excess + F.col("inflected").cast("int") * _PRIOR_DOCUMENTS < doc_freq / 2
    )
    # Use variants seen exactly once to estimate the severity of unseen ones (Good-Turing).
    singleton_stats = (
        variants.filter((doc_freq == 1) & ~F.col("inflected"))
        .groupBy("term")
        .agg(F.sum(excess), F.count("*"))
    )
    singleton_stats = {term: stats for term, *stats in singleton_stats.collect()}

    def build_term(index: int, term) -> Term:
        prior_weight = _PRIOR_DOCUMENTS + _MISSPELLING_RATE * term.toxic
        toxic, count = singleton_stats.get(index, (0, 0))
        max_severity = _MISSPELLED * term.severity
        return Term(
            term.severity,
            min(
                max(
                    (toxic + prior_weight * max_severity) / (count + prior_weight), 0.0
                ),
                max_severity,
            ),
        )

    return Lexicon(
        {term.word: build_term(index, term) for index, term in enumerate(terms)},
        frozenset(
            variants.filter(is_benign).select("word").toArrow()["word"].to_pylist()
        ),
        stems,
        frozenset(
            word
            for word, stem_severity in zip(never_clean, clean_stem_severities)
            if not stem_severity
        ),
    )


def _with_candidate_originals(examples: DataFrame) -> DataFrame:
    """Deduplicate the texts and add each one's candidate ``original``: the first in sort order with the same MinHash.

    Near-duplicates usually share that hash, but so can texts with a common footer. The actual overlap is checked later.
    """

    def compute_minhash(words: Column) -> Column:
        def hash_shingle(word: Column, position: Column) -> Column:
            return F.xxhash64(
                word,
                *(
                    F.get(words, position + offset)
                    for offset in range(1, _SHINGLE_WORDS)
                )
            )

        return F.array_min(F.transform(words, hash_shingle))

    texts = stored(
        examples.distinct().withColumn(
            "hash", let(extract_words("text"), compute_minhash)
        ),
        "toxic-examples",
    )
    originals = (
        texts.groupBy("hash")
        .agg(F.min("text").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    # With both sides materialised, Spark can apply its skew-join optimisation to hashes shared by many texts.
    joined = texts.join(stored(originals, "toxic-originals"), "hash", "left")
    return joined.select(
        "text", "toxic", F.nullif("original", "text").alias("original")
    )


def _mask_copied_words(words: list[str], original: str) -> list[str]:
    """Return the words with "" in place of each one covered by a shingle that also occurs in the original."""

    def iter_shingles(tokens: list[str]) -> Iterator[tuple[str, ...]]:
        return zip(*(tokens[offset:] for offset in range(_SHINGLE_WORDS)))

    original_shingles = set(iter_shingles(_WORD.findall(original.lower())))
    masked = list(words)
    for position, shingle in enumerate(iter_shingles(words)):
        if shingle in original_shingles:
            masked[position : position + _SHINGLE_WORDS] = [""] * _SHINGLE_WORDS
    return masked


def _count_aggregates() -> list[Column]:
    return [
        *(F.sum(x).alias(x) for x in ("toxic", "clean")),
        *(F.bit_or(x).alias(x) for x in ("left", "right")),
    ]


def _is_significant(toxic_share: float, vocab_size: int) -> Column:
    """Test whether a word's share of toxic documents differs significantly from the share over all words.

    By Zipf's law about ``vocab_size / doc_freq`` words are as frequent. The likelihood ratio must reach that
    number to correct for multiple comparisons.
    """
    doc_freq = F.col("toxic") + F.col("clean")
    toxic_llr, clean_llr = (
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / (doc_freq * share))
        for name, share in (("toxic", toxic_share), ("clean", 1 - toxic_share))
    )
    return F.when(doc_freq > 0, toxic_llr + clean_llr >= F.log(vocab_size / doc_freq))


def _count_stems(counts: DataFrame) -> DataFrame:
    """Aggregate word counts by candidate stem, subtracting the largest toxic count among its successor letters.

    A true stem has high successor variety (Harris, "From Phoneme to Morpheme", 1955), so it keeps most of its
    toxic count. A prefix of just one term, or of a longer stem, drops to zero.
    """
    prefix_lengths = constant_array(
        (length + 1 for length in _stem_lengths(counts)), "int"
    )
    prefixes = counts.withColumn("end", F.explode(prefix_lengths)).filter(
        F.col("end") <= F.length("word")
    )
    branches = prefixes.groupBy(F.left("word", "end").alias("branch")).agg(
        *_count_aggregates()
    )
    stems = branches.groupBy(F.left("branch", F.length("branch") - 1).alias("word"))
    stems = stems.agg(*_count_aggregates(), F.max("toxic").alias("strongest"))
    return stems.withColumn("toxic", F.col("toxic") - F.col("strongest"))


def _stem_lengths(counts: DataFrame) -> list[int]:
    """Return every possible stem length: all short ones, and long ones at which two words of toxic texts diverge."""
    long_words = counts.filter((F.col("toxic") > 0) & (F.length("word") > _LONG_STEM))
    prev_word = F.lag("word").over(
        Window.partitionBy(F.left("word", F.lit(_LONG_STEM))).orderBy("word")
    )
    chars_match = F.zip_with(
        F.split("word", ""), F.split("before", ""), lambda x, y: x == y
    )
    prefix_lengths = long_words.withColumn("before", prev_word).select(
        (F.array_position(chars_match, False) - 1).alias("length")
    )
    return [
        *range(_MIN_STEM, _LONG_STEM),
        *(
            row.length
            for row in prefix_lengths.filter("length > 0").distinct().collect()
        ),
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count toxic and clean documents per chunk and word, with hashed bitmasks of its neighbours in toxic ones.

    The empty string is counted in every document, so its row holds the totals.
    """
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            toxic = Counter()
            clean = Counter()
            left = defaultdict(int)
            right = defaultdict(int)
            for text, is_toxic, original in zip(*batch[rows].to_pydict().values()):
                words = _WORD.findall((text or "").lower())
                masked = _mask_copied_words(words, original) if original else words
                # Skip near-duplicates with less than one shingle's worth of uncopied words.
                if original and len(masked) - masked.count("") < min(
                    _SHINGLE_WORDS, len(masked)
                ):
                    continue
                (toxic if is_toxic else clean).update(
                    {"", *map(_decode_leetspeak, set(masked))}
                )
                if is_toxic:
                    bits = [
                        1 << zlib.crc32(word.encode()) % 63 for word in ("", *words, "")
                    ]
                    for word, left_bit, right_bit in zip(
                        map(_decode_leetspeak, masked), bits, bits[2:]
                    ):
                        left[word] |= left_bit
                        right[word] |= right_bit
            words = list(toxic.keys() | clean.keys())
            stats = {"toxic": toxic, "clean": clean, "left": left, "right": right}
            yield pa.record_batch(
                {
                    "word": words,
                    **{k: [x.get(w, 0) for w in words] for k, x in stats.items()},
                }
            )


def _find_term_variants(
    counts: DataFrame, terms: list[str], stems: Mapping[str, float]
) -> DataFrame:
    """Return the counted non-term words that fuzzy-match a ``term`` (given by index) or are ``inflected`` stems."""
    trie = LexiconTrie(terms)

    def filter_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            (nearest, edits), inflected = (
                trie.nearest(words),
                _stem_severities(words, stems) > 0,
            )
            annotated = batch.append_column("term", pa.array(nearest)).append_column(
                "inflected", pa.array(inflected)
            )
            yield annotated.filter((edits > 0) & ((nearest >= 0) | inflected))

    schema = "word string, toxic long, clean long, term long, inflected boolean"
    return counts.select("word", "toxic", "clean").mapInArrow(filter_variants, schema)


def _stem_severities(words: Sequence[str], stems: Mapping[str, float]) -> np.ndarray:
    """Return, for each word, the highest severity among stems that are a proper prefix of it, or 0."""
    prefixes = {stem[:_MIN_STEM] for stem in stems}
    severities = np.zeros(len(words))
    lengths = set(map(len, stems))
    for index, word in enumerate(words):
        if word[:_MIN_STEM] in prefixes:
            severities[index] = max(
                (stems.get(word[:end], 0) for end in lengths if end < len(word)),
                default=0,
            )
    return severities


def _decode_leetspeak(word: str) -> str:
    return word if word.isalpha() or word.isdigit() else word.translate(_LEET)


def _max_passage_evidence(text: str, severities: Mapping[str, float]) -> float:
    """Return the maximum sum of context-weighted hits over all passages of a lower-case text."""
    matches = list(_WORD.finditer(text))
    words = [match[0] for match in matches]
    quote_bounds = [
        bound for quotation in _QUOTATION.finditer(text) for bound in quotation.span()
    ]
    hit_positions = [pos for pos, word in enumerate(words) if word in severities]
    weights = []
    for pos in hit_positions:
        context = words[max(pos - CONTEXT_WORDS, 0) : pos + CONTEXT_WORDS + 1]
        quoted = bisect_right(quote_bounds, matches[pos].start()) % 2
        addressed = not SECOND_PERSON_WORDS.isdisjoint(context)
        weight = severities[words[pos]] * (_QUOTED if quoted else 1)
        if not REPORTED_SPEECH_WORDS.isdisjoint(context) and (quoted or not addressed):
            weight *= _REPORTED
        elif addressed:
            weight *= _ADDRESSED
        weights.append(weight)
    prefix_sums = np.cumsum([0.0, *weights])
    passage_ends = np.searchsorted(
        hit_positions, np.array(hit_positions) + PASSAGE_WORDS
    )
    return float((prefix_sums[passage_ends] - prefix_sums[:-1]).max())
