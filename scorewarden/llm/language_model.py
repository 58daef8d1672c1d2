"""A trigram language model of the whole corpus, stored in memory-mapped Elias-Fano tries.

The model grows with the corpus, so it is never broadcast or collected. It is sharded by the middle
word of each trigram, which for most words co-locates all the counts needed for smoothing.

* Texts are first split into blocks of a few megabytes and encoded as ids (``word_ids``).
* Fitting: each block counts its trigrams and shuffles them to the shards. Each shard is smoothed,
  quantised and written as one file to shared storage. No n-gram is pruned.
* Very frequent words are split across several shards. These shards aggregate their bigram counts first,
  so each smooths with corpus-wide counts and the split does not affect scores.
* Scoring: each block shuffles its trigrams to the shards, where they are looked up in the memory-mapped
  file. The per-document sums are then shuffled back to the block.

These shuffles use the packed messages from ``routing``, so the cost per block is independent of the shard count.
A task holds a very long text fully in memory, plus about 200 bytes per word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.llm.arrays import iter_text_chunks, distinct_rows, pack, runs, unpack
from scorewarden.llm.columns import null_to_empty
from scorewarden.llm.corpus import (
    release_shuffles,
    scratch_folder,
    scratch_path,
    get_shuffle_partitions,
    stored,
)
from scorewarden.llm.mapped import map_arrays, write_arrays
from scorewarden.llm.ngram_trie import COST_STEPS, Bigrams, TrigramTrie, build_trie
from scorewarden.llm.routing import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Router,
    iter_message_batches,
    unpack_message_group,
    zigzag_decode,
    zigzag_encode,
)
from scorewarden.llm.vocabulary import (
    ANY,
    END_HASH,
    PSEUDO_COUNT,
    RARE,
    Vocabulary,
    tokenize,
)
from scorewarden.llm.word_ids import Block, Blocks, build_blocks, write_ids

_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class ModelSettings:
    """Smoothing and sharding settings. Only ``discount`` affects scores."""

    discount: float = 0.75
    # Approximate number of words per vocabulary page file.
    page_words: int = 1 << 18
    # Trigrams whose middle word is more frequent than this are split across several contexts.
    context_tokens: int = 1 << 18
    # Building a shard takes about 150 bytes per token.
    shard_tokens: int = 1 << 20
    # Maximum number of messages that one block, page or shard sends at a time.
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, backed by the folder that ``fit_language_model`` wrote to shared storage."""

    folder: str
    fan_out: int = FAN_OUT

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per input row with its id and the log likelihood of its full text.

        * ``n_tokens``: number of words plus the end token; ``n_known``: how many were seen in training.
        * ``train_tokens``: number of tokens the model was fitted on.
        * ``base_score``: log10 probability under the smoothed unigram model.
        * ``score``: log10 probability under the trigram model. A rare word's probability is that of
          the rare-word class times the word's share of the class.

        A NULL or empty text is scored as just the end token. Ids are passed through, so they may be NULL
        or duplicated. Other columns are ignored, and empty input produces empty output.
        """
        texts = docs.select(
            F.col(id_column).alias("name"), null_to_empty(text_column).alias("text")
        )
        groups, block_router = self._blocks(texts)
        requests = groups.applyInArrow(
            lambda group: self._request(group), MESSAGE_SCHEMA
        )
        costs = block_router.gather(
            self._to_shards().serve(
                requests, lambda *args: block_router.parcels(*self._look_up(*args))
            )
        )
        schema = (
            f"name {texts.schema['name'].dataType.simpleString()}, {_SCORES_SCHEMA}"
        )
        scored = groups.cogroup(costs).applyInArrow(
            lambda group, responses: self._add_up(group, responses), schema
        )
        train_tokens = (
            F.lit(self.vocabulary().tokens).cast("long").alias("train_tokens")
        )
        return scored.select(
            F.col("name").alias(id_column),
            "n_tokens",
            "n_known",
            train_tokens,
            "base_score",
            "score",
        )

    def vocabulary(self) -> Vocabulary:
        """Load the token id counts and shard layout from the memory-mapped vocabulary file."""
        return Vocabulary(**map_arrays(f"{self.folder}/vocabulary.arrow"))

    def _blocks(self, texts: DataFrame, scratch: str | None = None) -> Blocks:
        return build_blocks(
            texts, self.vocabulary(), self.folder, self.fan_out, scratch
        )

    def _to_shards(self) -> Router:
        return Router(self.vocabulary().shards, self.fan_out)

    def _request(self, group: pa.Table) -> pa.Table:
        """Build one block's lookup requests as messages to the shards."""
        vocabulary = self.vocabulary()
        block = Block.of(group, vocabulary)
        token_index, context, first_word, word = vocabulary.lookups(block.tokens.values)
        shard, context = vocabulary.to_shards(context)
        reply_to = block.tokens.owners()[token_index], np.full(
            len(token_index), block.address, np.int32
        )
        return pa.table(
            self._to_shards().parcels(shard, *reply_to, context, first_word, word)
        )

    def _look_up(
        self,
        shard: int,
        doc_index: np.ndarray,
        block: np.ndarray,
        *trigrams: np.ndarray,
    ) -> tuple:
        """Return the block, document index and total cost for each run of lookups from the same document."""
        vocabulary = self.vocabulary()
        trie = TrigramTrie(
            map_arrays(_shard_path(self.folder, shard)), vocabulary.unigram
        )
        costs, bigram_costs = trie.costs(*trigrams)
        if shard < vocabulary.split_shards:
            # The bigram cost comes from a separate lookup, since the word may be missing from this context.
            costs -= np.where(trigrams[1] == ANY, 0, bigram_costs)
        starts, _ = runs(block << 32 | doc_index)
        return (
            block[starts],
            doc_index[starts],
            zigzag_encode(np.add.reduceat(costs, starts)),
        )

    def _add_up(self, group: pa.Table, responses: pa.Table) -> pa.Table:
        """Aggregate the shard responses into per-document scores for one block."""
        vocabulary = self.vocabulary()
        _, doc_ids, tokens, is_known = Block.of(group, vocabulary)
        doc_index = tokens.owners()
        is_rare = tokens.values == RARE
        log_counts = np.log10(
            np.where(is_rare, is_known, vocabulary.counts_of(tokens.values))
            + PSEUDO_COUNT
        )
        rare_log_probs = np.bincount(
            doc_index[is_rare],
            log_counts[is_rare] - np.log10(vocabulary.smoothed_rare),
            len(doc_ids),
        )
        cost_doc_index, costs = unpack_message_group(responses, 2)
        return pa.table(
            {
                "name": doc_ids,
                "n_tokens": tokens.lengths,
                "n_known": np.bincount(doc_index[is_known], minlength=len(doc_ids)),
                "base_score": np.bincount(
                    doc_index, log_counts - np.log10(vocabulary.smoothed_total)
                ),
                "score": rare_log_probs
                - np.bincount(cost_doc_index, zigzag_decode(costs), len(doc_ids))
                / COST_STEPS,
            }
        )

    def _count_trigrams(self, group: pa.Table) -> pa.Table:
        """Return one block's distinct trigrams and their counts as messages to the shards."""
        vocabulary = self.vocabulary()
        (context, first_word, word), inverse = distinct_rows(
            *vocabulary.trigrams(Block.of(group, vocabulary).tokens.values)
        )
        shard, context = vocabulary.to_shards(context)
        history = context * vocabulary.id_count + first_word
        return pa.table(
            self._to_shards().parcels(shard, history, word, np.bincount(inverse))
        )


class _ShardCounts(NamedTuple):
    """A shard's sorted trigrams and counts. ``history`` encodes the context and first word as one integer."""

    history: np.ndarray
    word: np.ndarray
    counts: np.ndarray

    @classmethod
    def merge(
        cls, messages: Iterator[pa.RecordBatch], batch_size: int
    ) -> "_ShardCounts":
        """Merge partial counts incrementally, so memory scales only with the number of distinct trigrams."""
        merged = cls(*np.zeros((3, 0), np.int64))
        for _, *columns in iter_message_batches(messages, batch_size):
            history, word, counts = map(np.append, merged, columns)
            trigrams, inverse = distinct_rows(history, word)
            merged = cls(*trigrams, np.bincount(inverse, counts).astype(np.int64))
        return merged

    @classmethod
    def read(cls, path: str) -> "_ShardCounts":
        """Load the counts saved by ``write``."""
        deltas, *rest = (unpack(x.tobytes()) for x in map_arrays(path).values())
        return cls(np.cumsum(deltas), *rest)

    def write(self, path: str) -> None:
        """Save the counts to a packed file."""
        columns = self._replace(history=np.diff(self.history, prepend=0))._asdict()
        write_arrays(
            path,
            {name: np.frombuffer(pack(x), np.uint8) for name, x in columns.items()},
        )

    def trigrams(self, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
        """Decode the trigrams into arrays of contexts, first words and last words."""
        return *np.divmod(self.history, vocabulary.id_count), self.word


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    folder: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> LanguageModel:
    """Fit the model on all rows. NULL texts are treated as empty, and rows are not deduplicated.

    ``folder`` must be on storage shared by all executors. If omitted, the model lasts only as long as the
    application. With empty input, every token is unknown. Scores are independent of partitioning.
    """
    if not 0 < settings.discount < 1:
        raise ValueError("a discount between 0 and 1 is needed")
    spark = docs.sparkSession
    texts = docs.select(
        F.lit(False).alias("name"), null_to_empty(text_column).alias("text")
    )
    model = LanguageModel(
        folder or scratch_path(spark, "language-model"), settings.fan_out
    )
    with scratch_folder(spark, "model-fit") as scratch:
        _write_vocabulary(model, texts, settings, scratch)
        release_shuffles(spark)
        _write_shards(model, texts, settings, scratch)
    release_shuffles(spark)
    return model


def _write_vocabulary(
    model: LanguageModel, texts: DataFrame, settings: ModelSettings, scratch: str
) -> None:
    counts = texts.select("text").mapInArrow(_count_tokens, "hash long, count long")
    counts = stored(
        counts.groupBy("hash").agg(F.sum("count").alias("count")),
        "token-counts",
        scratch,
    )
    words = counts.filter(F.col("hash") != END_HASH)

    end_count = (
        counts.filter(F.col("hash") == END_HASH).agg(F.sum("count")).first()[0] or 0
    )
    histogram = words.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    total_tokens = end_count + int(
        histogram["count"].to_numpy() @ histogram["words"].to_numpy()
    )
    tokens_per_task = total_tokens // get_shuffle_partitions(texts.sparkSession)
    shard_tokens = min(
        settings.shard_tokens, max(tokens_per_task, settings.context_tokens)
    )
    vocabulary = Vocabulary.of(
        histogram, end_count, settings.context_tokens, shard_tokens, settings.page_words
    )
    write_arrays(f"{model.folder}/vocabulary.arrow", vocabulary._asdict())
    write_ids(words, vocabulary, model.folder)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_chunks(batch["text"] for batch in batches):
        hashes, tokens = tokenize(texts)
        counts = np.bincount(tokens.values, minlength=len(hashes))
        yield pa.record_batch({"hash": hashes[counts > 0], "count": counts[counts > 0]})


def _write_shards(
    model: LanguageModel, texts: DataFrame, settings: ModelSettings, scratch: str
) -> None:
    """Write each shard's trie. Split shards stage their counts in ``scratch`` until their bigrams are aggregated."""
    spark = texts.sparkSession
    shard_router = model._to_shards()
    split_router = Router(model.vocabulary().split_shards, model.fan_out)

    def write_trie(
        shard: int, merged: _ShardCounts, bigrams: Bigrams, vocabulary: Vocabulary
    ) -> None:
        trie = build_trie(
            merged.trigrams(vocabulary),
            merged.counts,
            bigrams,
            vocabulary.unigram,
            settings.discount,
        )
        write_arrays(_shard_path(model.folder, shard), trie)

    def write_or_stage_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        vocabulary = model.vocabulary()
        merged = _ShardCounts.merge(batches, settings.shard_tokens)
        trigrams = merged.trigrams(vocabulary)
        if shard < split_router.addresses:
            merged.write(_shard_path(scratch, shard))
            yield split_router.parcels(
                *_partial_bigram_counts(vocabulary, shard, trigrams)
            )
        else:
            num_contexts = (
                vocabulary.shard_edges[shard + 1] - vocabulary.shard_edges[shard]
            )
            write_trie(shard, merged, Bigrams.of(trigrams, num_contexts), vocabulary)

    counts = model._blocks(texts, scratch).groups.applyInArrow(
        lambda group: model._count_trigrams(group), MESSAGE_SCHEMA
    )
    partials = shard_router.gather(counts, shard_router.everyone(spark)).applyInArrow(
        write_or_stage_shard, MESSAGE_SCHEMA
    )
    schema = f"{MESSAGE_SCHEMA}, middle long, total long, kinds long"
    sums = split_router.gather(partials).applyInArrow(
        lambda group: _sum_bigrams(model.vocabulary(), split_router, group), schema
    )
    sums = stored(sums, "bigram-counts", scratch)

    # Only one row per split word is collected to the driver.
    totals = np.zeros((2, model.vocabulary().split_ids), np.int64)
    for middle, *word_totals in (
        sums.filter("middle IS NOT NULL")
        .groupBy("middle")
        .sum("total", "kinds")
        .collect()
    ):
        totals[:, middle] = word_totals

    def write_split_shard(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        vocabulary = model.vocabulary()
        merged = _ShardCounts.read(_shard_path(scratch, shard))
        bigrams = _assemble_bigram_counts(
            vocabulary, shard, merged.trigrams(vocabulary), group, totals
        )
        write_trie(shard, merged, bigrams, vocabulary)
        return pa.table({"shard": [shard]})

    messages = sums.filter("address IS NOT NULL").select("address", "packed")
    split_router.gather(messages, split_router.everyone(spark)).applyInArrow(
        write_split_shard, "shard long"
    ).count()


def _partial_bigram_counts(
    vocabulary: Vocabulary, shard: int, trigrams: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    """Return each bigram's owner shard (determined by its last word), encoded pair, partial count and source shard."""
    context, _, word = trigrams
    middle = vocabulary.middles_of(context + vocabulary.shard_edges[shard])
    pairs, continuations = np.unique(
        middle * vocabulary.id_count + word, return_counts=True
    )
    owner_shard, _ = vocabulary.to_shards(
        vocabulary.contexts_of(*np.divmod(pairs, vocabulary.id_count))
    )
    return owner_shard, pairs, continuations, np.full_like(pairs, shard)


def _sum_bigrams(vocabulary: Vocabulary, router: Router, group: pa.Table) -> pa.Table:
    """Sum a shard's bigram counts. Emit all sums to that shard, each sender's subset to it, and per-word totals."""
    received_pairs, partial_counts, senders = unpack_message_group(group, 3)
    pairs, inverse = np.unique(received_pairs, return_inverse=True)
    sums = np.bincount(inverse, partial_counts).astype(np.int64)
    receivers = np.append(senders, np.full_like(pairs, group["address"][0].as_py()))
    messages = router.parcels(
        receivers, np.append(received_pairs, pairs), np.append(sums[inverse], sums)
    )

    middle = pairs // vocabulary.id_count
    starts, distinct_counts = runs(middle)
    totals = {
        "middle": middle[starts],
        "total": np.add.reduceat(sums, starts),
        "kinds": distinct_counts,
    }
    return pa.concat_tables(
        [pa.table(messages), pa.table(totals)], promote_options="default"
    )


def _assemble_bigram_counts(
    vocabulary: Vocabulary,
    shard: int,
    trigrams: tuple[np.ndarray, ...],
    group: pa.Table,
    totals: np.ndarray,
) -> Bigrams:
    """Return corpus-wide counts for a split shard's trigram suffixes and the bigrams assigned to its contexts."""
    pairs, sums = unpack_message_group(group, 2)
    pairs, first_indices = np.unique(pairs, return_index=True)
    middles = vocabulary.middles_of(
        np.arange(*vocabulary.shard_edges[shard : shard + 2])
    )

    middle, last = np.divmod(pairs, vocabulary.id_count)
    owner_shard, owner_context = vocabulary.to_shards(
        vocabulary.contexts_of(middle, last)
    )
    (context, _, word), is_local = trigrams, owner_shard == shard
    (context, word), _ = distinct_rows(
        np.append(context, owner_context[is_local]), np.append(word, last[is_local])
    )
    positions = np.searchsorted(pairs, middles[context] * vocabulary.id_count + word)
    return Bigrams(context, word, sums[first_indices[positions]], *totals[:, middles])


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.arrow"
