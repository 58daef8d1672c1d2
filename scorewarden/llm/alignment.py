"""Align the tokens of two tokenizers over a corpus, to transfer labels, logits or embeddings between them.

* A *link* is a pair of tokens, one from each tokenizer, whose byte ranges overlap.
* A *group* is the span between two consecutive shared token boundaries: the smallest span that both cover exactly.

Each text is tokenised in full, exactly once. ``token_windows`` then splits it at its anchors, and every few
megabytes of text are stored as one block: the deduplicated windows, plus each text as a list of window indices.
All results are derived from the blocks. Each block pre-aggregates its link counts by id pair before the shuffle
and receives corpus-wide counts for its own pairs only, so frequent pairs cause no skew and no task has to process
the full pair table.

A text has no tokens if it is NULL or empty, or if either tokenisation does not decode to exactly a space followed
by the text. A task holds even a very long text in memory, plus about 100 bytes per token. Document ids are passed
through: they may be NULL, and duplicate rows are counted each time. Other columns are ignored, and empty input
produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.llm.arrays import Ragged, chunk_slices, pack, unpack
from scorewarden.llm.byte_tokenizers import ByteTokenizer, Encoder
from scorewarden.llm.columns import null_to_empty
from scorewarden.llm.corpus import Counted, stored
from scorewarden.llm.token_windows import Spellings, WindowMemo

_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_TOKEN_COLUMNS = ("a_ids", "b_ids", "a_group_sizes", "b_group_sizes")


@dataclass(frozen=True)
class TokenAlignment:
    """The materialised ``blocks`` of an aligned corpus, and the tables derived from them."""

    blocks: DataFrame
    spellings: tuple[Spellings, Spellings]
    id_column: str

    def link_counts(self) -> DataFrame:
        """Return the number of ``links`` for each linked (``a_id``, ``b_id``) pair.

        ``best`` flags the most frequent pairs for each B id, ties included. These map B's vocabulary onto A's.
        """
        pair = F.col("pair")
        ids = {"a_id": F.shiftright(pair, 32), "b_id": pair.bitwiseAND(2**32 - 1)}
        return self._counts.rows.select(
            *(x.cast("int").alias(name) for name, x in ids.items()), "links", "best"
        )

    def tokens(self) -> DataFrame:
        """Return each input row's id, ``a_ids``, ``b_ids``, and the A and B token counts of its groups, in order."""
        spellings = self.spellings

        def expand_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, packed in zip(batch["ids"], batch["memo"]):
                    memo = _deserialize_memo(packed)
                    arrays = (
                        memo.expand(x).to_arrow()
                        for x in (memo.a, memo.b, *memo.align(spellings)[1:])
                    )
                    arrays = (x.cast(pa.list_(pa.int32())) for x in arrays)
                    yield pa.record_batch(
                        [ids.values, *arrays], ["id", *_TOKEN_COLUMNS]
                    )

        schema = self._schema(*(f"{name} array<int>" for name in _TOKEN_COLUMNS))
        return (
            self.blocks.select("ids", "memo")
            .mapInArrow(expand_blocks, schema)
            .withColumnRenamed("id", self.id_column)
        )

    def documents(self) -> DataFrame:
        """Return each input row's id and metrics comparing its two tokenisations with each other and the corpus.

        * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: token, group and link counts.
        * ``n_best``: the number of links whose pair is ``best`` in ``link_counts``.
        * ``count_sum``: the corpus-wide pair counts, summed over all of the row's links.
        * ``groups``: the token ids of each group, as ``a1,a2|b1;a3|b2,b3``; empty if there are no tokens.
        """
        spellings = self.spellings
        block_pairs = self.blocks.select(
            F.col("block").alias("asker"), F.explode("pairs").alias("pair")
        )
        counts = self._counts.attach_to(block_pairs, "pair")
        cogrouped = (
            self.blocks.select("block", "ids", "memo")
            .groupBy("block")
            .cogroup(counts.groupBy("asker"))
        )
        schema = self._schema(
            *(f"{name} long" for name in _METRIC_COLUMNS), "groups string"
        )
        summaries = cogrouped.applyInArrow(
            lambda block, pair_counts: _summarize_block(block, pair_counts, spellings),
            schema,
        )
        return summaries.withColumnRenamed("id", self.id_column)

    @cached_property
    def _counts(self) -> Counted:
        """Corpus-wide link counts per pair. Each window partition is one B id, so A's vocabulary bounds its size."""
        counts = self.blocks.select(F.inline(F.arrays_zip("pairs", "links"))).toDF(
            "pair", "links"
        )
        counts = counts.groupBy("pair").agg(F.sum("links").alias("links"))
        max_links = F.max("links").over(
            Window.partitionBy(F.col("pair").bitwiseAND(2**32 - 1))
        )
        return Counted.of(counts.withColumn("best", F.col("links") == max_links))

    def _schema(self, *fields: str) -> str:
        return ", ".join(
            [
                f"id {self.blocks.schema['ids'].dataType.elementType.simpleString()}",
                *fields,
            ]
        )


def align_tokenizers(
    docs: DataFrame,
    a: ByteTokenizer,
    b: ByteTokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenAlignment:
    """Tokenise every text with both tokenizers and write the windows to shared storage."""
    spellings = Spellings.of(a.spellings), Spellings.of(b.spellings)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = a.encoder(), b.encoder()
        for batch in batches:
            for rows in chunk_slices(batch["text"]):
                memo = WindowMemo.of(
                    *_tokenize_with_both(batch["text"][rows], encoders, spellings),
                    spellings,
                )
                columns = {
                    "ids": batch["id"][rows],
                    "memo": _serialize_memo(memo),
                    **_count_links(memo, spellings),
                }
                yield pa.record_batch(
                    {
                        name: Ragged(x, np.array([len(x)])).to_arrow()
                        for name, x in columns.items()
                    }
                )

    texts = docs.select(id_column, null_to_empty(text_column)).toDF("id", "text")
    ids_field = f"ids array<{texts.schema['id'].dataType.simpleString()}>"
    blocks = texts.mapInArrow(
        build_blocks,
        f"{ids_field}, memo array<binary>, pairs array<long>, links array<long>",
    )
    blocks = stored(
        blocks.withColumn("block", F.monotonically_increasing_id()), "token-windows"
    )
    return TokenAlignment(blocks, spellings, id_column)


def _tokenize_with_both(
    texts: pa.Array,
    encoders: tuple[Encoder, Encoder],
    spellings: tuple[Spellings, Spellings],
) -> Iterator[Ragged]:
    """Return both tokenisations. A text that fails to round-trip through either tokenizer gets no tokens."""
    expected = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
    tokenized, is_valid, texts = (
        [],
        pc.greater(pc.binary_length(texts), 0),
        texts.to_pylist(),
    )
    for encode, token_bytes in zip(encoders, spellings):
        rows = [np.asarray(encode(text), np.int32) for text in texts]
        tokenized.append(
            Ragged(np.concatenate(rows), np.array([len(row) for row in rows]))
        )
        is_valid = pc.and_(
            is_valid, pc.equal(token_bytes.spell_out(tokenized[-1]), expected)
        )
    is_valid = is_valid.to_numpy(zero_copy_only=False)
    return (
        Ragged(ids[np.repeat(is_valid, lengths)], lengths * is_valid)
        for ids, lengths in tokenized
    )


def _count_links(
    memo: WindowMemo, spellings: tuple[Spellings, Spellings]
) -> dict[str, np.ndarray]:
    """Return a block's distinct id ``pairs`` and the number of ``links`` per pair across its texts."""
    links = memo.align(spellings).links
    pairs, inverse = np.unique(links.values, return_inverse=True)
    window_counts = np.bincount(memo.texts.values, minlength=len(links.lengths))
    return {
        "pairs": pairs,
        "links": np.bincount(inverse, np.repeat(window_counts, links.lengths)).astype(
            np.int64
        ),
    }


def _summarize_block(
    block: pa.Table, counts: pa.Table, spellings: tuple[Spellings, Spellings]
) -> pa.Table:
    memo = _deserialize_memo(block["memo"][0])
    aligned = memo.align(spellings)
    counts = counts.take(
        pc.index_in(aligned.links.values, counts["pair"].combine_chunks())
    )
    sizes = [rows.lengths for rows in (memo.a, memo.b, aligned.a_sizes, aligned.links)]
    sums = [
        Ragged(counts[name].to_numpy(), aligned.links.lengths).sums()
        for name in ("best", "links")
    ]
    metrics = dict(zip(_METRIC_COLUMNS, map(memo.totals, [*sizes, *sums])))
    return pa.table(
        {
            "id": block["ids"][0].values,
            **metrics,
            "groups": memo.written_groups(aligned, spellings),
        }
    )


def _serialize_memo(memo: WindowMemo) -> pa.Array:
    return pa.array([pack(array) for rows in memo for array in rows])


def _deserialize_memo(packed: pa.Scalar) -> WindowMemo:
    arrays = [unpack(array) for array in packed.as_py()]
    return WindowMemo(*map(Ragged, arrays[::2], arrays[1::2]))
