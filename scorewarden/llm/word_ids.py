"""Assign ids to a vocabulary too large for one task's memory, and encode texts as those ids.

Words are hash-partitioned into pages on shared storage. An extra head page duplicates the most frequent words.
Each block of texts memory-maps only the head, which resolves most of its tokens. The remaining hashes are shuffled
to their pages, which return the ids. A block therefore opens one file regardless of vocabulary size, and no
hash-partitioned page is collected to the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from scorewarden.llm.arrays import (
    Ragged,
    chunk_slices,
    find_sorted,
    pack,
    concat_ranges,
    unpack,
)
from scorewarden.llm.corpus import stored
from scorewarden.llm.elias_fano import EliasFano, PackedInts
from scorewarden.llm.mapped import map_arrays, write_arrays
from scorewarden.llm.routing import MESSAGE_SCHEMA, Router, unpack_message_group
from scorewarden.llm.vocabulary import (
    END,
    END_HASH,
    FIRST_WORD,
    RARE,
    Vocabulary,
    tokenize,
)


class Block(NamedTuple):
    """A few megabytes of texts: their ``names``, their ``tokens`` as ids, and a mask of the tokens seen in training."""

    address: int
    names: pa.Array
    tokens: Ragged
    known: np.ndarray

    @classmethod
    def of(cls, group: pa.Table, vocabulary: Vocabulary) -> "Block":
        """Build a block from one group of ``Blocks``. Codes beyond the head are placeholders for page lookups."""
        (row,) = np.flatnonzero(group["codes"].is_valid().to_numpy())
        codes, lengths = (
            unpack(group[name][row].as_py()) for name in ("codes", "lengths")
        )
        ids = np.arange(codes.max() + 1)
        known = ids < vocabulary.head_ids
        ids[~known], known[END] = RARE, vocabulary.counts[END] > 0
        resolved_codes, resolved_ids = unpack_message_group(group, 2)
        ids[resolved_codes], known[resolved_codes] = resolved_ids, True
        return cls(
            group["address"][row].as_py(),
            group["names"][row].values,
            Ragged(ids[codes], lengths),
            known[codes],
        )


class Blocks(NamedTuple):
    """Encoded texts as ``groups``, one per ``Block``, and the router (``route``) that sends messages to them."""

    groups: GroupedData
    route: Router


def write_ids(words: DataFrame, vocabulary: Vocabulary, folder: str) -> None:
    """Assign ids to words (``hash``, ``count``) and write the pages. Each tier is ordered by page, then by hash."""
    counts = vocabulary.counts
    first_id = vocabulary.first_id
    head_ids = vocabulary.head_ids

    def write_page(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("count", "descending"), ("hash", "ascending")])
        hashes = rows["hash"].drop_null().to_numpy()
        count, size, offset = (
            x.to_numpy()
            for x in rows.select(["count", "size", "before"]).drop_null().columns
        )
        tier = FIRST_WORD + np.searchsorted(-counts[FIRST_WORD:], -count)
        ids = np.full(len(hashes), RARE)
        order = np.argsort(hashes)
        ids[: size.sum()] = concat_ranges(first_id[tier] + offset, size)
        page = {
            "hashes": EliasFano.encode(hashes[order]),
            "ids": PackedInts.encode(ids[order]),
        }
        write_arrays(_page_path(folder, key[0].as_py()), page)
        return pa.table({"hashes": hashes, "ids": ids}).filter(
            (FIRST_WORD <= ids) & (ids < head_ids)
        )

    words = words.withColumn("page", F.col("hash") % vocabulary.pages)
    id_ranges = (
        words.filter("count > 1")
        .groupBy("page", "count")
        .agg(F.count("*").alias("size"))
    )
    id_ranges = id_ranges.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy("count").orderBy("page")) - F.col("size"),
    )
    rows = words.unionByName(id_ranges, allowMissingColumns=True)
    # Add a placeholder row per page so that empty pages are written too.
    rows = rows.unionByName(
        words.sparkSession.range(vocabulary.pages).toDF("page"),
        allowMissingColumns=True,
    )
    # Each id is assigned once, so fewer than ``head_ids`` rows are collected to the driver.
    head = (
        rows.groupBy("page").applyInArrow(write_page, "hashes long, ids long").toArrow()
    )
    hashes = np.append(head["hashes"].to_numpy(), END_HASH)
    ids = np.append(head["ids"].to_numpy(), END)
    order = np.argsort(hashes)
    write_arrays(
        _frequent_words_path(folder), {"hashes": hashes[order], "ids": ids[order]}
    )


def build_blocks(
    texts: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    fan_out: int,
    scratch_dir: str | None,
) -> Blocks:
    """Encode texts as blocks of word ids. Each row needs a non-NULL ``text`` and a ``name`` of any type.

    Blocks are materialised before any message is routed to them, so a retried task sees the same blocks.
    """
    head_ids = vocabulary.head_ids
    page_router = Router(vocabulary.pages, fan_out)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = map_arrays(_frequent_words_path(folder))
        partition_id = TaskContext.get().partitionId()
        for block_index, block in enumerate(
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            names = Ragged(block["name"], np.array([len(block)])).to_arrow()
            encoded = {
                name: [pack(values)]
                for name, values in _encode_tokens(
                    block["text"], head, head_ids
                ).items()
            }
            yield pa.record_batch(
                {
                    "task": [partition_id],
                    "number": [block_index],
                    "names": names,
                    **encoded,
                }
            )

    names_field = f"names array<{texts.schema['name'].dataType.simpleString()}>"
    schema = f"task long, number long, {names_field}, codes binary, lengths binary, asked binary"
    blocks = stored(texts.mapInArrow(encode_blocks, schema), "word-codes", scratch_dir)
    n_tasks, blocks_per_task = (
        x or 0 for x in blocks.agg(F.max("task") + 1, F.max("number") + 1).first()
    )
    blocks = blocks.withColumn(
        "address", (F.col("task") * blocks_per_task + F.col("number")).cast("int")
    )
    block_router = Router(n_tasks * blocks_per_task, fan_out)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, packed_hashes in zip(
                batch["address"].to_pylist(), batch["asked"]
            ):
                hashes = unpack(packed_hashes.as_py())
                codes = head_ids + np.arange(len(hashes))
                yield page_router.parcels(
                    hashes % page_router.addresses,
                    codes,
                    np.full_like(codes, address),
                    hashes,
                )

    def lookup_ids(
        page_index: int, codes: np.ndarray, addresses: np.ndarray, hashes: np.ndarray
    ) -> pa.RecordBatch:
        page = map_arrays(_page_path(folder, page_index))
        positions, found = EliasFano(page["hashes"]).successor(hashes)
        return block_router.parcels(
            addresses[found], codes[found], PackedInts(page["ids"])[positions[found]]
        )

    responses = page_router.serve(
        blocks.select("address", "asked").mapInArrow(build_requests, MESSAGE_SCHEMA),
        lookup_ids,
    )
    return Blocks(
        block_router.gather(
            responses, blocks.select("address", "names", "codes", "lengths")
        ),
        block_router,
    )


def _encode_tokens(
    texts: pa.Array, head: dict[str, np.ndarray], head_ids: int
) -> dict[str, np.ndarray]:
    """Encode tokens as ``codes``: a head id, or ``head_ids`` plus an index into the unresolved hashes (``asked``)."""
    hashes, tokens = tokenize(texts)
    positions = find_sorted(head["hashes"], hashes)
    codes = np.where(
        positions >= 0, head["ids"][positions], head_ids + np.cumsum(positions < 0) - 1
    )
    return {
        "codes": codes[tokens.values],
        "lengths": tokens.lengths,
        "asked": hashes[positions < 0],
    }


def _page_path(folder: str, page: int) -> str:
    return f"{folder}/words-{page:08d}.arrow"


def _frequent_words_path(folder: str) -> str:
    return f"{folder}/frequent-words.arrow"
