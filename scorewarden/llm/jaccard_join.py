"""Exact self-join of texts on the Jaccard similarity of their word shingles.

1. Count all shingles in a fixed-size hash table, which orders them from rare to frequent.
2. Deduplicate texts with identical shingle sets to one representative, and index it by its signatures
   (see ``prefixes``). Buckets of frequent signatures are salted to reduce skew.
3. Generate candidate pairs from sets that share a signature and pass the size, position and sketch filters.
4. Verify the candidates against the shingles of the original texts.

A link is a pair that meets the similarity threshold. ``similar_pairs`` returns every link. ``similarity_groups``
needs only enough links to find the connected components, so it stays roughly linear on a large cluster of near
duplicates: a sweep over the buckets selects two likely matches per set to verify. After that, a bucket is
self-joined only if it may link different components. Sets in buckets shared by many components, as happens with
templated text, are reindexed by longer shingle combinations (see ``long_prefixes``). Buckets that are still large
are split into tiles to distribute their pairs across tasks.

NULL texts and texts without words have an empty set and never match. Rows with a NULL id cannot be
referenced, so they never match either. Rows that share an id are one document, which can match through
any of its texts. A task holds a very long text fully in memory, plus 200 bytes per word of a candidate. Other
columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.llm.arrays import (
    Ragged,
    chunk_slices,
    iter_text_chunks,
    lengths_to_offsets,
    pack,
    runs,
    unpack,
)
from scorewarden.llm.columns import null_to_empty
from scorewarden.llm.components import connected_components
from scorewarden.llm.corpus import Counted, get_shuffle_partitions, stored
from scorewarden.llm.long_prefixes import ENTRY_COLUMNS, lengthened_entries
from scorewarden.llm.prefixes import (
    SKETCH_WORDS,
    ShingleFrequencies,
    Similarity,
    parity_sketches,
    mix64,
)
from scorewarden.operators.frames import checkpoint

FREQUENCY_CELLS = 1 << 22
_CELLS_PER_ROW = 1 << 15
_SETS_PER_PART = 512
_SETS_PER_TILE_SIDE = 2048
_CANDIDATES_PER_SET = 4
# Up to this many outsiders, self-joining a bucket is cheaper than reindexing its sets. Does not affect results.
_CROWD = 256
_SALTED_JOIN_KEYS = ["signature", "salt"]


class SimilarPairs(NamedTuple):
    """``links`` between representatives (smaller id first), and ``members`` mapping each row to its representative."""

    links: DataFrame
    members: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents each matches, including duplicates.

        Duplicates are counted from their group sizes without generating pairs. A NULL id has no links.
        """
        valid_members = self.members.dropna().distinct()
        sizes = Counted.of(
            valid_members.groupBy("representative_id").agg(
                F.count("*").alias("n_links")
            )
        )
        edges = F.stack(F.lit(2), "left_id", "right_id", "right_id", "left_id").alias(
            "own", "representative_id"
        )
        neighbours = sizes.attach_to(
            checkpoint(self.links.distinct()).select(edges), "representative_id"
        )
        partials = sizes.rows.withColumn("n_links", F.col("n_links") - 1).union(
            neighbours.select("own", "n_links")
        )
        totals = (
            partials.groupBy("representative_id")
            .agg(F.sum("n_links").alias("n_links"))
            .filter("n_links > 0")
        )
        with_counts = Counted.of(totals).attach_to(
            self.members, "representative_id", "left"
        )
        return with_counts.select(
            *self.members.columns, F.coalesce("n_links", F.lit(0)).alias("n_links")
        )


def similarity_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    frequency_cells: int = FREQUENCY_CELLS,
) -> DataFrame:
    """Return each input row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``frequency_cells`` only affects performance: more cells give more accurate shingle frequency estimates.
    """
    index = _Index(docs, similarity, id_column, text_column, frequency_cells)
    grouped = index.sets.join(index.components().to_join(), "id", "left")
    component = F.coalesce("component", "id").alias("component_id")
    return grouped.select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), component
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    frequency_cells: int = FREQUENCY_CELLS,
) -> DataFrame:
    """Drop near duplicates, keeping the rows with the smallest id in each group unchanged."""
    index = _Index(docs, similarity, id_column, text_column, frequency_cells)
    duplicates = index.components().to_join()
    return docs.join(duplicates, docs[id_column] == duplicates["id"], "left_anti")


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    frequency_cells: int = FREQUENCY_CELLS,
) -> SimilarPairs:
    """Return all links between distinct sets as ``left_id`` and ``right_id``, and each row's ``representative_id``.

    n distinct, mutually similar texts produce n(n-1)/2 links; ``similarity_groups`` avoids enumerating them.
    """
    index = _Index(docs, similarity, id_column, text_column, frequency_cells)
    links = index.verify(
        Counted.of(
            index.pairs_across(index.open_sets.withColumn("component", F.col("id")))
        )
    )
    members = index.sets.select(
        F.col("id").alias(id_column), F.col("representative").alias("representative_id")
    )
    return SimilarPairs(links.toDF("left_id", "right_id"), members)


class _Index:
    """Signature index: ``sets`` covers all rows, ``open_sets`` the representatives with entries that may match."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        id_column: str,
        text_column: str,
        cells: int,
    ):
        self.similarity = similarity
        self.texts = docs.select(
            F.col(id_column).alias("id"), null_to_empty(text_column).alias("text")
        )
        sets = stored(
            _compute_set_features(
                self.texts, similarity, _count_shingles(self.texts, similarity, cells)
            ),
            "sets",
        )
        linkable = F.col("id").isNotNull() & (F.col("size") > 0)
        groups = (
            sets.filter(linkable)
            .groupBy("fingerprint")
            .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        )
        sets = Counted.of(groups.filter("n > 1").drop("n")).attach_to(
            sets, "fingerprint", "left"
        )
        self.sets = sets.withColumn(
            "representative", F.coalesce(F.when(linkable, F.col("first")), "id")
        )
        representatives = self.sets.filter("id = representative")
        self.open_sets = stored(self._sweep(representatives), "open-sets")
        sketches = representatives.select("id", "size", "sketch").join(
            self.open_sets, "id", "left_semi"
        )
        self.sketches = stored(sketches, "sketches")

    def components(self) -> Counted:
        """Return the ``id`` and ``component`` of every document connected to a smaller id."""
        seed_pairs = Counted.of(self._promising_pairs())
        groups = connected_components(
            self.verify(seed_pairs).union(self.sets.select("id", "representative"))
        )
        sets = self.open_sets.join(groups.to_join(), "id", "left")
        remaining = self.pairs_across(
            sets.withColumn("component", F.coalesce("component", "id"))
        )
        remaining = Counted.of(
            remaining.join(seed_pairs.to_join(), ["id", "other_id"], "left_anti")
        )
        return (
            connected_components(groups.rows.union(self.verify(remaining)))
            if remaining.size
            else groups
        )

    def pairs_across(self, sets: DataFrame) -> DataFrame:
        """Return candidate pairs of sets with different ``component`` values."""
        return _deduplicate_pairs(
            self.meetings(self.open_entries(sets)).filter(self._sketches_agree())
        )

    def open_entries(self, sets: DataFrame) -> DataFrame:
        """Return index entries such that every cross-component link has a size-compatible pair in some bucket.

        Sets in oversized buckets are reindexed by longer combinations, so buckets with only such sets are dropped.
        """
        entries = self._mixed_entries(sets)
        to_reindex = Counted.of(
            entries.filter(F.col("outsiders") > _CROWD)
            .select("id", "component")
            .distinct()
        )
        if not to_reindex.size:
            return entries
        retained = Counted.of(
            entries.join(to_reindex.to_join(), "id", "left_anti")
            .select("signature")
            .distinct()
        )
        tokens = self.texts.join(to_reindex.to_join(), "id").select(
            "id", "component", _shingle_hashes(self.similarity)
        )
        reindexed = lengthened_entries(tokens, self.similarity.percent).join(
            self.sketches, ["id", "size"]
        )
        return stored(
            retained.attach_to(entries, "signature").unionByName(reindexed),
            "lengthened-entries",
        )

    def _mixed_entries(self, sets: DataFrame) -> DataFrame:
        """Return entries that may match another component, based on each bucket's minimum size and maximum reach.

        The bounds are aggregated across salts, so they also hold for salted buckets. Members of a bucket's ``largest``
        component are kept only if they may match the rest, its ``outsiders``. Single-component buckets are dropped.
        """
        entries = sets.select("id", "size", "component", F.inline("entries"))
        partials = stored(
            entries.groupBy(*_SALTED_JOIN_KEYS, "component").agg(
                F.count("*").alias("n"), *_bound_aggregates()
            ),
            "shares",
        )
        stats = F.struct(F.sum("n").alias("n"), *_bound_aggregates())
        is_outsider = F.col("component") != F.col("largest")
        aggs = (
            F.max_by("component", "n").alias("largest"),
            F.max("salt").alias("parts"),
            stats.alias("bucket"),
        )
        mixed = partials.groupBy("signature").agg(
            *aggs, (F.min("component") < F.max("component")).alias("mixed")
        )
        mixed = checkpoint(
            mixed.filter("mixed AND bucket.size <= bucket.reach").drop("mixed")
        )
        outsiders = partials.join(_replicate_by_salt(mixed), _SALTED_JOIN_KEYS).filter(
            is_outsider & _passes_size_filter("bucket")
        )
        buckets = (
            outsiders.groupBy("signature")
            .agg(stats.alias("outsiders"))
            .join(mixed, "signature")
        )
        size_filter = F.when(is_outsider, _passes_size_filter("bucket")).otherwise(
            _passes_size_filter("outsiders")
        )
        entries = entries.join(_replicate_by_salt(buckets), _SALTED_JOIN_KEYS).filter(
            size_filter
        )
        entries = entries.withColumns(
            {side: F.col(side)["n"] for side in ("bucket", "outsiders")}
        ).select(ENTRY_COLUMNS)
        return stored(entries.join(self.sketches, ["id", "size"]), "open-entries")

    def meetings(self, entries: DataFrame) -> DataFrame:
        """Self-join ``open_entries`` by bucket, keeping cross-component pairs that pass the size filter.

        Both sides, a bucket's outsiders and all its entries, are salted, and each pair of salts forms one tile.
        Within a tile, outsiders are first filtered against the few distinct (size, reach) combinations.
        """
        probes = _salt_join_side(
            entries.filter("component != largest"), dealt="outsiders", copied="bucket"
        )
        others = _with_other_prefix(
            _salt_join_side(entries, dealt="bucket", copied="outsiders").drop("largest")
        )
        others = others.withColumnRenamed("other_tile", "tile")
        join_keys = ["tile", "other_size", "other_reach"]
        lowest = F.min("other_component")
        highest = F.max("other_component")
        size_groups = checkpoint(
            others.groupBy(*join_keys).agg(
                F.when(lowest == highest, lowest).alias("only")
            )
        )
        probes = probes.repartition(
            get_shuffle_partitions(entries.sparkSession), "tile"
        ).join(size_groups, "tile")
        probes = probes.filter(
            "size <= other_reach AND other_size <= reach AND NOT only <=> component"
        )
        return probes.join(others, join_keys).filter(
            "other_component = largest OR component < other_component"
        )

    def verify(self, candidates: Counted) -> DataFrame:
        """Return the (``id``, ``other_id``) pairs that meet the threshold. Only candidate texts are shuffled."""
        similarity = self.similarity

        @F.arrow_udf("boolean")
        def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                similarity.links((a.as_py(), b.as_py()) for a, b in zip(left, right)),
                pa.bool_(),
            )

        candidate_ids = Counted.of(
            candidates.rows.select(
                F.explode(F.array("id", "other_id")).alias("id")
            ).distinct()
        )
        texts = self.texts.withColumn("text", F.col("text").cast("binary"))
        texts = checkpoint(texts.join(candidate_ids.to_join(), "id", "left_semi"))
        pairs = candidates.rows.join(texts, "id").join(
            _with_other_prefix(texts), "other_id"
        )
        return pairs.filter(is_similar("text", "other_text")).select("id", "other_id")

    def _promising_pairs(self) -> DataFrame:
        """Pair each set with its nearest partner by sketch distance, plus a random one to connect subclusters."""
        candidates = self.open_sets.select(
            "id", F.explode("partners").alias("other_id")
        )
        candidates = candidates.join(
            _with_other_prefix(self.sketches), "other_id"
        ).join(self.sketches, "id")
        candidates = candidates.filter(self._sketches_agree())
        pair_hash = F.xxhash64("id", "other_id")
        chosen = F.array(
            F.min_by("other_id", F.struct(_sketch_distance(), pair_hash)),
            F.min_by("other_id", pair_hash),
        )
        pairs = (
            candidates.groupBy("id")
            .agg(chosen.alias("chosen"))
            .withColumn("other_id", F.explode("chosen"))
        )
        return _deduplicate_pairs(pairs)

    def _sweep(self, sets: DataFrame) -> DataFrame:
        """Return one row per set that may match, with its candidate ``entries`` and a sample of their ``partners``.

        An entry's ``reach`` is the largest set size it could match if this were the pair's first common signature.
        Two entries are compatible if neither's size exceeds the other's reach. Sorted by ``least(size, reach)``, an
        entry is therefore compatible with an earlier one in its partition only if it is compatible with the one of
        maximum reach, its partner. Salted entries may also match across salts, so they use the whole bucket's bounds.
        """
        percent = self.similarity.percent
        window = Window.partitionBy(*_SALTED_JOIN_KEYS)
        is_salted = F.col("salt") > 0
        entries = sets.select("id", "size", F.inline("signatures"))
        entries = entries.withColumn(
            "reach", F.expr(f"(size - missed) * {100 + percent} DIV {percent} - size")
        )
        bounds = entries.filter(is_salted).groupBy("signature")
        bounds = Counted.of(
            _replicate_by_salt(
                bounds.agg(
                    F.max("salt").alias("parts"),
                    F.struct(*_bound_aggregates()).alias("bucket"),
                )
            )
        )
        entries = (
            entries.join(bounds.to_join(), _SALTED_JOIN_KEYS, "left")
            .filter(~is_salted | _passes_size_filter("bucket"))
            .drop("bucket")
        )
        entries = entries.withColumn("shared", F.count("*").over(window) > 1).filter(
            F.col("shared") | is_salted
        )

        start = F.least("size", "reach")
        allows_larger = F.col("reach") >= F.col("size")
        ordered_window = window.orderBy(start, "size", F.desc("reach"), "id")
        best = F.min(
            F.when(
                allows_larger, F.struct((-F.col("reach")).alias("rank"), "id", "reach")
            )
        )
        best = best.over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
        windowed = entries.withColumns(
            {"best": best, "next": F.lead(start).over(ordered_window)}
        )
        windowed = windowed.withColumn(
            "partner", F.when(F.col("best.reach") >= F.col("size"), F.col("best.id"))
        )
        may_match = (
            F.col("partner").isNotNull()
            | (allows_larger & (F.col("next") <= F.col("reach")))
            | is_salted
        )
        sample_keys = (
            F.xxhash64("signature", "id", F.lit(seed))
            for seed in range(_CANDIDATES_PER_SET)
        )
        sampled = F.array(
            *(
                F.min_by("partner", F.when(F.col("partner").isNotNull(), key))
                for key in sample_keys
            )
        )
        entry_list = F.collect_list(F.struct("signature", "salt", "reach")).alias(
            "entries"
        )
        by_set = windowed.filter(may_match).repartition("id").groupBy("id", "size")
        return by_set.agg(
            entry_list, F.array_distinct(F.array_compact(sampled)).alias("partners")
        )

    def _sketches_agree(self) -> Column:
        percent = self.similarity.percent
        return _sketch_distance() * (100 + percent) <= (
            F.col("size") + F.col("other_size")
        ) * (100 - percent)


def _count_shingles(
    texts: DataFrame, similarity: Similarity, cells: int
) -> ShingleFrequencies:
    """Count shingles in one hash table per task, then sum the tables by slice."""

    def encode_counts(table: np.ndarray) -> Iterator[pa.RecordBatch]:
        nonzero = np.flatnonzero(table)
        for start, length in zip(*runs(nonzero // _CELLS_PER_ROW)):
            indices = nonzero[start : start + length]
            packed = {
                "gaps": [pack(np.diff(indices, prepend=0))],
                "counts": [pack(table[indices])],
            }
            yield pa.record_batch({"slice": indices[:1] // _CELLS_PER_ROW, **packed})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(cells, np.int64)
        for chunk in iter_text_chunks(batch["text"] for batch in batches):
            np.add.at(
                table,
                (similarity.hashed_sets(chunk).values % cells).astype(np.int64),
                1,
            )
        return encode_counts(table)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros(cells, np.int64)
        for batch in batches:
            for gaps, counts in zip(batch["gaps"], batch["counts"]):
                table[np.cumsum(unpack(gaps.as_py()))] += unpack(counts.as_py())
        return table

    schema = "slice long, gaps binary, counts binary"
    slices = (
        texts.select("text").mapInArrow(count_partition, schema).repartition("slice")
    )
    table = merge_counts(
        slices.mapInArrow(lambda batches: encode_counts(merge_counts(batches)), schema)
        .toArrow()
        .to_batches()
    )
    return ShingleFrequencies(
        table.astype(np.min_scalar_type(table.max())), int(np.median(table))
    )


def _compute_set_features(
    texts: DataFrame, similarity: Similarity, frequencies: ShingleFrequencies
) -> DataFrame:
    """Compute the ``size``, 128-bit ``fingerprint``, ``sketch`` and ``signatures`` of each row's shingle set."""
    frequencies_bc = texts.sparkSession.sparkContext.broadcast(tuple(frequencies))

    def featurize(chunk: pa.RecordBatch) -> pa.RecordBatch:
        sets = similarity.hashed_sets(chunk["text"])
        row_sets = np.split(sets.values, lengths_to_offsets(sets.lengths)[1:-1])
        fingerprints = [xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in row_sets]
        row_signatures = [
            similarity.signatures(tokens, ShingleFrequencies(*frequencies_bc.value))
            for tokens in row_sets
        ]
        counts = np.array([len(row.hashes) for row in row_signatures])
        hashes, missed, frequency = map(np.concatenate, zip(*row_signatures))
        # Salt the sets differently for each signature so that a group's partitions overlap.
        salt_hashes = mix64(
            hashes
            ^ np.repeat(np.frombuffer(b"".join(fingerprints), np.uint64)[::2], counts)
        )
        num_salts = np.maximum(frequency // _SETS_PER_PART, 1)
        salt = (salt_hashes >> 32).astype(np.int64) % num_salts + (num_salts > 1)
        entries = pa.record_batch(
            {"signature": hashes.view(np.int64), "missed": missed, "salt": salt}
        )
        signatures = pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), entries.to_struct_array()
        )
        features = {
            "size": sets.lengths,
            "fingerprint": fingerprints,
            "sketch": parity_sketches(sets).to_arrow(),
        }
        return pa.record_batch(
            {"id": chunk["id"], **features, "signatures": signatures}
        )

    schema = f"""
        id {texts.schema["id"].dataType.simpleString()}, size long, fingerprint binary, sketch array<long>,
        signatures array<struct<signature long, missed long, salt long>>"""
    return texts.mapInArrow(
        lambda batches: (
            featurize(batch[rows])
            for batch in batches
            for rows in chunk_slices(batch["text"])
        ),
        schema,
    )


def _shingle_hashes(similarity: Similarity) -> Column:
    """Return a column with the set of shingle hashes for each ``text``."""

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        chunks = (similarity.hashed_sets(texts[rows]) for rows in chunk_slices(texts))
        return pa.concat_arrays(
            [
                Ragged(sets.values.view(np.int64), sets.lengths).to_arrow()
                for sets in chunks
            ]
        )

    return hash_shingles("text").alias("tokens")


def _bound_aggregates() -> list[Column]:
    return [F.min("size").alias("size"), F.max("reach").alias("reach")]


def _passes_size_filter(bounds_column: str) -> Column:
    """Check an entry's size and reach against the ``_bound_aggregates`` in the struct ``bounds_column``."""
    return F.expr(f"size <= {bounds_column}.reach AND {bounds_column}.size <= reach")


def _replicate_by_salt(buckets: DataFrame) -> DataFrame:
    """Replicate each bucket's row once per ``salt`` to avoid skew when joining it to its entries."""
    return buckets.withColumn(
        "salt", F.expr("explode(sequence(least(parts, 1), parts))")
    ).drop("parts")


def _salt_join_side(entries: DataFrame, dealt: str, copied: str) -> DataFrame:
    """Hash each entry to one salt on the ``dealt`` side and replicate it for every salt on the ``copied`` side."""
    num_salts = {
        side: F.expr(f"{side} DIV {_SETS_PER_TILE_SIDE} + 1")
        for side in (dealt, copied)
    }
    entries = entries.withColumn(
        dealt, F.pmod(F.xxhash64("id", "signature"), num_salts[dealt])
    )
    entries = entries.withColumn(
        copied, F.explode(F.sequence(F.lit(0), num_salts[copied] - 1))
    )
    tile_keys = ["signature", "outsiders", "bucket"]
    return entries.withColumn("tile", F.xxhash64(*tile_keys)).drop(*tile_keys)


def _sketch_distance() -> Column:
    return F.expr(
        " + ".join(
            f"bit_count(sketch[{i}] ^ other_sketch[{i}])" for i in range(SKETCH_WORDS)
        )
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return distinct pairs ordered so that ``id`` < ``other_id``, dropping self-pairs."""
    ordered = pairs.select(
        F.least("id", "other_id").alias("id"),
        F.greatest("id", "other_id").alias("other_id"),
    )
    return ordered.filter("id < other_id").distinct()


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{name}" for name in rows.columns))
