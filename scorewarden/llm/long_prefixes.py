"""Adaptive prefix filtering for sets where three-token signatures are not selective enough.

Templated documents draw their wording from a few variants, so a fixed fraction of them contains any given token triple,
and the candidate pairs in its bucket grow quadratically with the document count. Here prefix length adapts to bucket size:

1. Tokens that occur in exactly the same sets are merged into one *phrase*, weighted by its token count. Otherwise
   the shingles around one variant would extend a prefix without making it more selective.
2. Phrases are sorted by ascending frequency. An index entry represents the first phrases a set shares with a candidate
   match. Skipped phrases cannot be shared, which bounds the overlap and therefore the candidate's size.
3. At each level, entries in a large bucket are extended with every next phrase this bound allows, so two matching sets
   always share a bucket. Every set ends with a zero-weight sentinel phrase, for pairs with no further overlap.

A bucket is split only if that creates fewer entries than it has pairs, and the split is kept only if it prunes at least
20% of those pairs. This guarantees termination, with at most five entries in total per first-level pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.llm.corpus import Counted, stored
from scorewarden.operators.frames import checkpoint, union_all

ENTRY_COLUMNS = [
    "id",
    "size",
    "component",
    "signature",
    "reach",
    "largest",
    "bucket",
    "outsiders",
]

_MAX_REMAINING_PAIR_RATIO = 0.8
_SET_KEYS = ["id", "digest"]


def lengthened_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Build a prefix index over ``id``, ``component`` and distinct ``tokens`` for a Jaccard threshold of ``percent``.

    The result has ``ENTRY_COLUMNS``. Any two matching sets in different components each get an entry with the same
    ``signature`` and a ``reach`` of at least the other's ``size``. ``largest`` is the bucket's largest component.
    ``bucket`` and ``outsiders`` are upper bounds on its total entries and on those outside that component.
    """
    sets = stored(_build_phrase_sets(sets), "phrase-sets")
    empty_prefix = (
        "0L AS signature",
        "0 AS place",
        "0L AS common",
        "0L AS smallest",
        "double('inf') AS pairs",
    )
    pending = sets.selectExpr(*_SET_KEYS, *empty_prefix, "size(phrases) AS choices")
    finalised = []
    should_split = F.expr("choices > 0 AND bucket * choices < pairs")
    while not finalised or not pending.isEmpty():
        extended = checkpoint(_extend_prefixes(pending, sets, percent))
        buckets = Counted.of(_find_cross_component_buckets(extended, percent))
        splits = buckets.rows.groupBy("parent", "parent_pairs").agg(
            F.sum("pairs").alias("pairs")
        )
        rejected_splits = Counted.of(
            splits.filter(
                F.col("pairs") > _MAX_REMAINING_PAIR_RATIO * F.col("parent_pairs")
            ).select("parent")
        )
        if rejected_splits.size:
            finalised.append(
                rejected_splits.attach_to(
                    pending.withColumn("parent", F.col("signature")), "parent"
                )
            )
            buckets = Counted.of(
                buckets.rows.join(rejected_splits.to_join(), "parent", "left_anti")
            )
        entries = buckets.attach_to(
            extended.drop("parent", "parent_pairs"), "signature"
        )
        entries = checkpoint(
            entries.filter("size <= longest_reach AND smallest <= reach")
        )
        finalised.append(entries.filter(~should_split))
        pending = entries.filter(should_split)
    return union_all(entries.select(ENTRY_COLUMNS) for entries in finalised)


def _build_phrase_sets(sets: DataFrame) -> DataFrame:
    """Return each distinct set's ``size`` and shared ``phrases``. ``tail`` is the suffix sum of the phrase weights."""
    sets = stored(
        sets.withColumn("digest", F.xxhash64("tokens")).dropDuplicates(_SET_KEYS),
        "token-sets",
    )
    postings = sets.selectExpr(
        *_SET_KEYS,
        "component",
        "bigint(size(tokens)) AS size",
        "explode(tokens) AS token",
    )
    # Order-independent 128-bit fingerprint of the sets that contain a token.
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), *_SET_KEYS)) for seed in range(2))
    )
    shared_tokens = (
        postings.groupBy("token")
        .agg(F.count("*").alias("n"), fingerprint.alias("holders"))
        .filter("n > 1")
    )
    phrases = shared_tokens.groupBy("n", "holders").agg(
        F.min("token").alias("token"), F.count("*").alias("weight")
    )
    postings = Counted.of(phrases.drop("holders")).attach_to(postings, "token")
    postings = postings.withColumn(
        "tail",
        F.sum("weight").over(
            Window.partitionBy(_SET_KEYS).orderBy(F.desc("n"), F.desc("token"))
        ),
    )
    fields = ["n", "token", "weight", "tail"]
    sentinel = F.struct(*(F.lit(0).cast("long").alias(name) for name in fields))
    sorted_phrases = F.array_append(
        F.sort_array(F.collect_list(F.struct(*fields))), sentinel
    )
    return postings.groupBy(*_SET_KEYS, "size", "component").agg(
        sorted_phrases.alias("phrases")
    )


def _extend_prefixes(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Extend each entry with every next phrase that leaves enough overlap to match the smallest set in its bucket."""
    parent_exprs = ("signature AS parent", "pairs AS parent_pairs")
    entries = entries.selectExpr(
        *_SET_KEYS, *parent_exprs, "place", "common", "smallest", "choices"
    ).join(sets, _SET_KEYS)
    next_phrases = F.expr(
        "posexplode(slice(phrases, place + 1, choices)) AS (skipped, phrase)"
    )
    return (
        entries.select(
            *entries.drop("phrases").columns,
            F.size("phrases").alias("length"),
            next_phrases,
        )
        .withColumn(
            "reach",
            F.expr(f"(common + phrase.tail) * {100 + percent} DIV {percent} - size"),
        )
        .filter(f"reach >= smallest AND 100 * reach >= {percent} * size")
        .selectExpr(
            *_SET_KEYS,
            "size",
            "component",
            "parent",
            "parent_pairs",
            "reach",
            "xxhash64(parent, phrase.token) AS signature",
            "common + phrase.weight AS common",
            "place + skipped + 1 AS place",
            "length - place - skipped - 1 AS remaining",
        )
    )


def _find_cross_component_buckets(entries: DataFrame, percent: int) -> DataFrame:
    """Return buckets that may contain a cross-component match, with bounds on ``pairs`` and per-entry ``choices``."""
    bucket_keys = ["signature", "parent", "parent_pairs"]
    bounds = (
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.max("remaining").alias("remaining"),
    )
    component_stats = entries.groupBy(*bucket_keys, "component").agg(
        F.count("*").alias("n"), *bounds
    )
    count_exprs = (
        "sum(n) AS bucket",
        "sum(n) - max(n) AS outsiders",
        "max(struct(n, component)).component AS largest",
    )
    buckets = (
        component_stats.groupBy(*bucket_keys)
        .agg(*map(F.expr, count_exprs), *bounds)
        .filter("outsiders > 0 AND size <= reach")
    )
    skippable_tokens = f"(reach + 1 - size) * {percent} DIV {100 + percent}"
    return buckets.selectExpr(
        "* EXCEPT (size, reach, remaining)",
        "size AS smallest",
        "reach AS longest_reach",
        "outsiders * (bucket - (outsiders + 1) / 2) AS pairs",
        f"int(least(remaining, {skippable_tokens} + 1)) AS choices",
    )
