"""Sort-based exact deduplication in pure Spark SQL.

Sampled splitters partition the normalised bytes into ranges of roughly equal size. Spark's external
sort makes equal texts adjacent within a range, and each row's full content is compared with the
previous row's, so equality never depends on a hash.

A splitter may fall inside a duplicate group, which spreads a skewed group over many tasks. Such a
group has one run leader per range, and a second pass compares the full content of these few rows.

Texts are equal if they are identical after removing ASCII whitespace, so NULL, empty and blank texts
form one group. Each group keeps the row with the highest ``priority``, breaking ties by smallest id;
NULLs sort last in both. Exactly one row is kept even when entire rows are repeated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.llm.columns import (
    WHITESPACE,
    constant_array,
    let,
    null_to_empty,
    replace_characters,
    uniform_hash,
)
from scorewarden.llm.corpus import get_shuffle_partitions, stored

_RANGE_BYTES = 128 << 20
# Capped because every task holds all splitters. Past the cap, ranges grow instead and their sorts spill.
_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 64
# Length of the text prefix stored in a splitter; texts with the same prefix are ordered by digest.
_SPLITTER_BYTES = 96
_ROW_BYTES = 200


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    priority: Column | None = None,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    The digest is computed on the normalised text. Other columns are ignored; empty input gives empty output.
    """
    flagged = _flag_run_starts(
        docs, [text_column], id_column, text_column, priority
    ).drop("row")
    running_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    leader = F.last(
        F.when(F.col("leads"), F.struct("place", "id")), ignorenulls=True
    ).over(running_window)
    runs = flagged.withColumn("leader", leader).withColumn("run", F.col("leader.place"))
    runs = stored(
        runs.withColumn("size", F.count("*").over(Window.partitionBy("range", "run"))),
        "runs",
    )

    group_window = _duplicate_group_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # At most two rows per splitter, so this is small enough to broadcast.
    boundary_runs = runs.filter(F.col("content").isNotNull()).select(
        "range",
        "run",
        F.first("leader").over(group_window).alias("group_leader"),
        F.sum("size").over(group_window).alias("group_size"),
        (F.row_number().over(_duplicate_group_window()) == 1).alias("best_run"),
    )
    return runs.join(F.broadcast(boundary_runs), ["range", "run"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("group_leader", "leader")["id"].alias("keep_id"),
        F.coalesce("group_size", "size").alias("group_size"),
        (F.col("leads") & F.coalesce("best_run", F.lit(True))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    priority: Column | None = None,
) -> DataFrame:
    """Return one unchanged row per duplicate group. All columns are carried through the single sort."""
    flagged = _flag_run_starts(docs, ["*"], id_column, text_column, priority)
    leaders = stored(flagged.filter("leads").drop("digest"), "leaders")
    boundary_leaders = leaders.filter(F.col("content").isNotNull())
    deduped = boundary_leaders.withColumn(
        "place", F.row_number().over(_duplicate_group_window())
    ).filter("place = 1")
    return (
        leaders.filter(F.col("content").isNull()).unionByName(deduped).select("row.*")
    )


def _flag_run_starts(
    docs: DataFrame,
    payload_columns: list[str],
    id_column: str,
    text_column: str,
    priority: Column | None,
) -> DataFrame:
    """Assign each row a ``range``, a row number in it (``place``), and a flag for starting a run (``leads``).

    A run is a sequence of equal texts. Only the leaders of runs on a range boundary keep their ``content``.
    """
    rows = docs.select(
        F.struct(*payload_columns).alias("row"),
        F.col(id_column).alias("id"),
        (F.lit(0) if priority is None else priority).alias("priority"),
    )
    text = null_to_empty(F.col("row")[text_column])
    content = replace_characters(text, WHITESPACE).cast("binary")
    splitters = _sample_splitters(rows, text, content)
    partitioned = rows.withColumn(
        "at", let(_sort_key(content), lambda key: _find_key_range(key, splitters))
    )
    partitioned = partitioned.select(*rows.columns, "at.*").repartitionById(
        len(splitters) + 1, "range"
    )

    window = Window.partitionBy("range").orderBy("content", *_priority_order())
    flagged = partitioned.withColumn("content", content).withColumns(
        {
            "place": F.row_number().over(window),
            "leads": ~F.lag("content").over(window).eqNullSafe(F.col("content")),
        }
    )
    return flagged.withColumn(
        "content", F.when(F.col("leads") & F.col("touches"), F.col("content"))
    )


def _sample_splitters(rows: DataFrame, text: Column, content: Column) -> list[str]:
    """Pick evenly spaced keys from a size-weighted sample, one per ``_RANGE_BYTES`` or shuffle partition."""
    row_bytes = F.octet_length(text).cast("long") + _ROW_BYTES
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 1
    n_ranges = max(
        get_shuffle_partitions(rows.sparkSession),
        min(total_bytes // _RANGE_BYTES, _MAX_RANGES),
    )
    sample = rows.filter(
        uniform_hash("id", text)
        < row_bytes * (n_ranges * _SAMPLES_PER_RANGE / total_bytes)
    )
    keys = (
        sample.select(_sort_key(content)["whole"].alias("key"))
        .distinct()
        .orderBy("key")
    )
    splitters = keys.filter(
        (F.monotonically_increasing_id() + 1) % _SAMPLES_PER_RANGE
        == _SAMPLES_PER_RANGE // 2
    )
    return sorted(row.key for row in splitters.limit(2 * n_ranges).collect())


def _sort_key(content: Column) -> Column:
    """Build a bounded-length sort key for the content. Duplicates share a ``stem`` and are salted by id."""

    def build_key(prefix: Column, digest: Column) -> Column:
        content_key = F.concat_ws("-", prefix, digest)
        salted_key = F.concat(content_key, F.hex(F.xxhash64("id")))
        return F.struct(
            digest.alias("digest"), content_key.alias("stem"), salted_key.alias("whole")
        )

    return let(
        content,
        lambda x: let(
            F.sha2(x, 256), lambda y: build_key(F.hex(x.substr(1, _SPLITTER_BYTES)), y)
        ),
    )


def _find_key_range(key: Column, splitters: list[str]) -> Column:
    """Find the key's ``range`` by binary search, and flag whether its text matches either boundary (``touches``)."""

    def binary_search(bounds: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step - 1) < key["whole"], index + step
            ).otherwise(index)

        def build_result(index: Column) -> Column:
            range_bounds = F.array_compact(
                F.array(F.get(bounds, index - 1), F.get(bounds, index))
            )
            on_boundary = F.exists(
                range_bounds, lambda bound: bound.startswith(key["stem"])
            )
            return F.struct(
                index.alias("range"),
                on_boundary.alias("touches"),
                key["digest"].alias("digest"),
            )

        steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
        return F.aggregate(
            constant_array(steps, "int"), F.lit(0), advance, build_result
        )

    return let(constant_array(splitters, "string"), binary_search)


def _priority_order() -> list[Column]:
    return [F.desc_nulls_last("priority"), F.asc_nulls_last("id")]


def _duplicate_group_window():
    return Window.partitionBy("content").orderBy(*_priority_order(), "range")
