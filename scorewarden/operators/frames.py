"""Utilities for reshaping, joining and materialising DataFrames of any size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewarden.functions import sqltext as sql
from scorewarden.session import shared_folder

MAX_BROADCAST_ROWS = 200_000
HOT_GROUPS = 10_000

# Rows per training partition. Below the minimum, histogram overhead dominates; the maximum uses about 500 MB.
MIN_TRAINING_ROWS = 10_000
MAX_TRAINING_ROWS = 1_000_000


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    # Spark loses track of single partitioning after a checkpoint; restoring it avoids downstream shuffles.
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if the row count is small enough. Assumes narrow rows.

    If ``size`` is not given, the DataFrame is checkpointed and counted.
    """
    if size is None:
        rows = checkpoint(rows)
        size = rows.count()
    return F.broadcast(rows) if size <= MAX_BROADCAST_ROWS else rows


def collect_at_most(rows: DataFrame, limit: int) -> list[Row]:
    """Collect model parameters to the driver, raising ``ValueError`` if there are more than ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} rows of {', '.join(rows.columns)}")
    return collected


def create_parameter_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted values. Uses Arrow so that reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(
        pa.table(columns, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` to parallelise expensive per-row work, if there are fewer partitions than cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, key) if rows.rdd.getNumPartitions() < cores else rows


def repartition_evenly(rows: DataFrame, key: str) -> DataFrame:
    """Repartition rows evenly by ``key`` before very expensive work, however small the data is."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, key)


def partition_for_training(
    rows: DataFrame, key: str, partitions: int | None = None
) -> DataFrame:
    """Hash-partition rows by their unique ``key`` and checkpoint them for iterative training.

    ``partitions`` defaults to one per core if there are enough rows, and more for a large table.
    """
    if partitions is None:
        row_count = rows.count()
        cores = rows.sparkSession.sparkContext.defaultParallelism
        partitions = max(
            min(row_count // MIN_TRAINING_ROWS, cores),
            row_count // MAX_TRAINING_ROWS + 1,
        )
    return checkpoint(rows.repartition(partitions, key))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def join_groups(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping columns with null-safe equality, so NULL matches NULL as it does in ``groupBy``."""
    if not by:
        raise ValueError("at least one grouping column is needed")
    right_keys = {name: f"_right_{name}" for name in by}
    join_condition = " AND ".join(
        f"{sql.quoted(name)} <=> {sql.quoted(right_keys[name])}" for name in by
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys), F.expr(join_condition), how
    )
    if how == "full":
        joined = joined.withColumns(
            {name: F.coalesce(name, right_keys[name]) for name in by}
        )
    return joined.drop(*right_keys.values())


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    by: Sequence[str],
    how: str = "inner",
    size: int | None = None,
    join_fn: Callable[
        [DataFrame, DataFrame, Sequence[str], str], DataFrame
    ] = join_groups,
) -> DataFrame:
    """Perform a skew-resistant inner or left join to a lookup table with a few narrow rows per key.

    A small ``lookup`` is broadcast in full. For a larger one, only the entries for the ``HOT_GROUPS`` most
    frequent keys are broadcast. Rows with those keys avoid the shuffle, so any shuffled key has less than
    ``1 / HOT_GROUPS`` of all rows. If ``size`` is not given, the lookup is checkpointed and counted.
    A stream cannot be counted in advance, so it falls back to a regular join when the lookup is large.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    if size is None:
        lookup = checkpoint(lookup)
        size = lookup.count()
    if size <= MAX_BROADCAST_ROWS:
        return join_fn(rows, F.broadcast(lookup), by, how)
    if rows.isStreaming:
        return join_fn(rows, lookup, by, how)
    key_counts = rows.groupBy(*map(sql.quoted, by)).agg(F.count("*").alias("_rows"))
    hot_keys = F.broadcast(
        checkpoint(key_counts.orderBy(F.desc("_rows")).limit(HOT_GROUPS).drop("_rows"))
    )
    hot_lookup = broadcast_if_small(join_fn(lookup, hot_keys, by, "left_semi"))
    hot_joined = join_fn(join_fn(rows, hot_keys, by, "left_semi"), hot_lookup, by, how)
    return hot_joined.union(
        join_fn(join_fn(rows, hot_keys, by, "left_anti"), lookup, by, how)
    )


def latest(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each group's latest row by ``order``, using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in (*by, *order)]
    latest_df = rows.groupBy(*by).agg(
        F.max(F.struct(*order, *value_cols)).alias("newest")
    )
    return latest_df.select(*by, "newest.*").select(rows.columns)


def add_rank(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add a 1-based rank as ``place``. Uses a global window, so only suits one row per input, term or model."""
    return rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def unpivot_features(
    rows: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``features`` to long format, returning ``id_cols``, ``feature`` and ``value``."""
    value_exprs = [f"{sql.present(name)} AS {sql.quoted(name)}" for name in features]
    wide_df = rows.selectExpr(*map(sql.quoted, id_cols), *value_exprs)
    return wide_df.unpivot(list(id_cols), None, "feature", "value")


def aggregate_features(
    rows: DataFrame,
    features: Iterable[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the named SQL aggregates from ``build_aggregates``, returning one row per group and ``feature``.

    Features are aggregated in wide format and only the result is unpivoted, which is cheaper
    than aggregating in long format.
    """
    feature_structs = (
        sql.struct({"feature": sql.string(name), **build_aggregates(name)})
        for name in features
    )
    wide_df = rows.groupBy(*by).agg(F.expr(sql.array(feature_structs)).alias("lines"))
    return wide_df.select(*by, F.inline_outer("lines"))


def add_derived_columns(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame], **derived_cols: Column
) -> DataFrame:
    """Add ``derived_cols`` evaluated after a row-wise ``transform``, restoring any columns it overwrites."""
    backup_cols = {
        f"_original_{i}": sql.quoted(name) for i, name in enumerate(rows.columns)
    }
    transformed = transform(
        rows.selectExpr("*", *(f"{x} AS {backup}" for backup, x in backup_cols.items()))
    )
    original_cols = (F.expr(f"{backup} AS {x}") for backup, x in backup_cols.items())
    return transformed.select(
        *original_cols, *(column.alias(name) for name, column in derived_cols.items())
    )


def add_large_expression(rows: DataFrame, name: str, sql_expr: str) -> DataFrame:
    """Efficiently add a column from a SQL expression with hundreds of operands.

    Whole-stage code generation would put the expression in one method too large for the JIT compiler.
    A higher-order function in the projection makes Spark generate many short methods instead.
    Passing the value through ``explode`` prevents the expression from being inlined into downstream filters.
    """
    array_expr = F.expr(f"array_repeat({sql_expr}, size(transform(array(0), x -> x)))")
    return rows.withColumn(name, array_expr).withColumn(name, F.explode_outer(name))


def iterate_until_converged(
    state: DataFrame,
    update_fn: Callable[[DataFrame, int], DataFrame],
    max_iterations: int,
) -> DataFrame:
    """Update a state table with one row per group, all groups at once, until every row is ``done``.

    ``update_fn`` receives the unconverged rows and their count.
    """
    for _ in range(max_iterations + 1):
        state = checkpoint(state)
        active = state.where("NOT done")
        active_count = active.count()
        if active_count == 0:
            return state.drop("done")
        updated = update_fn(active, active_count).select(state.columns)
        state = state.where("done").union(updated).hint("rebalance")
    raise ArithmeticError(
        f"{active_count} groups did not converge in {max_iterations} passes"
    )
