"""Shapley interaction values, which decompose each attribution into a main effect and pairwise interactions.

The interaction index of two distinct terms is split equally between them (Lundberg, Erion and Lee, 2018). A term's
value with itself (its main effect) is the remainder of its attribution. Terms that share no tree path do not interact.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.kernels.arrays import as_lists, column_products
from scorewarden.kernels.shapley import compute_interaction_values
from scorewarden.operators.frames import create_parameter_table
from scorewarden.operators.terms import pack_term_factors
from scorewarden.operators.trees import TreeEnsemble

# Limit memory use: with thousands of pairs, processing a full Arrow batch at once would take gigabytes.
_MAX_VALUES_PER_CHUNK = 1 << 23


def interaction_values(
    df: DataFrame, ensemble: TreeEnsemble, id_cols: Sequence[str]
) -> DataFrame:
    """Return ``id_cols``, ``term_a``, ``term_b`` and ``value`` for each row and each pair in ``ensemble.pairs``."""
    factors_col, explain = _build_explainer(ensemble)

    def append_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk.select(id_cols).append_column("values", as_lists(values.T))
            for chunk, values in explain(batches)
        )

    schema = df.select(
        *id_cols, F.lit(None).cast("array<double>").alias("values")
    ).schema
    explained = df.select(*id_cols, factors_col).mapInArrow(append_values, schema)
    long_df = explained.select(
        *id_cols, F.posexplode("values").alias("pair_no", "value")
    )
    return _join_term_names(long_df, ensemble).select(
        *id_cols, "term_a", "term_b", "value"
    )


def summarize_interactions(df: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Compute ``mean_value``, ``mean_abs`` and ``max_abs`` of the interaction values per ``term_a`` and ``term_b``.

    Each input row has a value for every pair, so each task aggregates incrementally and emits one row per pair.
    """
    (factors_col, explain), num_pairs = _build_explainer(ensemble), len(ensemble.pairs)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, total, total_abs, max_abs = stats = np.zeros((4, num_pairs))
        for chunk, values in explain(batches):
            n += len(chunk)
            total += values.sum(axis=1)
            total_abs += np.abs(values, out=values).sum(axis=1)
            np.maximum(max_abs, values.max(axis=1), out=max_abs)
        yield pa.record_batch(
            [np.arange(num_pairs), *stats],
            ["pair_no", "n", "total", "total_abs", "max_abs"],
        )

    schema = "pair_no bigint, n double, total double, total_abs double, max_abs double"
    agg_exprs = {
        "mean_value": "sum(total) / sum(n)",
        "mean_abs": "sum(total_abs) / sum(n)",
        "max_abs": "max(max_abs)",
    }
    by_pair = (
        df.select(factors_col)
        .mapInArrow(aggregate_partition, schema)
        .filter("n > 0")
        .groupBy("pair_no")
    )
    summary = by_pair.agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    return _join_term_names(summary, ensemble).select("term_a", "term_b", *agg_exprs)


def _build_explainer(ensemble: TreeEnsemble) -> tuple[Column, Callable]:
    """Return the packed input column and a function that yields ``(chunk, values by pair)`` from Arrow batches."""
    (factors_col, factors), get_forest, pairs = (
        pack_term_factors(ensemble.terms),
        ensemble.in_tasks,
        ensemble.pairs,
    )
    chunk_size = _MAX_VALUES_PER_CHUNK // (len(pairs) + 1) + 1

    def explain(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            if factors:
                yield chunk, compute_interaction_values(
                    get_forest(), column_products(chunk["_factors"], factors), pairs
                )

    return (factors_col if factors else F.lit(0)).alias("_factors"), explain


def _join_term_names(df: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    term_names = [
        (pair_no, *(ensemble.terms[i] for i in pair))
        for pair_no, pair in enumerate(ensemble.pairs)
    ]
    term_names = create_parameter_table(
        df.sparkSession, term_names, "pair_no bigint, term_a string, term_b string"
    )
    return df.join(F.broadcast(term_names), "pair_no")
