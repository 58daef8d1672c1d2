"""Exact Shapley (SHAP) values of a tree ensemble's log-odds, and the reports built on them.

A split on an excluded term averages both children, weighted by cover (Lundberg, Erion and Lee,
2018). The base value plus a row's attributions equals its log-odds.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.functions import sqltext as sql
from scorewarden.functions.numeric import rounded_sort_key
from scorewarden.kernels.arrays import as_lists, column_products
from scorewarden.kernels.shapley import attributions
from scorewarden.operators.frames import add_large_expression, add_rank
from scorewarden.operators.terms import (
    parse_factors,
    pack_term_factors,
    term_name,
    term_values,
)
from scorewarden.operators.trees import TreeEnsemble

TOP_TERMS = 20

# Attributions and log-odds that are equal to this many decimal places are treated as ties.
_DECIMALS = 9

# Variation in attributions below this threshold is floating-point noise.
_EPSILON = 1e-13


def shap_values(
    df: DataFrame, ensemble: TreeEnsemble, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_cols`` and the ``term_values`` and ``attributions`` arrays, in ``ensemble.terms`` order."""
    values = term_values(ensemble.terms).alias("term_values")
    return df.select(
        *keep_cols, values, _build_attributions_column(ensemble).alias("attributions")
    )


def shap_arrays_to_structs(shap_df: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Convert both ``shap_values`` arrays to structs with one field per term, for storage.

    Parquet then stores each term as a separate column and records its name once instead of in every row.
    """
    array_cols = ("term_values", "attributions")
    if not ensemble.terms:
        return shap_df.drop(*array_cols)
    return shap_df.withColumns(
        {
            column: F.expr(
                sql.struct(
                    {term: f"{column}[{i}]" for i, term in enumerate(ensemble.terms)}
                )
            )
            for column in array_cols
        }
    )


def shap_structs_to_arrays(struct_df: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Invert ``shap_arrays_to_structs`` so that stored attributions can be summarised without recomputing them."""
    return struct_df.withColumns(
        {
            column: F.array(*(F.col(column)[term] for term in ensemble.terms)).cast(
                "array<double>"
            )
            for column in ("term_values", "attributions")
        }
    )


def explode_attributions(shap_df: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Explode ``shap_values`` into one row per term: ``term_no``, ``term``, ``term_value``, ``attribution``."""
    keep_cols = shap_df.drop("term_values", "attributions").columns
    return shap_df.select(
        "*", F.posexplode("attributions").alias("i", "attribution")
    ).select(
        *keep_cols,
        F.expr("i + 1 AS term_no"),
        term_name(ensemble.terms, "i + 1").alias("term"),
        F.expr("term_values[i] AS term_value"),
        "attribution",
    )


def add_shap_breakdown(shap_df: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Add each row's base value, log-odds, positive and negative attribution sums, and top term by magnitude."""
    attribution_exprs = [
        f"get(attributions, {i})" for i in range(len(ensemble.terms))
    ] or [sql.double(None)]
    breakdown_exprs = {
        "base_value": sql.double(ensemble.base_value),
        "positive_sum": " + ".join(
            f"greatest({expr}, 0D)" for expr in attribution_exprs
        ),
        "negative_sum": " + ".join(f"least({expr}, 0D)" for expr in attribution_exprs),
        "strengths": sql.array(
            f"rint(abs({expr}) * 1e{_DECIMALS})" for expr in attribution_exprs
        ),
    }
    return (
        add_large_expression(shap_df, "sums", sql.struct(breakdown_exprs))
        .select("*", "sums.*")
        .withColumn(
            "top", F.expr("int(array_position(strengths, array_max(strengths)))")
        )
        .select(
            *shap_df.columns,
            "base_value",
            F.expr("base_value + positive_sum + negative_sum AS log_odds"),
            "positive_sum",
            "negative_sum",
            term_name(ensemble.terms, "top").alias("top_term"),
            F.expr("get(attributions, top - 1) AS top_attribution"),
        )
    )


def compute_term_effects(shap_df: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Compute each term's row count ``n``, ``mean_abs`` attribution, and value-attribution ``correlation``.

    The correlation is NULL if the value or the attribution is constant.
    """
    has_variance = (
        "min(term_value) < max(term_value) AND "
        f"max(attribution) - min(attribution) > {sql.double(_EPSILON)}"
    )
    correlation = """
        try_divide(covar_pop(term_value, attribution),
                   stddev_pop(term_value) * stddev_pop(attribution))"""
    return (
        explode_attributions(shap_df, ensemble)
        .groupBy("term_no")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(abs(attribution)) AS mean_abs"),
            F.expr(f"CASE WHEN {has_variance} THEN {correlation} END AS correlation"),
        )
        .withColumn("term", term_name(ensemble.terms))
    )


def rank_shap_importance(effects: DataFrame, top: int | None = TOP_TERMS) -> DataFrame:
    """Return the ``top`` rows of ``compute_term_effects`` by mean absolute attribution, or all rows if ``None``."""
    ranked = add_rank(effects, F.desc("mean_abs"), "term_no")
    ranked = ranked.select("place", "term", "mean_abs", "correlation")
    return ranked if top is None else ranked.filter(F.col("place") <= top)


def check_effect_directions(
    effects: DataFrame, expected_signs: Mapping[str, int]
) -> DataFrame:
    """Check whether each feature's linear term in ``compute_term_effects`` has the expected correlation sign."""
    struct_exprs = (
        sql.struct(
            {
                "feature": sql.string(feature),
                "expected_sign": str(sign),
                "correlation": f"max(correlation) FILTER (WHERE term = {sql.string(feature)})",
            }
        )
        for feature, sign in expected_signs.items()
    )
    verdict = """
        CASE WHEN correlation * expected_sign > 0 THEN 'confirmed'
             WHEN correlation * expected_sign < 0 THEN 'contradicted'
             ELSE 'unknown' END"""
    linear_terms = effects.filter(F.col("term").isin(*expected_signs))
    correlations = linear_terms.agg(
        F.expr(sql.array(struct_exprs)).alias("lines")
    ).select(F.inline_outer("lines"))
    return correlations.withColumn("verdict", F.expr(verdict))


def explain_highest_risk(
    scored: DataFrame, ensemble: TreeEnsemble, key_col: str, top: int = 1
) -> DataFrame:
    """Return per-term attributions for the ``top`` rows with the highest ``log_odds``.

    The rows are selected first, so SHAP values are computed only for them. Ties are broken by ascending ``key_col``.
    """
    highest_risk = scored.orderBy(
        rounded_sort_key(F.col("log_odds"), _DECIMALS).desc(), key_col
    ).limit(top)
    exploded = explode_attributions(
        shap_values(highest_risk, ensemble, [key_col, "log_odds"]), ensemble
    )
    base_value = F.lit(ensemble.base_value).alias("base_value")
    return exploded.select(
        "term", key_col, "term_value", "attribution", base_value, "log_odds"
    )


def compute_feature_effect(
    shap_df: DataFrame, ensemble: TreeEnsemble, feature: str, by: Sequence[str]
) -> DataFrame:
    """Compute each group's mean total attribution for terms with ``feature`` as a factor, and for all other terms."""
    sum_exprs = {"own": "0D", "other": "0D"}
    for index, term in enumerate(ensemble.terms):
        sum_exprs[
            "own" if feature in parse_factors(term) else "other"
        ] += f" + attributions[{index}]"
    return (
        add_large_expression(shap_df, "effect", sql.struct(sum_exprs))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.avg("effect.own").alias(f"mean_{feature}_effect"),
            F.avg(F.abs("effect.own")).alias(f"mean_abs_{feature}_effect"),
            F.avg("effect.other").alias("mean_other_effect"),
        )
    )


def get_top_reasons(shap_df: DataFrame, ensemble: TreeEnsemble, top: int) -> DataFrame:
    """Return the ``top`` terms that increase each row's score most, with a 1-based rank in ``place``."""
    return get_top_positive_attributions(shap_df, ensemble.terms, top)


def get_top_positive_attributions(
    shap_df: DataFrame, names: Sequence[str], top: int
) -> DataFrame:
    """Return each row's ``top`` positive ``attributions`` as rank (``place``), name (``term``) and ``attribution``."""

    def build_candidate(value: Column, index: Column) -> Column:
        sort_key = -rounded_sort_key(value, _DECIMALS)
        return F.struct(
            sort_key.alias("weakness"), index.alias("i"), value.alias("attribution")
        )

    positives = F.filter(
        F.transform("attributions", build_candidate),
        lambda candidate: candidate.weakness < 0,
    )
    keep_cols = shap_df.drop("term_values", "attributions").columns
    return shap_df.select(
        *keep_cols,
        F.posexplode(F.slice(F.sort_array(positives), 1, top)).alias("rank", "reason"),
    ).select(
        *keep_cols,
        F.expr("rank + 1 AS place"),
        term_name(names, "reason.i + 1").alias("term"),
        "reason.attribution",
    )


def _build_attributions_column(ensemble: TreeEnsemble) -> Column:
    """Build the attributions array column, computed one Arrow batch at a time from the broadcast trees."""
    if not ensemble.terms:
        return term_values([])
    (columns, factors), get_forest = (
        pack_term_factors(ensemble.terms),
        ensemble.in_tasks,
    )

    @F.arrow_udf("array<double>")
    def explain(batch: pa.Array) -> pa.Array:
        return as_lists(attributions(get_forest(), column_products(batch, factors)).T)

    # Marked nondeterministic only to stop the optimiser from re-evaluating the UDF inside a filter.
    return explain.asNondeterministic()(columns)
