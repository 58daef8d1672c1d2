"""Polynomial feature expansion and feature selection by ANOVA F-score.

A term is named after the columns it multiplies: ``age``, ``age*age`` or ``age*income``.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions import sqltext as sql
from scorewarden.operators.frames import add_rank
from scorewarden.operators.profile import compute_moments

SELECTED_TERMS_PERCENT = 95


def polynomial_terms(columns: Sequence[str], degree: int = 2) -> list[str]:
    """Return term names up to ``degree``: the columns, then their products (1,1), (1,2) ... (2,2) and so on."""
    return [
        "*".join(factors)
        for num_factors in range(1, degree + 1)
        for factors in combinations_with_replacement(columns, num_factors)
    ]


def parse_factors(term: str) -> list[str]:
    """Return the names of the columns that a term multiplies."""
    return term.split("*")


def term_formula(term: str) -> str:
    """Return the SQL expression for a term."""
    return " * ".join(map(sql.quoted, parse_factors(term)))


def term_name(terms: Sequence[str], index_sql: str = "term_no") -> Column:
    """Look up a term's name by the 1-based index that the SQL expression ``index_sql`` evaluates to."""
    return F.expr(f"get({sql.string_array(terms)}, int({index_sql}) - 1)")


def polynomial_features(
    df: DataFrame, terms: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and one computed column per term."""
    term_exprs = (f"{term_formula(term)} AS {sql.quoted(term)}" for term in terms)
    return df.selectExpr(*map(sql.quoted, keep_cols), *term_exprs)


def term_values(terms: Sequence[str]) -> Column:
    """Return the term values as a single array column."""
    return F.expr(f"CAST({sql.array(map(term_formula, terms))} AS ARRAY<DOUBLE>)")


def pack_term_factors(terms: Sequence[str]) -> tuple[Column, list[list[int]]]:
    """Return a struct of the input columns a task needs to compute all terms, and each term's field indices."""
    columns = sorted({name for term in terms for name in parse_factors(term)})
    input_struct = F.expr(
        sql.struct({name: f"double({sql.quoted(name)})" for name in columns})
    )
    return input_struct, [
        [columns.index(name) for name in parse_factors(term)] for term in terms
    ]


def compute_term_moments(
    df: DataFrame, terms: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run ``compute_moments`` on every term, keyed by ``term`` and its 1-based ``term_no``."""
    values_df = df.select(
        *by, F.posexplode(term_values(terms)).alias("term_no", "value")
    )
    return (
        compute_moments(values_df, [*by, "term_no"])
        .withColumn("term_no", F.col("term_no") + 1)
        .withColumn("term", term_name(terms))
    )


def anova_f(df: DataFrame, terms: Sequence[str], label: str = LABEL) -> DataFrame:
    """Compute each term's one-way ANOVA ``f_score`` between the two classes.

    The score is NULL if there is only one class or the term is constant within each class.
    """
    ss_between = "min(n) * double(max(n)) / sum(n) * pow(max(mean) - min(mean), 2)"
    ss_within = "sum(n * pow(population_std, 2))"
    f_score_sql = f"CASE WHEN count(*) = 2 THEN try_divide({ss_between} * (sum(n) - 2), {ss_within}) END"
    class_moments_df = compute_term_moments(df, terms, [label]).withColumn(
        "n", F.col("n_present")
    )
    return class_moments_df.groupBy("term_no", "term").agg(
        F.expr(f_score_sql).alias("f_score")
    )


def select_percentile(
    scores_df: DataFrame, num_terms: int, percent: int = SELECTED_TERMS_PERCENT
) -> DataFrame:
    """Flag the top ``percent`` of the ``num_terms`` rows from ``anova_f`` as ``selected``.

    A binary flag and its square tie up to floating-point error, so scores are compared at 6 significant digits
    and ties go to the lower ``term_no``.
    """
    rounded_score = F.expr(
        "IF(f_score IS NULL, NULL, double(format_string('%.5e', f_score)))"
    )
    ranked_df = add_rank(scores_df, rounded_score.desc_nulls_last(), "term_no")
    num_selected = max(num_terms * percent // 100, 1)
    return ranked_df.withColumn("selected", F.col("place") <= num_selected).drop(
        "place"
    )
