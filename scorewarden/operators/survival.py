"""Evaluate a model on cohorts with immature labels by treating time to default as right-censored.

Defaults are reported immediately and non-defaults only after two years, so a recent cohort's labels are mostly
defaults. However, an account with no default so far is known to have survived longer than those that defaulted at
fewer months on book. A row's *duration* is its ``months`` until default or, for label 0, until observation ends.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions.periods import month_start
from scorewarden.operators.metrics import build_threshold_table
from scorewarden.operators.outcomes import latest_reports

HORIZON_MONTHS = 24


def compute_survival_durations(
    scores_df: DataFrame,
    reports_df: DataFrame,
    as_of: Column,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return scores up to ``as_of`` with their point-in-time label and calendar ``months``, clipped to ``[0, horizon]``.

    Applications without a report are treated as not yet defaulted. Those whose label was withdrawn are excluded.
    """
    latest_df = latest_reports(reports_df.filter(F.col("reported_at") <= as_of))
    cohort_df = scores_df.filter(F.col("scored_at") <= as_of).join(
        latest_df, "application_id", "left"
    )
    cohort_df = cohort_df.filter(f"report_id IS NULL OR {LABEL} IS NOT NULL").fillna(
        0, [LABEL]
    )
    cohort_df = cohort_df.withColumn(
        "ended_at", F.when(F.col(LABEL) == 1, F.col("reported_at")).otherwise(as_of)
    )
    months = F.months_between(month_start("ended_at"), month_start("scored_at")).cast(
        "int"
    )
    months = F.least(F.greatest(months, F.lit(0)), F.lit(horizon))
    return cohort_df.select(*scores_df.columns, LABEL, months.alias("months"))


def kaplan_meier(durations_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate each group's ``default_rate`` at its longest duration (``months``), with ``n`` and ``defaulters``."""
    monthly_df = durations_df.groupBy(*by, "months").agg(
        F.count("*").alias("n"), F.sum(LABEL).alias("defaulters")
    )
    monthly_df = monthly_df.withColumn(
        "at_risk", F.sum("n").over(Window.partitionBy(*by).orderBy(F.desc("months")))
    )
    return monthly_df.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum("defaulters").alias("defaulters"),
        F.max("months").alias("months"),
        (1 - F.product(F.expr("1 - defaulters / at_risk"))).alias("default_rate"),
    )


def concordance(
    durations_df: DataFrame, by: Sequence[str], horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Compute the number of comparable ``pairs`` and Harrell's C-index (``concordance``) per group.

    A comparable pair is a defaulter and a row that survives longer. The C-index is the share of pairs in which the
    defaulter scores higher (Harrell et al., "Evaluating the Yield of Medical Tests", 1982). Tied scores count as half,
    and the index is NULL if there are no pairs.

    Pairs are never materialised. Durations of at most ``horizon`` months are ranked by length, defaults first, and any
    two distinct ranks have exactly one highest differing bit. At each bit, rows that share the higher bits therefore
    form a standard AUC problem: defaulters whose bit is 0 against all rows whose bit is 1.
    """
    num_bits = (2 * horizon + 1).bit_length()
    ranked_df = durations_df.withColumn("rank", F.expr(f"2 * months + 1 - {LABEL}"))
    ranked_df = ranked_df.withColumn(
        "bit", F.expr(f"explode(sequence(0, {num_bits - 1}))")
    )
    split_cols = {
        "span": F.expr("shiftright(rank, bit + 1)"),
        "earlier": F.expr("1 - getbit(rank, bit)"),
    }
    comparable_df = ranked_df.withColumns(split_cols).filter(
        f"earlier = 0 OR {LABEL} = 1"
    )
    pairs_sql = "sum(double(good) * bad_total)"
    return (
        build_threshold_table(comparable_df, [*by, "bit", "span"], label="earlier")
        .groupBy(*by)
        .agg(
            F.expr(f"{pairs_sql} AS pairs"),
            F.expr(
                f"try_divide(sum(good * (tp - bad / 2)), {pairs_sql}) AS concordance"
            ),
        )
    )
