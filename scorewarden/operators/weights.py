"""Weights derived from the label: weight of evidence (WOE) and class-balancing sample weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions import sqltext as sql
from scorewarden.operators.frames import checkpoint, join_lookup

# Additive smoothing for both class counts, so a category with no defaulters has a finite WOE.
WOE_SMOOTHING = 0.5


def build_woe_table(
    df: DataFrame, key: str, always: Sequence[int | str] = (), label: str = LABEL
) -> DataFrame:
    """Compute the WOE for each category of ``key``: log(share of defaulters / share of non-defaulters).

    Rows with a NULL category count towards the totals only. Categories in ``always`` are included even if
    they have no rows.
    """
    event = F.col(sql.quoted(label))
    indicators_df = df.select(
        key, event.alias("defaulters"), (1 - event).alias("non_defaulters")
    )
    if always:
        single_row_df = df.sparkSession.range(1, numPartitions=1)
        indicators_df = indicators_df.union(
            single_row_df.select(F.explode(F.lit(list(always))), F.lit(0), F.lit(0))
        )
    sum_exprs = [F.sum(name).alias(name) for name in ("defaulters", "non_defaulters")]
    counts_df = checkpoint(indicators_df.groupBy(key).agg(*sum_exprs))
    total_bad, total_good = (total or 1 for total in counts_df.agg(*sum_exprs).first())
    bad_share = (F.col("defaulters") + WOE_SMOOTHING) / total_bad
    good_share = (F.col("non_defaulters") + WOE_SMOOTHING) / total_good
    return counts_df.filter(F.col(key).isNotNull()).withColumn(
        "woe", F.log(bad_share / good_share)
    )


def woe_encode(df: DataFrame, woe_df: DataFrame, key: str) -> DataFrame:
    """Add the ``woe`` of each row's category; unknown or NULL categories get the neutral value 0."""
    lookup_df = woe_df.select(key, "woe").dropna(subset=[key])
    return join_lookup(df, lookup_df, [key], "left").select(
        *df.columns, F.expr("coalesce(woe, 0D) AS woe")
    )


def add_balanced_weights(
    df: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Add a ``weight`` column that sums to each group's row count and gives its classes equal total weight."""
    window = Window.partitionBy(*by)
    weight = F.sum("count").over(window) / (F.count("*").over(window) * F.col("count"))
    weights_df = (
        df.groupBy(*by, label).count().select(*by, label, weight.alias("weight"))
    )
    return join_lookup(df, weights_df, [*by, label])
