"""Score comparison: screening score columns against labels, and paired tests of two models on the same rows."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions import sqltext as sql
from scorewarden.operators.frames import (
    checkpoint,
    join_groups,
    unpivot_features,
    create_parameter_table,
)
from scorewarden.operators.metrics import evaluate, build_threshold_table

# The z-score above which an AUC lift is significant, and the minimum lift that justifies a complex model.
Z_CRITICAL = 1.96
MIN_REQUIRED_LIFT = 0.03

_MODEL_ROLES = ("champion", "baseline")


def screen_scores(
    df: DataFrame, scores: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Compute ranking metrics for each numeric score (``feature``) against each 0/1 or boolean label (``target``).

    A row with a missing score or label is excluded from that pair only. Every pair gets an output row.
    """
    keys = ["feature", "target"]
    outcomes = (
        sql.struct({"target": sql.string(x), "outcome": f"int({sql.quoted(x)})"})
        for x in labels
    )
    long_df = unpivot_features(
        df.withColumn("_outcomes", F.expr(sql.array(outcomes))), scores, ["_outcomes"]
    )
    long_df = long_df.select("feature", "value", F.inline("_outcomes")).dropna()
    pairs = create_parameter_table(
        df.sparkSession, list(product(scores, labels)), "feature string, target string"
    )
    return pairs.join(
        evaluate(long_df, keys, score="value", label="outcome"), keys, "left"
    ).selectExpr(
        *keys,
        "coalesce(n, 0) AS n",
        "coalesce(defaulters, 0) AS positives",
        *("auc", "gini", "ks", "ks_reversed", "average_precision"),
    )


def run_delong_test(
    paired: DataFrame, by: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute the AUCs of ``champion_score`` and ``baseline_score`` per group and test their difference.

    A row's placement is the number of opposite-class rows it is correctly ranked against, with ties counted
    as half. The standard error comes from the within-class variance of the placement differences (DeLong,
    DeLong and Clarke-Pearson, 1988). Placements are derived from the threshold tables to avoid a pairwise join.
    The statistics are NULL unless both classes have at least two rows.
    """
    paired = checkpoint(
        paired.select(
            *by, F.col(label).alias("outcome"), *(f"{x}_score" for x in _MODEL_ROLES)
        )
    )
    long_df = paired.unpivot([*by, "outcome"], None, "side", "score")
    thresholds = checkpoint(
        build_threshold_table(long_df, [*by, "side"], label="outcome")
    )
    for role in _MODEL_ROLES:
        placements = thresholds.filter(F.col("side") == f"{role}_score").selectExpr(
            *by,
            f"threshold AS {role}_score",
            f"array(tp - bad / 2, good_total - fp + good / 2) AS {role}",
        )
        paired = join_groups(paired, placements, [*by, f"{role}_score"])

    def build_variance_expr(outcome: int) -> str:
        difference = (
            f"IF(outcome = {outcome}, champion[{outcome}] - baseline[{outcome}], NULL)"
        )
        return f"count_if(outcome = {outcome}) * var_samp({difference})"

    totals = paired.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(outcome) AS defaulters"),
        *(F.expr(f"sum(outcome * {role}[1]) AS {role}") for role in _MODEL_ROLES),
        F.expr(" + ".join(map(build_variance_expr, (0, 1)))).alias("variance"),
    )
    pair_count = "IF(least(defaulters, n - defaulters) >= 2, double(defaulters) * (n - defaulters), NULL)"
    return totals.selectExpr(
        *by,
        "n",
        "defaulters",
        *(f"{role} / {pair_count} AS {role}_auc" for role in _MODEL_ROLES),
        f"(champion - baseline) / {pair_count} AS lift",
        f"sqrt(variance) / {pair_count} AS std_error",
    ).withColumns(
        {
            "significant": F.expr(
                f"(abs(lift) > {sql.double(Z_CRITICAL)} * std_error) IS TRUE"
            ),
            "justified": F.expr(f"(lift >= {sql.double(MIN_REQUIRED_LIFT)}) IS TRUE"),
        }
    )
