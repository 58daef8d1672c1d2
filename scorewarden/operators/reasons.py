"""Feature-level adverse-action reasons and their counterfactual validation."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.functions import sqltext as sql
from scorewarden.operators.attribution import get_top_positive_attributions
from scorewarden.operators.cleaning import FillValues
from scorewarden.operators.frames import (
    create_parameter_table,
    add_derived_columns,
    add_large_expression,
)
from scorewarden.operators.metrics import DECISION_THRESHOLD
from scorewarden.operators.terms import parse_factors
from scorewarden.operators.trees import TreeEnsemble

# A decrease in log-odds within this tolerance is treated as no change.
_EPSILON = 1e-9


def get_feature_reasons(
    shap_df: DataFrame, ensemble: TreeEnsemble, features: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` score-increasing features per ``shap_values`` row, with ``place`` and ``attribution``.

    A term's attribution is split equally among its factors. A missing indicator's share is assigned to its feature.
    Shares of non-feature factors, such as the segment's weight of evidence, are dropped. Ties are broken by the
    order of ``features``.
    """
    shares = {name: [sql.double(0)] for name in features}
    for position, term in enumerate(ensemble.terms):
        for factor in (factors := parse_factors(term)):
            shares.get(factor.removesuffix("_missing"), []).append(
                f"attributions[{position}] * {1 / len(factors)}D"
            )
    by_feature = add_large_expression(
        shap_df, "attributions", sql.array(map(" + ".join, shares.values()))
    )
    return get_top_positive_attributions(by_feature, features, top_n).withColumnRenamed(
        "term", "feature"
    )


def score_counterfactuals(
    reasons: DataFrame,
    model: Callable[[DataFrame], DataFrame],
    inputs: Sequence[str],
    fill_values: FillValues,
) -> DataFrame:
    """Rescore each reason's row with its ``feature`` set to the fill value and its missing indicator set to 0.

    ``reasons`` must contain the ``inputs`` and the original ``log_odds`` and ``tree_score``, which ``model``
    recomputes. Adds ``new_score``, ``confirmed`` (the score decreased) and ``cleared`` (default is no longer
    predicted).
    """

    def rescore(df: DataFrame) -> DataFrame:
        replacements = {
            name: 0.0 if name.endswith("_missing") else fill_values[name]
            for name in inputs
        }
        is_cited = {
            name: F.col("feature") == name.removesuffix("_missing") for name in inputs
        }
        return model(
            df.withColumns(
                {
                    x: F.when(is_cited[x], replacements[x]).otherwise(F.col(x))
                    for x in inputs
                }
            )
        )

    rescored = add_derived_columns(
        reasons, rescore, new_log_odds=F.col("log_odds"), new_score=F.col("tree_score")
    )
    is_confirmed = F.col("log_odds") - F.col("new_log_odds") > _EPSILON
    return rescored.withColumns(
        {"confirmed": is_confirmed, "cleared": F.col("new_score") < DECISION_THRESHOLD}
    )


def summarize_reasons(
    counterfactuals: DataFrame, features: Sequence[str], top_n: int
) -> DataFrame:
    """Compute ``cited``, ``confirmed`` and ``cleared`` counts and the score's ``mean_drop`` per feature and rank."""
    summary = counterfactuals.groupBy("feature", "place").agg(
        F.expr("count(*) AS cited"),
        F.expr("count_if(confirmed) AS confirmed"),
        F.expr("count_if(cleared) AS cleared"),
        F.expr("avg(tree_score - new_score) AS mean_drop"),
    )
    grid_rows = [(name, rank) for name in features for rank in range(1, top_n + 1)]
    grid = create_parameter_table(
        counterfactuals.sparkSession, grid_rows, "feature string, place int"
    )
    return grid.join(summary, ["feature", "place"], "left").fillna(
        0, ["cited", "confirmed", "cleared"]
    )
