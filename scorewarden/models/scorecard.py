"""The auditable challenger: a points scorecard on monotone bins.

The baseline's logistic regression is fitted on each feature's weight of evidence (WoE) and converted to a points
table. A row's total is the base points plus the points for each of its bins, so it can be verified by hand.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions import sqltext as sql
from scorewarden.functions.numeric import lookup
from scorewarden.models.logistic import MAX_ITERATIONS, C
from scorewarden.operators.frames import (
    checkpoint,
    collect_at_most,
    create_parameter_table,
    add_large_expression,
)

MAX_SCORECARD_ROWS = 10_000

# Scorecard metadata rows, which have no bin: the base points and the two scaling parameters.
BASE = "base_points"
EVEN_ODDS = "points_at_even_odds"
HALVED_ODDS = "points_to_halve_the_odds"
SCHEMA = "feature string, bin_no int, bin_low double, bin_high double, woe double, points double"

# MLlib's default tolerance stops about 1e-3 away from the optimal coefficients.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PointScale:
    """Scorecard scaling: the points at even odds of default, and the additional points that halve those odds."""

    even_odds: float = 600.0
    halved_odds: float = 20.0


def fit_scorecard(
    df: DataFrame, bins: DataFrame, scale: PointScale = PointScale()
) -> DataFrame:
    """Fit a scorecard on labelled rows and bins from ``fit_monotone_bins``. It is empty unless both classes occur.

    Rows in the same bins are pre-aggregated into counts, so the regression iterates over far fewer rows.
    """
    bin_rows = collect_at_most(
        bins.select("feature", "bin_no", "bin_low", "bin_high", "woe"),
        MAX_SCORECARD_ROWS,
    )
    class_counts = dict(df.groupBy(LABEL).count().collect())
    if len(class_counts) < 2:
        return create_parameter_table(df.sparkSession, [], SCHEMA)
    woe_exprs = _build_bin_lookup_exprs(bin_rows, "woe")
    n_rows = sum(class_counts.values())
    weight = F.col("count") * lookup(
        LABEL, {label: n_rows / (2 * n) for label, n in class_counts.items()}
    )
    woe_counts = (
        add_large_expression(df, "evidence", sql.array(woe_exprs.values()))
        .groupBy("evidence", LABEL)
        .count()
    )
    model = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        family="binomial",
        regParam=1 / (C * n_rows),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(
        checkpoint(woe_counts).select(
            array_to_vector("evidence").alias("features"), LABEL, weight.alias("weight")
        )
    )

    scale_factor = -scale.halved_odds / log(2)
    coefs = dict(zip(woe_exprs, model.coefficients.toArray().tolist()))
    base_points = scale.even_odds + scale_factor * model.intercept
    metadata = {
        BASE: base_points,
        EVEN_ODDS: scale.even_odds,
        HALVED_ODDS: scale.halved_odds,
    }
    scorecard_rows = [
        (name, None, None, None, None, points) for name, points in metadata.items()
    ]
    scorecard_rows += [
        (*row, scale_factor * coefs[row.feature] * row.woe) for row in bin_rows
    ]
    return create_parameter_table(df.sparkSession, scorecard_rows, SCHEMA)


def apply_scorecard(df: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add ``points`` and the probability of default ``score``. Return no rows if the scorecard is empty."""
    scorecard_rows = collect_at_most(scorecard, MAX_SCORECARD_ROWS)
    if not scorecard_rows:
        return df.limit(0).withColumns(
            dict.fromkeys(("points", "score"), F.lit(None).cast("double"))
        )
    meta = {row.feature: row.points for row in scorecard_rows if row.bin_no is None}
    points_exprs = _build_bin_lookup_exprs(
        [row for row in scorecard_rows if row.bin_no is not None], "points"
    ).values()
    scored = add_large_expression(
        df, "points", " + ".join([sql.double(meta[BASE]), *points_exprs])
    )
    return scored.withColumn(
        "score",
        1 / (1 + F.pow(2.0, (F.col("points") - meta[EVEN_ODDS]) / meta[HALVED_ODDS])),
    )


def _build_bin_lookup_exprs(
    bin_rows: Sequence[Row], value_col: str
) -> Mapping[str, str]:
    """Build a SQL CASE expression per feature that returns the matching bin's ``value_col``, or 0 if none matches."""
    cases: dict[str, list[str]] = {}
    for row in sorted(bin_rows, key=lambda row: (row.feature, row.bin_no)):
        bound_check = (
            "IS NOT NULL" if row.bin_high is None else f"<= {sql.double(row.bin_high)}"
        )
        condition = (
            f"{sql.present(row.feature)} {bound_check if row.bin_no else 'IS NULL'}"
        )
        cases.setdefault(row.feature, []).append(
            f"WHEN {condition} THEN {sql.double(row[value_col])}"
        )
    return {
        feature: f"CASE {' '.join(clauses)} ELSE 0D END"
        for feature, clauses in cases.items()
    }
