"""Stress test a segmented model by shocking several features of every row at once.

A shock affects a score directly through the features, and indirectly by migrating the row to another segment, which
may have a lower weight of evidence (WOE). The segment effect can outweigh the direct effect, so a borrower who is
worse off can score as less risky. Rescoring the shocked row with its original segment's WOE separates the two effects.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.functions import sqltext as sql
from scorewarden.functions.numeric import lookup, sigmoid
from scorewarden.operators.frames import add_derived_columns
from scorewarden.operators.metrics import DECISION_THRESHOLD

Step = Callable[[DataFrame], DataFrame]

# Tolerance within which log-odds are treated as unchanged.
_EPSILON = 1e-9


class Shock(NamedTuple):
    """An adjustment to a raw feature: ``value * factor + shift``. NULL values stay NULL."""

    factor: float = 1.0
    shift: float = 0.0


Scenarios = Mapping[str, Mapping[str, Shock]]

# Illustrative downturns with lower income and higher debt ratio and utilization. "severe" also adds a late payment.
DOWNTURN_SCENARIOS: Scenarios = {
    "mild": {"income": Shock(0.9), "debt_ratio": Shock(1.1), "utilization": Shock(1.1)},
    "adverse": {
        "income": Shock(0.8),
        "debt_ratio": Shock(1.25),
        "utilization": Shock(1.25, 0.05),
    },
    "severe": {
        "income": Shock(0.65),
        "debt_ratio": Shock(1.5),
        "utilization": Shock(1.5, 0.1),
        "late_30_59": Shock(shift=1),
    },
}


def compute_stressed_log_odds(
    df: DataFrame,
    segmenter: Step,
    model: Step,
    scenarios: Scenarios = DOWNTURN_SCENARIOS,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the original and stressed segments and three log-odds per raw row and ``scenario``, without a shuffle.

    The log-odds are ``calm`` (no shocks), ``stressed`` (shocked) and ``held`` (shocked, in the original segment).
    ``segmenter`` preprocesses raw rows and adds ``segment_id`` and ``woe``; ``model`` then adds ``log_odds``.
    """
    if not scenarios:
        raise ValueError("a stress test needs at least one scenario")
    base_cols = {
        "from_segment": F.col("segment_id"),
        "calm_woe": F.col("woe"),
        "calm": F.col("log_odds"),
    }
    base_df = add_derived_columns(
        df, lambda raw_df: model(segmenter(raw_df)), **base_cols
    )
    scenario_df = base_df.withColumn("scenario", F.explode(F.lit(list(scenarios))))
    shocked_df = scenario_df.withColumns(
        {
            name: _apply_shocks(name, scenarios)
            for shocks in scenarios.values()
            for name in shocks
        }
    )
    stressed_df = model(segmenter(shocked_df)).withColumnRenamed("log_odds", "stressed")
    return model(stressed_df.withColumn("woe", F.col("calm_woe"))).selectExpr(
        *map(sql.quoted, keep_cols),
        "scenario",
        "from_segment",
        "segment_id AS to_segment",
        "calm",
        "log_odds AS held",
        "stressed",
    )


def build_migration_table(stressed_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``compute_stressed_log_odds`` output by scenario and segment transition, including unchanged segments.

    ``direct_effect`` and ``segment_effect`` sum to the mean change in log-odds. ``wrong_way`` counts rows whose score
    decreases, and ``wrong_by_segment`` counts the subset whose score would not have decreased in the original segment.
    """
    base, fixed_segment, stressed = map(F.col, ("calm", "held", "stressed"))
    was_declined, is_declined = (
        sigmoid(log_odds) >= DECISION_THRESHOLD for log_odds in (base, stressed)
    )
    score_decreased = stressed - base < -_EPSILON
    return stressed_df.groupBy(*by, "scenario", "from_segment", "to_segment").agg(
        F.count("*").alias("n"),
        F.avg(sigmoid(base)).alias("calm_score"),
        F.avg(sigmoid(stressed)).alias("stressed_score"),
        F.avg(fixed_segment - base).alias("direct_effect"),
        F.avg(stressed - fixed_segment).alias("segment_effect"),
        F.count_if(is_declined & ~was_declined).alias("newly_declined"),
        F.count_if(was_declined & ~is_declined).alias("newly_approved"),
        F.count_if(score_decreased).alias("wrong_way"),
        F.count_if(score_decreased & (fixed_segment - base >= -_EPSILON)).alias(
            "wrong_by_segment"
        ),
    )


def _apply_shocks(feature: str, scenarios: Scenarios) -> Column:
    shock_by_scenario = {
        name: shocks.get(feature, Shock()) for name, shocks in scenarios.items()
    }
    factor = lookup(
        "scenario",
        {name: float(shock.factor) for name, shock in shock_by_scenario.items()},
    )
    shift = lookup(
        "scenario",
        {name: float(shock.shift) for name, shock in shock_by_scenario.items()},
    )
    return F.col(sql.quoted(feature)) * factor + shift
