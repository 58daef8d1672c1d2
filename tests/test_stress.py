"""Tests for stress scenarios, using a model small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F
from pytest import approx

from scorewarden.operators.stress import (
    Shock,
    build_migration_table,
    compute_stressed_log_odds,
)
from tests.support import create_df_from_columns

SCENARIOS = {"doubled": {"debt": Shock(2, 1)}, "unchanged": {}}


def segment(rows):
    """Fill null debt with 0, cap it at 8 and assign segments. The high-debt segment deliberately has lower risk."""
    prepared_df = rows.withColumn("debt", F.expr("least(coalesce(debt, 0D), 8D)"))
    return prepared_df.withColumns(
        {"segment_id": F.expr("int(debt > 4)"), "woe": F.expr("IF(debt > 4, -5D, 0D)")}
    )


def model(rows):
    return rows.withColumn("log_odds", F.expr("debt + woe - 1.5"))


@pytest.fixture
def rows(spark):
    return create_df_from_columns(spark, key=range(4), debt=[1.0, 2.0, 7.0, None])


def test_shocks_precede_capping_and_imputation_and_held_score_uses_original_segment(
    rows,
):
    result_df = (
        compute_stressed_log_odds(rows, segment, model, SCENARIOS, ["key"])
        .filter("scenario = 'doubled'")
        .drop("scenario")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 0, 0, -0.5, 1.5, 1.5),
        (1, 0, 1, 0.5, 3.5, -1.5),
        (2, 1, 1, 0.5, 1.5, 1.5),
        (3, 0, 0, -1.5, -1.5, -1.5),
    ]


def test_approval_after_adverse_shock_is_attributed_to_segment_migration(rows):
    migration_df = build_migration_table(
        compute_stressed_log_odds(rows, segment, model, SCENARIOS)
    )
    migrations = {row[:3]: row for row in migration_df.collect()}
    assert {key: (row.n, *row[-4:]) for key, row in migrations.items()} == {
        ("doubled", 0, 0): (2, 1, 0, 0, 0),
        ("doubled", 0, 1): (1, 0, 1, 1, 1),
        ("doubled", 1, 1): (1, 0, 0, 0, 0),
        ("unchanged", 0, 0): (3, 0, 0, 0, 0),
        ("unchanged", 1, 1): (1, 0, 0, 0, 0),
    }
    migrated_row = migrations["doubled", 0, 1]
    assert (migrated_row.direct_effect, migrated_row.segment_effect) == approx((3, -5))


def test_empty_input_returns_no_rows_and_empty_scenarios_raise(rows):
    assert build_migration_table(
        compute_stressed_log_odds(rows.limit(0), segment, model, SCENARIOS)
    ).isEmpty()
    with pytest.raises(ValueError, match="at least one scenario"):
        compute_stressed_log_odds(rows, segment, model, {})
