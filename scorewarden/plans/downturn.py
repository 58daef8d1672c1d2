"""Job that stress tests a model release under economic downturn scenarios."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorewarden.features import FEATURES
from scorewarden.models.release import Release
from scorewarden.operators.frames import spread
from scorewarden.operators.stress import (
    build_migration_table,
    compute_stressed_log_odds,
)
from scorewarden.operators.trees import with_log_odds
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables


def stress_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Report borrower segment migration under three downturn scenarios, including migrations that mask risk.

    Writes the ``stress_migration`` report. For custom scenarios, call ``compute_stressed_log_odds`` directly.
    """
    tables = Tables(spark, data_dir)
    release = Release.current(tables, release_dir)
    outputs = Outputs.of_job(tables, "stress_migration", output_dir)
    borrowers_df = spread(
        tables.borrowers().select("borrower_id", *FEATURES), "borrower_id"
    )
    stressed_df = compute_stressed_log_odds(
        borrowers_df,
        release.segmented,
        partial(with_log_odds, ensemble=release.ensemble),
    )
    return outputs.report(
        "stress_migration",
        build_migration_table(stressed_df),
        "scenario",
        "from_segment",
        "to_segment",
    )
