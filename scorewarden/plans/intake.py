"""Jobs for data ingestion, export and feed integrity checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import LABEL
from scorewarden.functions.periods import is_late_arrival, month_start
from scorewarden.operators.frames import checkpoint, spread
from scorewarden.operators.outcomes import LATEST_REPORT_SCHEMA, latest_reports
from scorewarden.sources.batches import UpsertTable
from scorewarden.sources.csv_files import (
    BORROWER_COLUMNS,
    parse_borrower_lines,
    read_evidence,
    split_parsed_lines,
    write_evidence,
)
from scorewarden.sources.feeds import iter_pending_batches
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import VALID_SCORE_FILTER, Tables


def load_borrower_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into typed rows and quarantine malformed lines.

    Writes the ``labelled``, ``unlabelled`` and ``quarantine`` tables.
    """
    tables = Tables(spark, data_dir)
    lines = spread(tables.read("borrower_files").filter("line_no > 1"), "line_id")
    parsed = checkpoint(parse_borrower_lines(lines))
    Outputs.of_job(tables, "load_borrower_files", output_dir).tables(
        **split_parsed_lines(parsed)
    )
    return parsed.select("line_id", "labelled", "accepted", "reason", *BORROWER_COLUMNS)


def merge_outcome_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: datetime | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert the latest bureau report per application, including corrections and withdrawals.

    Files received by ``until`` and not yet processed by earlier runs in ``output_dir`` are merged into
    the ``labels`` table. ``batches`` sets the number of batches. The merge is idempotent, so
    reprocessing a report has no effect.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_resumable_job(tables, "merge_outcome_reports", output_dir)
    labels = UpsertTable(
        outputs, "labels", LATEST_REPORT_SCHEMA, latest_reports, snapshot_every=8
    )
    for reports in iter_pending_batches(
        tables, "outcome_reports", outputs, until, batches
    ):
        labels.upsert(labels.next_batch(), reports)
    return labels.read()


def export_decision_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the deduplicated decision log as CSV for examiners, then read the export back and return it."""
    tables = Tables(spark, data_dir)
    path = Outputs.of_job(tables, "export_decision_evidence", output_dir).path(
        "credit_decisions"
    )
    decisions = tables.read("credit_decisions").distinct()
    write_evidence(decisions, path)
    return read_evidence(spark, path, decisions.schema)


def score_feed_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, invalid scores, late arrivals, unknown applications and labels per model and month."""
    tables = Tables(spark, data_dir)
    score_counts = (
        tables.read("score_log")
        .groupBy(
            "application_id",
            "model_id",
            month_start("scored_at").alias("month_start"),
            F.expr(f"({VALID_SCORE_FILTER}) IS NOT TRUE").alias("invalid"),
            is_late_arrival("scored_at", "received_at").alias("late"),
        )
        .count()
    )
    known_applications = tables.applications().withColumn("known", F.lit(True))
    return (
        score_counts.join(known_applications, "application_id", "left")
        .join(tables.labels(), "application_id", "left")
        .groupBy("model_id", "month_start")
        .agg(
            F.sum("count").alias("delivered"),
            F.count("*").alias("n"),
            F.count_if("invalid").alias("invalid_scores"),
            F.count_if("late").alias("late_rows"),
            F.count_if(F.col("known").isNull()).alias("unknown_applications"),
            F.count(LABEL).alias("n_labelled"),
        )
    )
