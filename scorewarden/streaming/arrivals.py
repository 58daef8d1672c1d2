"""Row-level streaming jobs for file ingestion and application scoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.features import FEATURES, LABEL
from scorewarden.models.release import Release
from scorewarden.operators.frames import cached
from scorewarden.session import run_concurrently
from scorewarden.sources.batches import AppendTable, UpsertTable, merge_by_sum
from scorewarden.sources.csv_files import parse_borrower_lines, split_parsed_lines
from scorewarden.sources.feeds import FILES_PER_BATCH
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables
from scorewarden.streaming.micro_batches import (
    create_day_indexed_table,
    catch_up,
    filter_unseen_rows,
)

_FILE_COUNT_CONDITIONS = {
    "accepted_lines": "accepted",
    "rejected_lines": "NOT accepted",
    "defaulters": f"{LABEL} = 1",
    "missing_income": "accepted AND income IS NULL",
}
_SCORE_SCHEMA = """
    application_id bigint, applied_at timestamp, segment_id bigint, tree_score double,
    predicted_default int"""


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate incoming CSV lines and maintain running counts per file.

    Appends to the ``labelled``, ``unlabelled`` and ``quarantine`` tables.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.of_resumable_job(tables, "stream_file_intake", output_dir)
    schema = ", ".join(
        ["file_name string", *(f"{name} bigint" for name in _FILE_COUNT_CONDITIONS)]
    )
    file_counts = UpsertTable(
        outputs, "file_tallies", schema, merge_by_sum("file_name"), snapshot_every=32
    )
    count_exprs = [
        f"count_if(line_no > 1 AND {condition}) AS {name}"
        for name, condition in _FILE_COUNT_CONDITIONS.items()
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_borrower_lines(batch_df)) as parsed_df:
            file_counts.upsert(
                batch_id, parsed_df.groupBy("file_name").agg(*map(F.expr, count_exprs))
            )
            append_actions = (
                partial(
                    AppendTable(outputs, name, df.schema.toDDL()).append, batch_id, df
                )
                for name, df in split_parsed_lines(
                    parsed_df.filter("line_no > 1")
                ).items()
            )
            run_concurrently(spark, *append_actions)

    catch_up(tables.stream("borrower_files", files_per_batch), outputs, process_batch)
    return file_counts.read()


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    release_dir: str | None = None,
) -> DataFrame:
    """Deduplicate incoming applications, score them with the stored tree model and append to ``scores``."""
    tables = Tables(spark, data_dir)
    release = Release.current(tables, release_dir)
    outputs = Outputs.of_resumable_job(tables, "stream_score_applications", output_dir)
    scores = create_day_indexed_table(
        outputs, "scores", _SCORE_SCHEMA, "application_id", "applied_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores.append(
            batch_id,
            release.with_tree_score(filter_unseen_rows(batch_df, batch_id, scores)),
        )

    stream = tables.stream("applications", files_per_batch)
    catch_up(
        stream.select("application_id", "applied_at", *FEATURES), outputs, process_batch
    )
    return scores.read()
