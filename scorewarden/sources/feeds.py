"""Incremental feed ingestion across runs, regardless of file arrival order."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.functions import sqltext as sql
from scorewarden.operators.frames import checkpoint
from scorewarden.sources.batches import UpsertTable
from scorewarden.sources.outputs import Outputs
from scorewarden.sources.tables import Tables

FILES_PER_BATCH = 10_000

_FILE_METADATA_SCHEMA = (
    "file_path string, file_size bigint, file_modification_time timestamp"
)


def iter_pending_batches(
    tables: Tables, feed: str, outputs: Outputs, until: datetime | None, batches: int
) -> Iterator[DataFrame]:
    """Yield the rows received up to ``until``, in at most ``batches`` time windows per group of unconsumed files.

    A file is recorded in ``consumed_files`` only after the caller has processed all its rows. It is
    reread after an interruption, while it has rows later than ``until``, or if it is rewritten. Delivery
    is at-least-once, so the caller must ignore rows it has already processed.
    """
    consumed = UpsertTable(
        outputs,
        "consumed_files",
        _FILE_METADATA_SCHEMA,
        lambda df: df.distinct(),
        snapshot_every=8,
    )
    pending_df = checkpoint(
        tables.files(feed).select(consumed.columns).subtract(consumed.read())
    )
    last_path = ""
    while (
        files := pending_df.filter(F.col("file_path") > last_path)
        .orderBy("file_path")
        .take(FILES_PER_BATCH)
    ):
        last_path = files[-1].file_path
        path_filter = (
            f"file_path IN ({', '.join(sql.string(file.file_path) for file in files)})"
        )
        rows = tables.read(feed).filter(f"_metadata.{path_filter}")
        within_cutoff = F.lit(True) if until is None else F.col("received_at") <= until
        yield from _split_by_arrival_time(rows.filter(within_cutoff), batches)
        incomplete_df = (
            rows.filter(~within_cutoff).select("_metadata.file_path").distinct()
        )
        consumed.upsert(
            consumed.next_batch(),
            pending_df.filter(path_filter).join(
                incomplete_df, "file_path", "left_anti"
            ),
        )


def _split_by_arrival_time(rows: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split the rows into equal-width ``received_at`` windows."""
    min_micros, max_micros = rows.agg(
        *(F.unix_micros(agg("received_at")) for agg in (F.min, F.max))
    ).first()
    if min_micros is not None:
        bounds = sorted(
            {
                min_micros - 1,
                *(
                    min_micros + (max_micros - min_micros) * k // batches
                    for k in range(1, batches + 1)
                ),
            }
        )
        for lower, upper in zip(bounds, bounds[1:]):
            yield rows.filter(
                f"received_at BETWEEN timestamp_micros({lower + 1}) AND timestamp_micros({upper})"
            )
