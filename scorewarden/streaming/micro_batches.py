"""Utilities for micro-batch stream processing with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from scorewarden.functions.periods import to_utc_date
from scorewarden.sources.batches import IndexedTable, UpsertTable, merge_by_max
from scorewarden.sources.outputs import Outputs

# RocksDB keeps state on executor disks instead of the heap. With changelog checkpointing, each batch writes only
# its changes to shared storage, from which another executor can restore the state.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SNAPSHOT_EVERY = 16

_settings_lock = threading.Lock()


def catch_up(
    stream: DataFrame, outputs: Outputs, take_in: Callable[[DataFrame, int], None]
) -> list[StreamingQueryProgress]:
    """Process all available data, calling ``take_in`` with each micro-batch's new or updated rows and its ID.

    After a failure, Spark replays the same rows with the same batch ID. Returns the query's recent progress reports.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(take_in)
        .trigger(availableNow=True)
    )
    with _apply_state_settings(outputs.spark):
        query = writer.option("checkpointLocation", outputs.path("progress")).start()
    try:
        query.awaitTermination()
        return query.recentProgress
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``. State never expires, because a watermark would let late duplicates through.

    Spark shuffles every row to the state store, so each Arrow batch is deduplicated first. This keeps a
    heavily duplicated key from skewing the shuffle and overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(np.unique(batch[key], return_index=True)[1]) for batch in batches
        )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def aggregate_deduplicated(
    stream: DataFrame,
    outputs: Outputs,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    name: str,
    by: list[str],
) -> DataFrame:
    """Deduplicate and aggregate the stream, upsert the totals into the table ``name``, and return its contents.

    ``aggregate`` is a streaming aggregation grouped on ``by``. Each batch reads and writes only the totals it
    changes, regardless of history size. Counts never decrease, so the maximum stored value is the latest.
    """
    totals_df = aggregate(deduplicate_stream(stream, key))
    table = UpsertTable(
        outputs, name, totals_df.schema.toDDL(), merge_by_max(*by), SNAPSHOT_EVERY
    )
    catch_up(
        totals_df, outputs, lambda batch_df, batch_id: table.upsert(batch_id, batch_df)
    )
    return table.read()


def create_day_indexed_table(
    outputs: Outputs, name: str, schema: str, key: str, event_time: str
) -> IndexedTable:
    """Create a table indexed by UTC event date.

    Duplicates share an event time, so each batch only needs to look up the dates it contains.
    """
    return IndexedTable(
        outputs, name, schema, key, F.unix_date(to_utc_date(event_time))
    )


def filter_unseen_rows(
    rows: DataFrame, batch_id: int, history: IndexedTable
) -> DataFrame:
    """Return the distinct rows whose key was not written to ``history`` by an earlier batch."""
    return rows.distinct().join(
        history.matching(rows, before=batch_id), history.key, "left_anti"
    )


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` not set on the session, so a query can copy them at startup."""
    with _settings_lock:
        missing_settings = STATE_SETTINGS.keys() - spark.conf.getAll.keys()
        for name in missing_settings:
            spark.conf.set(name, STATE_SETTINGS[name])
        try:
            yield
        finally:
            for name in missing_settings:
                spark.conf.unset(name)
