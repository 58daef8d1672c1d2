"""Incremental Parquet tables, written in numbered batches so jobs can recover from a failure at any point.

Each batch writes to its own ``batch=<id>`` directory and is committed only once Spark has written the
``_SUCCESS`` marker. A retried batch overwrites its directory and reads only earlier batches, so retries
are idempotent: no rows are lost or duplicated.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.operators.frames import broadcast_if_small, checkpoint
from scorewarden.sources.outputs import Outputs

# Reduces rows to one per key. Must be associative: merging incrementally must match merging all at once.
MergeFunction = Callable[[DataFrame], DataFrame]

# Some clusters disable the _SUCCESS marker, without which no batch would be treated as committed.
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# With more partition values than this, planning the IN filter costs more than predicate pushdown saves.
_MAX_PUSHED_PARTS = 1000


class AppendTable:
    """An append-only table partitioned by batch, readable by any Parquet reader."""

    def __init__(self, outputs: Outputs, name: str, schema: str):
        self._spark = outputs.spark
        self.path = outputs.path(name)
        self._schema = schema
        self._empty = self._spark.createDataFrame([], schema).limit(0)
        self.columns, self._path = (
            self._empty.columns,
            self._spark._jvm.org.apache.hadoop.fs.Path,
        )
        self._storage = self._path(self.path).getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        )

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self.newest_first(before))

    def newest_first(self, before: int | None = None, after: int = -1) -> Iterator[int]:
        """Yield the committed batch IDs in descending order, checking each commit marker lazily."""
        jvm = self._spark._jvm
        if not self._storage.exists(self._path(self.path)):
            return
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._storage.listStatus(self._path(self.path))
        )
        listing = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        for batch_id in sorted(
            map(int, re.findall(r"/batch=(\d+)[,}]", listing)), reverse=True
        ):
            if (
                after < batch_id
                and (before is None or batch_id < before)
                and self.has(batch_id)
            ):
                yield batch_id

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._storage.exists(self._path(f"{self._folder(batch_id)}/_SUCCESS"))

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch and return a DataFrame backed by the written files."""
        writer = (
            rows.select(self.columns)
            .write.mode("overwrite")
            .option(_SUCCESS_MARKER_SETTING, True)
        )
        writer.parquet(self._folder(batch_id))
        return self.read_batches([batch_id])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        return self.read_batches(self.batches(before))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches."""
        if not batch_ids:
            return self._empty
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder, batch_ids)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key.

    Every ``snapshot_every``-th batch writes the full merged table under ``snapshots``. The batches
    in between write only their own rows under ``changes``, which avoids rewriting a large table for
    every small batch. Old snapshots are retained as point-in-time history.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        schema: str,
        merge: MergeFunction,
        snapshot_every: int = 1,
    ):
        self._snapshots = AppendTable(outputs, f"{name}/snapshots", schema)
        self._changes = AppendTable(outputs, f"{name}/changes", schema)
        self._merge = merge
        self._snapshot_every = snapshot_every
        self.columns = self._changes.columns

    def last_batch(self) -> int | None:
        """Return the ID of the last merged batch, or ``None`` if there is none."""
        snapshot_ids, change_ids = self._parts(before=None)
        return max([*snapshot_ids, *change_ids], default=None)

    def next_batch(self) -> int:
        """Return the ID to use for the next batch."""
        last_batch_id = self.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Merge a batch into the table. Batches must arrive in ascending ID order and may be retried."""
        snapshot_ids, change_ids = self._parts(before=batch_id)
        rows = rows.select(self.columns)
        if len(change_ids) + 1 < self._snapshot_every:
            self._changes.append(batch_id, self._merge(rows))
        else:
            self._snapshots.append(
                batch_id,
                self._merge(self._stored(snapshot_ids, change_ids).union(rows)),
            )

    def replace(self, condition: Column, rows: DataFrame) -> None:
        """Atomically replace all records matching ``condition`` with ``rows``."""
        retained_df = self.read().filter(~condition)
        self._snapshots.append(
            self.next_batch(), self._merge(retained_df.union(rows.select(self.columns)))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current merged table, or its state prior to the batch ID ``before``."""
        snapshot_ids, change_ids = self._parts(before)
        stored_df = self._stored(snapshot_ids, change_ids)
        return self._merge(stored_df) if change_ids else stored_df

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the subsequent changes.

        Streaming batch IDs are contiguous, so probing backwards finds them without listing the full history.
        """
        if before is not None:
            change_ids = list(takewhile(self._changes.has, range(before - 1, -1, -1)))
            snapshot_id = before - 1 - len(change_ids)
            if snapshot_id < 0 or self._snapshots.has(snapshot_id):
                return [snapshot_id] if snapshot_id >= 0 else [], change_ids
        snapshot_ids = list(islice(self._snapshots.newest_first(before), 1))
        return snapshot_ids, list(self._changes.newest_first(before, *snapshot_ids))

    def _stored(self, snapshot_ids: list[int], change_ids: list[int]) -> DataFrame:
        return self._snapshots.read_batches(snapshot_ids).union(
            self._changes.read_batches(change_ids)
        )


class IndexedTable:
    """An ``AppendTable`` with an index for key lookups that avoid a full table scan.

    ``part`` assigns each row an integer logical partition, such as its event day. Rows with the same
    ``key`` must share a partition. A small index maps partitions to batches, so a lookup reads only the
    relevant batches. Their files are sorted by partition, so Parquet statistics can skip the other rows.
    """

    def __init__(
        self, outputs: Outputs, name: str, schema: str, key: str, part: Column
    ):
        self._rows = AppendTable(outputs, name, f"{schema}, part int")
        self._index = UpsertTable(
            outputs,
            f"{name}_index",
            "part int, held_by bigint",
            lambda rows: rows,
            snapshot_every=8,
        )
        self.key, self.columns, self._part = (
            key,
            self._rows.columns[:-1],
            part.cast("int"),
        )

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write and index a batch, and return a DataFrame backed by the written files."""
        written_df = self._rows.append(
            batch_id, rows.withColumn("part", self._part).sortWithinPartitions("part")
        )
        self._index.upsert(
            batch_id,
            written_df.select(
                "part", F.lit(batch_id).cast("long").alias("held_by")
            ).distinct(),
        )
        return written_df.drop("part")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._rows.read().drop("part")

    def matching(self, rows: DataFrame, before: int) -> DataFrame:
        """Return the records from earlier batches whose key is in ``rows``, checkpointed to avoid recomputation."""
        if before == 0:
            return self._rows.read_batches([]).drop("part")
        index_df = checkpoint(
            self._index.read(before).join(
                rows.select(self._part.alias("part")).distinct(), "part"
            )
        )
        history_df = self._rows.read_batches(
            [row.held_by for row in index_df.select("held_by").distinct().collect()]
        )
        partitions = [
            row.part
            for row in index_df.select("part").distinct().take(_MAX_PUSHED_PARTS + 1)
        ]
        if len(partitions) <= _MAX_PUSHED_PARTS:
            history_df = history_df.filter(F.col("part").isin(partitions))
        keys_df = broadcast_if_small(rows.select(self.key).distinct())
        return checkpoint(
            history_df.join(keys_df, self.key, "left_semi").select(self.columns)
        )


def merge_by_sum(*keys: str) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums every other column."""
    return _merge_by_aggregate(F.sum, keys)


def merge_by_max(*keys: str) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and takes the maximum of every other column."""
    return _merge_by_aggregate(F.max, keys)


def _merge_by_aggregate(
    aggregate: Callable[[str], Column], keys: Sequence[str]
) -> MergeFunction:
    return lambda rows: rows.groupBy(*keys).agg(
        *(aggregate(c).alias(c) for c in rows.columns if c not in keys)
    )


def frozen(
    outputs: Outputs, name: str, schema: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a write-once table, computing and writing it on first use."""
    table = AppendTable(outputs, name, schema)
    return table.read() if table.batches() else table.append(0, compute())
