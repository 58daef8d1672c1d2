"""Helpers for reading corpus tables, sampling labelled documents and writing intermediate tables to shared storage."""

import gc
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.operators.frames import broadcast_if_small, checkpoint, join_lookup
from scorewarden.session import shared_folder

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

MAX_LABELLED = 200_000
_NARROW_ROWS_PER_TASK = 250_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Counted(NamedTuple):
    """A checkpointed DataFrame of narrow rows, such as ids or edges, with its row count."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Counted":
        """Checkpoint and count ``rows``. Coalesce small partitions, as there may be far fewer rows than documents."""
        rows = checkpoint(rows)
        row_count = rows.count()
        return cls(rows.coalesce(row_count // _NARROW_ROWS_PER_TASK + 1), row_count)

    def to_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small."""
        return broadcast_if_small(self.rows, self.size)

    def attach_to(
        self, rows: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to this table on ``join_key``, which must be non-NULL and may be heavily skewed in ``rows``."""
        return join_lookup(rows, self.rows, [join_key], how, self.size, DataFrame.join)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus texts and their metadata."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annotator labels, which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read vectors keyed by ``vec_id``. The ``embedding`` element type (float or double) is inferred from the files."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_docs: int = MAX_LABELLED
) -> DataFrame:
    """Return the ``text`` and ``label`` of up to ``max_docs`` labelled documents, sampled by a hash of ``doc_id``.

    The limit keeps the labels small enough to broadcast, which avoids shuffling the texts. NULL ids and labels
    are ignored, and a document with multiple labels gets the highest.
    """
    valid_labels = labels.select("doc_id", F.col(label_column).alias("label")).dropna()
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_docs
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path in shared storage. Its contents are deleted when the application exits."""
    location, _ = _create_temp_dir(spark, name)
    return f"{location}/{name}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a temporary directory in shared storage, then delete it. Read its tables only inside the ``with`` block."""
    location, cleanup = _create_temp_dir(spark, name)
    try:
        yield location
    finally:
        cleanup()


def stored(rows: DataFrame, name: str, scratch: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet in shared storage. Unlike a checkpoint, this is compressed and supports pruning.

    The table is kept until the application exits, or until the ``scratch_folder`` containing it is deleted.
    """
    path = f"{scratch}/{name}" if scratch else scratch_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark deletes unreferenced shuffle files from executor disks.

    Spark's ContextCleaner only detects them after a driver GC, which may otherwise not run for half an hour.
    """
    gc.collect()
    spark._jvm.System.gc()


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Tasks process only a few megabytes of text at a time anyway, and each holds several off-heap copies of a batch.
    """
    if _BATCH_BYTES_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES_SETTING, "8000000")


def _create_temp_dir(spark: SparkSession, name: str) -> tuple[str, Callable[[], bool]]:
    """Create a directory that is deleted on application exit. Return its path and a function to delete it earlier."""
    location = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location, lambda: fs.delete(path, True)
