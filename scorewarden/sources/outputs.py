"""Writers for a job's named outputs: Parquet tables, CSV reports and saved models."""

import hashlib
import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession

from scorewarden.operators.frames import checkpoint
from scorewarden.session import run_concurrently, shared_folder
from scorewarden.sources.csv_files import write_evidence
from scorewarden.sources.tables import Tables

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """A job's output directory. Each write overwrites only the output with the same name."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_job(cls, tables: Tables, job: str, output_dir: str | None) -> "Outputs":
        """Use ``output_dir``, defaulting to a directory under ``shared_folder`` keyed by job and input path."""
        input_hash = hashlib.sha256(tables.data_dir.encode()).hexdigest()[:8]
        return cls._open(tables.spark, output_dir, f"{job}-{input_hash}")

    @classmethod
    def of_resumable_job(
        cls, tables: Tables, job: str, output_dir: str | None
    ) -> "Outputs":
        """Use ``output_dir`` so the job resumes from its saved state, defaulting to a new directory."""
        return cls._open(tables.spark, output_dir, f"{job}-{uuid.uuid4().hex[:8]}")

    @classmethod
    def _open(
        cls, spark: SparkSession, output_dir: str | None, default_name: str
    ) -> "Outputs":
        folder = str(
            output_dir or f"{shared_folder(spark)}/outputs/{default_name}"
        ).rstrip("/")
        _log.info("writing outputs to %s", folder)
        return cls(spark, folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame, dictionary: bool = True) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files to avoid recomputation.

        Disabling ``dictionary`` encoding makes writes much faster with many high-cardinality double columns.
        """
        writer = df.write.mode("overwrite").option(
            "parquet.enable.dictionary", dictionary
        )
        writer.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def tables(self, **dfs_by_name: DataFrame) -> list[DataFrame]:
        """Write multiple tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.table, *item) for item in dfs_by_name.items())
        )

    def report(self, name: str, df: DataFrame, *order: Column | str) -> DataFrame:
        """Write a CSV report with a header, sorted by ``order``, and return the checkpointed DataFrame."""
        df = checkpoint(df)
        write_evidence(df.orderBy(*order) if order else df, self.path(name))
        return df

    def blank(self, name: str) -> None:
        """Overwrite a skipped output with an empty table to clear stale results from earlier runs."""
        self.spark.createDataFrame([], "skipped string").write.mode(
            "overwrite"
        ).parquet(self.path(name))

    def model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted model with all its stages and their parameters."""
        model.write().overwrite().save(self.model_path(name))

    def model_path(self, name: str) -> str:
        """Return the path of the named model, for use with ``PipelineModel.load``."""
        return self.path(f"models/{name}")
