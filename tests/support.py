"""Helpers for comparing Spark results with DuckDB and brute-force reference implementations."""

import math
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorewarden.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def create_df_from_columns(spark: SparkSession, **columns) -> DataFrame:
    """A table from equally long lists or arrays, spread over several partitions."""
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a small Spark DataFrame as a pandas DataFrame."""
    return df.toArrow().to_pandas()


def read_report(path: Path) -> pd.DataFrame:
    """Read a report's CSV part files without Spark, as an external tool would."""
    return pd.concat(map(pd.read_csv, sorted(path.glob("*.csv"))), ignore_index=True)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(labels, scores) -> float:
    """Compute the AUC by comparing every defaulter with every non-defaulter."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def brute_force_ks(labels, scores) -> float:
    """Compute the KS statistic by evaluating every threshold."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    declined = scores[:, None] >= np.unique(scores)
    return float(
        (declined[labels == 1].mean(axis=0) - declined[labels == 0].mean(axis=0)).max()
    )


@contextmanager
def losing_shuffle_output(spark: SparkSession, pause: float = 0.1) -> Iterator[None]:
    """Repeatedly unregister all shuffle output, with exponential backoff so that any job can finish."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_output(pause: float) -> None:
        while not stop_event.wait(pause := 1.1 * pause):
            tracker.removeOutputsOnExecutor("driver")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output, pause)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
