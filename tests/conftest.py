"""Shared fixtures: a local Spark session and the test data directories."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest

from scorewarden.session import session_builder
from tests.awkward import write_edge_case_tables

# The tables are tiny, so the JVM's optimising compiler would cost more time than it saves.
QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class JobRun(NamedTuple):
    """The result and output directory of a completed job."""

    table: pa.Table
    folder: Path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a time zone far from UTC to catch results that depend on the time zone."""
    session = (
        session_builder("scorewarden-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", QUICK_START_JVM)
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path of the small dataset (about 800 borrowers)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of the medium dataset (about 8,000 borrowers, enough to train a model with predictive power)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return the path of a copy of the small dataset with edge cases added."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_dir), data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def many_partitions(spark):
    """Keep small scans and shuffles in several partitions, so that they are treated as large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.minPartitionNum": "2",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="module")
def scalable_plans(spark):
    """Fail on an unscalable operator in any plan that is checkpointed, written or collected."""
    df_class = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ], plan
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(df_class, name, with_plan_check(getattr(df_class, name)))
        patch.setattr(df_class, "write", property(with_plan_check(df_class.write.fget)))
        yield


@pytest.fixture(scope="module")
def started_jobs(request, spark, tmp_path_factory, scalable_plans):
    """Run the jobs for the module's selected tests concurrently, since a single job leaves most cores idle."""

    def run_job(job, data_dir, output_dir, job_kwargs) -> JobRun:
        if "output_dir" in inspect.signature(job).parameters:
            job_kwargs = {"output_dir": str(output_dir), **job_kwargs}
        return JobRun(job(spark, data_dir, **job_kwargs).toArrow(), output_dir)

    pool, futures = ThreadPoolExecutor(5), {}
    for test in request.session.items:
        if test.module is request.module and (marker := test.get_closest_marker("job")):
            job, data_dir = marker.args[0], request.getfixturevalue(marker.args[1])
            futures[test] = pool.submit(
                run_job, job, data_dir, tmp_path_factory.mktemp("job"), marker.kwargs
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_jobs) -> JobRun:
    """Wait for the job specified by the test's ``job`` marker and return its result."""
    return started_jobs[request.node].result()
