"""Utilities for configuring the Spark session, accessing shared storage and running actions concurrently."""

import os
import re
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_folder_lock = threading.Lock()


def session_builder(name: str = "scorewarden") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
            if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {_CHECKPOINT_SETTING} to a folder that all nodes share"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="scorewarden-")
            )
        return sc.getCheckpointDir()


def create_mounted_folder(spark: SparkSession, prefix: str) -> str | None:
    """Create a directory under ``shared_folder`` that tasks can access with local file I/O.

    Returns its path, or ``None`` if the shared directory is on HDFS or an object store.
    """
    local_path_match = re.fullmatch(r"file:/*(/.*)", shared_folder(spark))
    if local_path_match is None:
        return None
    os.mkdir(path := f"{local_path_match[1]}/{prefix}-{uuid.uuid4().hex}")
    return path


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    This lets one action's short stages use the cores that another leaves idle. The threads inherit
    the caller's job group and tags, so cancelling the caller's jobs also cancels theirs.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
