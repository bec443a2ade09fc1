"""Utilities for staging intermediate tables on shared storage and running steps concurrently.

A result used by several steps is materialized once as Parquet under `spark.checkpoint.dir`. The
staged table survives executor loss, truncates lineage and supports column pruning. It also gives
Spark accurate size statistics, so the table is broadcast in a join only if it is actually small.
"""

from __future__ import annotations

import logging
import os
import tempfile
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lanecast.sources.filesystem import ManagedFolder

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Staged tables are mostly IDs and amounts. Dictionary encoding those takes a third of the write
# time and would cause the join planner to underestimate the table size.
_STAGING_OPTIONS = {"parquet.enable.dictionary": "false"}
# For the largest tables: zstd compresses random IDs to half the size the default codec does.
ZSTD_OPTIONS = {"compression": "zstd"}

_shared_folder_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _local_folder(spark))
    return configured_dir or sc.getCheckpointDir()


def result_folder(spark: SparkSession, chosen: str | None, label: str) -> str:
    """Return a job's output path: `chosen` if given, else a new path under the shared folder."""
    return (
        str(chosen)
        if chosen
        else ManagedFolder(spark, shared_folder(spark), label).path
    )


def stage(rows: DataFrame, label: str, **layout: str) -> DataFrame:
    """Eagerly materialize `rows` as a table kept until the `staging_scope` or application ends.

    `layout` is passed to the Parquet writer as options.
    """
    spark = rows.sparkSession
    if scope := _scope.get():
        return scope.enter_context(staged_briefly(spark, rows, label, **layout))
    folder = ManagedFolder(spark, shared_folder(spark), label)
    staged_df = _write_and_reopen(spark, rows, folder.path, **layout)
    folder.remove_at_exit()
    return staged_df


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete tables staged in this context on exit, so they don't accumulate in long sessions.

    DataFrames that read those tables must be consumed before the context exits.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path under the shared folder and delete it on exit."""
    folder = ManagedFolder(spark, shared_folder(spark), label)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def staged_briefly(
    spark: SparkSession, rows: DataFrame, label: str, **layout: str
) -> Iterator[DataFrame]:
    """Like `stage`, but delete the table on exit. Use for very large or frequently rebuilt tables.

    The table is read back through `spark` because a micro-batch has its own session, which may have
    adaptive query execution disabled and would then not optimize skewed joins.
    """
    with scratch_folder(spark, label) as folder:
        yield _write_and_reopen(spark, rows, folder, **layout)


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for `rows`. For file scans, it is based on the file sizes."""
    return int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the broadcast join threshold."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use executor cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def _write_and_reopen(
    spark: SparkSession, rows: DataFrame, path: str, **layout: str
) -> DataFrame:
    start = time.monotonic()
    rows.write.options(**(_STAGING_OPTIONS | layout)).parquet(path)
    logger.info("Staged %s in %.1f s", path, time.monotonic() - start)
    return spark.read.schema(rows.schema).parquet(path)


def _local_folder(spark: SparkSession) -> str:
    """Create a fallback shared folder for local mode, deleted when the application exits."""
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = ManagedFolder(spark, tempfile.gettempdir(), "lanecast")
    os.mkdir(folder.path, mode=0o700)
    folder.remove_at_exit()
    return folder.path
