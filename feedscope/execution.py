"""Spark execution helpers for truncating lineage, repartitioning and running actions concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from feedscope.sources.storage import resolve_output_folder, remove, shared_folder

# Parquet bytes per task: one to two million log rows, few enough to sort or group in memory.
TASK_BYTES = 16 * 2**20

# Intermediate tables written so far by this thread's innermost `materialize_and_clean_up` call.
_INTERMEDIATE_PATHS: ContextVar[list[str]] = ContextVar("steps")
# The size Spark reports for a source without statistics, such as a database.
_UNKNOWN_SIZE = 2**63 - 1


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_through(frame: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, giving the optimizer accurate size statistics.

    Use this instead of `materialize` in loops: a checkpoint keeps its plan's size estimate, which each join multiplies.
    `split_by` partitions the output by that column, so filters on it benefit from partition pruning.
    """
    path = new_intermediate_path(frame.sparkSession)
    frame.write.parquet(path, partitionBy=split_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a new table path in the shared folder. An enclosing `materialize_and_clean_up` call will delete it."""
    path = resolve_output_folder(spark, None, "step")
    _INTERMEDIATE_PATHS.get([]).append(path)
    return path


def materialize_and_clean_up(
    compute: Callable[[], DataFrame],
    write_fn: Callable[[DataFrame], DataFrame] = write_through,
) -> DataFrame:
    """Write the result of `compute` as a table, then delete the intermediate tables it created.

    Other DataFrames created by `compute` must not be used afterwards. Pre-existing tables and tables at
    caller-specified paths are never deleted. If the computation or the write fails, cleanup is skipped.
    """
    intermediate_paths = []
    token = _INTERMEDIATE_PATHS.set(intermediate_paths)
    try:
        frame = compute()
    finally:
        _INTERMEDIATE_PATHS.reset(token)
    result_df = write_fn(frame)
    for path in intermediate_paths:
        remove(frame.sparkSession, path)
    return result_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a `with` block. Suitable for streaming micro-batches, as it leaves no files behind."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def session_overrides(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {
        key: old_value
        for key in settings
        if (old_value := spark.conf.get(key, None)) != settings[key]
    }
    for key in previous_settings:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, old_value in previous_settings.items():
            if old_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old_value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the settings that are not already set on the session."""
    return session_overrides(
        spark,
        {key: settings[key] for key in settings if spark.conf.get(key, None) is None},
    )


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with a copy of the current settings, so that changing them does not affect concurrent jobs."""
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    return isolated_session


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores.

    Use this for small but compute-heavy aggregated data, which adaptive query execution would coalesce into one task.
    """
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_by_size(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, with one partition per `TASK_BYTES` of input files and at least as many as `spread`.

    Use this when the row count is close to the raw log's, so that more input adds tasks instead of enlarging them.
    """
    spark = frame.sparkSession
    if not frame.inputFiles():
        return frame.repartition(*keys)
    sources = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    n_partitions = math.ceil(
        sum(size for size in sizes if size < _UNKNOWN_SIZE) / TASK_BYTES
    )
    return frame.repartition(
        max(spark.sparkContext.defaultParallelism, n_partitions), *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
