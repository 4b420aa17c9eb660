"""Batch and streaming readers for the feed and message event logs."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedscope.periods import Period
from feedscope.sources.schemas import (
    FEED,
    MESSAGES,
    SCHEMAS,
    schema_ddl,
    read_table,
    table_path,
)
from feedscope.sources.storage import is_folder

PeriodFilter = Period | Sequence[Period]

ALL_TIME = Period()


def read_feed(
    spark: SparkSession, data_dir: str, during: PeriodFilter = ALL_TIME
) -> DataFrame:
    """Read view and like events whose `time` falls within any of the given periods."""
    return read_log(spark, data_dir, FEED, during)


def read_messages(
    spark: SparkSession, data_dir: str, during: PeriodFilter = ALL_TIME
) -> DataFrame:
    """Read message events whose `time` falls within any of the given periods."""
    return read_log(spark, data_dir, MESSAGES, during)


def read_log(
    spark: SparkSession, data_dir: str, table: str, during: PeriodFilter = ALL_TIME
) -> DataFrame:
    """Read an event log's declared columns, with partition pruning if it is partitioned by `event_date`."""
    events = read_table(spark, data_dir, table)
    if ("event_date", "date") in events.dtypes:
        events = events.filter(
            _in_any_period(during, lambda period: period.touches("event_date"))
        )
    return _select_log_rows(events, table, during)


def stream_log(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int | None = None,
    during: PeriodFilter = ALL_TIME,
) -> DataFrame:
    """Read an event log as a file stream, processing the oldest files first."""
    read_table(spark, data_dir, table)
    reader = spark.readStream.schema(schema_ddl(table))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, table)
    if not is_folder(spark, path):
        # The file source only accepts directories and glob patterns, so convert a single file path to a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    return _select_log_rows(reader.parquet(path), table, during)


def _select_log_rows(events: DataFrame, table: str, during: PeriodFilter) -> DataFrame:
    return events.filter(
        _in_any_period(during, lambda period: period.holds("time"))
    ).select(*SCHEMAS[table])


def _in_any_period(
    during: PeriodFilter, predicate: Callable[[Period], Column]
) -> Column:
    return reduce(
        operator.or_,
        map(predicate, [during] if isinstance(during, Period) else during),
        lit(False),
    )
