"""Loading and auditing the raw logs."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from feedscope.execution import session_defaults, run_concurrently
from feedscope.functions.clock import event_date
from feedscope.operators.quality import (
    OK,
    delivery_audit,
    feed_status,
    message_status,
    find_log_gaps,
)
from feedscope.operators.sketches import find_heavy_hitters
from feedscope.periods import Period
from feedscope.plans.defaults import LOAD_AT, MONITORED_FROM, MONITORED_TO
from feedscope.sources.logs import read_feed, read_log, read_messages
from feedscope.sources.schemas import FEED, LOG_NAMES, MESSAGES, table_path
from feedscope.sources.storage import resolve_output_folder, is_same_location
from feedscope.sources.tables import (
    as_it_comes,
    balanced,
    read_output_table,
    replace_date_partitions,
)

QUARANTINE = "quarantine"
MIN_GAP_DURATION = timedelta(hours=1)
# Legacy INT96 timestamps have no statistics, which would prevent row group pruning for time filters.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def event_log_load(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    target: str | None = None,
    regroup: bool = False,
) -> DataFrame:
    """Load valid log rows into date partitions and quarantine invalid rows with their first validation error.

    Returns stored row counts by log, date and status. Reloading a date overwrites its partition, even if the source
    is now empty, so retries and corrected logs neither lose nor duplicate rows. If old dates have expired from the
    raw logs, set `first_day` to avoid clearing them in `target` too. Other jobs can use `target` as their data
    directory to benefit from partition pruning.

    Each log is scanned twice, for valid and for invalid rows. Valid rows are written without a shuffle because,
    in arrival order, each task covers only a few dates. For any other order, set `regroup` to avoid small files.
    """
    target, period = resolve_output_folder(spark, target, "logs"), Period.days(
        first_day, last_day
    )
    if is_same_location(spark, target, data_dir):
        raise ValueError(
            "the target must not be the data folder, whose raw logs the load would replace"
        )
    tables, invalid_dfs = {}, []
    for table, status in ((FEED, feed_status()), (MESSAGES, message_status())):
        events = read_log(spark, data_dir, table, period).select(
            "*", event_date(), status
        )
        tables[table] = events.filter(col("status") == OK).drop("status")
        invalid_dfs.append(
            events.filter(col("status") != OK).withColumn(
                "log_name", lit(LOG_NAMES[table])
            )
        )
    tables[QUARANTINE] = invalid_dfs[0].unionByName(
        invalid_dfs[1], allowMissingColumns=True
    )

    def load_table(table: str) -> DataFrame:
        path = table_path(target, table)
        replace_date_partitions(
            tables[table],
            path,
            period,
            layout=balanced if regroup or table == QUARANTINE else as_it_comes,
        )
        stored = read_output_table(spark, path, tables[table].schema).filter(
            period.touches("event_date")
        )
        if table != QUARANTINE:
            stored = stored.withColumns(
                {"log_name": lit(LOG_NAMES[table]), "status": lit(OK)}
            )
        return stored.select("log_name", "event_date", "status")

    with session_defaults(spark, WRITE_SETTINGS):
        feed, messages, quarantine = run_concurrently(
            spark, *[partial(load_table, table) for table in tables]
        )
    return (
        feed.union(messages)
        .union(quarantine)
        .groupBy(*feed.columns)
        .agg(count("*").alias("row_count"))
    )


def log_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Report duplicates, future timestamps and rows that arrived too late for a job, by log and date."""
    period = Period.days(first_day, last_day)
    feed, messages = (
        delivery_audit(read_log(spark, data_dir, table, period), LOAD_AT).select(
            lit(name).alias("log_name"), "*"
        )
        for table, name in LOG_NAMES.items()
    )
    return feed.unionByName(messages)


def log_silences(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = MONITORED_FROM,
    last_day: date = MONITORED_TO,
    shortest: timedelta = MIN_GAP_DURATION,
) -> DataFrame:
    """Find gaps in which a log has no events. Polls skip empty buckets, so alerts do not report these gaps."""
    period = Period.days(first_day, last_day)
    feed, messages = (
        read_log(spark, data_dir, table, period).select(
            lit(name).alias("log_name"), "time"
        )
        for table, name in LOG_NAMES.items()
    )
    return find_log_gaps(feed.unionByName(messages), period, shortest)


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter readers, senders and receivers that could skew metrics, without counting every user."""
    readers = read_feed(spark, data_dir).select(
        lit("reader").alias("account_role"), "user_id"
    )
    message_users = (
        read_messages(spark, data_dir)
        .select(col("user_id").alias("sender"), col("receiver_id").alias("receiver"))
        .unpivot([], ["sender", "receiver"], "account_role", "user_id")
    )
    return find_heavy_hitters(
        readers.unionByName(message_users), ["account_role"], "user_id", share
    )
