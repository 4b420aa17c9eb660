"""ETL jobs for user-level tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from feedscope.functions.clock import utc_date
from feedscope.functions.numeric import sum_columns
from feedscope.operators.attribute_history import attribute_runs
from feedscope.operators.audience import to_lifecycle_rows, merge_lifecycles
from feedscope.operators.components import connected_components
from feedscope.operators.messaging import counters_in_total, mutual_contacts, user_days
from feedscope.periods import EPOCH, TICK, Period, as_utc
from feedscope.sources.logs import ALL_TIME, read_feed, read_messages
from feedscope.sources.storage import resolve_output_folder
from feedscope.sources.tables import (
    SnapshotTable,
    balanced,
    read_output_table,
    replace_date_partitions,
)

FILE_LAG = timedelta(hours=1)

# Lifecycle table version = watermark in ticks * this constant + number of merged rows at or after the watermark.
_OPEN_ROWS_OFFSET = 10**15
_OPEN_COUNT_COLUMNS = {"likes": "open_likes", "views": "open_views"}


def user_day_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Aggregate activity per user for each day on which they used the feed, or sent or received a message."""
    period = Period.days(first_day, last_day)
    return user_days(
        read_feed(spark, data_dir, period), read_messages(spark, data_dir, period)
    )


def user_messaging_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each messenger user's lifetime sent and received totals and number of mutual contacts."""
    return counters_in_total(read_messages(spark, data_dir))


def messaging_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components of mutual contacts, which a messenger experiment must not split."""
    return connected_components(mutual_contacts(read_messages(spark, data_dir))).select(
        col("node").alias("user_id"),
        col("component").alias("circle_id"),
        col("component_size").alias("circle_size"),
        col("degree").alias("links"),
    )


def user_attribute_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each user's age, gender, OS and arm.

    Used to segment messages and track arm changes. Validity intervals are partitioned by start date. A rerun
    overwrites all partitions, because a late-arriving row can split any interval.
    """
    target = resolve_output_folder(spark, target, "attribute-history")
    history = attribute_runs(read_feed(spark, data_dir))
    replace_date_partitions(
        history.withColumn("event_date", utc_date("valid_from")),
        target,
        ALL_TIME,
        layout=balanced,
    )
    return read_output_table(spark, target, history.schema)


def user_lifecycle_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[datetime] | None = None,
    batches: int = 3,
    file_lag: timedelta = FILE_LAG,
    target: str | None = None,
) -> DataFrame:
    """Incrementally upsert each user's first and last active date, likes and views from the feed.

    Each batch ends at the next cutoff in `cuts`; a daily job passes its run time. Without `cuts`, new data is
    merged in `batches` equal time intervals. Rows from a batch's final `file_lag` may still arrive in later files,
    so the watermark trails the cutoff by that lag. Counts from the watermark onward are tracked separately and
    recomputed by the next batch. A batch replayed after a restart is detected by the table version and skipped.
    """
    table = SnapshotTable(
        spark, resolve_output_folder(spark, target, "user-lifecycles")
    )
    feed = read_feed(spark, data_dir)

    def read_since_watermark(until: datetime | None = None) -> DataFrame:
        return feed.filter(Period(get_merge_watermark(table), until).holds("loaded_at"))

    for cutoff in (
        _compute_batch_boundaries(read_since_watermark(), batches)
        if cuts is None
        else sorted(map(as_utc, cuts))
    ):
        watermark = max(
            filter(None, [cutoff - max(file_lag, TICK), get_merge_watermark(table)])
        )
        batch, is_open = read_since_watermark(cutoff), Period(watermark).holds(
            "loaded_at"
        )
        version = (watermark - EPOCH) // TICK * _OPEN_ROWS_OFFSET + batch.filter(
            is_open
        ).count()
        open_counts = {
            open_col: when(is_open, col(name))
            for name, open_col in _OPEN_COUNT_COLUMNS.items()
        }
        rows = (
            to_lifecycle_rows(batch, "loaded_at")
            .withColumns(open_counts)
            .drop("loaded_at")
        )
        finalized = table.read(rows.schema).withColumns(
            {
                name: col(name) - col(open_col)
                for name, open_col in _OPEN_COUNT_COLUMNS.items()
            }
        )
        rows = rows.unionByName(
            finalized.drop(*_OPEN_COUNT_COLUMNS.values()), allowMissingColumns=True
        )
        table.write(
            version, merge_lifecycles(rows, *sum_columns(*_OPEN_COUNT_COLUMNS.values()))
        )
    return table.read(merge_lifecycles(to_lifecycle_rows(feed)).schema)


def get_merge_watermark(lifecycles: SnapshotTable) -> datetime | None:
    """Return the lifecycle table's watermark. All rows loaded before it are merged; later rows may be too."""
    return (
        None
        if lifecycles.version is None
        else EPOCH + lifecycles.version // _OPEN_ROWS_OFFSET * TICK
    )


def _compute_batch_boundaries(feed: DataFrame, batches: int) -> list[datetime]:
    min_ts, max_ts = feed.agg(
        unix_micros(F.min("loaded_at")), unix_micros(F.max("loaded_at"))
    ).first()
    if min_ts is None:
        return []
    return [
        EPOCH + (min_ts + (max_ts + 1 - min_ts) * i // batches) * TICK
        for i in range(1, batches + 1)
    ]
