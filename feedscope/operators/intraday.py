"""Monitored feed and messenger metrics in 15-minute buckets.

The two logs are unioned and aggregated together, which avoids a join and works for both batch and streaming.
Rows are pre-aggregated by bucket and user, so a spike in one bucket is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from feedscope.functions.actions import action_flags
from feedscope.functions.clock import bucket_start, day_start, shift_timestamp, utc_date
from feedscope.functions.numeric import percent, sum_columns
from feedscope.operators.daily import unpivot_metrics
from feedscope.periods import BUCKET, DAY, EPOCH, TICK, Period, as_utc, floor_to
from feedscope.sources.settings import MONITORED_METRICS

COUNTERS = ("active_users_feed", "likes", "views", "active_users_messages", "messages")
VISIT_KEY = ("ts", "in_feed", "user_id")


def feed_events(
    feed: DataFrame, extra_cols: Sequence[str] = (), length: timedelta = BUCKET
) -> DataFrame:
    """Map each feed row to its bucket `ts` and counter increments, retaining `extra_cols`."""
    return feed.select(
        *extra_cols,
        bucket_start("time", length).alias("ts"),
        lit(True).alias("in_feed"),
        "user_id",
        *action_flags(on_posts=True),
        lit(0).cast("long").alias("messages"),
    )


def monitored_events(
    feed: DataFrame,
    messages: DataFrame,
    extra_cols: Sequence[str] = (),
    length: timedelta = BUCKET,
) -> DataFrame:
    """Union both logs using the `feed_events` schema, with `in_feed` identifying the source."""
    message_events = messages.select(
        *extra_cols,
        bucket_start("time", length).alias("ts"),
        lit(False).alias("in_feed"),
        "user_id",
        lit(0).cast("long").alias("likes"),
        lit(0).cast("long").alias("views"),
        col("user_id").isNotNull().cast("long").alias("messages"),
    )
    return feed_events(feed, extra_cols, length).unionByName(message_events)


def aggregate_visits(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate events to one row per bucket, source log and user."""
    return events.groupBy(*by, *VISIT_KEY).agg(
        *[F.sum(name).alias(name) for name in ("likes", "views", "messages")]
    )


def bucket_counters(visits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the five counters per bucket. Each user must appear at most once per bucket and source log."""
    has_user_id = col("user_id").isNotNull()
    return visits.groupBy(*by, "ts").agg(
        bool_or("in_feed").alias("in_feed"),
        count_if(has_user_id & col("in_feed")).alias("active_users_feed"),
        count_if(has_user_id & ~col("in_feed")).alias("active_users_messages"),
        *sum_columns("likes", "views", "messages"),
    )


def merge_counters(counters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial `bucket_counters` results per bucket. They must cover disjoint sets of users."""
    return counters.groupBy(*by, "ts").agg(
        bool_or("in_feed").alias("in_feed"), *sum_columns(*COUNTERS)
    )


def without_user_counts(events: DataFrame) -> DataFrame:
    """Set `user_id` to null so `bucket_counters` counts the events but not their users, who are counted elsewhere."""
    return events.withColumn("user_id", lit(None).cast("long"))


def bucket_metrics(counters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the six metrics for buckets with feed rows. Messenger metrics are zero if there are no messages."""
    return counters.filter("in_feed").select(
        *by,
        "ts",
        "active_users_feed",
        "likes",
        "views",
        percent("likes", "views").alias("ctr_pct"),
        "active_users_messages",
        "messages",
    )


def intraday_buckets(
    feed: DataFrame, messages: DataFrame, length: timedelta = BUCKET
) -> DataFrame:
    """Compute the six metrics from the raw logs for every bucket with feed rows."""
    return bucket_metrics(
        bucket_counters(
            aggregate_visits(monitored_events(feed, messages, length=length))
        )
    )


def gap_free_buckets(feed: DataFrame, messages: DataFrame, period: Period) -> DataFrame:
    """Compute the six metrics for every bucket in `period`, with zero counts for empty buckets."""
    events = monitored_events(
        feed.filter(period.holds("time")), messages.filter(period.holds("time"))
    )
    spine = build_bucket_spine(feed.sparkSession, period).withColumn(
        "in_feed", lit(True)
    )
    return bucket_metrics(
        bucket_counters(
            aggregate_visits(events).unionByName(spine, allowMissingColumns=True)
        )
    )


def fill_missing_buckets(counters: DataFrame, dates: DataFrame) -> DataFrame:
    """Zero-fill missing `bucket_counters` rows for each day in `counters` and each `event_date` in `dates`."""
    start = unix_micros(day_start("event_date"))
    step = lit(BUCKET // TICK).cast("long")
    spine = (
        dates.union(counters.select(utc_date("ts")))
        .distinct()
        .select(
            explode(sequence(start, start + (DAY - BUCKET) // TICK, step)).alias(
                "start"
            )
        )
        .select(timestamp_micros("start").alias("ts"))
    )
    return merge_counters(counters.unionByName(spine, allowMissingColumns=True))


def build_bucket_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return the start `ts` of each bucket that overlaps a bounded period."""
    start, end = (
        (bound - EPOCH) // TICK
        for bound in (floor_to(period.start, BUCKET), as_utc(period.end))
    )
    return spark.range(start, end, BUCKET // TICK, numPartitions=1).select(
        timestamp_micros("id").alias("ts")
    )


def to_metric_series(
    buckets: DataFrame,
    by: Sequence[str] = (),
    metrics: Sequence[str] = MONITORED_METRICS,
) -> DataFrame:
    """Unpivot to one row per bucket and `metric`, using the metric names that alert rules expect."""
    return unpivot_metrics(
        buckets.withColumnRenamed("ctr_pct", "ctr"), [*by, "ts"], metrics
    )


def poll_period(poll_time: datetime) -> Period:
    """Return the period a poll covers: from the start of the previous day to the start of the current bucket."""
    return Period(floor_to(poll_time, DAY) - DAY, floor_to(poll_time, BUCKET))


def buckets_as_polled(
    feed: DataFrame, messages: DataFrame, first_poll: datetime, last_poll: datetime
) -> DataFrame:
    """Compute bucket metrics as of each 15-minute `poll_ts`, using only the rows loaded by that time.

    Each row, and each distinct user in a bucket, is counted once at the first poll where it is visible.
    Only these few aggregated increments are exploded across later polls, never the raw events.
    """
    arrival_bucket = bucket_start(greatest("ts", "loaded_at"))
    events = (
        monitored_events(feed, messages, ["loaded_at"])
        .withColumn(
            "seen_at",
            greatest(shift_timestamp(arrival_bucket, BUCKET), lit(as_utc(first_poll))),
        )
        .drop("loaded_at")
    )
    first_seen = events.groupBy(*VISIT_KEY).agg(F.min("seen_at").alias("seen_at"))
    increments = bucket_counters(
        without_user_counts(events).unionByName(first_seen, allowMissingColumns=True),
        ["seen_at"],
    )
    visible_until = least(
        shift_timestamp(bucket_start("ts", DAY), 2 * DAY - BUCKET),
        lit(as_utc(last_poll)),
    )
    poll_times = sequence(
        unix_micros("seen_at"),
        unix_micros(visible_until),
        lit(BUCKET // TICK).cast("long"),
    )
    increments_by_poll = (
        increments.filter(col("seen_at") <= visible_until)
        .withColumn("poll", explode(poll_times))
        .withColumn("poll_ts", timestamp_micros("poll"))
    )
    return bucket_metrics(merge_counters(increments_by_poll, ["poll_ts"]), ["poll_ts"])
