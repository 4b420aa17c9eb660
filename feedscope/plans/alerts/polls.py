"""Live and replayed 15-minute polling of the monitored metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lead, row_number

from feedscope.execution import materialize
from feedscope.functions.clock import format_time_of_day, utc_date
from feedscope.operators.anomalies import (
    JUMP_LAG,
    JUMP_LIMIT,
    alert_message,
    alert_notifications,
    required_history_rows,
    with_verdicts,
)
from feedscope.operators.intraday import (
    to_metric_series,
    buckets_as_polled,
    intraday_buckets,
    poll_period,
)
from feedscope.periods import BUCKET, DAY, Period, as_utc
from feedscope.plans.defaults import MONITORED_TO, POLLS_FROM, POLL_TIME
from feedscope.sources.logs import read_feed, read_messages
from feedscope.sources.outbox import queue
from feedscope.sources.settings import AlertRule, read_alert_rules
from feedscope.sources.storage import resolve_output_folder


def intraday_metrics(
    spark: SparkSession, data_dir: str, *, length: timedelta = BUCKET
) -> DataFrame:
    """Compute the monitored metrics (readers, likes, views, CTR, senders and messages) per time bucket.

    Buckets are 15 minutes long by default. Buckets with no feed events are omitted.
    """
    buckets = intraday_buckets(
        read_feed(spark, data_dir), read_messages(spark, data_dir), length
    )
    metric_cols = [name for name in buckets.columns if name != "ts"]
    return buckets.select(
        "ts",
        utc_date("ts").alias("event_date"),
        format_time_of_day("ts").alias("hm"),
        *metric_cols,
    )


def alert_report(
    spark: SparkSession,
    data_dir: str,
    *,
    poll_time: datetime = POLL_TIME,
    rules: Sequence[AlertRule] | None = None,
    outbox: str | None = None,
    addressee: str | None = None,
    link: str | None = None,
    jump_limit: float = JUMP_LIMIT,
    jump_lag: int = JUMP_LAG,
) -> DataFrame:
    """Evaluate the alert rules on each metric's latest closed bucket and queue any alerts that fire.

    Alerts are keyed by bucket, so rerunning a poll or polling before a new bucket arrives adds no duplicates.
    If provided, `addressee` is mentioned in each message and the details `link` is appended.
    """
    period = poll_period(poll_time)
    series = to_metric_series(
        intraday_buckets(
            read_feed(spark, data_dir, period), read_messages(spark, data_dir, period)
        )
    )
    rules = read_alert_rules(spark, data_dir, rules)
    evaluations = with_verdicts(series, rules, jump_limit=jump_limit, jump_lag=jump_lag)
    series_window = Window.partitionBy("metric", "n").orderBy("ts")
    evaluations = materialize(
        evaluations.withColumn("newest", lead("ts").over(series_window).isNull())
    )
    queue(
        alert_notifications(evaluations, col("newest"), addressee, link),
        resolve_output_folder(spark, outbox, "outbox"),
    )
    return evaluations.filter("newest").select(
        "metric",
        "ts",
        format_time_of_day("ts").alias("hm"),
        "value",
        "down",
        "up",
        "deviation_pct",
        "jump",
        "fired",
        alert_message(addressee, link),
    )


def alert_poll_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = POLLS_FROM,
    last_day: date = MONITORED_TO,
    rules: Sequence[AlertRule] | None = None,
) -> DataFrame:
    """Replay historical polls using only the data loaded as of each poll time.

    Late-arriving rows affect the thresholds of later polls but never change the result of an earlier poll.
    """
    rules = read_alert_rules(spark, data_dir, rules)
    first_poll = as_utc(first_day)
    last_poll = as_utc(last_day) + DAY - BUCKET
    period = Period(poll_period(first_poll).start, last_poll)
    feed = read_feed(spark, data_dir, period)
    messages = read_messages(spark, data_dir, period)
    recency_window = Window.partitionBy("poll_ts").orderBy(desc("ts"))
    recent_buckets = (
        buckets_as_polled(feed, messages, first_poll, last_poll)
        .withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= required_history_rows(rules) + 1)
    )
    return (
        with_verdicts(
            to_metric_series(recent_buckets, ["poll_ts", "recency"]), rules, ["poll_ts"]
        )
        .filter(col("recency") == 1)
        .select("poll_ts", "metric", "ts", "value", "down", "up", "jump", "fired")
    )
