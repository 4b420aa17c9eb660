"""Data quality checks on the raw logs: invalid rows, late arrivals, duplicates and clock skew."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lead,
    lit,
    percentile,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from feedscope.functions.actions import ACTIONS
from feedscope.functions.clock import (
    SECOND_MICROS,
    bucket_start,
    day_start,
    event_date,
    shift_timestamp,
    utc_date,
)
from feedscope.functions.numeric import percent, total, sum_columns
from feedscope.grouping import one_per_key
from feedscope.operators.anomalies import exceeds_threshold
from feedscope.operators.daily import unpivot_metrics
from feedscope.periods import BUCKET, DAY, EPOCH, Period, as_utc
from feedscope.sources.outbox import chart_line
from feedscope.sources.schemas import LOG_NAMES

OK = "ok"
# Daily ingestion metrics are compared with the quartiles of the previous WATCHED_DAYS, widened by WATCH_RANGES IQRs.
WATCHED_DAYS, WATCH_RANGES = 7, 3

_PCT_MEASURES = {
    "invalid_pct": "invalid",
    "repeated_pct": "repeated",
    "top_user_pct": "top_user",
}


def feed_status() -> Column:
    """Return the first failed validation check for a feed row, or 'ok'."""
    return _build_status_column(
        {"no_post": col("post_id").isNull(), "bad_action": _is_invalid_action()}
    )


def message_status() -> Column:
    """Return the first failed validation check for a message row, or 'ok'."""
    return _build_status_column({"no_receiver": col("receiver_id").isNull()})


def delivery_audit(log: DataFrame, daily_run_at: timedelta) -> DataFrame:
    """Count the rows per event date that were duplicated, future-dated, or loaded too late for a poll or daily run.

    Rows that differ only in `loaded_at` are duplicates.
    """
    dedup_keys = [name for name in log.columns if name != "loaded_at"]
    loaded_at = col("loaded_at")
    checks = {
        "clock_ahead": col("time") > loaded_at,
        "missed_poll": loaded_at >= shift_timestamp(bucket_start("time"), BUCKET),
        "missed_daily_run": loaded_at
        >= shift_timestamp(bucket_start("time", DAY), DAY + daily_run_at),
    }
    flags = {
        name: condition.eqNullSafe(True).cast("long")
        for name, condition in checks.items()
    }
    flagged = log.withColumns(
        {**flags, "delay": unix_micros(loaded_at) - unix_micros("time")}
    )
    deduplicated = _count_duplicates(
        flagged, dedup_keys, **dict.fromkeys(checks, "sum"), delay="max"
    )
    return deduplicated.groupBy(event_date()).agg(
        F.sum("copies").alias("row_count"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        *[F.sum(name).alias(name) for name in checks],
        (F.max("delay") / SECOND_MICROS).alias("max_delay_seconds"),
    )


def delivery_counts(log: DataFrame) -> DataFrame:
    """Return the `row_count` and the counts of `invalid`, `repeated` and `top_user` rows per `load_date`.

    A row is invalid if it lacks an id or a known action. Same-day rows that differ only in `loaded_at` are duplicates.
    """
    dedup_keys = [name for name in log.columns if name != "loaded_at"]
    copies = col("copies")
    null_id_checks = [col(name).isNull() for name in dedup_keys if name.endswith("_id")]
    is_invalid = greatest(
        *null_id_checks, _is_invalid_action() if "action" in dedup_keys else lit(False)
    )
    top_user_count = zeroifnull(
        F.max(when(col("user_id").isNotNull(), col("row_count")))
    ).alias("top_user")
    bucket = floor(unix_seconds("time") / BUCKET.total_seconds())
    bucketed = log.withColumns({"load_date": utc_date("loaded_at"), "bucket": bucket})
    # Co-located rows of a session or conversation compress well and pre-aggregate to one row per user. Partitioning
    # by 15-minute bucket, attributes and receiver as well avoids skew from a high-volume account or a bulk message.
    attribute_cols = [
        name
        for name in dedup_keys
        if name not in ("user_id", "post_id", "action", "time")
    ]
    partition_cols = ["load_date", "bucket", *attribute_cols, "user_id"]
    return (
        _count_duplicates(
            bucketed, [*dedup_keys, "load_date", "bucket"], together=partition_cols
        )
        .groupBy("load_date", "user_id")
        .agg(
            F.sum(copies).alias("row_count"),
            total(when(is_invalid, copies)).alias("invalid"),
            F.sum(copies - 1).alias("repeated"),
        )
        .groupBy("load_date")
        .agg(*sum_columns("row_count", "invalid", "repeated"), top_user_count)
    )


def detect_ingestion_anomalies(counts: DataFrame, last_day: date) -> DataFrame:
    """Return each `measure` of `delivery_counts` per `log_name`, with its thresholds, a `fired` flag and a `chart`.

    The output covers every day from the earliest load of any log to `last_day`, so a day without data can also alert.
    """
    date_spine = (
        counts.agg(F.min("load_date").alias("first_day"))
        .select(explode(sequence("first_day", lit(last_day))).alias("load_date"))
        .withColumn("log_name", explode(lit(list(LOG_NAMES.values()))))
    )
    daily = (
        counts.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*date_spine.columns)
        .agg(*sum_columns("row_count", *_PCT_MEASURES.values()))
        .withColumns(
            {
                pct_col: percent(count_col, "row_count")
                for pct_col, count_col in _PCT_MEASURES.items()
            }
        )
    )
    series = unpivot_metrics(
        daily, date_spine.columns, ["row_count", *_PCT_MEASURES]
    ).withColumnRenamed("metric", "measure")
    window = Window.partitionBy("log_name", "measure").orderBy("load_date")
    value = col("value")
    lookback = window.rowsBetween(-WATCHED_DAYS, -1)
    chart_window = window.rowsBetween(-WATCHED_DAYS, 0)
    quartiles = when(
        count(value).over(lookback) == WATCHED_DAYS,
        percentile(value, [0.25, 0.75]).over(lookback),
    )
    q25 = col("quartiles")[0]
    q75 = col("quartiles")[1]
    points = collect_list(
        struct(day_start("load_date").alias("x"), value.alias("y"))
    ).over(chart_window)
    return (
        series.withColumns({"quartiles": quartiles, "points": points})
        .withColumns(
            {
                "down": q25 - WATCH_RANGES * (q75 - q25),
                "up": q75 + WATCH_RANGES * (q75 - q25),
            }
        )
        .withColumn(
            "fired",
            exceeds_threshold(col("down"), value) | exceeds_threshold(value, col("up")),
        )
        .withColumn(
            "chart", array(chart_line(col("measure"), col("points.x"), col("points.y")))
        )
        .select(
            "log_name", "measure", "load_date", "value", "down", "up", "fired", "chart"
        )
    )


def find_log_gaps(log: DataFrame, period: Period, min_duration: timedelta) -> DataFrame:
    """Find gaps of consecutive empty 15-minute buckets lasting at least `min_duration` within a bounded period.

    `log` needs only `log_name` and `time`. A gap runs from `silent_from` (inclusive) to `silent_until` (exclusive).
    """
    start = as_utc(period.start)
    end = as_utc(period.end)
    next_active_ts = coalesce(
        lead("ts").over(Window.partitionBy("log_name").orderBy("ts")), lit(end)
    )
    gap_seconds = unix_seconds("silent_until") - unix_seconds("silent_from")
    # Add a sentinel bucket just before the period so that a gap at the start is detected.
    sentinels = log.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(LOG_NAMES.values()))).alias("log_name"),
        lit(start - BUCKET).alias("ts"),
    )
    return (
        log.filter(period.holds("time"))
        .select("log_name", bucket_start("time").alias("ts"))
        .unionByName(sentinels)
        .distinct()
        .select(
            "log_name",
            shift_timestamp("ts", BUCKET).alias("silent_from"),
            next_active_ts.alias("silent_until"),
        )
        .filter((gap_seconds > 0) & (gap_seconds >= min_duration.total_seconds()))
        .withColumn("minutes", (gap_seconds / 60).cast("long"))
    )


def _count_duplicates(
    rows: DataFrame, dedup_keys: list[str], together: Sequence[str] = (), **aggs: str
) -> DataFrame:
    """Deduplicate on `dedup_keys`, counting occurrences in `copies`. The output is nearly as large as the input.

    Rows are partitioned and sorted by the `together` columns, which must be a subset of `dedup_keys`.
    """
    counted = rows.withColumn("copies", lit(1).cast("long"))
    return one_per_key(
        counted, dedup_keys, shared=together, sort_by=together, copies="sum", **aggs
    )


def _is_invalid_action() -> Column:
    return ~coalesce(col("action").isin(*ACTIONS.values()), lit(False))


def _build_status_column(extra_checks: dict[str, Column]) -> Column:
    status = when(col("user_id").isNull(), "no_user")
    for name, condition in extra_checks.items():
        status = status.when(condition, name)
    # A device whose clock was never set reports the first day of the epoch.
    return (
        status.when(col("time") < EPOCH + DAY, "unset_time")
        .otherwise(OK)
        .alias("status")
    )
