"""Alert rule evaluation on historical data: backtests, incidents, root cause analysis and tuning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from feedscope.execution import materialize
from feedscope.functions.numeric import sum_columns
from feedscope.operators.anomalies import (
    find_top_contributors,
    summarize_incidents,
    with_bands,
    with_verdicts,
)
from feedscope.operators.daily import build_date_spine
from feedscope.operators.forecast import seasonal_forecast
from feedscope.operators.intraday import (
    COUNTERS,
    to_metric_series,
    bucket_counters,
    bucket_metrics,
    feed_events,
    gap_free_buckets,
    intraday_buckets,
    monitored_events,
    aggregate_visits,
    fill_missing_buckets,
)
from feedscope.operators.slices import DIMENSIONS, by_dimension, profile_totals
from feedscope.periods import DAY, Period
from feedscope.plans.defaults import FORECAST_FROM, MONITORED_FROM, MONITORED_TO
from feedscope.sources.logs import read_feed, read_messages
from feedscope.sources.schemas import ALERT_RULES
from feedscope.sources.settings import (
    MONITORED_METRICS,
    AlertRule,
    create_settings_df,
    read_alert_rules,
)

FEED_METRICS = ("active_users_feed", "likes", "views", "ctr")
SWEEP_WINDOW_SIZES = (5, 7, 11, 16)
SWEEP_IQR_MULTIPLIERS = (1.5, 2.0, 3.0, 5.0)

_ANOMALY_COLUMNS = ("metric", "ts", "value", "down", "up", "jump", "fired")


def anomaly_chart_bands(
    spark: SparkSession, data_dir: str, *, rules: Sequence[AlertRule] | None = None
) -> DataFrame:
    """Return each metric's values, rolling quartiles, and lower and upper bounds for charting.

    The bounds use a centred moving average, so they are smoother than the thresholds used for alerting.
    """
    bands = with_bands(
        _read_metric_series(spark, data_dir),
        read_alert_rules(spark, data_dir, rules),
        centred=True,
    )
    return bands.select("metric", "ts", "value", "q25", "q75", "down", "up")


def anomaly_backtest(
    spark: SparkSession, data_dir: str, *, rules: Sequence[AlertRule] | None = None
) -> DataFrame:
    """Evaluate the alert rules on every historical bucket, using only data up to and including that bucket."""
    results = with_verdicts(
        _read_metric_series(spark, data_dir), read_alert_rules(spark, data_dir, rules)
    )
    return results.select(
        "metric", "ts", "value", "down", "up", "deviation_pct", "jump", "fired"
    )


def anomaly_gap_filled(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = MONITORED_FROM,
    last_day: date = MONITORED_TO,
    rules: Sequence[AlertRule] | None = None,
) -> DataFrame:
    """Evaluate the alert rules with missing buckets zero-filled, so that a total outage can trigger an alert."""
    series = to_metric_series(
        _read_gap_filled_buckets(spark, data_dir, Period.days(first_day, last_day))
    )
    return with_verdicts(series, read_alert_rules(spark, data_dir, rules)).select(
        *_ANOMALY_COLUMNS
    )


def anomalies_by_os(
    spark: SparkSession, data_dir: str, *, rules: Sequence[AlertRule] | None = None
) -> DataFrame:
    """Run a backtest per operating system, since app-wide totals can mask a broken release on one platform."""
    by = ["os"]
    events = feed_events(read_feed(spark, data_dir).filter(col("os").isNotNull()), by)
    series = to_metric_series(
        bucket_metrics(bucket_counters(aggregate_visits(events, by), by), by),
        by,
        FEED_METRICS,
    )
    return with_verdicts(series, read_alert_rules(spark, data_dir, rules), by).select(
        "os", *_ANOMALY_COLUMNS
    )


def alert_incidents(
    spark: SparkSession, data_dir: str, *, rules: Sequence[AlertRule] | None = None
) -> DataFrame:
    """Group consecutive alerts into one row per incident, so that a sustained anomaly is reported once."""
    return summarize_incidents(
        with_verdicts(
            _read_metric_series(spark, data_dir),
            read_alert_rules(spark, data_dir, rules),
        )
    )


def alert_slice_drilldown(
    spark: SparkSession, data_dir: str, *, rules: Sequence[AlertRule] | None = None
) -> DataFrame:
    """Find the slice with the largest deviation in each dimension, to help triage alerts on likes and views."""
    counters = ["likes", "views"]
    rules = [
        rule
        for rule in read_alert_rules(spark, data_dir, rules)
        if rule.metric in counters
    ]
    profile_counts = materialize(
        profile_totals(
            feed_events(read_feed(spark, data_dir), DIMENSIONS), ["ts"], counters
        )
    )
    series = to_metric_series(
        profile_counts.groupBy("ts").agg(*sum_columns(*counters)), metrics=counters
    )
    slices = by_dimension(
        profile_counts.unpivot(["ts", *DIMENSIONS], counters, "metric", "count").filter(
            col("count") > 0
        )
    )
    return find_top_contributors(with_verdicts(series, rules), slices, rules)


def alert_rule_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    lengths: Sequence[int] = SWEEP_WINDOW_SIZES,
    widths: Sequence[float] = SWEEP_IQR_MULTIPLIERS,
) -> DataFrame:
    """Count alerts per metric over a grid of window sizes (`lengths`) and IQR multipliers (`widths`), for rule tuning."""
    rules = [
        AlertRule(metric, window_size, float(multiplier))
        for metric, window_size, multiplier in product(
            MONITORED_METRICS, {*lengths}, {*widths}
        )
    ]
    return (
        with_verdicts(_read_metric_series(spark, data_dir), rules)
        .unionByName(
            create_settings_df(spark, ALERT_RULES, rules), allowMissingColumns=True
        )
        .groupBy("metric", "n", "a")
        .agg(
            count(col("value") + col("up")).alias("judged"),
            count_if("outside_band").alias("band_alerts"),
            count_if("jumped").alias("jump_alerts"),
            count_if("fired").alias("alerts"),
        )
    )


def intraday_baseline_forecast(
    spark: SparkSession, data_dir: str, *, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast the monitored counts for one week, returning expected values, 95% prediction intervals and actuals.

    Seasonality is fitted on all days before `first_day` on which either log has rows.
    """
    last_day = first_day + 6 * DAY
    period = Period.days(None, last_day)
    events = monitored_events(
        read_feed(spark, data_dir, period), read_messages(spark, data_dir, period)
    )
    buckets = fill_missing_buckets(
        materialize(bucket_counters(aggregate_visits(events))),
        build_date_spine(spark, first_day, last_day),
    )
    forecast = seasonal_forecast(to_metric_series(buckets, metrics=COUNTERS), first_day)
    is_outside_band = ~col("value").between(col("down"), col("up"))
    return forecast.select(
        "metric",
        "ts",
        col("value").cast("long").alias("actual"),
        "expected",
        "down",
        "up",
        is_outside_band.alias("outside"),
    )


def _read_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_metric_series(
        intraday_buckets(read_feed(spark, data_dir), read_messages(spark, data_dir))
    )


def _read_gap_filled_buckets(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return gap_free_buckets(
        read_feed(spark, data_dir, period),
        read_messages(spark, data_dir, period),
        period,
    )
