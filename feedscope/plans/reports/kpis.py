"""Daily traffic metrics and the short and full reports sent every morning."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from feedscope.execution import materialize
from feedscope.functions.clock import format_month_day
from feedscope.functions.numeric import safe_divide
from feedscope.operators.audience import daily_audience
from feedscope.operators.daily import with_day_over_day, unpivot_metrics
from feedscope.operators.reports import (
    BASELINE_DAYS,
    FULL_REPORT_DAYS,
    SHORT_REPORT_DAYS,
    build_full_reports,
    kpis,
    build_short_reports,
    two_weeks,
)
from feedscope.operators.traffic import (
    aggregate_daily_post_traffic,
    aggregate_daily_traffic,
    engagement_rates,
    get_most_viewed_posts,
    with_message_counts,
)
from feedscope.periods import Period
from feedscope.plans.defaults import REPORT_TIME
from feedscope.plans.reports.inputs import read_history
from feedscope.plans.reports.notifications import (
    FULL_REPORT,
    SHORT_REPORT,
    build_report_notifications,
)
from feedscope.sources.logs import read_feed, read_messages
from feedscope.sources.outbox import queue
from feedscope.sources.storage import resolve_output_folder


def daily_feed_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return active users, views, likes, CTR and per-user rates for each day with feed events."""
    return aggregate_daily_traffic(
        read_feed(spark, data_dir, Period.days(first_day, last_day))
    ).select(
        "event_date",
        "dau",
        "views",
        "likes",
        safe_divide("likes", "views").alias("ctr"),
        safe_divide("likes", "dau").alias("likes_per_user"),
        safe_divide("views", "dau").alias("views_per_user"),
    )


def weekly_kpis(
    spark: SparkSession, data_dir: str, *, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the short report's chart data for the past week: DAU, likes and views in thousands, CTR in percent."""
    daily_traffic = aggregate_daily_traffic(
        read_feed(spark, data_dir, Period.trailing_days(run_time, SHORT_REPORT_DAYS))
    )
    kpi_columns = [expr.alias(name) for name, expr in kpis().items()]
    return daily_traffic.select(
        "event_date", format_month_day("event_date").alias("day_label"), *kpi_columns
    )


def daily_engagement(
    spark: SparkSession, data_dir: str, *, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return daily views, likes and messages per user for the past two weeks.

    Only events with a non-null `user_id` count. Days with only anonymous feed events have zero counts and null rates.
    """
    period = Period.trailing_days(run_time, FULL_REPORT_DAYS)
    feed = read_feed(spark, data_dir, period).withColumn(
        "action", when(col("user_id").isNotNull(), col("action"))
    )
    daily_traffic = with_message_counts(
        aggregate_daily_traffic(feed, on_posts=False),
        read_messages(spark, data_dir, period),
    )
    return daily_traffic.withColumns(engagement_rates()).drop("dau", "messages")


def day_over_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded day-over-day changes in the full report's seven metrics over all history."""
    daily_counts = with_message_counts(
        daily_audience(read_feed(spark, data_dir)), read_messages(spark, data_dir)
    )
    rates = engagement_rates()
    metrics = ["dau", "new_users", "left_users", *rates]
    return with_day_over_day(
        unpivot_metrics(daily_counts.withColumns(rates), ["event_date"], metrics)
    )


def daily_post_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return likes, views and CTR per post and day, the data from which top posts are selected."""
    posts = aggregate_daily_post_traffic(
        read_feed(spark, data_dir, Period.days(first_day, last_day))
    )
    return posts.withColumn("ctr", safe_divide("likes", "views"))


def daily_top_posts(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return each day's top `count` posts by views, breaking ties by lowest post ID."""
    posts = get_most_viewed_posts(read_feed(spark, data_dir), count)
    return posts.select("event_date", "post_rank", "post_id", "views", "likes")


def week_overlay(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = REPORT_TIME,
    lifecycles: str | None = None,
) -> DataFrame:
    """Return the full report's chart data: audience and CTR, with the previous week overlaid on the current one."""
    audience = two_weeks(
        read_history(spark, data_dir, run_time, lifecycles), run_time, run_time
    )
    return audience.select(
        "event_date",
        "week_label",
        "chart_date",
        "dau",
        "new_users",
        "left_users",
        "ctr_pct",
    )


def short_kpi_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = REPORT_TIME,
    outbox: str | None = None,
) -> DataFrame:
    """Queue the morning digest with yesterday's four headline KPIs and a chart of the past week.

    Also returns the report. Idempotent: rerunning for the same day queues no duplicates.
    """
    feed = read_feed(spark, data_dir, Period.trailing_days(run_time, SHORT_REPORT_DAYS))
    return _publish_report(
        build_short_reports(feed, run_time, run_time), SHORT_REPORT, outbox
    )


def full_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = REPORT_TIME,
    outbox: str | None = None,
    lifecycles: str | None = None,
    baseline_days: int = BASELINE_DAYS,
    compare_as_shown: bool = True,
) -> DataFrame:
    """Queue a message with yesterday's audience and engagement, their changes, the top post and a two-week chart.

    Also returns the report. Idempotent: rerunning for the same day queues no duplicates. If `lifecycles` points
    to the table maintained by `user_lifecycle_upsert`, only a month of the log is processed. See
    `build_full_reports` for the remaining options.
    """
    report = build_full_reports(
        read_history(spark, data_dir, run_time, lifecycles),
        read_messages(spark, data_dir, Period.trailing_days(run_time, 2)),
        run_time,
        run_time,
        baseline_days=baseline_days,
        compare_as_shown=compare_as_shown,
    )
    return _publish_report(report, FULL_REPORT, outbox)


def _publish_report(report: DataFrame, kind: str, outbox: str | None) -> DataFrame:
    report = materialize(report)
    queue(
        build_report_notifications(report, kind),
        resolve_output_folder(report.sparkSession, outbox, "outbox"),
    )
    return report.drop("chart")
