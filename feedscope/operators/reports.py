"""Metrics, message text and charts for the short and full daily reports.

Each builder processes all daily runs from `first_run` to `last_run` in one pass. Results are keyed by
`report_date` and match what that day's run would have produced. For a single run, pass the same time twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    date_add,
    date_diff,
    format_string,
    when,
)

from feedscope.functions.clock import format_report_date, day_start
from feedscope.functions.numeric import (
    change_pct,
    format_metric,
    percent,
    to_thousands,
    sum_columns,
    round_two_decimals,
)
from feedscope.operators.audience import WEEK_DAYS, audience_as_reported
from feedscope.operators.daily import (
    explode_report_dates,
    lookback_sum,
    with_empty_days,
)
from feedscope.operators.traffic import (
    aggregate_daily_traffic,
    engagement_rates,
    get_most_viewed_posts,
    with_message_counts,
)
from feedscope.periods import DAY, Period, last_complete_day
from feedscope.sources.outbox import collect_chart_line

SHORT_REPORT_DAYS = 7
FULL_REPORT_DAYS = 14
# The week-over-week baseline is the first 8 of the 14 days, so flat traffic is reported as -12.5%.
BASELINE_DAYS = 8
CURRENT_WEEK = "current week"
PREVIOUS_WEEK = "previous week"


def kpis() -> dict[str, Column]:
    """Return the short report's four KPI expressions, computed from daily `dau`, `likes` and `views`."""
    in_thousands = {
        f"{name}_k": to_thousands(name) for name in ("dau", "likes", "views")
    }
    return {**in_thousands, "ctr_pct": percent("likes", "views")}


def build_short_reports(
    feed: DataFrame, first_run: datetime, last_run: datetime
) -> DataFrame:
    """Build one row per report date with the rounded `kpis`, a `message` and a seven-day `chart`."""
    first_day = last_complete_day(first_run)
    last_day = last_complete_day(last_run)
    lookback_start = first_day - (SHORT_REPORT_DAYS - 1) * DAY
    traffic = aggregate_daily_traffic(
        feed.filter(Period.days(lookback_start, last_day).holds("time"))
    )
    daily = (
        with_empty_days(traffic, lookback_start, last_day)
        .groupBy("event_date")
        .agg(*sum_columns("dau", "likes", "views"))
    )
    message = format_string(
        "Key metrics for %s\nDAU: %s thousand\nLikes: %s thousand\nViews: %s thousand\nCTR: %s",
        "date_label",
        *[format_metric(col(name)) for name in ("dau_k", "likes_k", "views_k")],
        format_metric(col("ctr_pct"), "%.2f%%"),
    )
    return (
        _with_days_ago(
            explode_report_dates(daily, first_day, last_day, SHORT_REPORT_DAYS)
        )
        .groupBy("report_date", format_report_date("report_date").alias("date_label"))
        .agg(
            *[
                round_two_decimals(_value_on_day(0, value)).alias(name)
                for name, value in kpis().items()
            ],
            array(
                *[
                    collect_chart_line(name, day_start("event_date"), y)
                    for name, y in kpis().items()
                ]
            ).alias("chart"),
        )
        .withColumn("message", message)
    )


def two_weeks(feed: DataFrame, first_run: datetime, last_run: datetime) -> DataFrame:
    """Build 14 days of audience metrics per report. `chart_date` overlays the previous week on the current one."""
    is_current_week = col("days_ago") < WEEK_DAYS
    return _with_days_ago(
        audience_as_reported(feed, first_run, last_run, FULL_REPORT_DAYS)
    ).withColumns(
        {
            "week_label": when(is_current_week, CURRENT_WEEK).otherwise(PREVIOUS_WEEK),
            "chart_date": date_add(
                "event_date", when(is_current_week, 0).otherwise(WEEK_DAYS)
            ),
            "ctr_pct": percent("likes", "views"),
        }
    )


def build_full_reports(
    feed: DataFrame,
    messages: DataFrame,
    first_run: datetime,
    last_run: datetime,
    *,
    baseline_days: int = BASELINE_DAYS,
    compare_as_shown: bool = True,
) -> DataFrame:
    """Build reports with audience and engagement metrics, their changes, the top post, a `message` and a two-week `chart`.

    `wau` is the sum of seven DAU values, so it counts user-days. Pass `baseline_days=7` to compare it with
    exactly the previous week. A ratio's day-over-day change uses the current value rounded to two decimals
    unless `compare_as_shown` is False.
    """
    first_day = last_complete_day(first_run)
    last_day = last_complete_day(last_run)

    def build_metric_columns(
        name: str, value: Column, *, is_ratio: bool = False
    ) -> list[Column]:
        raw_value = _value_on_day(0, value)
        display_value = round_two_decimals(raw_value) if is_ratio else raw_value
        change = change_pct(
            display_value if compare_as_shown else raw_value, _value_on_day(1, value)
        )
        return [
            display_value.alias(name),
            round_two_decimals(change).alias(f"{name}_dtd"),
        ]

    dau = col("dau")
    wau = lookback_sum(dau, 0, WEEK_DAYS - 1)
    baseline = lookback_sum(dau, FULL_REPORT_DAYS - baseline_days, FULL_REPORT_DAYS - 1)
    chart_lines = [
        collect_chart_line(
            f"{name}, {week}",
            when(col("week_label") == week, day_start("chart_date")),
            col(name),
        )
        for name in ("dau", "new_users", "left_users", "ctr_pct")
        for week in (CURRENT_WEEK, PREVIOUS_WEEK)
    ]
    recent_messages = messages.filter(
        Period.days(first_day - DAY, last_day).holds("time")
    )
    metrics = (
        with_message_counts(two_weeks(feed, first_run, last_run), recent_messages)
        .groupBy("report_date")
        .agg(
            *build_metric_columns("dau", dau),
            wau.alias("wau"),
            round_two_decimals(change_pct(wau, baseline)).alias("wau_wtw"),
            *build_metric_columns("new_users", col("new_users")),
            *build_metric_columns("left_users", col("left_users")),
            *[
                column
                for name, rate in engagement_rates().items()
                for column in build_metric_columns(name, rate, is_ratio=True)
            ],
            array(*chart_lines).alias("chart"),
        )
    )
    top_post = get_most_viewed_posts(
        feed.filter(Period.days(first_day, last_day).holds("time")), 1
    ).select(
        col("event_date").alias("report_date"),
        col("post_id").alias("top_post_id"),
        col("likes").alias("top_post_likes"),
        col("views").alias("top_post_views"),
    )
    return metrics.join(top_post, "report_date", "left").withColumn(
        "message", _format_full_report_message()
    )


def _format_full_report_message() -> Column:
    def format_line(
        label: str, value: Column, change_col: str, period: str = "day"
    ) -> Column:
        return format_string(
            f"{label}: %s (%s {period} on {period})",
            value,
            format_metric(col(change_col), "%+.2f%%"),
        )

    top_post_text = format_string(
        "%d (%d likes, %d views)", "top_post_id", "top_post_likes", "top_post_views"
    )
    return concat_ws(
        "\n",
        format_string("Metrics for %s", format_report_date("report_date")),
        format_line("DAU", col("dau"), "dau_dtd"),
        format_line("WAU", col("wau"), "wau_wtw", period="week"),
        format_line("New users", col("new_users"), "new_users_dtd"),
        format_line("Users who left", col("left_users"), "left_users_dtd"),
        format_line("CTR", format_metric(col("ctr_pct"), "%.2f%%"), "ctr_pct_dtd"),
        format_line(
            "Likes per user", format_metric(col("likes_per_user")), "likes_per_user_dtd"
        ),
        format_line(
            "Views per user", format_metric(col("views_per_user")), "views_per_user_dtd"
        ),
        format_line(
            "Messages per user",
            format_metric(col("messages_per_user")),
            "messages_per_user_dtd",
        ),
        format_string(
            "Most viewed post: %s",
            when(col("top_post_id").isNull(), "none").otherwise(top_post_text),
        ),
    )


def _with_days_ago(df: DataFrame) -> DataFrame:
    return df.withColumn("days_ago", date_diff("report_date", "event_date"))


def _value_on_day(days_ago: int, value: Column) -> Column:
    return F.max(when(col("days_ago") == days_ago, value))
