"""Audience metrics: active, new and churned users.

Events are first aggregated to one row per user and day. An account then has at most one row per calendar
day regardless of its event volume, which prevents skew in windows partitioned by user.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from feedscope.functions.actions import action_counts, action_flags
from feedscope.functions.clock import (
    event_date,
    first_report_date,
    utc_date,
    week_start,
)
from feedscope.functions.numeric import change_pct, total, sum_columns
from feedscope.operators.daily import (
    explode_report_dates,
    lookback_sum,
    with_empty_days,
    explode_lookback,
)
from feedscope.periods import DAY, Period, last_complete_day, time_of_day

# A user's churn date is this many days after their last activity.
LAPSE_DAYS = 15
WEEK_DAYS = 7


def active_days(feed: DataFrame, horizon: date | None = None) -> DataFrame:
    """Return one row per user and active day, with `likes`, `views` and the adjacent active dates.

    `previous_date` and `next_date` are the user's previous and next active days, and `next_time` is the
    first event time on `next_date`. Days before `horizon` are clamped to it to compact long histories.
    """
    day = (
        utc_date("time")
        if horizon is None
        else greatest(utc_date("time"), lit(horizon))
    )
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    return (
        feed.filter(col("user_id").isNotNull())
        .groupBy("user_id", day.alias("event_date"))
        .agg(F.min("time").alias("first_time"), *action_counts())
        .withColumns(
            {
                "previous_date": lag("event_date").over(user_window),
                "next_date": lead("event_date").over(user_window),
                "next_time": lead("first_time").over(user_window),
            }
        )
    )


def daily_audience(feed: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Compute `dau`, `new_users`, `left_users`, `likes` and `views` per active day, using the full history.

    Users who later return do not count as churned, so new data can lower `left_users` for past days.
    """
    daily = (
        active_days(feed)
        .groupBy("event_date")
        .agg(
            count("*").alias("dau"),
            count_if(col("previous_date").isNull()).alias("new_users"),
            count_if(col("next_date").isNull()).alias("last_seen_users"),
            *sum_columns("likes", "views"),
        )
    )
    return with_left_users(daily, lapse_days).drop("last_seen_users")


def with_left_users(daily: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Sum the counters per active day and add `left_users`, the `last_seen_users` from `lapse_days` days earlier."""
    counters = [
        lookback_sum(col(name), 0).alias(name)
        for name in daily.columns
        if name != "event_date"
    ]
    churned_users = lookback_sum(col("last_seen_users"), lapse_days).alias("left_users")
    daily_totals = (
        explode_lookback(daily, [0, lapse_days])
        .groupBy("event_date")
        .agg(*counters, churned_users)
    )
    return daily_totals.filter(col("dau") > 0)


def audience_as_reported(
    feed: DataFrame,
    first_run: datetime,
    last_run: datetime,
    lookback_days: int,
    lapse_days: int = LAPSE_DAYS,
) -> DataFrame:
    """Compute the last `lookback_days` complete days as of each daily run from `first_run` to `last_run`.

    The result has one row per `report_date` and `event_date`, with the `daily_audience` counters and zeros
    on empty days. Runs differ only in which users are known to have returned, so one log scan covers them all.
    """
    start_date = last_complete_day(first_run)
    end_date = last_complete_day(last_run)
    min_event_date = start_date - (lookback_days - 1) * DAY
    visible_events = feed.filter(Period(end=last_run).holds("time"))
    return_report_date = first_report_date("next_time", time_of_day(last_run)).alias(
        "back_by"
    )
    daily = (
        active_days(visible_events, horizon=min_event_date - (lapse_days + 1) * DAY)
        .groupBy("event_date", return_report_date)
        .agg(
            count("*").alias("dau"),
            count_if(col("previous_date").isNull()).alias("new_users"),
            *sum_columns("likes", "views"),
        )
    )
    lookback_rows = explode_lookback(
        with_empty_days(daily, min_event_date, end_date), [0, lapse_days]
    )
    has_not_returned = col("back_by").isNull() | (col("back_by") > col("report_date"))
    return (
        explode_report_dates(lookback_rows, start_date, end_date, lookback_days)
        .groupBy("report_date", "event_date")
        .agg(
            *[
                lookback_sum(col(name), 0).alias(name)
                for name in ("dau", "new_users", "likes", "views")
            ],
            lookback_sum(when(has_not_returned, col("dau")), lapse_days).alias(
                "left_users"
            ),
        )
    )


def daily_user_flows(feed: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Count new, continuing, returned and churned users as of each active day."""
    days_since_active = date_diff("event_date", "previous_date")
    will_churn = col("next_date").isNull() | (
        date_diff("next_date", "event_date") > lapse_days
    )
    daily = (
        active_days(feed)
        .groupBy("event_date")
        .agg(
            count("*").alias("dau"),
            count_if(days_since_active.isNull()).alias("new_users"),
            count_if(days_since_active <= lapse_days).alias("continuing_users"),
            count_if(days_since_active > lapse_days).alias("returned_users"),
            count_if(will_churn).alias("last_seen_users"),
        )
    )
    return with_left_users(daily, lapse_days).drop("last_seen_users")


def rolling_wau(feed: DataFrame) -> DataFrame:
    """Compute the trailing 7-day audience per active day, as summed DAU (`wau`) and distinct users (`wau_distinct`).

    A user is counted once per window, on their latest active day in it. Each active day therefore counts until
    the user's next one, for at most seven days, which avoids exploding users into seven windows and deduplicating.
    """
    days_counted = least(date_diff("next_date", "event_date"), lit(WEEK_DAYS)).alias(
        "counts_for"
    )
    daily = (
        active_days(feed)
        .groupBy("event_date", days_counted)
        .agg(count("*").alias("users"))
    )
    users = col("users")
    wau = lookback_sum(users, 0, 6)
    return (
        explode_lookback(daily, range(2 * WEEK_DAYS))
        .groupBy("event_date")
        .agg(
            lookback_sum(users, 0).alias("dau"),
            wau.alias("wau"),
            total(when(col("days_ago") < col("counts_for"), users)).alias(
                "wau_distinct"
            ),
            change_pct(wau, lookback_sum(users, 6, 13)).alias("wtw_pct"),
            change_pct(wau, lookback_sum(users, 7, 13)).alias("wtw_7day_pct"),
        )
        .filter(col("dau") > 0)
    )


def weekly_cohorts(feed: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    user_weeks = (
        feed.filter(col("user_id").isNotNull())
        .select("user_id", week_start(utc_date("time")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (
        (date_diff("week", "cohort_week") / WEEK_DAYS).cast("int").alias("weeks_since")
    )
    # Every member is active in the cohort's first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention_pct", 100 * col("active_users") / col("cohort_users"))
    )


def service_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily users of only the feed, only the messenger, and both. Receiving a message is not activity."""
    visits = feed.select(
        event_date(), "user_id", lit(True).alias("in_feed")
    ).unionByName(messages.select(event_date(), "user_id", lit(False).alias("in_feed")))
    uses_feed = col("reads")
    uses_messenger = col("writes")
    return (
        visits.filter(col("user_id").isNotNull())
        .groupBy("event_date", "user_id")
        .agg(
            bool_or("in_feed").alias("reads"), bool_or(~col("in_feed")).alias("writes")
        )
        .groupBy("event_date")
        .agg(
            count_if(~uses_messenger).alias("feed_only"),
            count_if(~uses_feed).alias("messenger_only"),
            count_if(uses_feed & uses_messenger).alias("both_services"),
            count("*").alias("app_users"),
        )
    )


def to_lifecycle_rows(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each feed event to a partial user lifecycle record for `merge_lifecycles` to aggregate."""
    day = utc_date("time")
    return feed.filter(col("user_id").isNotNull()).select(
        "user_id",
        day.alias("first_date"),
        day.alias("last_date"),
        *action_flags(),
        *extra_cols,
    )


def merge_lifecycles(
    lifecycles: DataFrame, *extra_aggs: Column, lapse_days: int = LAPSE_DAYS
) -> DataFrame:
    """Merge partial lifecycle records into one row per user. The result is independent of merge order."""
    return lifecycles.groupBy("user_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        date_add(F.max("last_date"), lapse_days).alias("left_date"),
        *sum_columns("likes", "views"),
        *extra_aggs,
    )
