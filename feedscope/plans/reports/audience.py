"""Audience reports: growth, churn, retention and reach."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least

from feedscope.execution import materialize, session_defaults
from feedscope.operators.audience import (
    LAPSE_DAYS,
    audience_as_reported,
    daily_user_flows,
    rolling_wau,
    service_overlap,
    weekly_cohorts,
)
from feedscope.operators.lapse import MAX_TRAINING_CUTOFFS, predict_lapses
from feedscope.operators.reports import FULL_REPORT_DAYS
from feedscope.operators.sketches import (
    SKETCH_SETTINGS,
    build_daily_user_sketches,
    estimate_rolling_users,
    estimate_weekly_slice_reach,
)
from feedscope.periods import DAY, Period
from feedscope.plans.defaults import LAPSE_CUTOFF, REPORT_TIME
from feedscope.plans.reports.inputs import read_history
from feedscope.sources.logs import read_feed, read_messages
from feedscope.sources.storage import resolve_output_folder
from feedscope.sources.tables import read_output_table, replace_partitions

ACTIVE_USER_RANGES = {"dau": 1, "wau": 7, "mau": 30}


def audience_dynamics(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = REPORT_TIME,
    lifecycles: str | None = None,
    keep_zeros: bool = False,
) -> DataFrame:
    """Return daily counts of active, new and churned users for the past two weeks.

    Days on which any count is 0 are dropped unless `keep_zeros` is set. If `lifecycles` points to the table
    maintained by `user_lifecycle_upsert`, only a month of the log is processed instead of the full history.
    """
    feed = read_history(spark, data_dir, run_time, lifecycles)
    audience = audience_as_reported(feed, run_time, run_time, FULL_REPORT_DAYS)
    count_columns = ["dau", "new_users", "left_users"]
    return (
        audience if keep_zeros else audience.filter(least(*count_columns) > 0)
    ).select("event_date", *count_columns)


def audience_flows(
    spark: SparkSession, data_dir: str, *, lapse_days: int = LAPSE_DAYS
) -> DataFrame:
    """Return daily active users by lifecycle state, plus churned users. A day's row is final once the day ends."""
    return daily_user_flows(read_feed(spark, data_dir), lapse_days)


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's rolling 7-day audience as user-days and distinct users, with the week-over-week change."""
    return rolling_wau(read_feed(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by first-seen week, which shows whether users acquired by a campaign are retained."""
    return weekly_cohorts(read_feed(spark, data_dir))


def feed_messenger_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users of the feed only, the messenger only and both, along with the app-wide total."""
    return service_overlap(read_feed(spark, data_dir), read_messages(spark, data_dir))


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Estimate distinct users over trailing 1-, 7- and 30-day windows from stored daily sketches.

    Overwrites the sketch partitions for the given days in `target`, then computes the result from the stored
    sketches alone. A daily run therefore reads only one day of the log, regardless of window length.
    """
    target = resolve_output_folder(spark, target, "user-sketches")
    sketches = build_daily_user_sketches(
        read_feed(spark, data_dir, Period.days(first_day, last_day))
    )
    with session_defaults(spark, SKETCH_SETTINGS):
        replace_partitions(sketches, target, "event_date")
    return estimate_rolling_users(
        read_output_table(spark, target, sketches.schema), ACTIVE_USER_RANGES
    )


def approx_slice_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and distinct posts per slice and week, with about 1% relative error."""
    with session_defaults(spark, SKETCH_SETTINGS):
        return materialize(estimate_weekly_slice_reach(read_feed(spark, data_dir)))


def lapse_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = LAPSE_CUTOFF,
    training_cutoffs: int = MAX_TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict the probability that each user active in the 14 days before `cutoff` is inactive for the next 15.

    `training_cutoffs` (at most 21) limits the training set to that many daily snapshots of all users, taken on
    the most recent days whose outcomes were fully observed by `cutoff`.
    """
    feed = read_feed(
        spark, data_dir, Period.days(None, cutoff + (LAPSE_DAYS - 1) * DAY)
    )
    return predict_lapses(feed, cutoff, training_cutoffs)
