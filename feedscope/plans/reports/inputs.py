"""Feed history that audience reports need to distinguish new users from existing ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedscope.functions.clock import day_start
from feedscope.operators.audience import LAPSE_DAYS
from feedscope.operators.reports import FULL_REPORT_DAYS
from feedscope.periods import Period
from feedscope.plans.etl.users import get_merge_watermark
from feedscope.sources.logs import read_feed
from feedscope.sources.tables import SnapshotTable


def read_history(
    spark: SparkSession, data_dir: str, run_time: datetime, lifecycles: str | None
) -> DataFrame:
    """Read the feed history before `run_time` needed to compute audience metrics for the last 14 days.

    Events older than a month are only needed to identify existing users. If `lifecycles` points to the table
    maintained by `user_lifecycle_upsert`, those events are skipped and replaced by one row per user from that
    table. Events not yet merged into the table are still read, so the report is the same either way.
    Unmerged events can be in any date partition, so old files are still opened, then skipped using their statistics.
    """
    feed = read_feed(spark, data_dir, Period(end=run_time))
    if lifecycles is None:
        return feed
    lifecycle_table = SnapshotTable(spark, lifecycles)
    is_recent = Period(
        start=Period.trailing_days(run_time, FULL_REPORT_DAYS + LAPSE_DAYS).start
    ).holds("time")
    users = lifecycle_table.read("user_id bigint, first_date date")
    first_visits = users.select("user_id", day_start("first_date").alias("time"))
    recent_or_unmerged_events = feed.filter(
        is_recent
        | Period(start=get_merge_watermark(lifecycle_table)).holds("loaded_at")
    )
    return recent_or_unmerged_events.unionByName(
        first_visits.filter(~is_recent), allowMissingColumns=True
    )
