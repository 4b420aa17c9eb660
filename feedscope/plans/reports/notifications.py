"""Outbox backfill for a time range, for example after a scheduler outage."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedscope.execution import materialize, run_concurrently
from feedscope.functions.clock import day_start, shift_timestamp
from feedscope.operators.anomalies import alert_notifications, with_verdicts
from feedscope.operators.intraday import to_metric_series, intraday_buckets, poll_period
from feedscope.operators.reports import build_full_reports, build_short_reports
from feedscope.periods import BUCKET, DAY, TICK, Period, as_utc, floor_to
from feedscope.plans.defaults import MONITORED_TO, POLLS_FROM, REPORTS_FROM, REPORT_AT
from feedscope.sources.logs import read_feed, read_messages
from feedscope.sources.outbox import to_outbox_rows, queue, read_outbox
from feedscope.sources.settings import read_alert_rules
from feedscope.sources.storage import resolve_output_folder

SHORT_REPORT = "short_report"
FULL_REPORT = "full_report"
MAX_RETRIES = 2
RETRY_DELAY = timedelta(seconds=10)

_REPORTS_FROM = as_utc(REPORTS_FROM)
_ALERTS_FROM = as_utc(POLLS_FROM)
_UNTIL = as_utc(MONITORED_TO + DAY)

log = logging.getLogger(__name__)


def build_report_notifications(reports: DataFrame, kind: str) -> DataFrame:
    """Convert reports to outbox rows keyed by scheduled time, so a late retry produces the same deduplication key."""
    return to_outbox_rows(
        reports, kind, shift_timestamp(day_start("report_date"), DAY + REPORT_AT)
    )


def notification_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    reports_from: datetime = _REPORTS_FROM,
    alerts_from: datetime = _ALERTS_FROM,
    until: datetime = _UNTIL,
    outbox: str | None = None,
    addressee: str | None = None,
    link: str | None = None,
    retries: int = MAX_RETRIES,
    retry_delay: timedelta = RETRY_DELAY,
) -> DataFrame:
    """Queue all short reports, full reports and alerts due in a time range, without duplicates, and return the outbox.

    Includes reports scheduled in [`reports_from`, `until`) and alerts for buckets that start at or after
    `alerts_from` and close by `until`. The whole range is computed in one batch, so the cost is largely
    independent of its length. The outbox is append-only, so a failure cannot corrupt existing rows.
    """
    outbox = resolve_output_folder(spark, outbox, "outbox")
    closed_period = Period(end=floor_to(until, BUCKET))
    feed = read_feed(spark, data_dir, closed_period)
    messages = read_messages(spark, data_dir, closed_period)
    rules = read_alert_rules(spark, data_dir)
    first_run = _last_report_time_before(reports_from) + DAY
    last_run = _last_report_time_before(until)

    def build_alert_rows() -> DataFrame:
        verdicts = with_verdicts(
            to_metric_series(intraday_buckets(feed, messages)), rules
        )
        chart_data = materialize(
            verdicts.filter(col("ts") >= poll_period(alerts_from).start)
        )
        return alert_notifications(
            chart_data, col("ts") >= as_utc(alerts_from), addressee, link
        )

    def build_short_report_rows() -> DataFrame:
        return build_report_notifications(
            materialize(build_short_reports(feed, first_run, last_run)), SHORT_REPORT
        )

    def build_full_report_rows() -> DataFrame:
        return build_report_notifications(
            materialize(build_full_reports(feed, messages, first_run, last_run)),
            FULL_REPORT,
        )

    builders = (
        [build_alert_rows, build_full_report_rows, build_short_report_rows]
        if first_run <= last_run
        else [build_alert_rows]
    )
    pending = run_concurrently(
        spark,
        *[
            partial(_run_with_retries, builder, retries, retry_delay)
            for builder in builders
        ],
    )
    _run_with_retries(
        partial(queue, reduce(DataFrame.unionByName, pending), outbox),
        retries,
        retry_delay,
    )
    return read_outbox(spark, outbox).drop("chart")


def _run_with_retries(step: Callable[[], Any], retries: int, delay: timedelta) -> Any:
    """Run `step`, retrying on Spark errors. `AnalysisException` is not retried, as an invalid plan would fail again."""
    for _ in range(retries):
        try:
            return step()
        except AnalysisException:
            raise
        except (Py4JJavaError, PySparkException):
            log.warning("a step failed; trying again in %s", delay, exc_info=True)
            time.sleep(delay.total_seconds())
    return step()


def _last_report_time_before(timestamp: datetime) -> datetime:
    return floor_to(as_utc(timestamp) - REPORT_AT - TICK, DAY) + REPORT_AT
