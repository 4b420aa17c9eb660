"""Expressions for UTC dates, weeks and time buckets.

They are computed from epoch offsets, so they are independent of the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

from feedscope.periods import BUCKET, TICK

DAY_SECONDS = 86_400
SECOND_MICROS = 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def event_date() -> Column:
    """Derive `event_date` as the UTC date of a log row's `time`."""
    return utc_date("time").alias("event_date")


def day_start(day: Column | str) -> Column:
    """Return UTC midnight at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY_SECONDS)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    # Day 0 of the epoch was a Thursday, three days after a Monday.
    return date_sub(day, pmod(unix_date(day) + 3, lit(7)))


def bucket_start(timestamp: Column | str, interval: timedelta = BUCKET) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval // TICK)))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + offset // TICK)


def first_report_date(timestamp: Column | str, run_at: timedelta) -> Column:
    """Return the earliest date whose report runs after `timestamp`, given that reports run at `run_at` the next day."""
    return utc_date(shift_timestamp(timestamp, -run_at))


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format the UTC time of day as 24-hour 'HH:mm'."""
    minutes = floor(pmod(unix_seconds(timestamp), lit(DAY_SECONDS)) / 60)
    return format_string("%02d:%02d", floor(minutes / 60), minutes % 60)


def format_month_day(day: Column | str) -> Column:
    """Format the month and day for a chart axis, e.g. '09-15'."""
    return date_format(day, "MM-dd")


def format_report_date(day: Column | str) -> Column:
    """Format a date for a report heading, e.g. '21/09/23'."""
    return date_format(day, "dd/MM/yy")
