"""UTC time intervals and their filter predicates."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

DAY = timedelta(days=1)
BUCKET = timedelta(minutes=15)
TICK = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(moment: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time(), UTC)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def floor_to(moment: datetime, step: timedelta) -> datetime:
    """Round `moment` down to the start of its time bucket of length `step`."""
    return EPOCH + (as_utc(moment) - EPOCH) // step * step


def last_complete_day(run_time: datetime) -> date:
    """Return the last complete UTC day before `run_time`, which is the job's report date."""
    return as_utc(run_time).date() - DAY


def time_of_day(moment: datetime) -> timedelta:
    """Return the offset of `moment` from UTC midnight."""
    return as_utc(moment) - floor_to(moment, DAY)


@dataclass(frozen=True)
class Period:
    """A half-open time interval [`start`, `end`). None leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def days(cls, first_day: date | None, last_day: date | None) -> Period:
        """Create a period of whole UTC days from `first_day` to `last_day`, inclusive."""
        return cls(
            None if first_day is None else as_utc(first_day),
            None if last_day in (None, date.max) else as_utc(last_day + DAY),
        )

    @classmethod
    def trailing_days(cls, run_time: datetime, num_days: int) -> Period:
        """Create a period covering the last `num_days` complete days before `run_time`."""
        last_day = last_complete_day(run_time)
        return cls.days(last_day - (num_days - 1) * DAY, last_day)

    def meets(self, day: date) -> bool:
        """Return whether `day` overlaps the period."""
        starts_before_end = self.end is None or as_utc(day) < as_utc(self.end)
        return starts_before_end and (
            self.start is None or as_utc(self.start).date() <= day
        )

    def holds(self, column: str) -> Column:
        """Build a filter for timestamps within the period. Supports predicate pushdown."""
        predicate = lit(True)
        if self.start is not None:
            predicate &= col(column) >= as_utc(self.start)
        if self.end is not None:
            predicate &= col(column) < as_utc(self.end)
        return predicate

    def touches(self, column: str) -> Column:
        """Build a filter for dates that overlap the period."""
        predicate = lit(True)
        if self.start is not None:
            predicate &= col(column) >= as_utc(self.start).date()
        if self.end is not None:
            predicate &= col(column) <= (as_utc(self.end) - TICK).date()
        return predicate


def merge_day_ranges(day_ranges: Iterable[tuple[date, date]]) -> list[Period]:
    """Merge overlapping or adjacent inclusive (first day, last day) ranges into a minimal list of periods."""
    merged: list[list[date]] = []
    for first_day, last_day in sorted(day_ranges):
        if merged and first_day - merged[-1][1] <= DAY:
            merged[-1][1] = max(merged[-1][1], last_day)
        else:
            merged.append([first_day, last_day])
    return [Period.days(first_day, last_day) for first_day, last_day in merged]
