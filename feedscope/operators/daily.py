"""Date operations on tables already aggregated to a few rows per day.

Lookbacks use dates rather than row offsets, so a missing day cannot misalign a comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    first,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from feedscope.functions.numeric import change_pct, total


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per `event_date` from `start_date` to `end_date`, inclusive."""
    day_offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("event_date")
    )


def with_empty_days(daily: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Append a row of nulls for each date, so downstream aggregations cover the full date range."""
    return daily.unionByName(
        build_date_spine(daily.sparkSession, start_date, end_date),
        allowMissingColumns=True,
    )


def explode_lookback(daily: DataFrame, day_offsets: Iterable[int]) -> DataFrame:
    """Explode each row by `day_offsets`, storing the offset in `days_ago` and shifting `event_date` forward by it."""
    exploded = daily.withColumn("days_ago", explode(lit(list(day_offsets))))
    return exploded.withColumn("event_date", date_add("event_date", "days_ago"))


def explode_report_dates(
    daily: DataFrame, start_date: date, end_date: date, lookback_days: int
) -> DataFrame:
    """Repeat each row for every `report_date` from `start_date` to `end_date` whose lookback window includes it."""
    earliest = greatest("event_date", lit(start_date))
    latest = least(date_add("event_date", lookback_days - 1), lit(end_date))
    return daily.filter(earliest <= latest).withColumn(
        "report_date", explode(sequence(earliest, latest))
    )


def lookback_sum(
    value: Column, min_offset: int, max_offset: int | None = None
) -> Column:
    """Sum `value` where `days_ago` is between `min_offset` and `max_offset` (default: `min_offset`), inclusive."""
    return total(
        when(
            col("days_ago").between(
                min_offset, min_offset if max_offset is None else max_offset
            ),
            value,
        )
    )


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns to one row per key and `metric`, with `value` cast to double."""
    values = df.select(*keys, *[col(metric).cast("double") for metric in metrics])
    return values.unpivot(list(keys), list(metrics), "metric", "value")


def with_day_over_day(series: DataFrame, by: Sequence[str] = ("metric",)) -> DataFrame:
    """Add the preceding calendar day's value and the percent change; both are null after a gap."""
    previous_day_window = (
        Window.partitionBy(*by).orderBy(unix_date("event_date")).rangeBetween(-1, -1)
    )
    with_previous = series.withColumn(
        "previous_value", first("value").over(previous_day_window)
    )
    return with_previous.withColumn("change_pct", change_pct("value", "previous_value"))
