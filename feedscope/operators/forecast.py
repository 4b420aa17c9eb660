"""Forecasts and prediction intervals for 15-minute counts, based on daily and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    floor,
    lit,
    percentile,
    pmod,
    unix_seconds,
    when,
    zeroifnull,
)

from feedscope.execution import spread
from feedscope.functions.clock import DAY_SECONDS, utc_date
from feedscope.functions.numeric import safe_divide
from feedscope.periods import BUCKET

# Number of most recent training days used to estimate the baseline daily level.
LEVEL_DAYS = 14


def seasonal_forecast(
    series: DataFrame, start_date: date, coverage: float = 0.95
) -> DataFrame:
    """Forecast `expected`, `down` and `up` from `start_date` on, fitted on earlier rows. Series must cover whole days.

    A count is modelled as the recent daily total times a weekday factor times its 15-minute bucket's share of
    the day. Historical shares of that bucket and its neighbours give the expected value and prediction interval.
    Every component is a median or quantile, so the forecast is robust to past outages and campaigns.
    """

    def median(value: Column, *partition_cols: Column | str) -> Column:
        return percentile(value, 0.5).over(
            Window.partitionBy("metric", *partition_cols)
        )

    day_offset = col("day")
    adjacent_buckets = (
        Window.partitionBy("metric")
        .orderBy("second")
        .rangeBetween(-BUCKET.seconds, BUCKET.seconds)
    )
    share = safe_divide("known", col("week_level") * col("weekday_factor"))
    scale = col("recent_level") * col("weekday_factor")
    bounds = {
        name: zeroifnull(scale * col("shares")[i])
        for i, name in enumerate(["down", "expected", "up"])
    }
    # A series has about 35,000 rows a year. Keeping each in one partition avoids further shuffles for the windows.
    return (
        spread(series, "metric")
        .withColumn("day", date_diff(utc_date("ts"), lit(start_date)))
        .withColumn("second", pmod(unix_seconds("ts"), lit(DAY_SECONDS)))
        .withColumn("known", when(day_offset < 0, col("value")))
        .withColumn(
            "day_total", F.sum("known").over(Window.partitionBy("metric", "day"))
        )
        .withColumn("week_level", median(col("day_total"), floor(day_offset / 7)))
        .withColumn(
            "weekday_factor",
            median(safe_divide("day_total", "week_level"), pmod(day_offset, lit(7))),
        )
        .withColumn(
            "recent_level",
            median(
                when(
                    day_offset >= -LEVEL_DAYS,
                    safe_divide("day_total", "weekday_factor"),
                )
            ),
        )
        .withColumn(
            "shares",
            percentile(share, [(1 - coverage) / 2, 0.5, (1 + coverage) / 2]).over(
                adjacent_buckets
            ),
        )
        .filter(day_offset >= 0)
        .select(*series.columns, *[bound.alias(name) for name, bound in bounds.items()])
    )
