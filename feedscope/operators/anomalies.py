"""Anomaly detection with rolling interquartile range (IQR) bands.

The input is a long-format time series table: optional grouping keys, `metric`, `ts` and `value`. Each series
is one window partition with one row per bucket, about 35,000 rows a year regardless of log volume. Window
frames are row-based, so they span missing buckets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    format_string,
    get,
    inline,
    isnan,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from feedscope.execution import spread
from feedscope.functions.clock import format_time_of_day, utc_date
from feedscope.functions.numeric import change_pct, format_metric, safe_divide
from feedscope.operators.daily import explode_lookback
from feedscope.sources.outbox import (
    format_message,
    chart_line,
    collect_chart_line,
    to_outbox_rows,
)
from feedscope.sources.settings import AlertRule

# Flag a jump when a value deviates by more than this fraction from the mean of itself and the value JUMP_LAG rows back.
JUMP_LIMIT = 0.2
JUMP_LAG = 2
# A threshold must be exceeded by more than this, so floating-point error never changes a verdict.
TOLERANCE = 1e-9


def required_history_rows(rules: Sequence[AlertRule], jump_lag: int = JUMP_LAG) -> int:
    """Return the maximum number of preceding rows that a verdict can depend on."""
    return max([jump_lag, *(rule.n + rule.n // 2 for rule in rules)])


def with_bands(
    series: DataFrame,
    rules: Sequence[AlertRule],
    by: Sequence[str] = (),
    *,
    centred: bool = False,
    jump_lag: int = JUMP_LAG,
) -> DataFrame:
    """Return one row per input row and matching rule, with `n`, `a`, `q25`, `q75`, `down`, `up` and `jump`.

    Quartiles are computed over the previous n rows and are null unless all n have a value. The band extends
    `a` IQRs beyond the quartiles and is smoothed over the current row and n // 2 preceding rows.
    `centred` also includes following rows, which suits charts but needs data unavailable at alert time.
    """
    series_window = _series_window(by)
    value = col("value")
    window_sizes = sorted({rule.n for rule in rules}) or [2]
    # Use NaN as a placeholder for nulls, which `collect_list` would drop. NaN sorts last.
    previous_values = _previous_rows(
        coalesce(value, lit(float("nan"))), series_window, window_sizes[-1]
    )
    jump = F.abs(
        safe_divide(value, (value + lag(value, jump_lag).over(series_window)) / 2) - 1
    )

    def apply_smoothing_window(aggregate: Column) -> Column:
        frames = {
            n: series_window.rowsBetween(-(n // 2), (n - 1) // 2 if centred else 0)
            for n in window_sizes
        }
        return coalesce(
            *[when(col("n") == n, aggregate.over(frame)) for n, frame in frames.items()]
        )

    # The band is linear in the quartiles, so their sums can be reused for every width. For counts, the sums are exact.
    quartile_aggs = {"lows": F.sum("q25"), "highs": F.sum("q75"), "terms": count("q25")}
    margin = col("a") * (col("highs") - col("lows"))
    return (
        spread(_with_rules(series, rules), *by, "metric", "n")
        .withColumns({"ordered": sort_array(previous_values), "jump": jump})
        .withColumns(
            {"q25": _quantile("ordered", 0.25), "q75": _quantile("ordered", 0.75)}
        )
        .withColumns(
            {
                name: apply_smoothing_window(aggregate)
                for name, aggregate in quartile_aggs.items()
            }
        )
        .withColumn("a", explode("widths"))
        .withColumns(
            {
                "down": safe_divide(col("lows") - margin, "terms"),
                "up": safe_divide(col("highs") + margin, "terms"),
            }
        )
        .drop("ordered", "widths", *quartile_aggs)
    )


def with_verdicts(
    series: DataFrame,
    rules: Sequence[AlertRule],
    by: Sequence[str] = (),
    *,
    jump_limit: float = JUMP_LIMIT,
    jump_lag: int = JUMP_LAG,
) -> DataFrame:
    """Apply `with_bands`, then add `deviation_pct` and the `outside_band`, `jumped` and `fired` flags.

    A verdict depends only on the current and preceding rows, so later rows never change it.
    """
    value = col("value")
    outside_band = exceeds_threshold(col("down"), value) | exceeds_threshold(
        value, col("up")
    )
    jumped = exceeds_threshold(col("jump"), lit(jump_limit))
    return with_bands(series, rules, by, jump_lag=jump_lag).withColumns(
        {
            "deviation_pct": change_pct(value, (col("down") + col("up")) / 2),
            "outside_band": outside_band,
            "jumped": jumped,
            "fired": outside_band | jumped,
        }
    )


def exceeds_threshold(value: Column, threshold: Column) -> Column:
    """Return whether `value` exceeds `threshold` by more than `TOLERANCE`, or false if either is null."""
    return coalesce(value - threshold > TOLERANCE, lit(False))


def alert_message(recipient: str | None = None, link: str | None = None) -> Column:
    """Build the alert text for a `with_verdicts` row, or null if the row did not fire."""
    breach_text = when(col("value") > col("up"), "is above its band").otherwise(
        "is below its band"
    )
    text = format_string(
        "Alert: %s %s at %s UTC. Value %s, deviation from the expected %s.",
        "metric",
        when(col("outside_band"), breach_text).otherwise("has jumped"),
        format_time_of_day("ts"),
        format_metric(col("value")),
        format_metric(col("deviation_pct"), "%.2f%%"),
    )
    return when(col("fired"), format_message(text, recipient, link)).alias("message")


def alert_notifications(
    verdicts: DataFrame,
    is_due: Column,
    recipient: str | None = None,
    link: str | None = None,
) -> DataFrame:
    """Build an outbox row for each fired row matching `is_due`, charting the series from the start of the previous day.

    `verdicts` is read twice and must have one rule per metric.
    """
    dated_verdicts = verdicts.withColumn("event_date", utc_date("ts"))
    two_day_series = (
        explode_lookback(dated_verdicts, [0, 1])
        .groupBy("metric", "event_date")
        .agg(collect_chart_line("value", col("ts"), col("value")).alias("line"))
    )
    num_points = array_position("line.x", col("ts")).cast("int")
    line = chart_line(
        col("metric"),
        F.slice("line.x", 1, num_points),
        F.slice("line.y", 1, num_points),
    )
    alerts = (
        dated_verdicts.filter(col("fired") & is_due)
        .join(two_day_series, ["metric", "event_date"])
        .select(
            "metric", "ts", alert_message(recipient, link), array(line).alias("chart")
        )
    )
    return to_outbox_rows(alerts, "alert", col("ts"), col("metric"))


def summarize_incidents(verdicts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group consecutive fired rows into incidents, with their first and last bucket, length and min/max value."""
    run_id = count_if(~col("fired")).over(
        _series_window(by).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        verdicts.withColumn("run", run_id)
        .filter("fired")
        .groupBy(*by, "metric", "run")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("buckets"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .drop("run")
    )


def find_top_contributors(
    verdicts: DataFrame, slices: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """For each fired row with a band, return the value of each dimension whose count changed most.

    `slices` has an integer `count` per `metric`, `ts`, `dimension` and `dimension_value`. A slice's
    `count_change` is its count minus its mean over the previous n rows. Changes are scaled by n and compared
    as integers, so ties are exact. Ties go to the lexicographically smallest `dimension_value`.
    """
    max_window_size = max((rule.n for rule in rules), default=2)
    comparison_buckets = (
        verdicts.withColumn(
            "earlier", _previous_rows(col("ts"), _series_window(()), max_window_size)
        )
        .filter(col("fired") & col("up").isNotNull())
        .withColumnRenamed("ts", "alert_ts")
        .select(
            "metric",
            "n",
            "alert_ts",
            explode(array_append("earlier", col("alert_ts"))).alias("ts"),
        )
    )
    weight = when(col("ts") == col("alert_ts"), col("n")).otherwise(-1)
    change = col("scaled_change")
    contributor = struct(
        -F.abs(change), "dimension_value", (change / col("n")).alias("count_change")
    )
    return (
        slices.join(comparison_buckets, ["metric", "ts"])
        .groupBy("metric", "n", "alert_ts", "dimension", "dimension_value")
        .agg(F.sum(weight * col("count")).alias("scaled_change"))
        .filter(change != 0)
        .groupBy("metric", col("alert_ts").alias("ts"), "dimension")
        .agg(F.min(contributor).alias("mover"))
        .select(
            "metric", "ts", "dimension", "mover.dimension_value", "mover.count_change"
        )
    )


def _series_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by, "metric", "n").orderBy("ts")


def _with_rules(series: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Explode each row by its metric's window sizes. Rules that differ only in band width share a window."""
    widths_by_metric: dict[str, dict[int, list[float]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for rule in rules:
        widths_by_metric[rule.metric][rule.n].append(float(rule.a))
    windows = lit(None).cast("array<struct<n: int, widths: array<double>>>")
    for metric, widths_by_size in widths_by_metric.items():
        metric_windows = [
            struct(lit(n).alias("n"), lit(widths).alias("widths"))
            for n, widths in widths_by_size.items()
        ]
        windows = when(col("metric") == metric, array(*metric_windows)).otherwise(
            windows
        )
    return series.select("*", inline(windows))


def _previous_rows(value: Column, window: WindowSpec, max_window_size: int) -> Column:
    """Collect the values of the previous n rows, or an empty array if there are fewer than n.

    Frame bounds cannot vary by row, so the largest frame is collected and then sliced.
    """
    return F.slice(
        collect_list(value).over(window.rowsBetween(-max_window_size, -1)),
        -col("n"),
        col("n"),
    )


def _quantile(sorted_col: str, probability: float) -> Column:
    position = (col("n") - 1) * probability
    index = floor(position).cast("int")
    lower = get(sorted_col, index)
    upper = get(sorted_col, index + 1)
    return when(
        ~isnan(get(sorted_col, col("n") - 1)),
        lower + (position - index) * (upper - lower),
    )
