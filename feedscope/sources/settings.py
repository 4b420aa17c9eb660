"""Readers for the manually maintained settings tables: experiments, campaigns and alert rules."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from feedscope.execution import write_through
from feedscope.periods import DAY, Period, merge_day_ranges
from feedscope.sources.schemas import (
    ALERT_RULES,
    CAMPAIGNS,
    EXPERIMENTS,
    SCHEMAS,
    schema_ddl,
    read_table,
)

# Settings tables with up to this many rows are broadcast. Larger ones use a shuffle join.
SMALL_TABLE_ROWS = 10_000
# Broadcast threshold for calendars, i.e. settings exploded to one row per day.
SMALL_CALENDAR_ROWS = 500_000
# Maximum number of periods in a scan filter. Above this, they are collapsed into one covering period.
FILTER_PERIODS = 32
# A shuffle join with a calendar uses one salt value per core, up to this limit.
MAX_SALTS = 1_024

MONITORED_METRICS = (
    "active_users_feed",
    "likes",
    "views",
    "ctr",
    "active_users_messages",
    "messages",
)


class Experiment(NamedTuple):
    """A comparison of two `exp_group` values over an inclusive date range."""

    experiment: str
    control_group: int
    test_group: int
    start_date: date
    end_date: date


class Campaign(NamedTuple):
    """An intervention from `post_start` to `post_end`, with a baseline that starts on `pre_start`."""

    campaign: str
    pre_start: date
    post_start: date
    post_end: date
    followup_end: date


class AlertRule(NamedTuple):
    """Alert bounds for a metric: `a` interquartile ranges beyond the quartiles of its last `n` values."""

    metric: str
    n: int
    a: float


@dataclass(frozen=True)
class Settings:
    """A validated settings table with per-column minimums (`least`) and maximums (`greatest`).

    `rows` holds the collected rows of a small table and is only an optimization. Without it, jobs scan the full
    range of dates and arms and use shuffle joins.
    """

    table: DataFrame
    least: Row
    greatest: Row
    rows: Sequence[Experiment | Campaign] | None

    def small(self, df: DataFrame) -> DataFrame:
        """Broadcast `df` if the settings table is small. `df` must have a fixed number of rows per settings row."""
        return df if self.rows is None else broadcast(df)

    def periods(
        self, start_col: str, end_col: str, lookback_days: int = 0
    ) -> list[Period]:
        """Return the periods to scan to cover `start_col` minus `lookback_days` through `end_col`."""
        if self.rows is None:
            return [
                Period.days(
                    self.least[start_col] - lookback_days * DAY, self.greatest[end_col]
                )
            ]
        periods = merge_day_ranges(self._ranges(start_col, end_col, lookback_days))
        return (
            periods
            if len(periods) <= FILTER_PERIODS
            else [Period(periods[0].start, periods[-1].end)]
        )

    def may_name(self, value: Column, *columns: str) -> Column:
        """Build a scan filter that matches every value in the given settings columns, and possibly others."""
        if self.rows is None:
            bounds = [
                stats[name] for stats in (self.least, self.greatest) for name in columns
            ]
            return value.between(min(bounds), max(bounds))
        return value.isin(
            sorted({getattr(row, name) for row in self.rows for name in columns})
        )

    def days(self, start_col: str, end_col: str, lookback_days: int = 0) -> DataFrame:
        """Explode each date range to one row per `event_date`, which turns a range join into an equi-join."""
        return self.table.withColumn(
            "event_date", explode(sequence(date_sub(start_col, lookback_days), end_col))
        )

    def join_days(
        self, daily_df: DataFrame, start_col: str, end_col: str, lookback_days: int = 0
    ) -> DataFrame:
        """Join a large table, aggregated by `event_date` and another key, to the calendar from `days`."""
        range_args = start_col, end_col, lookback_days
        return join_calendar(
            daily_df,
            self.days(*range_args),
            self.day_count(*range_args),
            ["event_date"],
            daily_df.columns,
        )

    def day_count(self, start_col: str, end_col: str, lookback_days: int = 0) -> float:
        """Return the row count of `days`, or infinity if it is unknown."""
        if self.rows is None:
            return math.inf
        return sum(
            (end - start).days + 1
            for start, end in self._ranges(start_col, end_col, lookback_days)
        )

    def _ranges(
        self, start_col: str, end_col: str, lookback_days: int
    ) -> list[tuple[date, date]]:
        return [
            (getattr(row, start_col) - lookback_days * DAY, getattr(row, end_col))
            for row in self.rows
        ]


def join_calendar(
    rows: DataFrame,
    calendar_df: DataFrame,
    calendar_row_count: float,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Join a large table to a settings calendar with at most `calendar_row_count` rows.

    A small calendar is broadcast. A large one uses a shuffle join, salted by `salt_cols` because the join keys
    have low cardinality.
    """
    if calendar_row_count <= SMALL_CALENDAR_ROWS:
        return rows.join(broadcast(calendar_df), list(join_keys))
    num_salts = min(rows.sparkSession.sparkContext.defaultParallelism, MAX_SALTS)
    # Materialize so Spark sees the true size. Its estimate ignores the explode, so it would broadcast a large calendar.
    salted_df = write_through(
        calendar_df.withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
    )
    return (
        rows.withColumn("salt", pmod(F.hash(*salt_cols), lit(num_salts)))
        .join(salted_df, [*join_keys, "salt"])
        .drop("salt")
    )


def read_experiments(
    spark: SparkSession, data_dir: str, given: Sequence[Experiment] | None = None
) -> Settings:
    """Load and validate experiments from `given` if provided, otherwise from `data_dir`."""
    constraint = "control_group <> test_group AND start_date <= end_date"
    error_message = (
        "an experiment needs a name, two different groups and at least one day"
    )
    return _read_settings(
        spark, data_dir, EXPERIMENTS, Experiment, given, constraint, error_message
    )


def read_campaigns(
    spark: SparkSession, data_dir: str, given: Sequence[Campaign] | None = None
) -> Settings:
    """Load and validate campaigns from `given` if provided, otherwise from `data_dir`."""
    constraint = "date_diff(post_start, pre_start) >= 3 AND post_end BETWEEN post_start AND followup_end"
    error_message = "a campaign needs a name, a baseline of three days or more and its dates in order"
    return _read_settings(
        spark, data_dir, CAMPAIGNS, Campaign, given, constraint, error_message
    )


def read_alert_rules(
    spark: SparkSession, data_dir: str, given: Sequence[AlertRule] | None = None
) -> list[AlertRule]:
    """Load and validate alert rules from `given` or else `data_dir`, allowing at most one per monitored metric."""
    if given is None:
        rules_df = read_table(spark, data_dir, ALERT_RULES).select(
            *SCHEMAS[ALERT_RULES]
        )
        given = rules_df.take(len(MONITORED_METRICS) + 1)
    rules = [AlertRule(*rule) for rule in given]
    if len({rule.metric for rule in rules}) < len(rules):
        raise ValueError(f"a metric has more than one alert rule: {rules}")
    for rule in rules:
        if rule.metric not in MONITORED_METRICS or rule.n < 2 or rule.a <= 0:
            raise ValueError(
                f"a rule needs one of {MONITORED_METRICS}, n of 2 or more and a positive a: {rule}"
            )
    return rules


def create_settings_df(
    spark: SparkSession, table: str, rows: Sequence[Experiment | Campaign | AlertRule]
) -> DataFrame:
    """Create a settings DataFrame. Using Arrow embeds the rows in the query plan, so Spark knows their size."""
    arrow_table = pa.table(
        {name: [getattr(row, name) for row in rows] for name in SCHEMAS[table]}
    )
    return spark.createDataFrame(arrow_table, schema_ddl(table))


def _read_settings(
    spark: SparkSession,
    data_dir: str,
    table: str,
    kind: type,
    given: Sequence[tuple] | None,
    valid: str,
    need: str,
) -> Settings:
    """Read settings and check that every row has a unique name and satisfies the SQL predicate `valid`.

    Validation runs as a single aggregation regardless of table size. `need` is the error message for an invalid row.
    """
    df = None
    if given is None:
        df = read_table(spark, data_dir, table).select(*SCHEMAS[table])
        given = df.take(SMALL_TABLE_ROWS + 1)
    rows = [kind(*row) for row in given]
    is_small = len(given) <= SMALL_TABLE_ROWS
    if is_small or df is None:
        df = create_settings_df(spark, table, rows)

    name_col, *value_cols = SCHEMAS[table]
    invalid_row_agg = F.min(
        when(col(name_col).isNull() | ~expr(valid).eqNullSafe(True), struct("*"))
    )
    min_max_aggs = [
        struct(*[agg_fn(column).alias(column) for column in value_cols])
        for agg_fn in (F.min, F.max)
    ]
    checks_df = (df.coalesce(1) if is_small else df).agg(
        invalid_row_agg, count(name_col) > count_distinct(name_col), *min_max_aggs
    )
    invalid_row, has_duplicates, min_values, max_values = checks_df.first()
    if invalid_row is not None:
        raise ValueError(f"{need}: {invalid_row}")
    if has_duplicates:
        raise ValueError(f"two rows of {table} have the same name")
    return Settings(df, min_values, max_values, rows if is_small else None)
