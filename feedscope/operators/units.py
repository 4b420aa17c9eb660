"""Experiment units (one row per experiment, arm and user) and the per-user metrics derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from feedscope.functions.actions import action_counts, is_action
from feedscope.functions.clock import (
    DAY_SECONDS,
    SECOND_MICROS,
    bucket_start,
    day_start,
    event_date,
)
from feedscope.functions.hashing import hash_bucket
from feedscope.functions.numeric import safe_divide, sum_columns
from feedscope.periods import TICK
from feedscope.sources.settings import Settings, join_calendar

EXPERIMENT_KEYS = ("experiment",)
ARM_KEYS = ("experiment", "exp_group", "is_test")
NUM_BUCKETS = 50
SMOOTHING_VIEWS = 5
SESSION_GAP = timedelta(minutes=30)
RANGE_JOIN_BIN_DAYS = 28


def explode_arms(experiments: DataFrame) -> DataFrame:
    """Explode each experiment into a control row and a test row, with `exp_group` and `is_test`."""
    arm_structs = [
        struct(col(group_col).alias("exp_group"), lit(is_test).alias("is_test"))
        for group_col, is_test in (("control_group", False), ("test_group", True))
    ]
    return experiments.select(
        "experiment", "start_date", "end_date", inline(array(*arm_structs))
    )


def build_exposures(
    feed: DataFrame, experiments: Settings, lookback_days: int = 0
) -> DataFrame:
    """Join feed events with a `user_id` to every experiment matching their arm and date, including `lookback_days` before it.

    Arms are reused by hundreds of experiments over time, so the range join includes a time bin in its join key.
    """

    def to_time_bin(time_col: str) -> Column:
        return (unix_seconds(time_col) / (RANGE_JOIN_BIN_DAYS * DAY_SECONDS)).cast(
            "int"
        )

    binned_arms = (
        explode_arms(experiments.table)
        .withColumn("opens", day_start(date_sub("start_date", lookback_days)))
        .withColumn("closes", day_start(date_add("end_date", 1)))
        .withColumn(
            "stretch", explode(sequence(to_time_bin("opens"), to_time_bin("closes")))
        )
    )
    # Upper bound: two arms per experiment, each spanning at most two bins per day.
    max_rows = 2 * 2 * experiments.day_count("start_date", "end_date", lookback_days)
    user_events = feed.filter(col("user_id").isNotNull()).withColumn(
        "stretch", to_time_bin("time")
    )
    return (
        join_calendar(
            user_events,
            binned_arms,
            max_rows,
            ["exp_group", "stretch"],
            ["user_id", "time"],
        )
        .filter((col("time") >= col("opens")) & (col("time") < col("closes")))
        .drop("stretch", "opens", "closes")
    )


def aggregate_unit_counts(
    events: DataFrame, *extra_aggs: Column, by: Sequence[str] = ARM_KEYS
) -> DataFrame:
    """Aggregate `likes`, `views` and `ctr` per unit. A user seen in both arms counts as a unit in each."""
    return (
        events.groupBy(*by, "user_id")
        .agg(*action_counts(), *extra_aggs)
        .withColumn("ctr", safe_divide("likes", "views"))
    )


def build_frequency_table(
    units: DataFrame, by: Sequence[Column | str] = ARM_KEYS
) -> DataFrame:
    """Count `units` per (`likes`, `views`) pair within each group.

    The result is sufficient for any statistic of these two counts and barely grows with the number of
    users, so multi-pass analyses run on it instead of the unit-level data.
    """
    return units.groupBy(*by, "likes", "views", "ctr").agg(count("*").alias("units"))


def aggregate_bucket_totals(units: DataFrame, buckets: int = NUM_BUCKETS) -> DataFrame:
    """Hash users into buckets and aggregate `units`, `likes`, `views` and `bucket_ctr` per arm and bucket."""
    return (
        units.groupBy(*ARM_KEYS, hash_bucket("user_id", buckets).alias("bucket"))
        .agg(count("*").alias("units"), *sum_columns("likes", "views"))
        .withColumn("bucket_ctr", safe_divide("likes", "views"))
    )


def aggregate_overall_counts(
    units: DataFrame, by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Aggregate `all_likes` and `all_views` per group. Their ratio is the overall CTR, not the mean per-user CTR."""
    weight = lit(1) if weight_col is None else col(weight_col)
    sums = [
        F.sum(col(name) * weight).cast("double").alias(f"all_{name}")
        for name in ("likes", "views")
    ]
    return units.groupBy(*by).agg(*sums)


def linearize(
    units: DataFrame, experiments: Settings, weight_col: str | None = None
) -> DataFrame:
    """Add `control_ctr` and `linearized_likes`, defined as likes - control_ctr * views.

    The mean of this additive metric tracks the arm's overall CTR, so a standard t-test applies. See
    Budylin et al., "Consistent transformation of ratio metrics" (2018).
    """
    control_totals = aggregate_overall_counts(
        units.withColumns(_control_counts()), EXPERIMENT_KEYS, weight_col
    )
    # Divide last so that equal fractions give identical floats and a zero-variance arm is still detected.
    numerator = col("likes") * col("all_views") - col("all_likes") * col("views")
    return (
        units.join(experiments.small(control_totals), "experiment")
        .withColumns(
            {
                "control_ctr": safe_divide("all_likes", "all_views"),
                "linearized_likes": safe_divide(numerator, "all_views"),
            }
        )
        .drop("all_likes", "all_views")
    )


def smooth_ctr(
    units: DataFrame,
    experiments: Settings,
    prior_views: float = SMOOTHING_VIEWS,
    weight_col: str | None = None,
) -> DataFrame:
    """Add `smoothed_ctr`, using additive smoothing with `prior_views` pseudo-views at the arm's overall CTR."""
    numerator = col("likes") * col("all_views") + prior_views * col("all_likes")
    denominator = (col("views") + prior_views) * col("all_views")
    return (
        units.join(
            experiments.small(aggregate_overall_counts(units, ARM_KEYS, weight_col)),
            list(ARM_KEYS),
        )
        .withColumn("smoothed_ctr", safe_divide(numerator, denominator))
        .drop("all_likes", "all_views")
    )


def get_unit_attributes(events: DataFrame) -> DataFrame:
    """Return each unit's `ctr` and the minimum `os`, `gender` and `age` across its events."""
    min_exprs = [F.min(name).alias(name) for name in ("gender", "age")]
    # min() on a string column requires a sort-based aggregation, so pre-aggregate by OS to reduce its input.
    return (
        events.groupBy(*ARM_KEYS, "user_id", "os")
        .agg(*min_exprs, *action_counts())
        .groupBy(*ARM_KEYS, "user_id")
        .agg(
            F.min("os").alias("os"),
            *min_exprs,
            safe_divide(F.sum("likes"), F.sum("views")).alias("ctr"),
        )
    )


def compute_cumulative_ctr(events: DataFrame) -> DataFrame:
    """Compute each unit's cumulative `ctr` per `event_date`, forward-filled from its first active day to the experiment's end."""
    unit_window = Window.partitionBy(*ARM_KEYS, "user_id").orderBy("event_date")
    cumulative_window = unit_window.rowsBetween(Window.unboundedPreceding, 0)
    valid_to = coalesce(date_sub(lead("event_date").over(unit_window), 1), "end_date")
    return (
        events.groupBy(*ARM_KEYS, "end_date", "user_id", event_date())
        .agg(*action_counts())
        .select(
            *ARM_KEYS,
            safe_divide(
                F.sum("likes").over(cumulative_window),
                F.sum("views").over(cumulative_window),
            ).alias("ctr"),
            sequence(unix_date("event_date"), unix_date(valid_to)).alias("days"),
        )
        .select(*ARM_KEYS, "ctr", explode("days").alias("day"))
        .select(*ARM_KEYS, "ctr", date_from_unix_date("day").alias("event_date"))
    )


def compute_session_metrics(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute `units`, `sessions`, `views` and `seconds_online` per arm. Inactivity longer than `gap` ends a session.

    Events in a time bucket of length `gap` share a session, so only its first and last timestamps are needed.
    This limits the window input to a few dozen rows per user per day, even for continuously active accounts.
    """
    event_micros = unix_micros("time")
    time_buckets = events.groupBy(
        *ARM_KEYS, "user_id", bucket_start("time", gap).alias("slot")
    ).agg(
        F.min(event_micros).alias("first"),
        F.max(event_micros).alias("last"),
        count_if(is_action("views")).alias("views"),
    )
    previous_end = lag("last").over(
        Window.partitionBy("user_id", *ARM_KEYS).orderBy("slot")
    )
    idle_micros = col("pause")
    is_same_session = coalesce(idle_micros <= gap // TICK, lit(False))
    online_micros = (
        col("last") - col("first") + when(is_same_session, idle_micros).otherwise(0)
    )
    return (
        time_buckets.withColumn("pause", col("first") - previous_end)
        .groupBy(*ARM_KEYS)
        .agg(
            count_if(idle_micros.isNull()).alias("units"),
            count_if(~is_same_session).alias("sessions"),
            F.sum("views").alias("views"),
            F.sum(online_micros / SECOND_MICROS).alias("seconds_online"),
        )
    )


def _control_counts() -> dict[str, Column]:
    # Null out the test arm instead of filtering it, so both sides of the join can reuse one scan and shuffle.
    return {name: when(~col("is_test"), col(name)) for name in ("likes", "views")}
