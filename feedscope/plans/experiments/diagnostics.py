"""Pre-rollout diagnostics: sample ratio mismatch, guardrail metrics, segment effects and trends over time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    sqrt,
)

from feedscope.functions.clock import event_date, utc_date
from feedscope.functions.distributions import normal_sf
from feedscope.functions.numeric import safe_divide, sum_columns
from feedscope.operators.daily import unpivot_metrics
from feedscope.operators.slices import SLICE_KEY, by_dimension
from feedscope.operators.ttest import TEST_COLUMNS, compute_moments, welch
from feedscope.operators.units import (
    SESSION_GAP,
    compute_cumulative_ctr,
    compute_session_metrics,
    get_unit_attributes,
    aggregate_unit_counts,
)
from feedscope.plans.experiments.inputs import (
    Experiments,
    build_experiment_keys,
    pad_with_null_rows,
    read_exposures,
    run_welch_tests,
)
from feedscope.sources.logs import read_messages

GUARDRAIL_METRICS = ("likes", "views", "active_days", "messages_sent")


def split_balance_check(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Experiments = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Check for sample ratio mismatch with a chi-square test of a 50/50 split, and count users seen in both arms."""
    settings, exposures = read_exposures(spark, data_dir, experiments)
    users = exposures.groupBy("experiment", "user_id").agg(
        bool_or(~col("is_test")).alias("in_control"),
        bool_or("is_test").alias("in_test"),
    )
    n_control = col("n_control")
    n_test = col("n_test")
    return (
        pad_with_null_rows(users, build_experiment_keys(settings))
        .groupBy("experiment")
        .agg(
            count_if("in_control").alias("n_control"),
            count_if("in_test").alias("n_test"),
            count_if(col("in_control") & col("in_test")).alias("users_in_both"),
        )
        .withColumn(
            "chi_square", safe_divide((n_control - n_test) ** 2, n_control + n_test)
        )
        .withColumn("p_value", 2 * normal_sf(sqrt("chi_square")))
        .withColumn("imbalanced", col("p_value") <= alpha)
    )


def experiment_guardrails(
    spark: SparkSession, data_dir: str, *, experiments: Experiments = None
) -> DataFrame:
    """Run Welch's t-tests on the per-user guardrail metrics: likes, views, active days and messages sent."""
    settings, exposures = read_exposures(spark, data_dir, experiments)
    messages = read_messages(
        spark, data_dir, settings.periods("start_date", "end_date")
    )
    daily_counts = messages.groupBy("user_id", event_date()).agg(
        count("receiver_id").alias("messages_sent")
    )
    experiment_daily_counts = settings.join_days(daily_counts, "start_date", "end_date")
    message_totals = experiment_daily_counts.groupBy("experiment", "user_id").agg(
        *sum_columns("messages_sent")
    )
    units = (
        aggregate_unit_counts(
            exposures, count_distinct(utc_date("time")).alias("active_days")
        )
        .join(message_totals, ["experiment", "user_id"], "left")
        .fillna(0, ["messages_sent"])
    )
    metric_values = unpivot_metrics(units, ["experiment", "is_test"], GUARDRAIL_METRICS)
    test_results = run_welch_tests(
        metric_values, build_experiment_keys(settings, GUARDRAIL_METRICS), "value"
    )
    return test_results.select("experiment", "metric", *TEST_COLUMNS)


def experiment_segment_effects(
    spark: SparkSession, data_dir: str, *, experiments: Experiments = None
) -> DataFrame:
    """Test CTR by OS, gender and age decade, since the overall average can mask opposing segment effects.

    The p-values are not corrected for multiple comparisons.
    """
    _, exposures = read_exposures(spark, data_dir, experiments)
    units = get_unit_attributes(exposures).filter(col("ctr").isNotNull())
    units_with_decade = units.withColumn("age_decade", floor(col("age") / 10) * 10)
    segments = by_dimension(units_with_decade, ["os", "gender", "age_decade"])
    keys = ["experiment", *SLICE_KEY]
    return welch(compute_moments(segments, keys, "ctr")).select(*keys, *TEST_COLUMNS)


def experiment_cumulative_trend(
    spark: SparkSession, data_dir: str, *, experiments: Experiments = None
) -> DataFrame:
    """Test cumulative CTR for each day of the experiment. A novelty effect appears as a shrinking difference.

    The p-values are not corrected for sequential testing, so they must not be used as a stopping rule.
    """
    settings, exposures = read_exposures(spark, data_dir, experiments)
    days = settings.days("start_date", "end_date").select("experiment", "event_date")
    return run_welch_tests(compute_cumulative_ctr(exposures), days, "ctr").select(
        *days.columns, *TEST_COLUMNS
    )


def experiment_time_online(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Experiments = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Compute time online per arm, since fewer likes may only reflect longer dwell time per post."""
    _, exposures = read_exposures(spark, data_dir, experiments)
    rates = {
        "seconds_per_unit": safe_divide("seconds_online", "units"),
        "seconds_per_view": safe_divide("seconds_online", "views"),
    }
    return compute_session_metrics(exposures, gap).withColumns(rates).drop("is_test")
