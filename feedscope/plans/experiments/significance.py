"""Significance tests for CTR changes. Results include every experiment, even those with no units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedscope.execution import materialize
from feedscope.functions.actions import ACTIONS
from feedscope.functions.clock import event_date
from feedscope.functions.distributions import Z_80, Z_95
from feedscope.functions.numeric import safe_divide
from feedscope.operators.ranks import mann_whitney
from feedscope.operators.resampling import (
    BOOTSTRAP_REPLICATES,
    SEED,
    compute_percentile_interval,
    poisson_bootstrap,
    compute_replicate_differences,
)
from feedscope.operators.ttest import (
    TEST_COLUMNS,
    compute_adjusted_moments,
    compute_moments,
    value_for_side,
    compute_ratio_moments,
    student,
    welch,
)
from feedscope.operators.units import (
    ARM_KEYS,
    NUM_BUCKETS,
    EXPERIMENT_KEYS,
    SMOOTHING_VIEWS,
    aggregate_bucket_totals,
    smooth_ctr,
    build_frequency_table,
)
from feedscope.plans.experiments.inputs import (
    Experiments,
    build_experiment_keys,
    fill_missing_results,
    pad_with_null_rows,
    read_units,
    run_welch_tests,
)
from feedscope.sources.logs import read_feed


def ctr_ttests(
    spark: SparkSession, data_dir: str, *, experiments: Experiments = None
) -> DataFrame:
    """Run pooled-variance ('student') and unequal-variance ('welch') t-tests on user CTR."""
    settings, units = read_units(spark, data_dir, experiments)
    moments = compute_moments(
        pad_with_null_rows(units, build_experiment_keys(settings)),
        EXPERIMENT_KEYS,
        "ctr",
    )
    student_results, welch_results = (
        test_fn(moments).select(
            "experiment", lit(method).alias("method"), *TEST_COLUMNS
        )
        for method, test_fn in (("student", student), ("welch", welch))
    )
    return student_results.unionByName(welch_results)


def ctr_mann_whitney(
    spark: SparkSession, data_dir: str, *, experiments: Experiments = None
) -> DataFrame:
    """Run the nonparametric Mann-Whitney U test on user CTR and report the control arm's pairwise win rate."""
    settings, units = read_units(spark, data_dir, experiments)
    return fill_missing_results(
        build_experiment_keys(settings), mann_whitney(units, EXPERIMENT_KEYS, "ctr")
    )


def bucketed_mann_whitney(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Experiments = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Run the Mann-Whitney U test on pooled per-bucket CTR (`bucket_ctr`), which weights users by their views."""
    settings, units = read_units(spark, data_dir, experiments)
    results = mann_whitney(
        aggregate_bucket_totals(units, buckets), EXPERIMENT_KEYS, "bucket_ctr"
    )
    return fill_missing_results(
        build_experiment_keys(settings), results.drop("control_wins_pct", "tie_pct")
    )


def bucketed_ttest(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Experiments = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Run Welch's t-test on pooled per-bucket CTR (`bucket_ctr`), which weights users by their views."""
    settings, units = read_units(spark, data_dir, experiments)
    results = run_welch_tests(
        aggregate_bucket_totals(units, buckets),
        build_experiment_keys(settings),
        "bucket_ctr",
    )
    return results.select("experiment", *TEST_COLUMNS)


def smoothed_ctr_ttest(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Experiments = None,
    prior_views: float = SMOOTHING_VIEWS,
) -> DataFrame:
    """Run Welch's t-test on user CTR shrunk towards the arm's overall CTR to reduce noise from low-view users."""
    settings, units = read_units(spark, data_dir, experiments)
    smoothed = smooth_ctr(build_frequency_table(units), settings, prior_views, "units")
    return run_welch_tests(
        smoothed, build_experiment_keys(settings), "smoothed_ctr", "units"
    ).select("experiment", *TEST_COLUMNS)


def pre_period_adjusted_test(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Experiments = None,
    days_before: int = 7,
) -> DataFrame:
    """Run Welch's t-test on likes adjusted for each user's pre-period likes (CUPED) to detect smaller effects."""
    settings, units = read_units(spark, data_dir, experiments)
    pre_period_args = "start_date", "start_date", days_before
    likes = read_feed(spark, data_dir, settings.periods(*pre_period_args)).filter(
        col("action") == ACTIONS["likes"]
    )
    pre_period_likes = (
        settings.join_days(
            likes.groupBy("user_id", event_date()).count(), *pre_period_args
        )
        .filter(col("event_date") < col("start_date"))
        .groupBy("experiment", "user_id")
        .agg(F.sum("count").alias("earlier_likes"))
    )
    sample = units.join(pre_period_likes, ["experiment", "user_id"], "left").fillna(
        0, ["earlier_likes"]
    )
    adjusted_moments = compute_adjusted_moments(
        pad_with_null_rows(sample, build_experiment_keys(settings)),
        EXPERIMENT_KEYS,
        "likes",
        "earlier_likes",
    )
    return welch(adjusted_moments).select(
        "experiment", *TEST_COLUMNS[:2], "slope", *TEST_COLUMNS[2:]
    )


def ctr_delta_interval(
    spark: SparkSession, data_dir: str, *, experiments: Experiments = None
) -> DataFrame:
    """Compute the overall CTR difference, its 95% delta-method interval and the minimum detectable effect (MDE).

    This is a single-pass alternative to the bootstrap, valid as long as no single account dominates an arm.
    `detectable_difference` is the MDE at 80% power, which helps distinguish no effect from an underpowered test.
    """
    settings, units = read_units(spark, data_dir, experiments)
    difference = col("mean_test") - col("mean_control")
    std_error = col("std_error")
    return welch(
        compute_ratio_moments(
            pad_with_null_rows(units, build_experiment_keys(settings)),
            EXPERIMENT_KEYS,
            "likes",
            "views",
        )
    ).select(
        "experiment",
        col("mean_control").alias("ctr_control"),
        col("mean_test").alias("ctr_test"),
        difference.alias("difference"),
        "std_error",
        (difference - Z_95 * std_error).alias("diff_low"),
        (difference + Z_95 * std_error).alias("diff_high"),
        ((Z_95 + Z_80) * std_error).alias("detectable_difference"),
    )


def poisson_bootstrap_replicates(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Experiments = None,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return user-level Poisson bootstrap replicates of each arm's overall CTR to estimate its uncertainty."""
    _, units = read_units(spark, data_dir, experiments)
    return poisson_bootstrap(
        build_frequency_table(units), ARM_KEYS, replicates, seed
    ).drop("is_test")


def bootstrap_ctr_difference(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Experiments = None,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute the overall CTR difference (test minus control) with its 95% bootstrap interval."""
    settings, units = read_units(spark, data_dir, experiments)
    frequencies = materialize(build_frequency_table(units))
    test_ctr, control_ctr = (
        safe_divide(
            *[
                F.sum(value_for_side(side, col(name) * col("units")))
                for name in ("likes", "views")
            ]
        )
        for side in ("test", "control")
    )
    difference = (test_ctr - control_ctr).alias("difference")
    observed = (
        pad_with_null_rows(frequencies, build_experiment_keys(settings))
        .groupBy("experiment")
        .agg(difference)
    )
    replicate_differences = compute_replicate_differences(
        poisson_bootstrap(frequencies, ARM_KEYS, replicates, seed), EXPERIMENT_KEYS
    )
    return observed.join(
        compute_percentile_interval(replicate_differences, EXPERIMENT_KEYS),
        "experiment",
        "left",
    )
