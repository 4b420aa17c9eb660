"""Unit-level experiment tables and their descriptive statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from feedscope.execution import materialize
from feedscope.functions.numeric import safe_divide, total
from feedscope.operators.daily import unpivot_metrics
from feedscope.operators.histogram import BINS, histogram
from feedscope.operators.like_rates import (
    fit_mixture,
    fit_smoothing,
    count_binomial_trials,
)
from feedscope.operators.ranks import (
    compute_box_plot_stats,
    compute_quantiles,
    value_counts,
)
from feedscope.operators.units import (
    ARM_KEYS,
    NUM_BUCKETS,
    explode_arms,
    aggregate_bucket_totals,
    linearize,
    build_frequency_table,
)
from feedscope.plans.experiments.inputs import (
    Experiments,
    pad_with_null_rows,
    read_units,
)

GROUP_KEYS = ("experiment", "exp_group")
UNIT_METRICS = ("ctr", "linearized_likes")
PROBABILITIES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def experiment_user_ctr(
    spark: SparkSession, data_dir: str, *, experiments: Experiments = None
) -> DataFrame:
    """Return likes, views and CTR per experiment, arm and user. All statistical tests are based on these rows.

    Any feed event creates a unit, so both counts may be 0. `ctr` is null without views and may exceed 1.
    """
    _, units = read_units(spark, data_dir, experiments)
    return units.drop("is_test")


def linearized_likes(
    spark: SparkSession, data_dir: str, *, experiments: Experiments = None
) -> DataFrame:
    """Compute linearized likes per unit: likes - views * the control arm's overall CTR."""
    settings, units = read_units(spark, data_dir, experiments)
    return linearize(units, settings).drop("is_test", "ctr")


def bucket_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Experiments = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Bucket users by hashed ID, giving each arm a small set of stable, approximately normal CTRs for testing."""
    _, units = read_units(spark, data_dir, experiments)
    return aggregate_bucket_totals(units, buckets).drop("is_test")


def experiment_arm_summary(
    spark: SparkSession, data_dir: str, *, experiments: Experiments = None
) -> DataFrame:
    """Compute each arm's size, mean and exact median user CTR, and overall CTR."""
    settings, units = read_units(spark, data_dir, experiments)
    frequencies = materialize(build_frequency_table(units, GROUP_KEYS))
    weight = col("units")
    units_with_ctr = total(when(col("ctr").isNotNull(), weight))
    arm_stats = (
        pad_with_null_rows(frequencies, explode_arms(settings.table))
        .groupBy(*GROUP_KEYS)
        .agg(
            total(weight).alias("units"),
            units_with_ctr.alias("units_with_ctr"),
            total(weight * col("likes")).alias("likes"),
            total(weight * col("views")).alias("views"),
            safe_divide(F.sum(weight * col("ctr")), units_with_ctr).alias("mean_ctr"),
        )
    )
    medians = compute_quantiles(
        value_counts(frequencies, GROUP_KEYS, "ctr", "units"),
        GROUP_KEYS,
        {"median_ctr": 0.5},
    )
    return arm_stats.join(medians, list(GROUP_KEYS), "left").withColumn(
        "global_ctr", safe_divide("likes", "views")
    )


def experiment_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Experiments = None,
    bins: int = BINS,
) -> DataFrame:
    """Compute histograms of CTR and linearized likes. Both arms share bin edges so they can be overlaid."""
    settings, units = read_units(spark, data_dir, experiments)
    metric_values = unpivot_unit_metrics(
        linearize(materialize(build_frequency_table(units)), settings, "units")
    )
    return histogram(metric_values, ["experiment", "metric"], ["exp_group"], bins)


def unpivot_unit_metrics(linearized: DataFrame) -> DataFrame:
    """Unpivot a linearized frequency table to `metric`, `value` and `units` per arm, dropping null values."""
    return unpivot_metrics(linearized, [*ARM_KEYS, "units"], UNIT_METRICS).filter(
        col("value").isNotNull()
    )


def ctr_box_stats(
    spark: SparkSession, data_dir: str, *, experiments: Experiments = None
) -> DataFrame:
    """Compute box plot statistics of user CTR per arm: exact quartiles, whiskers and outlier count."""
    _, units = read_units(spark, data_dir, experiments)
    return compute_box_plot_stats(value_counts(units, GROUP_KEYS, "ctr"), GROUP_KEYS)


def approx_ctr_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Experiments = None,
    probabilities: Sequence[float] = PROBABILITIES,
) -> DataFrame:
    """Compute approximate quantiles of user CTR per arm in a single pass using mergeable sketches."""
    _, units = read_units(spark, data_dir, experiments)
    probs_col = lit([float(probability) for probability in probabilities])
    return (
        units.filter(col("ctr").isNotNull())
        .groupBy(*GROUP_KEYS)
        .agg(
            count("*").alias("units"),
            percentile_approx("ctr", probs_col, QUANTILE_ACCURACY).alias("quantiles"),
        )
        .select(*GROUP_KEYS, "units", posexplode("quantiles").alias("position", "ctr"))
        .select(
            *GROUP_KEYS, get(probs_col, "position").alias("probability"), "units", "ctr"
        )
    )


def ctr_mixture_fit(
    spark: SparkSession, data_dir: str, *, experiments: Experiments = None
) -> DataFrame:
    """Fit a mixture model per arm to detect bimodality: two like rates and the share of users at the lower one."""
    _, units = read_units(spark, data_dir, experiments)
    return fit_mixture(
        count_binomial_trials(build_frequency_table(units, GROUP_KEYS), GROUP_KEYS),
        GROUP_KEYS,
    )


def ctr_smoothing_fit(
    spark: SparkSession, data_dir: str, *, experiments: Experiments = None
) -> DataFrame:
    """Estimate each arm's CTR smoothing strength from its between-user variation."""
    _, units = read_units(spark, data_dir, experiments)
    return fit_smoothing(
        count_binomial_trials(build_frequency_table(units, GROUP_KEYS), GROUP_KEYS),
        GROUP_KEYS,
    )
