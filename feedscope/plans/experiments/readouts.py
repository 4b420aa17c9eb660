"""End-to-end A/B test analyses. Each scans the log once and writes its chart data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedscope.execution import materialize, run_concurrently
from feedscope.functions.hashing import hash_bucket
from feedscope.functions.numeric import safe_divide
from feedscope.operators.histogram import histogram
from feedscope.operators.ranks import compute_box_plot_stats, mann_whitney, value_counts
from feedscope.operators.resampling import (
    BOOTSTRAP_REPLICATES,
    SEED,
    compute_percentile_interval,
    poisson_bootstrap,
    compute_replicate_differences,
)
from feedscope.operators.ttest import SIDES, compute_moments, value_for_side
from feedscope.operators.units import (
    ARM_KEYS,
    NUM_BUCKETS,
    EXPERIMENT_KEYS,
    linearize,
    aggregate_overall_counts,
    build_frequency_table,
)
from feedscope.plans.defaults import AB_FROM, AB_TO
from feedscope.plans.experiments.describe import UNIT_METRICS, unpivot_unit_metrics
from feedscope.plans.experiments.inputs import (
    build_experiment_keys,
    pad_with_null_rows,
    read_units,
    run_welch_tests,
)
from feedscope.sources.settings import Experiment
from feedscope.sources.storage import resolve_output_folder
from feedscope.sources.tables import replace_partitions

# Default (control, test) arm pairs to compare.
ARM_PAIRS = ((0, 3), (1, 2))


def ab_test_readout(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = AB_FROM,
    last_day: date = AB_TO,
    arms: tuple[int, int] = (1, 2),
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
    charts: str | None = None,
) -> DataFrame:
    """Return one row of CTR summary statistics, rank tests and a bootstrap interval for a (control, test) arm pair.

    Writes the `ctr_box_plot` and `ctr_histograms` tables to the `charts` folder. The latter contains histograms
    of user CTR, each arm's bootstrapped CTR, and the bootstrapped difference between the arms.
    """
    settings, units = read_units(
        spark, data_dir, [_build_experiment(arms, first_day, last_day)]
    )
    bucket_frequencies = materialize(
        build_frequency_table(
            units, [*ARM_KEYS, hash_bucket("user_id", NUM_BUCKETS).alias("bucket")]
        )
    )
    bucket_totals = aggregate_overall_counts(
        bucket_frequencies, [*ARM_KEYS, "bucket"], "units"
    ).withColumn("ctr", safe_divide("all_likes", "all_views"))
    arm_frequencies = bucket_frequencies.groupBy(
        *ARM_KEYS, "likes", "views", "ctr"
    ).agg(F.sum("units").alias("units"))
    user_ctr_counts = value_counts(bucket_frequencies, ARM_KEYS, "ctr", "units")

    box_plot_stats, bootstrap_samples = run_concurrently(
        spark,
        partial(materialize, compute_box_plot_stats(user_ctr_counts, ARM_KEYS)),
        partial(
            materialize, poisson_bootstrap(arm_frequencies, ARM_KEYS, replicates, seed)
        ),
    )
    user_test = mann_whitney(bucket_frequencies, EXPERIMENT_KEYS, "ctr", "units")
    bucket_test = mann_whitney(bucket_totals, EXPERIMENT_KEYS, "ctr")
    differences = compute_replicate_differences(bootstrap_samples, EXPERIMENT_KEYS)
    _store_ctr_charts(
        box_plot_stats,
        user_ctr_counts,
        bootstrap_samples,
        differences,
        resolve_output_folder(spark, charts, "charts"),
    )

    medians = [
        F.max(value_for_side(side, "median")).alias(f"median_{side}") for side in SIDES
    ]
    readout = compute_moments(
        pad_with_null_rows(bucket_frequencies, build_experiment_keys(settings)),
        EXPERIMENT_KEYS,
        "ctr",
        "units",
    ).select("experiment", "n_control", "n_test", "mean_control", "mean_test")
    for stats_df in (
        box_plot_stats.groupBy("experiment").agg(*medians),
        user_test.select(
            "experiment", col("p_value").alias("mw_p"), "control_wins_pct"
        ),
        bucket_test.select("experiment", col("p_value").alias("bucket_p")),
        compute_percentile_interval(differences, EXPERIMENT_KEYS).drop(
            "share_positive"
        ),
    ):
        readout = readout.join(settings.small(stats_df), "experiment", "left")
    return readout.drop("experiment")


def linearized_ab_test(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = AB_FROM,
    last_day: date = AB_TO,
    arm_pairs: Sequence[tuple[int, int]] = ARM_PAIRS,
    charts: str | None = None,
) -> DataFrame:
    """Run Welch's t-test for each (control, test) arm pair on user CTR and on the more sensitive linearized likes.

    Writes the `linearized_histograms` table to the `charts` folder.
    """
    settings, units = read_units(
        spark,
        data_dir,
        [_build_experiment(arms, first_day, last_day) for arms in arm_pairs],
    )
    metric_values = materialize(
        unpivot_unit_metrics(linearize(build_frequency_table(units), settings, "units"))
    )
    histograms = histogram(
        metric_values.filter(col("metric") == "linearized_likes"),
        EXPERIMENT_KEYS,
        ["exp_group"],
    )
    replace_partitions(
        histograms,
        f"{resolve_output_folder(spark, charts, 'charts')}/linearized_histograms",
        "experiment",
    )
    return (
        run_welch_tests(
            metric_values,
            build_experiment_keys(settings, UNIT_METRICS),
            "value",
            "units",
        )
        .join(settings.small(settings.table), "experiment")
        .withColumn("mean_difference", col("mean_test") - col("mean_control"))
        .select(
            "control_group",
            "test_group",
            "metric",
            "n_control",
            "n_test",
            "mean_difference",
            "t",
            "df",
            "p_value",
        )
    )


def _build_experiment(
    arms: tuple[int, int], first_day: date, last_day: date
) -> Experiment:
    control, test = arms
    return Experiment(
        f"{control}_vs_{test}_from_{first_day}_to_{last_day}",
        control,
        test,
        first_day,
        last_day,
    )


def _store_ctr_charts(
    box_plot_stats: DataFrame,
    user_ctr_counts: DataFrame,
    bootstrap_samples: DataFrame,
    differences: DataFrame,
    output_dir: str,
) -> None:
    metric_counts = (
        user_ctr_counts.withColumn("metric", lit("ctr"))
        .unionByName(
            value_counts(bootstrap_samples, ARM_KEYS, "ctr").withColumn(
                "metric", lit("bootstrap_ctr")
            )
        )
        .unionByName(
            value_counts(differences, EXPERIMENT_KEYS, "difference").withColumn(
                "metric", lit("bootstrap_difference")
            ),
            allowMissingColumns=True,
        )
    )
    histograms = histogram(metric_counts, ["experiment", "metric"], ["exp_group"])
    run_concurrently(
        box_plot_stats.sparkSession,
        partial(
            replace_partitions,
            box_plot_stats.drop("is_test"),
            f"{output_dir}/ctr_box_plot",
            "experiment",
        ),
        partial(
            replace_partitions, histograms, f"{output_dir}/ctr_histograms", "experiment"
        ),
    )
