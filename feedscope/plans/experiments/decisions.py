"""Experiment rollout decisions and power analysis for choosing a statistical test."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    format_string,
    least,
    lit,
    when,
)

from feedscope.execution import materialize
from feedscope.functions.clock import utc_date
from feedscope.functions.numeric import total
from feedscope.operators.anomalies import TOLERANCE
from feedscope.operators.power import METHODS, simulate_tests
from feedscope.operators.ranks import mann_whitney, compute_quantiles, value_counts
from feedscope.operators.resampling import SEED
from feedscope.operators.ttest import compute_moments, value_for_side, student
from feedscope.operators.units import (
    ARM_KEYS,
    EXPERIMENT_KEYS,
    build_frequency_table,
    aggregate_unit_counts,
)
from feedscope.plans.defaults import AA_FROM, AA_TO
from feedscope.plans.experiments.inputs import (
    Experiments,
    build_experiment_keys,
    pad_with_null_rows,
    read_exposures,
    read_units,
)
from feedscope.sources.settings import Experiment


def experiment_rollout_decision(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Experiments = None,
    alpha: float = 0.05,
    days_before: int = 7,
) -> DataFrame:
    """Decide whether to roll out each change using a pre-period A/A test and a Mann-Whitney U test on CTR.

    `decision` is the first match among 'undecided' (a test is undefined), 'bad_split' (the arms differed in the
    pre-period at significance level `alpha`), 'no_difference', 'roll_out' (mean and median CTR both increased) and
    'keep_control'. Both periods are read in a single pass.
    """
    settings, exposures = read_exposures(spark, data_dir, experiments, days_before)
    group_cols = [*ARM_KEYS, "is_before"]
    labeled_exposures = exposures.withColumn(
        "is_before", utc_date("time") < col("start_date")
    )
    frequencies = materialize(
        build_frequency_table(
            aggregate_unit_counts(labeled_exposures, by=group_cols), group_cols
        )
    )
    pre_period = frequencies.filter("is_before")
    test_period = frequencies.filter("NOT is_before")

    medians = compute_quantiles(
        value_counts(test_period, ARM_KEYS, "ctr", "units"), ARM_KEYS, {"median": 0.5}
    )
    median_difference = F.max(value_for_side("test", "median")) - F.max(
        value_for_side("control", "median")
    )
    summary = compute_moments(
        pad_with_null_rows(test_period, build_experiment_keys(settings)),
        EXPERIMENT_KEYS,
        "ctr",
        "units",
    )
    for stats in (
        student(compute_moments(pre_period, EXPERIMENT_KEYS, "ctr", "units")).select(
            "experiment", col("p_value").alias("aa_p")
        ),
        medians.groupBy("experiment").agg(median_difference.alias("median_difference")),
        mann_whitney(test_period, EXPERIMENT_KEYS, "ctr", "units").select(
            "experiment", col("p_value").alias("mw_p")
        ),
    ):
        summary = summary.join(settings.small(stats), "experiment", "left")

    decision = (
        when(col("aa_p").isNull() | col("mw_p").isNull(), "undecided")
        .when(col("aa_p") <= alpha, "bad_split")
        .when(col("mw_p") > alpha, "no_difference")
        .when(least("mean_difference", "median_difference") > TOLERANCE, "roll_out")
        .otherwise("keep_control")
    )
    return (
        summary.withColumn("mean_difference", col("mean_test") - col("mean_control"))
        .select(
            "experiment",
            "aa_p",
            "n_control",
            "n_test",
            "mean_difference",
            "median_difference",
            "mw_p",
        )
        .withColumn("decision", decision)
        .withColumn("message", _format_review_message())
    )


def experiment_power_study(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = AA_FROM,
    last_day: date = AA_TO,
    arms: tuple[int, int] = (2, 3),
    drop_pcts: Sequence[int] = (0, 1, 5, 20),
    replicates: int = 1_000,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the power and false positive rate of six CTR tests by simulating a drop in likes.

    Each replicate re-randomizes the users in `arms` and drops each like in the test arm with a probability of
    `drop_pct` percent. `rejections` counts the replicates with p <= 0.05. Choose the most powerful test among those
    with a false positive rate of about 5%.
    """
    if replicates < 1 or not drop_pcts or not all(0 <= pct <= 100 for pct in drop_pcts):
        raise ValueError(
            "a power study needs a replicate or more, and drops from 0 to 100 percent"
        )
    effect_sizes = sorted(set(drop_pcts))
    _, units = read_units(
        spark, data_dir, [Experiment("power study", *arms, first_day, last_day)]
    )
    frequencies = materialize(build_frequency_table(units.filter(col("views") > 0), []))
    scenarios = (
        frequencies.agg(total("units").alias("units"))
        .withColumn("method", explode(lit(list(METHODS))))
        .withColumn("drop_pct", explode(lit(effect_sizes)))
    )
    return (
        pad_with_null_rows(
            simulate_tests(frequencies, effect_sizes, replicates, seed), scenarios
        )
        .groupBy("method", "drop_pct")
        .agg(
            F.max("units").alias("units"),
            count_if(col("p_value") <= 0.05).alias("rejections"),
        )
    )


def _format_review_message() -> Column:
    def format_or_na(col_name: str, fmt: str) -> Column:
        return when(col(col_name).isNull(), "n/a").otherwise(
            format_string(fmt, col_name)
        )

    return format_string(
        "%s: %s. Split check before the start: p %s. With %d control and %d test users, "
        "CTR differs by %s in the mean and %s in the median; Mann-Whitney p %s.",
        "experiment",
        "decision",
        format_or_na("aa_p", "%.4g"),
        "n_control",
        "n_test",
        format_or_na("mean_difference", "%+.4f"),
        format_or_na("median_difference", "%+.4f"),
        format_or_na("mw_p", "%.4g"),
    )
