"""Shared input readers and result helpers for experiment jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from feedscope.operators.ttest import compute_moments, welch
from feedscope.operators.units import build_exposures, aggregate_unit_counts
from feedscope.sources.logs import read_feed
from feedscope.sources.settings import Experiment, Settings, read_experiments

Experiments = Sequence[Experiment] | None


def read_exposures(
    spark: SparkSession, data_dir: str, experiments: Experiments, days_before: int = 0
) -> tuple[Settings, DataFrame]:
    """Return the experiment settings and matching feed events, scanning only the relevant dates and arms."""
    settings = read_experiments(spark, data_dir, experiments)
    feed = read_feed(
        spark, data_dir, settings.periods("start_date", "end_date", days_before)
    )
    arm_events = feed.filter(
        settings.may_name(col("exp_group"), "control_group", "test_group")
    )
    return settings, build_exposures(arm_events, settings, days_before)


def read_units(
    spark: SparkSession, data_dir: str, experiments: Experiments
) -> tuple[Settings, DataFrame]:
    """Return the experiment settings and per-unit aggregates."""
    settings, exposures = read_exposures(spark, data_dir, experiments)
    return settings, aggregate_unit_counts(exposures)


def build_experiment_keys(settings: Settings, metrics: Sequence[str] = ()) -> DataFrame:
    """Return one row per `experiment`, or per `experiment` and `metric` if `metrics` is non-empty."""
    keys = settings.table.select("experiment")
    return keys.withColumn("metric", explode(lit(list(metrics)))) if metrics else keys


def pad_with_null_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Append a null-filled row per key so that experiments with no units still appear after aggregation."""
    return df.unionByName(keys, allowMissingColumns=True)


def run_welch_tests(
    df: DataFrame, keys: DataFrame, value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Run Welch's t-test on `value_col` for each row of `keys`, including keys with no observations."""
    return welch(
        compute_moments(
            pad_with_null_rows(df, keys), keys.columns, value_col, weight_col
        )
    )


def fill_missing_results(keys: DataFrame, test_results: DataFrame) -> DataFrame:
    """Left join `keys` to `test_results`. Unmatched keys get sample sizes of 0 and null statistics."""
    return keys.join(test_results, keys.columns, "left").fillna(
        0, ["n_control", "n_test"]
    )
