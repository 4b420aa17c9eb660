"""A/A testing: repeatedly compare subsamples of two arms that received the same treatment.

With unbiased assignment, the p-values are uniformly distributed and about 5% are at or below 0.05. This holds
only if each sample is a small fraction of its arm.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    least,
    lit,
    posexplode,
    when,
)

from feedscope.execution import materialize
from feedscope.operators.resampling import SEED, subsample
from feedscope.operators.ttest import compute_moments, student
from feedscope.plans.defaults import AA_FROM, AA_TO
from feedscope.plans.experiments.inputs import read_units
from feedscope.sources.settings import Experiment

ARMS = (2, 3)
SAMPLE_SIZE = 500
REPLICATES = 10_000
P_VALUE_BINS = 20
PREVIEW_ROWS = 5


@dataclass(frozen=True)
class _Population:
    """Sampling population for two arms: units with at least one view, arm sizes and the per-arm sample size."""

    units: DataFrame
    arm_sizes: dict[int, int]
    sample_size: int

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, check: Experiment, wanted_size: int
    ) -> _Population:
        _, units = read_units(spark, data_dir, [check])
        units = materialize(
            units.filter(col("views") > 0).select(
                "exp_group", "is_test", "user_id", "ctr"
            )
        )
        unit_counts = dict(units.groupBy("exp_group").count().collect())
        arm_sizes = {
            arm: unit_counts.get(arm, 0)
            for arm in (check.control_group, check.test_group)
        }
        # Sampling an entire arm would give the same sample every time, so fall back to half of the smaller arm.
        min_arm_size = min(arm_sizes.values())
        return cls(
            units,
            arm_sizes,
            wanted_size if min_arm_size > wanted_size else min_arm_size // 2,
        )

    def samples(self, replicates: int, seed: int) -> DataFrame:
        return subsample(self.units, self.arm_sizes, self.sample_size, replicates, seed)

    def tests(self, replicates: int, seed: int) -> DataFrame:
        return student(
            compute_moments(
                self.samples(replicates, seed), ["replicate"], "ctr"
            ).filter(col("n_test") >= 2)
        )


def arm_subsamples(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = AA_FROM,
    last_day: date = AA_TO,
    arms: tuple[int, int] = ARMS,
    sample_size: int = SAMPLE_SIZE,
    replicates: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Draw a seeded sample of users from each arm, without replacement, for every A/A replicate."""
    population = _Population.read(
        spark, data_dir, Experiment("aa", *arms, first_day, last_day), sample_size
    )
    return population.samples(replicates, seed).select(
        "replicate", "exp_group", "draw", "user_id", "ctr"
    )


def aa_replicate_pvalues(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = AA_FROM,
    last_day: date = AA_TO,
    arms: tuple[int, int] = ARMS,
    sample_size: int = SAMPLE_SIZE,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return the sample moments, t-statistic and p-value for each A/A replicate."""
    population = _Population.read(
        spark, data_dir, Experiment("aa", *arms, first_day, last_day), sample_size
    )
    moment_cols = [
        col(f"{moment}_{side}").alias(f"{moment}_{arm}")
        for moment in ("mean", "var")
        for side, arm in zip(("control", "test"), arms, strict=True)
    ]
    sample_size_col = lit(population.sample_size).alias("sample_size")
    return population.tests(replicates, seed).select(
        "replicate", sample_size_col, *moment_cols, "t", "p_value"
    )


def aa_split_check(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = AA_FROM,
    last_day: date = AA_TO,
    arms: tuple[int, int] = ARMS,
    sample_size: int = SAMPLE_SIZE,
    replicates: int = REPLICATES,
    seed: int = SEED,
    alpha: float = 0.05,
) -> DataFrame:
    """Return the A/A p-value histogram and rejection rate, and print a preview of the first few units."""
    population = _Population.read(
        spark, data_dir, Experiment("aa", *arms, first_day, last_day), sample_size
    )
    population.units.drop("is_test").orderBy("exp_group", "user_id").show(PREVIEW_ROWS)

    p_value = col("p_value")
    p_bin = when(
        p_value.isNotNull(), least(floor(P_VALUE_BINS * p_value), lit(P_VALUE_BINS - 1))
    )
    return (
        population.tests(replicates, seed)
        .withColumn("bin", p_bin)
        .agg(
            array(
                *[
                    count_if(col("bin") == bin_index)
                    for bin_index in range(P_VALUE_BINS)
                ]
            ).alias("counts"),
            (100 * count_if(p_value <= alpha) / replicates).alias("rejection_pct"),
        )
        .select(
            posexplode("counts").alias("bin", "tests"),
            *[
                lit(size).cast("long").alias(f"users_{arm}")
                for arm, size in population.arm_sizes.items()
            ],
            lit(population.sample_size).alias("sample_size"),
            "rejection_pct",
        )
    )
