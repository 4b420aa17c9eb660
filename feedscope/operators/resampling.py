"""Subsampling and the Poisson bootstrap.

Random generators are seeded from replicate IDs or data values, never from a task ID or row position. For a
given seed, results are deterministic regardless of row order, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    col,
    lit,
    percentile,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedscope.execution import spread
from feedscope.functions.numeric import safe_divide, sum_columns
from feedscope.operators.ranks import add_running_totals
from feedscope.operators.ttest import value_for_side

SEED = 0
BOOTSTRAP_REPLICATES = 2_000
# Number of hash buckets used to assign row numbers to units in parallel.
ROW_NUMBER_BANDS = 16_384
# Broadcast threshold for indexed units (about 30 MB). Larger inputs use a shuffle join.
BROADCAST_UNITS = 500_000


def subsample(
    units: DataFrame,
    arm_sizes: Mapping[int, int],
    size: int,
    replicates: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample `size` units per arm and `replicate` uniformly without replacement, numbered by `draw`.

    `units` has one row per `exp_group` and `user_id`, and `arm_sizes` maps each arm to its unit count. Units
    are indexed once and each replicate samples indices, so the cost is O(units + sampled rows) rather
    than O(units * replicates).
    """
    if size > min(arm_sizes.values()):
        raise ValueError(f"cannot draw {size} units from arms of {dict(arm_sizes)}")
    spark = units.sparkSession
    arms = sorted(arm_sizes.items())
    # Interleave the arms' indices so that `ticket` is a single dense integer join key.
    arm_index = array_position(lit([arm for arm, _ in arms]), col("exp_group")) - 1
    user_bucket = pmod(xxhash64("user_id"), lit(ROW_NUMBER_BANDS))
    indexed_units = add_running_totals(
        units.withColumn("one", lit(1)), ["exp_group"], user_bucket, "user_id", ["one"]
    ).select(
        *units.columns, (col("one_before") * len(arms) + arm_index).alias("ticket")
    )

    def sample_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replicate_ids = batch["id"].to_numpy()
            for chunk in np.array_split(
                replicate_ids,
                min(len(replicate_ids), len(replicate_ids) * size // 100_000 + 1),
            ):
                indices = [
                    rng.choice(arm_size, size, replace=False, shuffle=False) * len(arms)
                    + arm_offset
                    for rng in (
                        np.random.default_rng([seed % 2**64, replicate])
                        for replicate in chunk
                    )
                    for arm_offset, (_, arm_size) in enumerate(arms)
                ]
                samples = pa.ListArray.from_arrays(
                    np.arange(len(indices) + 1) * size, np.concatenate(indices)
                )
                yield pa.record_batch(
                    {
                        "replicate": chunk.repeat(len(arms)).astype("int32"),
                        "tickets": samples,
                    }
                )

    num_partitions = min(
        spark.sparkContext.defaultParallelism, replicates * size // 100_000 + 1
    )
    draws = (
        spark.range(1, replicates + 1, numPartitions=num_partitions)
        .mapInArrow(sample_indices, "replicate int, tickets array<bigint>")
        .select("replicate", posexplode("tickets").alias("position", "ticket"))
    )
    should_broadcast = sum(arm_sizes.values()) <= BROADCAST_UNITS
    sampled_units = draws.join(
        broadcast(indexed_units) if should_broadcast else indexed_units, "ticket"
    )
    return sampled_units.select(
        "replicate", (col("position") + 1).alias("draw"), *units.columns
    )


def poisson_bootstrap(
    frequency_table: DataFrame,
    by: Sequence[str],
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute `weighted_likes`, `weighted_views` and `ctr` per group and `replicate` with Poisson(1) unit weights.

    `frequency_table` holds the number of `units` per (`likes`, `views`) pair. The sum of c unit weights is
    exactly Poisson(c) distributed, so one draw per pair is enough and the cost does not grow with the
    number of users. See Chamandy et al., "Estimating uncertainty for massive data streams" (2012).
    """
    group_cols = list(by)

    def compute_weighted_sums(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group in batch.groupby(group_cols, sort=False):
                likes, views = np.zeros((2, replicates), dtype=np.int64)
                for row in group.itertuples():
                    weights = np.random.default_rng(row.stream % 2**64).poisson(
                        row.units, replicates
                    )
                    likes += weights * row.likes
                    views += weights * row.views
                replicate_ids = np.arange(1, replicates + 1, dtype=np.int32)
                sums = {
                    "replicate": replicate_ids,
                    "weighted_likes": likes,
                    "weighted_views": views,
                }
                yield pd.DataFrame(dict(zip(group_cols, key, strict=True)) | sums)

    row_seed = xxhash64(lit(seed), *group_cols, "likes", "views").alias("stream")
    schema = StructType(frequency_table.select(*group_cols).schema.fields)
    schema = (
        schema.add("replicate", "integer")
        .add("weighted_likes", "long")
        .add("weighted_views", "long")
    )
    return (
        spread(
            frequency_table.select(*group_cols, "likes", "views", "units", row_seed),
            "stream",
        )
        .sortWithinPartitions(*group_cols)
        .mapInPandas(compute_weighted_sums, schema)
        .groupBy(*group_cols, "replicate")
        .agg(*sum_columns("weighted_likes", "weighted_views"))
        .withColumn("ctr", safe_divide("weighted_likes", "weighted_views"))
    )


def compute_replicate_differences(
    replicates: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the `difference` in `ctr` (test minus control) per replicate; null if either CTR is undefined."""
    difference = F.max(value_for_side("test", "ctr")) - F.max(
        value_for_side("control", "ctr")
    )
    return replicates.groupBy(*by, "replicate").agg(difference.alias("difference"))


def compute_percentile_interval(
    differences: DataFrame, by: Sequence[str], level: float = 0.95
) -> DataFrame:
    """Compute each group's confidence interval (`diff_low`, `diff_high`) and `share_positive` from one row per replicate."""
    return differences.groupBy(*by).agg(
        percentile("difference", (1 - level) / 2).alias("diff_low"),
        percentile("difference", (1 + level) / 2).alias("diff_high"),
        avg((col("difference") > 0).cast("double")).alias("share_positive"),
    )
