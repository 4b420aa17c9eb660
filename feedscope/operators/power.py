"""Simulate experiments on real user data to measure the rejection rate of each CTR test.

Units with equal likes and views are interchangeable, so each draw assigns a whole row of the frequency table and the
cost does not grow with the number of users. RNGs are seeded from the row's values, never from the task or row position.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, when, xxhash64

from feedscope.execution import write_through
from feedscope.functions.numeric import safe_divide, sum_columns
from feedscope.operators.ranks import mann_whitney
from feedscope.operators.ttest import SIDES, compute_moments, value_for_side, welch
from feedscope.operators.units import NUM_BUCKETS, SMOOTHING_VIEWS

METHODS = ("ctr", "smoothed", "linearized", "buckets", "ctr_ranks", "bucket_ranks")

_TRIAL_KEY = ("drop_pct", "replicate")
_ASSIGNMENT_SCHEMA = "drop_pct int, replicate int, is_test boolean, bucket int, likes long, views long, units long"
_NO_BUCKET_ID = -1
# Batch size per UDF call: the number of replicates and the approximate number of frequency table rows.
_REPLICATES_AT_ONCE, _CELLS_AT_ONCE = 250, 500

# Pickle the NumPy helpers below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simulate_tests(
    unit_counts: DataFrame, drop_pcts: Sequence[int], num_replicates: int, seed: int
) -> DataFrame:
    """Return the `p_value` per `method`, `replicate` and `drop_pct`, from materialized counts of units with views.

    Each replicate assigns every unit a random arm and bucket, and drops each test-arm like with probability
    `drop_pct` / 100.
    """
    assignments = write_through(
        _simulate_assignments(unit_counts, drop_pcts, num_replicates, seed)
    )
    buckets = assignments.where(col("bucket") != _NO_BUCKET_ID).groupBy(
        *_TRIAL_KEY, "is_test", "bucket"
    )
    buckets = buckets.agg(*sum_columns("likes", "views"))
    ctr_aggs = [
        safe_divide(
            F.sum(value_for_side(side, "likes")), F.sum(value_for_side(side, "views"))
        ).alias(side)
        for side in SIDES
    ]
    likes, views = col("likes"), col("views")
    arm_ctr = when(col("is_test"), col("test")).otherwise(col("control"))
    metrics = {
        "ctr": safe_divide(likes, views),
        "smoothed": (likes + SMOOTHING_VIEWS * arm_ctr) / (views + SMOOTHING_VIEWS),
        "linearized": likes - col("control") * views,
    }
    id_cols = [*_TRIAL_KEY, "is_test", "units"]
    keys = [*_TRIAL_KEY, "method"]
    unit_rows = assignments.where(col("bucket") == _NO_BUCKET_ID)
    bucket_rows = buckets.withColumn("units", lit(1))
    unit_metrics = unit_rows.join(
        buckets.groupBy(*_TRIAL_KEY).agg(*ctr_aggs), list(_TRIAL_KEY)
    ).withColumns(metrics)

    def select_ctr(df: DataFrame, method: str) -> DataFrame:
        return df.select(
            *id_cols, lit(method).alias("method"), metrics["ctr"].alias("value")
        )

    ttest_input = unit_metrics.unpivot(id_cols, list(metrics), "method", "value").union(
        select_ctr(bucket_rows, "buckets")
    )
    rank_input = select_ctr(unit_rows, "ctr_ranks").union(
        select_ctr(bucket_rows, "bucket_ranks")
    )
    results = welch(compute_moments(ttest_input, keys, "value", "units")), mann_whitney(
        rank_input, keys, "value", "units"
    )
    return reduce(
        DataFrame.union, (result.select(*keys, "p_value") for result in results)
    )


def _simulate_assignments(
    unit_counts: DataFrame, drop_pcts: Sequence[int], num_replicates: int, seed: int
) -> DataFrame:
    """Return, per trial and arm, unit counts under `_NO_BUCKET_ID` and partial sums of likes and views per bucket."""

    def simulate_batch(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        drop_pct, batch_start, _ = map(int, key)
        batch_size = min(_REPLICATES_AT_ONCE, num_replicates - batch_start)
        return _simulate_assignment_batch(
            pdf[["likes", "views", "units"]].to_numpy(),
            drop_pct,
            batch_start,
            batch_size,
            seed,
        )

    num_shards = unit_counts.count() // _CELLS_AT_ONCE + 1
    batch_starts = list(range(0, num_replicates, _REPLICATES_AT_ONCE))
    keys = ["drop_pct", "first", "part"]
    return (
        unit_counts.withColumn(
            "part", pmod(xxhash64("likes", "views"), lit(num_shards))
        )
        .withColumn("drop_pct", explode(lit(list(drop_pcts))))
        .withColumn("first", explode(lit(batch_starts)))
        .repartition(len(drop_pcts) * len(batch_starts) * num_shards, *keys)
        .groupBy(*keys)
        .applyInPandas(simulate_batch, _ASSIGNMENT_SCHEMA)
    )


def _simulate_assignment_batch(
    unit_counts: np.ndarray, drop_pct: int, batch_start: int, batch_size: int, seed: int
) -> pd.DataFrame:
    """Simulate assignments for `batch_size` replicates from `batch_start`. Control arms are indexed before test arms."""
    bucket_totals = np.zeros((2, 2 * batch_size, NUM_BUCKETS), np.int64)
    rows = []
    for likes, views, units in unit_counts.tolist():
        rng = np.random.default_rng([seed % 2**64, drop_pct, batch_start, likes, views])
        test_units = rng.binomial(units, 0.5, batch_size)
        control = np.arange(batch_size), np.full(batch_size, likes), units - test_units
        replicate, *test = _apply_binomial_thinning(
            rng, test_units, likes, 1 - drop_pct / 100
        )
        groups = np.hstack([control, (batch_size + replicate, *test)])
        arm, retained_likes, group_sizes = groups[:, groups[2] > 0]
        rows.append(
            np.broadcast_arrays(arm, _NO_BUCKET_ID, retained_likes, views, group_sizes)
        )
        bucket_counts = rng.multinomial(
            group_sizes, np.full(NUM_BUCKETS, 1 / NUM_BUCKETS)
        )
        group_idx, bucket_idx = np.nonzero(bucket_counts)
        for totals, value_per_unit in zip(
            bucket_totals, (retained_likes[group_idx], views), strict=True
        ):
            np.add.at(
                totals,
                (arm[group_idx], bucket_idx),
                bucket_counts[group_idx, bucket_idx] * value_per_unit,
            )
    nonempty = np.nonzero(bucket_totals[1])
    arm, *value_cols = np.hstack(
        [
            *rows,
            np.broadcast_arrays(
                *nonempty, bucket_totals[0][nonempty], bucket_totals[1][nonempty], 0
            ),
        ]
    )
    trial_cols = {
        "drop_pct": drop_pct,
        "replicate": batch_start + arm % batch_size,
        "is_test": arm >= batch_size,
    }
    return pd.DataFrame(
        trial_cols
        | dict(zip(("bucket", "likes", "views", "units"), value_cols, strict=True))
    )


def _apply_binomial_thinning(
    rng: np.random.Generator, units: np.ndarray, likes: int, keep_prob: float
) -> tuple[np.ndarray, ...]:
    """Keep each like of each replicate's `units` with probability `keep_prob`; return (replicate, likes kept, units)."""
    if units.max() <= likes:
        replicate = np.repeat(np.arange(len(units)), units)
        return (
            replicate,
            rng.binomial(likes, keep_prob, len(replicate)),
            np.ones_like(replicate),
        )
    # With more units than outcomes, it is cheaper to sample a count per outcome. The distribution is the same.
    outcome_counts = rng.multinomial(
        units, reduce(np.convolve, [[1 - keep_prob, keep_prob]] * likes, [1.0])
    )
    return *np.nonzero(outcome_counts), outcome_counts[outcome_counts > 0]
