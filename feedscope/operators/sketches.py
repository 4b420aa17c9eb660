"""Approximate distinct counts and heavy hitters using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    when,
)

from feedscope.functions.clock import event_date, utc_date, week_start
from feedscope.operators.daily import explode_lookback
from feedscope.operators.slices import DIMENSIONS, SLICE_KEY, by_dimension

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_BITS = 14
# With this many counters, the frequent-items sketch has a per-item error below 0.05% of the total row count.
MAX_ITEMS_TRACKED = 6_000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256
# Spark falls back to sort-based aggregation at 128 sketches per task. A few thousand fit in memory, which is several times faster.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}


def build_daily_user_sketches(feed: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog `sketch` of distinct users per day."""
    user_events = feed.filter(col("user_id").isNotNull())
    return user_events.groupBy(event_date()).agg(
        hll_sketch_agg("user_id", HLL_BITS).alias("sketch")
    )


def estimate_rolling_users(
    sketches: DataFrame, windows: Mapping[str, int]
) -> DataFrame:
    """Estimate rolling distinct users for each day with a sketch. `windows` maps output columns to lengths in days."""
    days_ago = col("days_ago")
    estimates = [
        _estimate_distinct_count(when(days_ago < days, col("sketch"))).alias(name)
        for name, days in windows.items()
    ]
    return (
        explode_lookback(sketches, range(max(windows.values())))
        .groupBy("event_date")
        .agg(bool_or(days_ago == 0).alias("active"), *estimates)
        .filter("active")
        .drop("active")
    )


def estimate_weekly_slice_reach(feed: DataFrame) -> DataFrame:
    """Compute the exact `row_count` and approximate distinct `users` and `posts` per week and slice.

    Sketches are built per combination of dimension values, then merged by dimension.
    """
    profile_sketches = feed.groupBy(
        week_start(utc_date("time")).alias("week_start"), *DIMENSIONS
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("user_id", HLL_BITS).alias("users"),
        hll_sketch_agg("post_id", HLL_BITS).alias("posts"),
    )
    return (
        by_dimension(profile_sketches)
        .groupBy("week_start", *SLICE_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                _estimate_distinct_count(name).alias(name)
                for name in ("users", "posts")
            ],
        )
    )


def find_heavy_hitters(
    df: DataFrame, by: Sequence[str], item_col: str, min_share: float
) -> DataFrame:
    """Find items that account for at least `min_share` of their group's rows, with `estimated_rows` and `total_rows`.

    The cutoff is 0.75 * `min_share`, so that estimation error can neither exclude an item that reaches
    `min_share` nor include one whose true share is below half of it.
    """
    if min_share < 0.002:
        raise ValueError("the sketch cannot tell apart shares under 0.2%")
    sketches = (
        df.filter(col(item_col).isNotNull())
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy(*by, "merge_group")
        .agg(
            count("*").alias("total_rows"),
            call_function(
                "approx_top_k_accumulate", col(item_col), lit(MAX_ITEMS_TRACKED)
            ).alias("sketch"),
        )
        .groupBy(*by)
        .agg(
            F.sum("total_rows").alias("total_rows"),
            call_function(
                "approx_top_k_combine", col("sketch"), lit(MAX_ITEMS_TRACKED)
            ).alias("sketch"),
        )
    )
    # At most 2 / min_share items can each have a share of min_share / 2 or more.
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share))
    )
    return (
        sketches.select(*by, "total_rows", explode(top_items).alias("leader"))
        .select(
            *by,
            col("leader.item").alias(item_col),
            col("leader.count").alias("estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
    )


def _estimate_distinct_count(sketch: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
