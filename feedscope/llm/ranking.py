"""Exact ranking within groups of any size."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, row_number, shiftrightunsigned, xxhash64


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def with_group_rank(
    df: DataFrame, n_rows: int, group_col: str, sort_key: Column, *tiebreakers: str
) -> DataFrame:
    """Add `group_size` and a zero-based `rank` within each group, ordered by `sort_key` and then `tiebreakers`.

    `sort_key` must be uniformly distributed over [0, 1) within each group. That interval is split into about
    sqrt(`n_rows`) bands, which are ranked in parallel and offset by the row count of the preceding bands. Window
    partitions therefore hold at most about sqrt(`n_rows`) rows, even if a single group contains every row.
    """
    banded = df.withColumn("draw", sort_key).withColumn(
        "band", floor(col("draw") * (isqrt(n_rows) + 1))
    )
    group_window = Window.partitionBy(group_col)
    band_offset = (
        F.sum("count").over(group_window.orderBy("band")) - col("count")
    ).alias("before")
    band_counts = banded.groupBy(group_col, "band").count()
    band_stats = band_counts.select(
        group_col,
        "band",
        band_offset,
        F.sum("count").over(group_window).alias("group_size"),
    )
    rank_in_band = row_number().over(
        Window.partitionBy(group_col, "band").orderBy("draw", *tiebreakers)
    )
    joined = banded.join(band_stats, [group_col, "band"])
    return joined.withColumn("rank", col("before") + rank_in_band - 1).drop(
        "draw", "band", "before"
    )
