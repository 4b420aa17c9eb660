"""Histogram tables for plotting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, zeroifnull

from feedscope.functions.numeric import safe_divide

BINS = 20
# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
EDGE_TOLERANCE = 1e-9


def histogram(
    counts: DataFrame, by: Sequence[str], series_cols: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Bin a table of `value` and `units`, returning the total `units` and the edges of each non-empty `bin`.

    Each `by` group is one chart. Its equal-width bins span all its series, identified by `series_cols`, so they
    can be overlaid. If all values are equal, they fall in bin 0. Keys in `by` must not be null.
    """
    ranges = counts.groupBy(*by).agg(
        F.min("value").alias("least"), F.max("value").alias("greatest")
    )
    min_value = col("least")
    value_range = col("greatest") - col("least")
    bin_index = floor(
        zeroifnull(safe_divide(bins * (col("value") - min_value), value_range))
        + EDGE_TOLERANCE
    )
    return (
        counts.join(ranges, list(by))
        .groupBy(
            *by,
            *series_cols,
            "least",
            "greatest",
            least(bin_index, lit(bins - 1)).cast("int").alias("bin"),
        )
        .agg(F.sum("units").alias("units"))
        .select(
            *by,
            *series_cols,
            "bin",
            (min_value + value_range * col("bin") / bins).alias("bin_low"),
            (min_value + value_range * (col("bin") + 1) / bins).alias("bin_high"),
            "units",
        )
    )
