"""Exact quantiles, box plots and the Mann-Whitney test, without sorting a whole group in one task.

Rows are first aggregated to value counts, so ties cannot cause skew. The distinct values are then range-partitioned
into bands that are ranked in parallel. `by` must name at least one key, and keys must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    sqrt,
    when,
    zeroifnull,
)

from feedscope.functions.distributions import normal_sf
from feedscope.functions.numeric import percent, safe_divide, total, sum_columns
from feedscope.operators.ttest import SIDES, value_for_side

WHISKER_IQR_MULTIPLIER = 1.5
# A value is an outlier only if it lies outside a Tukey fence by more than rounding error.
FENCE_TOLERANCE = 1e-9


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    band: Column,
    order_col: str,
    count_cols: Sequence[str],
) -> DataFrame:
    """Add each count column's sum over the group's preceding rows (`<name>_before`) and all rows (`<name>_total`).

    Rows are ordered by `band`, then by `order_col`. Each band is a separate window partition, so the group-level
    window processes only one row of totals per band.
    """
    banded = df.withColumn("band", coalesce(band, lit(0)))
    preceding_rows = (
        Window.partitionBy(*by, "band")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_window = Window.partitionBy(*by).orderBy("band")
    preceding_bands = band_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        banded.groupBy(*by, "band")
        .agg(*sum_columns(*count_cols))
        .select(
            *by,
            "band",
            *[
                F.sum(name).over(preceding_bands).alias(f"{name}_offset")
                for name in count_cols
            ],
            *[
                F.sum(name).over(all_bands).alias(f"{name}_total")
                for name in count_cols
            ],
        )
    )
    return (
        banded.withColumns(
            {f"{name}_before": F.sum(name).over(preceding_rows) for name in count_cols}
        )
        .join(offsets, [*by, "band"])
        .withColumns(
            {
                f"{name}_before": zeroifnull(f"{name}_before")
                + zeroifnull(f"{name}_offset")
                for name in count_cols
            }
        )
        .drop("band", *[f"{name}_offset" for name in count_cols])
    )


def value_counts(
    df: DataFrame, by: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Count the `units` for each distinct non-null value of `value_col`, optionally weighted by `weight_col`."""
    units = count("*") if weight_col is None else F.sum(weight_col)
    non_null_df = df.filter(col(value_col).isNotNull())
    return non_null_df.groupBy(*by, col(value_col).cast("double").alias("value")).agg(
        units.alias("units")
    )


def compute_quantiles(
    counts: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles from `value_counts`, one named column each, interpolated at position p * (n - 1)."""

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(col("units_before") <= rank, col("value")))

    quantile_cols = []
    for name, probability in probabilities.items():
        position = (col("units_total") - 1) * probability
        lower = value_at_rank(floor(position))
        upper = value_at_rank(ceil(position))
        quantile_cols.append(
            (lower + F.max(position - floor(position)) * (upper - lower)).alias(name)
        )
    return (
        add_running_totals(counts, by, _value_band(), "value", ["units"])
        .groupBy(*by)
        .agg(*quantile_cols)
    )


def compute_box_plot_stats(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `units`, quartiles, whiskers and the number of `outliers` for each group of `value_counts`."""
    quartiles = compute_quantiles(counts, by, {"q25": 0.25, "median": 0.5, "q75": 0.75})
    value = col("value")
    q25 = col("q25")
    q75 = col("q75")
    margin = WHISKER_IQR_MULTIPLIER * (q75 - q25)
    is_inlier = (
        greatest(q25 - margin - value, value - (q75 + margin)) <= FENCE_TOLERANCE
    )
    return (
        counts.join(quartiles, list(by))
        .groupBy(*by, "q25", "median", "q75")
        .agg(
            F.sum("units").alias("units"),
            least(F.min(when(is_inlier, value)), q25).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), q75).alias("whisker_high"),
            total(when(~is_inlier, col("units"))).alias("outliers"),
        )
        .select(
            *by,
            "units",
            "q25",
            "median",
            "q75",
            "whisker_low",
            "whisker_high",
            "outliers",
        )
    )


def mann_whitney(
    sample: DataFrame, by: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Run the Mann-Whitney U test of control against test on the non-null values of each group.

    `u` counts the pairs in which control is higher, with ties as half. `control_wins_pct` and `tie_pct` are exact
    percentages of all pairs, computed without a cross join. `p_value` is two-sided and uses the normal approximation
    with tie and continuity corrections; it is null if all values are equal.
    """
    weight = lit(1) if weight_col is None else col(weight_col)
    counts = (
        sample.filter(col(value_col).isNotNull())
        .groupBy(*by, col(value_col).cast("double").alias("value"))
        .agg(*[total(value_for_side(side, weight)).alias(side) for side in SIDES])
    )
    # Cast to double because products of counts overflow a long in a large experiment.
    control = col("control").cast("double")
    test = col("test").cast("double")
    n_tied = control + test
    n_total = (col("control_total") + col("test_total")).cast("double")
    rank_stats = (
        add_running_totals(counts, by, _value_band(), "value", list(SIDES))
        .groupBy(*by)
        .agg(
            *[F.sum(side).alias(f"n_{side}") for side in SIDES],
            F.sum(control * col("test_before")).alias("wins"),
            F.sum(control * test).alias("ties"),
            # N^3 - sum(t^3), rearranged to avoid catastrophic cancellation when nearly all values are tied.
            F.sum(n_tied * (n_total - n_tied) * (n_total + n_tied)).alias("spread"),
        )
    )
    n = (col("n_control") + col("n_test")).cast("double")
    n_pairs = col("n_control").cast("double") * col("n_test")
    u = when(n_pairs > 0, col("wins") + col("ties") / 2)
    sigma = sqrt(safe_divide(n_pairs * col("spread"), 12 * n * (n - 1)))
    z = safe_divide(greatest(F.abs(u - n_pairs / 2) - 0.5, lit(0.0)), sigma)
    return rank_stats.select(
        *by,
        "n_control",
        "n_test",
        u.alias("u"),
        (2 * normal_sf(z)).alias("p_value"),
        percent("wins", n_pairs).alias("control_wins_pct"),
        percent("ties", n_pairs).alias("tie_pct"),
    )


def _value_band() -> Column:
    """Return a log-scale band index, non-decreasing in `value`. Bands are 0.4% wide and need no scan of the data."""
    return floor(signum("value") * log1p(F.abs("value") * 1024) * 256)
