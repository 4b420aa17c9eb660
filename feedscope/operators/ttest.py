"""Two-sample t-tests computed from sample moments.

A sample is a DataFrame of values with an `is_test` flag. A single aggregation reduces it to one row of
moments per comparison, and the tests are evaluated as column expressions on those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    regr_slope,
    sqrt,
    var_samp,
    when,
)

from feedscope.functions.distributions import t_two_sided_p_value
from feedscope.functions.numeric import safe_divide, total

SIDES = {"control": False, "test": True}
TEST_COLUMNS = (
    "n_control",
    "n_test",
    "mean_control",
    "mean_test",
    "t",
    "df",
    "p_value",
)

# Relative tolerance below which a residual variance is treated as floating-point cancellation error.
_CANCELLATION_TOLERANCE = 1e-12


def value_for_side(side: str, value: Column | str) -> Column:
    """Return `value` for rows on the given side ('control' or 'test'), and null otherwise."""
    return when(
        col("is_test") == SIDES[side], col(value) if isinstance(value, str) else value
    )


def compute_moments(
    sample: DataFrame, by: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Compute the count, mean and sample variance of each side's non-null values (`n_control`, `mean_test`, etc.).

    `weight_col` holds optional frequency weights. The variance is exactly 0 if a side's values are constant.
    """
    agg_exprs = []
    for side in SIDES:
        x = value_for_side(side, value_col).cast("double")
        if weight_col is None:
            n = count(x)
            mean = avg(x)
            variance = var_samp(x)
        else:
            weight = when(x.isNotNull(), col(weight_col))
            n = total(weight)
            mean = safe_divide(F.sum(weight * x), n)
            variance = safe_divide(F.sum(weight * x * x) - n * mean * mean, n - 1)
        variance = when(F.min(x) < F.max(x), variance).otherwise(0.0)
        agg_exprs += [
            n.alias(f"n_{side}"),
            mean.alias(f"mean_{side}"),
            variance.alias(f"var_{side}"),
        ]
    return sample.groupBy(*by).agg(*agg_exprs)


def compute_adjusted_moments(
    sample: DataFrame, by: Sequence[str], value_col: str, covariate_col: str
) -> DataFrame:
    """Compute CUPED moments of value - slope * (covariate - mean(covariate)), using the pooled least-squares `slope`.

    The result is derived from the moments of the two columns, so the sample is scanned once. See Deng et al.,
    "Improving the sensitivity of online controlled experiments by utilizing pre-experiment data" (2013).
    """
    slope = when(
        F.min(covariate_col) < F.max(covariate_col),
        regr_slope(value_col, covariate_col),
    ).otherwise(0.0)
    agg_exprs = [slope.alias("slope")]
    for side in SIDES:
        y = value_for_side(side, value_col)
        x = value_for_side(side, covariate_col)
        agg_exprs += [
            count(y).alias(f"n_{side}"),
            (avg(y) - slope * (avg(x) - avg(covariate_col))).alias(f"mean_{side}"),
            residual_variance(var_samp(y), covar_samp(y, x), var_samp(x), slope).alias(
                f"var_{side}"
            ),
        ]
    return sample.groupBy(*by).agg(*agg_exprs)


def compute_ratio_moments(
    sample: DataFrame, by: Sequence[str], numerator_col: str, denominator_col: str
) -> DataFrame:
    """Compute each side's moments for a ratio metric: the ratio of sums as the mean, with delta-method variance.

    See Deng, Knoblich and Lu, "Applying the delta method in metric analytics" (2018).
    """
    agg_exprs = []
    for side in SIDES:
        y = value_for_side(side, numerator_col)
        x = value_for_side(side, denominator_col)
        ratio = safe_divide(F.sum(y), F.sum(x))
        residual_var = residual_variance(
            var_samp(y), covar_samp(y, x), var_samp(x), ratio
        )
        agg_exprs += [
            count(y).alias(f"n_{side}"),
            ratio.alias(f"mean_{side}"),
            safe_divide(residual_var, avg(x) ** 2).alias(f"var_{side}"),
        ]
    return sample.groupBy(*by).agg(*agg_exprs)


def residual_variance(
    var_y: Column, covariance: Column, var_x: Column, slope: Column
) -> Column:
    """Return the variance of y - slope * x, or 0 if it is within floating-point error of zero."""
    scale = var_y + slope * slope * var_x
    variance = scale - 2 * slope * covariance
    return when(variance > _CANCELLATION_TOLERANCE * scale, variance).otherwise(0.0)


def welch(rows: DataFrame) -> DataFrame:
    """Run Welch's unequal-variance t-test on `compute_moments` output, adding `std_error`, `t`, `df` and `p_value`."""
    (n1, v1), (n2, v2) = _sizes_and_variances()
    se1_squared, se2_squared = v1 / n1, v2 / n2
    dof = (se1_squared + se2_squared) ** 2 / (
        se1_squared**2 / (n1 - 1) + se2_squared**2 / (n2 - 1)
    )
    return _with_ttest_results(rows, se1_squared + se2_squared, dof)


def student(rows: DataFrame) -> DataFrame:
    """Run Student's pooled-variance t-test on `compute_moments` output, adding `std_error`, `t`, `df` and `p_value`."""
    (n1, v1), (n2, v2) = _sizes_and_variances()
    dof = (n1 + n2 - 2).cast("double")
    return _with_ttest_results(
        rows, ((n1 - 1) * v1 + (n2 - 1) * v2) / dof * (1 / n1 + 1 / n2), dof
    )


def _sizes_and_variances() -> list[tuple[Column, Column]]:
    return [(col(f"n_{side}"), col(f"var_{side}")) for side in SIDES]


def _with_ttest_results(rows: DataFrame, se_squared: Column, dof: Column) -> DataFrame:
    """Add two-sided t-test results for control minus test. All are null if either side has n < 2 or both variances are 0."""
    (n1, v1), (n2, v2) = _sizes_and_variances()
    is_testable = (n1 >= 2) & (n2 >= 2) & (v1 + v2 > 0)
    t = safe_divide(col("mean_control") - col("mean_test"), "std_error")
    stats = rows.withColumns(
        {"std_error": when(is_testable, sqrt(se_squared)), "df": when(is_testable, dof)}
    )
    return stats.withColumns({"t": t, "p_value": t_two_sided_p_value(t, col("df"))})
