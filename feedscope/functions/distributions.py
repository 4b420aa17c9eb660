"""Tail probabilities and the log-gamma function.

Tail probabilities use Apache Commons Math, which ships with Spark. They are intended for data that is already
aggregated to one row per test.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, ln, log1p, sqrt, when

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.959964
# 80th percentile of the standard normal distribution.
Z_80 = 0.841621

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"
# At or above this many degrees of freedom, the beta function's argument is too close to 1 for double precision.
# The normalising transformation of Hill (1970), whose error is O(1 / df**2), is then more accurate.
_LARGE_DF = 1e6


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = java_method(
        lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method), *double_args
    )
    return when(sum(double_args[1:], double_args[0]).isNotNull(), result.cast("double"))


def normal_sf(z: Column) -> Column:
    """Evaluate the standard normal survival function, P(Z > z)."""
    return _call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2


def t_two_sided_p_value(t: Column, df: Column) -> Column:
    """Return the two-sided p-value of a t-statistic with `df` degrees of freedom."""
    exact_p_value = _call_special_function(
        "Beta", "regularizedBeta", df / (df + t * t), df / 2, lit(0.5)
    )
    return when(df < _LARGE_DF, exact_p_value).otherwise(
        2 * normal_sf(sqrt((df - 0.5) * log1p(t * t / df)))
    )


def t_cdf(t: Column, df: Column) -> Column:
    """Evaluate the CDF of Student's t-distribution with `df` degrees of freedom at `t`."""
    return (t > 0).cast("double") - when(t > 0, 0.5).otherwise(
        -0.5
    ) * t_two_sided_p_value(t, df)


def log_gamma(x: Column) -> Column:
    """Approximate ln Gamma(x) for x > 0 to about 1e-11, using native arithmetic that is fast on large inputs.

    Evaluates Stirling's series at x + 8, then applies the recurrence Gamma(x + 1) = x * Gamma(x).
    """
    z = x + 8
    inverse_square = 1 / (z * z)
    series = (
        1 / 12
        - inverse_square
        * (1 / 360 - inverse_square * (1 / 1260 - inverse_square / 1680))
    ) / z
    rising_factorial = math.prod((x + offset for offset in range(1, 8)), start=x)
    return (
        (z - 0.5) * ln(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - ln(rising_factorial)
    )
