"""Ratio and number formatting expressions. An undefined ratio is null, never NaN or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, lit, rint, try_divide, when


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`."""
    return safe_divide(numerator, denominator) * 100


def change_pct(value: Column | str, baseline: Column | str) -> Column:
    """Return the percentage change from `baseline` to `value`."""
    return (safe_divide(value, baseline) - 1) * 100


def to_thousands(count: Column | str) -> Column:
    """Convert a count to thousands."""
    return safe_divide(count, lit(1000))


def round_two_decimals(value: Column) -> Column:
    """Round to two decimals for reporting: multiply by 100, round half to even, then divide by 100."""
    # Adding zero turns -0.0 into 0.0.
    return rint(value * 100) / 100 + 0.0


def format_metric(value: Column, pattern: str = "%.2f") -> Column:
    """Format a number for a message, rounded to two decimals, or return 'n/a' if it is null."""
    return when(value.isNull(), "n/a").otherwise(
        format_string(pattern, round_two_decimals(value))
    )


def total(value: Column | str) -> Column:
    """Return a sum aggregate that defaults to 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in names]
