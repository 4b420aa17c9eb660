"""User attribute history as validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, when

from feedscope.execution import repartition_by_size
from feedscope.functions.clock import event_date
from feedscope.grouping import one_per_key
from feedscope.operators.slices import by_dimension

ATTRIBUTES = ("age", "gender", "os", "exp_group")

_SERIES = ("user_id", "attribute")
_USER_DAY = ("user_id", "event_date")


def attribute_runs(feed: DataFrame) -> DataFrame:
    """Return each maximal run of one `value` per user and `attribute`, with `valid_from`, `last_seen` and `valid_to`.

    Nulls never end a run, and conflicting values at one timestamp resolve to the minimum. `valid_to` is the start of
    the next run, or null for the last. Runs are first computed per day. Only a day's first and last runs can cross a
    day boundary, so a window partition holds just a few rows per day, however often a shared account changes.
    Attributes are unpivoted only after the last shuffle.
    """
    events = feed.filter(col("user_id").isNotNull()).select(
        "user_id", event_date(), "time", *ATTRIBUTES
    )
    deduplicated = one_per_key(
        events,
        [*_USER_DAY, "time"],
        _USER_DAY,
        ["user_id"],
        **dict.fromkeys(ATTRIBUTES, "min"),
    )
    boundaries = deduplicated.withColumns(
        {name: _boundary_value(name) for name in ATTRIBUTES}
    ).dropna("all", subset=ATTRIBUTES)
    partial_runs = (
        by_dimension(
            repartition_by_size(_daily_runs(boundaries), "user_id", "alone"), ATTRIBUTES
        )
        .withColumnsRenamed({"dimension": "attribute", "dimension_value": "value"})
        .withColumns(
            {
                bound: _select_attribute_bound(bound)
                for bound in ("last_seen", "valid_to")
            }
        )
    )
    return _merge_adjacent_runs(partial_runs).select(
        *_SERIES, "value", "valid_from", "last_seen", "valid_to"
    )


def _boundary_value(attribute: str) -> Column:
    """Return the attribute's value at the start or end of a run, and null where both neighbouring values equal it."""
    value = col(attribute)
    is_interior = _offset_ignoring_nulls("lag", attribute).eqNullSafe(
        value
    ) & _offset_ignoring_nulls("lead", attribute).eqNullSafe(value)
    return when(~is_interior, value)


def _daily_runs(boundaries: DataFrame) -> DataFrame:
    """Compute runs per day. Runs that start together share a row, with a value and both end bounds per attribute.

    A row with none of its day's first or last runs needs no merging, so it gets its own partition key in `alone`.
    """
    time, may_span_days = col("time"), lit(False)
    value_cols = []
    last_seen_cols = []
    valid_to_cols = []
    for name in ATTRIBUTES:
        value = col(name)
        previous_value = col(f"{name}_before")
        next_time = col(f"{name}_next_time")
        is_run_start = value.isNotNull() & ~previous_value.eqNullSafe(value)
        # A run has two boundary rows, or one if it was observed only once. The following boundary starts the next run.
        has_two_boundaries = col(f"{name}_after") == value
        last_seen = when(has_two_boundaries, next_time).otherwise(time)
        valid_to = when(has_two_boundaries, col(f"{name}_time_after_next")).otherwise(
            next_time
        )
        value_cols.append(when(is_run_start, value).alias(name))
        last_seen_cols.append(when(is_run_start, last_seen).alias(f"{name}_last_seen"))
        valid_to_cols.append(when(is_run_start, valid_to).alias(f"{name}_valid_to"))
        may_span_days |= is_run_start & (previous_value.isNull() | valid_to.isNull())
    partition_key = when(~may_span_days, time).alias("alone")
    return (
        boundaries.select(
            "*", *[column for name in ATTRIBUTES for column in _lag_lead_columns(name)]
        )
        .select(
            "user_id",
            partition_key,
            *value_cols,
            *valid_to_cols,
            time.alias("valid_from"),
            *last_seen_cols,
        )
        .dropna("all", subset=ATTRIBUTES)
    )


def _lag_lead_columns(attribute: str) -> list[Column]:
    """Return the attribute's previous and next non-null values, and the timestamps of its next two non-null values."""
    observed_at = f"IF({attribute} IS NULL, NULL, time)"
    return [
        _offset_ignoring_nulls("lag", attribute).alias(f"{attribute}_before"),
        _offset_ignoring_nulls("lead", attribute).alias(f"{attribute}_after"),
        _offset_ignoring_nulls("lead", observed_at).alias(f"{attribute}_next_time"),
        _offset_ignoring_nulls("lead", observed_at, 2).alias(
            f"{attribute}_time_after_next"
        ),
    ]


def _offset_ignoring_nulls(
    function_name: str, expression: str, offset: int = 1
) -> Column:
    """Apply 'lag' or 'lead' to an expression per user and day, ignoring nulls."""
    window = Window.partitionBy(*_USER_DAY).orderBy("time")
    return expr(f"{function_name}({expression}, {offset}) IGNORE NULLS").over(window)


def _select_attribute_bound(bound: str) -> Column:
    """Select the `<attribute>_<bound>` column that matches the row's `attribute`."""
    return coalesce(
        *[when(col("attribute") == name, col(f"{name}_{bound}")) for name in ATTRIBUTES]
    )


def _merge_adjacent_runs(partial_runs: DataFrame) -> DataFrame:
    """Merge adjacent runs of equal value unless the earlier one is closed, then set `valid_to` on all but the last."""
    window = Window.partitionBy(*_SERIES, "alone").orderBy("valid_from")
    is_continuation = (
        lag("value").over(window).eqNullSafe(col("value"))
        & lag("valid_to").over(window).isNull()
    )
    run_start = F.max("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        partial_runs.withColumn("opens", when(~is_continuation, col("valid_from")))
        .withColumn("valid_from", run_start)
        .groupBy(*_SERIES, "alone", "valid_from", "value")
        .agg(*[F.max(name).alias(name) for name in ("last_seen", "valid_to")])
        .withColumn("valid_to", coalesce("valid_to", lead("valid_from").over(window)))
    )
