"""Daily active, new and lapsed users from the feed stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
)

from feedscope.functions.clock import event_date
from feedscope.functions.numeric import sum_columns
from feedscope.grouping import thinned
from feedscope.operators.audience import with_left_users
from feedscope.sources.logs import stream_log
from feedscope.sources.schemas import FEED
from feedscope.sources.storage import resolve_output_folder
from feedscope.sources.tables import SnapshotTable
from feedscope.streaming.runner import make_snapshot_sink, run_stream
from feedscope.streaming.state import growing_sets, set_changes

_COUNTERS = ("dau", "new_users", "last_seen_users")


def stream_daily_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update daily active, new and lapsed user counts in the `audience` table.

    A late event can move a user's first active date earlier, and a returning user is removed from an earlier
    date's lapsed count. The state tracks each user's active dates and which of them are new, so each micro-batch
    computes deltas for only the users it contains.
    """
    target = resolve_output_folder(spark, target, "audience-stream")
    table = SnapshotTable(spark, f"{target}/audience")
    feed_df = stream_log(spark, data_dir, FEED, files_per_batch).filter(
        col("user_id").isNotNull()
    )
    visits_df = thinned(
        feed_df.select("user_id", event_date()), ["user_id", "event_date"]
    )
    user_dates_df = growing_sets(visits_df, ["user_id"], "event_date")
    sink = make_snapshot_sink(
        table,
        lambda batch_df, batch_id: table.merge(
            batch_id, _compute_counter_deltas(batch_df), with_left_users
        ),
    )
    run_stream(user_dates_df, sink, target, every, state_partitions)
    return table.read(
        "event_date date, dau bigint, new_users bigint, left_users bigint"
    )


def _compute_counter_deltas(user_dates_df: DataFrame) -> DataFrame:
    """Compute daily counter deltas by comparing each user's active dates before and after the batch."""

    def make_delta(day: Column, counter: str, amount: int) -> Column:
        counter_cols = [
            lit(amount if name == counter else 0).alias(name) for name in _COUNTERS
        ]
        return struct(day.alias("event_date"), *counter_cols)

    dau_deltas = transform(
        array_except("now", "before"), lambda day: make_delta(day, "dau", 1)
    )
    first_last_seen_deltas = array(
        make_delta(array_min("now"), "new_users", 1),
        make_delta(array_min("before"), "new_users", -1),
        make_delta(array_max("now"), "last_seen_users", 1),
        make_delta(array_max("before"), "last_seen_users", -1),
    )
    return (
        set_changes(user_dates_df, ["user_id"], "event_date")
        .select(inline(concat(dau_deltas, first_last_seen_deltas)))
        .filter(col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(*sum_columns(*_COUNTERS))
    )
