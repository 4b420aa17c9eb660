"""Streaming 15-minute metrics and alerts from the feed and message logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from feedscope.execution import cached, run_concurrently
from feedscope.functions.clock import shift_timestamp, utc_date
from feedscope.functions.numeric import percent, sum_columns
from feedscope.operators.anomalies import (
    alert_notifications,
    required_history_rows,
    with_verdicts,
)
from feedscope.operators.intraday import (
    VISIT_KEY,
    merge_counters,
    without_user_counts,
    to_metric_series,
    bucket_counters,
    bucket_metrics,
    monitored_events,
)
from feedscope.periods import BUCKET, DAY
from feedscope.sources.logs import stream_log
from feedscope.sources.outbox import queue
from feedscope.sources.schemas import FEED, LOG_NAMES, MESSAGES, SCHEMAS
from feedscope.sources.settings import AlertRule, read_alert_rules
from feedscope.sources.storage import resolve_output_folder
from feedscope.sources.tables import (
    DailyTable,
    SnapshotTable,
    append_new,
    balanced,
    read_output_table,
    replace_partitions,
)
from feedscope.streaming.runner import Sink, make_snapshot_sink, run_stream
from feedscope.streaming.state import first_sights

# Grace period after a bucket ends, during which delayed rows are still accepted.
ALLOWED_LATENESS = timedelta(minutes=5)
NO_LAG = timedelta(0)

_CLOSED_BUCKET_SCHEMA = (
    "ts timestamp, active_users_feed bigint, likes bigint, views bigint, ctr_pct double, "
    "active_users_messages bigint, messages bigint"
)
_RECENT_BUCKET_SCHEMA = f"{_CLOSED_BUCKET_SCHEMA}, is_new boolean"
_ALERT_SCHEMA = (
    "metric string, ts timestamp, value double, down double, up double, jump double"
)


def stream_intraday_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update the six metrics for each bucket, accepting arbitrarily late rows.

    The state tracks the users seen in each bucket and never expires. Each micro-batch merges its counts and
    first-seen users into the affected dates of the `buckets` table, so distinct user counts stay exact without
    reprocessing earlier events.
    """
    target = resolve_output_folder(spark, target, "intraday-stream")
    group_cols = ["event_date"]
    table = DailyTable(spark, f"{target}/buckets")
    events_df = monitored_events(
        *(stream_log(spark, data_dir, log, files_per_batch) for log in (FEED, MESSAGES))
    )
    updates_df = without_user_counts(events_df).unionByName(
        first_sights(events_df, VISIT_KEY), allowMissingColumns=True
    )

    def aggregate_counters(counters_df: DataFrame) -> DataFrame:
        return merge_counters(counters_df, group_cols).withColumn(
            "ctr_pct", percent("likes", "views")
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_id,
            bucket_counters(batch_df).withColumn("event_date", utc_date("ts")),
            aggregate_counters,
        )

    run_stream(updates_df, merge_batch, target, every, state_partitions)
    # Message-only buckets are stored too, because their feed rows may arrive later.
    return bucket_metrics(table.read(bucket_counters(updates_df).schema))


def stream_closed_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    every: timedelta | None = None,
    allowed_delay: timedelta = ALLOWED_LATENESS,
    file_lag: timedelta = NO_LAG,
) -> DataFrame:
    """Append each bucket to the `closed_buckets` table when it closes, and route late rows to `late_rows`.

    A bucket's deadline is `allowed_delay` after its end. Rows loaded before the deadline are counted, and the
    bucket closes in the first batch containing a row loaded at or after it. The watermark is based on ingestion
    time, not on device clocks.

    An on-time row whose file appears after the bucket has closed also goes to `late_rows`. If one log's files can
    lag behind the other's, set `file_lag` to delay the watermark by that amount.
    """
    target = resolve_output_folder(spark, target, "closed-buckets-stream")
    table_path = f"{target}/closed_buckets"
    sink = _make_bucket_closing_sink(
        spark,
        target,
        allowed_delay,
        file_lag,
        lambda closed_df, _: append_new(closed_df, table_path, ["ts"]),
    )
    run_stream(_stream_monitored_events(spark, data_dir), sink, target, every)
    return read_output_table(spark, table_path, _CLOSED_BUCKET_SCHEMA)


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    every: timedelta | None = None,
    rules: Sequence[AlertRule] | None = None,
    outbox: str | None = None,
    addressee: str | None = None,
    link: str | None = None,
    allowed_delay: timedelta = ALLOWED_LATENESS,
    file_lag: timedelta = NO_LAG,
) -> DataFrame:
    """Evaluate the alert rules as each bucket closes, queue every alert exactly once, and return all alerts so far.

    Bucket closing and `late_rows` work as in `stream_closed_buckets`. The `recent_buckets` table persists the
    history needed for anomaly detection and charts across batches. Alert values are written to the `alerts` table
    and notifications to the outbox, which defaults to a folder under `target`.
    """
    target = resolve_output_folder(spark, target, "alerts-stream")
    outbox = outbox or f"{target}/outbox"
    rules = read_alert_rules(spark, data_dir, rules)
    history_table = SnapshotTable(spark, f"{target}/recent_buckets")

    def evaluate_alerts(closed_df: DataFrame, batch_id: int) -> None:
        if closed_df.isEmpty():
            return
        history_df = (
            history_table.read(_CLOSED_BUCKET_SCHEMA)
            .orderBy(desc("ts"))
            .limit(max(2 * DAY // BUCKET, required_history_rows(rules)))
        )
        new_df = closed_df.withColumn("is_new", lit(True))
        old_df = history_df.withColumn("is_new", lit(False))
        history_table.write(batch_id, new_df.unionByName(old_df))
        with cached(
            with_verdicts(
                to_metric_series(history_table.read(_RECENT_BUCKET_SCHEMA), ["is_new"]),
                rules,
            )
        ) as evaluated_df:
            alerts_df = evaluated_df.filter("fired AND is_new").select(
                "metric", "ts", "value", "down", "up", "jump"
            )
            run_concurrently(
                spark,
                partial(append_new, alerts_df, f"{target}/alerts", ["metric", "ts"]),
                partial(
                    queue,
                    alert_notifications(evaluated_df, col("is_new"), addressee, link),
                    outbox,
                ),
            )

    run_stream(
        _stream_monitored_events(spark, data_dir),
        _make_bucket_closing_sink(
            spark, target, allowed_delay, file_lag, evaluate_alerts
        ),
        target,
        every,
    )
    return read_output_table(spark, f"{target}/alerts", _ALERT_SCHEMA)


def _stream_monitored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the `monitored_events` of both logs, keeping `loaded_at` and the source record as a `row` struct."""

    def stream_with_source_row(log: str) -> DataFrame:
        fields = [
            (col(name) if name in SCHEMAS[log] else lit(None).cast(data_type)).alias(
                name
            )
            for name, data_type in (SCHEMAS[FEED] | SCHEMAS[MESSAGES]).items()
        ]
        source_row = struct(*fields, lit(LOG_NAMES[log]).alias("log_name"))
        return stream_log(spark, data_dir, log).withColumn("row", source_row)

    return monitored_events(
        stream_with_source_row(FEED),
        stream_with_source_row(MESSAGES),
        ["loaded_at", "row"],
    )


def _make_bucket_closing_sink(
    spark: SparkSession,
    target: str,
    allowed_delay: timedelta,
    file_lag: timedelta,
    publish: Sink,
) -> Sink:
    """Build a sink for `_stream_monitored_events` that calls `publish` with the metrics of newly closed buckets.

    The `open_buckets` table stores per-user sums for the few open buckets, plus the watermark (the maximum `clock`).
    It is written last, so an interrupted batch is replayed from the same state; `publish` must be idempotent.
    """
    state_table = SnapshotTable(spark, f"{target}/open_buckets")
    deadline = shift_timestamp("ts", BUCKET + allowed_delay)

    def get_watermark(df: DataFrame) -> Column:
        return timestamp_micros(
            lit(df.agg(unix_micros(F.max("clock"))).first()[0]).cast("long")
        )

    def close_buckets(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("clock", shift_timestamp("loaded_at", -file_lag))
        state_df = state_table.read(batch_df.drop("loaded_at", "row").schema)
        is_late = deadline <= greatest("loaded_at", get_watermark(state_df))
        late_df = batch_df.filter(is_late).select(
            "row.*", lit(batch_id).alias("batch_id")
        )
        replace_partitions(late_df, f"{target}/late_rows", "batch_id", layout=balanced)

        # Late rows still advance the watermark, so aggregate them into a null bucket that never closes.
        masked_df = batch_df.withColumns(
            {name: when(~is_late, col(name)) for name in ("ts", "user_id")}
        )
        agg_exprs = *sum_columns("likes", "views", "messages"), F.max("clock").alias(
            "clock"
        )
        with cached(
            masked_df.select(*state_df.columns)
            .union(state_df)
            .groupBy(*VISIT_KEY)
            .agg(*agg_exprs)
        ) as visits_df:
            is_closed = (deadline <= get_watermark(visits_df)).eqNullSafe(True)
            publish(
                bucket_metrics(bucket_counters(visits_df.filter(is_closed))), batch_id
            )
            state_table.write(batch_id, visits_df.filter(~is_closed).hint("rebalance"))

    return make_snapshot_sink(state_table, close_buckets)
