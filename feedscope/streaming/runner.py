"""Helpers to start streaming queries and await their termination.

Every streaming job takes these options:

* `target`: the folder for the job's output tables and checkpoint. Reuse the same folder to resume.
* `every`: the trigger interval at which to poll for new files until the job is stopped. If omitted, the job
  processes all available data and returns, which suits scheduled runs.
* `files_per_batch` (order-independent jobs only): the maximum files per micro-batch, for rate limiting a backlog.
* `state_partitions` (stateful queries only): the number of state stores, which cannot change after the first run.
  Adaptive query execution cannot coalesce them, so the default is based on the core count rather than the
  session's shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedscope.execution import session_defaults, session_overrides
from feedscope.sources.tables import SnapshotTable

Sink = Callable[[DataFrame, int], None]

# Per-user state is too large for the default on-heap state store. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    updates_df: DataFrame,
    sink: Sink,
    target: str,
    every: timedelta | None,
    state_partitions: int | None = None,
) -> None:
    """Run a stream in update mode, passing each micro-batch to `sink` and checkpointing under `target`."""
    spark = updates_df.sparkSession
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    writer = (
        updates_df.writeStream.outputMode("update")
        .foreachBatch(sink)
        .trigger(**trigger)
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or _default_state_partitions(spark)
        )
    }
    with session_defaults(spark, STATE_SETTINGS), session_overrides(
        spark, shuffle_conf
    ):
        query = writer.start(checkpointLocation=f"{target}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_snapshot_sink(table: SnapshotTable, process_batch: Sink) -> Sink:
    """Build a sink that calls `process_batch` for each batch not yet committed to `table`."""

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        if not table.holds(batch_id):
            process_batch(batch_df, batch_id)
        elif batch_id == table.version:
            # The job stopped between the table write and the checkpoint. The batch must still run to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{table.path} holds batch {table.version}, but the saved progress is at {batch_id}"
            )

    return sink


def _default_state_partitions(spark: SparkSession) -> int:
    """Return one partition per core, or at least 200 on a cluster, which may still be scaling up at query start."""
    sc = spark.sparkContext
    return max(sc.defaultParallelism, 1 if sc.master.startswith("local") else 200)
