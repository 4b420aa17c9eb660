"""SparkSession setup tuned for these jobs. Results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete this session's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Only affects how timestamps are displayed; dates and time buckets are always computed in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A job generates more classes than the default cache size of 100, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession or reuse the active one. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("feedscope").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
