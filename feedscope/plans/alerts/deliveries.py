"""Daily data quality monitoring for log ingestion."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, lit, when

from feedscope.execution import materialize
from feedscope.functions.clock import day_start
from feedscope.functions.numeric import format_metric
from feedscope.operators.quality import delivery_counts, detect_ingestion_anomalies
from feedscope.periods import Period, last_complete_day
from feedscope.plans.defaults import QUALITY_CHECK_TIME
from feedscope.sources.logs import read_log
from feedscope.sources.outbox import format_message, to_outbox_rows, queue
from feedscope.sources.schemas import LOG_NAMES
from feedscope.sources.storage import resolve_output_folder


def monitor_log_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime | None = None,
    outbox: str | None = None,
    addressee: str | None = None,
    link: str | None = None,
) -> DataFrame:
    """Check each log's daily volume, invalid rows, duplicates and top-user activity against the prior week, and queue alerts.

    Rows are grouped by load date, up to the day before `run_time` (default: now). Past results never change,
    so reruns do not queue duplicate alerts. Messages include the `addressee` and `link`, if given.
    """
    last_day = last_complete_day(run_time or datetime.now(UTC))
    load_filter = Period.days(None, last_day).holds("loaded_at")
    feed_counts, message_counts = (
        delivery_counts(
            read_log(spark, data_dir, table).filter(load_filter)
        ).withColumn("log_name", lit(name))
        for table, name in LOG_NAMES.items()
    )
    formatted_values = [format_metric(col(name)) for name in ("value", "down", "up")]
    template = "Alert: in the %s log, %s on %s was %s, outside its band of %s to %s."
    text = format_string(
        template,
        "log_name",
        "measure",
        col("load_date").cast("string"),
        *formatted_values,
    )
    results = detect_ingestion_anomalies(
        materialize(feed_counts.unionByName(message_counts)), last_day
    )
    results = materialize(
        results.withColumn(
            "message", when(col("fired"), format_message(text, addressee, link))
        )
    )

    metric = concat_ws(".", "log_name", "measure")
    alerts = to_outbox_rows(
        results.filter("fired"), "log_quality", day_start("load_date"), metric
    )
    queue(alerts, resolve_output_folder(spark, outbox, "outbox"))
    return results.drop("chart")


def log_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an example of `monitor_log_quality` with a fixed run time and a placeholder addressee and link."""
    link = "https://dash.example/logs?view=daily%20loads"
    return monitor_log_quality(
        spark,
        data_dir,
        run_time=QUALITY_CHECK_TIME,
        addressee="@data-oncall",
        link=link,
    )
