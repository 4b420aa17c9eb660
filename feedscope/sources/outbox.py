"""The outbox: a table of notifications consumed by a chat bot or mailer.

Notifications are keyed by (kind, ts, metric). The message text and its chart series are stored in the
same row, so they are queued atomically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, concat_ws, lit, sort_array, struct, when

from feedscope.sources.tables import append_new, read_output_table

KEY_COLUMNS = ("kind", "ts", "metric")
SCHEMA = (
    "kind string, ts timestamp, metric string, message string, "
    "chart array<struct<name: string, x: array<timestamp>, y: array<double>>>"
)


def chart_line(name: Column, x: Column, y: Column) -> Column:
    """Build a chart series struct from equal-length arrays of timestamps and doubles."""
    return struct(name.alias("name"), x.alias("x"), y.alias("y"))


def collect_chart_line(name: str, x: Column, y: Column) -> Column:
    """Aggregate a small group of rows into a `chart_line` sorted by `x`, skipping rows where `x` is null."""
    points = sort_array(
        collect_list(
            when(x.isNotNull(), struct(x.alias("x"), y.cast("double").alias("y")))
        )
    )
    return chart_line(lit(name), points["x"], points["y"])


def format_message(text: Column, addressee: str | None, link: str | None) -> Column:
    """Format a message with an optional recipient mention before it and an optional details link after it."""
    return concat_ws(" ", lit(addressee), text, lit(link and f"Details: {link}"))


def to_outbox_rows(
    df: DataFrame, kind: str, ts: Column, metric: Column | None = None
) -> DataFrame:
    """Convert a DataFrame with `message` and `chart` columns to the outbox schema."""
    metric = lit("all") if metric is None else metric
    return df.select(
        lit(kind).alias("kind"),
        ts.alias("ts"),
        metric.alias("metric"),
        "message",
        "chart",
    )


def queue(pending: DataFrame, outbox: str) -> None:
    """Append notifications whose keys are not already in the outbox."""
    append_new(pending, outbox, KEY_COLUMNS)


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """Read all notifications from the outbox."""
    return read_output_table(spark, outbox, SCHEMA)
