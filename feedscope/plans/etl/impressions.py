"""ETL job for the impressions table, which has one row per view."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedscope.execution import create_isolated_session, session_defaults, write_through
from feedscope.functions.clock import utc_date
from feedscope.operators.attribution import (
    LIKE_WINDOW,
    attribute_likes_to_views,
    impressions,
    unmatched_likes,
)
from feedscope.sources.logs import ALL_TIME, read_feed
from feedscope.sources.storage import resolve_output_folder
from feedscope.sources.tables import (
    balanced,
    read_output_table,
    replace_date_partitions,
)

# Each task keeps two writers open (views and unmatched likes). Spark falls back to sorting if this limit is reached.
SPLIT_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def like_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = LIKE_WINDOW,
    target: str | None = None,
) -> DataFrame:
    """Return each view with its attributed likes, time to first like and the user's running view count for the post.

    A like is attributed to the user's latest view of the same post within `window`. Writes the date-partitioned
    tables `impressions` and `unmatched_likes` to `target`; together they count each like exactly once. A rerun
    overwrites both.
    """
    target = resolve_output_folder(spark, target, "impressions")
    # Isolate the session: another job's write would fail if planned with these settings but executed without them.
    isolated_spark = create_isolated_session(spark)
    with session_defaults(isolated_spark, SPLIT_SETTINGS):
        events = write_through(
            attribute_likes_to_views(read_feed(isolated_spark, data_dir), window),
            split_by="is_view",
        )
    views = impressions(events)
    tables = {
        "impressions": (views, "view_time"),
        "unmatched_likes": (unmatched_likes(events), "time"),
    }
    for name, (df, time_col) in tables.items():
        replace_date_partitions(
            df.withColumn("event_date", utc_date(time_col)),
            f"{target}/{name}",
            ALL_TIME,
            layout=balanced,
        )
    return read_output_table(spark, f"{target}/impressions", views.schema)
