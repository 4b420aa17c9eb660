"""Last-touch attribution of likes to views.

Nearly all (user, post) keys have few rows and are processed in a single shuffle. An account that keeps returning to
one post can cause skew, so windows over hot keys are also partitioned by day. State from earlier days is carried
forward using one summary row per day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from feedscope.execution import repartition_by_size, write_through
from feedscope.functions.actions import ACTIONS, is_action
from feedscope.functions.clock import SECOND_MICROS, event_date, shift_timestamp
from feedscope.functions.numeric import sum_columns

LIKE_WINDOW = timedelta(minutes=30)
# A (user, post) key with more rows than this is treated as a hot key and processed per day.
BUSY_ROWS = 500_000

_USER_POST_KEY = ("user_id", "post_id")
_HASH_SLOTS = 2**16


def attribute_likes_to_views(
    feed: DataFrame, attribution_window: timedelta = LIKE_WINDOW
) -> DataFrame:
    """Return one row per user, post and `time` of a view or unmatched like, with its `likes` count.

    A like is attributed to the latest view at or before it, if that is within `attribution_window`. View rows have
    the user's 1-based `exposure` number for the post, the minimum `exp_group` among duplicates, and `seconds_to_like`
    for the first like. For unmatched likes, all three are null and `is_view` is false.
    """
    is_view = is_action("views")
    events = (
        feed.dropna(subset=list(_USER_POST_KEY))
        .filter(col("action").isin(*ACTIONS.values()))
        .select(
            *_USER_POST_KEY,
            "time",
            is_view.alias("viewed"),
            when(is_view, col("exp_group")).alias("exp_group"),
        )
    )
    is_hot = _is_hot_key(events)
    regular_events = _with_latest_view(events.filter(~is_hot))
    hot_events = _with_latest_view_by_day(events.filter(is_hot))
    attributed = _aggregate_attributed_likes(
        regular_events, attribution_window
    ).unionByName(_aggregate_attributed_likes(hot_events, attribution_window))
    return attributed.withColumn("is_view", col("exposure").isNotNull())


def impressions(attributed: DataFrame) -> DataFrame:
    """Return the distinct views from `attribute_likes_to_views`, with `likes` and the first like's `seconds_to_like`."""
    views = attributed.filter(col("is_view")).withColumnRenamed("time", "view_time")
    return views.select(
        *_USER_POST_KEY,
        "view_time",
        "exp_group",
        "exposure",
        "likes",
        "seconds_to_like",
    )


def unmatched_likes(attributed: DataFrame) -> DataFrame:
    """Return the `likes` from `attribute_likes_to_views` that have no matching view, by user, post and `time`."""
    return attributed.filter(~col("is_view")).select(*_USER_POST_KEY, "time", "likes")


def _is_hot_key(rows: DataFrame) -> Column:
    """Flag keys that may exceed `BUSY_ROWS` rows. Counting by hash slot allows false positives but no false negatives."""
    slot = pmod(xxhash64(*_USER_POST_KEY), lit(_HASH_SLOTS))
    hot_slots = (
        rows.groupBy(slot.alias("slot"))
        .count()
        .filter(col("count") > BUSY_ROWS)
        .collect()
    )
    return slot.isin([row.slot for row in hot_slots]) if hot_slots else lit(False)


def _with_latest_view(rows: DataFrame) -> DataFrame:
    """Add `likes`, the timestamp of the `latest` view at or before each row, and that view's `exposure`."""
    key_window = Window.partitionBy(*_USER_POST_KEY).orderBy("time", desc("viewed"))
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    is_new_view = col("viewed") & ~lag("time").over(key_window).eqNullSafe(col("time"))
    return (
        repartition_by_size(rows, *_USER_POST_KEY)
        .withColumn("own_view", when(is_new_view, col("time")))
        .withColumns(
            {
                "exposure": count("own_view").over(running_window),
                "latest": F.max("own_view").over(running_window),
            }
        )
        .withColumn("likes", (~col("viewed")).cast("long"))
    )


def _with_latest_view_by_day(rows: DataFrame) -> DataFrame:
    """Compute the `_with_latest_view` columns for hot keys.

    This takes more shuffles, but limits each window partition to one key's distinct timestamps on one day.
    """
    is_view = col("viewed")
    daily_key = [*_USER_POST_KEY, "event_date"]
    per_timestamp = (
        rows.groupBy(*_USER_POST_KEY, "time")
        .agg(
            F.max(when(is_view, col("time"))).alias("own_view"),
            F.min("exp_group").alias("exp_group"),
            count_if(~is_view).alias("likes"),
        )
        .select("*", event_date())
    )
    # Materialize to avoid scanning the log on both sides of the join below. Without hot keys, there are no input files.
    if per_timestamp.inputFiles():
        per_timestamp = write_through(per_timestamp)
    prior_days = (
        Window.partitionBy(*_USER_POST_KEY)
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_views = (
        per_timestamp.groupBy(*daily_key)
        .agg(count("own_view").alias("views"), F.max("own_view").alias("last_view"))
        .withColumns(
            {
                "views": F.sum("views").over(prior_days),
                "last_view": F.max("last_view").over(prior_days),
            }
        )
        .filter(col("views") > 0)
    )
    running_window = (
        Window.partitionBy(*daily_key)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        per_timestamp.join(prior_views, daily_key, "left")
        .withColumn(
            "exposure", zeroifnull("views") + count("own_view").over(running_window)
        )
        .withColumn(
            "latest", coalesce(F.max("own_view").over(running_window), "last_view")
        )
    )


def _aggregate_attributed_likes(
    events: DataFrame, attribution_window: timedelta
) -> DataFrame:
    """Aggregate events by the timestamp of their attributed view, or by their own timestamp if unmatched."""
    is_matched = col("time") <= shift_timestamp("latest", attribution_window)
    seconds_since_view = (unix_micros("time") - unix_micros("latest")) / SECOND_MICROS
    return (
        events.groupBy(
            *_USER_POST_KEY,
            when(is_matched, col("latest")).otherwise(col("time")).alias("moment"),
        )
        .agg(
            F.min("exp_group").alias("exp_group"),
            F.min(when(is_matched, col("exposure"))).alias("exposure"),
            *sum_columns("likes"),
            F.min(when(is_matched & (col("likes") > 0), seconds_since_view)).alias(
                "seconds_to_like"
            ),
        )
        .withColumnRenamed("moment", "time")
    )
