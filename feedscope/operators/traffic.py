"""Daily traffic aggregations: active users, views, likes, messages and top posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct, desc, row_number

from feedscope.functions.actions import action_counts
from feedscope.functions.clock import event_date
from feedscope.functions.numeric import percent, safe_divide


def aggregate_daily_traffic(
    feed: DataFrame, by: Sequence[str] = (), *, on_posts: bool = True
) -> DataFrame:
    """Count exact distinct users (`dau`), `likes` and `views` per day. See `is_action` for `on_posts`."""
    return feed.groupBy(event_date(), *by).agg(
        count_distinct("user_id").alias("dau"), *action_counts(on_posts=on_posts)
    )


def with_message_counts(daily: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the daily count of `messages` with a non-null receiver, defaulting to 0."""
    counts = messages.groupBy(event_date()).agg(count("receiver_id").alias("messages"))
    return daily.join(counts, "event_date", "left").fillna(0, ["messages"])


def engagement_rates() -> dict[str, Column]:
    """Return daily CTR and per-user rate expressions. Messages are also divided by feed DAU, not by senders."""
    return {
        "ctr_pct": percent("likes", "views"),
        "likes_per_user": safe_divide("likes", "dau"),
        "views_per_user": safe_divide("views", "dau"),
        "messages_per_user": safe_divide("messages", "dau"),
    }


def aggregate_post_traffic(feed: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Count `likes` and `views` per post within each group."""
    return (
        feed.filter(col("post_id").isNotNull())
        .groupBy(*by, "post_id")
        .agg(*action_counts())
    )


def get_top_posts(
    posts: DataFrame, by: Sequence[str], metric_col: str, top_n: int
) -> DataFrame:
    """Return the `top_n` posts per group by `metric_col`, breaking ties by lowest `post_id`.

    Spark applies the limit within each partition before the shuffle, so no task has to collect a whole group.
    """
    rank_window = Window.partitionBy(*by).orderBy(desc(metric_col), "post_id")
    return posts.withColumn("post_rank", row_number().over(rank_window)).filter(
        col("post_rank") <= top_n
    )


def aggregate_daily_post_traffic(feed: DataFrame) -> DataFrame:
    """Count daily `likes` and `views` per post, excluding events with a null `user_id`."""
    return aggregate_post_traffic(
        feed.filter(col("user_id").isNotNull()), [event_date()]
    )


def get_most_viewed_posts(feed: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most viewed posts per day, excluding events with a null `user_id`."""
    return get_top_posts(
        aggregate_daily_post_traffic(feed), ["event_date"], "views", top_n
    )
