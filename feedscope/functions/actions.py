"""Expressions for counting likes and views. Action values must match exactly, without normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

ACTIONS = {"likes": "like", "views": "view"}


def is_action(metric: str, *, on_posts: bool = False) -> Column:
    """Return whether a feed row counts towards `metric` ('likes' or 'views').

    Traffic metrics set `on_posts` to require a non-null `post_id`. Per-user metrics do not.
    """
    matches = col("action").eqNullSafe(ACTIONS[metric])
    return matches & col("post_id").isNotNull() if on_posts else matches


def action_flags(*, on_posts: bool = False) -> list[Column]:
    """Return 0/1 indicator columns for `likes` and `views`."""
    return [
        is_action(metric, on_posts=on_posts).cast("long").alias(metric)
        for metric in ACTIONS
    ]


def action_counts(*, on_posts: bool = False) -> list[Column]:
    """Return aggregate expressions that count `likes` and `views`."""
    return [
        count_if(is_action(metric, on_posts=on_posts)).alias(metric)
        for metric in ACTIONS
    ]
