"""Predict which recently active users are about to lapse.

Each user's daily activity is encoded as a bitmap in a single integer. Shifting the bitmap gives the user's history
at an earlier cutoff along with the subsequent outcome, so one aggregation yields both training and scoring rows.

A traffic surge, such as a push notification to all users, reactivates long-lapsed users. It does not reflect normal
behaviour, so surge days are excluded from both the activity features and the training labels.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    log1p,
    when,
)

from feedscope.execution import materialize
from feedscope.functions.clock import utc_date
from feedscope.operators.audience import LAPSE_DAYS

# Lookback windows: RECENT_DAYS selects recently active users, and HABIT_DAYS is used for activity features.
RECENT_DAYS = 14
HABIT_DAYS = 28
# The bitmap must fit in a long, which limits the number of cutoffs with complete feature and label windows.
HISTORY_DAYS = 63
MAX_TRAINING_CUTOFFS = HISTORY_DAYS - HABIT_DAYS - LAPSE_DAYS + 1
# A day is a surge if its active user count exceeds this multiple of the median over the days within a week of it.
SURGE_FACTOR = 2
# The ridge penalty is per training cutoff, since the same users appear at every cutoff.
RIDGE_PENALTY = 0.3
NEWTON_STEPS = 100


def predict_lapses(
    feed: DataFrame, cutoff: date, training_cutoffs: int = MAX_TRAINING_CUTOFFS
) -> DataFrame:
    """Return each recently active user's `idle_days` and `lapse_probability` as of the start of `cutoff`.

    The model is trained on the latest `training_cutoffs` days with complete labels. `lapsed` indicates whether the
    user was then inactive for 15 days. It is for evaluation only; rows on or after the cutoff have no other effect.
    """
    if not 1 <= training_cutoffs <= MAX_TRAINING_CUTOFFS:
        raise ValueError(f"training_cutoffs must be from 1 to {MAX_TRAINING_CUTOFFS}")
    histories = materialize(_build_activity_bitmaps(feed, cutoff))
    histories = histories.withColumn(
        "usual_days", col("days").bitwiseAND(~_surge_day_mask(histories))
    )
    weights = _fit_logistic(
        *_aggregate_training_data(histories, training_cutoffs),
        RIDGE_PENALTY * training_cutoffs,
    )
    logit = sum(
        (
            float(weight) * feature
            for weight, feature in zip(weights, _feature_columns(), strict=True)
        ),
        lit(0.0),
    )
    recent_users = histories.filter(_mask_recent_days(col("days"), RECENT_DAYS) != 0)
    return _snapshot_at_offset(recent_users.withColumn("offset", lit(0))).select(
        "user_id",
        _days_since_active(col("days")).alias("idle_days"),
        (~col("came_back")).alias("lapsed"),
        (1 / (1 + exp(-logit))).alias("lapse_probability"),
    )


def _build_activity_bitmaps(feed: DataFrame, cutoff: date) -> DataFrame:
    """Compute each user's `tenure` in days and `days` bitmap, with bit i set if active i + 1 days before the cutoff."""
    days_ago = col("ago")
    day_bit = when(
        days_ago.between(1, HISTORY_DAYS), expr("shiftleft(1L, ago - 1)")
    ).otherwise(0)
    return (
        feed.filter(col("user_id").isNotNull())
        .select("user_id", date_diff(lit(cutoff), utc_date("time")).alias("ago"))
        .groupBy("user_id")
        .agg(
            bit_or(day_bit).alias("days"),
            F.max(days_ago).alias("tenure"),
            bool_or(days_ago.between(1 - LAPSE_DAYS, 0)).alias("came_back"),
        )
        .filter(col("days") != 0)
    )


def _surge_day_mask(histories: DataFrame) -> int:
    """Return a bitmask of the surge days."""
    count_exprs = [
        count_if(bit_get("days", lit(bit)) == 1) for bit in range(HISTORY_DAYS)
    ]
    dau = np.array(histories.agg(*count_exprs).first())
    days = np.flatnonzero(dau)
    return sum(
        1 << day
        for day in days.tolist()
        if dau[day] > SURGE_FACTOR * np.median(dau[days[abs(days - day) <= 7]])
    )


def _snapshot_at_offset(histories: DataFrame) -> DataFrame:
    """Compute each user's activity as of `offset` days before the cutoff. `pause` is capped at HABIT_DAYS + 1."""
    lookback_bitmap = _mask_recent_days(
        expr("shiftright(usual_days, offset)"), HABIT_DAYS
    )
    idle_days = least(_days_since_active(lookback_bitmap), lit(HABIT_DAYS + 1))
    tenure = greatest(
        least(col("tenure") - col("offset"), lit(HABIT_DAYS + 1)), idle_days
    )
    return histories.withColumns(
        {
            "pause": idle_days,
            "active_days": bit_count(lookback_bitmap),
            "tenure": tenure,
        }
    )


def _mask_recent_days(days: Column, num_days: int) -> Column:
    return days.bitwiseAND(2**num_days - 1)


def _days_since_active(days: Column) -> Column:
    return bit_count(days.bitwiseXOR(days - 1))


def _feature_columns() -> list[Column]:
    idle_days = col("pause")
    active_days = greatest("active_days", lit(1))
    tenure = col("tenure")
    # Activity rate before the current idle period, shrunk towards 0.25 for users with little history.
    activity_rate = (active_days - 0.5) / (
        least(tenure, lit(HABIT_DAYS)) - idle_days + 2
    )
    idle_surprisal = -(least(idle_days, lit(RECENT_DAYS)) - 1) * log1p(-activity_rate)
    is_new = (tenure <= HABIT_DAYS).cast("double")
    is_dormant = (idle_days > RECENT_DAYS).cast("double")
    return [
        lit(1.0),
        idle_days / 7,
        ln(idle_days),
        ln(active_days),
        ln(activity_rate),
        idle_surprisal / 3,
        is_new,
        is_dormant,
    ]


def _aggregate_training_data(
    histories: DataFrame, num_cutoffs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect features, user counts and lapse counts per feature combination (always fewer than 29 ** 3 rows)."""
    is_lapsed = (
        _mask_recent_days(
            expr(f"shiftright(usual_days, offset - {LAPSE_DAYS})"), LAPSE_DAYS
        )
        == 0
    )
    offsets = explode(lit(list(range(LAPSE_DAYS, LAPSE_DAYS + num_cutoffs))))
    features = _feature_columns()
    training_df = (
        _snapshot_at_offset(
            histories.withColumn("offset", offsets).filter(
                "shiftright(days, offset) <> 0"
            )
        )
        .groupBy("pause", "active_days", "tenure")
        .agg(count("*").alias("users"), count_if(is_lapsed).alias("lapses"))
        .select(*features, "users", "lapses")
    )
    matrix = np.array(sorted(training_df.collect()), dtype=float).reshape(
        -1, len(features) + 2
    )
    return matrix[:, :-2], matrix[:, -2], matrix[:, -1]


def _fit_logistic(
    features: np.ndarray,
    user_counts: np.ndarray,
    lapse_counts: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression by Newton's method. The L2 penalty keeps it defined on small or single-class data."""
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (lapse_counts - user_counts * probs) - penalty * weights
        hessian = (
            features.T * (user_counts * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step
        if np.abs(step).max() < 1e-6:
            return weights
    raise ArithmeticError(f"the lapse model did not converge in {NEWTON_STEPS} steps")
