"""Models of how like rates differ between the users of an arm.

Both take a tally of units. A unit's views are its trials, and its likes, at most one per view, its successes.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exp,
    explode,
    inline,
    lit,
    ln,
    log1p,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from feedscope.execution import materialize, spread, write_through
from feedscope.functions.distributions import log_gamma
from feedscope.functions.numeric import safe_divide

ALPHA_RANGE = (0.1, 10_000.0)
# Each search for alpha tries this many steps to either side of the best value so far.
ALPHA_STEPS = 32
ALPHA_SEARCHES = 2

# Starting points are sought on a grid on which counts up to this are exact and larger ones are within 1/64.
EXACT_COUNTS = 64
# The shares of units, and of views, that the starting points of the mixture put in the low subgroup.
START_SHARES = (0.001, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 0.999)
START_STEPS, START_TOLERANCE = 2_000, 1e-9
# The fit itself ends when a step gains less than this share of the likelihood. It fails if that takes more steps.
EM_STEPS, EM_TOLERANCE = 200, 1e-7
_EPSILON = 1e-12

# Tasks receive the NumPy helpers below with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_binomial_trials(tallied: DataFrame, by: Sequence[str]) -> DataFrame:
    """The `units` with views, by their numbers of liked views (`hits`) and of other views (`misses`)."""
    hits = F.least("likes", "views")
    viewers = tallied.where(col("views") > 0)
    return viewers.select(
        *by, hits.alias("hits"), (col("views") - hits).alias("misses"), "units"
    )


def fit_smoothing(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """The beta-binomial weight `alpha` of greatest `log_likelihood` in each group of `trials`.

    The prior's mean is the group's overall rate, and alpha is the number of views at that rate which are best
    added to every user. The likelihood separates into terms of the hits, the misses and the views alone, so
    only the distinct values of each are kept. They are scored on a grid of alphas, then on a finer one.
    """
    cells = materialize(cells)
    arms = cells.groupBy(*by).agg(
        F.sum("units").alias("units"), _overall_rate().alias("prior_mean")
    )
    mean, units = col("prior_mean"), col("units")
    parts = [
        struct(count.alias("count"), share.alias("share"), weight.alias("weight"))
        for count, share, weight in (
            (col("hits"), mean, units),
            (col("misses"), 1 - mean, units),
            (col("hits") + col("misses"), lit(1.0), -units),
        )
    ]
    terms = (
        cells.join(arms.drop("units").where((mean > 0) & (mean < 1)), list(by))
        .select(*by, inline(array(*parts)))
        .groupBy(*by, "count", "share")
        .agg(F.sum("weight").alias("weight"))
    )
    least, greatest = ALPHA_RANGE
    prior = col("alpha") * col("share")
    likelihood = F.sum(
        col("weight") * (log_gamma(col("count") + prior) - log_gamma(prior))
    )
    candidates = terms.withColumn("alpha", lit(math.sqrt(least * greatest)))
    for search in range(1, ALPHA_SEARCHES + 1):
        stride = math.log(greatest / least) / 2 / ALPHA_STEPS**search
        alpha = F.greatest(
            lit(least), F.least(lit(greatest), col("alpha") * exp(col("step") * stride))
        )
        best = (
            candidates.withColumn(
                "step", explode(sequence(lit(-ALPHA_STEPS), lit(ALPHA_STEPS)))
            )
            .withColumn("alpha", alpha)
            .groupBy(*by, "step", "alpha")
            .agg(likelihood.alias("log_likelihood"))
            .groupBy(*by)
            .agg(F.max(struct("log_likelihood", "alpha")).alias("best"))
            .select(*by, "best.alpha", "best.log_likelihood")
        )
        candidates = terms.join(best.drop("log_likelihood"), list(by))
    return arms.join(best, list(by), "left")


def fit_mixture(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Two subgroups of each group of `trials`: `low_share` like at `low_ctr`, and the rest at `high_ctr`.

    Each step of expectation-maximisation is one aggregation of the exact tally, for all groups at once. It
    takes few of them, since they start from the best of several fits to a coarse grid of the counts. The result has
    its `log_likelihood`, and the `single_log_likelihood` of one common rate to compare it with.
    """
    keys, cells = list(by), materialize(cells)
    hits = col("hits")
    misses = col("misses")
    units = col("units")
    low = ln("low_share") + _binomial_log_likelihood(col("low_ctr"))
    high = ln(1 - col("low_share")) + _binomial_log_likelihood(col("high_ctr"))
    either = F.greatest(low, high) + log1p(exp(-F.abs(low - high)))
    in_low = units * exp(low - either)
    in_high = units * exp(high - either)
    better = {
        "low_share": F.sum(in_low) / F.sum(units),
        "low_ctr": safe_divide(F.sum(in_low * hits), F.sum(in_low * (hits + misses))),
        "high_ctr": safe_divide(
            F.sum(in_high * hits), F.sum(in_high * (hits + misses))
        ),
    }
    fits = _initialize_mixture(cells, keys).withColumn("reached", lit(-math.inf))
    for _ in range(EM_STEPS):
        scored = (
            cells.join(fits, keys)
            .groupBy(*fits.columns)
            .agg(
                F.sum(units).alias("units"),
                F.sum(units * either).alias("log_likelihood"),
                F.sum(units * _binomial_log_likelihood(col("overall_ctr"))).alias(
                    "single_log_likelihood"
                ),
                struct(
                    *[
                        _clip_probability(value).alias(name)
                        for name, value in better.items()
                    ]
                ).alias("next"),
            )
        )
        scored = write_through(scored)
        likelihood = col("log_likelihood")
        if scored.where(
            likelihood - col("reached") > EM_TOLERANCE * (1 - likelihood)
        ).isEmpty():
            return _sort_mixture_components(scored).select(
                *keys, "units", *better, likelihood, "single_log_likelihood"
            )
        fits = scored.select(
            *keys, "next.*", "overall_ctr", likelihood.alias("reached")
        )
    raise ArithmeticError(f"the mixture did not converge in {EM_STEPS} steps")


def _initialize_mixture(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A mixture for each group, from a grid whose size depends on the greatest count and not on the number of users."""
    hits = col("hits")
    misses = col("misses")
    units = col("units")
    grid = cells.groupBy(
        *keys, _grid_bin(hits).alias("row"), _grid_bin(misses).alias("column")
    ).agg(
        F.sum(units).alias("units"),
        F.sum(units * hits).alias("hits"),
        F.sum(units * misses).alias("misses"),
    )

    def fit_group(key: tuple, points: pd.DataFrame) -> pd.DataFrame:
        weight, liked, passed = (
            points.sort_values(["row", "column"])[["units", "hits", "misses"]]
            .to_numpy(float)
            .T
        )
        overall = liked.sum() / (liked + passed).sum()
        return pd.DataFrame(
            [
                (
                    *key,
                    *_fit_multistart_em(weight, liked / weight, passed / weight),
                    overall,
                )
            ]
        )

    schema = StructType(cells.select(*keys).schema.fields)
    for name in ("low_share", "low_ctr", "high_ctr", "overall_ctr"):
        schema = schema.add(name, "double")
    return spread(grid, *keys).groupBy(*keys).applyInPandas(fit_group, schema)


def _clip_probability(chance: Column) -> Column:
    return F.least(F.greatest(chance, lit(_EPSILON)), lit(1 - _EPSILON))


def _sort_mixture_components(fits: DataFrame) -> DataFrame:
    share = when(col("low_ctr") <= col("high_ctr"), col("low_share")).otherwise(
        1 - col("low_share")
    )
    rates = "low_ctr", "high_ctr"
    return fits.withColumns(
        {"low_share": share, "low_ctr": F.least(*rates), "high_ctr": F.greatest(*rates)}
    )


def _overall_rate() -> Column:
    units = col("units")
    return F.sum(units * col("hits")) / F.sum(units * (col("hits") + col("misses")))


def _binomial_log_likelihood(rate: Column) -> Column:
    # The logarithm of 0 is null. It only meets a count of 0, and 0 to the power of 0 is 1.
    return zeroifnull(col("hits") * ln(rate)) + zeroifnull(col("misses") * log1p(-rate))


def _grid_bin(count: Column) -> Column:
    return when(count <= EXACT_COUNTS, count).otherwise(
        ceil(EXACT_COUNTS * (1 + ln(count / EXACT_COUNTS)))
    )


def _fit_multistart_em(
    weight: np.ndarray, hits: np.ndarray, misses: np.ndarray
) -> tuple[float, float, float]:
    """(low share, low rate, high rate): the best end point of EM from several splits of the units by rate."""
    order = np.argsort(hits / (hits + misses), kind="stable")
    weight, hits, misses = weight[order], hits[order], misses[order]
    splits = {1, max(1, len(weight) - 1)}
    for mass in (weight, weight * (hits + misses)):
        splits.update(
            np.searchsorted(mass.cumsum(), np.multiply(START_SHARES, mass.sum()))
            .clip(1)
            .tolist()
        )
    starts = (
        (np.arange(len(weight)) < split).astype(float) for split in sorted(splits)
    )
    _, share, first, second = max(
        _run_em(weight, hits, misses, start) for start in starts
    )
    return (share, first, second) if first <= second else (1 - share, second, first)


def _run_em(
    weight: np.ndarray, hits: np.ndarray, misses: np.ndarray, membership: np.ndarray
) -> tuple[float, ...]:
    """EM from each point's `membership` of the first subgroup to (log-likelihood, its share, both rates)."""
    counts = np.stack([np.ones_like(hits), hits, misses])
    reached = -np.inf
    for _ in range(START_STEPS):
        members, liked, passed = (
            counts @ (weight * np.stack([membership, 1 - membership])).T
        )
        share = np.clip(members[0] / members.sum(), _EPSILON, 1 - _EPSILON)
        rates = np.clip(
            liked / np.maximum(liked + passed, _EPSILON), _EPSILON, 1 - _EPSILON
        )
        joint = np.log([[share, 1 - share], rates, 1 - rates]).T @ counts
        either = np.logaddexp(*joint)
        membership = np.exp(joint[0] - either)
        before, reached = reached, weight @ either
        if reached - before <= START_TOLERANCE * abs(reached):
            break
    return float(reached), float(share), float(rates[0]), float(rates[1])
