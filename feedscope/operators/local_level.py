"""Counterfactual forecasts of daily metrics using a local level model.

The level follows a Gaussian random walk with Gaussian observation noise; `q` is the ratio of process variance
to observation variance. The model is fitted to the pre-intervention period, and its forecast is the
counterfactual. See Brodersen et al., "Inferring causal impact using Bayesian structural time-series
models" (2015). The forecast is flat, so a pre-existing trend is counted as an effect.

Each series is one row, with daily values in the arrays `baseline` and `observed`. Their length depends only on
the date range, and any number of series can be fitted in parallel without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    date_diff,
    exp,
    get,
    lit,
    ln,
    map_from_entries,
    map_keys,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from feedscope.execution import spread
from feedscope.functions.distributions import Z_95, normal_sf, t_cdf
from feedscope.functions.numeric import change_pct, safe_divide

VARIANCE_RATIOS = (0.0, 0.001, 0.01, 0.1, 1.0, 10.0)
# Equally likely values of q under a half-Cauchy prior on the ratio of the standard deviations.
PRIOR_RATIOS = tuple(
    math.tan((step + 0.5) / 48 * math.pi / 2) ** 2 for step in range(48)
)
BISECTIONS = 40


def build_series_arrays(
    daily: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str],
    end_col: str = "post_end",
) -> DataFrame:
    """Collect rows with an `event_date` and a count per metric into one row of arrays per key and `metric`.

    Input rows must also have the intervention's `pre_start`, `post_start` and `post_end`. `observed` runs from
    `post_start` to the date in `end_col`. Missing days are filled with 0, and `in_baseline` indicates whether
    the baseline had any rows.
    """
    keys = list(dict.fromkeys([*by, "pre_start", "post_start", "post_end", end_col]))

    def day_offset(column: str) -> Column:
        return date_diff(column, "post_start")

    def zero_filled_values(start: Column, end: Column) -> Column:
        return transform(
            sequence(start, end), lambda day: zeroifnull(try_element_at("values", day))
        )

    return (
        spread(
            daily.unpivot([*keys, "event_date"], list(metrics), "metric", "value"),
            *keys,
            "metric",
        )
        .groupBy(*keys, "metric")
        .agg(
            map_from_entries(
                collect_list(struct(day_offset("event_date"), "value"))
            ).alias("values")
        )
        .select(
            *keys,
            "metric",
            (array_min(map_keys("values")) < 0).alias("in_baseline"),
            zero_filled_values(day_offset("pre_start"), lit(-1)).alias("baseline"),
            zero_filled_values(lit(0), day_offset(end_col)).alias("observed"),
        )
    )


def candidate_fits(ratios: Sequence[float] = VARIANCE_RATIOS) -> Column:
    """Fit `baseline` for each q, returning an array of (score, q, level, noise_variance, estimate_variance).

    `score` is -2 log-likelihood up to a constant, and null for a constant baseline. The fields are ordered
    so that the minimum struct is the maximum-likelihood fit, with ties broken by the smallest q.
    """
    return transform(lit([float(q) for q in ratios]), _kalman_fit)


def with_best_fit(
    series: DataFrame, ratios: Sequence[float] = VARIANCE_RATIOS
) -> DataFrame:
    """Add the maximum-likelihood fit from `candidate_fits` as the `fit` column."""
    return series.withColumn("fit", array_min(candidate_fits(ratios)))


def forecast_std_error(fit: Column, offset: Column, num_days: Column) -> Column:
    """Return the standard error of the forecast total over `num_days` days, starting `offset` days after the baseline.

    The level's estimation error and all earlier process noise are common to these days. The variances are treated
    as known, which underestimates the error on a short baseline; `with_posterior` accounts for that.
    """
    process_var = fit["q"] * fit["noise_variance"]
    noise_var = fit["noise_variance"]
    shared_var = (fit["estimate_variance"] + offset * process_var) * num_days * num_days
    return sqrt(
        shared_var
        + process_var * num_days * (num_days + 1) * (2 * num_days + 1) / 6
        + noise_var * num_days
    )


def with_effect(fitted: DataFrame, offset: Column, num_days: Column) -> DataFrame:
    """Compare the observed total over `num_days` days, after skipping `offset` days, with its forecast."""
    actual = col("actual_total")
    predicted = col("predicted_total")
    std_error = col("std_error")
    effect = actual - predicted
    return fitted.withColumns(
        {
            "actual_total": _array_sum(
                F.slice("observed", offset + 1, num_days), "long"
            ),
            "predicted_total": col("fit.level") * num_days,
            "std_error": forecast_std_error(col("fit"), offset, num_days),
        }
    ).withColumns(
        {
            "effect": effect,
            "effect_low": effect - Z_95 * std_error,
            "effect_high": effect + Z_95 * std_error,
            "average_effect": effect / num_days,
            "relative_pct": change_pct(actual, predicted),
            "significant": F.abs(effect) > Z_95 * std_error,
            "tail_probability": normal_sf(safe_divide(F.abs(effect), std_error)),
        }
    )


def daily_effects(fitted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per observed `day` with the pointwise and cumulative effects and their 95% intervals."""
    fit, day = col("fit"), col("day")
    effect = col("actual") - fit["level"]
    margin = Z_95 * forecast_std_error(fit, day, lit(1))
    cumulative = _array_sum(F.slice("observed", 1, day + 1), "long") - fit["level"] * (
        day + 1
    )
    cumulative_margin = Z_95 * forecast_std_error(fit, lit(0), day + 1)
    return fitted.select("*", posexplode("observed").alias("day", "actual")).select(
        *by,
        "day",
        "actual",
        fit["level"].alias("predicted"),
        effect.alias("effect"),
        (effect - margin).alias("effect_low"),
        (effect + margin).alias("effect_high"),
        cumulative.alias("cumulative_effect"),
        (cumulative - cumulative_margin).alias("cumulative_low"),
        (cumulative + cumulative_margin).alias("cumulative_high"),
    )


def with_posterior(
    series: DataFrame,
    credible_level: float = 0.95,
    ratios: Sequence[float] = PRIOR_RATIOS,
) -> DataFrame:
    """Add the posterior predictive forecast of the observed total, with both variances integrated out.

    Under Jeffreys' prior on the noise variance, the total given q follows Student's t. The posterior is the
    mixture of these over `ratios`, weighted by likelihood, so no sampling is needed. The new columns are
    `actual_total`, the mean `predicted_total`, the interval `predicted_low` to `predicted_high`, and the
    one-sided `tail_probability` of the actual total, which is null for a constant baseline.
    """
    num_days = size("observed")
    dof = size("baseline") - 1

    def build_component(fit: Column) -> Column:
        likelihood = exp((col("best_score") - fit["score"]) / 2)
        return struct(
            coalesce(likelihood, lit(1.0)).alias("weight"),
            (fit["level"] * num_days).alias("centre"),
            forecast_std_error(fit, lit(0), num_days).alias("scale"),
        )

    def posterior_mean(value_fn: Callable[[Column], Column]) -> Column:
        weighted = transform(
            "mixture", lambda component: component["weight"] * value_fn(component)
        )
        return _array_sum(weighted, "double") / _array_sum(
            col("mixture.weight"), "double"
        )

    def posterior_cdf(total: Column) -> Column:
        return posterior_mean(
            lambda component: t_cdf(
                safe_divide(total - component["centre"], component["scale"]), dof
            )
        )

    def quantile(probability: float) -> Column:
        def bisect(bounds: Column, _: Column) -> Column:
            midpoint = (bounds[0] + bounds[1]) / 2
            too_low = posterior_cdf(midpoint) < probability
            return when(too_low, array(midpoint, bounds[1])).otherwise(
                array(bounds[0], midpoint)
            )

        # No t distribution has heavier tails than Cauchy's, so its quantile bounds the search.
        margin = array_max("mixture.scale") * math.tan(math.pi * abs(probability - 0.5))
        bounds = array(
            array_min("mixture.centre") - margin, array_max("mixture.centre") + margin
        )
        return aggregate(
            sequence(lit(1), lit(BISECTIONS)),
            bounds,
            bisect,
            lambda b: (b[0] + b[1]) / 2,
        )

    return (
        series.withColumn("fits", candidate_fits(ratios))
        .withColumn("best_score", array_min("fits.score"))
        .withColumns(
            {
                "mixture": transform("fits", build_component),
                "actual_total": _array_sum(col("observed"), "long"),
            }
        )
        .withColumns(
            {
                "predicted_total": posterior_mean(
                    lambda component: component["centre"]
                ),
                "predicted_low": quantile((1 - credible_level) / 2),
                "predicted_high": quantile((1 + credible_level) / 2),
                "tail_probability": 0.5
                - F.abs(posterior_cdf(col("actual_total")) - 0.5),
            }
        )
        .drop("fits", "best_score", "mixture")
    )


def _kalman_fit(q: Column) -> Column:
    """Run a Kalman filter on `baseline` from a diffuse prior. The `spread` field is level variance / noise variance."""
    num_steps = size("baseline") - 1

    def build_state(
        level: Column, level_var: Column, sum_squares: Column, log_det: Column
    ) -> Column:
        return struct(
            level.alias("level"),
            level_var.alias("spread"),
            sum_squares.alias("squares"),
            log_det.alias("log_scale"),
        )

    def update_state(state: Column, value: Column) -> Column:
        predicted_var = state["spread"] + q
        innovation_var = predicted_var + 1
        innovation = value - state["level"]
        return build_state(
            state["level"] + innovation * predicted_var / innovation_var,
            predicted_var / innovation_var,
            state["squares"] + innovation * innovation / innovation_var,
            state["log_scale"] + ln(innovation_var),
        )

    def finalize_fit(state: Column) -> Column:
        noise_var = state["squares"] / num_steps
        return struct(
            (num_steps * ln(noise_var) + state["log_scale"]).alias("score"),
            q.alias("q"),
            state["level"].alias("level"),
            noise_var.alias("noise_variance"),
            (noise_var * state["spread"]).alias("estimate_variance"),
        )

    initial_state = build_state(
        get("baseline", 0).cast("double"), lit(1.0), lit(0.0), lit(0.0)
    )
    return aggregate(
        F.slice("baseline", 2, num_steps), initial_state, update_state, finalize_fit
    )


def _array_sum(values: Column, data_type: str) -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)
