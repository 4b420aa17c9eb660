"""Campaign effects, measured against a counterfactual forecast fitted on the pre-campaign baseline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    date_add,
    date_diff,
    date_sub,
    explode,
    format_string,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from feedscope.execution import materialize
from feedscope.functions.clock import event_date
from feedscope.functions.numeric import change_pct, format_metric, sum_columns
from feedscope.operators.daily import build_date_spine
from feedscope.operators.local_level import (
    candidate_fits,
    daily_effects,
    build_series_arrays,
    with_best_fit,
    with_effect,
    with_posterior,
)
from feedscope.operators.slices import SLICE_KEY, daily_slice_traffic
from feedscope.operators.traffic import (
    aggregate_daily_traffic,
    aggregate_post_traffic,
    get_top_posts,
)
from feedscope.periods import DAY, Period
from feedscope.plans.defaults import MONITORED_FROM, MONITORED_TO
from feedscope.sources.logs import read_feed
from feedscope.sources.settings import Campaign, read_campaigns
from feedscope.sources.storage import resolve_output_folder
from feedscope.sources.tables import replace_partitions

METRICS = ("dau", "likes", "views")

_SERIES_KEYS = ("campaign", "metric")
_TOTAL_COLUMNS = ("actual_total", "predicted_total", "std_error")


def campaign_impact_report(
    spark: SparkSession,
    data_dir: str,
    *,
    campaigns: Sequence[Campaign] | None = None,
    metrics: Sequence[str] = METRICS,
    charts: str | None = None,
) -> DataFrame:
    """Compare each campaign's actual totals to its baseline forecast, with a 95% interval for the effect.

    Writes the per-day effects to the `daily_effects` table in the `charts` folder.
    """
    fitted = materialize(
        with_best_fit(_build_campaign_series(spark, data_dir, campaigns, metrics))
    )
    replace_partitions(
        _compute_daily_effects(fitted),
        f"{resolve_output_folder(spark, charts, 'charts')}/daily_effects",
        "campaign",
    )
    return _with_total_effect(fitted).select(
        *_SERIES_KEYS,
        *_TOTAL_COLUMNS,
        "effect",
        "effect_low",
        "effect_high",
        "average_effect",
        "relative_pct",
        "tail_probability",
    )


def campaign_counterfactual_fit(
    spark: SparkSession, data_dir: str, *, campaigns: Sequence[Campaign] | None = None
) -> DataFrame:
    """Return the baseline model fit and score for each candidate variance ratio, flagging the selected one."""
    return (
        _build_campaign_series(spark, data_dir, campaigns)
        .withColumn("fits", candidate_fits())
        .select(*_SERIES_KEYS, array_min("fits")["q"].alias("best_q"), inline("fits"))
        .withColumn("chosen", col("q") == col("best_q"))
        .select(
            *_SERIES_KEYS,
            "q",
            "level",
            "noise_variance",
            "estimate_variance",
            "score",
            "chosen",
        )
    )


def campaign_daily_effects(
    spark: SparkSession, data_dir: str, *, campaigns: Sequence[Campaign] | None = None
) -> DataFrame:
    """Return each campaign day's actual and predicted values and its daily and cumulative effects, with 95% bounds."""
    return _compute_daily_effects(
        with_best_fit(_build_campaign_series(spark, data_dir, campaigns))
    )


def campaign_lasting_effect(
    spark: SparkSession, data_dir: str, *, campaigns: Sequence[Campaign] | None = None
) -> DataFrame:
    """Test whether each follow-up week after a campaign still differs from the pre-campaign forecast."""
    campaign_days = date_diff("post_end", "post_start") + 1
    observed_days = size("observed")
    followup_weeks = (
        with_best_fit(
            _build_campaign_series(spark, data_dir, campaigns, until="followup_end")
        )
        .filter(observed_days > campaign_days)
        .select(
            "*",
            posexplode(sequence(campaign_days, observed_days - 1, lit(7))).alias(
                "week", "skipped"
            ),
        )
        .withColumns(
            {
                "week_after": col("week") + 1,
                "day_count": least(lit(7), observed_days - col("skipped")),
            }
        )
    )
    return with_effect(followup_weeks, col("skipped"), col("day_count")).select(
        *_SERIES_KEYS,
        "week_after",
        "day_count",
        *_TOTAL_COLUMNS,
        "relative_pct",
        "significant",
    )


def campaign_impact_by_segment(
    spark: SparkSession, data_dir: str, *, campaigns: Sequence[Campaign] | None = None
) -> DataFrame:
    """Estimate campaign impact separately for each slice that was active during the baseline period."""
    settings = read_campaigns(spark, data_dir, campaigns)
    daily_traffic = daily_slice_traffic(
        read_feed(spark, data_dir, settings.periods("pre_start", "post_end"))
    )
    campaign_traffic = settings.join_days(daily_traffic, "pre_start", "post_end")
    series = build_series_arrays(
        campaign_traffic, ["campaign", *SLICE_KEY], METRICS
    ).filter("in_baseline")
    return _with_total_effect(with_best_fit(series)).select(
        "campaign", *SLICE_KEY, "metric", *_TOTAL_COLUMNS, "relative_pct"
    )


def campaign_impact_posterior(
    spark: SparkSession,
    data_dir: str,
    *,
    campaigns: Sequence[Campaign] | None = None,
    level: float = 0.95,
) -> DataFrame:
    """Return each campaign's effect, a credible interval that accounts for the unknown variances, and a verdict.

    The interval is wider than that of `campaign_impact_report`, especially for short baselines. It is reported for
    the total, daily average and relative effects. A relative bound is null if its forecast bound is not positive.
    """
    actual = col("actual_total")
    forecasts = {
        "": col("predicted_total"),
        "_low": col("predicted_high"),
        "_high": col("predicted_low"),
    }
    effect_fns = {
        "effect": lambda forecast: actual - forecast,
        "average_effect": lambda forecast: (actual - forecast) / size("observed"),
        "relative_pct": lambda forecast: when(
            forecast > 0, change_pct(actual, forecast)
        ),
    }
    verdict = (
        when(col("tail_probability").isNull(), "constant baseline")
        .when(col("effect_low") > 0, "increase")
        .when(col("effect_high") < 0, "decrease")
        .otherwise("no clear effect")
    )
    summary = format_string(
        f"%s, %s: %s. The total was %d against %s expected, an effect of %s (%s; {100 * level:g}%% interval %s to %s).",
        *_SERIES_KEYS,
        "verdict",
        actual,
        format_metric(col("predicted_total"), "%.0f"),
        format_metric(col("effect"), "%+.0f"),
        format_metric(col("relative_pct"), "%+.2f%%"),
        format_metric(col("effect_low"), "%+.0f"),
        format_metric(col("effect_high"), "%+.0f"),
    )
    return (
        with_posterior(_build_campaign_series(spark, data_dir, campaigns), level)
        .select(
            *_SERIES_KEYS,
            actual,
            "predicted_total",
            "predicted_low",
            "predicted_high",
            *[
                effect_fns[name](forecasts[suffix]).alias(name + suffix)
                for name in effect_fns
                for suffix in forecasts
            ],
            "tail_probability",
        )
        .withColumn("verdict", verdict)
        .withColumn("summary", summary)
    )


def impact_placebo_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = MONITORED_FROM,
    last_day: date = MONITORED_TO,
    baseline_days: int = 11,
    campaign_days: int = 7,
) -> DataFrame:
    """Run the impact analysis for a placebo campaign on every eligible start date to assess the false positive rate.

    A date is eligible if its baseline and campaign periods both fall between `first_day` and `last_day`.
    """
    start_dates = build_date_spine(
        spark, first_day + baseline_days * DAY, last_day - (campaign_days - 1) * DAY
    )
    placebo_dates = start_dates.select(
        date_sub("event_date", baseline_days).alias("pre_start"),
        col("event_date").alias("post_start"),
        date_add("event_date", campaign_days - 1).alias("post_end"),
    ).withColumn("event_date", explode(sequence("pre_start", "post_end")))
    daily_traffic = aggregate_daily_traffic(
        read_feed(spark, data_dir, Period.days(first_day, last_day))
    )
    series = build_series_arrays(
        placebo_dates.join(daily_traffic, "event_date", "left"), [], METRICS
    )
    return _with_total_effect(with_best_fit(series)).select(
        "metric",
        col("post_start").alias("start_date"),
        *_TOTAL_COLUMNS,
        "relative_pct",
        "significant",
    )


def campaign_prize_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    campaigns: Sequence[Campaign] | None = None,
    count: int = 3,
) -> DataFrame:
    """Return each campaign's top `count` posts by likes, breaking ties by lowest post ID."""
    settings = read_campaigns(spark, data_dir, campaigns)
    feed = read_feed(spark, data_dir, settings.periods("post_start", "post_end"))
    campaign_traffic = settings.join_days(
        aggregate_post_traffic(feed, [event_date()]), "post_start", "post_end"
    )
    liked_posts = (
        campaign_traffic.groupBy("campaign", "post_id")
        .agg(*sum_columns("likes", "views"))
        .filter(col("likes") > 0)
    )
    return get_top_posts(liked_posts, ["campaign"], "likes", count).select(
        "campaign", "post_rank", "post_id", "likes", "views"
    )


def _build_campaign_series(
    spark: SparkSession,
    data_dir: str,
    campaigns: Sequence[Campaign] | None,
    metrics: Sequence[str] = METRICS,
    until: str = "post_end",
) -> DataFrame:
    """Build one time series per campaign and metric. Each day is aggregated once, even if campaigns overlap."""
    if not set(metrics) <= set(METRICS):
        raise ValueError(f"metrics must be among {METRICS}: {metrics}")
    settings = read_campaigns(spark, data_dir, campaigns)
    daily_traffic = aggregate_daily_traffic(
        read_feed(spark, data_dir, settings.periods("pre_start", until))
    )
    campaign_traffic = settings.days("pre_start", until).join(
        daily_traffic, "event_date", "left"
    )
    return build_series_arrays(campaign_traffic, ["campaign"], metrics, until)


def _with_total_effect(fitted: DataFrame) -> DataFrame:
    return with_effect(fitted, lit(0), size("observed"))


def _compute_daily_effects(fitted: DataFrame) -> DataFrame:
    effects = daily_effects(fitted, [*_SERIES_KEYS, "post_start"]).withColumn(
        "day", date_add("post_start", "day")
    )
    return effects.withColumnRenamed("day", "event_date").drop("post_start")
