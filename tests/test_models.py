"""Tests for fitted models against grid searches, synthetic ground truth and held-out outcomes."""

import math
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from feedscope.operators import lapse, like_rates
from feedscope.operators.like_rates import fit_mixture, fit_smoothing
from feedscope.operators.local_level import with_best_fit, with_effect, with_posterior
from feedscope.plans.alerts.history import intraday_baseline_forecast
from feedscope.plans.experiments.describe import ctr_mixture_fit, ctr_smoothing_fit
from feedscope.plans.impact.campaigns import (
    campaign_impact_posterior,
    campaign_impact_report,
)
from feedscope.plans.reports.audience import lapse_prediction
from feedscope.sources.schemas import LOG_NAMES
from feedscope.sources.settings import Campaign
from tests.support import (
    make_feed_row,
    assert_same_rows,
    at,
    create_data_folder,
    parse_date,
    run_reference_query,
    create_experiment_folder,
    sorted_rows,
    sql,
    to_pandas,
)

BASELINE = [100, 102, 98, 101, 99, 103, 97, 100, 102, 101, 99]
OBSERVED = [120, 118, 123, 121, 119, 122, 124]


def trial_counts_by_arm(data_dir):
    """Return the distinct (hits, misses) pairs and their user counts for each arm."""
    units = run_reference_query(data_dir, "experiment_user_ctr").query("views > 0")
    units = units.assign(hits=np.minimum(units.likes, units.views)).eval(
        "misses = views - hits"
    )
    return {
        arm: rows.value_counts(["hits", "misses"]).reset_index().to_numpy(float).T
        for arm, rows in units.groupby(["experiment", "exp_group"])
    }


def mixture_log_likelihood(hits, misses, user_counts, low_weight, low_ctr, high_ctr):
    def component_log_likelihood(weight, rate):
        rate = np.clip(rate, 1e-300, 1 - 1e-16)
        return (
            np.log(weight)
            + np.multiply.outer(np.log(rate), hits)
            + np.multiply.outer(np.log1p(-rate), misses)
        )

    return (
        np.logaddexp(
            component_log_likelihood(low_weight, low_ctr),
            component_log_likelihood(1 - low_weight, high_ctr),
        )
        @ user_counts
    )


def assert_mixture_fits_optimal(spark, folder):
    counts_by_arm = trial_counts_by_arm(folder)
    fits = ctr_mixture_fit(spark, folder).collect()
    assert len(fits) == len(counts_by_arm)
    for fit in fits:
        hits, misses, user_counts = counts = counts_by_arm[
            fit.experiment, fit.exp_group
        ]
        pooled_ctr = user_counts @ hits / (user_counts @ (hits + misses))
        assert fit.units == user_counts.sum() and 0 <= fit.low_ctr <= fit.high_ctr <= 1
        assert fit.log_likelihood == pytest.approx(
            mixture_log_likelihood(*counts, *fit[3:6]), abs=1e-8
        )
        assert fit.single_log_likelihood == pytest.approx(
            mixture_log_likelihood(*counts, 0.5, pooled_ctr, pooled_ctr), abs=1e-8
        )
        rates = np.linspace(0, 1, 61) ** 2
        low, high = (rates[index] for index in np.triu_indices(len(rates)))
        weights = [0.005, 0.03, *np.arange(0.1, 1, 0.1), 0.97, 0.995]
        assert (
            fit.log_likelihood
            >= max(
                mixture_log_likelihood(*counts, weight, low, high).max()
                for weight in weights
            )
            - 0.05
        )


@pytest.mark.parametrize("folder", ["large_dir", "sample_dir", "awkward_dir"])
def test_mixture_fit_is_no_worse_than_grid_search(spark, request, folder):
    assert_mixture_fits_optimal(spark, request.getfixturevalue(folder))


@pytest.mark.parametrize(
    ("control", "test"),
    [
        ([(0, 5)] * 3, [(9, 4)]),
        ([(0, 9), (9, 9)], [(1, 7)]),
        ([(2, 10)] * 50 + [(900, 1_000)], [(0, 1), (1, 1)] * 5),
    ],
    ids=["never and always", "opposites", "one heavy account"],
)
def test_mixture_fit_handles_extreme_arms(spark, tmp_path, control, test):
    assert_mixture_fits_optimal(
        spark, create_experiment_folder(tmp_path, control, test)
    )


def test_mixture_fit_uses_exact_counts_after_coarse_initialization(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(like_rates, "EXACT_COUNTS", 1)
    units = [(likes, 100) for likes in (10, 12, 14, 18, 22, 24, 40, 42, 44)]
    assert_mixture_fits_optimal(
        spark, create_experiment_folder(tmp_path, units, units[1:])
    )


def test_fits_raise_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(like_rates, "EM_STEPS", 1)
    monkeypatch.setattr(lapse, "NEWTON_STEPS", 1)
    for job in (ctr_mixture_fit, lapse_prediction):
        with pytest.raises(ArithmeticError, match="did not converge"):
            job(spark, awkward_dir)


def test_like_rate_fits_recover_true_parameters(spark):
    rng = np.random.default_rng(5)
    views = rng.integers(20, 400, 20_000)
    rates = {
        "split": np.where(rng.random(len(views)) < 0.3, 0.1, 0.25),
        "beta": rng.beta(8, 32, len(views)),
    }
    likes = {arm: rng.binomial(views, rates[arm]) for arm in rates}
    rows = [
        (arm, int(k), int(n - k), 1)
        for arm in likes
        for k, n in zip(likes[arm], views, strict=True)
    ]
    counts_df = spark.createDataFrame(
        rows, "arm string, hits long, misses long, units long"
    )
    assert fit_mixture(counts_df.where("arm = 'split'"), ["arm"]).first()[
        2:5
    ] == pytest.approx((0.3, 0.1, 0.25), rel=0.03)
    assert fit_smoothing(
        counts_df.where("arm = 'beta'"), ["arm"]
    ).first().alpha == pytest.approx(40, rel=0.05)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_smoothing_fit_is_no_worse_than_grid_search(spark, request, folder):
    folder = request.getfixturevalue(folder)
    lgamma = np.vectorize(math.lgamma)

    def log_likelihood(hits, misses, user_counts, mean, alpha):
        a, b = alpha * mean, alpha * (1 - mean)
        posterior_log_beta = (
            lgamma(hits + a) + lgamma(misses + b) - lgamma(hits + misses + alpha)
        )
        return user_counts @ (
            posterior_log_beta - lgamma(a) - lgamma(b) + lgamma(alpha)
        )

    counts_by_arm = trial_counts_by_arm(folder)
    fits = ctr_smoothing_fit(spark, folder).collect()
    assert len(fits) == len(counts_by_arm)
    for fit in fits:
        hits, misses, user_counts = counts = counts_by_arm[
            fit.experiment, fit.exp_group
        ]
        mean = user_counts @ hits / (user_counts @ (hits + misses))
        assert (fit.units, fit.prior_mean) == pytest.approx(
            (user_counts.sum(), mean)
        ) and 0.1 <= fit.alpha <= 10_000
        assert fit.log_likelihood == pytest.approx(
            log_likelihood(*counts, mean, fit.alpha)
        )
        assert (
            fit.log_likelihood
            >= max(
                log_likelihood(*counts, mean, a) for a in np.geomspace(0.1, 10_000, 400)
            )
            - 0.005
        )


def test_smoothing_is_skipped_when_all_or_no_views_are_liked(spark, tmp_path):
    folder = create_experiment_folder(tmp_path, [(0, 5), (0, 1), (3, 0)], [(9, 4)])
    fits_df = ctr_smoothing_fit(spark, folder).drop("experiment")
    assert sorted_rows(fits_df) == [(1, 2, 0, None, None), (2, 1, 1, None, None)]


def make_series_df(spark, rows):
    return spark.createDataFrame(rows, "baseline array<bigint>, observed array<bigint>")


@pytest.mark.parametrize(
    ("q", "expected"),
    [
        (0, (100.181818, 3.363636, 145.727273, 6.207167)),
        (0.1, (100.137188, 3.241711, 146.039681, 10.539844)),
    ],
)
def test_local_level_forecast_matches_worked_example(spark, q, expected):
    fitted_df = with_best_fit(make_series_df(spark, [(BASELINE, OBSERVED)]), [q])
    row = with_effect(fitted_df, lit(0), lit(7)).first()
    assert (
        row.fit.level,
        row.fit.noise_variance,
        row.effect,
        row.std_error,
    ) == pytest.approx(expected, abs=1e-6)


def test_fixed_level_posterior_matches_t_interval(spark):
    row = with_posterior(
        make_series_df(spark, [(BASELINE, OBSERVED)]), ratios=[0]
    ).first()
    centre = 7 * np.mean(BASELINE)
    margin = 2.228139 * 6.207167
    assert (
        row.predicted_low,
        row.predicted_total,
        row.predicted_high,
    ) == pytest.approx((centre - margin, centre, centre + margin))


def test_posterior_intervals_have_better_coverage_than_plug_in_intervals(spark):
    rng = np.random.default_rng(11)
    angles = rng.uniform(0, math.pi / 2, (600, 1))
    walks = (np.sin(angles) * rng.normal(size=(600, 15))).cumsum(axis=1) + np.cos(
        angles
    ) * rng.normal(size=(600, 15))
    series_df = make_series_df(
        spark,
        [
            (values[:8], values[8:])
            for values in (1e5 + 1e3 * walks).astype(int).tolist()
        ],
    )
    posterior = to_pandas(with_posterior(series_df))
    covered = posterior.actual_total.between(
        posterior.predicted_low, posterior.predicted_high
    )
    assert list(covered) == list(posterior.tail_probability >= 0.025)
    assert 0.92 < covered.mean() < 0.98
    plug_in_df = with_effect(with_best_fit(series_df), lit(0), lit(7))
    assert plug_in_df.where("significant").count() / 600 > 0.12


def test_campaign_impact_classifies_synthetic_effects(spark, tmp_path):
    start = at("2023-08-02 12:00")
    daily_counts = zip(BASELINE + OBSERVED, BASELINE + BASELINE[:7], strict=True)
    feed = [
        make_feed_row(1, start + timedelta(days=days), action)
        for days, (views, likes) in enumerate(daily_counts)
        for action in ["view"] * views + ["like"] * likes
    ]
    campaign = Campaign(
        "contest",
        parse_date("2023-08-02"),
        parse_date("2023-08-13"),
        parse_date("2023-08-19"),
        parse_date("2023-08-19"),
    )
    folder = create_data_folder(tmp_path, feed)
    assert sorted_rows(
        campaign_impact_posterior(spark, folder, campaigns=[campaign]).select(
            "metric", "verdict"
        )
    ) == [
        ("dau", "constant baseline"),
        ("likes", "no clear effect"),
        ("views", "increase"),
    ]
    views = (
        campaign_impact_posterior(spark, folder, campaigns=[campaign])
        .where("metric = 'views'")
        .first()
    )
    for suffix in ("_low", "", "_high"):
        effect = views[f"effect{suffix}"]
        expected = effect / 7, 100 * effect / (sum(OBSERVED) - effect)
        assert (
            views[f"average_effect{suffix}"],
            views[f"relative_pct{suffix}"],
        ) == pytest.approx(expected)
    report_df = campaign_impact_report(
        spark,
        folder,
        campaigns=[campaign],
        metrics=["views"],
        charts=f"{tmp_path}/charts",
    )
    chart = to_pandas(spark.read.parquet(f"{tmp_path}/charts/daily_effects"))
    assert list(chart.actual) == OBSERVED
    assert [row.effect for row in report_df.collect()] == pytest.approx(
        [chart.cumulative_effect.iloc[-1]]
    )


def create_truncated_data_folder(data_dir, output_dir, cutoff):
    logs = (
        sql(data_dir, f"SELECT * FROM {table} WHERE time < '{cutoff}'").to_pylist()[
            ::-1
        ]
        for table in LOG_NAMES
    )
    return create_data_folder(output_dir, *logs)


def roc_auc(users, score_col):
    return (
        users[score_col].rank()[users.lapsed].mean() - (users.lapsed.sum() + 1) / 2
    ) / (~users.lapsed).sum()


@pytest.mark.parametrize(
    "surge", ["2023-09-09", "2023-09-05", "2023-08-28", "2023-08-21"]
)
def test_lapse_model_is_robust_to_returning_user_surge(
    spark, sample_dir, tmp_path, surge
):
    time_expr = f"if(row_number() OVER () % 3 = 0, TIMESTAMPTZ '{surge} 12:00', time)"
    feed = sql(sample_dir, f"SELECT * REPLACE ({time_expr} AS time) FROM feed_actions")
    pq.write_table(feed, tmp_path / "feed_actions.parquet")
    users = to_pandas(lapse_prediction(spark, str(tmp_path)))
    assert roc_auc(users, "lapse_probability") > roc_auc(users, "idle_days")
    assert (
        (users.lapse_probability - users.lapsed) ** 2
    ).mean() < 0.9 * users.lapsed.var(ddof=0)


@pytest.mark.parametrize("folder", ["large_dir", "sample_dir"])
def test_lapse_model_outperforms_idle_days_baseline(spark, request, folder):
    users = to_pandas(lapse_prediction(spark, request.getfixturevalue(folder)))
    assert roc_auc(users, "lapse_probability") > roc_auc(users, "idle_days") + 0.05
    assert (
        (users.lapse_probability - users.lapsed) ** 2
    ).mean() < 0.8 * users.lapsed.var(ddof=0)


def test_lapse_predictions_cover_recent_users_without_data_leakage(
    spark, awkward_dir, tmp_path
):
    predictions_df = lapse_prediction(spark, awkward_dir)
    recent_users_sql = """
        SELECT user_id, min(ago) FILTER (ago > 0) AS idle_days, NOT bool_or(ago BETWEEN -14 AND 0) AS lapsed
        FROM (SELECT user_id, DATE '2023-09-10' - time::DATE AS ago FROM feed_actions WHERE user_id IS NOT NULL)
        GROUP BY user_id HAVING idle_days <= 14
    """
    assert_same_rows(
        predictions_df.drop("lapse_probability"), sql(awkward_dir, recent_users_sql)
    )
    past_only_df = lapse_prediction(
        spark, create_truncated_data_folder(awkward_dir, tmp_path, "2023-09-10")
    )
    assert sorted_rows(past_only_df.drop("lapsed")) == sorted_rows(
        predictions_df.drop("lapsed")
    )


@pytest.mark.parametrize("folder", ["large_dir", "sample_dir"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, folder):
    folder = request.getfixturevalue(folder)
    buckets = run_reference_query(folder, "gap_free_buckets").sort_values("ts")
    forecasts = to_pandas(intraday_baseline_forecast(spark, folder)).groupby("metric")
    assert forecasts.ngroups == 5
    for metric, forecast in forecasts:
        last_week, actual = buckets[metric].to_numpy()[-2 * 672 :].reshape(2, 672)
        naive_mae = np.abs(actual - last_week).mean()
        assert list(forecast.actual) == list(actual)
        assert (forecast.expected - actual).abs().mean() < 0.85 * naive_mae
        assert (forecast.up - forecast.down).mean() < 5 * naive_mae
        assert forecast.outside.mean() < 0.1


def test_forecast_has_ordered_bounds_and_no_data_leakage(spark, awkward_dir, tmp_path):
    forecast = to_pandas(intraday_baseline_forecast(spark, awkward_dir))
    past_only_forecast = to_pandas(
        intraday_baseline_forecast(
            spark, create_truncated_data_folder(awkward_dir, tmp_path, "2023-09-18")
        )
    )
    assert forecast.eval("0 <= down <= expected <= up").all() and forecast.up.max() > 0
    assert list(forecast.outside) == list(forecast.eval("actual < down or actual > up"))
    assert forecast[["down", "expected", "up"]].equals(
        past_only_forecast[["down", "expected", "up"]]
    )


def test_forecast_uses_full_history(spark, tmp_path):
    recent_rows = [
        make_feed_row(1, at("2023-09-17 08:00") - timedelta(days=days))
        for days in range(14)
    ]
    old_rows = [
        make_feed_row(1, at("2022-01-01 20:00") + timedelta(days=days))
        for days in range(14)
    ]
    forecast_df = intraday_baseline_forecast(
        spark, create_data_folder(tmp_path, recent_rows + old_rows)
    )
    assert (
        forecast_df.where(
            (col("ts") == at("2023-09-18 20:00")) & (col("metric") == "views")
        )
        .first()
        .up
        == 1
    )
