"""Tests for rollout decisions on synthetic experiments, and for error rates against reference simulations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from feedscope.operators.ttest import compute_ratio_moments, welch
from feedscope.plans.experiments.decisions import (
    experiment_power_study,
    experiment_rollout_decision,
)
from feedscope.plans.experiments.describe import experiment_arm_summary
from feedscope.plans.experiments.significance import ctr_delta_interval, ctr_ttests
from feedscope.sources.settings import Experiment
from tests.support import (
    make_feed_row,
    brute_force_differences,
    create_data_folder,
    parse_date,
    run_reference_query,
    create_experiment_folder,
    sorted_rows,
    sql,
    to_pandas,
)

WEEK = {
    "first_day": parse_date("2023-07-30"),
    "last_day": parse_date("2023-08-05"),
    "arms": (1, 2),
}


def test_returns_expected_decision_for_each_scenario(spark, tmp_path):
    likes = {1: (1, 1), 2: (1, 5), 3: (5, 5), 4: (1, 1)}
    feed = [
        make_feed_row(100 * group + user, time, action, exp_group=group)
        for group in likes
        for time, min_likes in zip(
            ("2023-07-25 00:00", "2023-08-01 00:00"), likes[group], strict=True
        )
        for user in range(12)
        for action in ["view"] * 10 + ["like"] * (min_likes + user % 3)
    ]
    arms = dict(
        roll_out=(1, 2),
        keep_control=(2, 1),
        bad_split=(1, 3),
        no_difference=(1, 4),
        undecided=(1, 5),
    )
    experiments = [
        Experiment(
            name, *arms[name], parse_date("2023-08-01"), parse_date("2023-08-01")
        )
        for name in arms
    ]
    decisions = experiment_rollout_decision(
        spark, create_data_folder(tmp_path, feed), experiments=experiments
    ).collect()
    assert {row.experiment: row.decision for row in decisions} == {
        name: name for name in arms
    }
    assert any(
        "12 control and 12 test users, CTR differs by +0.4000" in row.message
        for row in decisions
    )


def test_rollout_statistics_match_standalone_jobs(spark, sample_dir):
    def align_by_experiment(df):
        return df.set_index("experiment").reindex(decisions.experiment)

    decisions = to_pandas(experiment_rollout_decision(spark, sample_dir))
    aa_query = "SELECT experiment, control_group, test_group, start_date - 7, start_date - 1 FROM experiments"
    aa_tests = to_pandas(
        ctr_ttests(
            spark, sample_dir, experiments=sorted_rows(sql(sample_dir, aa_query))
        )
    )
    np.testing.assert_allclose(
        decisions.aa_p,
        align_by_experiment(aa_tests.query("method == 'student'")).p_value,
    )
    mw_tests = align_by_experiment(run_reference_query(sample_dir, "ctr_mann_whitney"))
    np.testing.assert_allclose(
        decisions[["mw_p", "n_control", "n_test"]],
        mw_tests[["p_value", "n_control", "n_test"]],
    )
    arms = to_pandas(experiment_arm_summary(spark, sample_dir)).merge(
        sql(sample_dir, "FROM experiments").to_pandas()
    )
    test, control = (
        align_by_experiment(arms.query(f"exp_group == {arm}_group"))
        for arm in ("test", "control")
    )
    for statistic in ("mean", "median"):
        difference = test[f"{statistic}_ctr"] - control[f"{statistic}_ctr"]
        np.testing.assert_allclose(
            decisions[f"{statistic}_difference"], difference, atol=1e-12
        )


def simulated_rejections(likes, views, drop_pct, replicates):
    """Count rejections per method in a per-user simulation, approximating critical values by truncated series."""
    rng = np.random.default_rng(drop_pct)

    def welch_rejects(values, is_test):
        arms = values[~is_test], values[is_test]
        mean_vars = [arm.var(ddof=1) / len(arm) for arm in arms]
        dof = sum(mean_vars) ** 2 / sum(
            var**2 / (len(arm) - 1) for var, arm in zip(mean_vars, arms, strict=True)
        )
        return abs(arms[0].mean() - arms[1].mean()) >= (1.96 + 2.37 / dof) * np.sqrt(
            sum(mean_vars)
        )

    def mann_whitney_rejects(values, is_test):
        ranks = pd.Series(values).rank().to_numpy()
        n = is_test.sum()
        sigma = np.sqrt(n * (1 - n / len(ranks)) * ranks.var(ddof=1))
        return abs(ranks[is_test].sum() - n * ranks.mean()) - 0.5 >= 1.96 * sigma

    def run_replicate():
        is_test = rng.random(len(likes)) < 0.5
        thinned_likes = np.where(
            is_test, rng.binomial(likes, 1 - drop_pct / 100), likes
        )
        control_ctr, test_ctr = (
            thinned_likes[mask].sum() / views[mask].sum()
            for mask in (~is_test, is_test)
        )
        buckets, bucket_indices = np.unique(
            50 * is_test + rng.integers(50, size=len(likes)), return_inverse=True
        )
        bucket_ctr = np.bincount(bucket_indices, thinned_likes) / np.bincount(
            bucket_indices, views
        )
        return {
            "ctr": welch_rejects(thinned_likes / views, is_test),
            "smoothed": welch_rejects(
                (thinned_likes + 5 * np.where(is_test, test_ctr, control_ctr))
                / (views + 5),
                is_test,
            ),
            "linearized": welch_rejects(thinned_likes - control_ctr * views, is_test),
            "buckets": welch_rejects(bucket_ctr, buckets >= 50),
            "ctr_ranks": mann_whitney_rejects(thinned_likes / views, is_test),
            "bucket_ranks": mann_whitney_rejects(bucket_ctr, buckets >= 50),
        }

    return pd.DataFrame([run_replicate() for _ in range(replicates)]).sum()


def random_units(rng, *shape):
    views = rng.geometric(0.1, shape)
    return rng.binomial(views, rng.beta(4, 12, shape)), views


@pytest.fixture(scope="module")
def units_dir(tmp_path_factory):
    units = np.transpose(random_units(np.random.default_rng(1), 600)).tolist()
    return create_experiment_folder(
        tmp_path_factory.mktemp("units"), units[:300], units[300:]
    )


def test_power_matches_reference_simulation(spark, units_dir):
    study = to_pandas(experiment_power_study(spark, units_dir, **WEEK))
    units = run_reference_query(units_dir, "experiment_user_ctr")
    assert len(study) == 24 and set(study.units) == {600}
    for drop_pct, rows in study.groupby("drop_pct"):
        expected = simulated_rejections(
            units.likes.to_numpy(), units.views.to_numpy(), drop_pct, 1000
        )[rows.method]
        assert (
            abs(rows.rejections.to_numpy() - expected)
            <= 4 * np.sqrt(2 * expected * (1 - expected / 1000))
        ).all()


def test_power_study_depends_on_seed_not_row_order(spark, units_dir, tmp_path):
    def run_study(data_dir, seed):
        return sorted_rows(
            experiment_power_study(
                spark, data_dir, **WEEK, drop_pcts=[20], replicates=40, seed=seed
            )
        )

    reversed_dir = create_data_folder(
        tmp_path, sql(units_dir, "FROM feed_actions").to_pylist()[::-1]
    )
    assert (
        run_study(units_dir, 1)
        == run_study(reversed_dir, 1)
        != run_study(reversed_dir, 2)
    )


def test_delta_intervals_have_nominal_coverage_and_match_bootstrap(spark, units_dir):
    likes, views = random_units(np.random.default_rng(2), 400_000)
    row_ids = np.arange(len(likes))
    sample = pa.table(
        {
            "trial": row_ids // 400,
            "is_test": row_ids % 2 == 0,
            "likes": likes,
            "views": views,
        }
    )
    ttests_df = welch(
        compute_ratio_moments(
            spark.createDataFrame(sample), ["trial"], "likes", "views"
        )
    )
    assert (
        925
        <= ttests_df.where(
            "abs(mean_test - mean_control) <= 1.959964 * std_error"
        ).count()
        <= 970
    )

    interval = ctr_delta_interval(spark, units_dir).first()
    bootstrap_diffs = brute_force_differences(
        run_reference_query(units_dir, "experiment_user_ctr"), 1, 2
    )
    bounds = np.quantile(bootstrap_diffs, [0.025, 0.975])
    assert (interval.diff_low, interval.diff_high) == pytest.approx(
        bounds, abs=0.15 * interval.std_error
    )
