"""Tests that random samples follow the expected distributions and are reproducible regardless of row order."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from feedscope.jobs import JOBS
from feedscope.operators import resampling
from feedscope.operators.resampling import subsample
from feedscope.plans.experiments.aa import (
    aa_replicate_pvalues,
    aa_split_check,
    arm_subsamples,
)
from feedscope.plans.experiments.significance import (
    bootstrap_ctr_difference,
    poisson_bootstrap_replicates,
)
from tests.awkward import EXPERIMENTS, generate_edge_case_logs
from tests.support import (
    assert_same_rows,
    brute_force_differences,
    configured,
    create_data_folder,
    parse_date,
    run_reference_query,
    append_log_files,
    create_experiment_folder,
    sorted_rows,
    sql,
    to_pandas,
)


def aa_ctr_by_arm(data_dir):
    units = run_reference_query(data_dir, "experiment_user_ctr").query(
        "experiment == 'split_check' and views > 0"
    )
    return {
        arm: rows.set_index("user_id").ctr for arm, rows in units.groupby("exp_group")
    }


def test_subsamples_are_uniform_and_independent_across_arms(spark):
    units_df = spark.range(8).select(
        col("id").alias("user_id"), (col("id") % 2).cast("int").alias("exp_group")
    )
    sampled = to_pandas(subsample(units_df, {0: 4, 1: 4}, size=2, replicates=7_200))
    subset_counts = Counter(sampled.groupby("replicate").user_id.agg(frozenset))
    assert len(subset_counts) == 6 * 6
    assert all(
        len(subset) == 4 and abs(count - 200) < 5 * 200**0.5
        for subset, count in subset_counts.items()
    )
    with pytest.raises(ValueError, match="cannot draw"):
        subsample(units_df, {0: 4, 1: 4}, size=5, replicates=1)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_subsamples_have_expected_size_distinct_users_and_source_values(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    ctr_by_arm = aa_ctr_by_arm(folder)
    sampled = to_pandas(arm_subsamples(spark, folder))
    min_arm_size = min(map(len, ctr_by_arm.values()))
    size = 500 if min_arm_size > 500 else min_arm_size // 2
    sample_groups = sampled.groupby(["replicate", "exp_group"])
    assert sample_groups.ngroups == 200 and len(sampled) == 200 * size
    assert (sample_groups[["user_id", "draw"]].nunique() == size).all(
        axis=None
    ) and sampled.draw.between(1, size).all()
    for arm, ctr in ctr_by_arm.items():
        rows = sampled[sampled.exp_group == arm]
        expected_count = 100 * size / len(ctr)
        assert list(rows.ctr) == list(ctr[rows.user_id])
        selection_counts = rows.user_id.value_counts().reindex(ctr.index, fill_value=0)
        assert (
            selection_counts - expected_count
        ).abs().max() <= 8 + 6 * expected_count**0.5


def test_subsample_moments_match_arm_moments(spark, large_dir):
    ttests = to_pandas(aa_replicate_pvalues(spark, large_dir))
    assert list(ttests.replicate) == list(range(1, 10_001))
    for arm, ctr in aa_ctr_by_arm(large_dir).items():
        means = ttests[f"mean_{arm}"]
        variances = ttests[f"var_{arm}"]
        assert abs(means.mean() - ctr.mean()) < 5 * means.sem()
        assert abs(variances.mean() - ctr.var()) < 5 * variances.sem()
        assert means.var() == pytest.approx(
            ctr.var() / 500 * (1 - 500 / len(ctr)), rel=0.1
        )
    np.testing.assert_allclose(
        ttests.t,
        (ttests.mean_2 - ttests.mean_3) / np.sqrt((ttests.var_2 + ttests.var_3) / 500),
    )


def test_split_check_bins_p_values_and_prints_preview(spark, sample_dir, capsys):
    result = to_pandas(aa_split_check(spark, sample_dir))
    p_values = to_pandas(aa_replicate_pvalues(spark, sample_dir)).p_value
    ctr_by_arm = aa_ctr_by_arm(sample_dir)
    assert list(result.tests) == list(np.histogram(p_values, bins=20, range=(0, 1))[0])
    assert list(result.iloc[0, 2:]) == pytest.approx(
        [
            len(ctr_by_arm[2]),
            len(ctr_by_arm[3]),
            min(map(len, ctr_by_arm.values())) // 2,
            100 * (p_values <= 0.05).mean(),
        ]
    )
    stdout = capsys.readouterr().out
    assert [str(user) in stdout for user in sorted(ctr_by_arm[2].index)[:6]] == [
        True
    ] * 5 + [False]


def test_split_check_false_positive_rate_is_about_five_percent(spark, tmp_path):
    users = [(user % 4, 3) for user in range(2_000)]
    folder = create_experiment_folder(tmp_path, users, users)
    result = aa_split_check(
        spark, folder, last_day=parse_date("2023-08-05"), arms=(1, 2), sample_size=40
    ).first()
    assert (result.users_1, result.users_2, result.sample_size) == (2_000, 2_000, 40)
    assert 4 < result.rejection_pct < 6


@pytest.mark.parametrize(("users", "tests"), [(3, 0), (4, 10)])
def test_tiny_or_constant_arms_have_no_p_values(spark, tmp_path, users, tests):
    folder = create_experiment_folder(tmp_path, [(1, 3)] * users, [(2, 3)] * 9)
    options = {"last_day": parse_date("2023-08-05"), "arms": (1, 2), "replicates": 10}
    assert [
        row.p_value for row in aa_replicate_pvalues(spark, folder, **options).collect()
    ] == [None] * tests
    assert {
        (row.tests, row.rejection_pct)
        for row in aa_split_check(spark, folder, **options).collect()
    } == {(0, 0)}


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_bootstrap_sums_match_poisson_weighted_moments(spark, request, folder):
    folder = request.getfixturevalue(folder)
    replicates = to_pandas(poisson_bootstrap_replicates(spark, folder)).groupby(
        ["experiment", "exp_group"]
    )
    arms = run_reference_query(folder, "experiment_user_ctr").groupby(
        ["experiment", "exp_group"]
    )
    assert replicates.ngroups == arms.ngroups
    for arm, units in arms:
        sums = replicates.get_group(arm)
        assert list(sums.replicate) == list(range(1, 2_001))
        for likes_coef, views_coef in ((1, 0), (0, 1), (1, -1)):
            unweighted = likes_coef * units.likes + views_coef * units.views
            weighted = (
                likes_coef * sums.weighted_likes + views_coef * sums.weighted_views
            )
            assert abs(weighted.mean() - unweighted.sum()) <= 5 * np.sqrt(
                (unweighted**2).sum() / 2_000
            )
            assert weighted.var() == pytest.approx((unweighted**2).sum(), rel=0.25)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_bootstrap_intervals_match_brute_force_per_user_weighting(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    units = run_reference_query(folder, "experiment_user_ctr")
    observed = run_reference_query(folder, "ctr_delta_interval").set_index(
        "experiment"
    )["difference"]
    arms_by_experiment = {
        row[0]: row[1:3]
        for row in sorted_rows(sql(folder, "SELECT * FROM experiments"))
    }
    results = bootstrap_ctr_difference(spark, folder).collect()
    assert len(results) == len(arms_by_experiment)
    for result in results:
        if np.isnan(observed[result.experiment]):
            assert result[1:] == (None,) * 4
            continue
        differences = brute_force_differences(
            units[units.experiment == result.experiment],
            *arms_by_experiment[result.experiment],
        )
        assert result.difference == pytest.approx(observed[result.experiment])
        assert 0.01 <= (differences < result.diff_low).mean() <= 0.045
        assert 0.955 <= (differences < result.diff_high).mean() <= 0.99
        assert result.share_positive == pytest.approx(
            (differences > 0).mean(), abs=0.06
        )


@pytest.mark.parametrize(
    "job", ["arm_subsamples", "aa_replicate_pvalues", "poisson_bootstrap_replicates"]
)
def test_resampling_depends_on_seed_but_not_row_order_or_plan(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    feed, _ = generate_edge_case_logs()
    reordered_dir = create_data_folder(
        tmp_path, feed[::-2], experiments=EXPERIMENTS[::-1]
    )
    append_log_files(reordered_dir, feed[-2::-2])
    expected = JOBS[job](spark, awkward_dir, replicates=50, seed=7).toArrow()
    assert sorted_rows(
        JOBS[job](spark, awkward_dir, replicates=50, seed=-8)
    ) != sorted_rows(expected)

    monkeypatch.setattr(resampling, "BROADCAST_UNITS", 0)
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, conf_overrides):
        assert_same_rows(
            JOBS[job](spark, reordered_dir, replicates=50, seed=7), expected
        )
