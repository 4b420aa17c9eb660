"""Tests for the executed physical plans, which determine how jobs scale to large logs."""

import re

import pytest

from feedscope.jobs import AREAS, JOBS
from feedscope.plans.reports.kpis import daily_top_posts
from tests.support import assert_same_rows, get_final_plan

BATCH_JOBS = [name for name in JOBS if name not in AREAS["streams"]]


def log_scans(plan):
    return re.findall(r"FileScan parquet .*(?:feed|message)_actions\.parquet.*", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("weekly_kpis", "user_id post_id action time"),
        ("audience_dynamics", "user_id time"),
        ("ctr_ttests", "user_id action time exp_group"),
        ("sql_over_logs", "user_id action time exp_group"),
        ("campaign_prize_posts", "post_id action time"),
    ],
)
def test_scan_pushes_down_time_filter_and_prunes_columns(
    spark, awkward_dir, name, columns
):
    (scan,) = log_scans(get_final_plan(JOBS[name](spark, awkward_dir)))
    assert "LessThan(time," in scan.partition("PushedFilters")[2]
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == columns.split()


@pytest.mark.parametrize(
    "name",
    [
        "arm_subsamples",
        "bootstrap_ctr_difference",
        "messaging_circles",
        "ab_test_readout",
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, awkward_dir, name):
    result_df = JOBS[name](spark, awkward_dir)
    expected = result_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark._jsc.getPersistentRDDs()
    assert_same_rows(result_df, expected)


def test_top_posts_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(daily_top_posts(spark, awkward_dir)),
    )
