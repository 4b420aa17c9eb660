"""Tests that sketch estimates match exact results within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from feedscope.definitions import load_sql_definition
from feedscope.operators.sketches import find_heavy_hitters
from feedscope.plans.etl.logs import approx_heavy_accounts
from feedscope.plans.experiments.describe import approx_ctr_quantiles
from feedscope.plans.reports.audience import approx_active_users, approx_slice_reach
from tests.support import (
    make_feed_row,
    create_data_folder,
    run_reference_query,
    sorted_rows,
    sql,
    to_pandas,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimated, exact, num_exact_cols):
    for actual, expected in zip(
        sorted_rows(estimated), sorted_rows(exact), strict=True
    ):
        assert actual[:num_exact_cols] == expected[:num_exact_cols]
        assert actual[num_exact_cols:] == pytest.approx(
            expected[num_exact_cols:], rel=0.05, abs=2
        )


def test_active_user_estimates_are_within_tolerance(spark, folder):
    exact_sql = """
        WITH active AS (SELECT DISTINCT user_id, time::DATE AS seen FROM feed_actions WHERE user_id IS NOT NULL)
        SELECT d, count(DISTINCT user_id) FILTER (seen = d), count(DISTINCT user_id) FILTER (seen > d - 7),
               count(DISTINCT user_id)
        FROM (SELECT DISTINCT seen AS d FROM active) JOIN active ON seen BETWEEN d - 29 AND d GROUP BY d
    """
    assert_estimates_close(
        approx_active_users(spark, folder), sql(folder, exact_sql), 1
    )


def test_rolling_active_users_are_computed_from_stored_sketches(spark, tmp_path):
    target = str(tmp_path / "sketches")
    for date, users in (
        ("2023-09-01", [1, 2]),
        ("2023-09-07", [2, 3, 3]),
        ("2023-09-08", [4]),
        ("2023-09-08", [4]),
    ):
        single_day_dir = create_data_folder(
            tmp_path / date, [make_feed_row(user, date) for user in users]
        )
        estimates_df = approx_active_users(spark, single_day_dir, target=target)
    assert [row[1:] for row in sorted_rows(estimates_df)] == [
        (2, 2, 2),
        (2, 3, 3),
        (1, 3, 4),
    ]


def test_slice_reach_estimates_are_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT date_trunc('week', time)::DATE, dimension, dimension_value,
               count(*), count(DISTINCT user_id), count(DISTINCT post_id)
        FROM (SELECT *, {load_sql_definition("slice_columns")} FROM feed_actions) WHERE dimension_value IS NOT NULL GROUP BY ALL
    """
    assert_estimates_close(approx_slice_reach(spark, folder), sql(folder, exact_sql), 4)


def test_ctr_quantiles_are_within_rank_tolerance(spark, folder):
    ctr_by_arm = (
        run_reference_query(folder, "experiment_user_ctr")
        .dropna()
        .groupby(["experiment", "exp_group"])
        .ctr
    )
    estimates = to_pandas(approx_ctr_quantiles(spark, folder))
    assert len(estimates) == 5 * ctr_by_arm.ngroups
    assert estimates.groupby(
        ["experiment", "exp_group"]
    ).ctr.is_monotonic_increasing.all()
    for row in estimates.itertuples():
        values = ctr_by_arm.get_group((row.experiment, row.exp_group))
        rank = row.probability * len(values)
        tolerance = 0.001 * len(values) + 1
        assert row.units == len(values)
        assert (values < row.ctr).sum() <= rank + tolerance and (
            values <= row.ctr
        ).sum() >= rank - tolerance


def assert_heavy_hitters(reported, true_counts):
    row_count = sum(true_counts.values())
    assert {
        item for item, count in true_counts.items() if count >= 0.01 * row_count
    } <= {row[0] for row in reported}
    for item, estimated_rows, total_rows in reported:
        assert total_rows == row_count and true_counts[item] >= 0.005 * row_count
        assert abs(estimated_rows - true_counts[item]) <= 0.001 * row_count


def test_heavy_account_estimates_are_within_tolerance(spark, folder):
    reported = sorted_rows(approx_heavy_accounts(spark, folder))
    for role, table, column in (
        ("reader", "feed_actions", "user_id"),
        ("sender", "message_actions", "user_id"),
        ("receiver", "message_actions", "receiver_id"),
    ):
        true_counts = sql(
            folder,
            f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1",
        )
        assert_heavy_hitters(
            [row[1:] for row in reported if row[0] == role],
            dict(sorted_rows(true_counts)),
        )


@pytest.mark.parametrize("tasks", [1, 300])
def test_heavy_hitters_are_found_regardless_of_input_position(spark, tasks):
    row_id = col("id")
    item = (
        when(row_id < 10_000, -1).when(row_id >= 990_000, -2).when(row_id % 98 == 0, -3)
    )
    item = item.when(row_id % 201 == 0, -4).otherwise(row_id)
    items_df = spark.range(1_000_000, numPartitions=tasks).select(
        lit("all").alias("key"), item.alias("item")
    )
    true_counts = dict(
        zip(*np.unique(items_df.toArrow()["item"], return_counts=True), strict=True)
    )
    assert_heavy_hitters(
        [
            row[1:]
            for row in sorted_rows(find_heavy_hitters(items_df, ["key"], "item", 0.01))
        ],
        true_counts,
    )
