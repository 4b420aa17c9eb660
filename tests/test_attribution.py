"""Tests for like-to-view attribution: shuffle volume, and correctness for skewed (user, post) keys."""

from datetime import timedelta

import pytest

from feedscope.execution import write_through
from feedscope.operators import attribution
from feedscope.plans.etl import impressions
from feedscope.plans.etl.impressions import like_attribution
from feedscope.sources.tables import read_output_table
from tests.event_log import recorded
from tests.support import (
    make_feed_row,
    assert_matches_reference,
    at,
    configured,
    create_data_folder,
    sorted_rows,
    sql,
)


def test_views_are_shuffled_once_by_key_and_once_by_date(spark, tmp_path):
    times = [at("2023-09-01 12:00") + timedelta(hours=9 * step) for step in range(20)]
    feed = [make_feed_row(user, time) for user in range(100) for time in times]
    data_dir = create_data_folder(tmp_path, feed)
    with recorded(spark, tmp_path) as run:
        result_df = like_attribution(spark, data_dir)
    assert run.shuffled_rows() <= 2.1 * len(feed)
    assert_matches_reference(result_df, data_dir, "like_attribution")


@pytest.mark.parametrize("busy_rows", [0, 3])
def test_skew_handling_preserves_all_views_and_likes(
    spark, awkward_dir, tmp_path, monkeypatch, busy_rows
):
    monkeypatch.setattr(attribution, "BUSY_ROWS", busy_rows)
    result_df = like_attribution(spark, awkward_dir, target=str(tmp_path))
    assert_matches_reference(result_df, awkward_dir, "like_attribution")
    likes_df = result_df.select("likes").union(
        spark.read.parquet(f"{tmp_path}/unmatched_likes").select("likes")
    )
    query = "SELECT count(*) FROM feed_actions WHERE action = 'like' AND user_id IS NOT NULL AND post_id IS NOT NULL"
    assert sorted_rows(likes_df.groupBy().sum()) == sorted_rows(sql(awkward_dir, query))


def test_output_tables_are_split_without_extra_reads_or_sort(spark, tmp_path):
    feed = [
        make_feed_row(user, "2023-09-01 12:00", "view" if user % 10 else "like")
        for user in range(2000)
    ]
    data_dir = create_data_folder(tmp_path, feed)
    with recorded(spark, tmp_path) as run:
        like_attribution(spark, data_dir)
    # Each row is read three times: for skew detection, for attribution, and to write its output table.
    assert run.rows_read() == 3 * len(feed)
    assert not any(
        node["nodeName"] == "Sort" and "is_view" in node["simpleString"]
        for node in run.nodes()
    )


def test_skewed_key_rows_are_fetched_in_one_source_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(attribution, "BUSY_ROWS", 3)
    feed = [make_feed_row(1, f"2023-09-0{day} 12:00") for day in range(1, 6)] + [
        make_feed_row(2, "2023-09-01 12:00")
    ]
    data_dir = create_data_folder(tmp_path, feed)
    with recorded(spark, tmp_path) as run:
        result_df = like_attribution(spark, data_dir)
    scans = [
        node["simpleString"]
        for node in run.nodes()
        if node["nodeName"].startswith("Scan parquet")
    ]
    assert sum("feed_actions" in scan for scan in scans) == 3
    assert_matches_reference(result_df, data_dir, "like_attribution")


@pytest.mark.parametrize("kind", ["view", "like", None])
def test_handles_empty_outputs_and_drops_null_ids(spark, tmp_path, kind):
    time = at("2023-09-01 12:00")
    target = str(tmp_path / "out")
    feed = [
        make_feed_row(1, time, kind),
        make_feed_row(None, time, kind),
        make_feed_row(1, time, kind, post_id=None),
    ] * 2
    result_df = like_attribution(
        spark, create_data_folder(tmp_path, feed), target=target
    )
    unmatched_df = read_output_table(
        spark,
        f"{target}/unmatched_likes",
        "user_id bigint, time timestamp, likes bigint",
    )
    assert sorted_rows(result_df) == (
        [(1, 1, time, 1, 1, 0, None)] if kind == "view" else []
    )
    assert sorted_rows(unmatched_df) == ([(1, time, 2)] if kind == "like" else [])


def test_job_inherits_session_config_without_modifying_it(spark, tmp_path, monkeypatch):
    captured_configs = []

    def write_through_spy(df, **options):
        captured_configs.append(
            (
                spark.conf.getAll,
                df.sparkSession.conf.get("spark.sql.shuffle.partitions"),
            )
        )
        return write_through(df, **options)

    monkeypatch.setattr(impressions, "write_through", write_through_spy)
    with configured(spark, {"spark.sql.shuffle.partitions": "5"}):
        result_df = like_attribution(
            spark, create_data_folder(tmp_path, [make_feed_row(1, "2023-09-01 12:00")])
        )
        assert captured_configs == [(spark.conf.getAll, "5")]
    assert result_df.sparkSession is spark and result_df.count() == 1
