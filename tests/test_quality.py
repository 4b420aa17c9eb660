"""Tests that duplicates are counted without any task buffering its whole input or receiving all copies of a row."""

import random
from datetime import timedelta
from functools import partial
from operator import itemgetter

import pytest
from feedscope.operators.quality import delivery_audit, delivery_counts
from feedscope.sources.logs import read_feed, read_messages
from tests.event_log import recorded
from tests.support import (
    make_feed_row,
    at,
    create_data_folder,
    parse_date,
    append_log_files,
    message,
    sorted_rows,
)

NOON = at("2023-09-01 12:00")


@pytest.mark.parametrize(
    ("count", "repeated"),
    [
        (partial(delivery_audit, daily_run_at=timedelta(hours=9)), "repeated_rows"),
        (delivery_counts, "repeated"),
    ],
)
def test_scan_task_combines_duplicates_with_low_peak_memory(
    spark, tmp_path, count, repeated
):
    users = [user for user_id in range(15_000) for user in (user_id, None)] + [0, 1]
    feed_df = read_feed(
        spark,
        create_data_folder(
            tmp_path, [make_feed_row(user, "2023-09-01 12:00") for user in users]
        ),
    )
    with recorded(spark, tmp_path) as run:
        (result,) = count(feed_df).collect()
    assert (result["row_count"], result[repeated]) == (30_002, 15_001)
    task_metrics = [
        event["Task Metrics"] for event in run.events if event.get("Task Metrics")
    ]
    assert (
        max(
            task["Peak Execution Memory"]
            for task in task_metrics
            if task["Input Metrics"]["Records Read"]
        )
        < 2**20
    )
    assert run.shuffled_rows() < 15_100 * (2 if count is delivery_counts else 1)


def test_user_counts_are_preaggregated_and_interleaving_adds_no_shuffle_bytes(
    spark, tmp_path
):
    rng = random.Random(0)
    feed = []
    shuffle_bytes = []
    for _ in range(1000):
        user, age = rng.getrandbits(40), rng.randrange(18, 80)
        feed += [
            make_feed_row(user, NOON + timedelta(seconds=second), age=age)
            for second in rng.sample(range(900), 15)
        ]
    for name, sort_keys in (
        ("in_turn", ("user_id", "time")),
        ("interleaved", ("time",)),
    ):
        feed_df = read_feed(
            spark,
            create_data_folder(
                tmp_path / name, sorted(feed, key=itemgetter(*sort_keys))
            ),
        )
        with recorded(spark, tmp_path) as run:
            assert sorted_rows(delivery_counts(feed_df)) == [
                (parse_date("2023-09-01"), 15_000, 0, 0, 15)
            ]
        assert run.shuffled_rows() < len(feed) + 1100
        shuffle_bytes.append(run.shuffled_bytes())
    assert shuffle_bytes[1] < 1.02 * shuffle_bytes[0]


@pytest.mark.parametrize("read", [read_feed, read_messages])
def test_hot_user_key_does_not_cause_shuffle_skew(spark, tmp_path, read):
    feed = [
        make_feed_row(1, NOON + timedelta(seconds=4 * step)) for step in range(10_000)
    ]
    messages = [message(1, receiver, NOON) for receiver in range(10_000)]
    with recorded(spark, tmp_path) as run:
        counts = sorted_rows(
            delivery_counts(read(spark, create_data_folder(tmp_path, feed, messages)))
        )
    assert counts == [(parse_date("2023-09-01"), 10_000, 0, 0, 10_000)]
    task_metrics = [
        event["Task Metrics"] for event in run.events if event.get("Task Metrics")
    ]
    max_records_read = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    )
    assert max_records_read < 3 * 10_000 / min(8, spark.sparkContext.defaultParallelism)


def test_duplicates_are_counted_across_files_and_with_nulls_but_not_across_load_dates(
    spark, tmp_path
):
    edge_case_rows = [
        make_feed_row(None, NOON),
        make_feed_row(1, NOON, None),
        make_feed_row(1, NOON, os=None),
        make_feed_row(1, NOON, os=""),
    ]
    times = (None, at("1969-12-31 23:59:59"), NOON - timedelta(microseconds=1), NOON)
    edge_case_rows += [make_feed_row(1, NOON) | {"time": time} for time in times]
    first_batch, duplicate_batch, next_day_batch = (
        [row | {"loaded_at": NOON + timedelta(hours=hours)} for row in edge_case_rows]
        for hours in (1, 2, 24)
    )
    folder = create_data_folder(tmp_path, first_batch + next_day_batch)
    append_log_files(folder, duplicate_batch)
    expected = [
        (parse_date("2023-09-01"), 16, 4, 8, 14),
        (parse_date("2023-09-02"), 8, 2, 0, 7),
    ]
    assert sorted_rows(delivery_counts(read_feed(spark, folder))) == expected
    assert delivery_counts(read_messages(spark, folder)).isEmpty()
