"""Tests for the impression table, attribute history and log quality monitoring, using hand-computed cases."""

from datetime import UTC, datetime, timedelta

from feedscope.plans.alerts.deliveries import log_quality_alerts, monitor_log_quality
from feedscope.plans.etl.impressions import like_attribution
from feedscope.plans.etl.users import user_attribute_history
from feedscope.sources.outbox import read_outbox
from tests.event_log import recorded
from tests.support import (
    make_feed_row,
    assert_matches_reference,
    at,
    create_data_folder,
    parse_date,
    append_log_files,
    message,
    sorted_rows,
    sql,
)


def test_attributes_likes_across_midnight_and_to_late_arriving_views(spark, tmp_path):
    views = [
        make_feed_row(1, "2023-08-30 10:00"),
        *(make_feed_row(1, "2023-09-01 23:50", exp_group=arm) for arm in (3, 2, None)),
    ]
    times = (
        "2023-09-02 00:10",
        "2023-09-02 00:20",
        "2023-09-02 00:20",
        "2023-09-02 00:20:01",
    )
    data_dir = create_data_folder(
        tmp_path,
        views + [make_feed_row(1, time, "like", exp_group=0) for time in times],
    )
    target = str(tmp_path / "out")
    expected = [
        (1, 1, at("2023-08-30 10:00"), 1, 1, 0, None),
        (1, 1, at("2023-09-01 23:50"), 2, 2, 3, 1200),
    ]
    assert sorted_rows(like_attribution(spark, data_dir, target=target)) == expected
    assert sorted_rows(spark.read.parquet(f"{target}/unmatched_likes")) == [
        (1, 1, at(times[-1]), 1, parse_date("2023-09-02"))
    ]

    append_log_files(data_dir, [make_feed_row(1, times[-1])])
    assert sorted_rows(like_attribution(spark, data_dir, target=target)) == [
        *expected,
        (1, 1, at(times[-1]), 1, 3, 1, 0),
    ]
    assert spark.read.parquet(f"{target}/unmatched_likes").isEmpty()


def test_reverted_value_starts_new_version_and_late_data_replaces_stale_versions(
    spark, tmp_path
):
    ages = [
        ("02 08:00", 9),
        ("02 08:00", 10),
        ("02 09:00", 30),
        ("02 10:00", 9),
        ("03 08:00", None),
        ("04 08:00", 9),
    ]
    data_dir = create_data_folder(
        tmp_path, [make_feed_row(1, f"2023-09-{time}", age=age) for time, age in ages]
    )
    target, (first, _, second, third, _, last) = str(tmp_path / "out"), (
        at(f"2023-09-{time}") for time, _ in ages
    )
    history_df = (
        user_attribute_history(spark, data_dir, target=target)
        .filter("attribute = 'age'")
        .drop("user_id", "attribute")
    )
    assert sorted_rows(history_df) == [
        ("30", second, second, third),
        ("9", first, first, second),
        ("9", third, last, None),
    ]

    append_log_files(
        data_dir,
        [make_feed_row(1, "2023-09-01 08:00", age=9), make_feed_row(1, second, age=9)],
    )
    assert user_attribute_history(spark, data_dir, target=target).count() == 4
    assert_matches_reference(
        spark.read.parquet(target).drop("event_date"),
        data_dir,
        "user_attribute_history",
    )


def test_unchanged_attributes_are_shuffled_once_and_not_exploded_per_attribute(
    spark, tmp_path
):
    times = [at("2023-09-01 20:00") + timedelta(minutes=step) for step in range(500)]
    ages = [
        30 if step == 100 else None if step % 97 == 0 else 25 for step in range(500)
    ]
    feed = [
        make_feed_row(user, time, age=age)
        for user in range(4)
        for time, age in zip(times, ages, strict=True)
    ]
    data_dir = create_data_folder(tmp_path, feed)
    with recorded(spark, tmp_path) as run:
        result_df = user_attribute_history(spark, data_dir)
    assert run.shuffled_rows() < 1.1 * len(feed) and max(
        run.rows_from("Filter")
    ) <= len(feed)
    assert_matches_reference(result_df, data_dir, "user_attribute_history")


def test_alerts_once_for_days_with_invalid_or_missing_data(spark, tmp_path):
    feed = [
        make_feed_row(user, f"2023-09-{16 + days} 12:00")
        for days in range(7)
        for user in range(10 + days % 2)
    ]
    feed += [make_feed_row(1, "2023-09-23 12:00")] * 6 + [
        make_feed_row(user, "2023-09-23 12:00", "View") for user in (2, 3, 4, None)
    ]
    data_dir = create_data_folder(
        tmp_path, feed, [message(1, None, "2023-09-25 00:00")]
    )
    outbox = str(tmp_path / "outbox")
    checks_df = log_quality_alerts(spark, data_dir)
    assert checks_df.count() == 2 * 4 * 9
    alerts = sorted_rows(checks_df.filter("message IS NOT NULL"))
    assert [row[:4] for row in alerts] == [
        ("feed", "invalid_pct", parse_date("2023-09-23"), 40),
        ("feed", "repeated_pct", parse_date("2023-09-23"), 50),
        ("feed", "row_count", parse_date("2023-09-24"), 0),
        ("feed", "top_user_pct", parse_date("2023-09-23"), 60),
    ]
    assert alerts[2][4:7] == (7, 14, True)
    assert alerts[2][7].startswith(
        "@data-oncall Alert: in the feed log, row_count on 2023-09-24 was 0.00"
    )
    assert alerts[2][7].endswith(" https://dash.example/logs?view=daily%20loads")

    for run_time, expected_count in (
        ("2023-09-24 09:00", 3),
        ("2023-09-25 09:00", 4),
        ("2023-09-25 09:05", 4),
    ):
        monitor_log_quality(spark, data_dir, run_time=at(run_time), outbox=outbox)
        assert (
            read_outbox(spark, outbox).filter("message LIKE 'Alert%.'").count()
            == expected_count
        )


def test_log_quality_metrics_match_reference_query(spark, awkward_dir):
    query = """
        SELECT loaded_at::DATE, round(100 * avg((user_id IS NULL OR receiver_id IS NULL)::INT), 9),
               round(100 - 100 * count(DISTINCT (user_id, receiver_id, time)) / count(*), 9), count(*)
        FROM message_actions WHERE loaded_at < '2023-09-25' GROUP BY ALL
    """
    checks_df = log_quality_alerts(spark, awkward_dir).filter("log_name = 'messages'")
    pivoted_df = (
        checks_df.selectExpr("*", "round(value, 9) AS rounded")
        .groupBy("load_date")
        .pivot("measure")
        .max("rounded")
    )
    assert sorted_rows(
        pivoted_df.filter("row_count > 0").drop("top_user_pct")
    ) == sorted_rows(sql(awkward_dir, query))


def test_log_quality_monitor_defaults_to_current_time(spark, tmp_path):
    start = datetime.now(UTC)
    checks_df = monitor_log_quality(
        spark,
        create_data_folder(tmp_path, [make_feed_row(1, start - timedelta(days=3))]),
    )
    assert (
        start.date()
        <= checks_df.agg({"load_date": "max"}).first()[0] + timedelta(days=1)
        <= datetime.now(UTC).date()
    )
