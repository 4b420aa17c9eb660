"""Tests for the daily reports and the notification outbox."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from feedscope.definitions import load_sql_definition
from feedscope.plans.etl.users import user_lifecycle_upsert
from feedscope.plans.reports import notifications
from feedscope.plans.reports.audience import (
    audience_dynamics,
    audience_flows,
    weekly_active_users,
)
from feedscope.plans.reports.kpis import (
    full_daily_report,
    short_kpi_report,
    week_overlay,
)
from feedscope.plans.reports.notifications import notification_outbox
from feedscope.sources.outbox import queue, read_outbox
from tests.awkward import generate_edge_case_logs
from tests.support import (
    make_feed_row,
    assert_matches_reference,
    at,
    create_data_folder,
    parse_date,
    run_reference_query,
    sorted_rows,
    sql,
)


def test_weekly_change_on_flat_traffic_depends_on_baseline_days(spark, tmp_path):
    feed = [
        make_feed_row(user, at("2023-09-08 12:00") + timedelta(days=days))
        for user in range(100)
        for days in range(14)
    ]
    folder = create_data_folder(tmp_path, feed)
    report_8d, report_7d = (
        full_daily_report(spark, folder, baseline_days=days).first() for days in (8, 7)
    )
    assert (
        report_8d.dau,
        report_8d.dau_dtd,
        report_8d.wau,
        report_8d.wau_wtw,
        report_7d.wau_wtw,
    ) == (100, 0, 700, -12.5, 0)
    assert sorted_rows(weekly_active_users(spark, folder))[-1] == (
        parse_date("2023-09-21"),
        100,
        700,
        100,
        -12.5,
        0,
    )


def test_percent_change_uses_rounded_value_by_default(spark, tmp_path):
    actions = ["view", "view", "view", "like"]
    folder = create_data_folder(
        tmp_path,
        [
            make_feed_row(1, f"2023-09-{day} 12:00", action)
            for day in (20, 21)
            for action in actions
        ],
    )
    assert full_daily_report(spark, folder).first().ctr_pct_dtd == -0.01
    assert (
        full_daily_report(spark, folder, compare_as_shown=False).first().ctr_pct_dtd
        == 0
    )


def test_returning_user_revises_churn_in_audience_dynamics_but_not_flows(
    spark, tmp_path
):
    feed = [
        make_feed_row(1, "2024-01-01 12:00"),
        make_feed_row(2, "2024-01-16 12:00"),
        make_feed_row(1, "2024-01-20 10:59"),
    ]
    folder = create_data_folder(tmp_path, feed)

    def get_churn_by_date(df):
        return {
            row.event_date: row.left_users for row in df.collect() if row.left_users
        }

    expected = {parse_date("2024-01-16"): 1}
    assert (
        get_churn_by_date(
            audience_dynamics(
                spark, folder, run_time=at("2024-01-20 10:59"), keep_zeros=True
            )
        )
        == expected
    )
    assert (
        get_churn_by_date(
            audience_dynamics(
                spark, folder, run_time=at("2024-01-20 11:00"), keep_zeros=True
            )
        )
        == {}
    )
    assert get_churn_by_date(audience_flows(spark, folder)) == expected


@pytest.mark.parametrize(
    "cuts", [[], ["2023-08-01"], ["2023-09-22 09:00"], ["2024-01-01"]]
)
def test_reports_are_independent_of_lifecycle_snapshot_age(
    spark, awkward_dir, tmp_path, cuts
):
    user_lifecycle_upsert(
        spark, awkward_dir, cuts=[at(cutoff) for cutoff in cuts], target=str(tmp_path)
    )
    for job in (week_overlay, full_daily_report):
        assert_matches_reference(
            job(spark, awkward_dir, lifecycles=str(tmp_path)), awkward_dir, job.__name__
        )


def test_report_needs_only_recent_logs_with_lifecycle_snapshot(
    spark, awkward_dir, tmp_path
):
    lifecycles_dir = str(tmp_path / "lifecycles")
    user_lifecycle_upsert(spark, awkward_dir, target=lifecycles_dir)
    last_month_dir = create_data_folder(
        tmp_path,
        [
            row
            for row in generate_edge_case_logs()[0]
            if row["time"] >= at("2023-08-24")
        ],
    )
    assert_matches_reference(
        audience_dynamics(spark, last_month_dir, lifecycles=lifecycles_dir),
        awkward_dir,
        "audience_dynamics",
    )


def test_short_report_is_queued_once_with_chart(spark, sample_dir, tmp_path):
    outbox = str(tmp_path)
    report = short_kpi_report(spark, sample_dir, outbox=outbox).first()
    short_kpi_report(spark, sample_dir, run_time=at("2023-09-22 11:05"), outbox=outbox)
    ((kind, ts, metric, text, chart),) = sorted_rows(read_outbox(spark, outbox))
    assert (kind, ts, metric, text) == (
        "short_report",
        at("2023-09-22 11:00"),
        "all",
        report.message,
    )
    expected = run_reference_query(sample_dir, "weekly_kpis").sort_values("event_date")
    assert [series["name"] for series in chart] == [
        "dau_k",
        "likes_k",
        "views_k",
        "ctr_pct",
    ]
    for series in chart:
        assert [x.date() for x in series["x"]] == list(expected.event_date)
        assert series["y"] == pytest.approx(list(expected[series["name"]]))


def test_full_report_is_queued_once_with_chart(spark, sample_dir, tmp_path):
    for _ in range(2):
        full_daily_report(spark, sample_dir, outbox=str(tmp_path))
    ((*_, chart),) = sorted_rows(read_outbox(spark, str(tmp_path)))
    overlay = run_reference_query(sample_dir, "week_overlay").sort_values("event_date")
    assert len(chart) == 8
    for series in chart:
        metric, week_label = series["name"].split(", ")
        expected = overlay[overlay.week_label == week_label]
        assert [x.date() for x in series["x"]] == list(expected.chart_date)
        assert series["y"] == pytest.approx(list(expected[metric]))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_notification_backfill_matches_individual_runs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    queued = {
        (kind, ts, metric): text
        for kind, ts, metric, text in sorted_rows(notification_outbox(spark, folder))
    }
    run_times = [at(f"2023-09-{day} 11:00") for day in range(14, 25)]
    backtest_sql = load_sql_definition("anomaly_backtest")
    alerts_sql = f"SELECT 'alert', ts, metric FROM ({backtest_sql}) WHERE fired AND ts::DATE >= '2023-09-22'"
    report_keys = {
        (kind, run_time, "all")
        for kind in ("short_report", "full_report")
        for run_time in run_times
    }
    assert set(queued) == report_keys | set(sorted_rows(sql(folder, alerts_sql)))
    assert all(queued.values())
    for run_time in run_times[::5]:
        assert (
            queued["short_report", run_time, "all"]
            == short_kpi_report(spark, folder, run_time=run_time).first().message
        )
        assert (
            queued["full_report", run_time, "all"]
            == full_daily_report(spark, folder, run_time=run_time).first().message
        )


def test_outbox_is_idempotent_across_retries_and_overlapping_ranges(
    spark, awkward_dir, tmp_path, monkeypatch
):
    options = {"outbox": str(tmp_path), "retry_delay": timedelta(0)}
    all_rows = sorted_rows(notification_outbox(spark, awkward_dir))
    initial_rows = sorted_rows(
        notification_outbox(spark, awkward_dir, until=at("2023-09-23 11:00"), **options)
    )
    assert initial_rows == [row for row in all_rows if row[1] < at("2023-09-23 11:00")]

    attempts = []

    def flaky_queue(pending, outbox):
        attempts.append(outbox)
        if len(attempts) > 3:
            queue(pending, outbox)
        if len(attempts) < 5:
            raise PySparkException("connection lost")

    monkeypatch.setattr(notifications, "queue", flaky_queue)
    with pytest.raises(PySparkException):
        notification_outbox(spark, awkward_dir, **options)
    assert sorted_rows(read_outbox(spark, str(tmp_path)).drop("chart")) == initial_rows
    assert sorted_rows(notification_outbox(spark, awkward_dir, **options)) == all_rows
    assert len(attempts) == 5
