"""Tests for anomaly bands, anomaly detection and alert polling."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from feedscope.jobs import JOBS
from feedscope.operators.anomalies import with_bands, with_verdicts
from feedscope.plans.alerts.history import anomaly_backtest, anomaly_gap_filled
from feedscope.plans.alerts.polls import alert_report
from feedscope.plans.etl.logs import log_silences
from feedscope.sources.outbox import read_outbox
from feedscope.sources.settings import AlertRule
from tests.support import (
    make_feed_row,
    at,
    create_data_folder,
    parse_date,
    sorted_rows,
    to_pandas,
)

STABLE_VALUES = [100, 102, 98, 101, 99, 103, 97, 100, 102]


def make_series_df(spark, values):
    start = at("2023-09-01")
    rows = [
        ("views", start + i * timedelta(minutes=15), None if v is None else float(v))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "metric string, ts timestamp, value double")


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([*STABLE_VALUES, 101], (90.666667, 109.333333, 1, 0.004975, False, False)),
        ([*STABLE_VALUES, 130], (90.666667, 109.333333, 30, 0.130435, True, False)),
        ([*STABLE_VALUES, 80], (90.666667, 109.333333, -20, 0.111111, True, False)),
        (
            [10, 40, 80, 20, 60, 100, 30, 40, 70, 65],
            (-76.666667, 180, 25.806452, 0.238095, False, True),
        ),
        ([100, 100, 151], (None, None, None, 0.203187, False, True)),
        ([100, 100, 150], (None, None, None, 0.2, False, False)),
        ([100] * 10, (100, 100, 0, 0, False, False)),
        ([0] * 10, (0, 0, None, None, False, False)),
        ([*STABLE_VALUES, None], (90.666667, 109.333333, None, None, False, False)),
    ],
)
def test_bands_and_anomaly_flags_for_latest_value(spark, values, expected):
    verdicts_df = with_verdicts(
        make_series_df(spark, values), [AlertRule("views", 5, 3)]
    )
    latest = sorted_rows(
        verdicts_df.select(
            "ts", "down", "up", "deviation_pct", "jump", "outside_band", "jumped"
        )
    )[-1]
    assert latest[1:] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("n", [2, 5, 8])
def test_centred_bands_match_reference_implementation(spark, n):
    values = np.random.default_rng(n).integers(50, size=60).astype(float)
    values[[7, 30, 31]] = np.nan
    quartiles = [
        np.quantile(values[i - n : i], [0.25, 0.75]) if i >= n else [np.nan] * 2
        for i in range(60)
    ]
    raw_upper = pd.Series([q3 + 2 * (q3 - q1) for q1, q3 in quartiles])
    expected = [
        raw_upper[max(0, i - n // 2) : i + (n - 1) // 2 + 1].mean() for i in range(60)
    ]
    series_df = make_series_df(
        spark, [None if np.isnan(value) else value for value in values]
    )
    bands = to_pandas(
        with_bands(series_df, [AlertRule("views", n, 2)], centred=True).select(
            "ts", "up"
        )
    )
    np.testing.assert_allclose(bands.up, expected)


def test_anomaly_detection_has_no_lookahead(spark):
    values = [*STABLE_VALUES, 130, 5, 500, 100]
    rules = [AlertRule("views", 5, 3)]
    prefix, full = (
        sorted_rows(with_verdicts(make_series_df(spark, part), rules))
        for part in (values[:10], values)
    )
    assert full[:10] == prefix


def test_poll_queues_each_alert_once_with_chart_series(spark, tmp_path):
    views = [*STABLE_VALUES, 130]
    times = [at("2023-09-22 11:30") + i * timedelta(minutes=15) for i in range(10)]
    feed = [
        make_feed_row(1, time)
        for time, count in zip(times, views, strict=True)
        for _ in range(count)
    ]
    out_of_window_rows = [
        make_feed_row(1, "2023-09-20 23:59"),
        make_feed_row(1, "2023-09-22 14:00"),
    ]
    data_dir = create_data_folder(tmp_path, feed + out_of_window_rows)
    outbox = str(tmp_path / "outbox")
    rules = [AlertRule("views", 5, 3), AlertRule("active_users_feed", 5, 3)]

    for minute in ("05", "14"):
        report_df = alert_report(
            spark,
            data_dir,
            poll_time=at(f"2023-09-22 14:{minute}"),
            rules=rules,
            outbox=outbox,
        )
        assert sorted_rows(report_df.select("metric", "fired")) == [
            ("active_users_feed", False),
            ("views", True),
        ]
    text = "Alert: views is above its band at 13:45 UTC. Value 130.00, deviation from the expected 30.00%."
    chart = [{"name": "views", "x": times, "y": views}]
    assert sorted_rows(read_outbox(spark, outbox)) == [
        ("alert", times[-1], "views", text, chart)
    ]


def test_outage_fires_alert_only_when_gaps_are_filled(spark, tmp_path):
    times = [
        at("2023-09-01") + i * timedelta(minutes=15)
        for i in range(96)
        if not 40 <= i < 44
    ]
    data_dir = create_data_folder(
        tmp_path,
        [make_feed_row(1, time) for time in times],
        rules=[AlertRule("views", 5, 3)],
    )
    date_range = {
        "first_day": parse_date("2023-09-01"),
        "last_day": parse_date("2023-09-01"),
    }
    assert anomaly_backtest(spark, data_dir).where("fired").isEmpty()
    assert sorted_rows(
        anomaly_gap_filled(spark, data_dir, **date_range).where("fired")
    )[0][1:3] == (at("2023-09-01 10:00"), 0)
    assert sorted_rows(log_silences(spark, data_dir, **date_range)) == [
        ("feed", at("2023-09-01 10:00"), at("2023-09-01 11:00"), 60),
        ("messages", at("2023-09-01"), at("2023-09-02"), 1440),
    ]


@pytest.mark.parametrize(
    "job",
    ["anomaly_backtest", "alert_report", "alert_poll_replay", "alert_slice_drilldown"],
)
def test_returns_no_rows_without_alert_rules(spark, awkward_dir, job):
    assert JOBS[job](spark, awkward_dir, rules=[]).collect() == []
