"""Test jobs on small logs with hand-calculated results to catch bugs shared by a job and its reference SQL."""

from datetime import date, timedelta
from math import atan, log, pi, sqrt

import pytest

from feedscope.jobs import JOBS
from feedscope.sources.settings import AlertRule, Campaign, Experiment
from tests.support import make_feed_row, at, create_data_folder, message, sorted_rows

Z_95 = 1.959964
NULL_TEST_RESULT = (None, None, None)
AUG_28 = date(2023, 8, 28)
AUG_29 = date(2023, 8, 29)
SEP_12 = date(2023, 9, 12)
SEP_13 = date(2023, 9, 13)


def august(day):
    return date(2023, 8, day)


def quarter_hour(index):
    return at("2023-09-22 10:00") + index * timedelta(minutes=15)


def assert_rows(result, expected):
    actual = sorted_rows(result)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == tuple(
            pytest.approx(x, abs=1e-6) if isinstance(x, int | float) else x
            for x in expected_row
        )


@pytest.fixture(scope="module")
def activity_dir(tmp_path_factory):
    feed = [
        make_feed_row(1, "2023-08-28 12:00"),
        make_feed_row(1, "2023-08-28 12:00", loaded_at=at("2023-08-29 09:00")),
        make_feed_row(1, "2023-08-28 12:14:59", "like"),
        make_feed_row(2, "2023-08-28 12:05", post_id=None),
        make_feed_row(
            1, "2023-08-29 10:00", post_id=2, loaded_at=at("2023-08-29 09:59")
        ),
        make_feed_row(3, "2023-09-12 08:00", post_id=2),
        make_feed_row(1, "2023-09-12 08:01", "like", post_id=2),
        make_feed_row(None, "2023-09-13 08:00", post_id=2),
    ]
    messages = [
        *[message(1, 2, "2023-08-28 12:01")] * 2,
        message(2, 1, "2023-08-28 13:00"),
        message(4, None, "2023-08-28 12:02"),
        message(3, 3, "2023-09-12 08:00"),
        message(None, 1, "2023-09-13 08:00"),
    ]
    return create_data_folder(tmp_path_factory.mktemp("activity"), feed, messages)


ACTIVITY_EXPECTED = {
    "intraday_metrics": [
        (at("2023-08-28 12:00"), AUG_28, "12:00", 2, 1, 2, 50, 2, 3),
        (at("2023-08-29 10:00"), AUG_29, "10:00", 1, 0, 1, 0, 0, 0),
        (at("2023-09-12 08:00"), SEP_12, "08:00", 2, 1, 1, 100, 1, 1),
        (at("2023-09-13 08:00"), SEP_13, "08:00", 0, 0, 1, 0, 0, 0),
    ],
    "log_delivery_audit": [
        ("feed", AUG_28, 4, 1, 0, 2, 1, 21 * 3600),
        ("feed", AUG_29, 1, 0, 1, 0, 0, -60),
        ("feed", SEP_12, 2, 0, 0, 0, 0, 1),
        ("feed", SEP_13, 1, 0, 0, 0, 0, 1),
        ("messages", AUG_28, 4, 1, 0, 0, 0, 1),
        ("messages", SEP_12, 1, 0, 0, 0, 0, 1),
        ("messages", SEP_13, 1, 0, 0, 0, 0, 1),
    ],
    "user_day_activity": [
        (1, AUG_28, True, 1, 2, 2, 1, 1, 1),
        (1, AUG_29, True, 0, 1, 0, 0, 0, 0),
        (1, SEP_12, True, 1, 0, 0, 0, 0, 0),
        (1, SEP_13, False, 0, 0, 0, 0, 0, 0),
        (2, AUG_28, True, 0, 0, 1, 1, 2, 1),
        (3, SEP_12, True, 0, 1, 1, 1, 1, 1),
        (4, AUG_28, False, 0, 0, 0, 0, 0, 0),
    ],
    "user_messaging_totals": [
        (1, 2, 1, 1, 1, 1),
        (2, 1, 1, 2, 1, 1),
        (3, 1, 1, 1, 1, 0),
        (4, 0, 0, 0, 0, 0),
    ],
    "cohort_retention": [
        (AUG_28, 0, 2, 2, 100),
        (AUG_28, 2, 2, 1, 50),
        (date(2023, 9, 11), 0, 1, 1, 100),
    ],
    "feed_messenger_overlap": [
        (AUG_28, 0, 1, 2, 3),
        (AUG_29, 1, 0, 0, 1),
        (SEP_12, 1, 0, 1, 2),
    ],
    "daily_engagement": [
        (SEP_12, 1, 1, 100, 0.5, 0.5, 0.5),
        (SEP_13, 0, 0, None, None, None, None),
    ],
    "daily_post_stats": [
        (AUG_28, 1, 1, 2, 0.5),
        (AUG_29, 2, 0, 1, 0),
        (SEP_12, 2, 1, 1, 1),
    ],
}


@pytest.mark.parametrize("name", ACTIVITY_EXPECTED)
def test_activity_jobs_match_expected_rows(spark, activity_dir, name):
    assert_rows(JOBS[name](spark, activity_dir), ACTIVITY_EXPECTED[name])


def test_day_over_day_changes(spark, activity_dir):
    changes_df = JOBS["day_over_day_changes"](spark, activity_dir)
    expected = [
        (AUG_29, "ctr_pct", 0, 100 / 3, -100),
        (AUG_29, "dau", 1, 2, -50),
        (AUG_29, "left_users", 0, 0, None),
        (AUG_29, "likes_per_user", 0, 0.5, -100),
        (AUG_29, "messages_per_user", 0, 1.5, -100),
        (AUG_29, "new_users", 0, 2, -100),
        (AUG_29, "views_per_user", 1, 1.5, -100 / 3),
        (SEP_12, "left_users", 1, None, None),
    ]
    assert_rows(
        changes_df.filter(
            "previous_value IS NOT NULL OR metric = 'left_users' AND value > 0"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def burst_dir(tmp_path_factory):
    """Create a dataset with 2, 4, 2, 10 and 9 views in consecutive 15-minute buckets.

    The fourth bucket includes 8 late-arriving Android views; the fifth includes 7 on-time Android views.
    """
    feed = [
        make_feed_row(1, quarter_hour(index))
        for index, views in enumerate([2, 4, 2, 2, 2])
        for _ in range(views)
    ]
    feed += [
        make_feed_row(2, quarter_hour(3), os="Android", loaded_at=quarter_hour(4))
    ] * 8 + [make_feed_row(2, quarter_hour(4), os="Android")] * 7
    return create_data_folder(
        tmp_path_factory.mktemp("burst"), feed, rules=[AlertRule("views", 2, 1.0)]
    )


BURST_EXPECTED = {
    "alert_incidents": [("views", quarter_hour(3), quarter_hour(4), 2, 9, 10)],
    "anomalies_by_os": [
        ("Android", "views", quarter_hour(3), 8, *NULL_TEST_RESULT, False),
        ("Android", "views", quarter_hour(4), 7, *NULL_TEST_RESULT, False),
        ("iOS", "views", quarter_hour(0), 2, *NULL_TEST_RESULT, False),
        ("iOS", "views", quarter_hour(1), 4, *NULL_TEST_RESULT, False),
        ("iOS", "views", quarter_hour(2), 2, 1.5, 4.5, 0, False),
        ("iOS", "views", quarter_hour(3), 2, 1.5, 4.5, 1 / 3, True),
        ("iOS", "views", quarter_hour(4), 2, 1.75, 3.25, 0, False),
    ],
    "alert_slice_drilldown": [
        ("views", quarter_hour(3), "age", "25", 7),
        ("views", quarter_hour(3), "gender", "0", 7),
        ("views", quarter_hour(3), "os", "Android", 8),
        ("views", quarter_hour(4), "age", "25", 3),
        ("views", quarter_hour(4), "gender", "0", 3),
        ("views", quarter_hour(4), "os", "Android", 3),
    ],
}


@pytest.mark.parametrize("name", BURST_EXPECTED)
def test_anomaly_jobs_detect_traffic_burst(spark, burst_dir, name):
    assert_rows(JOBS[name](spark, burst_dir), BURST_EXPECTED[name])


def test_chart_bands_use_lookahead(spark, burst_dir):
    bands_df = JOBS["anomaly_chart_bands"](spark, burst_dir, rules=[("views", 3, 1.0)])
    expected_values = [
        (2, None, *NULL_TEST_RESULT),
        (4, None, *NULL_TEST_RESULT),
        (2, None, None, 1, 4),
        (10, 2, 3, 0, 7.5),
        (9, 3, 7, 0, 7.5),
    ]
    assert_rows(
        bands_df,
        [
            ("views", quarter_hour(index), *row)
            for index, row in enumerate(expected_values)
        ],
    )


def test_wide_band_alerts_only_on_sudden_changes(spark, burst_dir):
    sweep_df = JOBS["alert_rule_sweep"](spark, burst_dir, lengths=[2], widths=[1, 20])
    assert_rows(
        sweep_df.filter("metric = 'views'"),
        [("views", 2, 20, 3, 0, 2, 2), ("views", 2, 1, 3, 2, 2, 2)],
    )


def test_late_rows_affect_only_the_next_poll(spark, burst_dir):
    polls_df = JOBS["alert_poll_replay"](spark, burst_dir)
    expected = [
        (quarter_hour(4), "views", quarter_hour(3), 2, 1.5, 4.5, 1 / 3, True),
        (quarter_hour(5), "views", quarter_hour(4), 9, 0.75, 8.25, 7 / 11, True),
    ]
    assert_rows(
        polls_df.filter(polls_df.poll_ts.between(quarter_hour(4), quarter_hour(5))),
        expected,
    )


@pytest.fixture(scope="module")
def trial_dir(tmp_path_factory):
    """Create an A/B test dataset with two views per user.

    Control users have 0 and 2 likes; test users have 1 each. User 1 also has 2 likes in the pre-experiment week.
    """
    visits = [
        (0, 1, "08-01 12:00", "view"),
        (0, 1, "08-01 12:30", "view"),
        (1, 1, "08-01 12:00", "view like"),
        (1, 1, "08-02 12:00", "view like"),
        (2, 2, "08-01 23:50", "view like"),
        (2, 2, "08-02 00:10", "view"),
        (5_000_000_001, 2, "08-02 12:00", "view like"),
        (5_000_000_001, 2, "08-02 12:31", "view"),
        (1, None, "07-25 00:00", "like like"),
        (2, 2, "07-24 23:59", "like"),
    ]
    feed = [
        make_feed_row(
            user_id,
            f"2023-{event_time}",
            action,
            exp_group=group,
            age={0: 25, 1: 29, 2: 20}.get(user_id, 30),
        )
        for user_id, group, event_time, actions in visits
        for action in actions.split()
    ]
    messages = [
        *(message(0, receiver_id, "2023-08-02 12:00") for receiver_id in (7, 7, None)),
        message(0, 7, "2023-07-31 12:00"),
    ]
    experiment = Experiment("trial", 1, 2, august(1), august(2))
    return create_data_folder(
        tmp_path_factory.mktemp("trial"), feed, messages, experiments=[experiment]
    )


# With one degree of freedom, the p-value is 1 - 2 * atan(|t|) / pi.
EXPERIMENT_EXPECTED = {
    "bucket_ctr": [
        (1, 19, 1, 2, 2, 1),
        (1, 29, 1, 0, 2, 0),
        (2, 10, 1, 1, 2, 0.5),
        (2, 36, 1, 1, 2, 0.5),
    ],
    "experiment_histograms": [
        ("ctr", 1, 0, 0, 0.05, 1),
        ("ctr", 1, 19, 0.95, 1, 1),
        ("ctr", 2, 10, 0.5, 0.55, 2),
        ("linearized_likes", 1, 0, -1, -0.9, 1),
        ("linearized_likes", 1, 19, 0.9, 1, 1),
        ("linearized_likes", 2, 10, 0, 0.1, 2),
    ],
    "experiment_guardrails": [
        ("active_days", 2, 2, 1.5, 1.5, 0, 2, 1),
        ("likes", 2, 2, 1, 1, 0, 1, 1),
        ("messages_sent", 2, 2, 1, 0, 1, 1, 0.5),
        ("views", 2, 2, 2, 2, *NULL_TEST_RESULT),
    ],
    "experiment_segment_effects": [
        ("age_decade", "20", 2, 1, 0.5, 0.5, *NULL_TEST_RESULT),
        ("age_decade", "30", 0, 1, None, 0.5, *NULL_TEST_RESULT),
        ("gender", "0", 2, 2, 0.5, 0.5, 0, 1, 1),
        ("os", "iOS", 2, 2, 0.5, 0.5, 0, 1, 1),
    ],
    "experiment_cumulative_trend": [
        (august(1), 2, 1, 0.5, 1, *NULL_TEST_RESULT),
        (august(2), 2, 2, 0.5, 0.5, 0, 1, 1),
    ],
    "experiment_time_online": [
        (1, 2, 3, 4, 1800, 900, 450),
        (2, 2, 3, 4, 1200, 600, 300),
    ],
    "pre_period_adjusted_test": [
        (2, 2, 2 / 3, 2 / 3, 4 / 3, -2, 1, 1 - 2 * atan(2) / pi)
    ],
    "ctr_delta_interval": [
        (0.5, 0.5, 0, 0.5, -Z_95 / 2, Z_95 / 2, (Z_95 + 0.841621) / 2)
    ],
}


@pytest.mark.parametrize("name", EXPERIMENT_EXPECTED)
def test_experiment_jobs_match_expected_rows(spark, trial_dir, name):
    assert_rows(
        JOBS[name](spark, trial_dir).drop("experiment"), EXPERIMENT_EXPECTED[name]
    )


@pytest.fixture(scope="module")
def views_of(spark, tmp_path_factory):
    """Return a function that runs a campaign job and filters its result to the views metric.

    Daily views are 1, 3 and 2 in the baseline, 5 and 4 during the campaign, and 2 and 0 afterwards.
    The best fit is a constant level of 2, with a level variance of 1/3 and a noise variance of 1.
    """
    feed = [
        make_feed_row(1, f"{august(day)} 12:00")
        for day, views in enumerate([1, 3, 2, 5, 4, 2], 1)
        for _ in range(views)
    ]
    campaign = Campaign("contest", august(1), august(4), august(5), august(7))
    folder = create_data_folder(
        tmp_path_factory.mktemp("contest"), feed, campaigns=[campaign]
    )

    def run_job(name, **kwargs):
        return (
            JOBS[name](spark, folder, **kwargs)
            .filter("metric = 'views'")
            .drop("campaign", "metric")
        )

    return run_job


ONE_DAY = sqrt(1 / 3 + 1)
TWO_DAYS = sqrt(4 / 3 + 2)
CAMPAIGN_EXPECTED = {
    "campaign_daily_effects": [
        (
            august(4),
            5,
            2,
            3,
            3 - Z_95 * ONE_DAY,
            3 + Z_95 * ONE_DAY,
            3,
            3 - Z_95 * ONE_DAY,
            3 + Z_95 * ONE_DAY,
        ),
        (
            august(5),
            4,
            2,
            2,
            2 - Z_95 * ONE_DAY,
            2 + Z_95 * ONE_DAY,
            5,
            5 - Z_95 * TWO_DAYS,
            5 + Z_95 * TWO_DAYS,
        ),
    ],
    "campaign_lasting_effect": [(1, 2, 2, 4, TWO_DAYS, -50, False)],
    "campaign_impact_by_segment": [
        (*segment, 9, 4, TWO_DAYS, 125)
        for segment in (("age", "25"), ("gender", "0"), ("os", "iOS"))
    ],
}


@pytest.mark.parametrize("name", CAMPAIGN_EXPECTED)
def test_campaign_jobs_match_expected_rows(views_of, name):
    assert_rows(views_of(name), CAMPAIGN_EXPECTED[name])


def test_counterfactual_fit_for_q_zero_and_one(views_of):
    expected = [
        (1, 17 / 8, 11 / 16, 55 / 128, 2 * log(11 / 16) + log(8), False),
        (0, 2, 1, 1 / 3, log(3), True),
    ]
    assert_rows(views_of("campaign_counterfactual_fit").filter("q IN (0, 1)"), expected)


def test_placebo_scan_on_campaign_dates_reproduces_campaign_effect(views_of):
    placebo_df = views_of(
        "impact_placebo_scan",
        first_day=august(1),
        last_day=august(5),
        baseline_days=3,
        campaign_days=2,
    )
    assert_rows(placebo_df, [(august(4), 9, 4, TWO_DAYS, 125, True)])
