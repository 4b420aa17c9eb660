"""Tests for attribute history: shuffle volume, and correctness when attributes change or are null independently."""

import random
from datetime import timedelta
from operator import itemgetter

from feedscope.plans.etl.users import user_attribute_history
from tests.event_log import recorded
from tests.support import (
    make_feed_row,
    assert_matches_reference,
    at,
    create_data_folder,
)

START = at("2023-09-01 00:00")
VALUES = {
    "age": [9, 10, None],
    "gender": [0, 1, None],
    "os": ["iOS", "ios", "", None],
    "exp_group": [-1, 1, None],
}


def test_unchanged_attributes_are_shuffled_as_one_row_per_user_day(spark, tmp_path):
    feed = [
        make_feed_row(user, START + timedelta(days=days))
        for user in range(20)
        for days in range(50)
    ]
    data_dir = create_data_folder(tmp_path, feed)
    with recorded(spark, tmp_path) as run:
        result_df = user_attribute_history(spark, data_dir)
    assert run.shuffled_rows() == 2 * len(feed) + result_df.count()
    assert_matches_reference(result_df, data_dir, "user_attribute_history")


def test_interleaving_users_does_not_increase_shuffle_bytes(spark, tmp_path):
    rng = random.Random(0)
    feed = []
    shuffle_bytes = []
    for _ in range(1000):
        user, age = rng.getrandbits(40), rng.randrange(18, 80)
        feed += [
            make_feed_row(user, START + timedelta(seconds=rng.randrange(3600)), age=age)
            for _ in range(15)
        ]
    for name, sort_keys in (
        ("in_turn", ("user_id", "time")),
        ("interleaved", ("time",)),
    ):
        data_dir = create_data_folder(
            tmp_path / name, sorted(feed, key=itemgetter(*sort_keys))
        )
        with recorded(spark, tmp_path) as run:
            user_attribute_history(spark, data_dir)
        shuffle_bytes.append(run.shuffled_bytes())
    assert shuffle_bytes[1] < 1.02 * shuffle_bytes[0]


def test_unordered_input_with_nulls_ties_and_duplicates_matches_reference(
    spark, tmp_path
):
    rng, feed = random.Random(0), []
    # The first user has enough rows per day to exceed Spark's in-memory window buffer threshold.
    for user, row_count in [
        (0, 20_000),
        (None, 50),
        *((user, user % 40) for user in range(1, 200)),
    ]:
        defaults, change_rate = {
            name: rng.choice(values) for name, values in VALUES.items()
        }, rng.random()
        for _ in range(row_count):
            overrides = {
                name: rng.choice(values)
                for name, values in VALUES.items()
                if rng.random() < change_rate
            }
            time = START + timedelta(days=3) * rng.randrange(3 * row_count) / (
                3 * row_count
            )
            feed += [make_feed_row(user, time, **defaults | overrides)] * rng.randint(
                1, 2
            )
    rng.shuffle(feed)
    data_dir = create_data_folder(tmp_path, feed)
    assert_matches_reference(
        user_attribute_history(spark, data_dir), data_dir, "user_attribute_history"
    )
