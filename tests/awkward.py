"""Small test logs that cover edge cases. All data, including the malformed strings, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from feedscope.sources.settings import Campaign, Experiment
from tests.support import make_feed_row, at, parse_date, message

EXPERIMENTS = [
    Experiment("two_weeks", 1, 2, parse_date("2023-07-23"), parse_date("2023-08-05")),
    Experiment("mirrored", 2, 1, parse_date("2023-07-23"), parse_date("2023-08-05")),
    Experiment("one day", 0, 3, parse_date("2023-08-01"), parse_date("2023-08-01")),
    Experiment("no/control", 7, 3, parse_date("2023-09-15"), parse_date("2023-09-22")),
    Experiment("stray arm", 0, -1, parse_date("2023-09-01"), parse_date("2023-09-30")),
    Experiment("planned", 0, 1, parse_date("2024-01-01"), parse_date("2024-01-03")),
]
CAMPAIGNS = [
    Campaign(
        "summer",
        parse_date("2023-07-20"),
        parse_date("2023-07-30"),
        parse_date("2023-08-05"),
        parse_date("2023-08-22"),
    ),
    Campaign(
        "shortest",
        parse_date("2023-09-18"),
        parse_date("2023-09-21"),
        parse_date("2023-09-21"),
        parse_date("2023-09-21"),
    ),
    Campaign(
        "launch",
        parse_date("2023-07-01"),
        parse_date("2023-07-15"),
        parse_date("2023-07-25"),
        parse_date("2023-07-26"),
    ),
    Campaign(
        "planned",
        parse_date("2024-01-01"),
        parse_date("2024-01-08"),
        parse_date("2024-01-09"),
        parse_date("2024-01-16"),
    ),
]

_ACTIONS = ["view"] * 14 + ["like"] * 6 + [None, "", "View", " like", "lіke", "share"]
_OS_VALUES = (
    ["iOS"] * 5
    + ["Android"] * 5
    + [None, "", "unknown", "ios", " iOS", "～", "\U0001f600", 'a"b\tc', "25"]
)
_DELAYS = [0, 1, 2, 5, 20] * 4 + [
    -1500,
    -1,
    299,
    300,
    900,
    1200,
    9 * 3600,
    33 * 3600,
    3 * 86400,
]
_HOT_USER_ID = 4_300_000_001


def generate_edge_case_logs(
    seed: int = 1, rows: int = 4_000
) -> tuple[list[dict], list[dict]]:
    """Generate feed and message logs with nulls, duplicates, ties, gaps, a hot user key and boundary timestamps."""
    rng = random.Random(seed)

    def random_user_id(event_time: datetime) -> int | None:
        if rng.random() < 0.3:
            return rng.choice([_HOT_USER_ID] * 7 + [None, -5, 2**63 - 1])
        # Most IDs are active for only a few days, to simulate user acquisition and churn.
        return (
            rng.randrange(25)
            if rng.random() < 0.5
            else 3 * event_time.toordinal() + rng.randrange(12)
        )

    def simulate_ingestion(row: dict) -> list[dict]:
        num_copies = rng.choice([1] * 12 + [2, 3])
        return [
            {**row, "loaded_at": _random_load_time(rng, row["time"])}
            for _ in range(num_copies)
        ]

    feed, messages = [], []
    for _ in range(rows):
        event_time = _random_event_time(rng)
        user_id = random_user_id(event_time)
        attributes = {
            "post_id": rng.choice([None, 1, 2, 3, *range(2**40, 2**40 + 10)]),
            "age": rng.choice([25, 25, 25, 31, 39, None, 0, -1, 999]),
            "gender": rng.choice([0, 0, 1, 1, None]),
            "os": rng.choice(_OS_VALUES),
            "exp_group": (
                (user_id or 0) % 4
                if rng.random() < 0.9
                else rng.choice([None, -1, 1, 2, 4])
            ),
        }
        feed += simulate_ingestion(
            make_feed_row(user_id, event_time, rng.choice(_ACTIONS), **attributes)
        )
    for _ in range(rows // 2):
        event_time = _random_event_time(rng)
        messages += simulate_ingestion(
            message(random_user_id(event_time), random_user_id(event_time), event_time)
        )
    return feed, messages


def _random_event_time(rng: random.Random) -> datetime:
    if rng.random() < 0.01:
        return at(
            rng.choice(
                ["1970-01-01 00:00", "1969-12-31 23:59:59.5", "1970-01-02 00:00"]
            )
        )
    start_date, num_days = rng.choice(
        [("2023-07-17", 70), ("2023-07-22", 16), ("2023-08-22", 20), ("2023-09-20", 5)]
    )
    midnight = at(start_date) + timedelta(days=rng.randrange(num_days))
    bucket_offset = timedelta(
        hours=(
            rng.choice([0, 9, 11, 14]) if rng.random() < 0.3 else rng.randrange(96) / 4
        )
    )
    return (
        midnight
        + bucket_offset
        + timedelta(seconds=rng.choice([0, 0, -1e-6, 1e-6, 1, 600.25]))
    )


def _random_load_time(rng: random.Random, event_time: datetime) -> datetime:
    return max(event_time, at("2023-07-17")) + timedelta(seconds=rng.choice(_DELAYS))
