"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedscope.definitions import load_sql_definition
from feedscope.sources.schemas import (
    ALERT_RULES,
    CAMPAIGNS,
    EXPERIMENTS,
    FEED,
    MESSAGES,
    SCHEMAS,
)
from feedscope.sources.settings import AlertRule, Campaign, Experiment

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
RULES = [
    AlertRule("active_users_feed", 5, 3.0),
    AlertRule("likes", 2, 0.5),
    AlertRule("views", 4, 1.5),
    AlertRule("ctr", 3, 2.0),
    AlertRule("active_users_messages", 7, 3.0),
    AlertRule("messages", 6, 1.0),
]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def make_feed_row(
    user_id: int | None, time: str | datetime, action: str | None = "view", **columns
) -> dict:
    """Build a feed row loaded one second after its event time. `columns` overrides the defaults."""
    defaults = {"post_id": 1, "age": 25, "gender": 0, "os": "iOS", "exp_group": 1}
    return {
        "user_id": user_id,
        "action": action,
        **_timestamp_columns(time),
        **defaults,
        **columns,
    }


def message(
    user_id: int | None, receiver_id: int | None, time: str | datetime, **columns
) -> dict:
    return {
        "user_id": user_id,
        "receiver_id": receiver_id,
        **_timestamp_columns(time),
        **columns,
    }


def write_parquet_atomically(
    path: Path, table: str, rows: Iterable[Mapping | tuple]
) -> None:
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in SCHEMAS[table].items()}
    )
    records = [row if isinstance(row, Mapping) else row._asdict() for row in rows]
    temp_path = path.with_name(f".{path.stem}")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(path)


def append_log_files(
    data_dir: str | Path, feed: Iterable[Mapping] = (), messages: Iterable[Mapping] = ()
) -> None:
    """Append one Parquet file to each log table in a data directory."""
    for table, rows in ((FEED, feed), (MESSAGES, messages)):
        log_dir = Path(data_dir) / f"{table}.parquet"
        write_parquet_atomically(
            log_dir / f"part-{len(list(log_dir.glob('*.parquet'))):04d}.parquet",
            table,
            rows,
        )


def create_data_folder(
    data_dir: Path,
    feed: Iterable[Mapping] = (),
    messages: Iterable[Mapping] = (),
    rules: Iterable[AlertRule] = tuple(RULES),
    experiments: Iterable[Experiment] = (),
    campaigns: Iterable[Campaign] = (),
) -> str:
    append_log_files(data_dir, feed, messages)
    for table, rows in (
        (ALERT_RULES, rules),
        (EXPERIMENTS, experiments),
        (CAMPAIGNS, campaigns),
    ):
        write_parquet_atomically(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def create_experiment_folder(
    data_dir: Path, control: list[tuple[int, int]], test: list[tuple[int, int]]
) -> str:
    """Create a data directory with one experiment on arms 1 and 2 from per-user (likes, views) counts."""
    feed = [
        make_feed_row(
            1_000_000 * group + user, "2023-08-01 12:00", action, exp_group=group
        )
        for group, users in ((1, control), (2, test))
        for user, (likes, views) in enumerate(users)
        for action in ["like"] * likes + ["view"] * views
    ]
    return create_data_folder(
        data_dir,
        feed,
        experiments=[
            Experiment("only", 1, 2, parse_date("2023-07-30"), parse_date("2023-08-05"))
        ],
    )


def brute_force_differences(
    user_counts: pd.DataFrame, control_group: int, test_group: int
) -> np.ndarray:
    """Bootstrap the test-minus-control difference in overall CTR, drawing a Poisson weight per user."""
    rng, ratios = np.random.default_rng(0), []
    for group in (control_group, test_group):
        counts = user_counts.loc[
            user_counts.exp_group == group, ["likes", "views"]
        ].to_numpy()
        likes, views = (rng.poisson(1, (20_000, len(counts))) @ counts).T
        ratios.append(likes / np.where(views > 0, views, np.nan))
    differences = ratios[1] - ratios[0]
    return differences[~np.isnan(differences)]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB against the tables in a data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(query).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pd.DataFrame:
    return sql(data_dir, load_sql_definition(name)).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to a sorted pandas DataFrame with UTC timestamps, regardless of the session time zone."""
    return pd.DataFrame(sorted_rows(df), columns=df.columns)


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    sort_indices = sorted(
        range(len(columns)),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding error."""
    assert actual.schema.names == expected.schema.names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.schema.names}\n{actual_row}\n{expected_row}"


def assert_matches_reference(
    actual: DataFrame | pa.Table, data_dir: str, name: str
) -> None:
    assert_same_rows(actual, sql(data_dir, load_sql_definition(name)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return type(got) is type(wanted) and got == wanted


def _timestamp_columns(time: str | datetime) -> dict[str, datetime]:
    time = at(time) if isinstance(time, str) else time
    return {"time": time, "loaded_at": time + timedelta(seconds=1)}
