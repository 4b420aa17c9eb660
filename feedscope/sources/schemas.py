"""Declared schemas for the input tables, and the schema validation applied on every read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED = "feed_actions"
MESSAGES = "message_actions"
ALERT_RULES = "alert_rules"
EXPERIMENTS = "experiments"
CAMPAIGNS = "campaigns"

# Labels that identify the source log in tables that cover both logs.
LOG_NAMES = {FEED: "feed", MESSAGES: "messages"}

SCHEMAS = {
    FEED: {
        "user_id": "bigint",
        "post_id": "bigint",
        "action": "string",
        "time": "timestamp",
        "age": "int",
        "gender": "int",
        "os": "string",
        "exp_group": "int",
        "loaded_at": "timestamp",
    },
    MESSAGES: {
        "user_id": "bigint",
        "receiver_id": "bigint",
        "time": "timestamp",
        "loaded_at": "timestamp",
    },
    ALERT_RULES: {"metric": "string", "n": "int", "a": "double"},
    EXPERIMENTS: {
        "experiment": "string",
        "control_group": "int",
        "test_group": "int",
        "start_date": "date",
        "end_date": "date",
    },
    CAMPAIGNS: {
        "campaign": "string",
        "pre_start": "date",
        "post_start": "date",
        "post_end": "date",
        "followup_end": "date",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def schema_ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in SCHEMAS[table].items())


def table_path(data_dir: str, table: str) -> str:
    """Return the path to the table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def validate_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate `df` against the declared schema for `table` and return it unchanged. Extra columns are allowed.

    Passing the declared schema to the reader is not enough, because Spark fills missing columns with nulls.
    """
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, not {expected_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in SCHEMAS[table].items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError(
            f"{table} does not match its declared schema: {'; '.join(errors)}"
        )
    return df


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from `data_dir` and validate it against its declared schema."""
    return validate_schema(spark.read.parquet(table_path(data_dir, table)), table)
