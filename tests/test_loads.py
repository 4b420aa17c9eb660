"""Tests for ETL load correctness, data preservation and idempotency."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from feedscope.plans.etl.adhoc import sql_over_logs
from feedscope.plans.etl.logs import event_log_load
from feedscope.plans.etl.users import user_lifecycle_upsert
from feedscope.plans.reports.kpis import daily_feed_metrics, weekly_kpis
from feedscope.sources.logs import read_log
from feedscope.sources.schemas import LOG_NAMES
from feedscope.sources.tables import SnapshotTable
from feedscope.streaming.audience import stream_daily_audience
from tests.support import (
    make_feed_row,
    assert_matches_reference,
    assert_same_rows,
    at,
    create_data_folder,
    parse_date,
    append_log_files,
    get_final_plan,
    message,
    sorted_rows,
    sql,
)


def list_part_files(folder) -> set[str]:
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def test_log_load_rerun_preserves_rows_without_duplicating(
    spark, awkward_dir, tmp_path
):
    target = str(tmp_path)
    event_log_load(spark, awkward_dir, last_day=parse_date("2023-08-01"), target=target)
    assert_matches_reference(
        event_log_load(spark, awkward_dir, target=target), awkward_dir, "event_log_load"
    )
    quarantine_df = spark.read.parquet(f"{target}/quarantine.parquet")
    for table, log_name in LOG_NAMES.items():
        loaded_df = read_log(spark, target, table)
        rejected_df = quarantine_df.filter(col("log_name") == log_name).select(
            *loaded_df.columns
        )
        assert_same_rows(
            loaded_df.union(rejected_df), read_log(spark, awkward_dir, table)
        )

    assert "PartitionFilters: [isnotnull(event_date" in get_final_plan(
        weekly_kpis(spark, target)
    )
    streamed_df = stream_daily_audience(spark, target).select("event_date", "dau")
    assert_same_rows(
        streamed_df, daily_feed_metrics(spark, target).select("event_date", "dau")
    )


def test_log_load_rejects_input_folder_as_target(spark, tmp_path):
    folder = create_data_folder(tmp_path)
    for target in (
        folder,
        f"{folder}/",
        f"file://{folder}",
        f"file:{folder}/elsewhere/..",
    ):
        with pytest.raises(ValueError, match="must not be the data folder"):
            event_log_load(spark, folder, target=target)


@pytest.mark.parametrize("options", [{}, {"file_lag": timedelta(0)}])
def test_upsert_keeps_all_users_when_files_share_load_timestamp(
    spark, tmp_path, options
):
    folder = create_data_folder(tmp_path, [make_feed_row(1, "2023-09-01 12:00")])
    target = str(tmp_path / "out")
    user_lifecycle_upsert(spark, folder, target=target, **options)
    for batch in ([(2, "01 12:00")], [(1, "01 12:00"), (3, "02 12:00")]):
        append_log_files(
            folder, [make_feed_row(user, f"2023-09-{time}") for user, time in batch]
        )
        merged_df = user_lifecycle_upsert(spark, folder, target=target, **options)
        assert_matches_reference(
            SnapshotTable(spark, target).read(merged_df.schema),
            folder,
            "user_lifecycle_upsert",
        )
    files_before_rerun = list_part_files(target)
    user_lifecycle_upsert(spark, folder, target=target, **options)
    assert list_part_files(target) == files_before_rerun


def test_lifecycle_upsert_is_independent_of_batch_boundaries_and_replays(
    spark, awkward_dir, tmp_path
):
    target = str(tmp_path)
    partial_df = user_lifecycle_upsert(
        spark,
        awkward_dir,
        cuts=[at("2023-08-01"), at("2023-08-25 09:00")],
        target=target,
    )
    loaded_views_sql = "SELECT count(user_id) FROM feed_actions WHERE action = 'view' AND loaded_at < '2023-08-25 09:00'"
    assert sorted_rows(partial_df.agg(F.sum("views"))) == sorted_rows(
        sql(awkward_dir, loaded_views_sql)
    )
    user_lifecycle_upsert(
        spark,
        awkward_dir,
        cuts=[at("2023-08-25 09:00"), at("2023-09-01")],
        target=target,
    )
    for num_batches in (2, 5):
        merged_df = user_lifecycle_upsert(
            spark, awkward_dir, batches=num_batches, target=target
        )
        assert_matches_reference(merged_df, awkward_dir, "user_lifecycle_upsert")


def test_sql_parameters_are_bound_as_literals(spark, tmp_path):
    # Synthetic SQL injection payload.
    payload = "iOS' OR '1'='1"
    feed = [
        make_feed_row(1, "2023-09-01 12:00"),
        make_feed_row(2, "2023-09-01 12:00", os=payload),
    ]
    folder = create_data_folder(
        tmp_path,
        feed,
        [message(2, 7, "2023-09-01 12:00"), message(1, 8, "2023-09-01 12:00")],
    )
    statement = """
        SELECT receiver_id FROM message_actions WHERE user_id IN (SELECT user_id FROM feed_actions WHERE os = :os)
    """
    assert sorted_rows(
        sql_over_logs(spark, folder, statement=statement, parameters={"os": payload})
    ) == [(7,)]
