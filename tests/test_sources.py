"""Tests for schema validation, settings, and table writes."""

import re
from datetime import date
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, timestamp_seconds

from feedscope.execution import run_concurrently
from feedscope.jobs import JOBS
from feedscope.sources import settings
from feedscope.sources.schemas import SchemaError
from feedscope.sources.settings import (
    Experiment,
    read_alert_rules,
    read_campaigns,
    read_experiments,
)
from feedscope.sources.storage import resolve_output_folder, shared_folder
from feedscope.sources.tables import (
    RETAINED_VERSIONS,
    DailyTable,
    SnapshotTable,
    append_new,
    read_output_table,
)
from tests.awkward import EXPERIMENTS, generate_edge_case_logs
from tests.support import (
    make_feed_row,
    assert_matches_reference,
    assert_same_rows,
    configured,
    create_data_folder,
    parse_date,
    get_final_plan,
    sorted_rows,
)


@pytest.mark.parametrize(
    "job", ["short_kpi_report", "ab_test_readout", "stream_daily_audience"]
)
def test_missing_or_mistyped_column_raises_schema_error(spark, tmp_path, job):
    folder = create_data_folder(tmp_path, [make_feed_row(1, "2023-09-21 10:00")])
    (file,) = (tmp_path / "feed_actions.parquet").iterdir()
    table = pq.read_table(file).drop_columns("gender")
    pq.write_table(table.set_column(0, "user_id", pa.array(["1"])), file)
    with pytest.raises(
        SchemaError, match="user_id is string, not bigint; gender is missing"
    ):
        JOBS[job](spark, folder)


@pytest.mark.parametrize(
    "limit", ["SMALL_TABLE_ROWS", "SMALL_CALENDAR_ROWS", "FILTER_PERIODS"]
)
@pytest.mark.parametrize(
    "job", ["linearized_likes", "pre_period_adjusted_test", "campaign_prize_posts"]
)
def test_results_are_unchanged_when_settings_exceed_size_threshold(
    spark, awkward_dir, monkeypatch, limit, job
):
    monkeypatch.setattr(settings, limit, 1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = JOBS[job](spark, awkward_dir)
        assert_matches_reference(result, awkward_dir, job)
        assert limit != "SMALL_TABLE_ROWS" or "Broadcast" not in get_final_plan(result)


@pytest.mark.parametrize("job", ["ctr_ttests", "stream_experiment_monitor"])
def test_open_ended_experiment_matches_reference(spark, tmp_path, job):
    open_ended = Experiment("always", 1, 2, parse_date("1969-12-31"), date.max)
    folder = create_data_folder(
        tmp_path, *generate_edge_case_logs(), experiments=[open_ended]
    )
    assert_matches_reference(JOBS[job](spark, folder), folder, job)


@pytest.mark.parametrize(
    "rules",
    [
        [("likes", 1, 3.0)],
        [("likes", 5, 0.0)],
        [("shares", 5, 3.0)],
        [("likes", 5, 3.0), ("likes", 7, 3.0)],
    ],
)
def test_rejects_invalid_alert_rules(spark, rules):
    with pytest.raises(ValueError, match="rule"):
        read_alert_rules(spark, "", rules)


def test_rejects_invalid_experiments_and_campaigns(spark):
    with pytest.raises(ValueError, match="different groups"):
        read_experiments(spark, "", [EXPERIMENTS[0]._replace(test_group=1)])
    with pytest.raises(ValueError, match="same name"):
        read_experiments(spark, "", [EXPERIMENTS[0]] * 2)
    with pytest.raises(ValueError, match="three days"):
        read_campaigns(
            spark,
            "",
            [("short", parse_date("2023-01-01"), *[parse_date("2023-01-03")] * 3)],
        )


def test_large_settings_tables_use_validation_pushdown_and_salting(spark, tmp_path):
    experiments = [
        EXPERIMENTS[0]._replace(experiment=f"copy {i}")
        for i in range(settings.SMALL_TABLE_ROWS)
    ]
    for error_text, invalid in {
        "different groups": EXPERIMENTS[0]._replace(test_group=1),
        "same name": experiments[0],
    }.items():
        with pytest.raises(ValueError, match=error_text):
            read_experiments(
                spark,
                create_data_folder(
                    tmp_path / error_text[:4], experiments=[*experiments, invalid]
                ),
            )

    folder = create_data_folder(
        tmp_path / "valid",
        [make_feed_row(1, "2023-07-30 12:00")],
        experiments=[*experiments, EXPERIMENTS[1]],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(JOBS["experiment_user_ctr"](spark, folder))
    assert "LessThan(time," in plan and "LessThanOrEqual(exp_group,2)" in plan
    exp_group_shuffles = re.findall(r"hashpartitioning\(exp_group[^)]*", plan)
    assert exp_group_shuffles and all("salt" in keys for keys in exp_group_shuffles)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_outputs_default_to_unique_paths_in_shared_folder(spark):
    first, second = (resolve_output_folder(spark, None, "report") for _ in range(2))
    assert first != second
    assert first.startswith(f"{shared_folder(spark)}/report-")


def hourly_rows(spark, start, end, run):
    return spark.range(start, end).select(
        timestamp_seconds(col("id") * 3600).alias("ts"), lit(run).alias("run")
    )


def test_concurrent_appends_keep_first_row_per_key(spark, tmp_path):
    path = str(tmp_path / "table")
    append_new(hourly_rows(spark, 20, 30, run=1), path, ["ts"])
    overlapping_dfs = [hourly_rows(spark, hour, hour + 10, run=2) for hour in (15, 25)]
    run_concurrently(
        spark, *[partial(append_new, df, path, ["ts"]) for df in overlapping_dfs]
    )
    stored_rows = sorted_rows(read_output_table(spark, path, "ts timestamp, run int"))
    assert [run for _, run in stored_rows] == [2] * 5 + [1] * 10 + [2] * 5


def test_append_does_not_commit_orphaned_staging_files(spark, tmp_path):
    df = hourly_rows(spark, 0, 1, run=1)
    task_output = "_temporary/0/task_1_0001_m_000000/event_date=1970-01-01/write_id=w0"
    for staging_dir in ("", ".spark-staging-killed"):
        df.write.parquet(str(tmp_path / staging_dir / task_output))
    append_new(df, str(tmp_path), ["ts"])
    assert_same_rows(read_output_table(spark, str(tmp_path), df.schema), df)


def test_snapshot_table_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    def merge_batch(version, amount):
        batch_df = spark.range(1).select(amount.alias("n"))
        SnapshotTable(spark, str(tmp_path)).merge(
            version, batch_df, lambda df: df.agg(F.sum("n").alias("n"))
        )

    def read_snapshot():
        table = SnapshotTable(spark, str(tmp_path))
        return table.version, sorted_rows(table.read("n bigint"))

    assert read_snapshot() == (None, [])
    merge_batch(9, col("id") + 1)
    with pytest.raises(Exception, match="disk full"):
        merge_batch(10, raise_error("disk full").cast("long"))
    assert read_snapshot() == (9, [(1,)])
    for version in (10, 10, 9):
        merge_batch(version, col("id") + 2)
    assert read_snapshot() == (10, [(3,)])


def test_daily_table_merge_is_idempotent_and_prunes_only_its_own_old_versions(
    spark, tmp_path
):
    def merge_batch(table, version):
        batch_df = spark.range(1).select(
            lit(parse_date("2023-09-01")).alias("event_date"),
            (col("id") + 1).alias("n"),
        )
        table.merge(
            version,
            batch_df,
            lambda df: df.groupBy("event_date").agg(F.sum("n").alias("n")),
        )

    merge_batch(DailyTable(spark, str(tmp_path)), 7)
    table = DailyTable(spark, str(tmp_path))
    for version in (8, 9, 10, 10, 11):
        merge_batch(table, version)
    assert sorted_rows(DailyTable(spark, str(tmp_path)).read("n bigint")) == [(5,)]
    remaining_versions = {folder.name for folder in tmp_path.glob("*/version=*")}
    assert remaining_versions == {
        f"version={version}" for version in (7, *range(12 - RETAINED_VERSIONS, 12))
    }
    with pytest.raises(RuntimeError, match="later batches"):
        merge_batch(table, 0)
