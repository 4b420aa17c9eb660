"""Test that streaming results match batch results regardless of micro-batch boundaries, failures and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from feedscope.definitions import load_sql_definition
from feedscope.jobs import JOBS
from feedscope.sources.outbox import read_outbox
from feedscope.sources.tables import RETAINED_VERSIONS, SnapshotTable
from feedscope.streaming.audience import stream_daily_audience
from feedscope.streaming.intraday import stream_alerts, stream_closed_buckets
from tests.awkward import generate_edge_case_logs
from tests.event_log import recorded
from tests.support import (
    make_feed_row,
    assert_matches_reference,
    assert_same_rows,
    at,
    configured,
    create_data_folder,
    append_log_files,
    message,
    sorted_rows,
    sql,
)

BATCH_BOUNDARIES = [
    "2023-01-01",
    "2023-08-02 00:05",
    "2023-09-21 09:20",
    "2023-09-21 09:20:01",
    "2024-01-01",
]


def make_log_batches():
    """Yield the edge-case logs in chronological batches, split by ingestion time."""
    logs = generate_edge_case_logs()
    for start, end in pairwise(map(at, BATCH_BOUNDARIES)):
        yield [[row for row in log if start <= row["loaded_at"] < end] for log in logs]


def fail_after_each_write(monkeypatch):
    """Make each micro-batch fail once, after the sink write and before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = set()

    def patched_foreach_batch(writer, sink):
        def write_and_fail_once(batch_df, batch_id):
            sink(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise ConnectionError("stopped by the test")

        return original_foreach_batch(writer, write_and_fail_once)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
    return failed_batch_ids


def retry_until_done(job, *args, **kwargs):
    while True:
        try:
            return job(*args, **kwargs)
        except StreamingQueryException as error:
            if "stopped by the test" not in str(error):
                raise


def test_closed_buckets_are_append_only_and_late_rows_are_quarantined(spark, tmp_path):
    folder = create_data_folder(tmp_path)
    target = str(tmp_path / "out")
    closed_rows = []
    for log_batch in make_log_batches():
        append_log_files(folder, *log_batch)
        result = stream_closed_buckets(spark, folder, target=target)
        assert_matches_reference(result, folder, "stream_closed_buckets")
        previous_rows = closed_rows
        closed_rows = sorted_rows(result)
        assert closed_rows[: len(previous_rows)] == previous_rows
    late_rows_query = f"""
        SELECT if(in_feed, 'feed', 'messages') AS log_name, user_id, post_id, receiver_id, time
        FROM ({load_sql_definition("bucketed_events")}) WHERE loaded_at >= ts + INTERVAL 20 MINUTE
    """
    expected = sql(folder, late_rows_query)
    assert_same_rows(
        spark.read.parquet(f"{target}/late_rows").select(*expected.schema.names),
        expected,
    )


def test_buckets_close_on_ingestion_time_only(spark, tmp_path):
    clock_skewed_row = make_feed_row(
        2, "2023-09-01 18:00", loaded_at=at("2023-09-01 12:02")
    )
    folder = create_data_folder(
        tmp_path, [make_feed_row(1, "2023-09-01 12:01"), clock_skewed_row]
    )

    def collect_closed_buckets(target="out", **kwargs):
        buckets_df = stream_closed_buckets(
            spark, folder, target=f"{tmp_path}/{target}", **kwargs
        )
        return sorted_rows(buckets_df.select("ts", "active_users_feed"))

    assert collect_closed_buckets() == []
    append_log_files(
        folder,
        [
            make_feed_row(
                3, "2023-09-01 12:14", loaded_at=at("2023-09-01 12:19:59.999999")
            )
        ],
    )
    assert collect_closed_buckets() == []
    append_log_files(
        folder,
        [],
        [message(4, 1, "2023-09-01 12:14", loaded_at=at("2023-09-01 12:20"))],
    )
    assert collect_closed_buckets() == [(at("2023-09-01 12:00"), 2)]
    assert collect_closed_buckets("patient", file_lag=timedelta(seconds=1)) == []

    append_log_files(
        folder,
        [make_feed_row(5, "2023-09-01 12:03")],
        [message(4, 1, "2023-09-01 12:21")],
    )
    assert collect_closed_buckets("patient", file_lag=timedelta(seconds=1)) == [
        (at("2023-09-01 12:00"), 3)
    ]
    assert collect_closed_buckets() == [(at("2023-09-01 12:00"), 2)]
    late_df = spark.read.parquet(f"{tmp_path}/out/late_rows")
    assert sorted_rows(late_df.select("user_id", "time")) == [
        (4, at("2023-09-01 12:14")),
        (5, at("2023-09-01 12:03")),
    ]


@pytest.mark.parametrize("name", ["stream_closed_buckets", "stream_alerts"])
def test_restart_completes_interrupted_bucket_close_without_new_input(
    spark, tmp_path, monkeypatch, name
):
    folder = create_data_folder(tmp_path, *generate_edge_case_logs())
    target = str(tmp_path / "out")
    original_write = SnapshotTable.write

    def fail_before_open_buckets_write(table, *args):
        if table.path.endswith("open_buckets"):
            monkeypatch.undo()
            raise ConnectionError("stopped by the test")
        original_write(table, *args)

    monkeypatch.setattr(SnapshotTable, "write", fail_before_open_buckets_write)
    with configured(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        assert_matches_reference(
            retry_until_done(JOBS[name], spark, folder, target=target), folder, name
        )
    assert SnapshotTable.write is original_write


@pytest.mark.parametrize("name", ["stream_intraday_metrics"])
def test_incremental_update_shuffles_few_rows_and_rewrites_only_affected_partition(
    spark, tmp_path, name
):
    feed = [
        make_feed_row(user_id, f"2023-09-0{1 + user_id % 2} 12:00")
        for user_id in range(4_000)
    ]
    folder = create_data_folder(
        tmp_path,
        feed,
        [message(user_id, user_id + 1, "2023-09-02 12:00") for user_id in range(2_000)],
    )
    JOBS[name](spark, folder, target=f"{tmp_path}/out")
    initial_files = set(tmp_path.glob("out/**/part-*"))
    append_log_files(folder, [make_feed_row(2, "2023-09-02 12:01", os="Android")])
    with recorded(spark, tmp_path) as run:
        result = JOBS[name](spark, folder, target=f"{tmp_path}/out")
    assert run.shuffled_rows() < 100
    assert {
        file.parents[1].name
        for file in initial_files ^ set(tmp_path.glob("out/**/part-*"))
    } == {"event_date=2023-09-02"}
    assert_matches_reference(result, folder, name)


@pytest.mark.parametrize("name", ["stream_daily_audience"])
def test_events_are_preaggregated_before_updating_sets(spark, tmp_path, name):
    event_times = [
        at("2023-09-01 12:00") + timedelta(seconds=offset) for offset in range(1_000)
    ]
    feed = [
        make_feed_row(user_id, event_time)
        for user_id in range(3)
        for event_time in event_times
    ]
    folder = create_data_folder(tmp_path, feed, [message(1, 5, event_times[0])])
    with recorded(spark, tmp_path) as run:
        result = JOBS[name](spark, folder, state_partitions=1)
    assert 0 < max(run.rows_from("Generate") + run.rows_from("InMemoryTableScan")) < 100
    assert_matches_reference(result, folder, name)


def test_state_size_and_retained_versions_stay_bounded(spark, tmp_path):
    folder = create_data_folder(tmp_path, [make_feed_row(1, "2023-09-01 12:00")])
    target = str(tmp_path / "out")

    def run_and_measure_state():
        stream_daily_audience(
            spark, folder, target=target, files_per_batch=1, state_partitions=1
        )
        state_df = spark.read.format("statestore").load(f"{target}/progress")
        return state_df.selectExpr("count(*)", "sum(length(to_json(value)))").first()

    initial_state_size = run_and_measure_state()
    for minute in range(1, 20):
        append_log_files(folder, [make_feed_row(1, f"2023-09-01 12:{minute:02}")])
    assert run_and_measure_state() == initial_state_size
    assert len(list(Path(target, "audience").iterdir())) == 1 + RETAINED_VERSIONS
    assert [
        partition_dir.name
        for partition_dir in Path(target, "progress/state/0").glob("[0-9]*")
    ] == ["0"]


def test_alerts_are_queued_exactly_once_when_every_batch_is_retried(
    spark, tmp_path, monkeypatch
):
    folder = create_data_folder(tmp_path)
    target = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        fail_after_each_write(patch)
        for log_batch in make_log_batches():
            append_log_files(folder, *log_batch)
            alerts_df = retry_until_done(stream_alerts, spark, folder, target=target)
            assert_matches_reference(alerts_df, folder, "stream_alerts")
    late_rows_query = f"FROM ({load_sql_definition('bucketed_events')}) WHERE loaded_at >= ts + INTERVAL 20 MINUTE"
    assert (
        spark.read.parquet(f"{target}/late_rows").count()
        == sql(folder, late_rows_query).num_rows
    )
    outbox_df = read_outbox(spark, f"{target}/outbox")
    assert_same_rows(outbox_df.select("metric", "ts"), alerts_df.select("metric", "ts"))
    stream_alerts(spark, folder, outbox=f"{tmp_path}/in_one_go")
    assert_same_rows(outbox_df, read_outbox(spark, f"{tmp_path}/in_one_go"))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    folder = create_data_folder(tmp_path, [make_feed_row(1, "2023-09-01 12:00")])
    target = str(tmp_path / "out")

    def await_batch(batch_id):
        deadline = time.monotonic() + 120
        while not SnapshotTable(spark, f"{target}/audience").holds(batch_id):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_daily_audience,
            spark,
            folder,
            target=target,
            every=timedelta(seconds=0.5),
        )
        try:
            await_batch(0)
            append_log_files(
                folder,
                [
                    make_feed_row(1, "2023-08-31 12:00"),
                    make_feed_row(2, "2023-09-01 12:00"),
                ],
            )
            await_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    stream_future.result()
    assert_matches_reference(
        stream_daily_audience(spark, folder, target=target),
        folder,
        "stream_daily_audience",
    )


def test_stream_preserves_session_config_and_leaves_no_active_queries(
    spark, awkward_dir
):
    original_conf = spark.conf.getAll
    stream_daily_audience(spark, awkward_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active
