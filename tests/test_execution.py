"""Tests that materializing a computation cleans up only its own intermediate tables."""

import pytest
from pyspark.sql.functions import col

from feedscope import execution
from feedscope.execution import (
    materialize_and_clean_up,
    repartition_by_size,
    write_through,
)
from feedscope.operators.components import connected_components
from tests.support import sorted_rows


def materialize_doubled_ids(df):
    return write_through(df.select((2 * col("id")).alias("id")))


def test_nested_materialization_keeps_only_outer_result(spark, steps):
    input_df = write_through(spark.range(3))
    result_df = materialize_and_clean_up(
        lambda: materialize_doubled_ids(
            materialize_and_clean_up(lambda: materialize_doubled_ids(input_df))
        )
    )
    assert len(list(steps.iterdir())) == 2
    assert sorted_rows(result_df) == [(0,), (4,), (8,)] and input_df.count() == 3


def test_failed_computation_keeps_intermediate_tables_and_stops_tracking(spark, steps):
    intermediate_dfs = []

    def write_then_fail():
        intermediate_dfs.append(materialize_doubled_ids(spark.range(2)))
        raise ConnectionError("stopped by the test")

    def recover_from_failure():
        with pytest.raises(ConnectionError):
            materialize_and_clean_up(write_then_fail)
        return materialize_doubled_ids(intermediate_dfs[0])

    assert sorted_rows(materialize_and_clean_up(recover_from_failure)) == [(0,), (4,)]
    assert (
        sorted_rows(intermediate_dfs[0]) == [(0,), (2,)]
        and len(list(steps.iterdir())) == 2
    )


def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    spark.range(5_000).write.parquet(path := str(tmp_path / "numbers"))
    df = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    assert repartition_by_size(df, "id").rdd.getNumPartitions() == cores
    input_bytes = sum(file.stat().st_size for file in tmp_path.glob("numbers/part-*"))
    monkeypatch.setattr(execution, "TASK_BYTES", input_bytes / (3 * cores - 0.5))
    assert repartition_by_size(df, "id").rdd.getNumPartitions() == 3 * cores


def test_graph_contraction_cleans_up_intermediate_tables(spark, steps):
    components_df = connected_components(
        spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    )
    assert len(list(steps.iterdir())) == 2
    assert sorted_rows(
        components_df.select("component", "component_size").distinct()
    ) == [(0, 41)]
