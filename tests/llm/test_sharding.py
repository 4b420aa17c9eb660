"""Test that shards are balanced, have contiguous slots, are deterministic per seed and preserve the source mixture."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from feedscope.llm.sharding import assign_shards, write_shards
from tests.llm.samples import ROWS, collect_checked_records, table


@pytest.fixture(scope="module")
def mixture(spark):
    """Build a corpus with 50% of rows from one source, 10% from each of four others and 10% from single-row sources."""
    source = (
        when(col("id") < 2000, -1)
        .when(col("id") < 3600, col("id") % 4)
        .otherwise(col("id"))
    )
    return spark.range(4000).select(col("id").alias("doc_id"), source.alias("source"))


@pytest.fixture(scope="module")
def placed(mixture):
    return assign_shards(mixture, 8).toPandas().sort_values("doc_id", ignore_index=True)


def test_edge_case_rows_get_unique_contiguous_slots(docs):
    rows = collect_checked_records(
        assign_shards(docs.withColumn("shard", lit("stale")), 16)
    )
    sizes = Counter(row["shard"] for row in rows)
    assert (
        set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (s, slot) for s in sizes for slot in range(sizes[s])
    }


def test_shards_and_half_shards_preserve_source_mixture(placed):
    for _, rows in placed.groupby(["shard", placed.slot < 250]):
        counts = rows.source.value_counts()
        assert len(rows) == 250
        assert abs(counts[-1] - 125) <= 10 and all(
            abs(counts[source] - 25) <= 3 for source in range(4)
        )


def test_assignment_depends_on_seed_not_row_order(mixture, placed):
    def collect_assignments(df, seed):
        return (
            assign_shards(df, 8, seed=seed)
            .toPandas()
            .sort_values("doc_id", ignore_index=True)
        )

    assert collect_assignments(mixture.repartition(5), 0).equals(placed)
    assert (collect_assignments(mixture, 1).shard == placed.shard).mean() < 0.2


def test_write_with_fewer_rows_than_shards(spark, tmp_path):
    write_shards(assign_shards(table(spark, ROWS[:3]), 16), str(tmp_path / "shards"))
    rows = collect_checked_records(
        spark.read.parquet(str(tmp_path / "shards")), ROWS[:3]
    )
    assert len({row["shard"] for row in rows}) == 3 and {
        row["slot"] for row in rows
    } == {0}


def test_empty_table(spark):
    assert collect_checked_records(assign_shards(table(spark, [])), []) == []
