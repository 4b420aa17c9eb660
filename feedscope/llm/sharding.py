"""Split a corpus into equal-sized shards that preserve its source mix, using proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, xxhash64

from feedscope.llm.dataflow import stored
from feedscope.llm.ranking import with_group_rank, uniform


def assign_shards(
    docs: DataFrame, shards: int = 16, *, by: str = "source", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot` (the position within the shard), both numbered consecutively from 0.

    Each source's rows are shuffled by a seeded hash of `doc_id`. The row with rank r out of n gets the sort key
    (r + u) / n, where u in [0, 1) is a per-source offset that keeps small sources from clustering at 0.5. All rows
    are sorted by this key and split into contiguous ranges whose row counts differ by at most one. As a result,
    each source is proportionally represented in every shard and in every range of slots.

    A null source is treated as a separate source. Rows with duplicate or null ids each get their own slot, with
    ties broken by input order, which has no other effect. With fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    docs = docs.drop("shard", "slot")
    payload_cols = [f"column_{i}" for i in range(len(docs.columns))]
    keys = xxhash64(lit(seed), by), col("doc_id"), monotonically_increasing_id()
    keyed_docs = stored(
        docs.select("*", *keys).toDF(*payload_cols, "stratum", "doc_id", "row")
    )
    n_rows = keyed_docs.count()

    ranked = with_group_rank(
        keyed_docs.drop(*payload_cols),
        n_rows,
        "stratum",
        uniform(lit(seed), "doc_id"),
        "doc_id",
        "row",
    )
    relative_rank = (col("rank") + uniform("stratum")) / col("group_size")
    sort_keys = stored(
        ranked.select(
            "row", "doc_id", relative_rank.alias("fraction"), lit(0).alias("corpus")
        )
    )
    interleaved = with_group_rank(
        sort_keys, n_rows, "corpus", col("fraction"), "doc_id", "row"
    )

    shard = expr(f"rank * {shards} DIV {max(n_rows, 1)}")
    slot = expr(f"rank - (shard * {n_rows} + {shards - 1}) DIV {shards}")
    assignments = interleaved.withColumn("shard", shard).select(
        "row", "shard", slot.alias("slot")
    )
    sharded_docs = keyed_docs.join(assignments, "row").select(
        *payload_cols, col("shard").cast("int"), "slot"
    )
    return sharded_docs.toDF(*docs.columns, "shard", "slot")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet table, partitioned by `shard` and sorted by `slot`."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
