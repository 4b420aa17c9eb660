"""Exact top-k inner product search over sharded vectors, with one KD-tree per shard."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    nvl,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from feedscope.llm.arrays import parent_indices, concat_ranges, from_list_array
from feedscope.llm.dataflow import Batches, Columns, map_blocks, map_partitions, stored
from feedscope.llm.kd_tree import NO_SCORE, KdTree

_TREE_SCHEMA = "shard int, " + ", ".join(
    f"{field} array<long>" for field in KdTree._fields
)
_QUERY_KEY = ("query_id", "version")
_HIT_SCHEMA = "query_id long, version long, vec_id long, score long"
# The total number of shards searched per query grows by this factor in each round (wave).
_WAVE_GROWTH = 16


class Forest(NamedTuple):
    """A vector index stored as a table with one KD-tree per shard."""

    trees: DataFrame
    shards: int
    dimensions: int


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and each `embedding` quantized to an integer `vector` of floor(scale * x), so score ties are exact.

    Rows are dropped if the id or embedding is null, a component is null or non-finite, or the squared norm
    would overflow 64 bits. Other columns are ignored.
    """

    def apply_scale(component: Column) -> Column:
        return component.cast("double") * scale

    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + apply_scale(x) * apply_scale(x)
    )
    # This also drops invalid components: a null makes the comparison null, and Spark orders NaN above every number.
    valid_embeddings = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < 9.2e18)
    )
    vector = transform("embedding", lambda x: floor(apply_scale(x)))
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_forest(
    vectors: DataFrame, *, shard_rows: int = 8192, leaf_size: int = 64
) -> Forest:
    """Partition the output of `quantize_embeddings` round-robin into shards, then build and store a KD-tree for each."""
    if leaf_size < 2:
        raise ValueError("leaf_size must be 2 or more")
    n_rows, dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
    n_shards, dimensions = max(ceil(n_rows / shard_rows), 1), dimensions or 1

    def build_tree(batches: Batches) -> Iterator[Columns]:
        if batches := list(batches):
            rows = pa.concat_batches(batches)
            tree = KdTree.build(
                rows["vec_id"].to_numpy(),
                _to_matrix(rows["vector"], dimensions),
                leaf_size,
            )
            yield {
                "shard": rows["shard"][:1],
                **{name: [values.ravel()] for name, values in tree._asdict().items()},
            }

    partitioned = vectors.repartition(n_shards).select(
        "vec_id", "vector", spark_partition_id().alias("shard")
    )
    return Forest(
        stored(map_partitions(partitioned, build_tree, _TREE_SCHEMA)),
        n_shards,
        dimensions,
    )


def search_top_k(
    forest: Forest, queries: DataFrame, k: int = 10, *, block_rows: int = 256
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    `queries` is the output of `quantize_embeddings`. They are sent to the shards in blocks over several rounds:
    one shard first, then progressively more. Each round uses the k-th best score so far as a threshold, which
    prunes bounding boxes and limits the round's hits to a small multiple of k per query, regardless of the number
    of shards. Pruning is effective up to about a dozen intrinsic dimensions; beyond that most leaves are scanned,
    but the result is still exact.

    Ties are broken by ascending `vec_id`, and a query never matches rows with its own id. Queries are deduplicated,
    but candidates are not. Different queries with the same id are ranked separately. Vectors of different lengths
    are compared as if zero-padded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    keyed_queries = queries.select(
        col("vec_id").alias("query_id"), xxhash64("vector").alias("version"), "vector"
    )
    queries = stored(keyed_queries.distinct())
    block_id = pmod(
        xxhash64(*_QUERY_KEY), lit(max(ceil(queries.count() / block_rows), 1))
    ).alias("block")
    search = partial(_search_shards, k=k, dimensions=forest.dimensions)
    rank = row_number().over(
        Window.partitionBy(*_QUERY_KEY).orderBy(desc("score"), "vec_id")
    )

    n_searched, top_k = 0, None
    queries_with_threshold = queries.withColumn("floor", lit(NO_SCORE))
    while n_searched < forest.shards:
        round_end = min(max(n_searched * _WAVE_GROWTH, 1), forest.shards)
        blocks = queries_with_threshold.groupBy(block_id).agg(
            collect_list(struct(*_QUERY_KEY, "vector", "floor")).alias("queries")
        )
        exploded = blocks.withColumn(
            "step", explode(sequence(lit(n_searched), lit(round_end - 1)))
        )
        visits = exploded.select(
            ((col("block") + col("step")) % forest.shards).cast("int").alias("shard"),
            "queries",
        )
        visits, trees = (
            df.repartition(forest.shards, "shard") for df in (visits, forest.trees)
        )
        hits = map_blocks(
            visits.join(trees.hint("merge"), "shard"), search, _HIT_SCHEMA
        )
        hits = hits if top_k is None else hits.unionByName(top_k.drop("rank"))
        top_k = stored(hits.withColumn("rank", rank).filter(col("rank") <= k))
        n_searched = round_end
        thresholds = top_k.filter(col("rank") == k).select(
            *_QUERY_KEY, col("score").alias("floor")
        )
        queries_with_threshold = queries.join(
            thresholds, list(_QUERY_KEY), "left"
        ).withColumn("floor", nvl("floor", lit(NO_SCORE)))
    return top_k.select("query_id", "rank", "vec_id", "score")


def _search_shards(
    visits: pa.RecordBatch, k: int, dimensions: int
) -> Iterator[Columns]:
    for visit in visits.to_struct_array():
        ids, *matrices = (visit[name].values.to_numpy() for name in KdTree._fields)
        tree = KdTree(ids, *(values.reshape(-1, dimensions) for values in matrices))
        query_ids, versions, vectors, thresholds = visit["queries"].values.flatten()
        scores, match_ids, _ = tree.search(
            query_ids.to_numpy(),
            _to_matrix(vectors, dimensions),
            thresholds.to_numpy(),
            k,
        )
        rows, cols = np.nonzero(scores > NO_SCORE)
        yield {
            "query_id": query_ids.take(rows),
            "version": versions.take(rows),
            "vec_id": match_ids[rows, cols],
            "score": scores[rows, cols],
        }


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    offsets, values = from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max())), np.int64)
    matrix[parent_indices(offsets), concat_ranges(0, lengths)] = values.to_numpy()
    return matrix[:, :dimensions]
