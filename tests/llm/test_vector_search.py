"""Test KD-tree search against brute-force k-nearest-neighbor search."""

import math

import numpy as np

from feedscope.llm.kd_tree import NO_SCORE, KdTree
from feedscope.llm.vector_search import build_forest, quantize_embeddings, search_top_k

SCHEMA = "vec_id long, embedding array<double>, score string"


def brute_force_knn(rows, k):
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    expected = []
    for query_id, query in {(i, tuple(v)) for i, v in vectors if i % 10 == 0}:
        scored = [
            (-sum(a * b for a, b in zip(query, v, strict=False)), i)
            for i, v in vectors
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(expected)


def search(spark, rows, k, **options):
    vectors = quantize_embeddings(
        spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    )
    result_df = search_top_k(
        build_forest(vectors, **options),
        vectors.filter("vec_id % 10 = 0"),
        k,
        block_rows=16,
    )
    return sorted(map(tuple, result_df.collect()))


def test_many_shards_with_ties_duplicates_and_invalid_rows(spark):
    rng = np.random.default_rng(0)
    rows = [
        (i, [0.5, -1.0, 2.0] if i % 3 == 0 else (rng.integers(-4, 5, 3) / 3).tolist())
        for i in range(-20, 380)
    ]
    rows += [
        rows[20],
        (0, [1.0, 1.0, 1.0]),
        (400, [0.0, 0.0, 0.0]),
        (410, []),
        (420, [2.0]),
        (430, [2e6, -2e6, 0.1]),
    ]
    invalid_rows = [
        (500, None),
        (510, [1.0, None]),
        (520, [math.nan]),
        (530, [-math.inf]),
        (540, [1e30]),
        (None, [9.0]),
    ]
    assert search(
        spark, rows + invalid_rows, 7, shard_rows=22, leaf_size=3
    ) == brute_force_knn(rows, 7)


def test_fewer_candidates_than_k(spark):
    rows = [(0, [1.0]), (1, [-1.0]), (2, [-1.0])]
    assert search(spark, rows, 10) == brute_force_knn(rows, 10)


def test_empty_table(spark):
    assert search(spark, [], 10) == []


def test_bounding_boxes_and_score_lower_bounds_prune_leaves():
    rng = np.random.default_rng(1)
    points = rng.integers(-999, 999, (4096, 3))
    queries = rng.integers(-999, 999, (50, 3))
    ids = np.full(50, -1)
    tree = KdTree.build(np.arange(4096), points, 16)
    scores, _, leaves_scanned = tree.search(ids, queries, np.full(50, NO_SCORE), 5)
    assert (scores == -np.sort(-queries @ points.T)[:, :5]).all()
    assert leaves_scanned < 0.03 * 50 * 256
    assert tree.search(ids, queries, scores[:, 0], 5)[2] < leaves_scanned
