"""Tests for connected components against a breadth-first search reference."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from feedscope.operators import components
from feedscope.operators.components import connected_components
from tests.support import configured, get_final_plan, sorted_rows


def reference_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    rows, visited = [], set()
    for root in sorted(neighbours):
        if root in visited:
            continue
        members = [root]
        visited.add(root)
        for node in members:
            members += [
                neighbour for neighbour in neighbours[node] if neighbour not in visited
            ]
            visited.update(neighbours[node])
        rows += [(node, len(neighbours[node]), root, len(members)) for node in members]
    return sorted(rows)


def random_sparse_graph(num_nodes, max_edges):
    rng = random.Random(3)
    return sorted(
        {tuple(sorted(rng.sample(range(num_nodes), 2))) for _ in range(max_edges)}
    )


GRAPHS = {
    "extreme ids": ([(-(2**63), 0), (0, 2**63 - 1), (5, 6)], 2),
    "chain": ([(node, node + 1) for node in range(2_000)], 14),
    "hub": ([(0, node) for node in range(1, 2_000)], 1),
    "sparse": (random_sparse_graph(1_500, 1_000), 10),
}


@pytest.mark.parametrize(("edges", "most_passes"), GRAPHS.values(), ids=GRAPHS)
def test_components_match_reference_within_iteration_limit(
    spark, monkeypatch, edges, most_passes
):
    calls = []
    original_contracted = components.contracted
    monkeypatch.setattr(
        components,
        "contracted",
        lambda *dfs: calls.append(1) or original_contracted(*dfs),
    )
    assert sorted_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == reference_components(edges)
    assert len(calls) <= most_passes


def test_giant_component_uses_skew_join(spark):
    star_df = spark.range(1, 40_000, numPartitions=8).select(
        lit(0).cast("long").alias("a"), col("id").alias("b")
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with configured(spark, skew_join_settings):
        nodes_df = connected_components(star_df)
        assert "skew=true" in get_final_plan(nodes_df)
        assert sorted_rows(
            nodes_df.select("component", "component_size").distinct()
        ) == [(0, 40_000)]
