"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from feedscope.execution import materialize_and_clean_up, write_through


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of an undirected graph with its `degree`, `component` and `component_size`.

    `edges` contains each edge once, in columns `a` and `b`. A component's ID is its minimum node ID.

    Each iteration groups nearby nodes and contracts the graph to the edges between groups. This removes a
    constant fraction of nodes in expectation, so even a long chain takes a logarithmic number of iterations.
    Randomness affects only the iteration count, never the result.

    Adjacency lists are never collected. High-degree nodes and giant components only go through partial aggregates
    and joins with both sides read from tables, the plan shape that AQE's skew join handling can split.
    """
    nodes = materialize_and_clean_up(lambda: _contract_graph(edges))
    components = nodes.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return nodes.join(write_through(components), "group").drop("group")


def assign_contraction_groups(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node to its lowest-hash neighbour, or to that node's lowest-hash neighbour if it hashes lower.

    The second hop puts all nodes around a hub in the same `group`, regardless of the hub's hash.
    """

    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    first_hops = write_through(
        edges.select(inline(array(*directed_edges)))
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            min_by("other", hash_node("other")).alias("first"),
        )
    )
    second_hops = first_hops.select(
        col("node").alias("first"), col("first").alias("second")
    )
    group = when(hash_node("second") < hash_node("first"), col("second")).otherwise(
        col("first")
    )
    return first_hops.join(second_hops, "first").select(
        "node", "degree", group.alias("group")
    )


def contracted(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """The distinct links between different groups."""
    for endpoint in ("a", "b"):
        edges = edges.join(
            groups.select(
                col("node").alias(endpoint), col("group").alias(f"group_{endpoint}")
            ),
            endpoint,
        )
    return (
        edges.filter(col("group_a") != col("group_b"))
        .select(
            least("group_a", "group_b").alias("a"),
            greatest("group_a", "group_b").alias("b"),
        )
        .distinct()
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Contract the graph until no edges remain, and return each `node` with its `degree` and final `group`."""
    edges = write_through(edges.select("a", "b"))
    assignments = []
    for seed in count():
        assignments.append(write_through(assign_contraction_groups(edges, seed)))
        edges = write_through(contracted(edges, assignments[-1]))
        if edges.isEmpty():
            break

    # Join in reverse order so the smaller, later iterations come first and the full node list is joined only once.
    nodes = assignments.pop()
    while assignments:
        final_groups = nodes.select(
            col("node").alias("group"), col("group").alias("final_group")
        )
        joined = assignments.pop().join(final_groups, "group", "left")
        nodes = joined.select(
            "node", "degree", coalesce("final_group", "group").alias("group")
        )
    return nodes
