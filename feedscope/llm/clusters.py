"""Near-duplicate clustering using connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from feedscope.llm.arrays import union_components
from feedscope.llm.dataflow import Batches, Columns, map_partitions, stored
from feedscope.operators.components import contracted, assign_contraction_groups

LINKS_PER_TASK = 500_000


def find_clusters(edges_df: DataFrame, seed: int = 0) -> DataFrame:
    """Label each `node` in the (`a`, `b`) edge list with a `cluster` ID for its connected component.

    Each iteration uses joins to contract the graph by a constant factor, until at most `LINKS_PER_TASK` edges remain.
    A single task then runs union-find on the rest, which avoids many small iterations.
    """
    edges_df = stored(edges_df)
    if edges_df.count() <= LINKS_PER_TASK:
        return stored(
            map_partitions(edges_df.coalesce(1), _union_find, "node long, cluster long")
        )
    groups_df = stored(assign_contraction_groups(edges_df, seed))
    group_clusters_df = find_clusters(
        contracted(edges_df, groups_df), seed + 1
    ).withColumnRenamed("node", "group")
    return stored(
        groups_df.join(group_clusters_df, "group", "left").select(
            "node", coalesce("cluster", "group").alias("cluster")
        )
    )


def _union_find(batches: Batches) -> Iterator[Columns]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        nodes, endpoint_indices = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        labels = np.arange(len(nodes))
        union_components(labels, *endpoint_indices.reshape(2, -1))
        yield {"node": nodes, "cluster": nodes[labels]}
