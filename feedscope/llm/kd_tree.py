"""Per-shard KD-tree for batched maximum inner product search.

The tree is complete and uses heap indexing: node 1 is the root, and node i has children 2i and 2i + 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Bounds use doubles because the score of a bounding box corner can overflow even when no point's score does.
# This tolerance covers their rounding error.
_SLACK = 1e-9


class KdTree(NamedTuple):
    """Points and their ids in leaf order, with the `low` and `high` corners of each node's minimum bounding box."""

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KdTree:
        """Build a tree by splitting each node at the median of its widest dimension.

        Each leaf holds at most `leaf_size` points. `leaf_size` must be at least 2.
        """
        n_leaves = 1 << ((len(ids) - 1) // leaf_size).bit_length()
        order = np.arange(len(ids))
        low, high = np.zeros((2, 2 * n_leaves, points.shape[1]), np.int64)
        for node in range(1, 2 * n_leaves):
            level_size = 1 << (node.bit_length() - 1)
            start, middle, end = (
                (2 * (node - level_size) + step) * len(ids) // (2 * level_size)
                for step in range(3)
            )
            node_points = points[order[start:end]]
            low[node], high[node] = node_points.min(0), node_points.max(0)
            if node < n_leaves:
                split_values = node_points[:, np.argmax(high[node] - low[node])]
                order[start:end] = order[start:end][
                    np.argpartition(split_values, middle - start)
                ]
        return cls(ids[order], points[order], low, high)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top `k` scores at or above its minimum, their ids, and the total leaves scanned.

        Uses best-first branch and bound: at each step, every query expands the node in its frontier with the highest
        upper bound. A query finishes when no bound reaches its k-th best score, initialized from `min_scores`.
        Unfilled result slots hold `NO_SCORE`.
        """
        n_leaves = len(self.low) // 2
        leaf_offsets = np.arange(n_leaves + 1) * len(self.ids) // n_leaves
        indices = leaf_offsets[:-1, None] + np.arange(np.diff(leaf_offsets).max())
        is_padding = indices >= leaf_offsets[1:, None]
        leaf_ids = self.ids.take(indices, mode="clip")
        leaf_points = self.points.take(indices, 0, mode="clip")

        best_scores = np.full((len(queries), k), NO_SCORE)
        best_ids = np.zeros((len(queries), k), np.int64)
        frontier = np.full((len(queries), 2 * n_leaves), -np.inf)
        frontier[:, 1] = np.inf
        active = np.arange(len(queries))
        kth_scores = min_scores.copy()
        n_scanned = 0
        while len(active):
            nodes = frontier[active].argmax(1)
            can_improve = frontier[active, nodes] >= kth_scores[active]
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = -np.inf

            rows = active[nodes < n_leaves]
            parents = nodes[nodes < n_leaves]
            for children in (2 * parents, 2 * parents + 1):
                frontier[rows, children] = self._bounds(queries[rows], children)

            rows = active[nodes >= n_leaves]
            leaf = nodes[nodes >= n_leaves] - n_leaves
            n_scanned += len(rows)
            scores = np.einsum("qpd,qd->qp", leaf_points[leaf], queries[rows])
            scores[
                is_padding[leaf]
                | (leaf_ids[leaf] == query_ids[rows, None])
                | (scores < kth_scores[rows, None])
            ] = NO_SCORE
            has_hits = (scores > NO_SCORE).any(1)
            rows = rows[has_hits]
            scores = np.hstack([best_scores[rows], scores[has_hits]])
            ids = np.hstack([best_ids[rows], leaf_ids[leaf[has_hits]]])
            top_k = np.lexsort((ids, ~scores))[:, :k]
            best_scores[rows], best_ids[rows] = np.take_along_axis(
                scores, top_k, 1
            ), np.take_along_axis(ids, top_k, 1)
            kth_scores[rows] = np.maximum(kth_scores[rows], best_scores[rows, -1])
        return best_scores, best_ids, n_scanned

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each node's scores, using the bounding box corner furthest along the query."""
        terms = np.where(
            queries > 0, self.high[nodes], self.low[nodes]
        ) * queries.astype(float)
        return terms.sum(1) + _SLACK * np.abs(terms).sum(1)
