"""A KD-tree for maximum inner product search over one shard of integer vectors."""

from __future__ import annotations

import heapq
import itertools

import numpy as np

LEAF_SIZE = 128
NO_SCORE = -(2**63) + 1

# Integer sums are exact in float64 below this limit. Above it, bounds allow for rounding error.
_EXACT_FLOAT_LIMIT = 2.0**52
_ROUNDING_TOLERANCE = 1e-9


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


class Node:
    """The minimum bounding box of a set of points, split at the median of its widest dimension."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        node_points = points[rows]
        self.rows = rows
        self.low = node_points.min(axis=0)
        self.high = node_points.max(axis=0)
        self.longest = _squared_norms(node_points).max()
        self.children = []
        if len(rows) > LEAF_SIZE:
            mid = len(rows) // 2
            order = np.argpartition(
                node_points[:, np.argmax(self.high - self.low)], mid
            )
            self.children = [
                Node(points, rows[order[:mid]]),
                Node(points, rows[order[mid:]]),
            ]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score against any point in the box.

        Uses the tighter of two bounds: the score of the best corner, and one derived from the
        distance to the box using 2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2.
        """
        corner_bound = (
            np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low
        )
        sq_norms = _squared_norms(queries) + self.longest
        sq_dist = _squared_norms(queries - queries.clip(self.low, self.high))
        return (
            np.minimum(corner_bound, (sq_norms - sq_dist) / 2)
            + _ROUNDING_TOLERANCE * sq_norms
        )


class KDTree:
    """An index of points and their ids for exact top-k search."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self._ids, self._points = ids, points
        self._root = Node(points.astype(float), np.arange(len(points)))
        self.scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` ids and scores at or above its minimum score.

        Queries traverse the tree together in best-first order. A query prunes a node once its
        current k-th score exceeds the node's bound, and never matches a point with its own id.
        Scores are padded with ``NO_SCORE`` if there are fewer than ``k`` matches.
        """
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.zeros_like(scores)
        min_scores = min_scores.copy()
        float_queries = queries.astype(float)
        fits_float = (
            max(self._root.longest, _squared_norms(float_queries).max())
            < _EXACT_FLOAT_LIMIT
        )
        exact_queries = float_queries if fits_float else queries
        tiebreaker = itertools.count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                np.arange(len(ids)),
                self._root.bounds(float_queries),
            )
        ]
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= min_scores[active]]
            if not len(active):
                continue
            for child in node.children:
                bounds = child.bounds(float_queries[active])
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )
            if node.children:
                continue
            leaf_scores = (
                exact_queries[active]
                @ self._points[node.rows].astype(exact_queries.dtype).T
            ).astype(np.int64)
            self.scored += leaf_scores.size
            leaf_scores[query_ids[active, None] == self._ids[node.rows]] = NO_SCORE
            leaf_scores[leaf_scores < min_scores[active, None]] = NO_SCORE
            has_match = leaf_scores.max(axis=1) > NO_SCORE
            active = active[has_match]
            leaf_scores = leaf_scores[has_match]
            candidate_scores = np.hstack([scores[active], leaf_scores])
            candidate_ids = np.hstack(
                [ids[active], np.broadcast_to(self._ids[node.rows], leaf_scores.shape)]
            )
            top_k = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
            scores[active] = np.take_along_axis(candidate_scores, top_k, axis=1)
            ids[active] = np.take_along_axis(candidate_ids, top_k, axis=1)
            min_scores[active] = np.maximum(min_scores[active], scores[active, -1])
        return ids, scores
