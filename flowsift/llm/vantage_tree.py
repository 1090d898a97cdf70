"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search over one shard.

Vectors are compared by cosine similarity. The chord distance between unit vectors is a metric that
gives the same ranking, so the triangle inequality can be used to prune subtrees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Well above the rounding error of cosines and chord distances, so rounding cannot affect results.
_COSINE_TOLERANCE = 1e-12
_CHORD_TOLERANCE = 1e-6
_VANTAGE_TRIALS = 8
_MATRIX_CELLS = 2**21
# Below this relaxation, the speedup is too small to justify any loss of recall.
_MIN_RELAXATION = 1.1


@dataclass(frozen=True)
class Vectors:
    """Finite, non-zero vectors with their ids."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> Vectors:
        """Build from raw vectors, computing their norms and unit directions.

        Rescaling by powers of two preserves cosines and avoids overflow or underflow when squaring.
        """
        values = values.astype(np.float64)
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((values * values).sum(axis=1))
        return cls(ids, values, norms, values / norms[:, None])


@dataclass(frozen=True)
class _SplitNode:
    vantage: np.ndarray
    radius: float
    inside: _SplitNode | int
    outside: _SplitNode | int


class VantageTree:
    """Splits at the median distance from a vantage point, down to leaves of `leaf_size` vectors."""

    def __init__(self, points: Vectors, leaf_size: int):
        self._points, self._leaf_size = points, leaf_size
        self._leaves: list[np.ndarray] = []
        self._root = self._build(np.arange(len(points.ids)))

    def search(self, queries: Vectors, k: int, relaxation: float) -> TopKNeighbors:
        """Return each query's `k` nearest neighbours, excluding points with the query's own id.

        A subtree is pruned if its distance lower bound times `relaxation` exceeds the query's
        current k-th best distance. A relaxation of 1 gives an exact search. Each query scans its
        own leaf first.
        """
        top_k = TopKNeighbors(queries, self._points, k)
        all_queries = np.arange(len(queries.ids))
        first_leaf = np.empty(len(all_queries), int)

        def descend(node: _SplitNode | int, query_idx: np.ndarray) -> None:
            if isinstance(node, int):
                first_leaf[query_idx] = node
                top_k.offer(query_idx, self._leaves[node])
            elif len(query_idx):
                is_inside = (
                    _chord_distances(queries.directions[query_idx] @ node.vantage)
                    <= node.radius
                )
                descend(node.inside, query_idx[is_inside])
                descend(node.outside, query_idx[~is_inside])

        def visit(
            node: _SplitNode | int, query_idx: np.ndarray, lower_bounds: np.ndarray
        ) -> None:
            in_range = (lower_bounds - _CHORD_TOLERANCE) * relaxation <= top_k.reach(
                query_idx
            )
            query_idx = query_idx[in_range]
            lower_bounds = lower_bounds[in_range]
            if isinstance(node, int):
                top_k.offer(
                    query_idx[first_leaf[query_idx] != node], self._leaves[node]
                )
            elif len(query_idx):
                margins = (
                    _chord_distances(queries.directions[query_idx] @ node.vantage)
                    - node.radius
                )
                visit(node.inside, query_idx, np.maximum(lower_bounds, margins))
                visit(node.outside, query_idx, np.maximum(lower_bounds, -margins))

        descend(self._root, all_queries)
        visit(self._root, all_queries, np.zeros(len(all_queries)))
        return top_k

    def safe_relaxation(
        self, probes: Vectors, k: int, max_relaxation: float, min_recall: float
    ) -> float:
        """Return a relaxation factor that achieves `min_recall` on the probe queries.

        Tries `max_relaxation`, then its successive square roots, and falls back to 1. Recall is
        measured against brute force, and a tie with the k-th true neighbour counts as a hit.
        """
        if max_relaxation == 1 or not min_recall:
            return max_relaxation
        ground_truth = TopKNeighbors(probes, self._points, k)
        ground_truth.offer(np.arange(len(probes.ids)), np.arange(len(self._points.ids)))
        relaxation = max_relaxation
        thresholds = ground_truth.scores[:, -1:]
        while (
            self.search(probes, k, relaxation).scores >= thresholds
        ).mean() < min_recall:
            relaxation **= 0.5
            if relaxation < _MIN_RELAXATION:
                return 1.0
        return relaxation

    def _build(self, point_idx: np.ndarray) -> _SplitNode | int:
        if len(point_idx) <= self._leaf_size:
            self._leaves.append(point_idx)
            return len(self._leaves) - 1
        # Pick the candidate vantage point with the highest distance variance, as it prunes best.
        directions = self._points.directions[point_idx]
        candidates = directions[
            np.linspace(0, len(point_idx) - 1, _VANTAGE_TRIALS).astype(int)
        ]
        distances = _chord_distances(candidates @ directions.T)
        best = distances.var(axis=1).argmax()
        near, far = np.array_split(np.argsort(distances[best], kind="stable"), 2)
        radius = (distances[best, near[-1]] + distances[best, far[0]]) / 2
        return _SplitNode(
            candidates[best],
            radius,
            self._build(point_idx[near]),
            self._build(point_idx[far]),
        )


class TopKNeighbors:
    """Running top-k `ids` and `scores` per query, best first; -inf marks an empty slot."""

    def __init__(self, queries: Vectors, points: Vectors, k: int):
        self._queries = queries
        self._points = points
        self._k = k
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.comparisons = 0

    def reach(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's search radius: its k-th best distance, or inf until k are found."""
        kth_scores = self.scores[query_idx, -1]
        return np.where(np.isfinite(kth_scores), _chord_distances(kth_scores), np.inf)

    def offer(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        """Score the given queries against the given points and update their top k."""
        step = max(1, _MATRIX_CELLS // len(point_idx))
        for start in range(0, len(query_idx), step):
            self._shortlist(query_idx[start : start + step], point_idx)

    def _shortlist(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        queries, points = self._queries, self._points
        self.comparisons += len(query_idx) * len(point_idx)
        approx_scores = queries.directions[query_idx] @ points.directions[point_idx].T
        approx_scores[queries.ids[query_idx, None] == points.ids[point_idx]] = -np.inf
        thresholds = self.scores[query_idx, -1]
        if len(point_idx) > self._k and (unfilled := np.isinf(thresholds)).any():
            thresholds[unfilled] = np.partition(
                approx_scores[unfilled], -self._k, axis=1
            )[:, -self._k]
        i, j = np.nonzero(approx_scores > thresholds[:, None] - _COSINE_TOLERANCE)
        step = max(1, _MATRIX_CELLS // points.values.shape[1])
        for start in range(0, len(i), step):
            self._merge(
                query_idx[i[start : start + step]], point_idx[j[start : start + step]]
            )

    def _merge(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        """Rescore candidate pairs and merge them into the top k.

        Unlike a matrix product, scoring each pair separately gives duplicate vectors equal scores.
        """
        queries = self._queries
        points = self._points
        k = self._k
        dots = (queries.values[query_idx] * points.values[point_idx]).sum(axis=1)
        cosines = dots / (queries.norms[query_idx] * points.norms[point_idx])
        updated = np.unique(query_idx)
        query_keys = np.concatenate([np.repeat(updated, k), query_idx])
        scores = np.concatenate([self.scores[updated].reshape(-1), cosines])
        ids = np.concatenate([self.ids[updated].reshape(-1), points.ids[point_idx]])
        order = np.lexsort((ids, -scores, query_keys))
        best = order[
            np.searchsorted(query_keys[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[best], ids[best]


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
