"""Branch-and-bound maximum inner product search over a ball tree (Ram and Gray, 2012)."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

from rotorlake.llm import arrays

NO_SCORE = -np.iinfo(np.int64).max

# Integers up to the limit are exact in float64. The relative tolerance pads bounds for rounding.
_EXACT_DOUBLE_LIMIT = 2.0**52
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    """A tree node bounding the given matrix `rows`, with its two children, if any, in `halves`."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple["Ball", ...]


def build(
    vectors: np.ndarray, leaf_rows: int, indices: np.ndarray | None = None
) -> Ball:
    """Build a ball tree, splitting at the median along the axis between two distant pivots.

    Median splits keep the tree balanced even when vectors are identical.
    """
    indices = np.arange(len(vectors)) if indices is None else indices
    points = vectors[indices].astype(np.float64)
    centre = points.mean(axis=0)
    distances = np.linalg.norm(points - centre, axis=1)
    radius = distances.max() + _ROUNDING_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(indices) <= leaf_rows:
        return Ball(indices, centre, radius, ())
    left_pivot = points[distances.argmax()]
    right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
    halves = np.array_split(indices[np.argsort(points @ (right_pivot - left_pivot))], 2)
    return Ball(
        indices,
        centre,
        radius,
        tuple(build(vectors, leaf_rows, half) for half in halves),
    )


class TopKSearch:
    """Top-k inner product search for a batch of integer queries, breaking ties by smallest ID.

    `floors` holds a lower bound on each query's k-th best score, raised as better candidates are
    found. `n_scored` counts the inner products computed after pruning.
    """

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, lower_bounds: np.ndarray, k: int
    ) -> None:
        self._ids = ids
        self._queries = queries
        self._k = k
        self._doubles = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._doubles, axis=1)
        self.floors = lower_bounds.copy()
        self.n_scored = 0
        self.best_scores = np.full((len(ids), k), NO_SCORE)
        self.best_ids = np.zeros((len(ids), k), np.int64)

    def visit(self, tree: Ball, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search best-first, pruning nodes whose upper bound is below a query's lower bound."""
        heap, tiebreaker = [], count()

        def push(node: Ball, active_idx: np.ndarray) -> None:
            upper_bounds = (
                self._doubles[active_idx] @ node.centre
                + self._norms[active_idx] * node.radius
            )
            heapq.heappush(
                heap,
                (-upper_bounds.max(), next(tiebreaker), node, active_idx, upper_bounds),
            )

        push(tree, np.arange(len(self._ids)))
        while heap:
            _, _, node, active_idx, upper_bounds = heapq.heappop(heap)
            active_idx = active_idx[upper_bounds >= self.floors[active_idx]]
            if not len(active_idx):
                continue
            for child in node.halves:
                push(child, active_idx)
            if not node.halves:
                self._admit(
                    active_idx,
                    ids[node.rows],
                    self._scores(active_idx, vectors[node.rows]),
                )

    def _scores(self, active_idx: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        self.n_scored += len(active_idx) * len(vectors)
        float_vectors = vectors.astype(np.float64)
        if (
            self._norms[active_idx].max() * np.linalg.norm(float_vectors, axis=1).max()
            < _EXACT_DOUBLE_LIMIT
        ):
            return (self._doubles[active_idx] @ float_vectors.T).astype(np.int64)
        return self._queries[active_idx] @ vectors.T

    def _admit(
        self, active_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self._k
        is_not_self = ids != self._ids[active_idx, None]
        row_idx, col_idx = np.nonzero(
            is_not_self & (scores >= self.floors[active_idx, None])
        )
        updated_idx = np.unique(active_idx[row_idx])
        query_idx = np.concatenate([np.repeat(updated_idx, k), active_idx[row_idx]])
        scores = np.concatenate(
            [self.best_scores[updated_idx].ravel(), scores[row_idx, col_idx]]
        )
        ids = np.concatenate([self.best_ids[updated_idx].ravel(), ids[col_idx]])
        order = np.lexsort((ids, -scores, query_idx))
        top_k_idx = order[arrays.run_starts(query_idx[order])[:, None] + np.arange(k)]
        self.best_scores[updated_idx], self.best_ids[updated_idx] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )
        self.floors[updated_idx] = np.maximum(
            self.floors[updated_idx], scores[top_k_idx[:, -1]]
        )
