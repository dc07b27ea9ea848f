"""Ball tree for branch-and-bound maximum inner-product search over one shard of integer vectors.

For a query q, scores within a ball are at most dot(q, centre) + norm(q) * radius (Ram and Gray,
"Maximum Inner-Product Search Using Cone Trees", 2012). Queries traverse the tree in batches so
that bounds and scores can be computed as matrix products.
"""

import heapq
from dataclasses import dataclass

import numpy as np

# Sentinel score for an unfilled result slot.
NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class BallTree:
    """Array-backed ball tree. Children 2i + 1 and 2i + 2 each hold half of node i's vectors."""

    ids: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> "BallTree":
        """Build a tree, splitting each ball at the median along an axis between distant vectors."""
        n_leaves = 1 << (max(1, len(ids) // leaf_rows).bit_length() - 1)
        order = np.argsort(ids)
        spans = [(0, len(ids))]
        centres = []
        radii = []
        for node in range(2 * n_leaves - 1):
            low, high = spans[node]
            points = vectors[order[low:high]].astype(float)
            centres.append(points.mean(axis=0))
            distances = np.linalg.norm(points - centres[-1], axis=1)
            radii.append(distances.max())
            if node < n_leaves - 1:
                pivot = points[distances.argmax()]
                axis = pivot - points[np.linalg.norm(points - pivot, axis=1).argmax()]
                order[low:high] = order[low:high][
                    np.argsort(points @ axis, kind="stable")
                ]
                spans += _bisect_range(low, high)
        return cls(ids[order], vectors[order], np.array(centres), np.array(radii))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> "Best":
        """Find each query's top ``k`` vectors that meet its minimum score, excluding self-matches.

        Nodes are visited best-first by upper bound. A query skips any node whose bound is below
        its minimum score or its current k-th best score.
        """
        top_k = Best(min_scores, k)
        float_queries = queries.astype(float)
        query_norms = np.linalg.norm(float_queries, axis=1)
        max_vector_norm = np.linalg.norm(self.vectors.astype(float), axis=1).max()
        if query_norms.max() * max_vector_norm >= 2.0**63:
            raise OverflowError("the vectors are too long for scores of 64 bits")
        # Floating-point products are much faster, and exact as long as every sum is below 2^53.
        scoring_queries = (
            float_queries if query_norms.max() * max_vector_norm < 2.0**52 else queries
        )
        frontier: list[tuple] = []

        def push(node: int, span: tuple[int, int], active: np.ndarray) -> None:
            radius = self.radii[node] + 1e-9 * max_vector_norm
            bounds = (
                float_queries[active] @ self.centres[node]
                + query_norms[active] * radius
            )
            heapq.heappush(frontier, (-bounds.max(), node, span, active, bounds))

        push(0, (0, len(self.ids)), np.arange(len(queries)))
        while frontier:
            _, node, (low, high), active, bounds = heapq.heappop(frontier)
            active = active[bounds >= top_k.floors[active]]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.radii):
                for child, span in enumerate(
                    _bisect_range(low, high), start=2 * node + 1
                ):
                    push(child, span, active)
            else:
                scores = (scoring_queries[active] @ self.vectors[low:high].T).astype(
                    np.int64
                )
                scores[query_ids[active, None] == self.ids[low:high]] = NO_SCORE
                top_k.offer(active, self.ids[low:high], scores)
        return top_k


class Best:
    """Running top-k ``ids`` and ``scores`` for each query, with ties broken by smallest id."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.n_scored = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.n_scored += scores.size
        has_candidate = scores.max(axis=1) >= self.floors[query_indices]
        query_indices = query_indices[has_candidate]
        scores = scores[has_candidate]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_indices = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)
        self.scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )


def _bisect_range(low: int, high: int) -> list[tuple[int, int]]:
    return [(low, (low + high) // 2), ((low + high) // 2, high)]
