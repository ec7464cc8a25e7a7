"""An M-tree over integer vectors for best-first maximum inner product search.

An M-tree (Ciaccia, Patella and Zezula, 1997) requires a metric. An extra dimension gives all stored vectors the same
norm M and is 0 for queries, so distance^2 = |q|^2 + M^2 - 2 dot(q, x) and the nearest vectors score highest.
Distances are used only for pruning, with a rounding tolerance. Ranking uses exact integer scores.
"""

from __future__ import annotations

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

PAGE_ROWS = 128
FAN_OUT = 16
# Nearby queries traverse the tree in blocks of at most this size, so that a page is read once per block.
QUERY_BLOCK_ROWS = 256
# Scores that overflow 64 bits are clamped to plus or minus this value.
MAX_SCORE = 2**63 - 2
NO_SCORE = -MAX_SCORE - 1
# Below this limit, sums of products are exact in float64.
FLOAT64_EXACT_LIMIT = 2.0**52
ROUNDING_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Leaf entries are stored vectors; internal entries are routing vectors with their subtrees."""

    rows: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: tuple[Page, ...]


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T,
            0,
        )
    )


class MTree:
    """A bulk-loaded M-tree. Requires at least one vector."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_rows: int = PAGE_ROWS
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.page_rows = page_rows
        self.squares = _squared_norms(vectors.astype(np.float64))
        self.square_length = self.squares.max()
        self.points = np.column_stack(
            [vectors, np.sqrt(self.square_length - self.squares)]
        )
        self.root = self._page(np.arange(len(ids)), np.zeros(len(ids)))
        # Number of inner products computed across all searches.
        self.n_scored = 0

    def _from(self, point: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(_squared_norms(self.points[rows] - point))

    def _clusters(
        self, rows: np.ndarray, members: np.ndarray, max_clusters: int
    ) -> list[np.ndarray]:
        """Recursively bisect ``members`` along the axis between two distant pivots. Identical vectors are split too."""
        if max_clusters == 1 or len(members) <= self.page_rows:
            return [members]
        points = self.points[rows[members]]
        pivot_a = points[_squared_norms(points - points[0]).argmax()]
        pivot_b = points[_squared_norms(points - pivot_a).argmax()]
        halves = np.array_split(
            members[np.argsort(points @ (pivot_a - pivot_b), kind="stable")], 2
        )
        return [
            cluster
            for half in halves
            for cluster in self._clusters(rows, half, max_clusters // 2)
        ]

    def _page(self, rows: np.ndarray, parent_distances: np.ndarray) -> Page:
        if len(rows) <= self.page_rows:
            return Page(rows, parent_distances, np.zeros(len(rows)), ())
        routing_indices, radii, children = [], [], []
        for members in self._clusters(rows, np.arange(len(rows)), FAN_OUT):
            subtree_rows = rows[members]
            routing_indices.append(
                members[
                    self._from(
                        self.points[subtree_rows].mean(axis=0), subtree_rows
                    ).argmin()
                ]
            )
            distances = self._from(self.points[rows[routing_indices[-1]]], subtree_rows)
            radii.append(distances.max())
            children.append(self._page(subtree_rows, distances))
        return Page(
            rows[routing_indices],
            parent_distances[routing_indices],
            np.array(radii),
            tuple(children),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors for each query, excluding the query's own id.

        Ties go to the smaller id. If there are fewer than ``k`` results, the scores are padded with ``NO_SCORE``.
        """
        search = _TopKSearch(self, query_ids, queries, k)
        nearest_entries = _pairwise_distances(
            search.points, self.points[self.root.rows[:FAN_OUT]]
        ).argmin(axis=1)
        for entry in np.unique(nearest_entries):
            query_rows = np.flatnonzero(nearest_entries == entry)
            for start in range(0, len(query_rows), QUERY_BLOCK_ROWS):
                search.walk(query_rows[start : start + QUERY_BLOCK_ROWS])
        return search.best_ids, search.best_scores


class _TopKSearch:
    """Search state: each query's current top-k results, and the radius (``reach``) a better result must lie within."""

    def __init__(
        self, tree: MTree, ids: np.ndarray, vectors: np.ndarray, k: int
    ) -> None:
        self.tree = tree
        self.ids = ids
        self.vectors = vectors
        self.k = k
        self.points = np.column_stack([vectors, np.zeros(len(ids))])
        self.squares = _squared_norms(self.points)
        self.best_ids = np.zeros((len(ids), k), np.int64)
        self.best_scores = np.full((len(ids), k), NO_SCORE)
        self.reach = np.full(len(ids), np.inf)

    def walk(self, query_rows: np.ndarray) -> None:
        """Traverse the tree best first, ordering pages by their lower-bound distance to any of the given queries."""
        tie_breaker = count()
        queue = [
            (
                0.0,
                next(tie_breaker),
                self.tree.root,
                query_rows,
                np.zeros(len(query_rows)),
            )
        ]
        while queue:
            _, _, page, query_rows, dist_to_parent = heapq.heappop(queue)
            # Prune entries with the triangle inequality on stored distances before computing any new ones.
            lower_bounds = (
                np.abs(dist_to_parent[:, None] - page.parent_distances)
                - page.covering_radii
            )
            is_candidate = lower_bounds <= self.reach[query_rows, None]
            query_rows = query_rows[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(query_rows):
                continue
            if not page.children:
                self._offer(query_rows, page.rows[entries])
                continue
            distances = _pairwise_distances(
                self.tree.points[page.rows[entries]], self.points[query_rows]
            )
            for entry, dist_to_entry in zip(entries, distances, strict=True):
                child_bounds = dist_to_entry - page.covering_radii[entry]
                if (in_radius := child_bounds <= self.reach[query_rows]).any():
                    child_state = (
                        page.children[entry],
                        query_rows[in_radius],
                        dist_to_entry[in_radius],
                    )
                    heapq.heappush(
                        queue, (child_bounds.min(), next(tie_breaker), *child_state)
                    )

    def _scores(self, query_rows: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.tree.n_scored += len(query_rows) * len(rows)
        if (
            self.squares[query_rows].max() * self.tree.squares[rows].max()
            < FLOAT64_EXACT_LIMIT**2
        ):
            return (self.points[query_rows] @ self.tree.points[rows].T).astype(np.int64)
        exact_scores = (
            self.vectors[query_rows].astype(object)
            @ self.tree.vectors[rows].astype(object).T
        )
        return exact_scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)

    def _offer(self, query_rows: np.ndarray, rows: np.ndarray) -> None:
        """Merge a leaf's vectors into each query's top-k results and update its search radius."""
        scores = self._scores(query_rows, rows)
        ids = self.tree.ids[rows]
        worst_scores = self.best_scores[query_rows, -1:]
        worst_ids = self.best_ids[query_rows, -1:]
        is_better = (scores > worst_scores) | (
            (scores == worst_scores) & (ids < worst_ids)
        )
        query_indices, vector_indices = np.nonzero(
            is_better & (ids != self.ids[query_rows, None])
        )
        updated_rows = query_rows[np.unique(query_indices)]
        all_query_rows = np.concatenate(
            [np.repeat(updated_rows, self.k), query_rows[query_indices]]
        )
        all_scores = np.concatenate(
            [
                self.best_scores[updated_rows].ravel(),
                scores[query_indices, vector_indices],
            ]
        )
        all_ids = np.concatenate(
            [self.best_ids[updated_rows].ravel(), ids[vector_indices]]
        )
        order = np.lexsort((all_ids, -all_scores, all_query_rows))
        top_k = order[
            np.searchsorted(all_query_rows[order], updated_rows)[:, None]
            + np.arange(self.k)
        ]
        self.best_scores[updated_rows], self.best_ids[updated_rows] = (
            all_scores[top_k],
            all_ids[top_k],
        )
        square_sums = self.squares[updated_rows] + self.tree.square_length
        kth_scores = self.best_scores[updated_rows, -1]
        radii = np.sqrt(
            np.maximum(square_sums - 2.0 * kth_scores, 0)
        ) + ROUNDING_TOLERANCE * np.sqrt(square_sums)
        self.reach[updated_rows] = np.where(kth_scores > -MAX_SCORE, radii, np.inf)
