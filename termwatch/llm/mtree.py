"""An M-tree index over one shard of integer vectors (Ciaccia, Patella and Zezula, 1997).

Inner product is not a metric, so maximum inner product search is reduced to nearest neighbor
search. Each vector gets an extra coordinate that pads its norm to the maximum, and queries get 0
in that coordinate. The squared distance is then ``|q|² + max_norm² - 2 q·x``, so the nearest
vectors have the highest scores and the triangle inequality can be used for pruning.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from termwatch.llm.arrays import find_run_offsets

# Tolerance for rounding error in distances, which only guide the search. Scores are exact.
_ROUNDING_TOLERANCE = 1e-6
_MAX_SQUARED_NORM = 2.0**62
_MAX_EXACT_DOUBLE = 2.0**53
_NO_SCORE = -np.iinfo(np.int64).max
_CELLS_AT_ONCE = 1 << 20


class Page(NamedTuple):
    """A tree node. ``targets`` holds vector ids in a leaf, and child page indices otherwise.

    Each entry has a vector, the covering radius of its subtree, and its distance to the parent
    routing entry.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class SearchResult(NamedTuple):
    """Matches ordered by query index and then rank, plus the number of scores computed."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    computed: int


class MTree(NamedTuple):
    """An M-tree stored as a list of pages (root last) and the maximum squared vector norm."""

    pages: list[Page]
    longest_squared: float

    @classmethod
    def bulk_load(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
        """Build the tree by clustering the vectors top-down until each cluster fits in a page."""
        squared_norms = _compute_squared_norms(vectors)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages = []

        def distances_to(members: np.ndarray, point: np.ndarray) -> np.ndarray:
            return np.linalg.norm(points[members] - point, axis=1)

        def build_subtree(members: np.ndarray, parent: int) -> int:
            is_leaf = len(members) <= page_size
            entries, targets, radii = members, ids[members], np.zeros(len(members))
            if not is_leaf:
                clusters = _cluster_by_pivots(
                    points, members, min(page_size, 2 * len(members) // page_size)
                )
                entries = [
                    c[distances_to(c, points[c].mean(axis=0)).argmin()]
                    for c in clusters
                ]
                radii = np.array(
                    [
                        distances_to(c, points[e]).max()
                        for c, e in zip(clusters, entries)
                    ]
                )
                targets = np.array(
                    [build_subtree(c, entry) for c, entry in zip(clusters, entries)]
                )
            parent_distances = distances_to(entries, points[parent])
            pages.append(
                Page(is_leaf, targets, vectors[entries], radii, parent_distances)
            )
            return len(pages) - 1

        build_subtree(np.argsort(ids, kind="stable"), parent=0)
        return cls(pages, squared_norms.max())

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> Iterator[SearchResult]:
        """Each query's ``k`` highest inner products, ties to the smaller id, in bounded portions.

        ``queries`` has a vector in each row, and ``skipped_ids`` the id that each must not find.
        """
        k = min(k, sum(len(page.targets) for page in self.pages if page.is_leaf))
        cells_per_query = max(
            k, len(self.pages), *(len(page.targets) for page in self.pages)
        )
        batch_size = max(_CELLS_AT_ONCE // cells_per_query, 1)
        for start in range(0, len(queries), batch_size):
            batch_slice = slice(start, start + batch_size)
            batch_excluded_ids = (
                None if excluded_ids is None else excluded_ids[batch_slice]
            )
            result = _BatchSearch(
                self, queries[batch_slice], k, batch_excluded_ids
            ).run()
            yield result._replace(queries=result.queries + start)


class _BatchSearch:
    """Best-first search for a batch of queries, each with its own page queue and top-k matches.

    A query visits pages in order of their lower-bound distance until that exceeds its search
    radius (``reach``), the distance to its k-th match. Queries that visit the same page in the
    same step are scored together with a single matrix multiplication.
    """

    def __init__(
        self, tree: MTree, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> None:
        self.pages = tree.pages
        self.k = k
        self.skipped_ids = excluded_ids
        self.both_squared = _compute_squared_norms(queries) + tree.longest_squared
        # Use float64 when exact, as it is much faster. No partial sum exceeds both_squared / 2.
        is_float_exact = self.both_squared.max() < _MAX_EXACT_DOUBLE
        self.queries = queries.astype(np.float64 if is_float_exact else np.int64)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.reach = np.full(len(queries), np.inf)
        # Lower-bound distance per (query, page), or NaN if the page is not queued.
        self.queued = np.full((len(queries), len(tree.pages)), np.nan)
        self.queued[:, -1] = 0
        self.to_parent = np.zeros_like(self.queued)
        self.computed = 0

    def run(self) -> SearchResult:
        """Run the search. Step size grows geometrically, so steps are few even without pruning."""
        n_visited = 0
        while len(
            active_rows := np.flatnonzero(
                (self.queued <= self.reach[:, None]).any(axis=1)
            )
        ):
            step_size = min(n_visited // 2 + 1, len(self.pages))
            next_pages = np.argpartition(
                self.queued[active_rows], step_size - 1, axis=1
            )[:, :step_size].ravel()
            order = np.argsort(next_pages, kind="stable")
            for start, stop in pairwise(find_run_offsets(next_pages[order]).tolist()):
                self._open(
                    next_pages[order[start]],
                    active_rows[order[start:stop] // step_size],
                )
            n_visited += step_size
        match_indices = np.nonzero(self.scores != _NO_SCORE)
        return SearchResult(
            match_indices[0],
            self.ids[match_indices],
            self.scores[match_indices],
            self.computed,
        )

    def _open(self, page_index: int, rows: np.ndarray) -> None:
        """Score a page's entries, pruning by parent distance with the triangle inequality."""
        rows = rows[self.queued[rows, page_index] <= self.reach[rows]]
        if not len(rows):
            return
        self.queued[rows, page_index] = np.nan
        page = self.pages[page_index]
        query_to_parent = self.to_parent[rows, page_index]
        search_radius = self.reach[rows]
        is_candidate = (
            page.parent_distances + page.radii
            >= (query_to_parent - search_radius).min()
        )
        is_candidate &= (
            page.parent_distances - page.radii
            <= (query_to_parent + search_radius).max()
        )
        targets = page.targets[is_candidate]
        vectors = page.vectors[is_candidate].astype(self.queries.dtype)
        scores = self.queries[rows] @ vectors.T
        self.computed += scores.size
        if page.is_leaf:
            self._offer(rows, targets, scores)
        else:
            child_indices = np.ix_(rows, targets)
            entry_distances = self._distances(rows, scores)
            self.to_parent[child_indices] = entry_distances
            self.queued[child_indices] = entry_distances - page.radii[is_candidate]

    def _offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a leaf's scores into each query's top-k matches and shrink its search radius."""
        row_indices, entry_indices = np.divmod(
            np.flatnonzero(scores >= self.scores[rows, -1:]), max(len(ids), 1)
        )
        rows = rows[row_indices]
        ids = ids[entry_indices]
        scores = scores[row_indices, entry_indices].astype(np.int64)
        is_better = (scores > self.scores[rows, -1]) | (ids < self.ids[rows, -1])
        if self.skipped_ids is not None:
            is_better &= ids != self.skipped_ids[rows]
        if not is_better.any():
            return
        updated_rows = np.unique(rows[is_better])
        rows = np.append(updated_rows.repeat(self.k), rows[is_better])
        ids = np.append(self.ids[updated_rows], ids[is_better])
        scores = np.append(self.scores[updated_rows], scores[is_better])
        order = np.lexsort((ids, -scores, rows))
        top_k = order[find_run_offsets(rows[order])[:-1, None] + np.arange(self.k)]
        self.ids[updated_rows], self.scores[updated_rows] = ids[top_k], scores[top_k]
        tolerance = _ROUNDING_TOLERANCE * np.sqrt(self.both_squared[updated_rows])
        self.reach[updated_rows] = (
            self._distances(updated_rows, self.scores[updated_rows, -1:])[:, 0]
            + tolerance
        )

    def _distances(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.both_squared[rows, None] - 2.0 * scores, 0))


def _cluster_by_pivots(
    points: np.ndarray, members: np.ndarray, n_pivots: int
) -> list[np.ndarray]:
    """Cluster members by nearest pivot, falling back to an even split if too skewed."""
    pivots = points[members[np.linspace(0, len(members) - 1, n_pivots).astype(int)]]
    similarities = points[members] @ pivots.T
    nearest_pivot = similarities.argmax(axis=1)
    if np.bincount(nearest_pivot).max() > 0.9 * len(members):
        return np.array_split(
            members[np.argsort(similarities[:, 0], kind="stable")], n_pivots
        )
    return [members[nearest_pivot == pivot] for pivot in np.unique(nearest_pivot)]


def _compute_squared_norms(vectors: np.ndarray) -> np.ndarray:
    squared_norms = np.square(vectors, dtype=np.float64).sum(axis=-1)
    if squared_norms.max() > _MAX_SQUARED_NORM:
        raise OverflowError(
            "scores would not fit in 64 bits; quantize with a smaller scale"
        )
    return squared_norms
