"""An M-tree over one bounded shard of vectors, with best-first maximum inner product search (MIPS).

The inner product is not a metric. Augmenting each vector with one extra component, so that all have the same norm,
reduces MIPS to nearest neighbour search: the closer a vector is to a query, the larger their inner product.

The tree is stored as a table of entries grouped into pages. A leaf entry is a vector. A routing entry points to a
child page and has a covering radius for all vectors in that subtree. Every entry stores its distance to its parent
routing vector.
"""

import heapq
from typing import NamedTuple

import numpy as np

from plugmart.llm.batches import sizes_to_offsets

PAGE_ENTRIES = 128

_NO_PAGE = -1

# Relax bounds by this fraction of the vector norms, so rounding errors never prune a top-k result or a tie.
_TOLERANCE = 1e-6


class TreeEntries(NamedTuple):
    """Tree entries in columnar form, sorted by ``page``. The last page is the root."""

    page: np.ndarray
    child_page: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray
    vec_id: np.ndarray
    lift: np.ndarray
    vector: np.ndarray


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - point, axis=1)


def _split_into_pages(
    points: np.ndarray, members: np.ndarray, page_entries: int
) -> list[np.ndarray]:
    """Recursively bisect the members between two distant pivots until each part fits in a page.

    Splitting by rank also separates identical points.
    """
    if len(members) <= page_entries:
        return [members]
    member_points = points[members]
    left_distances = _distances(
        member_points,
        member_points[_distances(member_points, member_points[0]).argmax()],
    )
    right_distances = _distances(member_points, member_points[left_distances.argmax()])
    halves = np.array_split(
        members[np.argsort(left_distances - right_distances, kind="stable")], 2
    )
    return [
        page
        for half in halves
        for page in _split_into_pages(points, half, page_entries)
    ]


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, page_entries: int = PAGE_ENTRIES
) -> TreeEntries:
    """Build a balanced tree bottom-up, promoting the entry closest to each page's centroid to the level above."""
    squared_norms = np.square(vectors.astype(np.float64)).sum(axis=1)
    lifts = np.sqrt(squared_norms.max() - squared_norms)
    points = np.column_stack([vectors, lifts])
    rows = np.arange(len(ids))
    children = np.full(len(ids), _NO_PAGE)
    radii = np.zeros(len(ids))
    pages = []
    while not pages or len(rows) > 1:
        promoted = []
        for members in _split_into_pages(
            points[rows], np.arange(len(rows)), page_entries
        ):
            member_points = points[rows[members]]
            centre = _distances(member_points, member_points.mean(axis=0)).argmin()
            parent_distances = _distances(member_points, member_points[centre])
            promoted.append(
                (
                    rows[members[centre]],
                    len(pages),
                    (parent_distances + radii[members]).max(),
                )
            )
            page_ids = np.full(len(members), len(pages))
            pages.append(
                (
                    page_ids,
                    children[members],
                    radii[members],
                    parent_distances,
                    rows[members],
                )
            )
        rows, children, radii = map(np.array, zip(*promoted))
    *tree_columns, rows = map(np.concatenate, zip(*pages))
    return TreeEntries(*tree_columns, ids[rows], lifts[rows], vectors[rows])


class TopKSearch:
    """Top-k search over one tree for a batch of queries that share a single traversal.

    Pages are visited in order of their lower bounds, and only for the queries whose results they could improve.
    ``comparisons`` counts the (query, entry) pairs that the stored bounds did not prune.
    """

    def __init__(
        self,
        tree: TreeEntries,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        skip_own: bool,
    ):
        self.tree = tree
        self.query_ids = query_ids
        self.queries = queries
        self.skip_own = skip_own
        self.points = tree.vector.astype(np.float64)
        self.query_points = queries.astype(np.float64)
        self.page_bounds = sizes_to_offsets(np.bincount(tree.page))
        # A query's squared distance to any vector is this value minus twice their inner product.
        self.squares = (
            np.square(self.query_points).sum(axis=1)
            + np.square(self.points[0]).sum()
            + tree.lift[0] ** 2
        )
        self.slack = _TOLERANCE * np.sqrt(self.squares)
        self.reach = np.full(len(queries), np.inf)
        self.is_found = np.zeros((len(queries), k), bool)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.zeros((len(queries), k), queries.dtype)
        self.comparisons = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of the top-k results for all queries."""
        heap = [(0.0, int(self.tree.page[-1]), np.arange(len(self.queries)), None, 0.0)]
        while heap:
            _, page, queries, parent_distances, radius = heapq.heappop(heap)
            entries = np.arange(*self.page_bounds[page : page + 2])
            if parent_distances is not None:
                queries, entries = self._within_bounds(
                    queries, parent_distances, radius, entries
                )
            if not len(queries):
                continue
            self.comparisons += len(queries) * len(entries)
            distances = self._distances(
                queries, self.query_points[queries] @ self.points[entries].T
            )
            lower_bounds = distances - self.tree.radius[entries]
            is_candidate = lower_bounds <= self.reach[queries, None]
            if self.tree.child_page[entries[0]] == _NO_PAGE:
                self._offer(queries, entries, is_candidate)
                continue
            for column in np.flatnonzero(is_candidate.any(axis=0)):
                query_mask = is_candidate[:, column]
                entry = entries[column]
                child = (
                    int(self.tree.child_page[entry]),
                    queries[query_mask],
                    distances[query_mask, column],
                )
                heapq.heappush(
                    heap,
                    (
                        lower_bounds[query_mask, column].min(),
                        *child,
                        self.tree.radius[entry],
                    ),
                )
        return (
            self.query_ids[np.nonzero(self.is_found)[0]],
            self.ids[self.is_found],
            self.scores[self.is_found],
        )

    def _distances(self, queries: np.ndarray, inner_products: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(self.squares[queries, None] - 2.0 * inner_products, 0)
        )

    def _within_bounds(
        self,
        queries: np.ndarray,
        parent_distances: np.ndarray,
        radius: float,
        entries: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune queries and entries by the triangle inequality, using the page's radius and the parent distances."""
        is_active = parent_distances - radius <= self.reach[queries]
        queries = queries[is_active]
        parent_distances = parent_distances[is_active]
        lower_bounds = (
            np.abs(parent_distances[:, None] - self.tree.parent_distance[entries])
            - self.tree.radius[entries]
        )
        is_candidate = lower_bounds <= self.reach[queries, None]
        return queries[is_candidate.any(axis=1)], entries[is_candidate.any(axis=0)]

    def _offer(
        self, queries: np.ndarray, entries: np.ndarray, is_candidate: np.ndarray
    ) -> None:
        """Score a leaf's candidates exactly, merge them into the top k, and tighten each query's search radius."""
        if self.skip_own:
            is_candidate &= self.query_ids[queries, None] != self.tree.vec_id[entries]
        has_candidates = is_candidate.any(axis=1)
        queries, is_candidate = queries[has_candidates], is_candidate[has_candidates]
        rows, columns = np.nonzero(is_candidate)
        # Pack each query's few candidates to the left to avoid sorting the whole leaf.
        slots = np.cumsum(is_candidate, axis=1)[rows, columns] - 1
        pad_width = ((0, 0), (slots.max(initial=0) + 1, 0))
        is_found, ids, scores = (
            np.pad(top_k[queries], pad_width)
            for top_k in (self.is_found, self.ids, self.scores)
        )
        is_found[rows, slots], ids[rows, slots] = (
            True,
            self.tree.vec_id[entries[columns]],
        )
        for start in range(0, len(rows), 1 << 12):
            chunk = slice(start, start + (1 << 12))
            products = (
                self.queries[queries[rows[chunk]]]
                * self.tree.vector[entries[columns[chunk]]]
            )
            scores[rows[chunk], slots[chunk]] = products.sum(axis=1)
        top_k_indices = np.lexsort([ids, -scores, ~is_found])[:, : self.ids.shape[1]]
        for top_k, values in (
            (self.is_found, is_found),
            (self.ids, ids),
            (self.scores, scores),
        ):
            top_k[queries] = np.take_along_axis(values, top_k_indices, axis=1)
        full_queries = queries[self.is_found[queries, -1]]
        self.reach[full_queries] = (
            self._distances(full_queries, self.scores[full_queries, -1:])[:, 0]
            + self.slack[full_queries]
        )
