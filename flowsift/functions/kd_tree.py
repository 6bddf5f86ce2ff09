"""A k-d tree with bounding boxes (Friedman, Bentley and Finkel, 1977).

Used to partition flows into cells for the distributed nearest-neighbour search and to prune the search within a cell.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from flowsift.functions.arrays import group_indices, run_starts
from flowsift.functions.trees import TreeBuilder, Trees

_LEAF_SIZE = 256
_PAIRS_PER_SCAN = 1 << 18
# Conservative bound on the relative floating-point error of a sum of squares.
_TOLERANCE = 1e-12


def build_kd_tree(points: np.ndarray, leaf_size: int, min_leaf_size: int) -> Trees:
    """Build a k-d tree, splitting nodes larger than ``leaf_size`` near the mean of their highest-variance feature."""
    builder = TreeBuilder()
    stack = [(0, points)]
    while stack:
        node, node_points = stack.pop()
        split = (
            _find_split(node_points, min_leaf_size)
            if len(node_points) > leaf_size
            else None
        )
        if split is not None:
            feature, threshold = split
            goes_right = node_points[:, feature] > threshold
            stack += zip(
                builder.split(node, feature, threshold),
                (node_points[~goes_right], node_points[goes_right]),
            )
    return builder.build()


def _find_split(points: np.ndarray, min_leaf_size: int) -> tuple[int, float] | None:
    for feature in np.argsort(-points.var(axis=0), kind="stable"):
        values = np.sort(points[:, feature])
        splits = run_starts(values)
        splits = splits[
            (splits >= min_leaf_size) & (splits <= len(values) - min_leaf_size)
        ]
        if len(splits):
            return (
                feature,
                values[
                    splits[
                        np.abs(splits - np.searchsorted(values, values.mean())).argmin()
                    ]
                    - 1
                ],
            )
    return None


class BoundingBoxTree(NamedTuple):
    """A tree with the lower and upper corners of each node's bounding box."""

    tree: Trees
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def empty(cls, tree: Trees, n_features: int) -> Self:
        return cls(
            tree,
            np.full((len(tree.levels), n_features), np.inf),
            np.full((len(tree.levels), n_features), -np.inf),
        )

    @classmethod
    def of_regions(cls, tree: Trees, n_features: int) -> Self:
        """Build boxes from the split thresholds alone, so each box contains any point routed to its node."""
        lows = np.full((len(tree.levels), n_features), -np.inf)
        highs = np.full((len(tree.levels), n_features), np.inf)
        for node in np.flatnonzero(tree.is_split):
            (left, right), feature = tree.children[node], tree.features[node]
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, feature] = lows[right, feature] = tree.thresholds[node]
        return cls(tree, lows, highs)

    def add(self, points: np.ndarray, leaves: np.ndarray) -> None:
        """Expand each leaf's bounding box to include its points."""
        order = np.argsort(leaves)
        starts = run_starts(leaves[order])
        unique_leaves = leaves[order[starts]]
        self.lows[unique_leaves] = np.minimum(
            self.lows[unique_leaves], np.minimum.reduceat(points[order], starts)
        )
        self.highs[unique_leaves] = np.maximum(
            self.highs[unique_leaves], np.maximum.reduceat(points[order], starts)
        )

    def enclose(self) -> None:
        """Propagate bounding boxes from the leaves up to the internal nodes."""
        for node in np.flatnonzero(self.tree.is_split)[::-1]:
            self.lows[node] = self.lows[self.tree.children[node]].min(axis=0)
            self.highs[node] = self.highs[self.tree.children[node]].max(axis=0)

    def leaves_in_reach(
        self, queries: np.ndarray, sq_radii: np.ndarray, approx_factor: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries whose search radius intersects its bounding box.

        The caller may shrink the squared radii ``sq_radii`` in place during iteration.
        """
        scale = approx_factor**2 * (1 - _TOLERANCE)
        is_split = self.tree.is_split
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, query_ids = stack.pop()
            deltas = queries[query_ids]
            deltas -= np.minimum(np.maximum(deltas, self.lows[node]), self.highs[node])
            query_ids = query_ids[
                np.einsum("ij,ij->i", deltas, deltas) * scale <= sq_radii[query_ids]
            ]
            if len(query_ids) and is_split[node]:
                stack += [(child, query_ids) for child in self.tree.children[node]]
            elif len(query_ids):
                yield node, query_ids


def find_nearest_neighbours(
    points: np.ndarray,
    queries: np.ndarray,
    excluded_rows: np.ndarray,
    k: int,
    sq_radii: np.ndarray,
    approx_factor: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and squared distances of each query's ``k`` nearest points within its squared radius.

    Ties are broken by lowest row index, and each query skips its entry in ``excluded_rows`` (-1 for none). Results
    with fewer than ``k`` neighbours are padded with row -1 and an infinite distance.
    """
    rows = np.full((len(queries), k), -1)
    distances = np.full((len(queries), k), np.inf)
    if not len(points):
        return rows, distances
    box_tree = BoundingBoxTree.empty(
        build_kd_tree(points, _LEAF_SIZE, k + 1), points.shape[1]
    )
    point_leaves = box_tree.tree.leaves(points)[0]
    query_leaves = box_tree.tree.leaves(queries)[0]
    box_tree.add(points, point_leaves)
    box_tree.enclose()
    rows_by_leaf = {
        point_leaves[group[0]]: _drop_excess_duplicates(points, group, k + 1)
        for group in group_indices(point_leaves)
    }
    sq_radii = sq_radii.copy()

    def scan_leaf(leaf: int, query_ids: np.ndarray) -> None:
        batch_size = max(1, _PAIRS_PER_SCAN // len(rows_by_leaf[leaf]))
        for start in range(0, len(query_ids), batch_size):
            query, row = _find_candidate_pairs(
                points,
                rows_by_leaf[leaf],
                queries,
                query_ids[start : start + batch_size],
                sq_radii,
                k + 1,
            )
            query, row = (
                query[row != excluded_rows[query]],
                row[row != excluded_rows[query]],
            )
            matched_ids = np.unique(query)
            distance = np.concatenate(
                [
                    distances[matched_ids].ravel(),
                    np.square(queries[query] - points[row]).sum(axis=1),
                ]
            )
            query = np.concatenate([matched_ids.repeat(k), query])
            row = np.concatenate([rows[matched_ids].ravel(), row])
            order = np.lexsort((row, distance, query))
            top_k = order[run_starts(query[order])[:, None] + np.arange(k)]
            rows[matched_ids], distances[matched_ids] = row[top_k], distance[top_k]
            sq_radii[matched_ids] = np.minimum(
                sq_radii[matched_ids], distances[matched_ids, -1]
            )

    for query_ids in group_indices(query_leaves):
        scan_leaf(query_leaves[query_ids[0]], query_ids)
    for leaf, query_ids in box_tree.leaves_in_reach(queries, sq_radii, approx_factor):
        scan_leaf(leaf, query_ids[query_leaves[query_ids] != leaf])
    return rows, distances


def _drop_excess_duplicates(
    points: np.ndarray, rows: np.ndarray, max_copies: int
) -> np.ndarray:
    """Keep the first ``max_copies`` rows per distinct point in an oversized leaf; later duplicates never win a tie."""
    if len(rows) <= _LEAF_SIZE:
        return rows
    values = np.ascontiguousarray(points[rows])
    duplicate_groups = group_indices(values.view(f"S{values[0].nbytes}").ravel())
    return np.concatenate([rows[group[:max_copies]] for group in duplicate_groups])


def _find_candidate_pairs(
    points: np.ndarray,
    leaf_rows: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    sq_radii: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (query, row) pairs, prefiltered by a fast matrix product with a tolerance for rounding error."""
    centroid = points[leaf_rows].mean(axis=0)
    centred_points = points[leaf_rows] - centroid
    centred_queries = queries[query_ids] - centroid
    point_sq_norms = np.square(centred_points).sum(axis=1)
    query_sq_norms = np.square(centred_queries).sum(axis=1)
    partial_distances = point_sq_norms - 2 * centred_queries @ centred_points.T
    limit = sq_radii[query_ids] - query_sq_norms
    if len(leaf_rows) > k:
        limit = np.minimum(
            limit, np.partition(partial_distances, k - 1, axis=1)[:, k - 1]
        )
    query, row = np.nonzero(
        partial_distances
        <= (limit + _TOLERANCE * (query_sq_norms + point_sq_norms.max()))[:, None]
    )
    return query_ids[query], leaf_rows[row]
