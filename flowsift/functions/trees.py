"""Binary decision trees stored as flat arrays for vectorized traversal of row batches."""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import Self

import numpy as np

from flowsift.sources.artifacts import artifact

_PATHS_PER_BATCH = 12_000
# For shallow trees and large batches, evaluating every split column-wise is faster than per-row traversal.
_MAX_SWEPT_DEPTH = 6
_MIN_SWEPT_ROWS = 2_000
_COMPARISON_CACHE_BYTES = 16 << 20


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without the bounds check, which costs as much as the lookup."""
    return values.take(indices, mode="wrap")


@artifact
class Trees:
    """The nodes of one or more trees, stored with parents before children.

    A row goes to a node's right (second) child if its feature exceeds the threshold. Leaves point to themselves.
    """

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    levels: np.ndarray

    @classmethod
    def concatenate(cls, trees: Sequence[Self]) -> Self:
        offsets = np.cumsum([0, *(len(tree.levels) for tree in trees)])
        return cls(
            np.concatenate([tree.features for tree in trees]),
            np.concatenate([tree.thresholds for tree in trees]),
            np.concatenate(
                [tree.children + offset for tree, offset in zip(trees, offsets)]
            ),
            np.concatenate([tree.levels for tree in trees]),
        )

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.levels == 0)

    @property
    def is_split(self) -> np.ndarray:
        return self.children[:, 0] != np.arange(len(self.children))

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return leaf indices with shape (trees, rows). Rows are processed in batches that fit in the CPU cache."""
        roots = self.roots[:, None]
        children = self.children.ravel()
        depth = self.levels.max()
        leaf_ids = np.empty((len(roots), len(matrix)), dtype=np.intp)
        batch_size = max(1, _PATHS_PER_BATCH // len(roots))
        for start in range(0, len(matrix), batch_size):
            batch = matrix[start : start + batch_size]
            nodes = roots
            flat_values = batch.ravel()
            row_offsets = np.arange(len(batch)) * batch.shape[1]
            for _ in range(depth):
                goes_right = _take_unchecked(
                    flat_values, row_offsets + _take_unchecked(self.features, nodes)
                ) > _take_unchecked(self.thresholds, nodes)
                nodes = _take_unchecked(children, 2 * nodes + goes_right)
            leaf_ids[:, start : start + batch_size] = nodes
        return leaf_ids

    def leaves_by_tree(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the same leaf indices as ``leaves``, one tree at a time."""
        if self.levels.max() > _MAX_SWEPT_DEPTH or len(matrix) < _MIN_SWEPT_ROWS:
            yield from self.leaves(matrix)
            return
        columns = np.ascontiguousarray(matrix.T)
        features = self.features.tolist()
        is_split = self.is_split
        # Integer thresholds avoid upcasting integer columns to double.
        thresholds = (
            np.floor(self.thresholds).astype(int).tolist()
            if columns.dtype == np.uint8
            else self.thresholds
        )

        @lru_cache(_COMPARISON_CACHE_BYTES // len(matrix))
        def exceeds_threshold(feature: int, threshold: float) -> np.ndarray:
            return (columns[feature] > threshold).view(np.uint8)

        for nodes in self.roots[:, None]:
            levels = []
            while is_split[nodes].any():
                levels.append(nodes.tolist())
                nodes = self.children[nodes].T.ravel()
            # Bottom-up, compute the offset into ``nodes`` contributed by each row's path from each node to a leaf.
            offsets = np.zeros((len(nodes), len(matrix)), np.uint8)
            for level in reversed(levels):
                offsets, right_offsets = offsets[: len(level)], offsets[len(level) :]
                right_offsets += len(level)
                right_offsets -= offsets
                right_offsets *= np.array(
                    [
                        exceeds_threshold(features[node], thresholds[node])
                        for node in level
                    ]
                )
                offsets += right_offsets
            yield _take_unchecked(nodes, offsets[0])

    def gain_shares(self, gains: np.ndarray, n_features: int) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or all zeros if there are no splits."""
        totals = np.bincount(
            self.features[self.is_split], gains[self.is_split], n_features
        )
        return totals / (totals.sum() or 1.0)


class TreeBuilder:
    """Builds trees one split at a time. Nodes are numbered in insertion order, starting with the roots."""

    def __init__(self, n_trees: int = 1):
        self._features = [0] * n_trees
        self._thresholds = [0.0] * n_trees
        self._children = [(root, root) for root in range(n_trees)]
        self.levels = [0] * n_trees

    def split(self, node: int, feature: int, threshold: float) -> tuple[int, int]:
        """Split a leaf and return its two new children."""
        children = (len(self.levels), len(self.levels) + 1)
        self._features[node], self._thresholds[node], self._children[node] = (
            feature,
            threshold,
            children,
        )
        self._features += [0, 0]
        self._thresholds += [0.0, 0.0]
        self._children += [(child, child) for child in children]
        self.levels += [self.levels[node] + 1] * 2
        return children

    def build(self) -> Trees:
        return Trees(
            np.array(self._features),
            np.array(self._thresholds, float),
            np.array(self._children),
            np.array(self.levels),
        )
