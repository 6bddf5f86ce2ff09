"""Embedding columns as NumPy arrays inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsift.functions.arrays import group_indices, to_matrix


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long, finite, non-zero vectors, scaled to length 1 in double precision."""
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row numbers and unit vectors of each number of components."""
    for rows in group_indices(pc.list_value_length(vectors).to_numpy()):
        yield rows, normalize_vectors(vectors.take(rows))
