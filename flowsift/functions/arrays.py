"""Small Arrow and NumPy helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a NumPy matrix. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat_values = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat_values.reshape(len(vectors), len(flat_values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def group_indices(keys: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each distinct key, ordered by key."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, run_starts(keys[order]))[1:]


def group_rows(keys: pa.RecordBatch) -> Iterator[tuple[tuple, np.ndarray]]:
    """Iterate over the distinct rows of ``keys``, each paired with its row indices in ascending order."""
    indexed = pa.table(keys).append_column("_row", pa.array(np.arange(keys.num_rows)))
    groups = indexed.group_by(keys.column_names, use_threads=False).aggregate(
        [("_row", "list")]
    )
    distinct_keys = zip(*(groups[name].to_pylist() for name in keys.column_names))
    return zip(
        distinct_keys, (indices.values.to_numpy() for indices in groups["_row_list"])
    )


def log_softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins of shape (classes, rows) to log probabilities."""
    shifted = margins - margins.max(axis=0)
    return shifted - np.log(sum(np.exp(shifted)))
