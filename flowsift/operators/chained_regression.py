"""Fit chained regressions without scanning the table at every step.

Each step is linear and applies the same transformation to all rows with the same missingness pattern. The rows of a
pattern can therefore be replaced by the R factor of their QR decomposition: at most one compressed row per column,
with the same least-squares fits at every step. With few patterns, one scan compresses the table for all steps. With
many, each scan covers a batch of steps and considers only missing values in that batch's target columns.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from flowsift.errors import ResultTooLargeError
from flowsift.functions.arrays import group_indices, to_matrix, to_vectors
from flowsift.operators.bounded import collect_bounded
from flowsift.session import checkpoint_dataframe

# The target column index and the regression weights for all columns.
RegressionStep = tuple[int, np.ndarray]

# Maximum number of compressed cells (rows x columns) that one scan may collect to the driver.
MAX_LOCAL_CELLS = 2_000_000
_TASK_BUFFER_ROWS = 20_000
_TASKS_PER_MERGE = 256
_LOCAL_STEPS_PER_BATCH = 6
# Relative tolerances for detecting constant predictors, collinear predictors and negligible weights.
_CONSTANT_TOLERANCE = 1e-10
_COLLINEARITY_TOLERANCE = 1e-13
_NOISE_TOLERANCE = 1e-14
_STATE_SCHEMA = "row array<double>, gaps array<boolean>"


def fit_chained_regression(
    rows: DataFrame,
    target_order: list[int],
    sweeps: int,
    local_cells: int = MAX_LOCAL_CELLS,
) -> np.ndarray:
    """Return each step's weights. The ``row`` column holds a leading 1, then centred values (null if missing)."""
    state = rows.selectExpr(
        "transform(row, x -> coalesce(x, 0D)) AS row",
        "transform(row, x -> x IS NULL) AS gaps",
    )
    width = len(target_order) + 1
    try:
        compressed = collect_bounded(
            _compress_state(state, target_order), local_cells // width, "stand-in rows"
        )
    except ResultTooLargeError:
        # A batch of n targets has at most 2 ** n missingness patterns.
        steps = _fit_in_batches(
            state,
            target_order,
            sweeps,
            max((local_cells // width**2).bit_length() - 1, 1),
        )
    else:
        steps = _fit_steps(*_state_to_numpy(compressed), target_order * sweeps)
    return np.array([weights for _, weights in steps])


def apply_regression_steps(
    rows: np.ndarray, gaps: np.ndarray, steps: Sequence[RegressionStep]
) -> np.ndarray:
    """Impute missing values in place. Each step updates only the rows where its target is missing."""
    for target, weights in steps:
        missing_indices = np.flatnonzero(gaps[:, target])
        # Unlike a matrix product, a row-wise sum gives identical rows identical results at any position in the batch.
        rows[missing_indices, target] = (rows[missing_indices] * weights).sum(axis=1)
    return rows


def _fit_in_batches(
    state: DataFrame, target_order: list[int], sweeps: int, run: int
) -> list[RegressionStep]:
    """Fit ``run`` targets per scan, checkpointing before each sweep to avoid recomputing earlier imputations."""
    steps: list[RegressionStep] = []
    pending: list[RegressionStep] = []
    for _ in range(sweeps):
        state = checkpoint_dataframe(_compress_partitions(state, target_order, pending))
        pending = []
        for start in range(0, len(target_order), run):
            targets = target_order[start : start + run]
            pending = pending + _fit_steps(
                *_state_to_numpy(_compress_state(state, targets, pending).toArrow()),
                targets,
            )
        steps += pending
    return steps


def _fit_steps(
    rows: np.ndarray, gaps: np.ndarray, targets: list[int]
) -> list[RegressionStep]:
    steps: list[RegressionStep] = []
    for start in range(0, len(targets), _LOCAL_STEPS_PER_BATCH):
        batch_targets = targets[start : start + _LOCAL_STEPS_PER_BATCH]
        compressed_rows, compressed_gaps = _compress_rows(rows, gaps, batch_targets)
        for target in batch_targets:
            steps.append(
                (
                    target,
                    _fit_least_squares(
                        compressed_rows[~compressed_gaps[:, target]], target
                    ),
                )
            )
            apply_regression_steps(compressed_rows, compressed_gaps, steps[-1:])
        apply_regression_steps(rows, gaps, steps[start:])
    return steps


def _compress_state(
    state: DataFrame, targets: list[int], steps: Sequence[RegressionStep] = ()
) -> DataFrame:
    """Compress rows by missingness pattern. Every task emits complete rows, so large clusters use tree aggregation."""
    state = _compress_partitions(state, targets, steps)
    num_branches = (
        int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        // _TASKS_PER_MERGE
    )
    if num_branches > 1:
        branched = state.withColumn("branch", spark_partition_id() % num_branches)
        state = _compress_partitions(branched.repartition("gaps", "branch"), targets)
    return _compress_partitions(state.repartition("gaps"), targets)


def _compress_partitions(
    state: DataFrame, targets: list[int], steps: Sequence[RegressionStep] = ()
) -> DataFrame:
    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in filter(len, batches):
            rows, gaps = _state_to_numpy(batch)
            apply_regression_steps(rows, gaps, steps)
            if buffer:
                rows, gaps = map(np.vstack, zip(_state_to_numpy(buffer), (rows, gaps)))
            buffer = pa.record_batch(
                list(map(to_vectors, _compress_rows(rows, gaps, targets))),
                names=["row", "gaps"],
            )
            if len(buffer) > _TASK_BUFFER_ROWS:
                yield buffer
                buffer = None
        if buffer:
            yield buffer

    return state.mapInArrow(compress_batches, _STATE_SCHEMA)


def _state_to_numpy(state: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return to_matrix(state["row"]).copy(), to_matrix(state["gaps"])


def _compress_rows(
    rows: np.ndarray, gaps: np.ndarray, targets: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return QR-compressed rows and their missing-value mask, valid only for steps that impute ``targets``."""
    gaps = gaps & np.isin(np.arange(rows.shape[1]), targets)
    patterns = np.packbits(gaps, axis=1)
    groups = group_indices(patterns.view(f"S{patterns.shape[1]}").ravel())
    blocks = [
        (
            np.linalg.qr(rows[group], mode="r")
            if len(group) > rows.shape[1]
            else rows[group]
        )
        for group in groups
    ]
    return (
        np.vstack(blocks),
        gaps[np.concatenate([group[: rows.shape[1]] for group in groups])],
    )


def _fit_least_squares(rows: np.ndarray, target: int) -> np.ndarray:
    """Regress ``target`` on the other columns, choosing the minimum-norm solution on standardised predictors.

    Decomposes the rows directly, as the normal equations would square the condition number of near-collinear features.
    """
    # Column 0 is the intercept. It is no longer all ones after compression, so centring is a projection.
    intercept = rows[:, 0]
    means = intercept @ rows / (intercept @ intercept)
    centred = rows - np.outer(intercept, means)
    norms = np.linalg.norm(rows, axis=0)
    scales = np.linalg.norm(centred, axis=0)
    usable = scales > _CONSTANT_TOLERANCE * norms
    usable[target] = False

    weights = np.zeros(len(scales))
    standardised = centred[:, usable] / scales[usable]
    weights[usable] = (
        np.linalg.lstsq(
            standardised, centred[:, target], _COLLINEARITY_TOLERANCE**0.5
        )[0]
        / scales[usable]
    )
    weights[0] = means[target] - means @ weights
    # Zero out weights that are only floating-point noise, which would make an integer mean fractional.
    return np.where(
        np.abs(weights) * norms > _NOISE_TOLERANCE * norms[target], weights, 0.0
    )
