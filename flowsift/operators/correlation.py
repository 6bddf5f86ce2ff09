"""Single-pass Pearson correlation for all column pairs, using the rows where both values are finite.

MLlib's ``Correlation`` cannot exclude missing values pairwise, and 3,000 ``corr`` aggregates take minutes to compile.
Instead, each task reduces its rows to co-moments with four matrix products, and Spark merges them per pair.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    when,
)

from flowsift.functions.arrays import to_matrix
from flowsift.functions.numeric import array_of, as_doubles, string_array

HIGH_CORRELATION_THRESHOLD = 0.95
# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4


class _CoMoments(NamedTuple):
    """Pairwise statistics as square matrices. Entry (i, j) describes column i where columns i and j are both finite."""

    rows: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str], threshold: float = HIGH_CORRELATION_THRESHOLD
) -> DataFrame:
    """Return each pair's absolute correlation, in column order; null if either is constant on the pair's rows."""
    width = len(columns)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_moments = (
            _compute_co_moments(to_matrix(batch["values"])) for batch in batches
        )
        total = reduce(
            _merge_co_moments, batch_moments, _CoMoments(*np.zeros((4, width, width)))
        )
        x, y = np.triu_indices(width, 1)
        yield pa.record_batch(
            {
                "x": x,
                "y": y,
                "rows": total.rows[x, y].astype(np.int64),
                "mean_x": total.means[x, y],
                "mean_y": total.means[y, x],
                "xx": total.squares[x, y],
                "yy": total.squares[y, x],
                "xy": total.products[x, y],
            }
        )

    partition_moments = df.selectExpr(
        f"{array_of(as_doubles(columns).values())} AS values"
    ).mapInArrow(
        summarise_partition,
        "x long, y long, rows long, mean_x double, mean_y double, xx double, yy double, xy double",
    )
    # Subtract the largest partition's mean so that a constant column has a pooled variance of exactly zero.
    pair_window = Window.partitionBy("x", "y")
    shifted_moments = partition_moments.withColumns(
        {
            mean: col(mean) - max_by(mean, "rows").over(pair_window)
            for mean in ("mean_x", "mean_y")
        }
    )
    denominator = sqrt(_pooled_sum_of_products("x", "x")) * sqrt(
        _pooled_sum_of_products("y", "y")
    )
    correlation = when(
        denominator > 0,
        least(F.abs(_pooled_sum_of_products("x", "y")) / denominator, lit(1.0)),
    )
    names = string_array(columns)
    return (
        shifted_moments.groupBy("x", "y")
        .agg(F.sum("rows").alias("pair_rows"), correlation.alias("abs_correlation"))
        .select(
            names[col("x")].alias("first_column"),
            names[col("y")].alias("second_column"),
            "pair_rows",
            "abs_correlation",
            coalesce(col("abs_correlation") > threshold, lit(False)).alias("is_high"),
        )
    )


def find_redundant_features(correlations: DataFrame) -> DataFrame:
    """Return columns that are highly correlated with an earlier column, each with its strongest such match."""
    most_correlated = F.min(struct(-F.round("abs_correlation", 9), "first_column"))[
        "first_column"
    ]
    return (
        correlations.filter("is_high")
        .groupBy(col("second_column").alias("column_name"))
        .agg(
            most_correlated.alias("closest_column"),
            F.max("abs_correlation").alias("abs_correlation"),
            count("*").alias("similar_columns"),
        )
    )


def _pooled_sum_of_products(a: str, b: str) -> Column:
    """Return the sum of products about the global means, adding the within- and between-partition terms."""
    between = f"sum(rows * mean_{a} * mean_{b}) - try_divide(sum(rows * mean_{a}) * sum(rows * mean_{b}), sum(rows))"
    return expr(f"sum({a}{b}) + ({between})")


def _compute_co_moments(values: np.ndarray) -> _CoMoments:
    is_finite = np.isfinite(values)
    finite_mask = is_finite.astype(float)
    column_means = _column_means(values, is_finite)
    centred = np.where(is_finite, values - column_means, 0.0)

    counts = finite_mask.T @ finite_mask
    sums = centred.T @ finite_mask
    raw_squares = np.square(centred).T @ finite_mask
    shifts = sums / np.maximum(counts, 1)
    moments = _CoMoments(
        counts,
        column_means[:, None] + shifts,
        raw_squares - sums * shifts,
        centred.T @ centred - sums * shifts.T,
    )

    # Recentre a pair on its own rows when missing values in one column shift the other far from its overall mean.
    lost_precision = moments.squares < _CANCELLATION_TOLERANCE * raw_squares
    for i, j in np.argwhere(np.triu(lost_precision | lost_precision.T, 1)):
        pair_values = values[:, [i, j]][is_finite[:, i] & is_finite[:, j]]
        pair_means = _column_means(pair_values, np.ones(pair_values.shape, dtype=bool))
        cross_products = (pair_values - pair_means).T @ (pair_values - pair_means)
        moments.means[[i, j], [j, i]] = pair_means
        moments.squares[[i, j], [j, i]] = cross_products.diagonal()
        moments.products[[i, j], [j, i]] = cross_products[0, 1]
    return moments


def _column_means(values: np.ndarray, is_finite: np.ndarray) -> np.ndarray:
    """Compute column means, using each column's first finite value as an offset so constant columns are exact."""
    offset = np.nan_to_num(
        values[is_finite.argmax(axis=0), np.arange(values.shape[1])],
        posinf=0.0,
        neginf=0.0,
    )
    return offset + np.where(is_finite, values - offset, 0.0).sum(axis=0) / np.maximum(
        is_finite.sum(axis=0), 1
    )


def _merge_co_moments(left: _CoMoments, right: _CoMoments) -> _CoMoments:
    """Merge co-moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    counts = left.rows + right.rows
    delta = right.means - left.means
    right_weight = right.rows / np.maximum(counts, 1)
    weighted_delta = left.rows * right_weight * delta
    return _CoMoments(
        counts,
        left.means + right_weight * delta,
        left.squares + right.squares + weighted_delta * delta,
        left.products + right.products + weighted_delta * delta.T,
    )
