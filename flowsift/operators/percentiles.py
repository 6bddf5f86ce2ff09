"""Exact percentiles for many columns at once.

Spark's built-in ``percentile`` collects every distinct value of a column in a single task. Here, tasks only compute
histograms, and the buckets containing the target ranks are refined iteratively (see ``selection``).
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsift.functions.arrays import run_starts, to_matrix
from flowsift.functions.numeric import array_of, as_doubles
from flowsift.operators.selection import KeyRange, find_keys_at_ranks, merge_histograms

_MAGNITUDE_BITS = 2**63 - 1
# The first pass buckets by sign, exponent and four mantissa bits.
_FIRST_PASS_BITS = 16


class Percentiles(NamedTuple):
    """A column's finite value count and percentiles. The percentiles are ``None`` if the count is zero."""

    value_count: int
    values: list[float | None]


def exact_percentiles(
    table: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, Percentiles]:
    """Compute percentiles of each column's finite values, interpolating at rank p * (n - 1) for each fraction p."""
    build_histograms = partial(_build_range_histograms, table, columns)
    full_ranges = [
        KeyRange(index, -_MAGNITUDE_BITS, _MAGNITUDE_BITS, 64 - _FIRST_PASS_BITS)
        for index in range(len(columns))
    ]
    histograms = merge_histograms(
        build_histograms(full_ranges), len(columns) << _FIRST_PASS_BITS
    )
    positions = {
        index: [
            Fraction(str(fraction)) * (histogram.total - 1) for fraction in fractions
        ]
        for index, histogram in histograms.items()
    }
    target_ranks = {
        (index, rank)
        for index, column_positions in positions.items()
        for position in column_positions
        for rank in (math.floor(position), math.ceil(position))
    }
    keys = find_keys_at_ranks(histograms, target_ranks, build_histograms)

    def interpolate(index: int, position: Fraction) -> float:
        lower, upper = (
            _from_sortable_key(keys[index, rank])
            for rank in (math.floor(position), math.ceil(position))
        )
        return lower + (upper - lower) * float(position % 1)

    return {
        name: (
            Percentiles(
                histograms[index].total,
                [interpolate(index, position) for position in positions[index]],
            )
            if index in histograms
            else Percentiles(0, [None] * len(fractions))
        )
        for index, name in enumerate(columns)
    }


def _to_sortable_keys(values: np.ndarray) -> np.ndarray:
    """Encode the finite values as order-preserving int64 keys."""
    bits = values[np.isfinite(values)].view(np.int64)
    return np.where(bits < 0, -(bits & _MAGNITUDE_BITS), bits)


def _from_sortable_key(key: int) -> float:
    return math.copysign(float(np.int64(abs(key)).view(np.float64)), key)


def _build_range_histograms(
    table: DataFrame, columns: Sequence[str], spans: list[KeyRange]
) -> DataFrame:
    column_indices = sorted({span.group for span in spans})

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {
                index: _to_sortable_keys(values)
                for index, values in zip(
                    column_indices, to_matrix(batch["values"]).T.copy()
                )
            }
            histograms = [
                _build_range_histogram(span_id, span, keys[span.group])
                for span_id, span in enumerate(spans)
            ]
            if histograms:
                yield pa.record_batch(
                    list(np.hstack(histograms)),
                    names=["span", "bucket", "low", "high", "keys"],
                )

    values_df = table.selectExpr(
        f"{array_of(as_doubles(columns[index] for index in column_indices).values())} AS values"
    )
    return values_df.mapInArrow(
        count_buckets, "span long, bucket long, low long, high long, keys long"
    )


def _build_range_histogram(
    span_id: int, span: KeyRange, keys: np.ndarray
) -> np.ndarray:
    span_keys = np.sort(keys[(keys >= span.low) & (keys <= span.high)])
    starts = run_starts(span_keys >> span.shift)
    counts = np.diff(starts, append=len(span_keys))
    lows = span_keys[starts]
    return np.stack(
        [
            np.full(len(starts), span_id),
            lows >> span.shift,
            lows,
            span_keys[starts + counts - 1],
            counts,
        ]
    )
