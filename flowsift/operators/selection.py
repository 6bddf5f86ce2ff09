"""Distributed selection of the n-th smallest 64-bit key without sorting or shuffling the keys.

Each pass builds a histogram, and the bucket containing the target rank is subdivided until it holds a single key.
Every pass narrows the range by a factor of 4,096 and returns only counts, so two or three passes suffice regardless of
data size or the number of ties.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.operators.bounded import collect_bounded

_BITS_PER_PASS = 12
_BUCKETS_PER_RANGE = 1 << _BITS_PER_PASS


class KeyRange(NamedTuple):
    """A group's keys from ``low`` to ``high`` inclusive, bucketed by ``key >> shift``."""

    group: Hashable
    low: int
    high: int
    shift: int


class Histogram(NamedTuple):
    """The minimum key, maximum key and key count of each bucket, in key order."""

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    @property
    def total(self) -> int:
        return int(self.counts.sum())


def merge_histograms(
    partial_counts_df: DataFrame, max_buckets: int
) -> dict[Hashable, Histogram]:
    """Aggregate ``(span, bucket, low, high, keys)`` rows into one histogram per span."""
    merged_df = partial_counts_df.groupBy("span", "bucket").agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("keys").alias("keys"),
    )
    buckets_pdf = (
        collect_bounded(merged_df, max_buckets, "histogram buckets")
        .to_pandas()
        .sort_values("low")
    )
    return {
        span: Histogram(
            span_pdf["low"].to_numpy(),
            span_pdf["high"].to_numpy(),
            span_pdf["keys"].to_numpy(),
        )
        for span, span_pdf in buckets_pdf.groupby("span")
    }


def find_keys_at_ranks(
    histograms: Mapping[Hashable, Histogram],
    target_ranks: Iterable[tuple[Hashable, int]],
    build_histograms: Callable[[list[KeyRange]], DataFrame],
) -> dict[tuple[Hashable, int], int]:
    """Find the key at each ``(group, zero-based rank)`` target, starting from a coarse histogram per group.

    ``build_histograms`` makes one pass over the data and returns the input for ``merge_histograms``, with each span
    identified by its list index.
    """
    resolved_keys = {}
    pending = {(group, rank): (histograms[group], rank) for group, rank in target_ranks}
    while True:
        span_ids: dict[KeyRange, int] = {}
        unresolved = {}
        for target, (histogram, rank) in pending.items():
            span, rank_in_span = _find_bucket_for_rank(target[0], histogram, rank)
            if span.low == span.high:
                resolved_keys[target] = span.low
            else:
                unresolved[target] = (
                    span_ids.setdefault(span, len(span_ids)),
                    rank_in_span,
                )
        if not span_ids:
            return resolved_keys
        refined_histograms = merge_histograms(
            build_histograms(list(span_ids)), len(span_ids) * (_BUCKETS_PER_RANGE + 1)
        )
        pending = {
            target: (refined_histograms[span_id], rank)
            for target, (span_id, rank) in unresolved.items()
        }


def _find_bucket_for_rank(
    group: Hashable, histogram: Histogram, rank: int
) -> tuple[KeyRange, int]:
    cumulative_counts = np.cumsum(histogram.counts)
    index = int(np.searchsorted(cumulative_counts, rank, side="right"))
    low, high, count = (int(column[index]) for column in histogram)
    rank -= int(cumulative_counts[index]) - count
    if rank in (0, count - 1):
        low = high = low if rank == 0 else high
    shift = (
        0
        if count <= _BUCKETS_PER_RANGE
        else max(0, (high - low).bit_length() - _BITS_PER_PASS)
    )
    return KeyRange(group, low, high, shift), rank
