"""Random splits, folds and samples of exact sizes.

Each row gets a random key derived from its id. The boundary keys between splits are found using histograms
(see ``selection``), and rows are assigned to splits by comparison with those keys. Flows are never sorted or shuffled,
so label skew adds no cost.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    try_element_at,
    when,
)

from flowsift.functions.numeric import string_literal
from flowsift.functions.randomness import random_key
from flowsift.operators.labels import MAX_CLASSES, collect_class_counts, labelled
from flowsift.operators.selection import KeyRange, find_keys_at_ranks, merge_histograms
from flowsift.schema import FLOW_ID, LABEL, SEED
from flowsift.sources.tables import create_small_dataframe

TEST_FRACTION = 0.3
_FIRST_PASS_BITS = 8

SplitSizes = dict[str, list[int]]


class SplitAssignment(NamedTuple):
    """``part`` is a row's zero-based split index; ``sizes`` holds the row count of each split per stratum."""

    part: Column
    sizes: SplitSizes


def assign_splits(
    df: DataFrame,
    stratum: Column,
    key: Column,
    compute_sizes: Callable[[dict[str, int]], SplitSizes],
) -> SplitAssignment:
    """Split each stratum in ``key`` order, using the sizes that ``compute_sizes`` derives from the stratum row counts."""
    keyed = df.select(stratum.alias("stratum"), key.alias("key"))
    coarse_buckets_df = _to_histogram_rows(keyed, "stratum", str(64 - _FIRST_PASS_BITS))
    histograms = merge_histograms(coarse_buckets_df, MAX_CLASSES << _FIRST_PASS_BITS)
    sizes = compute_sizes({name: histograms[name].total for name in sorted(histograms)})
    boundaries = {
        name: [rank for rank in accumulate(split_sizes) if rank < sum(split_sizes)]
        for name, split_sizes in sizes.items()
    }
    target_ranks = [
        (name, rank) for name, ranks in boundaries.items() for rank in ranks
    ]
    boundary_keys = find_keys_at_ranks(
        histograms, target_ranks, partial(_build_range_histograms, keyed)
    )

    split_index = lit(0)
    for boundary_index in range(max(map(len, boundaries.values()), default=0)):
        map_entries = ", ".join(
            f"{string_literal(name)}, {boundary_keys[name, ranks[boundary_index]]}L"
            for name, ranks in boundaries.items()
            if boundary_index < len(ranks)
        )
        split_index += when(
            key >= try_element_at(expr(f"map({map_entries})"), stratum), 1
        ).otherwise(0)
    return SplitAssignment(split_index, sizes)


def _to_histogram_rows(keyed: DataFrame, span_expr: str, shift_expr: str) -> DataFrame:
    return keyed.selectExpr(
        f"{span_expr} AS span",
        f"shiftright(key, {shift_expr}) AS bucket",
        "key AS low",
        "key AS high",
        "1L AS keys",
    )


def _build_range_histograms(keyed: DataFrame, spans: list[KeyRange]) -> DataFrame:
    span_rows = [(span_id, *span) for span_id, span in enumerate(spans)]
    spans_df = create_small_dataframe(
        keyed.sparkSession,
        span_rows,
        "span int, stratum string, low long, high long, shift int",
    )
    return _to_histogram_rows(
        keyed.join(broadcast(spans_df), "stratum").filter("key BETWEEN low AND high"),
        "span",
        "shift",
    )


def _round_half_up(value: Fraction) -> int:
    return math.floor(value + Fraction(1, 2))


def assign_holdout(
    flows_df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> SplitAssignment:
    """Assign ``test_fraction`` of each label's flows, rounded half up, to split 0 and the rest to split 1."""

    def compute_sizes(counts: dict[str, int]) -> SplitSizes:
        test_counts = {
            label: _round_half_up(Fraction(str(test_fraction)) * count)
            for label, count in counts.items()
        }
        return {
            label: [test_counts[label], count - test_counts[label]]
            for label, count in counts.items()
        }

    return assign_splits(
        labelled(flows_df),
        col(LABEL),
        random_key("split", FLOW_ID, seed=seed),
        compute_sizes,
    )


def assign_folds(
    flows_df: DataFrame, num_folds: int, seed: int = SEED
) -> SplitAssignment:
    """Assign flows to folds whose sizes differ by at most one, both per label and overall."""

    def compute_sizes(counts: dict[str, int]) -> SplitSizes:
        sizes, offset = {}, 0
        for label, count in counts.items():
            # Distribute remainder rows round-robin, continuing from where the previous label stopped.
            sizes[label] = [
                count // num_folds + ((fold - offset) % num_folds < count % num_folds)
                for fold in range(num_folds)
            ]
            offset += count
        return sizes

    return assign_splits(
        labelled(flows_df),
        col(LABEL),
        random_key("folds", FLOW_ID, seed=seed),
        compute_sizes,
    )


def stratified_split(
    flows_df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the labelled flows with a ``side`` column set to 'train' or 'test'."""
    split_index = assign_holdout(flows_df, test_fraction, seed).part
    return labelled(flows_df).withColumn(
        "side", when(split_index == 0, "test").otherwise("train")
    )


def stratified_folds(
    flows_df: DataFrame, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Return the labelled flows with a zero-based ``fold`` column."""
    return labelled(flows_df).withColumn(
        "fold", assign_folds(flows_df, num_folds, seed).part
    )


def stratified_sample(
    flows_df: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample a fraction of the labelled flows, preserving class proportions with the largest remainder method.

    Falls back to simple random sampling if there is only one label or the sample would have fewer rows than labels.
    """
    counts = collect_class_counts(flows_df)
    total = sum(counts.values())
    unrounded_size = Fraction(str(fraction)) * total
    if len(counts) < 2 or unrounded_size < len(counts):
        return simple_sample(labelled(flows_df), _round_half_up(unrounded_size), seed)

    sample_size = math.ceil(unrounded_size)
    sample_counts = {
        label: sample_size * count // total for label, count in counts.items()
    }
    labels_by_remainder = sorted(
        counts, key=lambda label: -(sample_size * counts[label] % total)
    )
    for label in labels_by_remainder[: sample_size - sum(sample_counts.values())]:
        sample_counts[label] += 1
    sizes = {
        label: [sample_counts[label], count - sample_counts[label]]
        for label, count in counts.items()
    }
    assignment = assign_splits(
        labelled(flows_df),
        col(LABEL),
        random_key("sample", FLOW_ID, seed=seed),
        lambda _: sizes,
    )
    return labelled(flows_df).filter(assignment.part == 0)


def simple_sample(flows_df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` flows without replacement, or return all flows if there are fewer."""
    return flows_df.filter(_smallest_sample_index(flows_df, [size], seed) == 0)


def named_samples(
    flows_df: DataFrame, sizes: Mapping[str, int], seed: int = SEED
) -> DataFrame:
    """Draw nested random samples in one scan, identified by ``sample_name``. Each is a subset of the larger ones."""
    names = sorted(sizes, key=sizes.get)
    smallest_index = _smallest_sample_index(
        flows_df, [sizes[name] for name in names], seed
    )
    return flows_df.withColumn(
        "sample_name", explode(F.slice(lit(names), smallest_index + 1, len(names)))
    )


def _smallest_sample_index(
    flows_df: DataFrame, ascending_sizes: list[int], seed: int
) -> Column:
    def compute_sizes(count: int) -> list[int]:
        boundaries = [0, *(min(size, count) for size in ascending_sizes), count]
        return [end - start for start, end in pairwise(boundaries)]

    key = random_key("sample", FLOW_ID, seed=seed)
    return assign_splits(
        flows_df,
        lit("all"),
        key,
        lambda counts: {name: compute_sizes(count) for name, count in counts.items()},
    ).part
