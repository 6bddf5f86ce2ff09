"""Hamming distance search over 64-bit fingerprints: plan probes, generate candidates and verify them."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    lit,
    posexplode,
    when,
    xxhash64,
)

from flowsift.llm.joins import join_numeric_lookup
from flowsift.llm.pigeonhole import (
    BITS,
    ProbePlan,
    choose_layout,
    generate_flip_masks,
    to_bitmask,
)
from flowsift.session import materialize_as_parquet

MAX_DISTANCE = 4
BUCKET_ROWS = 1024


def find_hamming_pairs(
    fingerprints: DataFrame, distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Find ``fingerprint``, ``other`` pairs within ``distance`` bits in a materialized table of distinct fingerprints.

    Any two fingerprints within the distance end up in the same connected component. They are paired directly unless
    every bucket they share has more than ``bucket_rows`` entries and probes. Such oversized buckets skip pairwise
    comparison and use ``_find_pairs_by_midpoints``, which gives the same connectivity.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be 0 to {MAX_DISTANCE} bits")
    fingerprints = fingerprints.select("fingerprint")
    count = fingerprints.count()
    if not count:
        return fingerprints.withColumn("other", col("fingerprint"))

    rows = _bucket_rows(fingerprints, plan_probes(fingerprints, count, distance))
    hot_buckets = (
        rows.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter(col("crowd") > bucket_rows)
    )
    hot_buckets = materialize_as_parquet(hot_buckets, "crowded-buckets")
    if hot_buckets.isEmpty():
        return _verify_candidates(rows, distance)
    rows = join_numeric_lookup(rows, hot_buckets, "bucket", "fingerprint", "left")
    hot_bucket_members = (
        rows.filter(col("crowd").isNotNull()).select("fingerprint").distinct()
    )
    return _verify_candidates(rows.filter(col("crowd").isNull()), distance).union(
        _find_pairs_by_midpoints(hot_bucket_members, distance)
    )


def plan_probes(fingerprints: DataFrame, count: int, distance: int) -> ProbePlan:
    """Build a probe plan in two passes over the fingerprints: one for bit correlations and one for histograms."""

    def count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = (values[:, None] >> np.arange(BITS) & 1).astype(np.float64)
        return bits.T @ bits

    layout = choose_layout(
        _sum_counts(fingerprints, count_bit_cooccurrences), count, distance
    )
    return ProbePlan(layout, _sum_counts(fingerprints, layout.histograms), distance)


def _sum_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape arrays from ``count_fn`` element-wise, first within each partition and then across them."""
    totals = count_fn(np.zeros(0, np.int64)).astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                count_fn(batch.column(0).to_numpy()).astype(np.int64)
                for batch in batches
            ),
            totals,
        ).ravel()
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_indices, counts[nonzero_indices]], names=["cell", "n"]
        )

    summed = (
        fingerprints.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals.flat[summed.column(0).to_numpy()] = summed.column(1).to_numpy()
    return totals


def _bucket_rows(fingerprints: DataFrame, plan: ProbePlan) -> DataFrame:
    """Emit each fingerprint's probes and one index entry per bit partition. Hash collisions only add candidates."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_id, keys, query_fingerprints in plan.probes(
                batch.column(0).to_numpy()
            ):
                part_ids = np.full(len(keys), part_id, np.int32)
                yield pa.record_batch(
                    [query_fingerprints, part_ids, keys],
                    names=["fingerprint", "part", "key"],
                )

    def assign_buckets(keys: DataFrame, is_probe: bool) -> DataFrame:
        return keys.select(
            "fingerprint",
            xxhash64("part", "key").alias("bucket"),
            lit(is_probe).alias("is_probe"),
        )

    index_keys = [
        col("fingerprint").bitwiseAND(lit(to_bitmask(bits)))
        for bits in plan.layout.partitions
    ]
    entries = fingerprints.select(
        "fingerprint", posexplode(array(*index_keys)).alias("part", "key")
    )
    probes = fingerprints.mapInArrow(
        generate_probes, "fingerprint long, part int, key long"
    )
    return assign_buckets(entries, False).union(assign_buckets(probes, True))


def _verify_candidates(rows: DataFrame, distance: int) -> DataFrame:
    """Join probes to index entries and keep the pairs within ``distance`` bits.

    A fingerprint's probes find all its neighbours, so only pairs with ``other < fingerprint`` are needed.
    """
    entries = rows.filter("not is_probe").select(
        "bucket", col("fingerprint").alias("other")
    )
    fingerprint = col("fingerprint")
    other = col("other")
    candidates = rows.filter("is_probe").join(entries, "bucket")
    return candidates.filter(
        (other < fingerprint) & (bit_count(fingerprint.bitwiseXOR(other)) <= distance)
    ).select(fingerprint, other)


def _find_pairs_by_midpoints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Connect fingerprints within ``distance`` bits by grouping them on shared midpoints.

    Two fingerprints match if and only if some point lies within half the distance of both, rounded down for one and
    up for the other. The number of fingerprints that close to a midpoint is bounded, and linking them to one
    representative connects them all. The work per fingerprint is therefore constant, regardless of density.
    """
    masks = lit(generate_flip_masks(range(BITS), 0, math.ceil(distance / 2)))
    fingerprint = col("fingerprint")
    midpoint = col("point")
    midpoints = fingerprints.select(
        fingerprint, explode(masks).alias("mask")
    ).withColumn("point", fingerprint.bitwiseXOR(col("mask")))
    representative = F.min(when(bit_count("mask") <= distance // 2, fingerprint)).over(
        Window.partitionBy(midpoint)
    )
    return midpoints.select(fingerprint, representative.alias("other")).filter(
        fingerprint != col("other")
    )
