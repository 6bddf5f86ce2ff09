"""Query planning for Hamming distance search using the general pigeonhole principle (Qin et al., ICDE 2018).

Split the 64 bits into m partitions and assign each a threshold of at least -1, summing to ``distance - m + 1``. For any
such assignment, two fingerprints within the distance have a partition in which they differ by at most its threshold.
Each query fingerprint can therefore use the thresholds that minimise its estimated candidate count.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BITS = 64
# A probe is shuffled and sorted, which costs as much as comparing several candidates.
PROBE_COST = 8.0
_SLICE_BITS = 11


@dataclass(frozen=True)
class PartitionLayout:
    """The bit positions of each partition. Partitions are split into low-cardinality slices to build histograms."""

    partitions: Sequence[Sequence[int]]

    def slices(self) -> list[tuple[int, list[int]]]:
        """Return the partition index and bit positions of each slice."""
        return [
            (part_idx, slice_bits.tolist())
            for part_idx, bits in enumerate(self.partitions)
            for slice_bits in np.array_split(bits, math.ceil(len(bits) / _SLICE_BITS))
        ]

    def histograms(self, fingerprints: np.ndarray) -> np.ndarray:
        """Compute a histogram of the fingerprints' values in each slice."""
        return np.stack(
            [
                np.bincount(_pack_bits(fingerprints, bits), minlength=1 << _SLICE_BITS)
                for _, bits in self.slices()
            ]
        )


@dataclass(frozen=True)
class ProbePlan:
    """A partition layout and the slice histograms of all fingerprints, used to estimate candidate counts."""

    layout: PartitionLayout
    histograms: np.ndarray
    distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost thresholds, with shape (partitions, fingerprints). Assumes independent slices."""
        count = self.histograms[0].sum()
        radii = range(self.distance + 1)
        probs = np.zeros((len(self.layout.partitions), len(radii), len(fingerprints)))
        probs[:, 0] = 1.0
        for (part_idx, bits), freqs in zip(
            self.layout.slices(), self.histograms / count
        ):
            values, keys = np.arange(1 << len(bits)), _pack_bits(fingerprints, bits)
            pmf = [
                freqs[
                    values[:, None] ^ generate_flip_masks(range(len(bits)), r, r)
                ].sum(axis=1)[keys]
                for r in radii
            ]
            probs[part_idx] = [
                sum(probs[part_idx, r - step] * pmf[step] for step in range(r + 1))
                for r in radii
            ]
        num_probes = np.array(
            [
                [_hamming_ball_size(len(bits), r) for r in radii]
                for bits in self.layout.partitions
            ]
        )
        return optimize_thresholds(
            count * probs.cumsum(axis=1) + PROBE_COST * num_probes[:, :, None]
        )[0]

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (partition index, probe keys, query fingerprints). A key holds the partition's bits, unshifted."""
        for part_idx, (bits, thresholds) in enumerate(
            zip(self.layout.partitions, self.thresholds(fingerprints))
        ):
            for radius in range(self.distance + 1):
                queries = fingerprints[thresholds >= radius]
                if len(queries):
                    masks = generate_flip_masks(bits, radius, radius)
                    for chunk in np.array_split(
                        queries, min(math.ceil(len(masks) / 32), len(queries))
                    ):
                        yield part_idx, (
                            (chunk & to_bitmask(bits))[:, None] ^ masks
                        ).ravel(), chunk.repeat(len(masks))


def choose_layout(
    cooccurrence: np.ndarray, num_fingerprints: int, distance: int
) -> PartitionLayout:
    """Group correlated bits into evenly sized partitions.

    ``cooccurrence[i, j]`` is the number of fingerprints with both bits set. Correlated bits have poor selectivity.
    Grouping them in one partition keeps the others selective, and fingerprints in its hot buckets can skip it.
    """
    means = np.diag(cooccurrence) / num_fingerprints
    covariance = cooccurrence / num_fingerprints - np.outer(means, means)
    std_products = np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))
    # Treat a constant bit as fully correlated: like a duplicated bit, it adds no selectivity.
    correlation = np.divide(
        np.abs(covariance),
        std_products,
        out=np.ones_like(std_products),
        where=std_products > 0,
    )
    unassigned, partitions = list(range(BITS)), []
    for width in _partition_widths(_partition_count(num_fingerprints, distance)):
        group = []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(group)
    return PartitionLayout(partitions)


def optimize_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the optimal thresholds and total cost by dynamic programming over ``costs[partition, threshold, query]``.

    Exactly ``distance + 1`` units must be allocated. A threshold t consumes t + 1; -1 consumes none and has zero cost.
    """
    num_partitions, budget, num_queries = costs.shape
    costs = np.concatenate([np.zeros((num_partitions, 1, num_queries)), costs], axis=1)
    min_costs = np.full((budget + 1, num_queries), np.inf)
    min_costs[0] = 0.0
    choices = np.zeros(costs.shape, dtype=np.int64)
    for part_idx in range(num_partitions):
        for used in range(budget, -1, -1):
            options = costs[part_idx, : used + 1] + min_costs[used::-1]
            choices[part_idx, used], min_costs[used] = options.argmin(
                axis=0
            ), options.min(axis=0)
    thresholds = np.empty((num_partitions, num_queries), dtype=np.int64)
    remaining = np.full(num_queries, budget)
    for part_idx in reversed(range(num_partitions)):
        allocated = choices[part_idx, remaining, np.arange(num_queries)]
        thresholds[part_idx], remaining = allocated - 1, remaining - allocated
    return thresholds, min_costs[budget]


def generate_flip_masks(
    bits: Sequence[int], min_flips: int, max_flips: int
) -> np.ndarray:
    """Return all masks with between ``min_flips`` and ``max_flips`` of the given bits set, inclusive."""
    return np.array(
        [
            to_bitmask(c)
            for k in range(min_flips, max_flips + 1)
            for c in combinations(bits, k)
        ],
        np.int64,
    )


def to_bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _partition_count(num_fingerprints: int, distance: int) -> int:
    """Choose the number of partitions with the lowest estimated cost.

    Many narrow partitions need few probes. As the corpus grows, fewer and wider ones keep the buckets small.
    """

    def estimate_cost(num_partitions: int) -> float:
        costs = [
            [
                [
                    _hamming_ball_size(width, r)
                    * (PROBE_COST + num_fingerprints / 2**width)
                ]
                for r in range(distance + 1)
            ]
            for width in _partition_widths(num_partitions)
        ]
        return optimize_thresholds(np.array(costs))[1][0] + PROBE_COST * num_partitions

    return min(range(1, distance + 2), key=estimate_cost)


def _partition_widths(num_partitions: int) -> list[int]:
    return [(BITS + part_idx) // num_partitions for part_idx in range(num_partitions)]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, k) for k in range(radius + 1))


def _pack_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )
