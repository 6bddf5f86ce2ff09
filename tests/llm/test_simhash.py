import itertools
import re

import numpy as np
import pytest
import xxhash

from flowsift.llm import queries
from flowsift.llm.hamming import find_hamming_pairs
from flowsift.llm.pigeonhole import (
    PartitionLayout,
    ProbePlan,
    optimize_thresholds,
    choose_layout,
    to_bitmask,
)
from flowsift.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.helpers import make_dataframe, collect_sorted_rows
from tests.llm.helpers import generate_text, find_connected_components, read_table_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_duplicate_groups(
    texts: dict[int, str | None],
) -> list[tuple[int, int, int]]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return sorted(
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in find_connected_components(fingerprints, edges).items()
    )


def make_clustered_fingerprints() -> np.ndarray:
    """Generate isolated fingerprints, short near-duplicate chains, and a dense cluster differing in only a few bits."""
    rng = np.random.default_rng(3)
    fingerprints = rng.integers(-(2**63), 2**63, 300).tolist()
    for _ in range(500):
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ to_bitmask(rng.choice(64, rng.integers(1, 5), False).tolist())
        )
    variable_bits = rng.choice(64, 24, replace=False)
    fingerprints += [
        fingerprints[0]
        ^ to_bitmask(rng.choice(variable_bits, rng.integers(1, 7), False).tolist())
        for _ in range(500)
    ]
    return np.unique(fingerprints)


def find_pairs_within_distance(
    values: np.ndarray, distance: int
) -> set[tuple[int, int]]:
    larger_idx, smaller_idx = np.nonzero(
        np.tril(
            np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= distance, -1
        )
    )
    return set(zip(values[larger_idx].tolist(), values[smaller_idx].tolist()))


def test_simhash_groups_match_brute_force_reference(spark, tiny_dir):
    expected = reference_duplicate_groups(
        {row["doc_id"]: row["text"] for row in read_table_rows(tiny_dir, "documents")}
    )
    assert any(doc_id != root for doc_id, _, root in expected)
    assert collect_sorted_rows(queries.simhash_groups(spark, tiny_dir)) == [
        (i, f"{bits:016x}", root) for i, bits, root in expected
    ]


def test_handles_edge_case_texts_duplicate_rows_and_column_name_collisions(
    spark, scattered
):
    long_text = generate_text(40_000, 1)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "a b",
        "A\x0bB",
        "a\xa0b",
        "É x y",
        "é x y",
        long_text,
        long_text + " end",
        "x " * 70_000,
    ]
    rows = [(doc_id, text, "mine", 0) for doc_id, text in enumerate(texts)]
    docs = spark.createDataFrame(
        [*rows, rows[3], (None, "One", "", 0)],
        "doc_id long, text string, fingerprint string, salt int",
    )
    expected = reference_duplicate_groups(dict(enumerate(texts)))
    actual = [
        (doc_id, bits % 2**64, root)
        for doc_id, bits, root in collect_sorted_rows(near_duplicate_groups(docs))
    ]
    assert actual == sorted([*expected, expected[3]])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        0,
        3,
        5,
        7,
        8,
        9,
        10,
        12,
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        near_duplicate_groups(
            spark.createDataFrame([], "doc_id long, text string")
        ).count()
        == 0
    )


@pytest.mark.parametrize("distance, bucket_rows", [(2, 10**6), (2, 8), (3, 30), (1, 8)])
def test_hamming_pairs_are_within_distance_and_preserve_connected_components(
    spark, scattered, distance, bucket_rows
):
    fingerprints = make_clustered_fingerprints()
    expected = find_pairs_within_distance(fingerprints, distance)
    pairs = find_hamming_pairs(
        make_dataframe(spark, fingerprint=fingerprints), distance, bucket_rows
    ).collect()
    actual = {(max(pair), min(pair)) for pair in pairs}
    assert actual == expected if bucket_rows > len(fingerprints) else actual <= expected
    assert find_connected_components(
        fingerprints.tolist(), actual
    ) == find_connected_components(fingerprints.tolist(), expected)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(4, 4, 50)).cumsum(axis=1) ** 3
    thresholds, totals = optimize_thresholds(costs)
    candidates = [
        candidate
        for candidate in itertools.product(range(-1, 4), repeat=4)
        if sum(candidate) == 0
    ]
    for query in range(50):
        candidate_costs = {
            candidate: sum(
                costs[partition, t, query]
                for partition, t in enumerate(candidate)
                if t >= 0
            )
            for candidate in candidates
        }
        assert (
            candidate_costs[tuple(thresholds[:, query])]
            == pytest.approx(min(candidate_costs.values()))
            == totals[query]
        )


def test_correlated_bits_share_a_partition_that_is_not_probed():
    bits = np.random.default_rng(0).integers(0, 2, (5000, 64))
    correlated_bits = list(range(0, 63, 3))
    bits[:, correlated_bits] = bits[:, [0]]
    layout = choose_layout(bits.T @ bits, len(bits), 2)
    assert sorted(layout.partitions[0]) == correlated_bits
    fingerprints = (bits << np.arange(64)).sum(axis=1)
    thresholds = ProbePlan(layout, layout.histograms(fingerprints), 2).thresholds(
        fingerprints
    )
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_large_corpus_uses_wider_partitions_without_missing_pairs():
    corpus_size = 10**10
    layout = choose_layout(
        corpus_size * (np.ones((64, 64)) + np.eye(64)) / 4, corpus_size, 2
    )
    assert isinstance(layout, PartitionLayout) and list(
        map(len, layout.partitions)
    ) == [32, 32]
    fingerprints = make_clustered_fingerprints()
    plan = ProbePlan(layout, layout.histograms(fingerprints), 2)
    probes = {
        (partition, *probe)
        for partition, keys, query_fingerprints in plan.probes(fingerprints)
        for probe in zip(keys.tolist(), query_fingerprints.tolist())
    }
    for query, neighbor in find_pairs_within_distance(fingerprints, 2):
        assert any(
            (partition, neighbor & to_bitmask(bits), query) in probes
            for partition, bits in enumerate(layout.partitions)
        )
