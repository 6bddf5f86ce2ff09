import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from flowsift.functions.arrays import to_vectors
from flowsift.functions.kd_tree import find_nearest_neighbours
from flowsift.operators.crowded_cells import POINT, QUERY, split_skewed_cells
from flowsift.operators.neighbours import (
    NeighbourSearchConfig,
    nearest_neighbours,
    find_same_label_neighbours,
)
from flowsift.queries import balancing
from flowsift.schema import FEATURES
from tests.helpers import (
    make_dataframe,
    load,
    collect_sorted_rows,
    to_zero_filled_matrix,
)


def brute_force_neighbours(points: np.ndarray, query_indices, k: int) -> np.ndarray:
    """Return the indices of each query row's k nearest neighbours, excluding itself. Break ties by lowest index."""
    neighbours = []
    for query_index in query_indices:
        order = np.argsort(
            np.square(points - points[query_index]).sum(axis=1), kind="stable"
        )
        neighbours.append(order[order != query_index][:k])
    return np.array(neighbours)


@pytest.fixture(scope="module")
def sample(typical_dir):
    """Return the labelled sample flows, their feature matrix, and the exact neighbours of each attack flow."""
    flows = load(typical_dir, "flows").dropna(subset="label")
    points = to_zero_filled_matrix(flows)
    attack_indices = np.flatnonzero(flows["label"] != "BENIGN")
    return (
        flows,
        points,
        pd.DataFrame(
            brute_force_neighbours(points, attack_indices, 10),
            flows.index[attack_indices],
        ),
    )


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(2, 900),
    st.sampled_from([2, 5, 1_000]),
    st.sampled_from([0.0, 1e10]),
)
def test_kd_tree_search_is_exact_with_ties_and_large_offsets(
    seed, num_points, cardinality, offset
):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, cardinality, (num_points, 3)) + offset * (
        rng.random((num_points, 1)) < 0.1
    )
    query_indices = np.arange(0, num_points, 7)
    neighbours, _ = find_nearest_neighbours(
        points,
        points[query_indices],
        query_indices,
        4,
        np.full(len(query_indices), np.inf),
    )
    assert (
        neighbours[:, : num_points - 1].tolist()
        == brute_force_neighbours(points, query_indices, 4).tolist()
    )


def test_kd_tree_search_avoids_pairwise_comparison_of_duplicates():
    points = np.vstack([np.ones((60_000, 3)), np.zeros((1, 3))])
    neighbours, _ = find_nearest_neighbours(
        points, points, np.arange(len(points)), 2, np.full(len(points), np.inf)
    )
    assert (
        neighbours[:2].tolist() == [[1, 2], [0, 2]] and (neighbours[2:] == [0, 1]).all()
    )


@pytest.mark.parametrize("shard_rows", [10_000, 60], ids=["whole cells", "split cells"])
def test_distributed_search_is_exact_with_many_duplicates(spark, scattered, shard_rows):
    rng = np.random.default_rng(8)
    points = np.floor(rng.exponential([3, 10, 100], (1_500, 3)))
    points[rng.random(1_500) < 1 / 3] = [2, 5, 40]
    flows = make_dataframe(
        spark,
        flow_id=np.arange(1_500),
        label=["x"] * 1_500,
        features=to_vectors(points),
    ).repartition(4)
    config = NeighbourSearchConfig(5, cell_rows=100, shard_rows=shard_rows)
    neighbours_df = nearest_neighbours(flows, col("flow_id") % 2 == 0, config)
    neighbour_ids = [
        row[2]
        for row in collect_sorted_rows(
            neighbours_df, "flow_id", "place", "neighbour_flow_id"
        )
    ]
    assert (
        neighbour_ids
        == brute_force_neighbours(points, range(0, 1_500, 2), 5).ravel().tolist()
    )


def test_same_label_search_is_exact_when_label_exceeds_shard_size(spark):
    points = np.floor(np.random.default_rng(9).exponential([30, 100], (1_500, 2)))
    labels = ["large"] * 1_490 + ["small"] * 10
    flows = make_dataframe(
        spark, flow_id=np.arange(1_500), label=labels, features=to_vectors(points)
    )
    neighbours_df = find_same_label_neighbours(
        flows, lit(True), ["large", "small"], NeighbourSearchConfig(3, shard_rows=80)
    )
    expected = [
        *brute_force_neighbours(points[:1_490], range(1_490), 3),
        *brute_force_neighbours(points[1_490:], range(10), 3) + 1_490,
    ]
    assert [
        row[2]
        for row in collect_sorted_rows(
            neighbours_df, "flow_id", "place", "neighbour_flow_id"
        )
    ] == np.ravel(expected).tolist()


@pytest.mark.parametrize("count", [1_000, 16_000])
def test_skewed_cell_split_output_scales_linearly(spark, count):
    points = to_vectors(np.random.default_rng(10).random((count, 2)))
    df = make_dataframe(
        spark,
        flow_id=np.arange(count),
        features=points,
        cell=[0] * count,
        reach=[2 / count] * count,
    )
    split_df = split_skewed_cells(
        df.withColumn("role", explode(lit([POINT, QUERY]))), 400
    )
    cell_sizes = (
        split_df.groupBy("role", "cell").count().toPandas().groupby("role")["count"]
    )
    assert (
        cell_sizes.max()[POINT] <= 400
        and cell_sizes.sum()[POINT] == count <= cell_sizes.sum()[QUERY] < 2 * count
    )


def test_search_handles_fewer_flows_than_requested_neighbours(spark):
    flows = make_dataframe(
        spark, flow_id=[1, 2, 3], label=["a", "b", "a"], features=[[0.0], [3.0], [0.0]]
    )
    neighbours_df = nearest_neighbours(
        flows, col("flow_id") == 1, NeighbourSearchConfig()
    )
    assert collect_sorted_rows(
        neighbours_df, "place", "neighbour_flow_id", "distance"
    ) == [(1, 3, 0.0), (2, 2, 3.0)]
    assert nearest_neighbours(flows, lit(False), NeighbourSearchConfig()).isEmpty()
    assert nearest_neighbours(
        flows.limit(0), lit(True), NeighbourSearchConfig()
    ).isEmpty()


def test_borderline_rows_match_brute_force_search(spark, typical_dir, sample):
    flows, _, exact_neighbours = sample
    labels = flows["label"][exact_neighbours.index]
    other_class_counts = (
        flows["label"].to_numpy()[exact_neighbours] != labels.to_numpy()[:, None]
    ).sum(axis=1)
    status = np.select(
        [other_class_counts == 10, other_class_counts >= 5], ["noise", "danger"], "safe"
    )
    expected = [
        row
        for row in zip(exact_neighbours.index, labels, other_class_counts, status)
        if (labels == row[1]).sum() > 1
    ]
    assert (
        collect_sorted_rows(balancing.borderline_danger_rows(spark, typical_dir))
        == expected
    )


def test_approximate_search_has_high_recall(spark, typical_dir, sample):
    flows, points, exact_neighbours = sample
    actual = (
        balancing.approx_nearest_neighbours(spark, typical_dir)
        .toPandas()
        .sort_values(["flow_id", "place"])
    )
    assert actual["flow_id"].tolist() == exact_neighbours.index.repeat(10).tolist()
    query_points, neighbour_points = (
        points[flows.index.get_indexer(actual[name])]
        for name in ("flow_id", "neighbour_flow_id")
    )
    np.testing.assert_allclose(
        actual["distance"], np.linalg.norm(query_points - neighbour_points, axis=1)
    )
    kth_distance = np.linalg.norm(
        query_points - points[exact_neighbours[9].repeat(10)], axis=1
    ) * (1 + 1e-12)
    assert (actual["distance"] <= kth_distance).mean() > 0.95
    assert (actual["distance"] <= 1.5 * kth_distance).all()


def test_oversampling_interpolates_between_danger_flows_and_same_class_neighbours(
    spark, typical_dir, sample
):
    flows, points, exact_neighbours = sample
    synthetic = (
        balancing.borderline_oversample(spark, typical_dir).toArrow().to_pandas()
    )
    query_labels = flows.loc[exact_neighbours.index, ["label"]].to_numpy()
    other_class_counts = pd.Series(
        (flows["label"].to_numpy()[exact_neighbours] != query_labels).sum(axis=1)
    )
    danger_labels = flows["label"][
        exact_neighbours.index[other_class_counts.between(5, 9)]
    ]
    assert set(synthetic["seed_flow_id"]) == set(danger_labels.index)
    assert synthetic["gap"].between(0, 1).all() and synthetic[
        "gap"
    ].mean() == pytest.approx(0.5, abs=0.01)
    for label, class_samples in synthetic.groupby("label"):
        class_flow_ids = flows.index[flows["label"] == label]
        assert sorted(class_samples["synthetic_no"]) == list(
            range(1, 100_001 - len(class_flow_ids))
        )
        for seed_id, neighbour_ids in class_samples.groupby("seed_flow_id")[
            "neighbour_flow_id"
        ]:
            (nearest_indices,) = brute_force_neighbours(
                points[flows["label"] == label], [class_flow_ids.get_loc(seed_id)], 5
            )
            assert set(neighbour_ids) == set(class_flow_ids[nearest_indices])
    durations = pd.Series(points[:, FEATURES.index("flow_duration")], flows.index)
    start, end = (
        durations[synthetic[name]].to_numpy()
        for name in ("seed_flow_id", "neighbour_flow_id")
    )
    np.testing.assert_allclose(
        synthetic["flow_duration"], start + synthetic["gap"] * (end - start)
    )
