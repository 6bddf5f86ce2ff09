import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flowsift.llm import nn_descent, queries
from flowsift.llm.embedding_dedup import near_duplicate_vectors
from flowsift.llm.nn_descent import (
    DescentSettings,
    audit_recall,
    compare_blocks,
    run_nn_descent,
)
from flowsift.llm.projection_trees import leaves
from tests.helpers import INF, NAN, make_dataframe, collect_sorted_rows
from tests.llm.helpers import find_connected_components, read_table_rows


def make_vector_cluster(
    rng: np.random.Generator, size: int, noise: float, centre: np.ndarray | None = None
) -> np.ndarray:
    return (
        rng.standard_normal(32) if centre is None else centre
    ) + noise * rng.standard_normal((size, 32))


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def reference_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = exact_adjacency_matrix(vectors)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return one random unit vector per input vector, with the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def make_cluster_with_near_duplicates(
    rng: np.random.Generator, size: int, num_pairs: int
) -> np.ndarray:
    """Generate vectors with a pairwise cosine similarity of about 0.9, including ``num_pairs`` pairs at 0.955."""
    offsets = rng.standard_normal((size - num_pairs, 63))
    offsets /= np.linalg.norm(offsets, axis=1, keepdims=True)
    offsets = np.concatenate(
        [offsets, make_vectors_at_cosine(rng, offsets[:num_pairs], 0.55)]
    )
    return rng.permutation(np.column_stack([np.full(size, 3.0), offsets]))


def test_pairs_exact_duplicates_and_dense_clusters_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centre = rng.standard_normal(32)
    adjacent_clusters = [
        make_vector_cluster(rng, 120, 0.01, centre),
        make_vector_cluster(
            rng, 120, 0.01, make_vector_cluster(rng, 1, 0.2, centre)[0]
        ),
    ]
    clusters = [make_vector_cluster(rng, 2, 0.1) for _ in range(100)] + [
        make_vector_cluster(rng, 20, 0.2),
        make_vector_cluster(rng, 300, 0.19),
        make_vector_cluster(rng, 200, 0),
    ]
    vectors = rng.permutation(
        np.concatenate(
            [
                rng.standard_normal((800, 32)),
                *adjacent_clusters,
                *clusters,
                *clusters[-3:-1],
            ]
        )
    )
    df = make_dataframe(
        spark, vec_id=np.arange(len(vectors)), embedding=vectors.tolist()
    )
    result_df = near_duplicate_vectors(
        df, DescentSettings(leaf_size=128, max_neighbours=32), tile_rows=100
    )
    assert collect_sorted_rows(
        result_df.drop("audited_recall")
    ) == reference_duplicate_groups(vectors)


def test_nn_descent_improves_initial_graph_and_audit_matches_true_recall(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([make_vector_cluster(rng, 25, 0.2) for _ in range(30)])
    points_df = make_dataframe(
        spark, id=np.arange(len(vectors)), vector=vectors.tolist()
    )
    settings = DescentSettings(neighbours=4)
    seeded = compare_blocks(
        points_df, leaves(points_df, len(vectors), range(2), 8, 0), None, settings
    )
    refined = run_nn_descent(points_df, seeded)
    # NN-Descent can converge with a cluster split in two. A failed audit adds new trees, which connect the halves.
    reseeded = run_nn_descent(
        points_df,
        compare_blocks(
            points_df,
            leaves(points_df, len(vectors), range(2, 4), 8, 0),
            refined,
            settings,
        ),
    )

    adjacency = exact_adjacency_matrix(vectors)
    recalls = []
    for graph in (seeded, refined, reseeded):
        edges = np.array(graph.links().collect())
        assert adjacency[edges[:, 0], edges[:, 1]].all()
        actual_degrees = np.bincount(edges[:, 0], minlength=len(vectors))
        expected_degrees = adjacency.sum(axis=1)
        recalls.append(
            np.mean(
                actual_degrees[expected_degrees > 0]
                / expected_degrees[expected_degrees > 0]
            )
        )
        assert audit_recall(points_df, graph) == pytest.approx(recalls[-1])
    assert 2 * recalls[0] < recalls[1] < recalls[2] and recalls[2] > 0.97
    assert (
        refined.rows.where("cosine >= 0.95")
        .groupBy("id")
        .count()
        .agg(F.max("count"))
        .first()[0]
        > 16
    )


def test_leaf_size_stays_bounded_with_many_near_duplicates(spark):
    vectors = make_vector_cluster(np.random.default_rng(2), 3000, 1e-6)
    points_df = make_dataframe(spark, id=np.arange(3000), vector=vectors.tolist())
    sizes = [
        row["count"]
        for row in leaves(points_df, 3000, range(2), 50, 0)
        .groupBy("block")
        .count()
        .collect()
    ]
    assert sum(sizes) == 6000 and max(sizes) <= 100


def test_finds_pairs_in_large_cluster_just_below_threshold_without_audit(spark):
    vectors = make_cluster_with_near_duplicates(np.random.default_rng(3), 4000, 200)
    df = make_dataframe(
        spark, vec_id=np.arange(len(vectors)), embedding=vectors.tolist()
    )
    settings = DescentSettings(leaf_size=32, max_passes=1, audit_queries=1)
    actual = (
        near_duplicate_vectors(df, settings, tile_rows=500)
        .toPandas()
        .sort_values("vec_id")
    )
    expected_degrees = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (actual["n_links"] <= expected_degrees).all()
    assert actual["n_links"].sum() / expected_degrees.sum() >= settings.target_recall


def test_falls_back_to_brute_force_when_last_descent_misses_target_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(nn_descent, "tree_count", lambda *_: 1)
    vectors = make_cluster_with_near_duplicates(np.random.default_rng(4), 1000, 100)
    df = make_dataframe(
        spark, vec_id=np.arange(len(vectors)), embedding=vectors.tolist()
    )
    result_df = near_duplicate_vectors(
        df, DescentSettings(leaf_size=8, max_passes=0, max_descents=1), tile_rows=300
    )
    assert collect_sorted_rows(result_df) == [
        (*row, 1.0) for row in reference_duplicate_groups(vectors)
    ]


def test_connects_saturated_clusters_in_same_group_but_different_leaves(spark):
    vectors = make_vector_cluster(np.random.default_rng(5), 60, 0.01)
    points_df = make_dataframe(spark, id=np.arange(60), vector=vectors.tolist())
    settings = DescentSettings(max_neighbours=8)
    disconnected = compare_blocks(
        points_df, points_df.selectExpr("id % 3 AS block", "id"), None, settings
    )
    connected = nn_descent.compare_large_groups(
        points_df, points_df.selectExpr("0 AS crowd", "id"), disconnected, tile_rows=16
    )
    assert disconnected.saturated().count() == 60
    assert set(
        find_connected_components(range(60), connected.ties().collect()).values()
    ) == {0}


def test_edge_case_vectors_have_no_matches(spark):
    edge_case_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, NAN],
        [INF, 1.0],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
    ]
    rows = [*enumerate(edge_case_vectors), (20, [1.0, 1.0]), (20, [1.0, 1.0])]
    rows += [(21, [1e300, 1e300]), (22, [1e-300, 1e-300]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.withColumns({"id": lit(0), "kept": lit(0)})
    assert collect_sorted_rows(near_duplicate_vectors(df).drop("audited_recall")) == [
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(edge_case_vectors))],
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False), (22, 3, 20, False)],
    ]


def test_empty_input_returns_empty_result(spark):
    assert (
        near_duplicate_vectors(
            spark.createDataFrame([], "vec_id long, embedding array<float>")
        ).count()
        == 0
    )


def test_job_matches_brute_force(spark, tiny_dir):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(
                read_table_rows(tiny_dir, "embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    assert collect_sorted_rows(
        queries.embedding_groups(spark, tiny_dir).drop("audited_recall")
    ) == reference_duplicate_groups(vectors)
