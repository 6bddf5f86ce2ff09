"""Unsupervised outlier detection with an isolation forest (Liu, Ting and Zhou, 2008)."""

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from flowsift.functions.arrays import to_matrix
from flowsift.functions.numeric import feature_vector
from flowsift.functions.randomness import random_fraction
from flowsift.functions.trees import TreeBuilder, Trees
from flowsift.operators.bounded import collect_bounded
from flowsift.operators.percentiles import exact_percentiles
from flowsift.schema import FLOW_ID, SEED
from flowsift.session import checkpoint_dataframe
from flowsift.sources.artifacts import artifact

TREES = 100
ROWS_PER_TREE = 256
THRESHOLD_PERCENTILE = 0.99
_TREE_SCHEMA = """
    tree long, features array<long>, thresholds array<double>, children array<array<long>>, levels array<long>,
    row_counts array<long>
"""


@artifact
class OutlierDetector:
    """A fitted isolation forest. ``path_lengths`` holds each leaf's expected path length, divided by the average."""

    feature_names: list[str]
    trees: Trees
    path_lengths: np.ndarray
    threshold: float = 1.0

    def anomaly_score(self, flows: DataFrame) -> Column:
        """Return the anomaly score in (0, 1]. Flows isolated in fewer random splits score higher."""
        trees = self.trees
        path_lengths = self.path_lengths

        @arrow_udf("double")
        def isolation_score(features: pa.Array) -> pa.Array:
            total = sum(
                path_lengths.take(leaves)
                for leaves in trees.leaves(to_matrix(features))
            )
            return pa.array(np.exp2(-total / len(trees.roots)))

        return isolation_score(feature_vector(flows, self.feature_names)).alias(
            "anomaly_score"
        )

    def flag(self, scored: DataFrame) -> DataFrame:
        """Add ``is_outlier``, which is true where ``anomaly_score`` exceeds the threshold."""
        return scored.withColumn("is_outlier", col("anomaly_score") > self.threshold)


def fit_outlier_detector(
    flows: DataFrame, feature_names: Sequence[str], seed: int = SEED
) -> tuple[OutlierDetector, DataFrame]:
    """Fit a detector that flags the top 1% of flows; return it with every flow's ``anomaly_score`` and ``is_outlier``."""
    detector = _build_isolation_forest(flows, list(feature_names), seed)
    scores = checkpoint_dataframe(flows.select(FLOW_ID, detector.anomaly_score(flows)))
    percentiles = exact_percentiles(scores, ["anomaly_score"], [THRESHOLD_PERCENTILE])[
        "anomaly_score"
    ]
    if percentiles.value_count:
        detector = replace(detector, threshold=percentiles.values[0])
    return detector, detector.flag(scores)


def _build_isolation_forest(
    flows: DataFrame, feature_names: list[str], seed: int
) -> OutlierDetector:
    sampled_ids = _sample_flow_ids(flows, seed)
    if not sampled_ids.size:
        return OutlierDetector(feature_names, TreeBuilder().build(), np.ones(1))

    def fit_tree(rows: pa.Table) -> pa.Table:
        tree_id = rows["tree"][0].as_py()
        points = to_matrix(rows.sort_by(FLOW_ID)["features"])
        tree, row_counts = _build_isolation_tree(
            points, np.random.default_rng([seed, tree_id])
        )
        nodes = vars(tree) | {"row_counts": row_counts}
        return pa.table(
            {"tree": [tree_id]}
            | {name: [values.tolist()] for name, values in nodes.items()}
        )

    assignments = pa.table(
        {
            "tree": np.arange(TREES).repeat(sampled_ids.shape[1]),
            FLOW_ID: sampled_ids.ravel(),
        }
    )
    fitted_trees = (
        flows.join(broadcast(flows.sparkSession.createDataFrame(assignments)), FLOW_ID)
        .select("tree", FLOW_ID, feature_vector(flows, feature_names).alias("features"))
        .groupBy("tree")
        .applyInArrow(fit_tree, _TREE_SCHEMA)
    )
    rows = sorted(fitted_trees.collect())
    trees = Trees.concatenate(
        [
            Trees(
                *map(np.array, (row.features, row.thresholds, row.children, row.levels))
            )
            for row in rows
        ]
    )
    lengths = trees.levels + _average_path_length(
        np.concatenate([row.row_counts for row in rows])
    )
    avg_length = _average_path_length(np.array(sampled_ids.shape[1]))
    return OutlierDetector(
        feature_names,
        trees,
        lengths / avg_length if avg_length else np.ones(len(lengths)),
    )


def _sample_flow_ids(flows: DataFrame, seed: int) -> np.ndarray:
    """Sample each tree's flow IDs without replacement from a bounded random pool, as a trees x rows array."""
    pool_size = TREES * ROWS_PER_TREE
    pool = flows.filter(
        random_fraction("isolation", FLOW_ID, seed=seed)
        < pool_size / max(flows.count(), 1)
    )
    ids = np.sort(
        collect_bounded(pool.select(FLOW_ID), 2 * pool_size, "sampled flows")[
            FLOW_ID
        ].to_numpy()
    )
    rng = np.random.default_rng(seed)
    return np.array(
        [
            rng.choice(ids, min(ROWS_PER_TREE, len(ids)), replace=False)
            for _ in range(TREES)
        ]
    )


def _build_isolation_tree(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[Trees, np.ndarray]:
    """Build a tree of random splits and return it with the row count of each node."""
    builder = TreeBuilder()
    row_counts = [len(points)]
    max_depth = math.ceil(math.log2(len(points)))
    stack = [(0, points)]
    while stack:
        node, node_points = stack.pop()
        lows = node_points.min(axis=0)
        highs = node_points.max(axis=0)
        splittable_features = np.flatnonzero(lows < highs)
        if builder.levels[node] < max_depth and len(splittable_features):
            feature = splittable_features[rng.integers(len(splittable_features))]
            threshold = min(
                rng.uniform(lows[feature], highs[feature]),
                np.nextafter(highs[feature], -np.inf),
            )
            right_mask = node_points[:, feature] > threshold
            child_points = (node_points[~right_mask], node_points[right_mask])
            stack += zip(builder.split(node, feature, threshold), child_points)
            row_counts += map(len, child_points)
    return builder.build(), np.array(row_counts)


def _average_path_length(row_counts: np.ndarray) -> np.ndarray:
    """Return the expected number of further random splits needed to isolate one of ``row_counts`` rows."""
    harmonic = np.log(np.maximum(row_counts - 1, 1)) + np.euler_gamma
    return np.where(
        row_counts > 2,
        2 * harmonic - 2 * (row_counts - 1) / row_counts,
        row_counts - 1.0,
    )
