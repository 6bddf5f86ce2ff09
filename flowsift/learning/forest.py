"""Random forests trained with MLlib and stored as a node table that can be pruned, calibrated and explained."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from flowsift.functions.arrays import run_starts, to_matrix
from flowsift.functions.numeric import double_array
from flowsift.functions.trees import TreeBuilder, Trees
from flowsift.learning.examples import Examples, FitRequest
from flowsift.schema import SEED
from flowsift.session import map_concurrently, new_scratch_path
from flowsift.sources.artifacts import artifact

log = logging.getLogger(__name__)

_SAVED_NODE_SCHEMA = """
    treeID int, nodeData struct<id: int, impurityStats: array<double>, rawCount: long, gain: double, leftChild: int,
    rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>
"""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``min_split`` is the minimum number of rows required to split a node."""

    trees: int = 20
    max_depth: int = 10
    min_split: int = 2
    balanced: bool = True
    seed: int = SEED


@artifact
class Forest:
    """A fitted forest with each node's weighted class distribution, training row count and impurity decrease."""

    trees: Trees
    class_shares: np.ndarray
    row_counts: np.ndarray
    gains: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        votes = np.zeros((len(features), self.class_shares.shape[1]))
        for leaves in self.trees.leaves_by_tree(features):
            votes += self.class_shares.take(leaves, axis=0)
        return votes / len(self.trees.roots)

    def importances(self, num_features: int) -> np.ndarray:
        return self.trees.gain_shares(self.gains, num_features)

    def node_outputs(self) -> np.ndarray:
        """Return each node's contribution to the class probabilities of a row that ends there."""
        return self.class_shares / len(self.trees.roots)

    def cut_back(self, max_depth: int, min_split: int) -> Self:
        """Return the forest pruned at ``max_depth`` and at nodes with fewer than ``min_split`` rows."""
        trees = self.trees
        nodes = np.arange(len(self.gains))
        should_prune = (trees.levels >= max_depth) | (self.row_counts < min_split)
        children = np.where(should_prune[:, None], nodes[:, None], trees.children)
        reachable = _node_depths(trees.roots, children) >= 0
        reindexed = (np.cumsum(reachable) - 1)[children[reachable]]
        trees = Trees(
            trees.features[reachable],
            trees.thresholds[reachable],
            reindexed,
            trees.levels[reachable],
        )
        return Forest(
            trees,
            self.class_shares[reachable],
            self.row_counts[reachable],
            self.gains[reachable],
        )


def fit_forest(examples: Examples, settings: ForestSettings) -> Forest:
    return fit_forests([FitRequest(examples, settings)])[0]


def fit_forests(fits: Sequence[FitRequest]) -> list[Forest]:
    """Fit one forest per request. Requests that differ only in stopping criteria are pruned from one trained forest."""
    depth = max(settings.max_depth for _, settings in fits)
    full_fits = [
        FitRequest(examples, replace(settings, max_depth=depth, min_split=2))
        for examples, settings in fits
    ]
    distinct = list(dict.fromkeys(full_fits))
    forests = dict(
        zip(
            distinct,
            map_concurrently(
                fits[0].examples.spark, lambda fit: _train_forest(*fit), distinct
            ),
        )
    )
    return [
        forests[fit].cut_back(settings.max_depth, settings.min_split)
        for fit, (_, settings) in zip(full_fits, fits)
    ]


def _train_forest(examples: Examples, settings: ForestSettings) -> Forest:
    class_count = len(examples.classes)
    if not examples.size or not examples.feature_names:
        log.warning(
            "no rows or no features to grow a forest on; all classes get the same probability"
        )
        return Forest(
            TreeBuilder().build(),
            np.ones((1, class_count)) / max(class_count, 1),
            np.zeros(1),
            np.zeros(1),
        )

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(class_count, 2)}}
    training = examples.rows.select(
        array_to_vector(col("features")).alias("features"),
        col("label_code").cast("double").alias("label", metadata=label_metadata),
        double_array(examples.class_weights(settings.balanced))[
            col("label_code")
        ].alias("weight"),
    )
    estimator = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        seed=settings.seed,
    )
    return extract_forest(examples.spark, estimator.fit(training), class_count)


def extract_forest(
    spark: SparkSession, model: RandomForestClassificationModel, class_count: int
) -> Forest:
    """Save a fitted MLlib model and read its nodes back, since the Python API does not expose them."""
    model_path = new_scratch_path(spark, "forest")
    model.save(model_path)
    saved_nodes = spark.read.schema(_SAVED_NODE_SCHEMA).parquet(f"{model_path}/data")
    table = saved_nodes.selectExpr(
        "treeID",
        "nodeData.*",
        "greatest(nodeData.split.featureIndex, 0L) AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
    ).toArrow()
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    nodes = {
        name: table[name].to_numpy()
        for name in table.column_names
        if name not in ("split", "impurityStats")
    }

    global_ids = np.arange(table.num_rows)[:, None]
    local_child_ids = np.column_stack([nodes["leftChild"], nodes["rightChild"]])
    children = np.where(
        local_child_ids < 0,
        global_ids,
        global_ids - nodes["id"][:, None] + local_child_ids,
    )
    trees = Trees(
        nodes["feature"],
        nodes["threshold"],
        children,
        _node_depths(run_starts(nodes["treeID"]), children),
    )
    class_weights = to_matrix(table["impurityStats"])[:, :class_count]
    node_weights = class_weights.sum(axis=1)
    # A tree with an empty bootstrap sample predicts a uniform distribution.
    class_weights = np.where(node_weights[:, None] > 0, class_weights, 1.0)
    shares = class_weights / class_weights.sum(axis=1, keepdims=True)
    return Forest(
        trees, shares, nodes["rawCount"], np.maximum(nodes["gain"], 0) * node_weights
    )


def _node_depths(roots: np.ndarray, children: np.ndarray) -> np.ndarray:
    """Return the depth of each node, or -1 if it is unreachable from every root."""
    depths = np.full(len(children), -1)
    frontier = roots
    while len(frontier):
        depths[frontier] = depths.max() + 1
        frontier = children[frontier].ravel()
        frontier = frontier[depths[frontier] < 0]
    return depths
