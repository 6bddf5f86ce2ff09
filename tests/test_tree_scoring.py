"""Tests for batch scoring with fitted trees and for scoring the same rows with multiple models."""

import numpy as np
import pytest

from flowsift.functions.trees import TreeBuilder
from flowsift.learning.classifier import SoftVote, score_models
from tests.helpers import make_dataframe, collect_sorted_rows


@pytest.mark.parametrize("dtype", [float, np.uint8])
@pytest.mark.parametrize("depth", [0, 6, 9])
def test_columnar_leaf_assignment_matches_path_traversal(depth, dtype):
    rng = np.random.default_rng(3)
    builder = TreeBuilder(5)
    for node, level in enumerate(builder.levels):
        if node and level < depth and rng.random() < 0.8:
            builder.split(node, rng.integers(4), rng.integers(0, 16) / 2)
    trees = builder.build()
    features = rng.integers(0, 8, (3_000, 4)).astype(dtype)
    if dtype is float:
        features[:3] = [[np.nan], [np.inf], [-np.inf]]
    assert trees.levels.max() == depth
    np.testing.assert_array_equal(
        list(trees.leaves_by_tree(features)), trees.leaves(features)
    )


def test_ensemble_reuses_base_model_predictions(spark):
    class CallCountingClassifier:
        """Stub classifier that adds the number of previous calls to its output."""

        def __init__(self, factor: float):
            self.factor, self.calls = factor, -1

        def probabilities(self, features: np.ndarray) -> np.ndarray:
            self.calls += 1
            return features * self.factor + self.calls

    base_models = {"a": CallCountingClassifier(1.0), "b": CallCountingClassifier(3.0)}
    features_df = make_dataframe(
        spark, flow_id=[1, 2], features=[[1.0, 2.0], [3.0, 4.0]]
    ).repartition(1)
    scored_df = score_models(
        features_df, base_models | {"vote": SoftVote(list(base_models.values()))}
    )
    actual = [
        row[2]
        for row in collect_sorted_rows(scored_df, "flow_id", "model", "probabilities")
    ]
    assert actual == [[1, 2], [3, 6], [2, 4], [3, 4], [9, 12], [6, 8]]
