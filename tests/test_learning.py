"""Test models and explainers against brute-force reference implementations on small synthetic datasets."""

import gc
import itertools
import math
import pickle
import weakref
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col, lit

from flowsift.errors import InvalidDataError
from flowsift.functions.arrays import to_matrix
from flowsift.learning import explain, forest
from flowsift.learning.classifier import Detector
from flowsift.learning.examples import Examples
from flowsift.learning.forest import ForestSettings, fit_forest
from flowsift.learning.isolation import fit_outlier_detector
from flowsift.operators.features import Align, Caps
from tests.helpers import NAN, make_dataframe, collect_sorted_rows

_RNG = np.random.default_rng(9)
FEATURE_MATRIX = np.column_stack(
    [_RNG.integers(0, 8, (900, 3)), np.full(900, 4)]
).astype(float)
LABEL_CODES = np.where(
    _RNG.random(900) < 0.1,
    _RNG.integers(0, 3, 900),
    (FEATURE_MATRIX[:, 0] > 4) * (1 + (FEATURE_MATRIX[:, 1] > 5)),
)
FEATURE_NAMES = ["strong", "weak", "noise", "constant"]


@pytest.fixture(scope="module")
def flows(spark):
    labels = np.array(list("abc"))[LABEL_CODES]
    return make_dataframe(
        spark,
        flow_id=np.arange(len(FEATURE_MATRIX)),
        **dict(zip(FEATURE_NAMES, FEATURE_MATRIX.T)),
        label=labels,
    )


@pytest.fixture(scope="module")
def examples(flows):
    return Examples.from_flows(flows)


@pytest.fixture(scope="module")
def small_forest(examples):
    return fit_forest(examples, ForestSettings(trees=5, max_depth=6))


@pytest.fixture(scope="module")
def wide_examples(spark):
    """Return examples with 30 continuous features that populate every bin."""
    values = np.random.default_rng(11).normal(LABEL_CODES, 2, (30, len(LABEL_CODES)))
    columns = {f"x{index}": column for index, column in enumerate(values)}
    flows = make_dataframe(
        spark,
        flow_id=np.arange(len(LABEL_CODES)),
        **columns,
        label=np.array(list("abc"))[LABEL_CODES],
    )
    examples = Examples.from_flows(flows)
    return replace(examples, rows=examples.rows.repartition(4))


def boost_by_brute_force(
    weights: np.ndarray, iterations: int, max_depth: int
) -> np.ndarray:
    """Return class probabilities from softmax boosting with an exhaustive split search on unbinned features."""

    def fit_predict_tree(
        mask: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        remaining_depth: int,
    ) -> np.ndarray:
        def node_score(node_mask: np.ndarray) -> float:
            return gradient[node_mask].sum() ** 2 / (hessian[node_mask].sum() + 1)

        splits = [
            (mask & (values <= threshold), mask & (values > threshold))
            for values in FEATURE_MATRIX.T
            for threshold in np.unique(values)
        ]
        splits = [
            split
            for split in splits
            if min(hessian[child].sum() for child in split) >= 1
        ]
        best_split = max(
            splits, key=lambda split: sum(map(node_score, split)), default=None
        )
        if (
            remaining_depth
            and best_split
            and sum(map(node_score, best_split)) - node_score(mask) > 1e-6
        ):
            return sum(
                fit_predict_tree(child, gradient, hessian, remaining_depth - 1)
                for child in best_split
            )
        return mask * -0.1 * gradient[mask].sum() / (hessian[mask].sum() + 1)

    margins = np.zeros((3, len(FEATURE_MATRIX)))
    for _ in range(iterations):
        for label_code, prob in enumerate(
            np.exp(margins) / np.exp(margins).sum(axis=0)
        ):
            gradient, hessian = weights * (
                prob - (LABEL_CODES == label_code)
            ), weights * 2 * prob * (1 - prob)
            margins[label_code] += fit_predict_tree(
                np.ones(len(FEATURE_MATRIX), bool), gradient, hessian, max_depth
            )
    return (np.exp(margins) / np.exp(margins).sum(axis=0)).T


def test_examples_reject_fully_unlabelled_data(flows):
    with pytest.raises(InvalidDataError):
        Examples.from_flows(flows.withColumn("label", lit(None).cast("string")))


def test_extracted_forest_matches_mllib_predictions(spark, examples):
    train_df = examples.rows.withColumns(
        {"raw": col("features"), "features": array_to_vector(col("features"))}
    )
    model = RandomForestClassifier(
        labelCol="label_code", numTrees=4, maxDepth=6, seed=1
    ).fit(train_df)
    scored = (
        model.transform(train_df)
        .select("raw", vector_to_array(col("probability")).alias("expected"))
        .toArrow()
    )
    actual = forest.extract_forest(spark, model, 3).probabilities(
        to_matrix(scored["raw"])
    )
    np.testing.assert_allclose(actual, to_matrix(scored["expected"]), atol=1e-12)


def test_forest_is_independent_of_partitioning(flows, small_forest):
    refitted_forest = fit_forest(
        Examples.from_flows(flows.repartition(3)), ForestSettings(trees=5, max_depth=6)
    )
    assert (
        refitted_forest.probabilities(FEATURE_MATRIX)
        == small_forest.probabilities(FEATURE_MATRIX)
    ).all()


def test_pruning_respects_max_depth_and_min_split(small_forest):
    pruned = small_forest.cut_back(max_depth=3, min_split=200)
    assert (
        pruned.trees.levels.max() == 3
        and pruned.row_counts[pruned.trees.is_split].min() >= 200
    )
    assert (
        pruned.row_counts[~pruned.trees.is_split].sum()
        == pruned.row_counts[pruned.trees.roots].sum()
    )
    assert (
        small_forest.cut_back(6, 2).probabilities(FEATURE_MATRIX)
        == small_forest.probabilities(FEATURE_MATRIX)
    ).all()
    assert small_forest.cut_back(0, 2).importances(4).tolist() == [0, 0, 0, 0]


def test_detector_applies_preprocessing_and_preserves_input_columns(
    spark, workspace, small_forest
):
    workspace.save(
        "model",
        Detector(
            small_forest,
            FEATURE_NAMES,
            list("abc"),
            [Align(FEATURE_NAMES), Caps({"strong": [0.0, 1.0]})],
        ),
    )
    (row,) = (
        workspace.load("model")
        .score(make_dataframe(spark, strong=[7], weak=[NAN], note=["kept"]))
        .collect()
    )
    assert (row.strong, math.isnan(row.weak), row.note, row.predicted_attack_type) == (
        7,
        True,
        "kept",
        "a",
    )
    assert (
        row.confidence == small_forest.probabilities(np.array([[1.0, 0, 0, 0]])).max()
    )


def test_permutation_importance_identifies_informative_features(examples, small_forest):
    losses = {
        row.column_name: row
        for row in explain.permutation_importance(small_forest, examples).collect()
    }
    true_class_probs = small_forest.probabilities(FEATURE_MATRIX)[
        np.arange(len(LABEL_CODES)), LABEL_CODES
    ]
    assert losses["noise"].baseline_loss == pytest.approx(
        -np.log(np.maximum(true_class_probs, 1e-15)).mean()
    )
    assert losses["strong"].loss_increase > losses["noise"].loss_increase
    assert losses["constant"].loss_increase == 0


def test_permutation_importance_is_independent_of_batching_and_partitioning(
    spark, examples, small_forest, scattered
):
    def get_loss_increases(test_examples: Examples) -> list[float]:
        return [
            row[1]
            for row in collect_sorted_rows(
                explain.permutation_importance(small_forest, test_examples),
                "column_name",
                "loss_increase",
            )
        ]

    expected = get_loss_increases(examples)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    assert get_loss_increases(
        replace(examples, rows=examples.rows.repartition(5))
    ) == pytest.approx(expected, abs=1e-12)


def test_shapley_summary_averages_over_all_rows(examples, small_forest):
    attributions = (
        explain.explain_sample(small_forest, examples)
        .toPandas()
        .assign(size=lambda df: df.shapley_value.abs())
    )
    metric_columns = ["size", "shapley_value", "base_value", "model_output"]
    expected = attributions.groupby(["class_name", "column_name"])[
        metric_columns
    ].mean()
    summary = (
        explain.shapley_summary(small_forest, examples)
        .toPandas()
        .set_index(["label", "column_name"])
    )
    np.testing.assert_allclose(summary.sort_index(), expected, atol=1e-12)


def test_shapley_tables_are_cached_and_match_per_batch_computation(
    small_forest, monkeypatch
):
    leaf_shares_spy = Mock(wraps=explain._leaf_shares)
    cache = {}
    monkeypatch.setattr(explain, "_leaf_shares", leaf_shares_spy)
    explain._compute_attributions(
        small_forest, FEATURE_MATRIX[:5], FEATURE_MATRIX[:20], cache
    )
    actual, actual_base = explain._compute_attributions(
        small_forest, FEATURE_MATRIX, FEATURE_MATRIX[:20], cache
    )
    assert leaf_shares_spy.call_count == np.count_nonzero(~small_forest.trees.is_split)
    monkeypatch.setattr(explain, "_SHORT_PATH_FEATURES", 0)
    expected, expected_base = explain._compute_attributions(
        small_forest, FEATURE_MATRIX, FEATURE_MATRIX[:20], {}
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert (actual_base == expected_base).all()


def test_injected_outliers_get_highest_scores(spark):
    points = np.random.default_rng(10).normal(size=(3_000, 3))
    points[:10] += 12
    flows = make_dataframe(
        spark, flow_id=np.arange(3_000), **dict(zip("xyz", points.T))
    )
    scores = (
        fit_outlier_detector(flows, "xyz")[1]
        .toPandas()
        .set_index("flow_id")
        .sort_index()
    )
    assert scores["is_outlier"][:10].all() and scores["is_outlier"].sum() == 30
    repartitioned_scores = (
        fit_outlier_detector(flows.repartition(3), "xyz")[1]
        .toPandas()
        .set_index("flow_id")
        .sort_index()
    )
    assert repartitioned_scores.equals(scores)


@pytest.mark.parametrize("count", [0, 1, 50])
def test_identical_flows_are_not_outliers(spark, count):
    _, scores = fit_outlier_detector(
        spark.range(count).selectExpr("id AS flow_id", "1 AS x"), ["x"]
    )
    assert [row[1:] for row in scores.collect()] == [(0.5, False)] * count
