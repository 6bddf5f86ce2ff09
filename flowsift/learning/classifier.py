"""The common interface for fitted classifiers, and helpers for scoring DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import field
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, arrow_udf, col, lit, posexplode

from flowsift.functions.arrays import to_matrix, to_vectors
from flowsift.functions.numeric import feature_vector, union_all
from flowsift.functions.verdicts import most_probable_code
from flowsift.learning.examples import Examples, FitRequest, task_count
from flowsift.operators.features import FeatureTransformer, apply_steps
from flowsift.operators.labels import decode_label
from flowsift.sources.artifacts import artifact


class Classifier(Protocol):
    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of features."""

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's importance as a fraction of the total split gain."""


# Fits one classifier per request. Requests are batched so a learner can share computation between them.
Trainer = Callable[[Sequence[FitRequest]], Sequence[Classifier]]


def predict_probabilities(
    classifier: Classifier, features: Column | str = "features"
) -> Column:
    """Return a column of class probabilities, computed in batches on the executors by an Arrow UDF."""

    @arrow_udf("array<double>")
    def classify(vectors: pa.Array) -> pa.Array:
        return to_vectors(classifier.probabilities(to_matrix(vectors)))

    return classify(features)


def score_models(
    df: DataFrame, models: Mapping[str, Classifier] | Mapping[int, Classifier]
) -> DataFrame:
    """Score all models in a single scan, returning one row per input row and model.

    The ``features`` column is replaced by ``model`` and ``probabilities``. Features are serialized to Python once for
    all models, and ensembles reuse their members' cached predictions.
    """
    classifiers = list(models.values())

    @arrow_udf("array<array<double>>")
    def classify(vectors: pa.Array) -> pa.Array:
        features, cache = to_matrix(vectors), {}
        scores = pa.concat_arrays(
            [
                to_vectors(_cached_probabilities(model, features, cache))
                for model in classifiers
            ]
        )
        row_major_order = np.arange(len(scores)).reshape(len(classifiers), -1).T.ravel()
        offsets = np.arange(len(features) + 1, dtype=np.int32) * len(classifiers)
        return pa.ListArray.from_arrays(offsets, scores.take(row_major_order))

    scored_df = df.withColumn("by_model", classify("features")).drop("features")
    exploded_df = scored_df.select(
        "*", posexplode("by_model").alias("model", "probabilities")
    ).drop("by_model")
    return exploded_df.withColumn("model", lit(list(models))[col("model")])


def _cached_probabilities(
    model: Classifier, features: np.ndarray, cache: dict[int, np.ndarray]
) -> np.ndarray:
    if isinstance(model, SoftVote):
        return sum(
            _cached_probabilities(member, features, cache) for member in model.members
        ) / len(model.members)
    if id(model) not in cache:
        cache[id(model)] = model.probabilities(features)
    return cache[id(model)]


def score_held_out(
    models: Sequence[Classifier], test_sets: Sequence[Examples]
) -> DataFrame:
    """Score each model on its test set, with ``model`` as its zero-based index. Shared test sets are scanned once."""
    models_by_test_set: dict[Examples, dict[int, Classifier]] = {}
    for index, (model, test_set) in enumerate(zip(models, test_sets, strict=True)):
        models_by_test_set.setdefault(test_set, {})[index] = model
    return union_all(
        score_models(
            test_set.rows.coalesce(
                task_count(test_set.spark, test_set.size * len(model_group))
            ),
            model_group,
        )
        for test_set, model_group in models_by_test_set.items()
    )


@artifact
class SoftVote:
    """An ensemble that takes the unweighted mean of its members' probabilities."""

    members: Sequence[Classifier]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sum(member.probabilities(features) for member in self.members) / len(
            self.members
        )

    def importances(self, n_features: int) -> np.ndarray:
        totals = sum(member.importances(n_features) for member in self.members)
        return totals / (totals.sum() or 1.0)


@artifact
class Detector:
    """A classifier and its preprocessing steps, saved as one artifact to prevent training/serving skew.

    ``settings`` records the classifier's training configuration.
    """

    classifier: Classifier
    feature_names: list[str]
    classes: list[str]
    steps: Sequence[FeatureTransformer] = ()
    settings: dict[str, Any] = field(default_factory=dict)

    def score(self, flows: DataFrame) -> DataFrame:
        """Add ``predicted_attack_type`` and ``confidence``, leaving other columns unchanged. Supports streaming."""
        flows = flows.drop("predicted_attack_type", "confidence")
        preprocessed_df = apply_steps(
            flows.selectExpr("*", "struct(*) AS _original"), self.steps
        )
        probabilities = predict_probabilities(
            self.classifier, feature_vector(preprocessed_df, self.feature_names)
        )
        return preprocessed_df.select(
            "_original", probabilities.alias("probabilities")
        ).select(
            "_original.*",
            decode_label(self.classes, most_probable_code()).alias(
                "predicted_attack_type"
            ),
            array_max("probabilities").alias("confidence"),
        )
