"""Labelled flow datasets for model training and evaluation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from flowsift.errors import InvalidDataError
from flowsift.functions.numeric import feature_columns, feature_vector
from flowsift.operators.labels import collect_class_counts, label_code, labelled
from flowsift.operators.sampling import SplitAssignment, assign_folds, assign_holdout
from flowsift.schema import FLOW_ID, LABEL
from flowsift.session import checkpoint_dataframe, apply_tuning_defaults

# Each tree-training task sends fixed-size statistics regardless of its row count, so avoid very small partitions.
_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 1_000_000
_WEIGHT_STEP = 2.0**-20


@dataclass(frozen=True, eq=False)
class Examples:
    """A labelled dataset with per-class row ``counts``.

    ``rows`` has ``flow_id``, ``label``, ``label_code`` and finite ``features``. ``keys`` has the ids and labels of the
    same flows, read from a source that can prune the feature columns.
    """

    rows: DataFrame
    keys: DataFrame
    feature_names: list[str]
    classes: list[str]
    counts: list[int]

    @classmethod
    def from_flows(
        cls,
        flows: DataFrame,
        feature_names: Sequence[str] | None = None,
        classes: Sequence[str] | None = None,
    ) -> Self:
        """Build a dataset from the labelled flows, filling missing and non-finite feature values with 0."""
        apply_tuning_defaults(flows.sparkSession)
        class_counts = collect_class_counts(flows)
        classes = list(class_counts if classes is None else classes)
        if not classes:
            raise InvalidDataError("there are no labelled flows to learn from")
        columns = list(
            feature_columns(flows) if feature_names is None else feature_names
        )
        examples_df = labelled(flows).select(
            FLOW_ID,
            LABEL,
            label_code(classes).alias("label_code"),
            feature_vector(flows, columns).alias("features"),
        )
        counts = [class_counts.get(label, 0) for label in classes]
        # MLlib bootstrap sampling depends on row position, so fix the partitioning and sort order for reproducible fits.
        partitioned_df = examples_df.repartition(
            task_count(flows.sparkSession, sum(counts)), FLOW_ID
        ).sortWithinPartitions(FLOW_ID)
        return cls(
            checkpoint_dataframe(partitioned_df),
            examples_df.select(FLOW_ID, LABEL),
            columns,
            classes,
            counts,
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def size(self) -> int:
        return sum(self.counts)

    def class_weights(self, balanced: bool) -> np.ndarray:
        """Return per-class sample weights: all 1, or if ``balanced``, giving each non-empty class equal total weight.

        Weights are rounded up to multiples of a power of two, so sums are exact and fits do not depend on task order.
        """
        counts = np.array(self.counts)
        if not balanced:
            return np.ones(len(counts))
        return (
            np.ceil(
                self.size
                / np.maximum(np.count_nonzero(counts) * counts, 1)
                / _WEIGHT_STEP
            )
            * _WEIGHT_STEP
        )

    def split(self) -> "Holdout":
        """Return a stratified train/test split that holds out 30% of each class."""
        return self._holding_out(assign_holdout(self.keys), 0)

    def folds(self, n_folds: int) -> list["Holdout"]:
        """Return one train/test split per fold for stratified k-fold cross-validation."""
        assignment = assign_folds(self.keys, n_folds)
        return [self._holding_out(assignment, fold) for fold in range(n_folds)]

    def _holding_out(self, assignment: SplitAssignment, split_index: int) -> "Holdout":
        is_test = assignment.part == split_index
        test_counts = [
            assignment.sizes[label][split_index] if label in assignment.sizes else 0
            for label in self.classes
        ]
        train_counts = [
            count - test_count for count, test_count in zip(self.counts, test_counts)
        ]
        return Holdout(
            self._where(~is_test, train_counts),
            self._where(is_test, test_counts),
            is_test,
        )

    def _where(self, condition: Column, counts: list[int]) -> Self:
        return replace(
            self,
            rows=self.rows.filter(condition),
            keys=self.keys.filter(condition),
            counts=counts,
        )


class Holdout(NamedTuple):
    """A train/test split and the predicate that selects its test rows."""

    train: Examples
    test: Examples
    is_test: Column


class FitRequest(NamedTuple):
    """The training data and learner settings for fitting one model."""

    examples: Examples
    settings: Any


def task_count(spark: SparkSession, n_rows: int, min_rows: int = _MIN_TASK_ROWS) -> int:
    """Return the number of partitions a learner should use for ``n_rows`` rows."""
    parallelism = min(n_rows // min_rows, spark.sparkContext.defaultParallelism)
    return max(1, parallelism, math.ceil(n_rows / _MAX_TASK_ROWS))
