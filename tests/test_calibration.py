import numpy as np
import pandas as pd
import pytest
from flowsift.operators.metrics import with_labels
from flowsift.queries import evaluation
from flowsift.sources.tables import read_table
from tests.helpers import load


def pool_adjacent_violators(outcomes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their isotonic fit using the single-pass, stack-based PAV algorithm."""
    by_score = outcomes.groupby("score")["hit"].agg(["sum", "count"])
    stack = []
    for positives, count in by_score.to_numpy():
        stack.append(np.array([positives, count, 1]))
        while (
            len(stack) > 1 and stack[-2][0] * stack[-1][1] > stack[-1][0] * stack[-2][1]
        ):
            stack.append(stack.pop() + stack.pop())
    return by_score.index.to_numpy(), np.concatenate(
        [[positives / count] * width for positives, count, width in stack]
    )


def assert_calibration_matches_reference(calibrated_df, data_dir: str) -> None:
    class_scores = (
        load(data_dir, "test_scores")
        .join(load(data_dir, "test_labels"))
        .explode(["classes", "probabilities"])
    )
    class_scores = class_scores.assign(
        score=class_scores["probabilities"].astype(float),
        hit=class_scores["classes"] == class_scores["label"],
    )
    class_scores = class_scores.reset_index()
    for _, group in class_scores.groupby(["model", "classes"]):
        labeled = group.dropna(subset="label")
        curve = pool_adjacent_violators(labeled) if len(labeled) else ([0, 1], [0, 1])
        class_scores.loc[group.index, "mapped"] = np.interp(group["score"], *curve)
    expected = (
        class_scores.groupby(["sample_id", "model"])["mapped"].agg(list).to_dict()
    )
    actual = calibrated_df.collect()
    assert len(actual) == len(expected)
    for sample_id, model, probabilities in actual:
        mapped = np.array(expected[sample_id, model])
        np.testing.assert_allclose(
            probabilities,
            mapped / mapped.sum() if mapped.any() else 1 / len(mapped),
            atol=1e-10,
        )


def test_distributed_calibration_matches_local_reference(spark, typical_dir):
    assert_calibration_matches_reference(
        evaluation.isotonic_calibration(spark, typical_dir), typical_dir
    )


def test_calibration_pools_across_batches_and_score_ranges(
    spark, scattered, awkward_dir
):
    assert_calibration_matches_reference(
        evaluation.isotonic_calibration(spark, awkward_dir), awkward_dir
    )
