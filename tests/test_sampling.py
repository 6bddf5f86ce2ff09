import numpy as np
import pandas as pd
import pytest

from flowsift.operators import sampling
from flowsift.queries import balancing
from tests.helpers import make_dataframe, load, get_executed_plan, collect_sorted_rows

CLASS_SIZES = {"hot": 30_001, "mid": 2_005, "five": 5, "two": 2, "it's one": 1}


@pytest.fixture(scope="module")
def flows(spark):
    labels = [label for label, size in CLASS_SIZES.items() for _ in range(size)] + [
        None
    ] * 10
    return make_dataframe(
        spark, flow_id=np.arange(len(labels)) * 3, label=labels
    ).checkpoint()


def lower_half_id_fraction(
    sample_df: pd.DataFrame, population_df: pd.DataFrame
) -> float:
    return (sample_df["flow_id"] <= population_df["flow_id"].median()).mean()


def test_stratified_split_is_exact_random_and_shuffle_free(flows):
    split_df = sampling.stratified_split(flows)
    assignments = split_df.toPandas()
    test_df = assignments[assignments["side"] == "test"]
    assert assignments["label"].value_counts().to_dict() == CLASS_SIZES
    assert test_df["label"].value_counts().to_dict() == {
        "hot": 9_000,
        "mid": 602,
        "five": 2,
        "two": 1,
    }
    assert lower_half_id_fraction(test_df, assignments) == pytest.approx(0.5, abs=0.03)
    assert "Exchange" not in get_executed_plan(split_df)


def test_stratified_split_depends_on_seed_but_not_partitioning(flows):
    baseline, repartitioned, reseeded = (
        sampling.stratified_split(df, seed=seed).toArrow().sort_by("flow_id")
        for df, seed in ((flows, 42), (flows.repartition(5), 42), (flows, 43))
    )
    assert baseline == repartitioned != reseeded


def test_multi_pass_stratified_split_is_exact(spark):
    flows = spark.range(2_000_000).selectExpr("id AS flow_id", "'only' AS label")
    assert sampling.stratified_split(flows).where("side = 'test'").count() == 600_000


def test_folds_are_balanced_per_label_and_overall(flows):
    folds = sampling.stratified_folds(flows, 5).toPandas()
    fold_counts = pd.crosstab(folds["label"], folds["fold"])
    assert list(fold_counts.columns) == [0, 1, 2, 3, 4]
    assert (
        np.ptp(fold_counts.to_numpy(), axis=1).max() <= 1
        and np.ptp(fold_counts.sum().to_numpy()) <= 1
    )
    for _, fold in folds.groupby("fold"):
        assert lower_half_id_fraction(fold, folds) == pytest.approx(0.5, abs=0.03)


def test_stratified_sample_preserves_class_proportions(flows):
    sample_counts = (
        sampling.stratified_sample(flows, 0.005).toPandas()["label"].value_counts()
    )
    assert sample_counts.sum() == 161
    for label, size in CLASS_SIZES.items():
        assert (
            abs(sample_counts.get(label, 0) - 161 * size / sum(CLASS_SIZES.values()))
            < 1
        )


def test_sample_with_fewer_rows_than_classes_skips_stratification(flows):
    assert sampling.stratified_sample(flows, 0.0001).count() == 3
    assert sampling.stratified_sample(flows, 0.00001).count() == 0


def test_named_samples_have_exact_sizes(spark, typical_dir):
    samples = balancing.random_samples(spark, typical_dir).toPandas()
    flows = load(typical_dir, "flows").reset_index()
    assert samples["sample_name"].value_counts().to_dict() == {
        "fit": len(flows),
        "explain": 1_000,
        "background": 100,
    }
    assert not samples.duplicated().any()
    for _, sample in samples.groupby("sample_name"):
        assert lower_half_id_fraction(sample, flows) == pytest.approx(
            0.5, abs=2.5 / len(sample) ** 0.5
        )


def test_split_and_sample_are_empty_for_unlabelled_input(flows):
    unlabelled_df = flows.where("label IS NULL")
    assert (
        collect_sorted_rows(sampling.stratified_split(unlabelled_df))
        == collect_sorted_rows(sampling.stratified_sample(unlabelled_df, 0.5))
        == []
    )
