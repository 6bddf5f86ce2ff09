"""Test the model quality of the built-in training and scoring jobs on held-out flows."""

import numpy as np
import pandas as pd
import pytest

from flowsift.plans import outputs
from flowsift.queries import files, scoring, streams, training
from flowsift.schema import FEATURES
from tests.helpers import load, to_zero_filled_matrix


@pytest.fixture(scope="module")
def flows(typical_dir):
    return load(typical_dir, "flows")


@pytest.fixture(scope="module")
def new_flows(typical_dir):
    return load(typical_dir, "new_flows")


@pytest.fixture(scope="module")
def constant_features(flows):
    return [
        name
        for name, value_range in zip(
            FEATURES, np.ptp(to_zero_filled_matrix(flows), axis=0)
        )
        if not value_range
    ]


def get_validated_test_rows(scored: pd.DataFrame, flows: pd.DataFrame) -> pd.DataFrame:
    """Assert that a model's predictions are complete and consistent, then return the test rows."""
    class_counts = flows["label"].value_counts()
    probabilities = np.stack(scored["probabilities"])
    assert (
        scored.set_index("flow_id")["label"]
        .sort_index()
        .equals(flows["label"].dropna())
    )
    assert (
        scored.groupby("label")["is_test"].sum().to_dict()
        == ((3 * class_counts + 5) // 10).to_dict()
    )
    assert (probabilities >= 0).all() and np.allclose(
        probabilities.sum(axis=1), 1, rtol=0, atol=1e-12
    )
    assert (
        np.array(sorted(class_counts.index))[probabilities.argmax(axis=1)]
        == scored["predicted"]
    ).all()
    _, first_indices, inverse_indices = np.unique(
        to_zero_filled_matrix(flows.loc[scored["flow_id"]]), True, True, axis=0
    )
    assert (probabilities == probabilities[first_indices[inverse_indices]]).all()
    scored = scored.assign(
        confidence=probabilities.max(axis=1), hit=scored["label"] == scored["predicted"]
    )
    return scored.query("is_test")


def get_nearest_neighbour_labels(
    flows: pd.DataFrame, query_flows: pd.DataFrame
) -> pd.Series:
    labelled_flows = flows.dropna(subset="label")
    shared_features = [name for name in FEATURES if name in query_flows]
    points = to_zero_filled_matrix(labelled_flows, shared_features)
    scale = np.where(points.std(axis=0) > 0, points.std(axis=0), np.inf)
    points = points / scale
    queries = to_zero_filled_matrix(query_flows, shared_features) / scale
    nearest_indices = (np.square(points).sum(axis=1) - 2 * queries @ points.T).argmin(
        axis=1
    )
    return labelled_flows["label"].iloc[nearest_indices].set_axis(query_flows.index)


def count_extreme_features(flows: pd.DataFrame, query_flows: pd.DataFrame) -> pd.Series:
    shared_features = [name for name in FEATURES if name in query_flows]
    (low, high), values = np.quantile(
        to_zero_filled_matrix(flows, shared_features), [0.01, 0.99], axis=0
    ), to_zero_filled_matrix(query_flows, shared_features)
    return pd.Series(((values < low) | (values > high)).sum(axis=1), query_flows.index)


@pytest.mark.parametrize(
    "query", [training.train_random_forest, training.train_boosted_trees]
)
def test_common_classes_have_high_f1(spark, typical_dir, flows, query):
    test_df = get_validated_test_rows(query(spark, typical_dir).toPandas(), flows)
    f1 = (
        2
        * test_df.groupby("label")["hit"].sum()
        / (test_df["label"].value_counts() + test_df["predicted"].value_counts())
    )
    assert (
        f1[
            test_df["label"]
            .value_counts(normalize=True)
            .loc[lambda fraction: fraction >= 0.05]
            .index
        ].min()
        > 0.9
    )


@pytest.mark.parametrize(
    "query", [training.train_calibrated_forest, training.train_balanced_boosting]
)
def test_calibrated_confidence_matches_accuracy(spark, typical_dir, flows, query):
    test_df = get_validated_test_rows(query(spark, typical_dir).toPandas(), flows)
    assert test_df["hit"].mean() > 0.9
    assert test_df["confidence"].mean() == pytest.approx(
        test_df["hit"].mean(), abs=0.05
    )


@pytest.mark.parametrize(
    ("query", "settings"),
    [(training.forest_grid_search, 6), (training.boosting_random_search, 3)],
)
def test_hyperparameter_search_ranks_candidates_by_mean_f1(
    spark, typical_dir, query, settings
):
    results = query(spark, typical_dir).toPandas()
    assert len(results) == settings and results["mean_f1"].max() > 0.4
    assert (
        results["place"].tolist()
        == results["mean_f1"].rank(method="min", ascending=False).tolist()
    )
    assert results["fold_f1"].map(len).eq(2).all()


def test_mean_shapley_values_and_base_value_sum_to_mean_output(
    spark, tiny_dir, job_workspace
):
    summary = training.mean_shapley_importance(spark, tiny_dir).toPandas()
    per_label = summary.groupby(["model", "label"])
    output_stats = per_label[["base_value", "mean_output"]].first()
    assert (per_label.size() == len(FEATURES)).all()
    np.testing.assert_allclose(
        per_label["mean_shapley"].sum(),
        output_stats.mean_output - output_stats.base_value,
        atol=1e-9,
    )
    assert output_stats.mean_output["forest"].sum() == pytest.approx(1)
    assert (per_label["mean_abs_shapley"].max()[:, "BENIGN"] > 0).all()
    assert (
        job_workspace.load_table(outputs.report("shapley/boosted")).count()
        == len(summary) / 2
    )


def test_selection_drops_constant_features(spark, typical_dir, constant_features):
    report = (
        training.select_features(spark, typical_dir)
        .toPandas()
        .set_index("column_name")
        .sort_values("place")
    )
    assert (
        report["importance"].sum() == pytest.approx(1)
        and report["importance"].is_monotonic_decreasing
    )
    assert (report["importance"][constant_features] == 0).all()
    assert report["is_kept"].equals(report["importance"] >= 0.005 / len(FEATURES))


def test_each_model_reports_top_twenty_features(spark, tiny_dir):
    top_features = (
        training.top_feature_importances(spark, tiny_dir)
        .toPandas()
        .sort_values("place")
    )
    assert top_features.groupby("model")["column_name"].nunique().to_dict() == {
        "boosted": 20,
        "forest": 20,
    }
    for _, importances in top_features.groupby("model")["importance"]:
        assert (
            importances.is_monotonic_decreasing and 0.3 < importances.sum() < 1 + 1e-9
        )


def test_permutation_importance_on_sample_flows(
    spark, typical_dir, flows, constant_features
):
    losses = (
        training.permutation_importance(spark, typical_dir)
        .toPandas()
        .set_index("column_name")
    )
    class_priors = flows["label"].value_counts(normalize=True)
    assert len(losses) == len(FEATURES) and losses["baseline_loss"].nunique() == 1
    assert losses["baseline_loss"].max() < -(class_priors * np.log(class_priors)).sum()
    assert (
        losses["loss_increase"].max() > 0
        and (losses["loss_increase"][constant_features] == 0).all()
    )


def test_shapley_values_and_base_value_sum_to_probabilities(spark, typical_dir):
    attributions = (
        training.shapley_attributions(spark, typical_dir).toArrow().to_pandas()
    )
    per_class = attributions.groupby(["flow_id", "class_name"])
    probabilities = per_class["shapley_value"].sum() + per_class["base_value"].first()
    assert attributions["flow_id"].nunique() == 1_000 and probabilities.min() > -1e-9
    np.testing.assert_allclose(probabilities.groupby("flow_id").sum(), 1)


def test_outliers_have_extreme_features(spark, typical_dir, flows):
    is_outlier = (
        training.isolation_outliers(spark, typical_dir)
        .toPandas()
        .set_index("flow_id")["is_outlier"]
    )
    extreme_counts = count_extreme_features(flows, flows)
    assert 0.008 <= is_outlier.mean() <= 0.012
    assert extreme_counts[is_outlier].mean() > 5 * extreme_counts[~is_outlier].mean()


def test_novel_traffic_has_extreme_features(spark, typical_dir, flows, new_flows):
    scan = (
        scoring.novel_traffic_scan(spark, typical_dir).toPandas().set_index("record_id")
    )
    extreme_counts = count_extreme_features(flows, new_flows)
    assert scan["is_novel"].equals(scan["anomaly_score"] > scan["threshold"])
    assert 0.003 <= scan["is_novel"].mean() <= 0.1
    assert (
        extreme_counts[scan["is_novel"]].mean()
        > 5 * extreme_counts[~scan["is_novel"]].mean()
    )


def test_new_flow_predictions_agree_with_nearest_neighbour_labels(
    spark, typical_dir, flows, new_flows
):
    scored = (
        scoring.score_new_flows(spark, typical_dir)
        .toPandas()
        .set_index("record_id")
        .sort_index()
    )
    assert scored["confidence"].between(1 / flows["label"].nunique(), 1).all()
    assert (
        scored["predicted_attack_type"]
        == get_nearest_neighbour_labels(flows, new_flows)
    ).mean() > 0.8


def test_upload_predictions_agree_with_nearest_neighbour_labels(
    spark, typical_dir, flows
):
    aligned = (
        files.align_upload_features(spark, typical_dir).toArrow().sort_by("line_id")
    )
    uploads = pd.DataFrame(
        aligned["features"].to_pylist(),
        aligned["line_id"].to_numpy(),
        FEATURES,
        dtype=float,
    )
    scored = (
        scoring.score_uploaded_files(spark, typical_dir)
        .toPandas()
        .set_index("line_id")
        .sort_index()
    )
    assert (
        scored["predicted_attack_type"] == get_nearest_neighbour_labels(flows, uploads)
    ).mean() > 0.8


def test_streaming_scores_match_batch_summary(spark, typical_dir, flows, new_flows):
    streamed = (
        streams.stream_score_new_flows(spark, typical_dir)
        .toPandas()
        .set_index("record_id")
        .sort_index()
    )
    assert (
        streamed["predicted_attack_type"]
        == get_nearest_neighbour_labels(flows, new_flows)
    ).mean() > 0.8
    severity_counts = pd.crosstab(
        new_flows["dst_ip"], streamed["severity"].fillna("none")
    )
    summary = (
        scoring.score_and_summarize(spark, typical_dir)
        .toPandas()
        .set_index("dst_ip")
        .sort_index()
    )
    assert summary.to_dict("list") == {
        "records": severity_counts.sum(axis=1).tolist(),
        "benign_records": severity_counts["none"].tolist(),
        "attacks": (severity_counts["High"] + severity_counts["Medium"]).tolist(),
        "high_severity": severity_counts["High"].tolist(),
        "uncertain_records": severity_counts["Low"].tolist(),
    }
