"""Model evaluation jobs over ``test_scores`` (class probabilities) and ``test_labels`` (ground truth)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsift.learning import calibration
from flowsift.operators import curves, metrics, ranking, sketches, voting
from flowsift.plans import evaluation, reporting
from flowsift.session import checkpoint_dataframe
from flowsift.sources.tables import read_table
from flowsift.sources.workspace import Workspace

SELECTED_MODELS = ("forest", "boosted", "boosted_balanced")


class _TestSet:
    """Test scores and labels, with the derived DataFrames shared by the evaluation jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.scores = read_table(spark, data_dir, "test_scores")
        self.labels = read_table(spark, data_dir, "test_labels")
        self.labelled = metrics.with_labels(self.scores, self.labels)

    def classes(self) -> list[str]:
        return metrics.collect_classes(self.scores, self.labels)

    def counts(self) -> DataFrame:
        return metrics.confusion_counts(metrics.with_predictions(self.labelled))

    def curve_points(self, pooled: bool = False) -> DataFrame:
        return curves.curve_points(self.labelled, self.classes(), pooled)


def predicted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most probable class per model and sample, with its probability as the confidence."""
    predictions = metrics.with_predictions(read_table(spark, data_dir, "test_scores"))
    return predictions.selectExpr(
        "sample_id", "model", "predicted AS predicted_attack_type", "confidence"
    )


def pad_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align probabilities to a common class order and normalise them to sum to 1 for element-wise comparison."""
    test_set = _TestSet(spark, data_dir)
    return metrics.pad_probabilities(test_set.scores, test_set.classes()).select(
        "sample_id", "model", "probabilities"
    )


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ensemble's mean probabilities and prediction for each sample scored by at least two models."""
    scores = read_table(spark, data_dir, "test_scores")
    return voting.soft_vote(scores, metrics.collect_classes(scores))


def ensemble_versus_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ensemble with each member model, counting the errors it corrects and introduces."""
    test_set = _TestSet(spark, data_dir)
    return voting.vote_versus_members(
        test_set.labelled, metrics.collect_classes(test_set.scores)
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit isotonic calibration on the labelled samples, save the mappings and return all scores calibrated."""
    test_set = _TestSet(spark, data_dir)
    workspace = Workspace.fresh(spark, "isotonic_calibration")
    mappings = workspace.save_table(
        "fitted/calibration", calibration.score_calibration(test_set.labelled)
    )
    return calibration.calibrate_scores(test_set.scores, mappings)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each model and class."""
    return metrics.class_report(_TestSet(spark, data_dir).counts())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full confusion matrix, as counts and normalised by true class."""
    test_set = _TestSet(spark, data_dir)
    return metrics.confusion_matrix(
        checkpoint_dataframe(test_set.counts()), test_set.classes()
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all one-vs-rest ROC curve points for each model and class."""
    return curves.roc_curves(_TestSet(spark, data_dir).curve_points())


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all per-class and micro-averaged precision-recall curve points for each model."""
    return curves.precision_recall_curves(
        _TestSet(spark, data_dir).curve_points(pooled=True)
    )


def curve_areas_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and PR AUC for each model and class."""
    return curves.compute_auc(_TestSet(spark, data_dir).curve_points()).drop("scope")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model and class, for test sets too large to sort in full."""
    test_set = _TestSet(spark, data_dir)
    return sketches.approximate_roc_auc(test_set.labelled, test_set.classes())


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true, false and missed alerts per model and confidence threshold, to tune the dashboard threshold."""
    return metrics.threshold_sweep(
        metrics.with_predictions(_TestSet(spark, data_dir).labelled)
    )


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by overall score and flag the best as recommended."""
    return ranking.rank_models(
        metrics.summary_metrics(_TestSet(spark, data_dir).counts())
    )


def compare_models(
    spark: SparkSession, data_dir: str, models: Sequence[str] = SELECTED_MODELS
) -> DataFrame:
    """Compare the selected models and flag the best score for each metric."""
    confusion_counts = (
        _TestSet(spark, data_dir).counts().filter(col("model").isin(list(models)))
    )
    return ranking.compare_metrics(metrics.summary_metrics(confusion_counts))


def recommended_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended model's errors by class pair, and save its confusion matrix and ROC curves."""
    test_set = _TestSet(spark, data_dir)
    workspace = Workspace.fresh(spark, "recommended_model_errors")
    return evaluation.analyse_recommended_model(
        workspace, test_set.labelled, test_set.classes()
    )


def evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve metrics per model and save them with classification reports, confusion matrices and curves."""
    test_set = _TestSet(spark, data_dir)
    return evaluation.evaluate_scores(
        Workspace.fresh(spark, "evaluation_run"), test_set.labelled, test_set.classes()
    )


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Markdown summary report on ``flows`` and the models, and return its statistics."""
    flows = read_table(spark, data_dir, "flows")
    performance = metrics.summary_metrics(_TestSet(spark, data_dir).counts())
    return reporting.write_report(
        Workspace.fresh(spark, "project_report"), flows, performance
    )
