"""Evaluation phase: compute each model's metrics from its test probabilities and save them with detailed reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from flowsift.functions.numeric import string_array, union_all
from flowsift.learning.classifier import Classifier, score_models
from flowsift.learning.examples import Examples
from flowsift.learning.explain import explain_sample, mean_attributions, top_importances
from flowsift.operators import curves, metrics
from flowsift.operators.ranking import rank_models
from flowsift.plans import outputs
from flowsift.plans.modeling import ENSEMBLE
from flowsift.schema import FLOW_ID, LABEL
from flowsift.session import checkpoint_dataframe, run_concurrently
from flowsift.sources.workspace import Workspace


def evaluate_models(
    workspace: Workspace,
    models: Mapping[str, Classifier],
    test_set: Examples,
    include_attributions: bool = False,
) -> DataFrame:
    """Evaluate every model on the test set, saving scores, feature importances and optional feature attributions."""
    scores_df = score_models(test_set.rows, models).select(
        col(FLOW_ID).alias("sample_id"),
        LABEL,
        "model",
        string_array(test_set.classes).alias("classes"),
        "probabilities",
    )
    base_models = {name: model for name, model in models.items() if name != ENSEMBLE}
    workspace.save_table(
        outputs.report("importances"),
        top_importances(workspace.spark, base_models, test_set.feature_names),
    )
    if include_attributions:
        attributions_df = union_all(
            mean_attributions(explain_sample(model, test_set)).withColumn(
                "model", lit(name)
            )
            for name, model in base_models.items()
        )
        workspace.save_table(outputs.report("attributions"), attributions_df)
    return evaluate_scores(
        workspace,
        workspace.save_table(outputs.TEST_SCORES, scores_df),
        test_set.classes,
    )


def evaluate_scores(
    workspace: Workspace, scores_df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Save class reports, confusion matrices, curves and a summary with one row per model. Return the summary.

    The scores are scanned twice: once for confusion counts and log loss, and once for the ROC and precision-recall curves.
    """
    loss = F.sum(metrics.row_log_loss(len(classes))).alias("loss")
    counts_df, curve_points_df = run_concurrently(
        workspace.spark,
        lambda: checkpoint_dataframe(
            metrics.confusion_counts(metrics.with_predictions(scores_df), loss)
        ),
        lambda: checkpoint_dataframe(
            curves.curve_points(scores_df, classes, pooled=True)
        ),
    )
    log_loss_df = counts_df.groupBy("model").agg(
        (F.sum("loss") / F.sum("samples")).alias("log_loss")
    )
    is_per_class = col("scope") == "class"
    auc_df = (
        curves.compute_auc(curve_points_df)
        .groupBy("model")
        .agg(
            avg(when(is_per_class, col("roc_auc"))).alias("roc_auc_macro"),
            avg(when(is_per_class, col("pr_auc"))).alias("pr_auc_macro"),
            avg(when(~is_per_class, col("pr_auc"))).alias("pr_auc_micro"),
        )
    )
    saved_tables = workspace.save_tables(
        {
            outputs.PERFORMANCE: metrics.summary_metrics(counts_df)
            .join(log_loss_df, "model")
            .join(auc_df, "model"),
            outputs.report("classes"): metrics.class_report(counts_df),
            outputs.report("confusion"): metrics.confusion_matrix(counts_df, classes),
            outputs.report("roc_curves"): curves.roc_curves(curve_points_df),
            outputs.report("precision_recall_curves"): curves.precision_recall_curves(
                curve_points_df
            ),
        }
    )
    return saved_tables[outputs.PERFORMANCE]


def get_recommended_model(summary_df: DataFrame) -> str | None:
    """Return the name of the model with the best overall score, or ``None`` if there are no models."""
    best_row = rank_models(summary_df).filter("is_recommended").first()
    return best_row.model if best_row else None


def analyse_recommended_model(
    workspace: Workspace, scores_df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Save the recommended model's name, confusion matrix and ROC curves, and return its most frequent misclassifications."""
    counts_df = checkpoint_dataframe(
        metrics.confusion_counts(metrics.with_predictions(scores_df))
    )
    model_name = get_recommended_model(metrics.summary_metrics(counts_df))
    model_counts_df, model_scores_df = (
        df.filter(col("model") == lit(model_name)) for df in (counts_df, scores_df)
    )
    workspace.save(outputs.report("recommended/model"), model_name)
    workspace.save_tables(
        {
            outputs.report("recommended/confusion"): metrics.confusion_matrix(
                model_counts_df, classes
            ),
            outputs.report("recommended/roc_curves"): curves.roc_curves(
                curves.curve_points(model_scores_df, classes)
            ),
        }
    )
    return metrics.misclassification_pairs(model_counts_df)
