"""Classification metrics for any number of models at once.

Scores are rows of ``sample_id``, ``model``, ``classes`` and ``probabilities``. They are aggregated once by
``confusion_counts``; downstream metrics are derived from its small per-model output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    sequence,
    size,
    try_divide,
    when,
)

from flowsift.functions.numeric import (
    array_of,
    share,
    string_array,
    with_non_inlined_column,
)
from flowsift.functions.verdicts import (
    array_sum,
    most_probable_class,
    probabilities_for,
    probability_of,
)
from flowsift.operators.bounded import collect_bounded
from flowsift.operators.labels import MAX_CLASSES, labelled
from flowsift.operators.ordering import with_rank
from flowsift.schema import BENIGN, LABEL

UNLISTED_PROBABILITY = 1e-9
LOG_LOSS_EPSILON = 1e-15
THRESHOLD_STEPS = 20


def collect_classes(
    scores_df: DataFrame, labels_df: DataFrame | None = None
) -> list[str]:
    """Collect the distinct classes from the models' class lists and the sample labels, in code-point order."""
    classes_df = scores_df.select(explode("classes").alias(LABEL))
    if labels_df is not None:
        classes_df = classes_df.union(labelled(labels_df).select(LABEL))
    return sorted(
        collect_bounded(classes_df.distinct(), MAX_CLASSES, "classes")[
            LABEL
        ].to_pylist()
    )


def with_labels(scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join the scores to their ground-truth ``label``, dropping unlabelled samples."""
    return scores_df.join(labelled(labels_df), "sample_id")


def with_predictions(scores_df: DataFrame) -> DataFrame:
    """Add the ``predicted`` class and its ``confidence``."""
    return scores_df.withColumns(
        {"predicted": most_probable_class(), "confidence": array_max("probabilities")}
    )


def pad_probabilities(scores_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Align probabilities to ``classes`` and normalise them to sum to 1. Unseen classes get a tiny probability."""
    padded_df = with_non_inlined_column(
        scores_df, "probabilities", probabilities_for(classes, UNLISTED_PROBABILITY)
    )
    normalised_expr = array_of(
        f"coalesce(try_divide(probabilities[{code}], _total), 0D)"
        for code in range(len(classes))
    )
    return (
        padded_df.withColumn("_total", array_sum("probabilities"))
        .withColumns(
            {"classes": string_array(classes), "probabilities": expr(normalised_expr)}
        )
        .drop("_total")
    )


def row_log_loss(num_classes: int) -> Column:
    """Compute per-row log loss, padding probabilities like ``pad_probabilities`` and clipping to avoid log(0)."""
    total = array_sum("probabilities") + UNLISTED_PROBABILITY * (
        num_classes - size("classes")
    )
    label_probability = try_divide(
        probability_of(col(LABEL), UNLISTED_PROBABILITY), total
    )
    return -log(greatest(label_probability, lit(LOG_LOSS_EPSILON)))


def confusion_counts(predictions_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count ``samples`` and compute any extra aggregates per ``model``, ``actual`` and ``predicted`` class."""
    grouped = predictions_df.groupBy("model", col(LABEL).alias("actual"), "predicted")
    return grouped.agg(count("*").alias("samples"), *extra_aggs)


def confusion_matrix(counts_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return each model's dense confusion matrix, with each cell's share of its actual class."""
    class_names = string_array(classes)
    grid_df = (
        counts_df.select("model").distinct().withColumn("actual", explode(class_names))
    )
    matrix_df = grid_df.withColumn("predicted", explode(class_names)).join(
        counts_df, ["model", "actual", "predicted"], "left"
    )
    sample_count = coalesce("samples", lit(0))
    actual_share = share(
        sample_count, F.sum(sample_count).over(Window.partitionBy("model", "actual"))
    )
    return matrix_df.select(
        "model",
        "actual",
        "predicted",
        sample_count.alias("samples"),
        actual_share.alias("actual_share"),
    )


def misclassification_pairs(counts_df: DataFrame) -> DataFrame:
    """Rank each model's misclassified (actual, predicted) pairs, most frequent first."""
    errors_df = counts_df.filter("actual <> predicted").selectExpr(
        "model", "actual", "predicted", "samples AS errors"
    )
    return with_rank(
        errors_df, [desc("errors"), "actual", "predicted"], within=["model"]
    )


def class_report(
    counts_df: DataFrame, group_columns: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute precision, recall and F1 for every actual or predicted class, treating 0/0 as 0."""
    stacked_df = counts_df.selectExpr(
        *group_columns,
        """stack(2, actual, samples, 0L, if(actual = predicted, samples, 0L), predicted, 0L, samples, 0L)
           AS (class_name, support, predicted_rows, correct_rows)""",
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("support", "predicted_rows", "correct_rows")
    ]
    metrics = {
        "precision_score": share("correct_rows", "predicted_rows"),
        "recall_score": share("correct_rows", "support"),
        "f1_score": share(
            2 * col("correct_rows"), col("support") + col("predicted_rows")
        ),
    }
    return (
        stacked_df.groupBy(*group_columns, "class_name")
        .agg(*totals)
        .withColumns(metrics)
    )


def summary_metrics(
    counts_df: DataFrame, group_columns: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute accuracy, macro and support-weighted precision, recall and F1, and Cohen's kappa."""
    sample_count = F.sum("support")
    accuracy = F.sum("correct_rows") / sample_count
    chance_agreement = F.sum(col("support").cast("double") * col("predicted_rows")) / (
        sample_count.cast("double") * sample_count
    )
    metrics = {name: col(f"{name}_score") for name in ("precision", "recall", "f1")}
    return (
        class_report(counts_df, group_columns)
        .groupBy(*group_columns)
        .agg(
            sample_count.alias("samples"),
            accuracy.alias("accuracy"),
            *[
                _deterministic_mean(metric).alias(f"{name}_macro")
                for name, metric in metrics.items()
            ],
            *[
                (F.sum(metric * col("support")) / sample_count).alias(
                    f"{name}_weighted"
                )
                for name, metric in metrics.items()
            ],
            try_divide(accuracy - chance_agreement, 1 - chance_agreement).alias(
                "kappa"
            ),
        )
    )


def _deterministic_mean(metric: Column) -> Column:
    """Average as decimals so the result is independent of row order and equally good models tie exactly."""
    return avg(metric.cast("decimal(26, 24)")).cast("double")


def threshold_sweep(
    predictions_df: DataFrame, num_steps: int = THRESHOLD_STEPS
) -> DataFrame:
    """Count each model's true, false and missed alerts at the confidence thresholds 0, 1/num_steps, ..., 1.

    Rows are pre-aggregated by the highest threshold they meet, so only the counts are exploded across thresholds.
    """
    nearest_step = floor(col("confidence") * num_steps + 0.5)
    last_step = when(
        nearest_step / num_steps <= col("confidence"), nearest_step
    ).otherwise(nearest_step - 1)
    counts_df = predictions_df.groupBy(
        "model",
        (col(LABEL) != BENIGN).alias("is_attack"),
        when(col("predicted") != BENIGN, last_step).otherwise(-1).alias("last_step"),
    ).count()
    is_attack = col("is_attack")
    is_alert = col("step_no") <= col("last_step")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    true_alerts = count_rows_where(is_alert & is_attack)
    return (
        counts_df.withColumn("step_no", explode(sequence(lit(0), lit(num_steps))))
        .groupBy("model", "step_no")
        .agg(
            (col("step_no") / num_steps).alias("threshold"),
            true_alerts.alias("true_alerts"),
            count_rows_where(is_alert & ~is_attack).alias("false_alerts"),
            count_rows_where(~is_alert & is_attack).alias("missed_attacks"),
            share(true_alerts, count_rows_where(is_alert)).alias("alert_precision"),
            share(true_alerts, count_rows_where(is_attack)).alias("attack_recall"),
        )
    )
