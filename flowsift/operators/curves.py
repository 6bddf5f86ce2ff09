"""Exact one-vs-rest ROC and precision-recall curves, and their AUC."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    try_divide,
    when,
)

from flowsift.functions.verdicts import probabilities_for
from flowsift.operators.labels import decode_label, label_code
from flowsift.operators.ordering import with_running_totals

_CURVE_KEYS = ("model", "scope", "class_name")
_ALL_CLASSES_CODE = -1


def explode_one_vs_rest(
    labelled_scores: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return ``score`` and ``is_positive`` per sample and class ``code``. Classes unknown to the model score 0."""
    exploded = labelled_scores.withColumn("label_code", label_code(classes)).select(
        "model",
        "label_code",
        posexplode(probabilities_for(classes)).alias("code", "score"),
    )
    return exploded.select(
        "model",
        "code",
        "score",
        col("code").eqNullSafe(col("label_code")).alias("is_positive"),
    )


def curve_points(
    labelled_scores: DataFrame, classes: Sequence[str], pooled: bool = False
) -> DataFrame:
    """Count positives and negatives per curve and distinct score, with running and overall totals.

    Each class with a positive sample gets a curve of scope 'class'; ``pooled`` adds a 'micro' curve over all classes.
    Scores are aggregated before sorting, so ties collapse to a single row.
    """
    outcomes = explode_one_vs_rest(labelled_scores, classes)
    if pooled:
        outcomes = outcomes.withColumn(
            "code", explode(array("code", lit(_ALL_CLASSES_CODE)))
        )
    counts = outcomes.groupBy("model", "code", col("score").alias("threshold")).agg(
        count_if("is_positive").alias("positives"),
        count_if(~col("is_positive")).alias("negatives"),
    )
    points = with_running_totals(
        counts, ["model", "code"], "threshold", ["positives", "negatives"]
    )
    scope = when(col("code") == _ALL_CLASSES_CODE, "micro").otherwise("class")
    decoded = points.withColumns(
        {
            "scope": scope,
            "class_name": coalesce(decode_label(classes, "code"), lit("*")),
        }
    )
    return decoded.filter(col("total_positives") > 0).drop("code")


def roc_curves(points: DataFrame) -> DataFrame:
    """Compute the ROC curve for each class from the output of ``curve_points``."""
    return points.filter(col("scope") == "class").select(
        "model",
        "class_name",
        "threshold",
        col("running_positives").alias("true_positives"),
        col("running_negatives").alias("false_positives"),
        try_divide("running_positives", "total_positives").alias("true_positive_rate"),
        try_divide("running_negatives", "total_negatives").alias("false_positive_rate"),
    )


def precision_recall_curves(points: DataFrame) -> DataFrame:
    """Compute precision-recall curves from the output of ``curve_points``."""
    tp = col("running_positives")
    return points.select(
        *_CURVE_KEYS,
        "threshold",
        try_divide(tp, tp + col("running_negatives")).alias("precision_score"),
        try_divide(tp, "total_positives").alias("recall_score"),
    )


def compute_auc(points: DataFrame) -> DataFrame:
    """Compute ROC AUC and PR AUC with the trapezoidal rule. The PR curve starts at recall 0 and precision 1.

    Subtracting a point's counts from its running totals gives the previous point, so both areas are plain sums.
    """
    tp = col("running_positives")
    predicted_pos = col("running_positives") + col("running_negatives")
    prev_tp = tp - col("positives")
    prev_predicted_pos = predicted_pos - col("positives") - col("negatives")
    mean_precision = (
        tp / predicted_pos + coalesce(try_divide(prev_tp, prev_predicted_pos), lit(1.0))
    ) / 2
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    concordant_pairs = F.sum((tp + prev_tp) / 2 * col("negatives"))
    return points.groupBy(*_CURVE_KEYS).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(concordant_pairs / positives, negatives).alias("roc_auc"),
        (F.sum(mean_precision * col("positives")) / positives).alias("pr_auc"),
    )
