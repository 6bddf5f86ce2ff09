"""Model ranking and comparison. The input is ``summary_metrics``, one row per model."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from flowsift.functions.numeric import share
from flowsift.operators.ordering import with_rank

RANKING_METRICS = ("accuracy", "f1_macro", "precision_macro", "recall_macro")


def rank_models(metrics_df: DataFrame) -> DataFrame:
    """Rank models by the mean of their metrics, each min-max scaled from the worst model (0) to the best (1)."""
    global_window = Window.partitionBy()

    def min_max_scale(metric: str) -> Column:
        worst = F.min(metric).over(global_window)
        best = F.max(metric).over(global_window)
        return share(col(metric) - worst, best - worst)

    overall_score = reduce(operator.add, map(min_max_scale, RANKING_METRICS)) / len(
        RANKING_METRICS
    )
    scored_df = metrics_df.select(
        "model", *RANKING_METRICS, overall_score.alias("overall_score")
    )
    return with_rank(scored_df, [desc("overall_score"), "model"]).withColumn(
        "is_recommended", col("place") == 1
    )


def compare_metrics(metrics_df: DataFrame) -> DataFrame:
    """Unpivot to one row per model and metric, flagging the best score for each metric, including ties."""
    scores_df = metrics_df.unpivot("model", list(RANKING_METRICS), "metric", "score")
    return scores_df.withColumn(
        "is_best", col("score") == F.max("score").over(Window.partitionBy("metric"))
    )
