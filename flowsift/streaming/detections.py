"""Streaming jobs over predictions: alerts, the live attack timeline, top attack sources and confusion counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, lit

from flowsift.functions.verdicts import (
    CONFIDENCE_THRESHOLD,
    HIGH_SEVERITY,
    is_attack,
    severity,
)
from flowsift.operators import metrics
from flowsift.operators.dashboard import filter_attacks, period_start
from flowsift.operators.ordering import top_n
from flowsift.sources.merged_table import MergedTable, sum_by_key, keep_latest
from flowsift.sources.tables import create_small_dataframe
from flowsift.sources.workspace import Workspace
from flowsift.streaming.job import (
    StreamJob,
    build_append_job,
    deduplicate_stream,
    build_update_job,
)

TOP_SOURCES_LIMIT = 50


def raise_alerts(workspace: Workspace, detections: DataFrame) -> StreamJob:
    """Append an alert for each flow's first high-severity detection. Duplicates and re-scoring do not alert again."""
    alerts_df = detections.filter(is_attack(HIGH_SEVERITY)).select(
        "detection_id",
        "run_id",
        "src_ip",
        "dst_ip",
        "predicted_attack_type",
        "confidence",
    )
    return build_append_job(
        workspace, "alerts", deduplicate_stream(alerts_df, "detection_id")
    )


def track_timeline(
    workspace: Workspace, detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> StreamJob:
    """Maintain hourly counts and mean confidence per attack type. Late records count in their event-time hour."""
    hourly_df = (
        filter_attacks(detections, threshold)
        .filter(col("started_at").isNotNull())
        .groupBy(
            period_start(col("started_at"), lit("hour")).alias("hour_start"),
            "predicted_attack_type",
        )
        .agg(F.count("*").alias("attacks"), avg("confidence").alias("mean_confidence"))
    )
    return build_update_job(
        workspace,
        "attack_timeline",
        hourly_df,
        ["hour_start", "predicted_attack_type"],
        "attacks",
    )


def track_top_sources(
    workspace: Workspace,
    detections: DataFrame,
    threshold: float = CONFIDENCE_THRESHOLD,
    count: int = TOP_SOURCES_LIMIT,
) -> StreamJob:
    """Publish the source IPs with the most attacks after every micro-batch.

    Counts only increase, so the new top N can be computed from the previous top N and the IPs updated in the batch.
    Counts for all other IPs stay in the state store and are not read.
    """
    job_name = "top_sources"
    table_name = "live/top_sources"
    totals_df = (
        detections.filter(is_attack(threshold) & col("src_ip").isNotNull())
        .groupBy("src_ip")
        .agg(
            F.count("*").alias("attacks"),
            count_if(severity() == "High").alias("high_severity"),
        )
    )

    def read_output() -> DataFrame:
        if workspace.has(table_name):
            return workspace.load_table(table_name)
        return create_small_dataframe(
            workspace.spark, [], f"place int, {totals_df.schema.toDDL()}"
        )

    def write_batch(candidates_df: DataFrame, _batch_id: int) -> None:
        if workspace.has(table_name):
            candidates_df = keep_latest(["src_ip"], ["attacks"])(
                candidates_df.unionByName(read_output().drop("place"))
            )
        top_sources_df = top_n(candidates_df, count, [desc("attacks"), "src_ip"])
        workspace.save_table(
            table_name, top_sources_df.select("place", *totals_df.columns)
        )

    return StreamJob(
        workspace,
        job_name,
        totals_df.writeStream.outputMode("update").foreachBatch(write_batch),
        read_output,
    )


def monitor_models(
    workspace: Workspace, scores: DataFrame, labels: DataFrame
) -> StreamJob:
    """Maintain each model's confusion counts from separate score and label streams, which may arrive in any order.

    Scores are reduced to a prediction and confidence before being buffered in the stream-stream join state.
    """
    predictions_df = metrics.with_predictions(scores).select(
        "sample_id", "model", "predicted", "confidence"
    )
    joined_df = metrics.with_labels(predictions_df, labels)
    group_keys = ["model", "actual", "predicted"]
    table = MergedTable(workspace, "live/confusion", sum_by_key(group_keys))

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return metrics.confusion_counts(df, F.sum("confidence").alias("confidence_sum"))

    def read_output() -> DataFrame:
        totals_df = table.read(aggregate_counts(joined_df).schema)
        return totals_df.selectExpr(
            *group_keys, "samples", "confidence_sum / samples AS mean_confidence"
        )

    writer = joined_df.writeStream.foreachBatch(
        lambda df, batch_id: table.deliver(aggregate_counts(df), batch_id)
    )
    return StreamJob(workspace, "confusion", writer, read_output)
