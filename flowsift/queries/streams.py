"""Streaming jobs. Each processes all available input and returns its sink table."""

from pyspark.sql import DataFrame, SparkSession

from flowsift.functions.numeric import array_of, as_doubles, feature_columns
from flowsift.plans import modeling, scoring
from flowsift.schema import FLOW_ID, LABEL, RECORD_ID
from flowsift.sources.csv_files import load_expected_columns
from flowsift.sources.tables import read_table, stream_table
from flowsift.sources.workspace import Workspace
from flowsift.streaming import detections, flows


def stream_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest capture lines, returning each line's features and label or flagging it as quarantined."""
    job = flows.ingest_captures(
        Workspace.fresh(spark, "capture_ingest"),
        stream_table(spark, data_dir, "csv_lines"),
        lambda: read_table(spark, data_dir, "csv_files"),
        load_expected_columns(spark, data_dir),
    )
    return (
        job.catch_up()
        .filter("is_listed")
        .select("line_id", "file_id", "is_quarantined", "features", LABEL)
    )


def stream_deduplicate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the flow stream, keeping the first occurrence of each flow and returning NaN as null."""
    job = flows.deduplicate_flows(
        Workspace.fresh(spark, "distinct_flows"), stream_table(spark, data_dir, "flows")
    )
    distinct_flows = job.catch_up()
    features = array_of(
        f"nanvl({expr}, NULL)"
        for expr in as_doubles(feature_columns(distinct_flows)).values()
    )
    return distinct_flows.selectExpr(FLOW_ID, f"{features} AS features", LABEL)


def stream_feature_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily missing-value count, infinity count and mean of each feature in the incoming flows."""
    workspace = Workspace.fresh(spark, "feature_quality")
    return flows.watch_feature_quality(
        workspace, stream_table(spark, data_dir, "new_flows")
    ).catch_up()


def stream_score_new_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming flows with a saved random forest, returning predicted attack type, confidence and severity."""
    workspace = Workspace.fresh(spark, "live_scoring")
    scoring.train_forest_detector(
        workspace, "forest", read_table(spark, data_dir, "flows", spread=True)
    )
    model = modeling.load_model(workspace, "forest")
    predictions = flows.score_flows(
        workspace, stream_table(spark, data_dir, "new_flows"), model
    ).catch_up()
    return predictions.select(
        RECORD_ID, "predicted_attack_type", "confidence", "severity"
    )


def stream_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit exactly one alert for each flow ever detected as a high-severity attack."""
    workspace = Workspace.fresh(spark, "alert_feed")
    return detections.raise_alerts(
        workspace, stream_table(spark, data_dir, "detections")
    ).catch_up()


def stream_attack_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly count and mean confidence per attack type, including late-arriving detections."""
    workspace = Workspace.fresh(spark, "live_timeline")
    return detections.track_timeline(
        workspace, stream_table(spark, data_dir, "detections")
    ).catch_up()


def stream_top_attack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top 50 source IP addresses by number of detected attacks."""
    workspace = Workspace.fresh(spark, "top_sources")
    return detections.track_top_sources(
        workspace, stream_table(spark, data_dir, "detections")
    ).catch_up()


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the score and label streams to compute each model's confusion counts and mean confidence."""
    scores, labels = (
        stream_table(spark, data_dir, name) for name in ("test_scores", "test_labels")
    )
    return detections.monitor_models(
        Workspace.fresh(spark, "model_monitor"), scores, labels
    ).catch_up()
