"""Jobs that score new traffic with models trained on ``flows`` and persist the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowsift.functions.numeric import feature_columns
from flowsift.functions.text import flow_start
from flowsift.operators import dashboard
from flowsift.plans import outputs, preparation, review, scoring
from flowsift.schema import CONNECTION_ALIASES, RECORD_ID
from flowsift.sources.csv_files import CsvFiles, load_expected_columns
from flowsift.sources.tables import read_table
from flowsift.sources.workspace import Workspace

_MODEL = "forest"


def score_new_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each uploaded flow's attack type and confidence using a random forest saved with its imputer and caps."""
    workspace = Workspace.fresh(spark, "score_new_flows")
    flows = read_table(spark, data_dir, "flows", spread=True)
    scoring.train_forest_detector(
        workspace, _MODEL, flows, imputed=True, engineered=True
    )
    predictions = scoring.score_flows(
        workspace, _MODEL, read_table(spark, data_dir, "new_flows")
    )
    return predictions.select(RECORD_ID, "predicted_attack_type", "confidence")


def score_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each line of the readable uploaded CSV files and save the predictions for the dashboard."""
    workspace = Workspace.fresh(spark, "score_uploaded_files")
    flows = read_table(spark, data_dir, "flows", spread=True)
    scoring.train_forest_detector(workspace, _MODEL, flows, imputed=True)
    uploads = CsvFiles.from_tables(spark, data_dir).in_folder("upload")
    predictions = scoring.score_uploads(
        workspace, _MODEL, uploads, load_expected_columns(spark, data_dir)
    )
    return predictions.select(
        "line_id", "file_id", "predicted_attack_type", "confidence"
    )


def upload_review_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the uploads, store and export the runs, and return the stored predictions paginated by run."""
    workspace = Workspace.fresh(spark, "upload_review_run")
    flows = read_table(spark, data_dir, "flows", spread=True)
    scoring.train_forest_detector(workspace, _MODEL, flows, imputed=True)
    uploads = CsvFiles.from_tables(spark, data_dir).in_folder("upload")
    review.review_uploads(
        workspace, _MODEL, uploads, load_expected_columns(spark, data_dir)
    )

    runs = review.read_stored_runs(Workspace(spark, workspace.root)).withColumn(
        "flow_time", flow_start(col("flow_time"))
    )
    predictions = runs.select(
        "detection_id",
        "run_id",
        *CONNECTION_ALIASES,
        "predicted_attack_type",
        "confidence"
    )
    return dashboard.paginate_by_run(predictions)


def export_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all ``detections`` as plain CSV for other tools and read the exported files back."""
    workspace = Workspace.fresh(spark, "export_predictions_csv")
    detections = read_table(spark, data_dir, "detections")
    workspace.save_csv(outputs.export_path(outputs.PREDICTIONS), detections)
    return workspace.load_csv(
        outputs.export_path(outputs.PREDICTIONS), detections.schema
    )


def score_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and save the uploaded flows, then return benign, attack and uncertain counts per target."""
    workspace = Workspace.fresh(spark, "score_and_summarize")
    scoring.train_forest_detector(
        workspace, _MODEL, read_table(spark, data_dir, "flows", spread=True)
    )
    return dashboard.target_summary(
        scoring.score_flows(workspace, _MODEL, read_table(spark, data_dir, "new_flows"))
    )


def novel_traffic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploaded flows with the saved outlier detector and flag anomalies relative to the training data."""
    workspace = Workspace.fresh(spark, "novel_traffic_scan")
    flows, new_flows = (
        read_table(spark, data_dir, name, spread=True)
        for name in ("flows", "new_flows")
    )
    common_features = [
        name for name in feature_columns(flows) if name in new_flows.columns
    ]
    preparation.detect_outliers(workspace, flows, common_features)
    detector = workspace.load(outputs.OUTLIER_DETECTOR)
    threshold = lit(detector.threshold).alias("threshold")
    scores = new_flows.select(RECORD_ID, detector.anomaly_score(new_flows), threshold)
    return detector.flag(scores).withColumnRenamed("is_outlier", "is_novel")


def upsert_prediction_store(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert all ``detections`` into the prediction store and return the latest prediction for each flow."""
    store = scoring.get_prediction_store(
        Workspace.fresh(spark, "upsert_prediction_store")
    )
    detections = read_table(spark, data_dir, "detections")
    scoring.backfill(store, detections, num_batches)
    return store.read(detections.schema)
