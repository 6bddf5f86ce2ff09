"""Analyst review workflow: store uploaded files as runs in the prediction store, then export and paginate them."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flowsift.functions.numeric import quoted, string_literal
from flowsift.functions.text import normalize_timestamp
from flowsift.functions.verdicts import CONFIDENCE_THRESHOLD
from flowsift.operators import dashboard
from flowsift.operators.ingest import uploaded_column_names
from flowsift.plans import outputs
from flowsift.plans.scoring import get_prediction_store, score_uploads
from flowsift.schema import CAPTURE_COLUMNS, ExpectedColumn
from flowsift.session import map_concurrently
from flowsift.sources.csv_files import CsvFiles
from flowsift.sources.workspace import Workspace

_PREDICTION_COLUMNS = ("predicted_attack_type", "confidence")


def review_uploads(
    workspace: Workspace,
    model_name: str,
    uploads: CsvFiles,
    expected_columns: Sequence[ExpectedColumn] = CAPTURE_COLUMNS,
    time_formats: Sequence[str] = (),
    scored_at: datetime | None = None,
) -> None:
    """Score each readable file with a saved model, upsert it into the prediction store as a run, and export it.

    ``file_id`` becomes ``run_id`` and ``line_id`` becomes ``detection_id``. Earlier runs are retained, and the upsert
    is idempotent for the same input and ``scored_at`` (default: the current UTC time). Flow timestamps matching one of
    ``time_formats``, such as 'd/M/yyyy H:mm', are normalized to the standard format.
    """
    scored = score_uploads(workspace, model_name, uploads, expected_columns)
    scored_at_ntz = (scored_at or datetime.now(UTC)).replace(tzinfo=None)
    runs = scored.select(
        col("line_id").alias("detection_id"),
        col("file_id").alias("run_id"),
        lit(scored_at_ntz.isoformat()).cast("timestamp_ntz").alias("scored_at"),
        lit(model_name).alias("model"),
        normalize_timestamp(col("flow_time"), time_formats).alias("flow_time"),
        *("src_ip", "dst_ip", "dst_port", "protocol", "service", *_PREDICTION_COLUMNS),
    )
    get_prediction_store(workspace).deliver(runs)
    _export_runs(workspace, uploads)


def assign_new_run_ids(workspace: Workspace, uploads: CsvFiles) -> CsvFiles:
    """Offset file and line IDs, such as those assigned by ``from_paths``, so they do not collide with stored IDs."""
    if not workspace.has(outputs.PREDICTION_STORE):
        return uploads
    max_run_id, max_detection_id = (
        get_prediction_store(workspace)
        .read()
        .agg(F.max("run_id"), F.max("detection_id"))
        .first()
    )
    file_id = col("file_id") + (max_run_id or 0)
    line_id = col("line_id") + (max_detection_id or 0) + 1
    lines = uploads.lines.withColumns({"file_id": file_id, "line_id": line_id})
    return replace(
        uploads, files=uploads.files.withColumn("file_id", file_id), lines=lines
    )


def read_stored_runs(workspace: Workspace, run_id: int | None = None) -> DataFrame:
    """Return the current predictions, optionally filtered to one run."""
    predictions = get_prediction_store(workspace).read()
    return (
        predictions if run_id is None else predictions.filter(col("run_id") == run_id)
    )


def read_run_page(
    workspace: Workspace,
    run_id: int,
    page_no: int,
    page_size: int = 25,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Return one page of a stored run's predictions that meet the confidence threshold, without rescoring."""
    return dashboard.page(
        read_stored_runs(workspace, run_id),
        page_no,
        page_size,
        threshold,
        ["detection_id"],
    )


def export_output(workspace: Workspace, name: str) -> str:
    """Export the prediction store or any saved table, such as a report, to CSV and return the output directory."""
    df = (
        read_stored_runs(workspace)
        if name == outputs.PREDICTION_STORE
        else workspace.load_table(name)
    )
    return workspace.save_csv(outputs.export_path(name), df)


def _export_runs(workspace: Workspace, uploads: CsvFiles) -> None:
    """Save each file's original columns and predictions, both as a table and as CSV."""
    rejected = workspace.load_table(outputs.report("rejected_uploads"))
    files = (
        uploads.headers()
        .join(rejected, "file_id", "anti")
        .select("file_id", uploaded_column_names().alias("names"))
    )
    # A file may have both 'Protocol' and 'protocol' columns, which only a case-sensitive session can write.
    export_workspace = Workspace(workspace.spark.newSession(), workspace.root)
    export_workspace.spark.conf.set("spark.sql.caseSensitive", "true")
    scored = export_workspace.load_table(outputs.PREDICTIONS)

    def export_file(file: Row) -> None:
        source_exprs = [
            f"uploaded[{string_literal(name)}] AS {quoted(name)}"
            for name in file.names
            if name not in _PREDICTION_COLUMNS
        ]
        name = outputs.run_results_path(file.file_id)
        lines = scored.filter(col("file_id") == file.file_id)
        results = export_workspace.save_table(
            name,
            lines.sortWithinPartitions("line_id").selectExpr(
                *source_exprs, *_PREDICTION_COLUMNS
            ),
        )
        export_workspace.save_csv(outputs.export_path(name), results)

    map_concurrently(export_workspace.spark, export_file, files.toLocalIterator())
