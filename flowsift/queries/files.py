"""Jobs over raw CSV files, landed as the tables ``csv_files`` and ``csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import ingest
from flowsift.plans import understanding
from flowsift.sources.csv_files import CsvFiles, load_expected_columns
from flowsift.sources.workspace import Workspace


def capture_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each capture file's load status, malformed lines and column differences as a pre-training check."""
    return ingest.load_report(
        CsvFiles.from_tables(spark, data_dir).in_folder("capture")
    )


def raw_data_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture column's inferred type and first five values, and save missing-value and label counts."""
    captures = CsvFiles.from_tables(spark, data_dir).in_folder("capture")
    workspace = Workspace.fresh(spark, "raw_data_overview")
    return understanding.preview_captures(
        workspace, captures, load_expected_columns(spark, data_dir)
    ).drop("missing_count")


def validate_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each readable file's missing, mismatched and unexpected columns, and whether it passes validation."""
    return ingest.schema_report(
        CsvFiles.from_tables(spark, data_dir), load_expected_columns(spark, data_dir)
    )


def read_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IP addresses, port, protocol, service and timestamp of each uploaded line, resolving header aliases."""
    return ingest.read_connections(
        CsvFiles.from_tables(spark, data_dir).in_folder("upload")
    )


def align_upload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded lines into feature arrays in training order: 0 for missing columns, null for invalid values."""
    uploads = CsvFiles.from_tables(spark, data_dir).in_folder("upload")
    records = ingest.read_measurements(
        uploads, uploads.readable_headers(), load_expected_columns(spark, data_dir)
    )
    return records.select(
        "line_id", "file_id", ingest.finite_measurements().alias("features")
    )
