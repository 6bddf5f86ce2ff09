"""Streaming jobs over flows: ingestion, deduplication, data quality monitoring and scoring."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sha2, size, unhex, when
from pyspark.sql.types import FractionalType, StructType

from flowsift.functions.numeric import (
    INFINITY,
    as_doubles,
    feature_columns,
    finite_or_null,
    melt,
    name_at_position,
    quoted,
    with_non_inlined_column,
)
from flowsift.functions.text import flow_start
from flowsift.functions.verdicts import severity
from flowsift.learning.classifier import Detector
from flowsift.operators.bounded import join_lookup
from flowsift.operators.ingest import finite_measurements, read_measurements
from flowsift.schema import FLOW_ID, LABEL, ExpectedColumn
from flowsift.sources.csv_files import CsvFiles
from flowsift.sources.merged_table import MergedTable
from flowsift.sources.workspace import Workspace
from flowsift.streaming.job import (
    StreamJob,
    build_append_job,
    deduplicate_stream,
    build_update_job,
)

_INGESTED_SCHEMA = f"""
    line_id long, file_id long, features array<double>, {LABEL} string, line_text string, is_quarantined boolean,
    is_listed boolean
"""


def ingest_captures(
    workspace: Workspace,
    lines: DataFrame,
    list_files: Callable[[], DataFrame],
    expected_columns: Sequence[ExpectedColumn],
    folder: str = "capture",
) -> StreamJob:
    """Ingest a stream of CSV lines for the files in ``folder``, calling ``list_files`` for headers in every batch.

    Lines with more fields than their header are quarantined with their raw text. Lines whose file is not listed yet
    are also quarantined, with ``is_listed`` false. Valid and quarantined rows share one table, so each batch commits
    both atomically.
    """
    table = MergedTable(workspace, "live/captures")
    is_malformed = size("fields") > col("header_width")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = list_files()
        captures = CsvFiles(files_df, batch_df).in_folder(folder)
        parsed_df = read_measurements(
            captures, captures.headers(), expected_columns
        ).select(
            "line_id",
            "file_id",
            when(~is_malformed, finite_measurements()).alias("features"),
            when(~is_malformed, col(LABEL)).alias(LABEL),
            when(is_malformed, col("line_text")).alias("line_text"),
            is_malformed.alias("is_quarantined"),
            lit(True).alias("is_listed"),
        )
        joined_df = join_lookup(
            batch_df,
            files_df.select("file_id", "present"),
            ["file_id"],
            "line_id",
            how="left",
        )
        unlisted_df = joined_df.filter("present IS NULL").selectExpr(
            "line_id",
            "file_id",
            "line_text",
            "true AS is_quarantined",
            "false AS is_listed",
        )
        table.deliver(
            parsed_df.unionByName(unlisted_df, allowMissingColumns=True), batch_id
        )

    writer = lines.writeStream.foreachBatch(ingest_batch)
    return StreamJob(
        workspace,
        "captures",
        writer,
        lambda: table.read(StructType.fromDDL(_INGESTED_SCHEMA)),
    )


def deduplicate_flows(workspace: Workspace, flows: DataFrame) -> StreamJob:
    """Deduplicate flows over the stream's full history and store them. Null equals NaN, and 0.0 equals -0.0.

    The state store holds a 32-byte SHA-256 digest per distinct flow, a twentieth of the size of the flow itself.
    """
    fractional_columns = set(feature_columns(flows, FractionalType))
    normalized_exprs = [
        (
            f"nanvl({quoted(name)} + 0D, NULL)"
            if name in fractional_columns
            else quoted(name)
        )
        for name in flows.columns
        if name != FLOW_ID
    ]
    json_expr = (
        f"to_json(array({', '.join(f'string({expr})' for expr in normalized_exprs)}))"
    )
    distinct_df = deduplicate_stream(
        flows.withColumn("_digest", unhex(sha2(F.expr(json_expr), 256))), "_digest"
    )
    return build_append_job(workspace, "distinct_flows", distinct_df.drop("_digest"))


def watch_feature_quality(workspace: Workspace, flows: DataFrame) -> StreamJob:
    """Maintain each feature's daily missing count, infinite count and mean. Flows without a date are excluded."""
    features = feature_columns(flows)
    dated_df = with_non_inlined_column(
        flows, "flow_day", flow_start(col("flow_time")).cast("date")
    )
    daily_stats_df = (
        melt(
            dated_df.filter(col("flow_day").isNotNull()),
            as_doubles(features),
            ["flow_day"],
        )
        .groupBy("flow_day", "position")
        .agg(
            name_at_position(features),
            count("*").alias("records"),
            F.expr("count_if(value IS NULL OR isnan(value))").alias("missing_count"),
            F.expr(f"count_if(abs(value) = {INFINITY})").alias("infinite_count"),
            avg(F.expr(finite_or_null("value"))).alias("mean_value"),
        )
        .drop("position")
    )
    return build_update_job(
        workspace,
        "feature_quality",
        daily_stats_df,
        ["flow_day", "column_name"],
        "records",
    )


def score_flows(workspace: Workspace, flows: DataFrame, model: Detector) -> StreamJob:
    """Append every incoming flow with the model's prediction, confidence and severity."""
    return build_append_job(
        workspace, "predictions", model.score(flows).withColumn("severity", severity())
    )
