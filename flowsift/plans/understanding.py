"""The data understanding phase: load the capture files, validate and profile them, and save one flow table."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, min_by, nanvl

from flowsift.functions.numeric import (
    INFINITY,
    as_doubles,
    melt,
    quoted,
    with_expressions,
)
from flowsift.operators.correlation import (
    pairwise_correlations,
    find_redundant_features,
)
from flowsift.operators.ingest import (
    column_overview,
    is_type_mismatch,
    read_measurements,
    measurement_columns,
    numeric_columns,
    read_raw_records,
)
from flowsift.operators.labels import label_distribution
from flowsift.operators.narrowing import cast_columns, infer_narrowest_types
from flowsift.operators.profile import add_missing_column_rows, aggregate_per_column
from flowsift.plans import outputs
from flowsift.schema import FLOW_ID, LABEL, ExpectedColumn
from flowsift.session import checkpoint_dataframe, run_concurrently
from flowsift.sources.csv_files import CsvFiles
from flowsift.sources.workspace import Workspace

log = logging.getLogger(__name__)


class ProfilingResult(NamedTuple):
    """One row of statistics per expected column, and any validation error that prevented saving the flow table."""

    columns: DataFrame
    objection: str | None


def profile_and_validate(
    workspace: Workspace, captures: CsvFiles, expected_columns: Sequence[ExpectedColumn]
) -> ProfilingResult:
    """Save the column and label reports. Also save the flow table if it is non-empty and every column is valid."""
    headers = checkpoint_dataframe(captures.readable_headers())
    records = read_measurements(captures, headers, expected_columns)
    flows = checkpoint_dataframe(
        records.selectExpr(
            f"line_id AS {FLOW_ID}", *measurement_columns(expected_columns), LABEL
        )
    )
    # Downcast only integer columns: losing floating-point precision could turn distinct flows into duplicates.
    int_columns = [
        column.column_name for column in expected_columns if column.kind == "int"
    ]
    cast_flows = with_expressions(
        flows, {name: f"try_cast({quoted(name)} AS bigint)" for name in int_columns}
    )
    column_report, column_types, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.save_table(
            outputs.report("columns"),
            _build_column_report(flows, headers, expected_columns),
        ),
        lambda: infer_narrowest_types(cast_flows, int_columns),
        lambda: workspace.save_table(
            outputs.report("labels"), label_distribution(flows)
        ),
    )

    validation_error = _get_validation_error(column_report)
    if validation_error:
        log.error("the flow table is not saved: %s", validation_error)
    else:
        workspace.save_table(outputs.VALIDATED_FLOWS, cast_columns(flows, column_types))
    return ProfilingResult(column_report, validation_error)


def preview_captures(
    workspace: Workspace, captures: CsvFiles, expected_columns: Sequence[ExpectedColumn]
) -> DataFrame:
    """Save the label counts, and save and return an overview of each column's type, missing values and first values."""
    records = read_raw_records(captures, expected_columns)
    label = col("values")[
        [column.column_name for column in expected_columns].index(LABEL)
    ]
    reports = {
        outputs.report("overview"): column_overview(records, expected_columns),
        outputs.report("labels"): label_distribution(
            records.select(label.alias(LABEL))
        ),
    }
    return workspace.save_tables(reports)[outputs.report("overview")]


def _get_validation_error(column_report: DataFrame) -> str | None:
    report_rows = column_report.collect()
    if not any(row.row_count for row in report_rows):
        return "no capture file has a readable line"
    invalid_columns = sorted(row.column_name for row in report_rows if not row.is_valid)
    return (
        f"these columns do not fit the expected schema: {', '.join(invalid_columns)}"
        if invalid_columns
        else None
    )


def _build_column_report(
    flows: DataFrame, headers: DataFrame, expected_columns: Sequence[ExpectedColumn]
) -> DataFrame:
    features = [column.column_name for column in numeric_columns(expected_columns)]
    value = nanvl("value", lit(None))
    count_exprs = {
        "row_count": count("*"),
        "missing_count": count_if(value.isNull()),
        "infinite_count": expr(f"count_if(abs(value) = {INFINITY})"),
    }
    is_constant = (count(value) == 0) | (
        (count_exprs["missing_count"] == 0) & (F.min(value) == F.max(value))
    )
    feature_stats = aggregate_per_column(
        melt(flows, as_doubles(features)),
        features,
        **count_exprs,
        is_valid=count_if(is_type_mismatch(expected_columns)) == 0,
        is_constant=is_constant,
    )
    redundant_features = find_redundant_features(pairwise_correlations(flows, features))
    label_stats = flows.selectExpr(
        f"'{LABEL}' AS column_name",
        "count(*) AS row_count",
        f"count_if({LABEL} IS NULL) AS missing_count",
        "0L AS infinite_count",
    )

    # The first readable file's header defines the schema for the entire capture.
    first_header = headers.agg(min_by("names", "file_id")).first()[0]
    missing_columns = [
        column.column_name
        for column in expected_columns
        if first_header and column.header_name not in first_header
    ]
    return (
        add_missing_column_rows(feature_stats, features, list(count_exprs))
        .join(
            redundant_features.selectExpr("column_name", "true AS is_redundant"),
            "column_name",
            "left",
        )
        .unionByName(label_stats, allowMissingColumns=True)
        .fillna({"is_valid": True, "is_constant": False, "is_redundant": False})
        .withColumn(
            "is_valid", col("is_valid") & ~col("column_name").isin(missing_columns)
        )
    )
