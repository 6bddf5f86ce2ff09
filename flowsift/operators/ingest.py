"""Parse CSV captures and uploads into typed rows and report data quality issues."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    array_union,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnan,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    rint,
    size,
    transform,
    try_element_at,
    when,
    zip_with,
)

from flowsift.functions.numeric import (
    finite_or_null,
    name_at_position,
    quoted,
    string_array,
    with_non_inlined_column,
)
from flowsift.functions.text import (
    VALUE_TYPES,
    flow_start,
    measurement,
    narrowest_type,
    null_if_empty,
    stated_value,
    whole_number,
)
from flowsift.schema import CONNECTION_ALIASES, LABEL, ExpectedColumn
from flowsift.session import checkpoint_dataframe
from flowsift.sources.csv_files import CsvFiles, field_at, get_header_positions

# The index column that libraries such as pandas prepend when writing a CSV file.
_INDEX_COLUMN = "Unnamed: 0"
PREVIEW_ROWS = 5


def numeric_columns(schema: Sequence[ExpectedColumn]) -> list[ExpectedColumn]:
    return [column for column in schema if column.kind != "text"]


def read_measurements(
    files: CsvFiles, headers_df: DataFrame, schema: Sequence[ExpectedColumn]
) -> DataFrame:
    """Read the files in ``headers_df`` into records with a ``label`` and ``measurements`` in schema order.

    Features missing from a file default to 0; the rest are parsed by ``measurement``. Extra columns of
    ``headers_df`` are passed through.
    """
    label_headers = [
        column.header_name for column in schema if column.column_name == LABEL
    ]
    layouts_df = headers_df.withColumns(
        {
            "feature_positions": get_header_positions(
                [column.header_name for column in numeric_columns(schema)]
            ),
            "label_position": get(get_header_positions(label_headers), 0),
            "header_width": size("names"),
        }
    )
    raw_values = transform(
        "feature_positions", lambda pos: when(pos == 0, "0").otherwise(field_at(pos))
    )
    records_df = files.records(layouts_df.drop("names")).withColumn(
        LABEL, null_if_empty(field_at(col("label_position")))
    )
    return with_non_inlined_column(
        records_df, "measurements", transform(raw_values, measurement)
    )


def finite_measurements() -> Column:
    """Return ``measurements`` with unparseable and infinite values replaced by null."""
    return expr(f"transform(measurements, value -> {finite_or_null('value')})")


def measurement_columns(schema: Sequence[ExpectedColumn]) -> list[str]:
    """Return SQL expressions that expand the ``measurements`` array into one column per feature."""
    return [
        f"measurements[{index}] AS {quoted(column.column_name)}"
        for index, column in enumerate(numeric_columns(schema))
    ]


def is_type_mismatch(schema: Sequence[ExpectedColumn]) -> Column:
    """Check whether a melted measurement is unparseable, or is fractional or infinite in an int column."""
    integer_positions = [
        index
        for index, column in enumerate(numeric_columns(schema))
        if column.kind == "int"
    ]
    value = col("value")
    return isnan(value) | (
        (value - rint(value) != 0) & col("position").isin(integer_positions)
    )


def with_connection_positions(headers_df: DataFrame) -> DataFrame:
    """Add the header position of each connection column, using its first matching alias or 0 if none matches."""
    positions = [
        get(array_remove(get_header_positions(aliases), 0), 0)
        for aliases in CONNECTION_ALIASES.values()
    ]
    return headers_df.withColumn(
        "connection_positions", array(*[coalesce(pos, lit(0)) for pos in positions])
    )


def connection_columns() -> dict[str, Column]:
    """Return the address, port, protocol, service and time columns. All except the port remain raw strings."""
    columns = {
        name: null_if_empty(field_at(col("connection_positions")[index]))
        for index, name in enumerate(CONNECTION_ALIASES)
    }
    return columns | {"dst_port": whole_number(columns["dst_port"])}


def read_connections(files: CsvFiles) -> DataFrame:
    """Read the connection metadata and flow start time of every line in the readable files."""
    records_df = files.records(
        with_connection_positions(files.readable_headers()).drop("names")
    )
    connections_df = records_df.withColumns(connection_columns()).withColumn(
        "flow_time", flow_start(col("flow_time"))
    )
    return connections_df.select("line_id", "file_id", *CONNECTION_ALIASES)


def uploaded_column_names() -> Column:
    """Return the distinct header ``names``, excluding the index column."""
    return array_remove(array_distinct("names"), _INDEX_COLUMN)


def read_uploads(
    files: CsvFiles, headers_df: DataFrame, schema: Sequence[ExpectedColumn]
) -> DataFrame:
    """Read the files in ``headers_df`` for scoring, with connection columns, features and raw ``uploaded`` fields."""
    layouts_df = with_connection_positions(headers_df).withColumn(
        "kept_names", uploaded_column_names()
    )
    layouts_df = layouts_df.withColumn(
        "kept_positions",
        transform("kept_names", lambda name: array_position("names", name).cast("int")),
    )
    uploaded_fields = map_from_arrays(
        "kept_names", transform("kept_positions", field_at)
    )
    records_df = read_measurements(files, layouts_df, schema).withColumns(
        connection_columns() | {"uploaded": uploaded_fields}
    )
    return records_df.selectExpr(
        "line_id",
        "file_id",
        *CONNECTION_ALIASES,
        "uploaded",
        *measurement_columns(schema),
    )


def read_raw_records(files: CsvFiles, schema: Sequence[ExpectedColumn]) -> DataFrame:
    """Read each line of the readable files as string ``values`` in schema order. Absent features default to '0'."""
    positions = get_header_positions([column.header_name for column in schema])
    records_df = files.records(
        files.readable_headers().select("file_id", positions.alias("positions"))
    )
    defaults = string_array("" if column.kind == "text" else "0" for column in schema)
    raw_values = zip_with(
        "positions",
        defaults,
        lambda pos, default: when(pos == 0, default).otherwise(field_at(pos)),
    )
    return records_df.select(
        "file_id", "line_id", transform(raw_values, stated_value).alias("values")
    )


def column_overview(
    records_df: DataFrame,
    schema: Sequence[ExpectedColumn],
    preview_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Profile each column from ``read_raw_records``: row count, missing count, preview values and inferred type."""
    first_rows = records_df.orderBy("file_id", "line_id").limit(preview_rows).collect()
    preview_values = (
        lit(row["values"]).cast("array<string>")[col("position")] for row in first_rows
    )
    melted_df = records_df.select(posexplode("values").alias("position", "value"))
    widest_type_index = coalesce(
        F.max(narrowest_type(col("value"))), lit(VALUE_TYPES.index("double"))
    )
    summary_df = melted_df.groupBy("position").agg(
        name_at_position(column.column_name for column in schema),
        (col("position") + 1).cast("long").alias("ordinal"),
        count("*").alias("row_count"),
        string_array(VALUE_TYPES)[widest_type_index].alias("data_type"),
        array(*preview_values).cast("array<string>").alias("preview"),
        count_if(col("value").isNull()).alias("missing_count"),
    )
    return summary_df.drop("position")


def load_report(files: CsvFiles) -> DataFrame:
    """Report each file's load status, malformed line counts and schema drift from the first loaded file.

    The status is 'absent', 'empty', 'broken' or 'loaded'.
    """
    header_width = size("names")
    field_count = col("field_count")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(
            when(col("names").isNotNull() & condition, col("lines")).otherwise(0)
        )

    status = (
        when(~col("present"), "absent")
        .when(col("names").isNull(), "empty")
        .when(col("long_lines") > 0, "broken")
        .otherwise("loaded")
    )
    report_df = checkpoint_dataframe(
        files.files.join(files.headers(), "file_id", "left")
        .join(files.line_widths(), "file_id", "left")
        .groupBy("file_id", "present", "names")
        .agg(
            count_lines_where(field_count.isNotNull()).alias("line_count"),
            count_lines_where(field_count < header_width).alias("short_lines"),
            count_lines_where(field_count > header_width).alias("long_lines"),
        )
        .withColumn("status", status)
    )
    is_loaded = col("status") == "loaded"
    reference_header = (
        report_df.where(is_loaded).select(min_by("names", "file_id")).scalar()
    )
    return report_df.withColumn("first_names", reference_header).select(
        "file_id",
        "status",
        "line_count",
        "short_lines",
        "long_lines",
        when(is_loaded, size(array_except("first_names", "names"))).alias(
            "lacking_columns"
        ),
        when(is_loaded, size(array_except("names", "first_names"))).alias(
            "extra_columns"
        ),
    )


def schema_report(files: CsvFiles, schema: Sequence[ExpectedColumn]) -> DataFrame:
    """Validate each readable file against the expected schema.

    Each column is reported as 'ok', 'mismatch', 'missing' or 'unexpected'. Unexpected columns do not fail validation.
    """
    headers_df = checkpoint_dataframe(files.readable_headers())
    numeric_headers = string_array(
        column.header_name for column in numeric_columns(schema)
    )
    mismatch_counts_df = (
        read_measurements(files, headers_df, schema)
        .select("file_id", posexplode("measurements").alias("position", "value"))
        .where(is_type_mismatch(schema))
        .groupBy("file_id", numeric_headers[col("position")].alias("header_name"))
        .agg(count("*").alias("misfits"))
    )
    expected_names = string_array(column.header_name for column in schema)
    expected_kinds = map_from_arrays(
        expected_names, string_array(column.kind for column in schema)
    )
    status = (
        when(col("expected_kind").isNull(), "unexpected")
        .when(~col("in_header"), "missing")
        .when(col("misfits") > 0, "mismatch")
        .otherwise("ok")
    )
    return (
        headers_df.withColumn(
            "header_name", explode(array_union("names", expected_names))
        )
        .withColumn("in_header", array_contains("names", col("header_name")))
        .withColumn("expected_kind", try_element_at(expected_kinds, "header_name"))
        .join(mismatch_counts_df, ["file_id", "header_name"], "left")
        .select(
            "file_id",
            "header_name",
            "expected_kind",
            when(status.isin("ok", "mismatch"), coalesce("misfits", lit(0))).alias(
                "bad_values"
            ),
            status.alias("status"),
            bool_and(status.isin("ok", "unexpected"))
            .over(Window.partitionBy("file_id"))
            .alias("file_passes"),
        )
    )
