"""Helpers for comparing Spark results with independent reference results."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowsift.schema import FEATURES

TABLES = (
    "flows",
    "new_flows",
    "flow_columns",
    "csv_files",
    "csv_lines",
    "detections",
    "test_labels",
    "test_scores",
)
NAN, INF = math.nan, math.inf


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = f"{data_dir}/{name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for floating-point error."""
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[list]:
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [repr(row[index]) for index in sort_indices])


def _is_close(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def make_dataframe(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from lists or arrays. ``None`` becomes null and NaN is preserved."""
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def load(data_dir: str, name: str) -> pd.DataFrame:
    """Load a table into pandas, indexed and sorted by its first column."""
    pdf = pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()
    return pdf.set_index(pdf.columns[0]).sort_index()


def to_zero_filled_matrix(flows: pd.DataFrame, features=FEATURES) -> np.ndarray:
    return np.nan_to_num(
        flows.reindex(columns=list(features)).to_numpy(float), posinf=0.0, neginf=0.0
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
