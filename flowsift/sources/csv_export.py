"""Export DataFrames as standard CSV (RFC 4180) for other tools, and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, StructType

from flowsift.functions.numeric import quoted, with_expressions

# Spark's defaults would escape with backslashes, trim whitespace and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers. Nulls and empty strings become empty fields; nested columns become JSON."""
    nested_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    flat_df = with_expressions(
        df, {name: f"to_json({quoted(name)})" for name in nested_columns}
    )
    flat_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``write_csv``. Empty fields become null, and malformed records raise an error."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )
