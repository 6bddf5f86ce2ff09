"""Read named Parquet tables from a data directory as batch or streaming DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsift.sources.files import FileSystem

# Minimum split size that Spark uses when partitioning input files.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory.

    Set ``spread`` for expensive per-row work: a table too small to give every core a split is repartitioned by its
    first column. Larger tables are not shuffled.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if not spread:
        return df
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < parallelism
        and FileSystem(spark, path).size(path) < parallelism * _MIN_SPLIT_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that picks up files as they are added."""
    schema = read_table(spark, data_dir, name).schema
    # The file source requires a directory or a glob; the braces form a glob that also matches a single file.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def get_parquet_options(df: DataFrame) -> dict[str, str]:
    """Return write options that enable dictionary encoding for string columns only.

    Attempting it on numeric columns more than doubles the time to write flows.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return {"parquet.enable.dictionary": "false"} | {
        f"parquet.enable.dictionary#{name}": "true" for name in string_cols
    }


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from fitted values or aggregates, using Arrow to keep Python workers out of the plan."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
