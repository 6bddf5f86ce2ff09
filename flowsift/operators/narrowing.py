"""Downcast each column to the narrowest type that holds its values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, when
from pyspark.sql.types import FractionalType, StringType

from flowsift.functions.numeric import feature_columns, quoted, with_expressions
from flowsift.functions.text import parse_decimal, whole_number
from flowsift.operators.profile import aggregate_per_column, summarise_by_type_family

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
# A string column is categorical if its ratio of distinct values to rows is below this threshold.
_MAX_CATEGORY_DISTINCT_RATIO = 0.5


def infer_narrowest_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer each column's type: 'tinyint', 'smallint', 'int', 'bigint', 'float', 'category' or 'string'.

    An integer column is downcast only if its min and max lie strictly inside the type's range. String columns that
    contain only numbers are treated as numeric.
    """
    fractional_columns, string_columns = (
        set(feature_columns(df, family)) for family in (FractionalType, StringType)
    )
    types = {
        name: (
            "float"
            if name in fractional_columns
            else "string" if name in string_columns else "bigint"
        )
        for name in columns
    }
    columns_to_profile = [name for name in columns if name not in fractional_columns]
    if columns_to_profile:
        for stats in summarise_by_type_family(
            df, columns_to_profile, _compute_type_stats
        ).collect():
            types[stats.column_name] = (
                _infer_text_type(stats)
                if stats.column_name in string_columns
                else _infer_integer_type(stats)
            )
    return types


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Categorical columns remain strings, which Parquet dictionary-encodes."""
    string_columns = set(feature_columns(df, StringType))
    cast_exprs = {}
    for name, target_type in types.items():
        if target_type not in ("category", "string"):
            is_integer_string = name in string_columns and target_type != "float"
            source_expr = (
                f"CAST({quoted(name)} AS decimal(38, 0))"
                if is_integer_string
                else quoted(name)
            )
            cast_exprs[name] = f"CAST({source_expr} AS {target_type})"
    return with_expressions(df, cast_exprs)


def _compute_type_stats(cells: DataFrame, columns: list[str], family: str) -> DataFrame:
    if family == "bigint":
        null_flag = lit(None).cast("boolean")
        min_max_aggs = {"lowest": F.min("value"), "highest": F.max("value")}
        return aggregate_per_column(
            cells,
            columns,
            **min_max_aggs,
            all_whole=null_flag,
            all_numbers=null_flag,
            repetitive=null_flag,
        )
    value = col("value")
    return aggregate_per_column(
        cells.groupBy("position", "value")
        .count()
        .withColumn("whole", whole_number(value)),
        columns,
        lowest=F.min("whole"),
        highest=F.max("whole"),
        all_whole=bool_and(when(value.isNotNull(), col("whole").isNotNull())),
        all_numbers=bool_and(when(value.isNotNull(), parse_decimal(value).isNotNull())),
        repetitive=count("*") < _MAX_CATEGORY_DISTINCT_RATIO * F.sum("count"),
    )


def _infer_integer_type(stats: Row) -> str:
    if stats.lowest is not None:
        for type_name, bits in _INTEGER_BITS.items():
            if (
                -(2 ** (bits - 1)) < stats.lowest
                and stats.highest < 2 ** (bits - 1) - 1
            ):
                return type_name
    return "bigint"


def _infer_text_type(stats: Row) -> str:
    if stats.all_whole:
        return _infer_integer_type(stats)
    if stats.all_numbers:
        return "float"
    return "category" if stats.repetitive else "string"
