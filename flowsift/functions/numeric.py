"""Expression builders for wide sets of numeric columns.

Expressions are SQL strings rather than ``Column`` objects: one ``selectExpr`` over 80 features is a single call into
the JVM, whereas building the same projection from ``Column`` objects takes thousands.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, try_divide
from pyspark.sql.types import IntegralType, NumericType

from flowsift.schema import NON_FEATURE_COLUMNS

INFINITY = "double('inf')"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"


def string_literal(text: str) -> str:
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array_of(expressions: Iterable[str], element_type: str = "double") -> str:
    elements_sql = ", ".join(expressions)
    return (
        f"array({elements_sql})"
        if elements_sql
        else f"CAST(array() AS array<{element_type}>)"
    )


def double_array(values: Iterable[float | None]) -> Column:
    return F.expr(
        array_of(
            "double(NULL)" if value is None else double_literal(value)
            for value in values
        )
    )


def string_array(values: Iterable[str]) -> Column:
    return F.expr(array_of(map(string_literal, values), "string"))


def feature_columns(
    df: DataFrame, data_types: type | tuple[type, ...] = NumericType
) -> list[str]:
    """Return the names of columns with the given types, in schema order, excluding identifiers and labels."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_types)
        and field.name not in NON_FEATURE_COLUMNS
    ]


def finite_or_null(value: str) -> str:
    """Wrap a double expression so NaN and both infinities become null. (Spark orders NaN above infinity.)"""
    return f"if(abs({value}) < {INFINITY}, {value}, NULL)"


def as_doubles(columns: Iterable[str]) -> dict[str, str]:
    return {name: f"double({quoted(name)})" for name in columns}


def finite_values(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Build expressions that cast each column to double, replacing NaN and infinite values with null."""
    integer_columns = set(feature_columns(df, IntegralType))
    return {
        name: expr if name in integer_columns else finite_or_null(expr)
        for name, expr in as_doubles(columns).items()
    }


def zero_filled_values(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Build expressions that cast each column to double, using 0 for null, NaN, infinity and missing columns."""
    existing_columns = set(df.columns)
    return {
        name: f"coalesce({expr}, 0D)" if name in existing_columns else "0D"
        for name, expr in finite_values(df, columns).items()
    }


def feature_vector(df: DataFrame, columns: Iterable[str]) -> Column:
    """Assemble the zero-filled features into one ``array<double>`` column."""
    return F.expr(array_of(zero_filled_values(df, columns).values()))


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns using SQL expressions, like ``withColumns``."""
    projection = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *[f"{expr} AS {quoted(name)}" for name, expr in projection.items()]
    )


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a single-row generator so it is not inlined into downstream lambdas and filters."""
    return df.withColumn(name, explode(array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def melt(
    df: DataFrame, expressions: Mapping[str, str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: the ``id_columns``, each expression's ``position`` and its ``value``.

    Grouping by position profiles any number of columns with one small aggregation that benefits from map-side combine.
    """
    return df.selectExpr(
        *map(quoted, id_columns),
        f"posexplode({array_of(expressions.values())}) AS (position, value)",
    )


def name_at_position(columns: Iterable[str]) -> Column:
    """Map a ``position`` produced by ``melt`` back to its ``column_name``."""
    return string_array(columns)[col("position")].alias("column_name")


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
