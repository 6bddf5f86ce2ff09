"""Feature transformers. Each is fitted once, saved with the model and applied unchanged at scoring time."""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement
from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, stddev_pop, when

from flowsift.functions.numeric import (
    array_of,
    as_doubles,
    double_literal,
    finite_or_null,
    finite_values,
    quoted,
    with_expressions,
    zero_filled_values,
)
from flowsift.functions.text import parse_decimal
from flowsift.operators.percentiles import exact_percentiles
from flowsift.operators.profile import CAP_QUANTILES, aggregate_per_column
from flowsift.schema import POLYNOMIAL_FEATURES
from flowsift.sources.artifacts import artifact

# Added to denominators to keep ratios finite when the count is zero.
_RATIO_EPSILON = 1e-6
_RATIO_INPUTS = (
    "total_length_of_fwd_packets",
    "total_fwd_packets",
    "total_backward_packets",
)
_FLOAT32_MAX = "float('3.4028235e38')"


class FeatureTransformer(Protocol):
    def transform(self, df: DataFrame) -> DataFrame: ...


def apply_steps(df: DataFrame, steps: Iterable[FeatureTransformer]) -> DataFrame:
    for step in steps:
        df = step.transform(df)
    return df


def assemble_features(
    df: DataFrame, passthrough: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select the ``passthrough`` columns and assemble ``columns`` into a ``features`` array."""
    return df.selectExpr(
        *map(quoted, passthrough), f"{array_of(map(quoted, columns))} AS features"
    )


@artifact
class Align:
    """Adds any missing expected columns, filled with 0. Missing values in existing columns are unchanged."""

    columns: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        missing_columns = [name for name in self.columns if name not in df.columns]
        return df.withColumns(dict.fromkeys(missing_columns, lit(0.0)))


@artifact
class ParseNumbers:
    """Parses string columns as doubles. Values that are not decimal numbers become null."""

    columns: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: parse_decimal(col(quoted(name)).cast("string"))
                for name in self.columns
            }
        )


@artifact
class MarkMissing:
    """Casts columns to double, replacing NaN and infinite values with null."""

    columns: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return with_expressions(df, finite_values(df, self.columns))


@artifact
class ZeroFill:
    """Casts columns to double, filling missing columns and null, NaN or infinite values with 0."""

    columns: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return with_expressions(df, zero_filled_values(df, self.columns))


@artifact
class SinglePrecision:
    """Casts columns to the nearest finite float32, replacing null, NaN and infinite values with 0."""

    columns: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        cast_exprs = {}
        for name, value in finite_values(df, self.columns).items():
            clipped = f"greatest(least(float({quoted(name)}), {_FLOAT32_MAX}), -{_FLOAT32_MAX})"
            cast_exprs[name] = f"if({value} IS NULL, 0F, {clipped})"
        return with_expressions(df, cast_exprs)


@artifact
class Ratios:
    """Adds forward bytes per packet and the forward/backward packet ratio if all input columns are present."""

    def transform(self, df: DataFrame) -> DataFrame:
        if not set(_RATIO_INPUTS) <= set(df.columns):
            return df
        fwd_bytes, fwd_packets, bwd_packets = finite_values(df, _RATIO_INPUTS).values()
        epsilon = double_literal(_RATIO_EPSILON)
        return df.selectExpr(
            "*",
            f"try_divide({fwd_bytes}, {fwd_packets} + {bwd_packets} + {epsilon}) AS flow_bytes_per_packet",
            f"try_divide({fwd_packets}, {bwd_packets} + {epsilon}) AS fwd_bwd_packet_ratio",
        )


@artifact
class DegreeTwo:
    """Adds squared (``a_sq``) and interaction (``a_x_b``) terms for the base features present in the input."""

    base: Sequence[str] = POLYNOMIAL_FEATURES

    def transform(self, df: DataFrame) -> DataFrame:
        values = finite_values(df, [name for name in self.base if name in df.columns])
        terms = {
            f"{a}_sq" if a == b else f"{a}_x_{b}": f"{values[a]} * {values[b]}"
            for a, b in combinations_with_replacement(values, 2)
        }
        return with_expressions(df, values | terms)


@artifact
class Caps:
    """Clips each column to its ``[low, high]`` bounds, preserving nulls."""

    bounds: dict[str, list[float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit bounds at the exact 1st and 99th percentiles, skipping columns with no values."""
        percentiles = exact_percentiles(df, columns, CAP_QUANTILES)
        return cls(
            {
                name: result.values
                for name, result in percentiles.items()
                if result.value_count
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        clipped = {}
        for name, bounds in self.bounds.items():
            value, (low, high) = f"double({quoted(name)})", map(double_literal, bounds)
            clipped[name] = (
                f"if({value} < {low}, {low}, if({value} > {high}, {high}, {value}))"
            )
        return with_expressions(df, clipped)


@artifact
class Scaling:
    """Standardises each column by its mean and population standard deviation. Constant columns become 0."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit on the finite values of ``df``, which may be the output of other transformers."""
        # The identity lambda is a codegen barrier: fusing upstream steps with the aggregate generates too much code.
        values = f"transform(array({array_of(as_doubles(columns).values())}), row -> row)[0] AS values"
        cells = df.selectExpr(values).selectExpr(
            "posexplode_outer(values) AS (position, value)"
        )
        return cls.from_cells(
            cells.withColumn("value", expr(finite_or_null("value"))), columns
        )

    @classmethod
    def from_cells(cls, cells: DataFrame, columns: Sequence[str]) -> Self:
        """Fit on unpivoted rows of ``position`` (an index into ``columns``) and ``value``."""
        stddev = when(F.min("value") < F.max("value"), stddev_pop("value"))
        means = dict.fromkeys(columns, 0.0)
        deviations = dict.fromkeys(columns, 0.0)
        for row in aggregate_per_column(
            cells, columns, mean=avg("value"), deviation=stddev
        ).collect():
            means[row.column_name], deviations[row.column_name] = (
                row.mean or 0.0,
                row.deviation or 0.0,
            )
        return cls(means, deviations)

    def transform(self, df: DataFrame) -> DataFrame:
        scaled = {
            name: z_score_expr(quoted(name), mean, self.deviations[name])
            for name, mean in self.means.items()
        }
        return with_expressions(df, scaled)


def z_score_expr(value: str, mean: float, stddev: float) -> str:
    return (
        f"({value} - {double_literal(mean)}) / {double_literal(stddev)}"
        if stddev
        else "0D"
    )
