"""Missing value imputation: chained regression for numeric columns, mode for string columns."""

from collections.abc import Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from flowsift.functions.arrays import to_matrix, to_vectors
from flowsift.functions.numeric import (
    array_of,
    double_literal,
    feature_columns,
    finite_values,
    melt,
    name_at_position,
    quoted,
    with_expressions,
)
from flowsift.operators.chained_regression import (
    MAX_LOCAL_CELLS,
    fit_chained_regression,
    apply_regression_steps,
)
from flowsift.operators.cleaning import MAX_MISSING_RATIO
from flowsift.operators.profile import melt_finite_values, aggregate_per_column
from flowsift.sources.artifacts import artifact

NUM_ITERATIONS = 10


@artifact
class Imputer:
    """Imputes missing values by applying a fitted sequence of regressions.

    ``means`` holds the mean of every usable feature and ``sparse`` lists the remaining features. ``chained`` lists
    the usable features that had missing values during training. Step i predicts element ``targets[i]`` of the row
    ``[1, *centred chained features]`` using the coefficients ``weights[i]``.
    """

    means: dict[str, float]
    sparse: list[str]
    chained: list[str]
    targets: list[int]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        sweeps: int = NUM_ITERATIONS,
        local_cells: int = MAX_LOCAL_CELLS,
    ) -> Self:
        """Regress incomplete features on each other, fewest missing values first, starting from mean imputation."""
        mean = when(F.min("value") == F.max("value"), F.min("value")).otherwise(
            avg("value")
        )
        null_count = count_if(col("value").isNull())
        stats_df = aggregate_per_column(
            melt_finite_values(df, columns),
            columns,
            mean=mean,
            gaps=null_count,
            share=null_count / count("*"),
        )
        usable_stats = {
            row.column_name: row
            for row in stats_df.collect()
            if row.share <= MAX_MISSING_RATIO
        }
        means = {
            name: usable_stats[name].mean for name in columns if name in usable_stats
        }
        sparse = [name for name in columns if name not in usable_stats]
        chained = [name for name in means if usable_stats[name].gaps]
        target_order = [
            chained.index(name) + 1
            for name in sorted(chained, key=lambda name: usable_stats[name].gaps)
        ]
        if not target_order * sweeps:
            return cls(means, sparse, chained, [], np.zeros((0, len(chained) + 1)))
        centred_df = df.select(_centred_row(df, chained, means).alias("row"))
        return cls(
            means,
            sparse,
            chained,
            target_order * sweeps,
            fit_chained_regression(centred_df, target_order, sweeps, local_cells),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the usable features as doubles. Features that were complete during training fall back to the mean."""
        fill_exprs = {name: double_literal(mean) for name, mean in self.means.items()}
        fill_exprs |= {
            name: f"_fills[{index}]" for index, name in enumerate(self.chained)
        }
        finite_exprs = finite_values(
            df, [name for name in fill_exprs if name in df.columns]
        )
        return self._filled(
            df,
            {
                name: f"coalesce({expr}, {fill_exprs[name]})"
                for name, expr in finite_exprs.items()
            },
        )

    def complete(self, df: DataFrame) -> DataFrame:
        """Impute the chained features. An integer column stays integral if all its imputed values are integers."""
        fractional_df = (
            self.filled_cells(df)
            .filter("imputed_value % 1 <> 0")
            .select("column_name")
            .distinct()
        )
        integer_columns = set(feature_columns(df, IntegralType)) - {
            row.column_name for row in fractional_df.collect()
        }
        dtypes = dict(df.dtypes)
        finite_exprs = finite_values(df, self.chained)
        imputed_exprs = {
            name: (
                f"coalesce({quoted(name)}, CAST(_fills[{index}] AS bigint))"
                if name in integer_columns
                else f"coalesce({finite_exprs[name]}, _fills[{index}])"
            )
            for index, name in enumerate(self.chained)
            if name in dtypes
        }
        return self._filled(df, imputed_exprs)

    def filled_cells(self, df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
        """Return ``id_columns``, ``column_name`` and ``imputed_value`` for each missing value of a chained feature."""
        present_columns = [name for name in self.chained if name in df.columns]
        missing_mask = array_of(
            (f"{expr} IS NULL" for expr in finite_values(df, present_columns).values()),
            "boolean",
        )
        incomplete_df = df.filter(f"array_contains({missing_mask}, true)")
        return (
            incomplete_df.select(
                *id_columns,
                posexplode(self._fills(df)).alias("position", "imputed_value"),
            )
            .select(*id_columns, name_at_position(self.chained), "imputed_value")
            .filter(~isnan("imputed_value") & col("column_name").isin(present_columns))
        )

    def _filled(self, df: DataFrame, exprs: dict[str, str]) -> DataFrame:
        return with_expressions(df.withColumn("_fills", self._fills(df)), exprs).drop(
            "_fills", *self.sparse
        )

    def _fills(self, df: DataFrame) -> Column:
        """Return an array with the imputed value of each chained feature, or NaN where the value is observed."""
        steps = list(zip(self.targets, self.weights))
        means = np.array([self.means[name] for name in self.chained])

        @arrow_udf("array<double>")
        def impute(rows: pa.Array) -> pa.Array:
            matrix = to_matrix(rows)
            missing_mask = np.isnan(matrix)
            return to_vectors(
                np.where(
                    missing_mask,
                    apply_regression_steps(np.nan_to_num(matrix), missing_mask, steps),
                    np.nan,
                )[:, 1:]
                + means
            )

        return impute(_centred_row(df, self.chained, self.means))


@artifact
class MostFrequent:
    """Fills nulls in string columns with each column's fitted mode."""

    values: dict[str, str]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the mode of each column, breaking ties by the first value in code-point order."""
        counts_df = (
            melt(df, {name: quoted(name) for name in columns})
            .dropna()
            .groupBy("position", "value")
            .count()
        )
        mode = F.min(struct(-col("count"), "value"))["value"]
        return cls(
            dict(
                sorted(aggregate_per_column(counts_df, columns, winner=mode).collect())
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: coalesce(quoted(name), lit(value))
                for name, value in self.values.items()
            }
        )


def _centred_row(
    df: DataFrame, columns: Sequence[str], means: dict[str, float]
) -> Column:
    """Build the array ``[1, *values - means]``, with null for missing values and absent columns."""
    present_columns = set(df.columns)
    centred_exprs = [
        f"{expr} - {double_literal(means[name])}" if name in present_columns else "NULL"
        for name, expr in finite_values(df, columns).items()
    ]
    return F.expr(array_of(["1D", *centred_exprs]))
