"""Sketch-based estimates with known error bounds and memory usage independent of table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    when,
)
from pyspark.sql.types import FractionalType

from flowsift.functions.numeric import (
    array_of,
    double_array,
    feature_columns,
    finite_values,
    quoted,
)
from flowsift.operators.curves import explode_one_vs_rest
from flowsift.operators.labels import decode_label
from flowsift.operators.profile import (
    CAP_QUANTILES,
    add_missing_column_rows,
    aggregate_per_column,
)

# A KLL sketch of this size has a rank error of at most 0.04% with 99% confidence.
_KLL_SIZE = 8_192
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_MERGE_GROUPS = 256
_SCORE_QUANTILES = 400
# The relative rank error of ``percentile_approx`` is at most 1 / accuracy.
_SCORE_ACCURACY = 2_000


def approximate_caps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each column's finite values in one pass, with rank error well below 0.1%."""
    sketch_exprs = [
        f"kll_sketch_agg_double({expr}, {_KLL_SIZE})"
        for expr in finite_values(df, columns).values()
    ]
    merged_df = aggregate_per_column(
        _build_partial_sketches(df, sketch_exprs),
        columns,
        sketch=kll_merge_agg_double("value"),
    )
    count = kll_sketch_get_n_double("sketch")
    fractions = {
        "low_cap": CAP_QUANTILES[0],
        "median_value": 0.5,
        "high_cap": CAP_QUANTILES[1],
    }
    estimates = [
        when(count > 0, kll_sketch_get_quantile_double("sketch", lit(fraction))).alias(
            name
        )
        for name, fraction in fractions.items()
    ]
    return add_missing_column_rows(
        merged_df.select("column_name", count.alias("value_count"), *estimates),
        columns,
        ["value_count"],
    )


def approximate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's value count and approximate distinct count, excluding null and NaN."""
    fractional_columns = set(feature_columns(df, FractionalType))
    # Adding zero normalises -0.0 to 0.0. Hashing lets the sketch handle doubles and empty strings.
    value_exprs = [
        (
            f"nanvl({quoted(name)} + 0D, NULL)"
            if name in fractional_columns
            else quoted(name)
        )
        for name in columns
    ]
    sketch_exprs = [
        f"struct(count({expr}) AS cells,"
        f" hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {_REGISTER_BITS}) AS sketch)"
        for expr in value_exprs
    ]
    estimates_df = aggregate_per_column(
        _build_partial_sketches(df, sketch_exprs),
        columns,
        value_count=F.sum("value.cells"),
        distinct_estimate=hll_sketch_estimate(hll_union_agg("value.sketch")),
    )
    return add_missing_column_rows(
        estimates_df, columns, ["value_count", "distinct_estimate"]
    )


def _build_partial_sketches(df: DataFrame, sketch_exprs: Sequence[str]) -> DataFrame:
    """Build melted partial sketches, pre-aggregated by partition group so that no task merges every partition's sketch."""
    sketches_df = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        F.expr(array_of(sketch_exprs)).alias("sketches")
    )
    return sketches_df.select(posexplode_outer("sketches").alias("position", "value"))


def heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find values of a string column whose count (``records``) is at least ``min_support`` of its ``total`` non-null rows.

    A frequent-items sketch yields a few hundred candidates, and a second pass computes exact counts for only those.
    """
    non_null_df = df.select(column).filter(col(column).isNotNull())
    candidates = non_null_df.freqItems([column], min_support / 2).first()[0]
    candidate = when(col(column).isin(candidates), col(column))
    counts_df = non_null_df.groupBy(candidate.alias(column)).agg(
        F.count("*").alias("records")
    )
    counts_df = counts_df.withColumn(
        "total", F.sum("records").over(Window.partitionBy())
    )
    return counts_df.filter(
        col(column).isNotNull() & (col("records") / col("total") >= min_support)
    )


def approximate_roc_auc(scores_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC per model and class to within 0.004, in one pass and without sorting the scores.

    Evenly spaced quantiles approximate the positive and negative score distributions. The error bound is rank-based,
    so it also holds for rare classes and for scores concentrated in a narrow range.
    """
    fractions = double_array(
        (index + 0.5) / _SCORE_QUANTILES for index in range(_SCORE_QUANTILES)
    )
    is_positive = col("is_positive")
    quantiles_df = (
        explode_one_vs_rest(scores_df, classes)
        .groupBy("model", "code", is_positive)
        .agg(
            F.count("*").alias("rows"),
            percentile_approx("score", fractions, _SCORE_ACCURACY).alias("scores"),
        )
        .withColumn("score", explode("scores"))
    )
    score_window = Window.partitionBy("model", "code").orderBy("score")
    tied_negatives = count_if(~is_positive).over(
        score_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    negative_fraction_below = (
        count_if(~is_positive).over(score_window) - tied_negatives / 2
    ) / _SCORE_QUANTILES
    positives, negatives = (
        F.max(when(condition, col("rows")).otherwise(0))
        for condition in (is_positive, ~is_positive)
    )
    return (
        quantiles_df.withColumn("beaten", negative_fraction_below)
        .groupBy("model", decode_label(classes, "code").alias("class_name"))
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            when(negatives > 0, avg(when(is_positive, col("beaten")))).alias(
                "roc_auc_estimate"
            ),
        )
        .filter(col("positives") > 0)
    )
