"""Column profiling: missing values, ranges, cardinality, moments and drift. Each profile aggregates all columns at once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType

from flowsift.functions.numeric import (
    INFINITY,
    as_doubles,
    double_array,
    finite_or_null,
    melt,
    name_at_position,
    quoted,
    string_array,
    union_all,
)
from flowsift.operators.bounded import join_lookup
from flowsift.operators.percentiles import exact_percentiles
from flowsift.session import checkpoint_dataframe

CAP_QUANTILES = (0.01, 0.99)
_MAX_OFFSET = 10_000


def melt_finite_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Melt numeric columns to long format, replacing NaN and infinity in ``value`` with null."""
    return melt(df, as_doubles(columns), id_columns).withColumn(
        "value", F.expr(finite_or_null("value"))
    )


def aggregate_per_column(
    melted_df: DataFrame, columns: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Return ``column_name`` and the given aggregations for each melted column."""
    aggregated_df = melted_df.groupBy("position").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return aggregated_df.select(name_at_position(columns), *aggregations)


def add_missing_column_rows(
    summary_df: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each column missing from the summary, with 0 in ``count_columns`` and null elsewhere."""
    names_df = summary_df.sparkSession.range(1, numPartitions=1).select(
        explode(string_array(columns)).alias("column_name")
    )
    return names_df.join(summary_df, "column_name", "left").fillna(
        0, list(count_columns)
    )


def summarise_by_type_family(
    df: DataFrame,
    columns: Sequence[str],
    summarise: Callable[[DataFrame, list[str], str], DataFrame],
) -> DataFrame:
    """Summarise bigint, double and string columns separately so that values compare exactly. NaN is treated as null.

    ``summarise`` receives the melted DataFrame, its source columns and the type name. Each family scans only its own columns.
    """
    families: dict[str, dict[str, str]] = {}
    for name in columns:
        data_type = df.schema[name].dataType
        if isinstance(data_type, IntegralType):
            family = "bigint"
            cast_expr = f"bigint({quoted(name)})"
        elif isinstance(data_type, FractionalType):
            family = "double"
            cast_expr = f"double({quoted(name)})"
        else:
            family = "string"
            cast_expr = f"string({quoted(name)})"
        families.setdefault(family, {})[name] = cast_expr
    return union_all(
        summarise(_melt_type_family(df, exprs, type_name), list(exprs), type_name)
        for type_name, exprs in families.items()
    )


def _melt_type_family(df: DataFrame, exprs: dict[str, str], family: str) -> DataFrame:
    """Melt one type family. A single NaN check, rather than one per column, keeps the generated code small enough to compile."""
    melted_df = melt(df, exprs)
    return (
        melted_df.withColumn("value", F.expr("nanvl(value, NULL)"))
        if family == "double"
        else melted_df
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, NaN and infinity counts and the finite min and max of each numeric column."""
    count_exprs = {
        "row_count": count("*"),
        "null_count": F.expr("count_if(value IS NULL)"),
        "nan_count": F.expr("count_if(isnan(value))"),
        "positive_infinities": F.expr(f"count_if(value = {INFINITY})"),
        "negative_infinities": F.expr(f"count_if(value = -{INFINITY})"),
    }
    profile_df = aggregate_per_column(
        melt(df, as_doubles(columns)),
        columns,
        **count_exprs,
        missing_percent=100
        * (count_exprs["null_count"] + count_exprs["nan_count"])
        / count_exprs["row_count"],
        lowest=F.min(F.expr(finite_or_null("value"))),
        highest=F.max(F.expr(finite_or_null("value"))),
    )
    return add_missing_column_rows(profile_df, columns, list(count_exprs))


def distinct_value_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact distinct count of each column, counting null and NaN as a single value."""

    def count_distinct(
        melted_df: DataFrame, family_columns: list[str], _family: str
    ) -> DataFrame:
        return aggregate_per_column(
            melted_df.distinct(), family_columns, distinct_values=count("*")
        )

    profile_df = add_missing_column_rows(
        summarise_by_type_family(df, columns, count_distinct),
        columns,
        ["distinct_values"],
    )
    return profile_df.withColumn("is_constant", col("distinct_values") == 1)


def moment_profile(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, and bias-corrected skewness and excess kurtosis of finite values.

    Skewness and kurtosis are 0 for constant columns or at most two values. Kurtosis is null for exactly three values.
    """
    melted_df = melt_finite_values(df, columns, group_by)
    group_keys = [*group_by, "position"]
    moments_df = checkpoint_dataframe(
        _aggregate_moments(melted_df, group_keys, col("value"))
    )
    if not moments_df.filter(
        f"varies AND abs(mean_value) > {_MAX_OFFSET} * deviation"
    ).isEmpty():
        # Precision is lost when the mean is large relative to the standard deviation, so recompute on mean-centred values.
        with_mean_df = join_lookup(
            melted_df,
            moments_df.select(*group_keys, col("mean_value").alias("centre")),
            group_keys,
            "value",
        )
        moments_df = _aggregate_moments(
            with_mean_df, group_keys, col("value") - col("centre")
        )
    moments_df = moments_df.withColumn("column_name", name_at_position(columns))
    if not group_by:
        moments_df = add_missing_column_rows(moments_df, columns, ["value_count"])
    n = col("value_count").cast("double")
    has_variance = col("varies")
    skewness = col("g1") * sqrt(n * (n - 1)) / (n - 2)
    kurtosis = ((n + 1) * col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))
    return moments_df.select(
        *group_by,
        "column_name",
        "value_count",
        "mean_value",
        when(has_variance, col("deviation")).when(n > 1, 0.0).alias("std_value"),
        when(has_variance & (n > 2), skewness).otherwise(0.0).alias("skewness"),
        when(has_variance & (n > 3), kurtosis).when(n != 3, 0.0).alias("kurtosis"),
    )


def _aggregate_moments(
    melted_df: DataFrame, group_keys: Sequence[str], shifted_value: Column
) -> DataFrame:
    return melted_df.groupBy(*group_keys).agg(
        count("value").alias("value_count"),
        avg("value").alias("mean_value"),
        (F.min("value") < F.max("value")).alias("varies"),
        stddev_samp(shifted_value).alias("deviation"),
        F.skewness(shifted_value).alias("g1"),
        F.kurtosis(shifted_value).alias("g2"),
    )


def _lookup_cap_bounds(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return expressions for the exact lower and upper cap of each melted row's source column."""
    caps = exact_percentiles(df, columns, CAP_QUANTILES)
    return [
        double_array(caps[name].values[bound_index] for name in columns)[
            col("position")
        ]
        for bound_index in (0, 1)
    ]


def cap_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's 1st and 99th percentiles and count the finite values that would be capped at each."""
    low_cap, high_cap = _lookup_cap_bounds(df, columns)
    count_exprs = {
        "value_count": count("value"),
        "raised_values": count_if(col("value") < low_cap),
        "lowered_values": count_if(col("value") > high_cap),
    }
    caps_df = aggregate_per_column(
        melt_finite_values(df, columns),
        columns,
        low_cap=low_cap,
        high_cap=high_cap,
        **count_exprs,
    )
    return add_missing_column_rows(caps_df, columns, list(count_exprs))


def feature_drift(
    train_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure drift between training and new flows: missing rate, fraction outside the caps and standardised mean shift."""
    low_cap, high_cap = _lookup_cap_bounds(train_df, columns)
    value = col("value")
    missing_rate = count_if(value.isNull()) / count("*")
    train_stats_df = aggregate_per_column(
        melt_finite_values(train_df, columns),
        columns,
        train_missing_share=missing_rate,
        low_cap=low_cap,
        high_cap=high_cap,
        train_mean=avg(value),
        deviation=when(F.min(value) < F.max(value), stddev_pop(value)),
    )
    new_stats_df = aggregate_per_column(
        melt_finite_values(new_df, columns),
        columns,
        new_missing_share=missing_rate,
        outside_share=avg(((value < low_cap) | (value > high_cap)).cast("int")),
        new_mean=avg(value),
    )
    return add_missing_column_rows(
        train_stats_df.join(new_stats_df, "column_name", "full"), columns, []
    ).select(
        "column_name",
        "train_missing_share",
        "new_missing_share",
        "low_cap",
        "high_cap",
        "outside_share",
        try_divide(col("new_mean") - col("train_mean"), "deviation").alias(
            "mean_shift"
        ),
    )
