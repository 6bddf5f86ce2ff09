"""Ranks, row indices and running totals that avoid sorting a large group in a single task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from flowsift.functions.numeric import array_of
from flowsift.operators.bounded import collect_bounded, join_lookup
from flowsift.session import checkpoint_dataframe

_MAX_SLICES = 1_000_000
# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based rank as ``place``. Intended for per-class or per-model summaries; use ``top_n`` on large data."""
    return df.withColumn(
        "place", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows (per group), ranked in ``place``. Each task applies the limit before the shuffle."""
    if within:
        return with_rank(df, order_by, within).filter(col("place") <= n)
    return with_rank(df.orderBy(*order_by).limit(n), order_by)


def with_row_index(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a zero-based, globally ordered ``row_index`` and return the DataFrame with its row count.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are collected.
    """
    # The tiebreaker key spreads a large run of identical rows across several partitions.
    sort_keys = [*order_by, "_arrival"]
    partitioned_df = checkpoint_dataframe(
        df.withColumn("_arrival", monotonically_increasing_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_slice": spark_partition_id(),
                "_offset": monotonically_increasing_id() % (1 << _ROW_BITS),
            }
        )
        .drop("_arrival")
    )
    counts = collect_bounded(
        partitioned_df.groupBy("_slice").count(), _MAX_SLICES, "partitions"
    ).to_pydict()
    partition_sizes = dict(zip(counts["_slice"], counts["count"]))
    start_offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    start_offset = expr(array_of(f"{offset}L" for offset in start_offsets))[
        col("_slice")
    ]
    return (
        partitioned_df.withColumn("row_index", start_offset + col("_offset")).drop(
            "_slice", "_offset"
        ),
        start_offsets[-1],
    )


def with_range_bucket(
    df: DataFrame, column: str, boundaries: Sequence[float], output_column: str
) -> DataFrame:
    """Add a bucket index by binary search: the number of distinct, finite ``boundaries`` at or below the value."""
    inner_splits = sorted(
        {boundary + 0.0 for boundary in boundaries if math.isfinite(boundary)}
    )
    if not inner_splits:
        return df.withColumn(output_column, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *inner_splits, math.inf],
        inputCol="_cut_by",
        outputCol=output_column,
        handleInvalid="keep",
    )
    # Adding zero normalises -0.0 to 0.0; otherwise the binary search would order it below 0.0.
    bucketed_df = bucketizer.transform(df.withColumn("_cut_by", col(column) + 0.0))
    return bucketed_df.withColumn(output_column, col(output_column).cast("int")).drop(
        "_cut_by"
    )


def compute_quantile_boundaries(
    df: DataFrame, column: str, num_buckets: int
) -> list[float]:
    """Return approximate quantiles that split a numeric column into buckets of roughly equal size."""
    probabilities = [index / num_buckets for index in range(1, num_buckets + 1)]
    return df.stat.approxQuantile(column, probabilities, 0.1 / num_buckets)[:-1]


def with_running_totals(
    df: DataFrame, within: Sequence[str], sort_column: str, count_columns: Sequence[str]
) -> DataFrame:
    """Add per-group ``running_<name>`` (including the current row) and ``total_<name>`` for each bigint count column.

    Rows are accumulated in descending order of ``sort_column``, which must be unique within a group. All groups are
    split into the same range buckets to avoid skew from large groups. A window computes the running sum within each
    bucket, which is then offset by the totals of the preceding buckets.
    """
    df = checkpoint_dataframe(df)
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = with_range_bucket(
        df,
        sort_column,
        compute_quantile_boundaries(df, sort_column, num_buckets),
        "_slice",
    )

    bucket_keys = [*within, "_slice"]
    group_window = Window.partitionBy(*within)
    offset_window = group_window.orderBy(desc("_slice"))
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .select(
            *bucket_keys,
            *[
                (F.sum(name).over(offset_window) - col(name)).alias(f"_before_{name}")
                for name in count_columns
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in count_columns
            ],
        )
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(desc(sort_column))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums_df = bucketed_df.withColumns(
        {f"_own_{name}": F.sum(name).over(bucket_window) for name in count_columns}
    )
    return join_lookup(
        partial_sums_df, offsets_df, bucket_keys, sort_column, _MAX_SLICES
    ).select(
        *df.columns,
        *[
            (col(f"_own_{name}") + col(f"_before_{name}")).alias(f"running_{name}")
            for name in count_columns
        ],
        *[f"total_{name}" for name in count_columns],
    )
