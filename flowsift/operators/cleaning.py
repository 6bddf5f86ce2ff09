"""Deduplicate rows and prune uninformative columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, when

from flowsift.functions.numeric import array_of, finite_or_null, quoted, union_all
from flowsift.operators.profile import (
    add_missing_column_rows,
    aggregate_per_column,
    summarise_by_type_family,
)
from flowsift.schema import FLOW_ID

MAX_MISSING_RATIO = 0.7
MAX_TEXT_CARDINALITY = 50
_BITS_PER_MASK = 63
# Unpivoting many more columns generates code too large to compile, so Spark falls back to interpreted execution.
_COLUMNS_PER_SCAN = 45


def deduplicate(flows: DataFrame) -> DataFrame:
    """Deduplicate flows on all columns except ``flow_id``, keeping the smallest id and adding a ``copies`` count.

    Null equals NaN; each infinity equals only itself. A single hash aggregate reduces even millions of duplicates
    to one row per task before the shuffle. A bitmask records which columns were NaN in the retained row.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, data_type in flows.drop(FLOW_ID).dtypes:
        columns_by_type.setdefault(data_type, []).append(name)

    # Grouping by one array per type produces a much smaller aggregate than eighty grouping columns.
    keys = {}
    nan_masks = {}
    output_exprs = {FLOW_ID: FLOW_ID}
    for type_index, (data_type, names) in enumerate(columns_by_type.items()):
        key, values = f"key_{type_index}", []
        for index, name in enumerate(names):
            value, output_exprs[name] = quoted(name), f"{key}[{index}]"
            if data_type in ("float", "double"):
                mask, bit = (
                    f"{key}_nan_{index // _BITS_PER_MASK}",
                    1 << index % _BITS_PER_MASK,
                )
                nan_masks.setdefault(mask, []).append(f"if(isnan({value}), {bit}L, 0L)")
                output_exprs[name] = (
                    f"if({mask} & {bit}L = 0, {output_exprs[name]}, float('nan'))"
                )
                value = f"if(isnan({value}), NULL, {value})"
            values.append(value)
        keys[key] = array_of(values)

    packed_exprs = keys | {mask: " | ".join(bits) for mask, bits in nan_masks.items()}
    return (
        flows.selectExpr(
            FLOW_ID, *[f"{value} AS {name}" for name, value in packed_exprs.items()]
        )
        .groupBy(*keys)
        .agg(
            F.min(FLOW_ID).alias(FLOW_ID),
            count("*").alias("copies"),
            *[min_by(mask, FLOW_ID).alias(mask) for mask in nan_masks],
        )
        .selectExpr(
            *[f"{output_exprs[name]} AS {quoted(name)}" for name in flows.columns],
            "copies",
        )
    )


def column_pruning_report(
    df: DataFrame,
    columns: Sequence[str],
    max_missing_ratio: float = MAX_MISSING_RATIO,
    max_text_cardinality: int = MAX_TEXT_CARDINALITY,
) -> DataFrame:
    """Return each column's ``missing_share`` and ``verdict``: 'sparse', 'constant', 'high_cardinality' or 'kept'."""

    def classify_columns(
        cells: DataFrame, names: list[str], type_family: str
    ) -> DataFrame:
        value = (
            expr(finite_or_null("value")) if type_family == "double" else col("value")
        )
        is_text = type_family == "string"
        counts = (
            cells.groupBy("position", "value").count()
            if is_text
            else cells.withColumn("count", lit(1))
        )
        missing_ratio = F.sum(when(value.isNull(), col("count")).otherwise(0)) / F.sum(
            "count"
        )
        verdict = (
            when(missing_ratio > max_missing_ratio, "sparse")
            .when(F.min(value) == F.max(value), "constant")
            .when(
                lit(is_text) & (count(value) > max_text_cardinality), "high_cardinality"
            )
        )
        return aggregate_per_column(
            counts, names, missing_share=missing_ratio, verdict=verdict
        )

    batches = (
        columns[start : start + _COLUMNS_PER_SCAN]
        for start in range(0, len(columns), _COLUMNS_PER_SCAN)
    )
    report = union_all(
        summarise_by_type_family(df, batch, classify_columns) for batch in batches
    )
    return add_missing_column_rows(report, columns, []).fillna("kept", ["verdict"])


def get_retained_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns whose verdict is 'kept', preserving input order."""
    retained = {
        row.column_name
        for row in column_pruning_report(df, columns).collect()
        if row.verdict == "kept"
    }
    return [name for name in columns if name in retained]
