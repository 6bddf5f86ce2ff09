"""Class lists, class counts, label encoding and class weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    nullif,
    when,
)

from flowsift.functions.numeric import array_of, string_array
from flowsift.operators.bounded import collect_bounded, join_lookup
from flowsift.operators.ordering import with_rank
from flowsift.schema import BENIGN, FLOW_ID, LABEL

MAX_CLASSES = 10_000


def labelled(flows_df: DataFrame) -> DataFrame:
    return flows_df.filter(col(LABEL).isNotNull())


def label_counts(flows_df: DataFrame) -> DataFrame:
    """Return the ``flow_count`` of each non-null ``label``."""
    return labelled(flows_df).groupBy(LABEL).agg(count("*").alias("flow_count"))


def collect_class_counts(flows_df: DataFrame) -> dict[str, int]:
    """Collect the flow count per label, in code-point order. A label's index in this order is its code."""
    counts = collect_bounded(
        label_counts(flows_df), MAX_CLASSES, "distinct labels"
    ).to_pydict()
    return dict(sorted(zip(counts[LABEL], counts["flow_count"])))


def label_code(classes: Sequence[str]) -> Column:
    """Return the zero-based index of the row's label in ``classes``, or null for an unknown label."""
    return (nullif(array_position(string_array(classes), col(LABEL)), lit(0)) - 1).cast(
        "int"
    )


def decode_label(classes: Sequence[str], code: Column | str) -> Column:
    return get(string_array(classes), code)


def encode_labels(flows_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add ``label_code`` and the one-hot ``indicators``. Both are null for a missing or unknown label."""
    one_hot_expr = array_of(
        (f"int(label_code = {code})" for code in range(len(classes))), "int"
    )
    return flows_df.withColumn("label_code", label_code(classes)).withColumn(
        "indicators", when(col("label_code").isNotNull(), expr(one_hot_expr))
    )


def label_distribution(flows_df: DataFrame) -> DataFrame:
    """Return each label's count, share of labelled flows, share of attack flows and rank by count."""
    global_window = Window.partitionBy()
    attack_count = when(col(LABEL) != BENIGN, col("flow_count"))
    shares_df = label_counts(flows_df).withColumns(
        {
            "share": col("flow_count") / F.sum("flow_count").over(global_window),
            "attack_share": attack_count / F.sum(attack_count).over(global_window),
        }
    )
    return with_rank(shares_df, [desc("flow_count"), LABEL])


def with_balanced_weights(flows_df: DataFrame) -> DataFrame:
    """Return the labelled flows with a balanced class ``weight``: n / (number of classes * class size)."""
    global_window = Window.partitionBy()
    weight = F.sum("flow_count").over(global_window) / (
        count("*").over(global_window) * col("flow_count")
    )
    return join_lookup(
        labelled(flows_df),
        label_counts(flows_df).select(LABEL, weight.alias("weight")),
        [LABEL],
        FLOW_ID,
    )
