import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from flowsift.llm.components import connected_components
from flowsift.llm.expressions import offsets
from flowsift.llm.joins import join_numeric_lookup, join_salted
from tests.helpers import make_dataframe, collect_sorted_rows
from tests.llm.helpers import find_connected_components


def test_components_match_union_find_across_small_blocks(spark, scattered):
    rng = np.random.default_rng(1)
    path = rng.permutation(300) - 150
    edges = [
        *zip(path, path[1:]),
        *((9999, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
        (7001, 7002),
        (7001, 7002),
    ]
    edges += map(tuple, rng.integers(2000, 2600, (300, 2)))
    left, right = map(np.array, zip(*edges))
    expected = find_connected_components({*left, *right}, edges)
    result_df = connected_components(
        make_dataframe(spark, a=left, b=right), links_per_block=200
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_edge_list_returns_no_components(spark):
    assert (
        connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    )


@pytest.mark.parametrize("max_rows", [0, 100])
def test_broadcast_and_salted_lookup_joins_match(spark, max_rows):
    df = make_dataframe(
        spark, id=[1, 2, 3, 4], key=[7, 7, 8, None], salt=["a", "b", "c", "d"]
    )
    joined_df = join_numeric_lookup(
        df,
        make_dataframe(spark, key=[7, 9], value=[70, 90]),
        "key",
        "id",
        "left",
        max_rows,
    )
    assert collect_sorted_rows(joined_df, "id", "salt", "value") == [
        (1, "a", 70),
        (2, "b", 70),
        (3, "c", None),
        (4, "d", None),
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark, scattered):
    skewed_df = spark.range(8000).withColumn("key", lit(1)).hint("merge")
    joined_df = join_salted(
        skewed_df, make_dataframe(spark, key=[1], value=[5]), "key", "id"
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 8000 and max(sizes) < 1500


def test_offsets_are_cumulative_sums_for_any_array_length(spark):
    arrays = [list(range(size)) for size in (0, 1, 127, 128, 129, 1000)]
    actual = (
        make_dataframe(spark, lengths=arrays)
        .select("lengths", offsets(col("lengths")))
        .collect()
    )
    assert all(totals == [0, *np.cumsum(lengths)] for lengths, totals in actual)
