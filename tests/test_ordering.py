import numpy as np
import pandas as pd
import pytest

from flowsift.errors import ResultTooLargeError
from flowsift.operators.bounded import collect_bounded, join_lookup
from flowsift.operators.ordering import with_row_index, with_running_totals
from flowsift.operators.percentiles import exact_percentiles
from tests.helpers import (
    INF,
    NAN,
    make_dataframe,
    get_executed_plan,
    collect_sorted_rows,
)


def test_percentiles_are_exact_for_any_distribution(spark):
    rng, num_rows = np.random.default_rng(1), 30_000
    columns = {
        "wide": rng.normal(size=num_rows) * 10.0 ** rng.integers(-200, 200, num_rows),
        "crowded": 1
        + rng.integers(0, 10**6, num_rows) * 2.0**-52
        + (rng.random(num_rows) < 0.001) / 100,
        "one third ties": np.where(
            rng.random(num_rows) < 1 / 3, 7.0, rng.exponential(5, num_rows)
        ),
        "dirty": rng.choice([NAN, INF, -INF, -0.0, 0.0, -2.5, 4.0], num_rows),
        "whole": rng.integers(-5, 5, num_rows),
    }
    quantiles = [0, 0.01, 0.25, 0.5, 0.99, 1]
    actual = exact_percentiles(
        make_dataframe(spark, **columns).repartition(5), list(columns), quantiles
    )
    for name, values in columns.items():
        finite_values = values[np.isfinite(values)]
        assert actual[name].value_count == len(finite_values)
        tolerance = 3e-16 if name == "crowded" else 1e-10
        np.testing.assert_allclose(
            actual[name].values, np.quantile(finite_values, quantiles), rtol=tolerance
        )


def test_percentiles_handle_single_value_and_all_missing_columns(spark):
    actual = exact_percentiles(
        make_dataframe(spark, one=[None, 3.0], none=[None, NAN]),
        ["one", "none"],
        [0.01, 0.99],
    )
    assert actual == {"one": (1, [3.0, 3.0]), "none": (0, [None, None])}


def test_row_indices_are_contiguous_with_duplicate_sort_keys(spark, scattered):
    values = np.random.default_rng(2).permutation([*range(600), *[300] * 400])
    indexed_df, num_rows = with_row_index(
        make_dataframe(spark, value=values), ["value"]
    )
    assert num_rows == 1_000
    assert collect_sorted_rows(indexed_df, "row_index", "value") == list(
        enumerate(sorted(values))
    )


def test_running_totals_accumulate_across_batches_and_partitions(spark, scattered):
    rng = np.random.default_rng(3)
    df = pd.DataFrame(
        {"group": rng.choice(["hot", "hot", "cold"], 3_000), "score": rng.random(3_000)}
    )
    df = df.assign(hits=rng.integers(0, 9, 3_000)).sort_values("score", ascending=False)
    totals_df = with_running_totals(
        make_dataframe(spark, **df.sample(frac=1, random_state=1)),
        ["group"],
        "score",
        ["hits"],
    )
    actual = totals_df.toPandas().sort_values("score", ascending=False)
    assert (
        actual["running_hits"].tolist() == df.groupby("group")["hits"].cumsum().tolist()
    )
    assert (
        actual["total_hits"].tolist()
        == df.groupby("group")["hits"].transform("sum").tolist()
    )


def test_lookup_above_broadcast_limit_uses_salted_join(spark):
    df = spark.range(300).selectExpr("id", "if(id < 200, 0, id % 5) AS key")
    lookup_df = spark.range(4).selectExpr("id AS key", "id * 10 AS looked_up")
    broadcast_df, salted_df = (
        join_lookup(df, lookup_df, ["key"], "id", max_rows) for max_rows in (4, 3)
    )
    assert "_salt" in get_executed_plan(salted_df) and "_salt" not in get_executed_plan(
        broadcast_df
    )
    assert (
        collect_sorted_rows(salted_df)
        == collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(df.join(lookup_df, "key"))
    )


def test_oversized_collect_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(3), 3, "rows").num_rows == 3
    with pytest.raises(ResultTooLargeError):
        collect_bounded(spark.range(4), 3, "rows")
