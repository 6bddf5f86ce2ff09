import numpy as np
import pandas as pd
import pytest

from flowsift.operators import profile, sketches
from flowsift.operators.correlation import pairwise_correlations
from flowsift.queries import evaluation, profiling
from tests.helpers import INF, NAN, make_dataframe, load, collect_sorted_rows


def test_empty_table_profile_has_one_row_per_column(spark):
    empty_df = make_dataframe(spark, a=[1], b=[1.0]).limit(0)
    assert collect_sorted_rows(
        profile.column_profile(empty_df, ["a", "b"]), "column_name", "row_count"
    ) == [("a", 0), ("b", 0)]
    assert collect_sorted_rows(
        profile.distinct_value_profile(empty_df, ["a", "b"])
    ) == [("a", 0, False), ("b", 0, False)]
    assert collect_sorted_rows(profile.moment_profile(empty_df, ["a"])) == [
        ("a", 0, None, None, 0.0, 0.0)
    ]
    assert collect_sorted_rows(sketches.approximate_caps(empty_df, ["a"])) == [
        ("a", 0, None, None, None)
    ]


def test_distinct_counts_handle_large_integers_and_special_floats(spark):
    df = make_dataframe(
        spark,
        huge=[2**60, 2**60 + 1, 2**60],
        zeros=[0.0, -0.0, 0.0],
        gaps=[None, NAN, None],
        ends=[INF, -INF, NAN],
    )
    assert collect_sorted_rows(profile.distinct_value_profile(df, df.columns)) == [
        ("ends", 3, False),
        ("gaps", 1, True),
        ("huge", 2, False),
        ("zeros", 1, True),
    ]
    assert collect_sorted_rows(sketches.approximate_distinct(df, df.columns)) == [
        ("ends", 2, 2),
        ("gaps", 0, 0),
        ("huge", 3, 2),
        ("zeros", 3, 1),
    ]


def test_moments_handle_small_samples_and_constant_columns(spark):
    df = make_dataframe(
        spark,
        equal=[0.1] * 4,
        none=[NAN, INF, None, None],
        three=[2.0] * 3 + [INF],
        two=[1, 9, None, None],
    )
    moments = profile.moment_profile(df, df.columns)
    assert collect_sorted_rows(
        moments, "column_name", "value_count", "skewness", "kurtosis"
    ) == [
        ("equal", 4, 0.0, 0.0),
        ("none", 0, 0.0, 0.0),
        ("three", 3, 0.0, None),
        ("two", 2, 0.0, 0.0),
    ]


def test_moments_are_numerically_stable_with_large_offset(spark):
    values = pd.Series(np.random.default_rng(4).geometric(0.3, 2_000))
    df = make_dataframe(spark, near=values, far=values + 10**14).repartition(3)
    for row in profile.moment_profile(df, df.columns).collect():
        moments = (row.std_value, row.skewness, row.kurtosis)
        assert moments == pytest.approx(
            (values.std(), values.skew(), values.kurt()), 1e-10
        )


def test_correlations_use_pairwise_complete_rows(spark, scattered):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 50, 1_000).astype(float)
    is_missing = rng.random(1_000) < 0.5
    reference_df = pd.DataFrame(
        {
            "base": base,
            "gappy": np.where(is_missing, NAN, base + rng.integers(0, 9, 1_000)),
            "constant_beside_gappy": np.where(is_missing, base, 0.1),
            "huge_in_the_gaps": np.where(is_missing, 1e13, -base),
            "never": NAN,
        }
    )
    shifted_df = make_dataframe(
        spark, **reference_df.assign(base=base + 1e9, never=INF)
    ).repartition(4)
    pairs = pairwise_correlations(shifted_df, list(reference_df)).collect()
    assert len(pairs) == 10
    for pair in pairs:
        complete_rows = reference_df[[pair.first_column, pair.second_column]].dropna()
        assert pair.pair_rows == len(complete_rows)
        expected = (
            abs(np.corrcoef(complete_rows.T)[0, 1])
            if complete_rows.nunique().min() > 1
            else None
        )
        assert pair.abs_correlation == pytest.approx(expected, abs=1e-9)


def test_approximate_caps_are_within_rank_error_bound(spark):
    count = 400_000
    df = spark.range(count).selectExpr(
        f"double(id * 7919 % {count}) AS rank", "double('nan') AS none"
    )
    nan_caps, rank_caps = collect_sorted_rows(sketches.approximate_caps(df, df.columns))
    assert nan_caps == ("none", 0, None, None, None)
    assert rank_caps[1] == count
    assert rank_caps[2:] == pytest.approx(
        (0.01 * count, 0.5 * count, 0.99 * count), abs=0.001 * count
    )


def test_approximate_caps_on_sample_flows(spark, typical_dir):
    flows = load(typical_dir, "flows")
    for name, count, *estimates in profiling.approx_percentile_caps(
        spark, typical_dir
    ).collect():
        values = np.sort(flows[name][np.isfinite(flows[name])])
        assert count == len(values)
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            min_rank = max(int((quantile - 0.001) * count) - 1, 0)
            max_rank = int((quantile + 0.001) * count)
            assert values[min_rank] <= estimate <= values[max_rank]


def test_approximate_distinct_counts_are_within_five_percent(spark, typical_dir):
    tables = {name: load(typical_dir, name) for name in ("flows", "new_flows")}
    estimates = profiling.approx_distinct_values(spark, typical_dir).collect()
    assert len(estimates) == sum(len(table.columns) for table in tables.values())
    for row in estimates:
        column = tables[row.table_name][row.column_name]
        assert row.value_count == column.count()
        assert row.distinct_estimate == pytest.approx(column.nunique(), rel=0.05)


def test_heavy_hitters_are_detected_in_long_tailed_data(spark):
    df = spark.range(100_000).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 = 1 THEN 'warm' WHEN id % 500 = 2 THEN 'cool'
                ELSE string(id) END AS ip"""
    )
    assert collect_sorted_rows(sketches.heavy_hitters(df, "ip", 0.005)) == [
        ("hot", 33_334, 100_000),
        ("warm", 667, 100_000),
    ]
    assert sketches.heavy_hitters(df.limit(0), "ip", 0.005).isEmpty()


@pytest.mark.parametrize("tables", ["typical_dir", "awkward_dir"])
def test_approximate_roc_auc_is_close_to_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = collect_sorted_rows(
        evaluation.curve_areas_by_class(spark, data_dir).drop("pr_auc")
    )
    for actual, expected in zip(
        collect_sorted_rows(evaluation.approx_roc_auc(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual[4] == pytest.approx(expected[4], abs=0.004)
