import math
import re

import numpy as np
import pyarrow as pa

from flowsift.operators.cleaning import column_pruning_report, deduplicate
from flowsift.operators.features import (
    Align,
    Caps,
    DegreeTwo,
    ParseNumbers,
    Ratios,
    Scaling,
    SinglePrecision,
)
from flowsift.operators.narrowing import cast_columns, infer_narrowest_types
from tests.helpers import INF, NAN, make_dataframe, collect_sorted_rows


def test_deduplicates_on_all_features_and_label(spark):
    flows = make_dataframe(
        spark,
        flow_id=list(range(1, 12)),
        rate=[NAN, None, INF, -INF, 0.0, -0.0, 0.0, 0.0, None, NAN, 0.0],
        size=[1, 1, 1, 1, 2**60, 2**60, 2**60 + 1, 2**60, None, None, 2**60],
        label=["a", "a", "a", "a", "a", "a", "a", None, "a", "a", None],
    )
    deduplicated_df = deduplicate(flows.repartition(3))
    assert deduplicated_df.drop("copies").dtypes == flows.dtypes
    assert collect_sorted_rows(deduplicated_df, "flow_id", "copies") == [
        (1, 2),
        (3, 1),
        (4, 1),
        (5, 2),
        (7, 1),
        (8, 2),
        (9, 2),
    ]
    rates = dict(collect_sorted_rows(deduplicated_df, "flow_id", "rate"))
    assert math.isnan(rates[1]) and rates[9] is None
    assert deduplicate(deduplicated_df.drop("copies")).filter("copies > 1").isEmpty()


def test_column_pruning_at_threshold_boundaries(spark):
    df = make_dataframe(
        spark,
        seventy=[INF] * 70 + list(map(float, range(30))),
        seventy_one=[None] * 71 + list(range(29)),
        constant=[NAN] * 10 + [5.0] * 90,
        fifty=[str(i % 50) for i in range(99)] + [None],
        fifty_one=[str(i % 50) for i in range(99)] + [""],
    )
    assert dict(
        collect_sorted_rows(
            column_pruning_report(df, df.columns), "column_name", "verdict"
        )
    ) == {
        "seventy": "kept",
        "seventy_one": "sparse",
        "constant": "constant",
        "fifty": "kept",
        "fifty_one": "high_cardinality",
    }


def test_downcasting_leaves_headroom_at_type_bounds(spark):
    cases = {
        "tinyint": [[-127, 126, None, 0, 0], ["4e1", " 12.0", None, "+1", "0"]],
        "smallint": [[0, 127, 0, 0, 0], [-128, 0, 0, 0, 0]],
        "int": [[32_767, 0, 0, 0, 0]],
        "bigint": [
            [2**31 - 1, 0, 0, 0, 0],
            pa.nulls(5, pa.int64()),
            ["9007199254740993"] * 5,
        ],
        "float": [[1.0] * 5, ["1", "1.5", None, "2", "3"]],
        "category": [["tcp", "tcp", None, "tcp", "tcp"], pa.nulls(5, pa.string())],
        "string": [["tcp", "TCP", None, "tcp", "tcp"]],
    }
    columns = {
        f"{data_type} {i}": values
        for data_type, examples in cases.items()
        for i, values in enumerate(examples)
    }
    df = make_dataframe(spark, **columns)
    types = infer_narrowest_types(df, df.columns)
    assert types == {name: name.split()[0] for name in columns}
    downcast_table = cast_columns(df, types).toArrow()
    assert downcast_table["tinyint 1"].to_pylist() == [40, 12, None, 1, 0]
    assert downcast_table["bigint 2"][0].as_py() == 2**53 + 1


def test_column_aligner_adds_missing_columns_and_preserves_nulls(spark):
    assert collect_sorted_rows(
        Align(["a", "b"]).transform(make_dataframe(spark, a=[None, 1.0]))
    ) == [(None, 0.0), (1.0, 0.0)]


def test_non_numeric_strings_parse_to_null(spark):
    assert collect_sorted_rows(
        ParseNumbers(["a"]).transform(make_dataframe(spark, a=[" 4e1", "12ms"]))
    ) == [(None,), (40.0,)]


def test_float32_cast_returns_finite_values(spark):
    float32_df = SinglePrecision(["a"]).transform(
        make_dataframe(spark, a=[-1e300, INF, NAN, None, 0.1])
    )
    assert [row.a for row in float32_df.collect()] == [
        np.finfo(np.float32).min,
        0,
        0,
        0,
        float(np.float32(0.1)),
    ]


def test_products_of_large_integers_do_not_overflow(spark):
    features_df = DegreeTwo(["a", "b", "absent"]).transform(
        make_dataframe(spark, a=[2**62, 0], b=[4.0, INF])
    )
    assert collect_sorted_rows(features_df, "a_sq", "a_x_b") == [
        (0.0, None),
        (2.0**124, 2.0**64),
    ]


def test_ratios_are_skipped_when_input_columns_are_missing(spark):
    assert Ratios().transform(make_dataframe(spark, total_fwd_packets=[1])).columns == [
        "total_fwd_packets"
    ]


def test_winsorizer_preserves_nulls(spark):
    winsorized_df = Caps({"a": [-1.0, 1.0]}).transform(
        make_dataframe(spark, a=[None, -5, 0, 5])
    )
    assert collect_sorted_rows(winsorized_df) == [(None,), (-1.0,), (0.0,), (1.0,)]


def test_constant_column_scales_to_zero_despite_floating_point_error(spark):
    df = make_dataframe(spark, a=[0.1] * 999).repartition(7)
    assert collect_sorted_rows(Scaling.fit(df, ["a"]).transform(df).distinct()) == [
        (0.0,)
    ]


def test_wide_table_pruning_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, capsys
):
    columns = [f"x{i}" for i in range(92)]
    exprs = [f"double(id * {i % 2}) AS {name}" for i, name in enumerate(columns)]
    spark.range(3).selectExpr(*exprs).write.parquet(str(tmp_path / "wide"))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    report_df = column_pruning_report(
        session.read.parquet(str(tmp_path / "wide")), columns
    )
    report_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8_000
    )
    assert dict(collect_sorted_rows(report_df, "column_name", "verdict")) == dict(
        zip(columns, ["constant", "kept"] * 46)
    )
