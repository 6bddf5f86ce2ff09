from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from flowsift.operators import dashboard
from tests.helpers import make_dataframe, collect_sorted_rows


def make_attack_detections(spark, **columns):
    return make_dataframe(spark, **columns).withColumns(
        {"predicted_attack_type": lit("Scan"), "confidence": lit(0.8)}
    )


@pytest.mark.parametrize(
    ("latest", "unit", "first_period"),
    [
        ("2024-03-12 02:30:29.999999", "minute", datetime(2024, 3, 10, 2, 30)),
        ("2024-03-12 02:30:30", "hour", datetime(2024, 3, 10, 2)),
        ("2024-04-10 02:30:29", "hour", datetime(2024, 3, 10, 2)),
        ("2024-04-10 02:30:30", "day", datetime(2024, 3, 10)),
    ],
)
def test_timeline_granularity_changes_at_exactly_2_and_31_days(
    spark, latest, unit, first_period
):
    timeline = collect_sorted_rows(
        dashboard.timeline(
            make_attack_detections(
                spark, flow_time=["2024-03-10 02:30:30", latest, "never", None]
            )
        )
    )
    assert len(timeline) == 2 and timeline[0] == (first_period, unit, 1)


def test_count_panels_respect_settings_and_skip_missing_columns(spark):
    predictions = make_attack_detections(
        spark, src_ip=["b", "a", "c", "c", None]
    ).withColumn("confidence", lit(0.6))
    assert collect_sorted_rows(
        dashboard.build_count_panels(predictions, threshold=0.5, top_addresses=2)
    ) == [
        ("attack_types", "Scan", 5, 1),
        ("severity", "Low", 5, 1),
        ("sources", "a", 1, 2),
        ("sources", "c", 2, 1),
    ]
    assert dashboard.build_count_panels(predictions.drop("src_ip")).isEmpty()


def test_dashboard_handles_empty_predictions(spark):
    empty_df = make_attack_detections(spark, flow_time=["x"]).limit(0)
    assert collect_sorted_rows(dashboard.overview_metrics(empty_df)) == [
        (0, 0, 0, 0, 0, None, None)
    ]
    assert collect_sorted_rows(dashboard.confidence_summary(empty_df)) == [
        (0, *[None] * 7)
    ]
    assert (
        collect_sorted_rows(dashboard.confidence_histogram(empty_df), "attacks")
        == [(0,)] * 20
    )
    assert (
        collect_sorted_rows(dashboard.timeline(empty_df))
        == collect_sorted_rows(dashboard.paginate(empty_df, order=["flow_time"]))
        == []
    )


@pytest.mark.parametrize(
    ("page_no", "lines"), [(1, 100), (100, 100), (101, 100), (102, 30), (103, 0)]
)
def test_page_returns_expected_rows_at_small_and_large_offsets(spark, page_no, lines):
    predictions = make_attack_detections(spark, number=range(10_130)).repartition(3)
    page_df = dashboard.page(predictions, page_no, 100, order=["number"])
    assert collect_sorted_rows(page_df, "line_no", "number") == [
        (i + 1, (page_no - 1) * 100 + i) for i in range(lines)
    ]


@pytest.mark.parametrize(("page_no", "page_size"), [(0, 25), (1, 30)])
def test_rejects_invalid_page_number_or_size(spark, page_no, page_size):
    with pytest.raises(ValueError):
        dashboard.page(make_attack_detections(spark, number=[1]), page_no, page_size)
