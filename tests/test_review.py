"""End-to-end tests for upload review: prediction storage, pagination and exports."""

from datetime import datetime

import pandas as pd

from flowsift.plans import outputs, review, scoring
from flowsift.plans.dashboard import refresh_dashboard
from flowsift.queries import files_sql
from flowsift.queries.scoring import upload_review_run
from flowsift.schema import ExpectedColumn
from flowsift.sources.csv_files import CsvFiles
from flowsift.sources.workspace import Workspace
from tests.helpers import assert_same_rows, make_dataframe, collect_sorted_rows, run_sql


def test_uploaded_lines_are_stored_and_paginated_by_run(
    spark, typical_dir, job_workspace
):
    result = upload_review_run(spark, typical_dir)
    uploaded = run_sql(files_sql.READ_UPLOADED_FILES, typical_dir)
    assert_same_rows(
        result.select(result.columns[: uploaded.num_columns]).toDF(
            *uploaded.column_names
        ),
        uploaded,
    )

    lines = result.toPandas().sort_values("detection_id")
    for _, run in lines.groupby("run_id"):
        visible_rows = run[run.confidence >= 0.7]
        assert (
            (visible_rows.page_no - 1) * 25 + visible_rows.line_no
        ).tolist() == list(range(1, len(visible_rows) + 1))
        assert run.page_no.count() == run.line_no.count() == len(visible_rows)
        assert (run.total_pages == max(-(-len(visible_rows) // 25), 1)).all()

    run_id = int(lines.run_id[lines.page_no == 2].iloc[0])
    page_df = review.read_run_page(Workspace(spark, job_workspace.root), run_id, 2)
    expected = lines.query("run_id == @run_id and page_no == 2")
    assert collect_sorted_rows(page_df, "line_no", "detection_id") == list(
        zip(expected.line_no, expected.detection_id)
    )


def test_uploads_preserve_earlier_runs_and_per_run_schemas(spark, workspace):
    def upload_file(file_id: int, header: str, line: str, **options) -> None:
        files = make_dataframe(
            spark, file_id=[file_id], present=[True], header_line=[header]
        )
        uploads = CsvFiles(
            files,
            make_dataframe(
                spark, line_id=[10 * file_id], file_id=[file_id], line_text=[line]
            ),
        )
        expected_columns = [
            ExpectedColumn(header_name="X", column_name="x", kind="int")
        ]
        review.review_uploads(
            workspace,
            "forest",
            uploads,
            expected_columns,
            scored_at=datetime(2024, 5, 1),
            **options
        )

    scoring.train_forest_detector(
        workspace,
        "forest",
        make_dataframe(spark, flow_id=range(40), x=[0, 9] * 20, label=list("ab") * 20),
    )
    upload_file(
        1, ",X,Protocol,protocol,a.b `c`,Time", '0,0,TCP,6,"x,y",10/03/2024 02:30'
    )
    for _ in range(2):
        upload_file(2, "Time,X", "10/03/2024 02:30,9", time_formats=["d/M/yyyy H:mm"])
    assert collect_sorted_rows(
        review.read_stored_runs(workspace),
        "run_id",
        "model",
        "scored_at",
        "predicted_attack_type",
    ) == [
        (1, "forest", datetime(2024, 5, 1), "a"),
        (2, "forest", datetime(2024, 5, 1), "b"),
    ]
    assert collect_sorted_rows(review.read_stored_runs(workspace), "flow_time") == [
        ("10/03/2024 02:30",),
        ("2024-03-10 02:30:00",),
    ]
    assert refresh_dashboard(workspace)["dashboard/overview"].first().total_records == 2

    (path,) = spark.read.text(
        workspace.location(outputs.export_path(outputs.run_results_path(1)))
    ).inputFiles()
    source_record = {
        "X": 0,
        "Protocol": "TCP",
        "protocol": 6,
        "a.b `c`": "x,y",
        "Time": "10/03/2024 02:30",
    }
    assert pd.read_csv(path).to_dict("records") == [
        source_record | {"predicted_attack_type": "a", "confidence": 1.0}
    ]
