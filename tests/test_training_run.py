from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from flowsift import cli
from flowsift.operators.sampling import stratified_split
from flowsift.plans import outputs, review
from flowsift.plans.reporting import write_report
from flowsift.queries.shared_sql import ALIGNED_CSV_TABLES
from flowsift.sources.tables import read_table
from flowsift.sources.workspace import Workspace
from tests.helpers import make_dataframe, load, collect_sorted_rows

DISTINCT_CAPTURE_LINES = f"""
WITH {ALIGNED_CSV_TABLES}
SELECT label, count(DISTINCT features) AS lines
FROM (
    SELECT max(nullif(field, '')) FILTER (kind = 'text') AS label,
           list(if(is_infinite, if(field LIKE '%-%', '-inf', 'inf')::DOUBLE, number) ORDER BY ordinal) AS features
    FROM aligned SEMI JOIN readable USING (file_id) WHERE folder = 'capture' GROUP BY line_id
) WHERE label IS NOT NULL GROUP BY label
"""


def write_csv_files(data_dir: str, folder: str, output_dir: Path) -> list[str]:
    """Write one folder's CSV files from the sample tables to disk. Return all paths, including missing files."""
    lines, paths = load(data_dir, "csv_lines"), []
    for file_id, file in (
        load(data_dir, "csv_files").query("folder == @folder").iterrows()
    ):
        paths.append(str(output_dir / f"{folder} {file_id}.csv"))
        if file.present:
            csv_lines = (
                [file.header_line, *lines["line_text"][lines["file_id"] == file_id]]
                if file.header_line
                else []
            )
            Path(paths[-1]).write_text(
                "".join(f"{line}\n" for line in csv_lines), encoding="utf-8"
            )
    return paths


def read_report_text(workspace: Workspace) -> str:
    return Path(workspace.location(outputs.REPORT), "report.md").read_text(
        encoding="utf-8"
    )


def test_report_rounds_metrics_and_marks_missing_data_unavailable(spark, workspace):
    performance_df = make_dataframe(
        spark, model=["b", "a"], accuracy=[1 / 3, 0.5], f1_macro=[0.25, 0.25]
    )
    metrics_df = write_report(workspace, None, performance_df)
    assert ("best_model", "a", 0.25) in collect_sorted_rows(metrics_df) and (
        "accuracy",
        "b",
        1 / 3,
    ) in collect_sorted_rows(metrics_df)
    assert "| b | 0.3333 |" in read_report_text(workspace)
    assert read_report_text(workspace).count("Unavailable") == 2


def test_cli_trains_scores_and_summarizes_csv_files(
    typical_dir, workspace, tmp_path, capsys
):
    capture_paths, upload_paths = (
        write_csv_files(typical_dir, folder, tmp_path)
        for folder in ("capture", "upload")
    )

    def run_cli(*args: str) -> int:
        return cli.main([*args, "--workspace", workspace.root])

    assert run_cli("score", "--uploads", *upload_paths) == 1
    assert run_cli("train", "--captures", *upload_paths) == 1
    assert (
        run_cli(
            "train",
            "--preset",
            "baseline",
            "--skip-report",
            "--captures",
            *capture_paths,
        )
        == 0
    )
    assert not workspace.has(outputs.REPORT)
    assert run_cli("train", "--phases", "report") == 0
    assert "Unavailable" not in read_report_text(workspace)

    assert run_cli("score", "--uploads", *upload_paths) == 0
    assert workspace.load_table(outputs.report("rejected_uploads")).count() == 2
    assert run_cli("score", "--model", "forest", "--uploads", upload_paths[0]) == 0
    predictions_df = workspace.load_table(outputs.PREDICTIONS)
    ((latest_run_id,),) = collect_sorted_rows(
        predictions_df.select("file_id").distinct()
    )
    assert run_cli("dashboard", "--threshold", "0.5", "--run", str(latest_run_id)) == 0
    assert (
        workspace.load_table("dashboard/overview").first().total_records
        == predictions_df.count()
    )

    runs_df = review.read_stored_runs(workspace)
    assert (
        runs_df.filter("run_id = 1").count() == predictions_df.count()
        and latest_run_id > 1
    )
    assert run_cli("export") == run_cli("export", "--output", outputs.PERFORMANCE) == 0
    assert (
        workspace.load_csv(
            outputs.export_path(outputs.PREDICTION_STORE), runs_df.schema
        ).count()
        == runs_df.count()
    )
    assert (
        run_cli("page", "--run", "1", "--page-size", "10") == run_cli("settings") == 0
    )
    stdout = capsys.readouterr().out
    assert "predicted_attack_type" in stdout and '"max_depth": 10' in stdout
