"""Streaming job tests. Input arrives in three micro-batches, with restarts and a lost checkpoint commit in between."""

import shutil
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from flowsift.queries import streams, streams_sql
from flowsift.queries.shared_sql import DISTINCT_FLOWS, unpivot_features_sql
from flowsift.schema import ExpectedColumn
from flowsift.sources.csv_files import load_expected_columns
from flowsift.sources.tables import read_table, stream_table
from flowsift.streaming import detections, flows
from flowsift.streaming.job import StreamJob
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    load,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    def run_with_restarts(
        build_job: Callable[..., StreamJob], *tables: str
    ) -> DataFrame:
        for batch_id in range(3):
            for table in tables:
                source_dir = tmp_path / f"{table}.parquet"
                source_dir.mkdir(exist_ok=True)
                shutil.copy(
                    f"{awkward_dir}/{table}.parquet/part-{batch_id}.parquet", source_dir
                )
            job = build_job(
                *(stream_table(spark, str(tmp_path), table) for table in tables)
            )
            result_df = job.catch_up()
            if batch_id == 1:
                # Simulate a crash between the sink write and the checkpoint commit, so the restart replays this batch.
                for commit_file in Path(
                    job.workspace.path("progress", job.name, "commits")
                ).glob("*1*"):
                    commit_file.unlink()
        return result_df

    return run_with_restarts


@pytest.mark.parametrize(
    ("job", "tables", "sql"),
    [
        (detections.track_timeline, ["detections"], streams_sql.HOURLY_ATTACKS),
        (detections.track_top_sources, ["detections"], streams_sql.TOP_ATTACK_SOURCES),
        (
            detections.monitor_models,
            ["test_scores", "test_labels"],
            streams_sql.MONITORED_CONFUSION,
        ),
        (flows.watch_feature_quality, ["new_flows"], streams_sql.DAILY_FEATURE_QUALITY),
    ],
    ids=["timeline", "top sources", "model monitor", "feature quality"],
)
def test_running_aggregates_survive_restarts(
    deliver, workspace, awkward_dir, job, tables, sql
):
    assert_same_rows(
        deliver(lambda *inputs: job(workspace, *inputs), *tables),
        run_sql(sql, awkward_dir),
    )


def test_ingests_lines_exactly_once_and_keeps_raw_text_of_quarantined_rows(
    spark, deliver, workspace, awkward_dir
):
    files_df = read_table(spark, awkward_dir, "csv_files")
    expected_columns = load_expected_columns(spark, awkward_dir)

    def build_ingest_job(lines_df: DataFrame) -> StreamJob:
        return flows.ingest_captures(
            workspace, lines_df, lambda: files_df, expected_columns
        )

    result_df = deliver(build_ingest_job, "csv_lines")
    expected = run_sql(streams_sql.INGESTED_CAPTURES, awkward_dir)
    assert_same_rows(result_df.select(expected.column_names), expected)
    raw_lines = load(awkward_dir, "csv_lines")["line_text"]
    quarantined = result_df.filter("is_quarantined").collect()
    assert quarantined and all(
        row.line_text == raw_lines[row.line_id] for row in quarantined
    )


def test_ingests_files_listed_after_startup_and_retains_unmatched_lines(
    spark, workspace, tmp_path
):
    def append_batch(file_id: int, *line_ids: int) -> None:
        files_df = make_dataframe(
            spark,
            file_id=[file_id],
            folder=["capture"],
            present=[True],
            header_line=["X,Label"],
        )
        lines_df = make_dataframe(
            spark,
            line_id=line_ids,
            file_id=line_ids,
            line_text=[f"{i},a" for i in line_ids],
        )
        files_df.write.mode("append").parquet(f"{tmp_path}/csv_files.parquet")
        lines_df.write.mode("append").parquet(f"{tmp_path}/csv_lines.parquet")

    append_batch(1, 1)
    columns = [ExpectedColumn(header_name="X", column_name="x", kind="int")]
    stream_df = stream_table(spark, str(tmp_path), "csv_lines")
    job = flows.ingest_captures(
        workspace,
        stream_df,
        lambda: read_table(spark, str(tmp_path), "csv_files"),
        columns,
    )
    query = job.start("0 seconds")
    try:
        query.processAllAvailable()
        append_batch(2, 2, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    actual = collect_sorted_rows(
        job.read(), "line_id", "features", "line_text", "is_listed"
    )
    assert actual == [
        (1, [1.0], None, True),
        (2, [2.0], None, True),
        (3, None, "3,a", False),
    ]


def test_deduplicates_flows_across_restarts(deliver, workspace, awkward_dir):
    result_df = deliver(
        lambda stream_df: flows.deduplicate_flows(workspace, stream_df), "flows"
    )
    all_flows = load(awkward_dir, "flows")
    deduplicated = all_flows.loc[[row.flow_id for row in result_df.collect()]]
    assert (
        len(deduplicated)
        == len(deduplicated.drop_duplicates())
        == len(all_flows.drop_duplicates())
        < len(all_flows)
    )


def test_streaming_deduplication_matches_batch(spark, typical_dir):
    sql = f"""
        SELECT list(if(isnan(raw), NULL, raw + 0) ORDER BY ordinal) AS features, label
        FROM {unpivot_features_sql(DISTINCT_FLOWS, "flow_id, label")} JOIN flow_columns USING (column_name) GROUP BY flow_id, label
    """
    result_df = streams.stream_deduplicate_flows(spark, typical_dir)
    normalized_zeros_df = result_df.selectExpr(
        "transform(features, x -> x + 0) AS features", "label"
    )
    assert_same_rows(normalized_zeros_df, run_sql(sql, typical_dir))


def test_every_severe_attack_raises_one_alert(spark, deliver, workspace, awkward_dir):
    all_detections = load(awkward_dir, "detections").reset_index()
    severe_attacks = all_detections.query(
        "confidence >= 0.9 and predicted_attack_type != 'BENIGN'"
    )
    restarted_alerts_df = deliver(
        lambda stream_df: detections.raise_alerts(workspace, stream_df), "detections"
    )
    for alerts_df in (
        restarted_alerts_df,
        streams.stream_alert_feed(spark, awkward_dir),
    ):
        alerts = alerts_df.collect()
        assert sorted(alert.detection_id for alert in alerts) == sorted(
            set(severe_attacks["detection_id"])
        )
        assert set(map(tuple, alerts)) <= set(
            severe_attacks[alerts_df.columns].itertuples(index=False, name=None)
        )


def test_running_job_updates_output_table(spark, workspace, awkward_dir):
    stream_df = stream_table(spark, awkward_dir, "detections", files_per_batch=1)
    job = detections.track_top_sources(workspace, stream_df, count=3)
    assert job.read().isEmpty()
    query = job.start("0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.read(),
        run_sql(
            f"FROM ({streams_sql.TOP_ATTACK_SOURCES}) WHERE place <= 3", awkward_dir
        ),
    )
