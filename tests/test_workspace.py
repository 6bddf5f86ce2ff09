import csv
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from flowsift.errors import MissingOutputError
from flowsift.plans.scoring import backfill, get_prediction_store
from flowsift.session import (
    CHECKPOINT_DIR_KEY,
    checkpoint_dataframe,
    get_shared_scratch_dir,
)
from flowsift.sources.files import FileSystem
from flowsift.sources.merged_table import MergedTable, sum_by_key, keep_latest
from flowsift.sources.workspace import Workspace
from tests.helpers import make_dataframe, collect_sorted_rows


def test_save_replaces_output_without_deleting_previous_version(spark, workspace):
    first_version_df = workspace.save_table("numbers", spark.range(2))
    workspace.save_table("numbers", spark.range(5, 6))
    assert collect_sorted_rows(workspace.load_table("numbers")) == [(5,)]
    assert collect_sorted_rows(first_version_df) == [(0,), (1,)]


def test_failed_save_preserves_previous_output(spark, workspace):
    workspace.save_table("numbers", spark.range(1))
    with pytest.raises(PySparkException):
        workspace.save_table(
            "numbers",
            spark.range(1, numPartitions=1).select((1 / col("id")).alias("id")),
        )
    assert collect_sorted_rows(workspace.load_table("numbers")) == [(0,)]
    workspace.save_table("numbers", spark.range(7, 8))
    assert collect_sorted_rows(workspace.load_table("numbers")) == [(7,)]


def test_loading_missing_output_raises(workspace):
    assert not workspace.has("model")
    with pytest.raises(MissingOutputError):
        workspace.load("model")


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpoint_dataframe(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert Workspace.fresh(spark, "job").root.startswith(checkpoint_dir)


def test_cluster_requires_shared_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_scratch_dir(fake_spark)


def test_merged_table_upserts_entire_latest_row_per_key(spark, workspace):
    table = MergedTable(workspace, "latest", keep_latest(["key"], ["time"]))
    table.deliver(make_dataframe(spark, key=[1, 2], time=[5, 5], note=["kept", "old"]))
    table.deliver(
        make_dataframe(spark, key=[1, 2, 3], time=[4, 6, 1], note=["late", None, "new"])
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 5, "kept"),
        (2, 6, None),
        (3, 1, "new"),
    ]


def test_merged_table_applies_each_batch_exactly_once_across_snapshots(
    spark, workspace
):
    batch_df = make_dataframe(spark, key=["a"], amount=[1])
    assert (
        MergedTable(workspace, "sums", sum_by_key(["key"]))
        .read(batch_df.schema)
        .isEmpty()
    )
    for batch_id in [0, 1, 1, 2, 3, 0, 4]:
        table = MergedTable(workspace, "sums", sum_by_key(["key"]), max_parts=2)
        table.deliver(batch_df, batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 5)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_compaction_skips_older_larger_parts(spark, workspace):
    table = MergedTable(workspace, "rows", max_parts=3)
    for batch_id in range(7):
        table.deliver(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_sorted_rows(table.read()) == [(batch_id,) for batch_id in range(7)]
    assert {int(Path(file).parent.name) for file in table.read().inputFiles()} == {
        3,
        6,
        7,
    }


def test_batch_write_does_not_list_previous_versions(spark, workspace, monkeypatch):
    table = MergedTable(workspace, "sums", sum_by_key(["key"]))
    batch_df = make_dataframe(spark, key=["a"], amount=[1])
    for batch_id in range(4):
        table.deliver(batch_df, batch_id)
        if batch_id == 1:
            monkeypatch.delattr(FileSystem, "names_in")
    assert collect_sorted_rows(table.read()) == [("a", 4)]


@pytest.mark.parametrize("pointer", [b"1", b""], ids=["lagging", "damaged"])
def test_loads_latest_version_with_stale_or_corrupt_pointer(spark, workspace, pointer):
    for value in "abc":
        workspace.save("letter", value)
    FileSystem(spark, workspace.root).create(
        workspace.path("letter", "_LATEST"), pointer, overwrite=True
    )
    assert workspace.load("letter") == "c"


def test_backfills_are_cumulative_and_idempotent(spark, workspace):
    history_df = spark.range(40).selectExpr(
        "id AS detection_id", "id % 7 AS run_id", "1 AS scored_at"
    )
    store = get_prediction_store(workspace)
    for predicate in ("detection_id < 20", "detection_id >= 20", "detection_id < 20"):
        backfill(store, history_df.filter(predicate), 2)
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(history_df)


def test_csv_export_uses_standard_format_and_round_trips(spark, workspace):
    values = [
        " padded ",
        'say "hi"',
        '"',
        "a,b",
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "cr\r",
        "NaN",
        "null",
        "#é",
    ]
    df = make_dataframe(spark, text=[*values, "", None]).selectExpr(
        "text",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS moment",
        "1 / 3 AS third",
        "9007199254740993 AS whole",
    )
    workspace.save_csv("export", df.limit(1))
    exported_values = []
    for path in Path(workspace.save_csv("export", df)).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            exported_values += [row["text"] for row in csv.DictReader(file)]
    assert sorted(exported_values) == sorted([*values, "", ""])
    assert collect_sorted_rows(
        workspace.load_csv("export", df.schema)
    ) == collect_sorted_rows(df.replace("", None))
