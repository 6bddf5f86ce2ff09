"""Tests for reading CSV files from storage. All files, including the malformed ones, are synthetic test data."""

import pytest

from flowsift.operators import ingest
from flowsift.plans import outputs
from flowsift.plans.understanding import profile_and_validate
from flowsift.schema import CAPTURE_COLUMNS, ExpectedColumn
from flowsift.sources.csv_files import CsvFiles, load_expected_columns
from tests.helpers import INF, collect_sorted_rows

EXPECTED_COLUMNS = [
    ExpectedColumn("Port", "port", "int"),
    ExpectedColumn("Bytes/s", "bytes_s", "float"),
    ExpectedColumn("Port.1", "port_1", "int"),
    ExpectedColumn("Label", "label", "text"),
]
HEADER = "Port, Bytes/s,Port, Label\n"


@pytest.fixture
def csv_files(spark, tmp_path):
    def write_files(contents: dict[str, str | None]) -> CsvFiles:
        for name, content in contents.items():
            if content is not None:
                (tmp_path / name).write_bytes(content.encode())
        return CsvFiles.from_paths(spark, [str(tmp_path / name) for name in contents])

    return write_files


def test_built_in_capture_schema_matches_sample_tables(spark, awkward_dir):
    assert load_expected_columns(spark, awkward_dir) == list(CAPTURE_COLUMNS)


def test_each_file_is_parsed_with_its_own_header(csv_files):
    files = csv_files(
        {
            "absent.csv": None,
            "plain [1]+50%.csv": "\N{ZERO WIDTH NO-BREAK SPACE}"
            + HEADER
            + "1,2.5,3,BENIGN\r\n\n  \n4,inf\n",
            "empty.csv": "",
            "reordered.csv": 'Label,Note,Port\n"Scan, slow",x,7\n',
            "torn.csv": HEADER + "1,2,3,BENIGN\n1,2,3,BENIGN,4\n",
            "header only.csv": HEADER,
        }
    )
    assert collect_sorted_rows(ingest.load_report(files)) == [
        (1, "absent", 0, 0, 0, None, None),
        (2, "loaded", 2, 1, 0, 0, 0),
        (3, "empty", 0, 0, 0, None, None),
        (4, "loaded", 1, 0, 0, 2, 1),
        (5, "broken", 2, 0, 1, None, None),
        (6, "loaded", 0, 0, 0, 0, 0),
    ]
    records = ingest.read_measurements(
        files, files.readable_headers(), EXPECTED_COLUMNS
    )
    assert collect_sorted_rows(records, "measurements", "label") == [
        ([1.0, 2.5, 3.0], "BENIGN"),
        ([4.0, INF, None], None),
        ([7.0, 0.0, 0.0], "Scan, slow"),
    ]


def test_multi_split_read_skips_only_header_row(spark, csv_files):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        files = csv_files(
            {
                "long.csv": HEADER
                + "".join(f"{port},1,1,BENIGN\n" for port in range(1_000))
            }
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    records = ingest.read_measurements(
        files, files.readable_headers(), EXPECTED_COLUMNS
    ).collect()
    assert sorted(record.measurements[0] for record in records) == list(range(1_000))
    assert len({record.line_id for record in records}) == 1_000


def test_read_uploads_preserves_raw_fields_and_drops_index_column(csv_files):
    files = csv_files(
        {"upload.csv": ",proto,Protocol,Dst Port,Port,Note\n0,udp,TCP,80.0,12ms\n"}
    )
    (row,) = ingest.read_uploads(
        files, files.readable_headers(), EXPECTED_COLUMNS
    ).collect()
    assert (row.protocol, row.dst_port, row.src_ip, row.bytes_s) == (
        "TCP",
        80,
        None,
        0.0,
    )
    assert row.uploaded == {
        "proto": "udp",
        "Protocol": "TCP",
        "Dst Port": "80.0",
        "Port": "12ms",
        "Note": None,
    }


def test_validation_saves_valid_captures_with_downcast_types(csv_files, workspace):
    files = csv_files({"a.csv": HEADER + "1,0.1,40000,BENIGN\n2,Infinity,,Scan\n"})
    assert profile_and_validate(workspace, files, EXPECTED_COLUMNS).objection is None
    saved_df = workspace.load_table(outputs.VALIDATED_FLOWS).drop("flow_id")
    assert [data_type for _, data_type in saved_df.dtypes] == [
        "tinyint",
        "double",
        "int",
        "string",
    ]
    assert collect_sorted_rows(saved_df) == [
        (1, 0.1, 40000, "BENIGN"),
        (2, INF, None, "Scan"),
    ]
    assert collect_sorted_rows(
        workspace.load_table(outputs.report("labels")), "label", "attack_share"
    ) == [
        ("BENIGN", None),
        ("Scan", 1.0),
    ]


@pytest.mark.parametrize(
    ("content", "invalid"),
    [
        (HEADER + "1.5,1,inf,BENIGN\n", ["port", "port_1"]),
        ("Port,Bytes/s,Label\n1,fast,BENIGN\n", ["bytes_s", "port_1"]),
        (None, []),
    ],
)
def test_validation_saves_no_flows_for_invalid_or_missing_captures(
    csv_files, workspace, content, invalid
):
    result = profile_and_validate(
        workspace, csv_files({"a.csv": content}), EXPECTED_COLUMNS
    )
    column_results = collect_sorted_rows(result.columns, "column_name", "is_valid")
    assert len(column_results) == len(EXPECTED_COLUMNS)
    assert [name for name, is_valid in column_results if not is_valid] == invalid
    assert result.objection and not workspace.has(outputs.VALIDATED_FLOWS)
