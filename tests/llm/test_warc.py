"""All pages and archives in this module, including the corrupt ones, are synthetic test data."""

import base64
import gzip
import hashlib
import json
import random
import zlib

import pytest

from flowsift.llm.html_text import parse_html
from flowsift.llm.warc import format_record, parse_record
from flowsift.llm.warc_archives import read_warc, write_warc
from flowsift.llm.warc_derivatives import derive_records
from tests.helpers import get_executed_plan

SAMPLE_HTML = (
    '<!DOCTYPE html><html><head><meta name="author" content="A &amp; B"><title> Caf&eacute;\n menu</title>'
    '<script src="/a.js">var end = "</p>";</script><style>p {}</style></head><body><!-- <p>hidden -->'
    "<h1>Größe</h1><p>One <b>bold</b>er  word<br>1 < 2 <a title='a>b' href=\"/next?a=1&amp;b=2\">next</a>"
)
EXPECTED_TEXT = "Größe\nOne bolder word\n1 < 2 next"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(
    payload: bytes,
    *http_headers: str,
    kind: str = "response",
    stated: str | None = None,
) -> bytes:
    http_head = "\r\n".join(
        ["HTTP/1.1 200 OK", *(http_headers or ["Content-Type: text/html"])]
    )
    warc_headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:test:{len(payload)}>"),
        ("WARC-Date", "2020-02-02T02:02:02Z"),
        ("WARC-Target-URI", "https://example.org/"),
        ("WARC-Payload-Digest", stated or sha1(payload)),
    ]
    return format_record(warc_headers, f"{http_head}\r\n\r\n".encode() + payload)


def collect_derived_records(spark, *records: bytes | None) -> list:
    df = spark.createDataFrame(
        [(record, "mine") for record in records], "record binary, warc_type string"
    )
    return derive_records(df).collect()


def test_response_produces_linked_metadata_and_conversion_records(spark):
    source = make_response_record(
        SAMPLE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "set-cookie: b=2;\r\n more",
    )
    metadata, conversion = collect_derived_records(spark, source)
    original = parse_record(source)
    for row, warc_type in ((metadata, "metadata"), (conversion, "conversion")):
        record = parse_record(row.record)
        assert (
            record.get("WARC-Type") == row.warc_type == warc_type and row.source_intact
        )
        assert (
            record.get("WARC-Refers-To")
            == row.refers_to
            == original.get("WARC-Record-ID")
        )
        assert record.get("WARC-Block-Digest") == sha1(record.body)
        assert record.get("WARC-Source-Payload-Digest") == sha1(SAMPLE_HTML.encode())
        assert all(
            record.get(name) == original.get(name)
            for name in ("WARC-Date", "WARC-Target-URI")
        )
    assert parse_record(conversion.record).body.decode() == EXPECTED_TEXT

    envelope = json.loads(parse_record(metadata.record).body)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert (
        envelope["Conversion-Record-ID"] == conversion.record_id != metadata.record_id
    )
    assert list(map(tuple, envelope["WARC-Header-Metadata"])) == original.headers
    assert http_metadata["Headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["set-cookie", "b=2; more"],
    ]
    assert http_metadata["HTML-Metadata"] == {
        "Head": {
            "Title": "Café menu",
            "Metas": [{"name": "author", "content": "A & B"}],
        },
        "Links": [
            {"path": "SCRIPT@/src", "url": "/a.js"},
            {"path": "A@/href", "url": "/next?a=1&b=2"},
        ],
    }


def test_extracts_same_text_from_gzipped_chunked_and_non_utf8_payloads(spark):
    gzipped = gzip.compress(SAMPLE_HTML.encode())
    chunked_body = b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in (gzipped[:20], gzipped[20:], b"")
    )
    rows = collect_derived_records(
        spark,
        make_response_record(
            chunked_body, "Content-Encoding: gzip", "Transfer-Encoding: chunked"
        ),
        make_response_record(
            SAMPLE_HTML.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"
        ),
        make_response_record(b'<meta charset="cp1252">' + SAMPLE_HTML.encode("cp1252")),
        make_response_record(
            SAMPLE_HTML.encode(), "Content-Type: text/html; charset=no-such-thing"
        ),
        make_response_record(EXPECTED_TEXT.encode(), "Content-Type: text/plain"),
    )
    assert [
        parse_record(row.record).body.decode()
        for row in rows
        if row.warc_type == "conversion"
    ] == [EXPECTED_TEXT] * 5


def test_handles_malformed_and_edge_case_records(spark):
    large_record = make_response_record(b"<p>word " * 200_000)
    rows = collect_derived_records(
        spark,
        *(None, b"", b"junk", large_record[:-100]),
        make_response_record(b"x", kind="request"),
        make_response_record(b"\x89PNG", "Content-Type: image/png"),
        make_response_record(b"not packed", "Content-Encoding: gzip"),
        make_response_record(b"", stated=sha1(b"other")),
        *(large_record, large_record),
    )
    assert [
        (row.warc_type, row.problem is not None, row.source_intact) for row in rows
    ] == [
        *[("invalid", True, None)] * 4,
        ("metadata", False, True),
        ("metadata", True, True),
        *[("metadata", False, False), ("conversion", False, False)],
        *[("metadata", False, True), ("conversion", False, True)] * 2,
    ]
    assert parse_record(rows[7].record).body == b""
    assert (
        rows[-1] == rows[-3]
        and parse_record(rows[-1].record).body.count(b"word") == 200_000
    )
    assert collect_derived_records(spark) == []


@pytest.mark.parametrize("compressed", [True, False])
def test_read_write_round_trip_preserves_records(spark, tmp_path, compressed):
    records = [
        make_response_record(SAMPLE_HTML.encode()),
        make_response_record(bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"),
        make_response_record(b""),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "b.warc").write_bytes(b"".join(records))
    warc_df = read_warc(spark, f"{tmp_path}/*.warc*")
    assert [
        row.record for row in warc_df.orderBy("warc_file", "position").collect()
    ] == records * 2
    assert "Exchange" not in get_executed_plan(derive_records(warc_df))
    write_warc(warc_df, f"{tmp_path}/out", compressed)
    assert sorted(
        row.record for row in read_warc(spark, f"{tmp_path}/out").collect()
    ) == sorted(records * 2)


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    records = [
        make_response_record(SAMPLE_HTML.encode()),
        make_response_record(b"x" * 2**24),
        make_response_record(b""),
    ]
    df = spark.createDataFrame(
        [(record,) for record in (*records, None)], "record binary"
    )
    write_warc(df.coalesce(1), f"{tmp_path}/out")
    (archive,) = (tmp_path / "out").glob("part-*")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [member for member in members if member] == records
    assert [
        row.record for row in read_warc(spark, f"{tmp_path}/out").collect()
    ] == records


def test_reader_recovers_from_corruption_and_reports_invalid_records(spark, tmp_path):
    first, second, third = (
        make_response_record(random.Random(size).randbytes(size))
        for size in (10, 50_000, 30)
    )
    gzipped = [gzip.compress(record) for record in (first, second, third)]
    invalid_length_record = b"WARC/1.1\r\nContent-Length: 99999999999999999999\r\n\r\n"
    archives = {
        "junk": (first + b"junk\n" + third, [first, third]),
        "length": (first + invalid_length_record + third, [first, third]),
        "cut": (first + second[:900], [first]),
        "cut.gz": (gzipped[0] + gzipped[1][:900], [first]),
        "gap.gz": (
            gzipped[0] + gzipped[1][:12] + bytes(200) + gzipped[2],
            [first, third],
        ),
        "junk.gz": (
            gzipped[0] + b"junk" + gzipped[1] + gzipped[2],
            [first, second, third],
        ),
        "single.gz": (
            gzip.compress(first + second + third)[:-4],
            [first, second, third],
        ),
    }
    for name, (content, _) in archives.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "empty").touch()
    rows = read_warc(spark, str(tmp_path)).orderBy("position").collect()
    corrupt_records = []
    for name, (_, valid_records) in archives.items():
        actual = [row.record for row in rows if row.warc_file.endswith(f"/{name}")]
        assert [
            record for record in actual if record in valid_records
        ] == valid_records and len(actual) > len(valid_records), name
        corrupt_records += [record for record in actual if record not in valid_records]
    assert [
        row.warc_type for row in collect_derived_records(spark, *corrupt_records)
    ] == ["invalid"] * len(corrupt_records)


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a href="', "<a b=", "<title></title"]
)
def test_text_extraction_stops_at_unclosed_markup(opening):
    assert parse_html("text" + opening * 100_000).text == "text"
