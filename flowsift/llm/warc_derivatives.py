"""Metadata (WAT) and plain-text (WET) records derived from crawl responses."""

import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from flowsift.llm.html_text import Page, parse_html
from flowsift.llm.warc import (
    Message,
    digest,
    digest_matches,
    format_record,
    parse_record,
)

MAX_DECOMPRESSED_BYTES = 256 << 20

_TEXT_COLUMNS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "warc_date",
    "source_payload_digest",
    "problem",
)
_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in _TEXT_COLUMNS),
        ("source_intact", pa.bool_()),
        ("record", pa.binary()),
    ]
)
_BATCH_BYTES = 8 << 20
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
# Number of leading bytes that browsers scan for a charset declaration.
_PRESCAN_BYTES = 1024


def derive_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Derive a ``metadata`` record for each response, plus a ``conversion`` record for HTML and text payloads.

    Both reference the response's ID in ``WARC-Refers-To`` and copy its target URI and date. The metadata JSON contains
    the source's WARC and HTTP headers in order, its digests, the page's title, meta tags and links, and the conversion
    record's ID. New IDs are derived deterministically from the source, so a retried task writes the same bytes.

    The output contains the serialized ``record`` and these columns for filtering: ``warc_type``, ``record_id``,
    ``refers_to``, ``target_uri``, ``warc_date``, ``source_payload_digest``, ``source_intact`` (whether the declared
    digests match; null if there are none) and ``problem`` (the error message, if any).

    A null or malformed record produces one ``invalid`` row with ``problem`` set and a null ``record``. A payload that
    fails to decompress or expands beyond ``MAX_DECOMPRESSED_BYTES`` produces only the metadata, with ``problem`` set.
    An empty page produces an empty conversion, and pages are never truncated. Other record types are skipped, duplicate
    records produce duplicate output, and other columns are ignored. Does not shuffle.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for content in (
            value.as_py() for batch in batches for value in batch.column(0)
        ):
            for row in _iter_derived_records(content or b""):
                rows.append(row)
                buffered_bytes += len(row.get("record") or row["problem"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return records.select(record_col).mapInArrow(
        derive_batches, from_arrow_schema(_SCHEMA)
    )


def _iter_derived_records(content: bytes) -> Iterator[dict]:
    try:
        source = parse_record(content)
    except ValueError as error:
        yield {"warc_type": "invalid", "problem": str(error)}
        return
    if (source.get("WARC-Type") or "").lower() != "response":
        return

    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    try:
        page, error_msg = (
            _read_payload(
                response, (response if is_http else source).get("Content-Type")
            ),
            None,
        )
    except (ValueError, zlib.error) as error:
        page, error_msg = None, str(error)

    declared_block = source.get("WARC-Block-Digest")
    declared_payload = source.get("WARC-Payload-Digest")
    checks = {
        digest_matches(declared_block, source.body),
        digest_matches(declared_payload, response.body),
    } - {None}
    block_digest = declared_block or digest(source.body)
    payload_digest = declared_payload or digest(response.body)
    source_id, target, date = map(
        source.get, ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_id} {target} {block_digest}').urn}>"
        for warc_type in ("metadata", "conversion")
    }

    def build_row(warc_type: str, content_type: str, block: str) -> dict:
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", ids[warc_type]),
            ("WARC-Date", date),
            ("WARC-Target-URI", target),
            ("WARC-Refers-To", source_id),
            ("WARC-Source-Block-Digest", block_digest),
            ("WARC-Source-Payload-Digest", payload_digest),
            ("Content-Type", content_type),
        ]
        columns = dict(
            zip(
                _TEXT_COLUMNS,
                (
                    warc_type,
                    ids[warc_type],
                    source_id,
                    target,
                    date,
                    payload_digest,
                    error_msg,
                ),
            )
        )
        serialized = format_record(headers, block.encode(errors="replace"))
        return columns | {
            "source_intact": all(checks) if checks else None,
            "record": serialized,
        }

    http = {
        "Response-Message": response.first_line,
        "Headers": response.headers,
        "Entity-Digest": payload_digest,
    }
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.headers,
        "Payload-Metadata": {
            "Block-Digest": block_digest,
            "HTTP-Response-Metadata": http,
        },
    }
    if page:
        http["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
        envelope["Conversion-Record-ID"] = ids["conversion"]
    yield build_row(
        "metadata",
        "application/json",
        json.dumps({"Envelope": envelope}, ensure_ascii=False),
    )
    if page:
        yield build_row("conversion", "text/plain; charset=utf-8", page.text)


def _read_payload(response: Message, content_type: str | None) -> Page | None:
    """Parse the payload into a page, or return None for non-text content. A missing content type defaults to HTML."""
    content_type = (content_type or "text/html").lower()
    is_html = "html" in content_type.partition(";")[0]
    if not is_html and not content_type.startswith("text/"):
        return None
    payload = _decode_http_body(response)
    charset_match = (
        _CHARSET.search(content_type.encode())
        or is_html
        and _CHARSET.search(payload, 0, _PRESCAN_BYTES)
    )
    try:
        text = payload.decode(
            charset_match[1].decode() if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, UnicodeError):
        text = payload.decode(errors="replace")
    text = text.removeprefix("\ufeff")
    return parse_html(text) if is_html else Page(text)


def _decode_http_body(response: Message) -> bytes:
    payload = response.body
    if "chunked" in (
        response.get("Transfer-Encoding") or ""
    ).lower() and _CHUNK_SIZE.match(payload):
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE.match(payload, offset)) and (
            size := int(size_match[1], 16)
        ):
            offset = min(size_match.end() + size, len(payload))
            chunks.append(payload[size_match.end() : offset])
        payload = b"".join(chunks)
    encoding = (response.get("Content-Encoding") or "identity").lower()
    if encoding == "identity":
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    payload = zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(
        payload, MAX_DECOMPRESSED_BYTES + 1
    )
    if len(payload) > MAX_DECOMPRESSED_BYTES:
        raise ValueError(
            f"the payload unpacks to more than {MAX_DECOMPRESSED_BYTES} bytes"
        )
    return payload
