"""Reading and writing WARC archive files."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, substring

from flowsift.llm.warc import RECORD_END, Message, block_length

_SCHEMA = pa.schema(
    [("warc_file", pa.string()), ("position", pa.int64()), ("record", pa.binary())]
)
_RECORD_START = re.compile(rb"WARC/\d\.\d+\r?\n")
_MEMBER_START = re.compile(b"\x1f\x8b\x08")
_MEMBER_END = b"\x00"
_GZIP_LEVEL = 6
_COMPRESSED_BYTES_PER_READ = 8 << 10
_BATCH_BYTES = 16 << 20
# Maximum size of a value in a binary column.
_MAX_VALUE_BYTES = 2**31 - 1


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into one row per record: ``warc_file``, zero-based ``position`` and ``record``.

    Corrupt data never fails the job; reading resumes at the next record. Malformed or truncated records are passed
    through unchanged, and a gzip member that cannot be fully decompressed adds a null record. ``derive_records``
    reports both as invalid. An empty file produces no rows.

    Each task holds one raw file in memory, which Spark limits to 2 GB, and decompresses it a few records at a time.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for position, record in enumerate(
                    _iter_archive_records(content.as_buffer())
                ):
                    rows.append(
                        {"warc_file": file_path, "position": position, "record": record}
                    )
                    buffered_bytes += len(file_path) + len(record or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        extract_records, "warc_file string, position long, record binary"
    )


def write_warc(records: DataFrame, path: str, compressed: bool = True) -> None:
    """Write the non-null values of ``record`` to a new directory, one archive per task.

    Each record is compressed as a separate gzip member, as WARC tools expect for random access. Spark's text writer
    passes bytes through unchanged and commits only the output of successful tasks. It uses a ``.txt`` extension and
    always appends a line separator, so each value's trailing bytes are stripped and written back as ``lineSep``.
    """
    content, terminator = (
        (_gzip_members(col("record")), _MEMBER_END)
        if compressed
        else (col("record"), RECORD_END)
    )
    unterminated = substring(content, lit(1), F.length(content) - len(terminator)).cast(
        "string"
    )
    output = records.filter(col("record").isNotNull()).select(unterminated)
    output.write.text(path, compression="none", lineSep=terminator.decode())


class _GzipMember(io.RawIOBase):
    """A stream that decompresses the gzip member at offset ``start``, stopping early at corrupt data."""

    def __init__(self, archive: pa.Buffer, start: int):
        self._archive = memoryview(archive)
        self.end = start
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    @property
    def is_whole(self) -> bool:
        return self._inflater.eof

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.is_whole:
            compressed = self._archive[self.end : self.end + _COMPRESSED_BYTES_PER_READ]
            try:
                decompressed = self._inflater.decompress(compressed, len(buffer))
            except zlib.error:
                break
            unconsumed = (
                self._inflater.unused_data
                if self.is_whole
                else self._inflater.unconsumed_tail
            )
            self.end += len(compressed) - len(unconsumed)
            if decompressed or not compressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
        return 0


def _iter_archive_records(archive: pa.Buffer) -> Iterator[bytes | None]:
    if not _MEMBER_START.match(archive):
        yield from _iter_records(io.BufferedReader(pa.BufferReader(archive)))
        return
    start = 0
    while start < len(archive):
        member = _GzipMember(archive, start)
        yield from _iter_records(io.BufferedReader(member))
        if member.is_whole:
            start = member.end
        else:
            yield None
            next_member = _MEMBER_START.search(archive, start + 1)
            start = next_member.start() if next_member else len(archive)


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each record in the stream. Unrecognized data between records is yielded in size-limited chunks."""
    header = bytearray()
    while line := stream.readline(_BATCH_BYTES):
        if header and (_RECORD_START.fullmatch(line) or len(header) >= _BATCH_BYTES):
            yield bytes(header)
            header.clear()
        if line.strip():
            header += line
        elif header:
            yield _read_full_record(bytes(header + line), stream)
            header.clear()
    if header:
        yield bytes(header)


def _read_full_record(header: bytes, stream: BinaryIO) -> bytes:
    """Return the header and its content block, or only the header if it is invalid or the block is too large."""
    try:
        length = block_length(Message.parse(header))
    except ValueError:
        return header
    block = stream.read(length) if len(header) + length < _MAX_VALUE_BYTES else b""
    return header + block + (RECORD_END if len(block) == length else b"")


def _gzip_members(record: Column) -> Column:
    """Compress each record as a gzip member, ensuring the output ends with a zero byte.

    A member ends with its uncompressed size, whose last byte is zero below 16 MB. For larger records, an empty member
    is appended to supply that byte.
    """

    def compress_record(content: bytes) -> bytes:
        member = gzip.compress(content, _GZIP_LEVEL, mtime=0)
        return (
            member
            if member.endswith(_MEMBER_END)
            else member + gzip.compress(b"", mtime=0)
        )

    @arrow_udf("binary")
    def gzip_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [compress_record(content.as_py()) for content in contents], pa.binary()
        )

    return gzip_udf(record)
