"""Parsing and serialization of WARC records (ISO 28500) stored in a binary ``record`` column."""

import base64
import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

Headers = Sequence[tuple[str, str]]

RECORD_END = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_END = re.compile(r"\r?\n(?![ \t])")
_FOLD = re.compile(r"[\r\n]+[ \t]*")


@dataclass(frozen=True)
class Message:
    """The start line, headers and body of a WARC record or the HTTP response it contains."""

    first_line: str
    headers: Headers
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a message, preserving header order, case and duplicates. Multiline headers are unfolded."""
        separator = _BLANK_LINE.search(content)
        header, body = (
            (content[: separator.start()], content[separator.end() :])
            if separator
            else (content, b"")
        )
        first_line, *lines = _LINE_END.split(header.decode(errors="replace"))
        fields = (_unfold_header(line).partition(":") for line in lines)
        return cls(
            first_line,
            [(name.strip(), value.strip()) for name, colon, value in fields if colon],
            body,
        )

    def get(self, name: str) -> str | None:
        """Return the value of the first header with this name (case-insensitive), or None."""
        name = name.lower()
        return next((value for key, value in self.headers if key.lower() == name), None)


def parse_record(content: bytes) -> Message:
    """Parse a record, trimming its body to the content block. Raises ``ValueError`` if it is malformed or truncated."""
    message = Message.parse(content)
    length = block_length(message)
    if len(message.body) < length:
        raise ValueError("the block is shorter than its Content-Length")
    return Message(message.first_line, message.headers, message.body[:length])


def format_record(headers: Sequence[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, adding the block digest and length. Headers whose value is None are omitted."""
    fields = [
        *headers,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    header_text = "".join(
        f"{name}: {_unfold_header(value)}\r\n"
        for name, value in fields
        if value is not None
    )
    return b"".join((b"WARC/1.1\r\n", header_text.encode(), b"\r\n", block, RECORD_END))


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Verify content against an ``algorithm:value`` digest in Base32 or hex.

    Returns None if the digest is missing or its algorithm is unsupported.
    """
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def block_length(message: Message) -> int:
    """Return the record's Content-Length. Raises ``ValueError`` if there is no WARC header with a valid length."""
    length = message.get("Content-Length") or ""
    if not message.first_line.startswith("WARC/") or not length.isdecimal():
        raise ValueError("no WARC header with a Content-Length")
    return int(length)


def _unfold_header(value: str) -> str:
    return _FOLD.sub(" ", value) if "\n" in value or "\r" in value else value
