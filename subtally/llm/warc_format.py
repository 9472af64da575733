"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

Record = tuple[dict[str, str], bytes]

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_SEARCH_BYTES = 1 << 20
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(;[^\n]*)?\r?\n")


class FormatError(ValueError):
    """Malformed WARC or HTTP data; the message gives the cause."""


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END


def gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member so readers can seek to it. The output always ends in a zero byte.

    That byte is the most significant byte of the uncompressed length. For records of 16 MiB or more it is nonzero,
    so an empty member is appended.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def parse_records(archive: BinaryIO) -> Iterator[Record | FormatError]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive, with lowercased field names.

    Only one record is held in memory at a time. A corrupt section yields a single :class:`FormatError`, and parsing
    resumes at the next line that starts a record. A decompression error stops parsing.
    """
    stream = io.BufferedReader(archive, _SEARCH_BYTES)
    if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    last_result = None
    try:
        while line := stream.readline(_SEARCH_BYTES):
            if line.startswith(b"WARC/"):
                yield (last_result := _read_record(stream))
            elif not line.isspace() and not isinstance(last_result, FormatError):
                yield (last_result := FormatError("no record starts where one should"))
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield FormatError("the archive's compression is damaged")


def _read_record(stream: BinaryIO) -> Record | FormatError:
    """Read one record from a stream positioned just after the WARC version line."""
    fields = _read_fields(stream)
    length = parse_count(fields.get("content-length"))
    if length is None or length >= 2**31:
        return FormatError("a record has no usable length")
    block = stream.read(length)
    return (
        (fields, block)
        if len(block) == length
        else FormatError("the archive ends inside a record")
    )


def parse_count(text: str | None) -> int | None:
    """Parse a length or sequence number from a header value, returning None if it is missing or invalid."""
    return (
        int(text)
        if text and text.isascii() and text.isdigit() and len(text) < 19
        else None
    )


def format_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Serialize an HTTP response with chunked transfer encoding, omitting the body if ``payload`` is None."""
    parts = [
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    ]
    if payload is not None:
        chunks = [
            payload[start : start + chunk_bytes]
            for start in range(0, len(payload), chunk_bytes)
        ]
        parts += [b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]]
    return b"".join(parts)


def parse_response(block: bytes) -> bytes:
    """Extract the payload of an HTTP response, stripping chunk framing, chunk extensions and trailers."""
    stream = io.BytesIO(block)
    if not stream.readline().startswith(b"HTTP/"):
        raise FormatError("the block is no HTTP response")
    if (
        not _read_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks = []
    while chunk_header := _CHUNK_HEADER_PATTERN.fullmatch(stream.readline()):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(stream.read(size))
        if stream.readline() not in (b"\r\n", b"\n"):
            break
    raise FormatError("the chunk framing is broken")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next blank line, unfolding indented continuation lines."""
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields
