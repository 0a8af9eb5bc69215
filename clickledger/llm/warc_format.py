"""Parsing and serialization of individual WARC records (ISO 28500), with lazily read content blocks."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from itertools import islice
from typing import BinaryIO

CORRUPTION_ERRORS = (ValueError, EOFError, gzip.BadGzipFile, zlib.error)

_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_LINE = 1 << 20
# Gzip header with a single extra field, "sl" (skip length), holding the member's compressed and uncompressed sizes.
_SKIP_LENGTH_START = b"\x1f\x8b\x08\x04"
_SKIP_LENGTH_FIELD = b"\x0c\x00sl\x08\x00"
_MEMBER_HEADER = "<4s6x6sII"
_MEMBER_TRAILER = "<II"
_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER)
_TRAILER_BYTES = struct.calcsize(_MEMBER_TRAILER)
_IS_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*\bchunked\b", re.IGNORECASE)
_CHUNK_SIZE = re.compile(
    rb"(?P<after_chunk>\r?\n)?(?P<size>[0-9A-Fa-f]+)[ \t]*(;[^\n]*)?\r?\n"
)
_TRUNCATED_CHUNK_SIZE = re.compile(rb"\r|\r?\n[0-9A-Fa-f]*\r?")

Record = tuple[dict[str, str], Callable[[], bytes]]


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, percent-encoding line breaks in header values to prevent header injection."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + _RECORD_END


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member whose header stores its length, so readers can skip it."""
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    member_size = _HEADER_BYTES + len(deflated) + _TRAILER_BYTES
    header = struct.pack(
        _MEMBER_HEADER, _SKIP_LENGTH_START, _SKIP_LENGTH_FIELD, member_size, len(record)
    )
    return (
        header
        + deflated
        + struct.pack(_MEMBER_TRAILER, zlib.crc32(record), len(record))
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield each record's headers, keyed by lowercase name, and a function that reads its content block.

    The function is only valid until the iterator advances. Skipped blocks are never held in memory. They are not
    read at all in uncompressed files, nor decompressed in gzip members that store their length. A corrupt or
    truncated record raises one of ``CORRUPTION_ERRORS``.
    """
    file_size, position = file.seek(0, io.SEEK_END), 0
    while position < file_size:
        file.seek(position)
        magic, extra_field, member_size, _ = struct.unpack(
            _MEMBER_HEADER, file.read(_HEADER_BYTES).ljust(_HEADER_BYTES)
        )
        file.seek(position)
        stream = (
            gzip.GzipFile(fileobj=file)
            if magic.startswith(_SKIP_LENGTH_START[:2])
            else file
        )
        if (magic, extra_field) != (
            _SKIP_LENGTH_START,
            _SKIP_LENGTH_FIELD,
        ) or not 0 < member_size <= file_size - position:
            yield from _iter_records(stream)
            return
        yield from islice(_iter_records(stream), 1)
        position += member_size


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into head and body, decoding chunked transfer encoding but not content encoding."""
    head, blank_line, body = block.partition(b"\r\n\r\n")
    if not blank_line or b"\n\n" in head:
        head, _, body = block.partition(b"\n\n")
    return head, _decode_chunked_body(body) if _IS_CHUNKED.search(head) else body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, returning the available data if it is truncated.

    Some crawlers decode the body but keep the Transfer-Encoding header, so unframed bodies are returned unchanged.
    """
    decoded, position = bytearray(), 0
    while position < len(body):
        size_line = _CHUNK_SIZE.match(body, position)
        if not size_line or (position == 0) == bool(size_line["after_chunk"]):
            is_truncated = position > 0 and _TRUNCATED_CHUNK_SIZE.fullmatch(
                body, position
            )
            return bytes(decoded) if is_truncated else body
        size = int(size_line["size"], 16)
        if not size:
            break
        position = size_line.end() + size
        decoded += body[size_line.end() : position]
    return bytes(decoded)


def _iter_records(stream: BinaryIO) -> Iterator[Record]:
    while headers := _read_headers(stream):
        if not headers.get("content-length", "").isdigit():
            raise ValueError("a record has no Content-Length")
        length = int(headers["content-length"])
        end = stream.tell() + length
        yield headers, lambda length=length: stream.read(length)
        stream.seek(end)
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"the record {headers.get('warc-record-id')} doesn't end where its length says"
            )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    version = stream.readline(_MAX_HEADER_LINE)
    while version.isspace():
        version = stream.readline(_MAX_HEADER_LINE)
    if version and not version.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {version[:40]!r}")
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    if version and not headers:
        raise ValueError("a record has no headers")
    return headers
