"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

CHUNK_BYTES = 8 << 10
_LINE_END = b"\r\n"


class CorruptRecordError(ValueError):
    """Raised when a WARC record or HTTP response is malformed or truncated."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so readers can start at any record."""
    header_bytes = _format_headers(
        "WARC/1.1", {**headers, "Content-Length": len(block)}
    )
    return zlib.compress(header_bytes + block + _LINE_END * 2, level=1, wbits=31)


def format_response(payload: bytes) -> bytes:
    chunks = (
        payload[offset : offset + CHUNK_BYTES]
        for offset in range(0, len(payload), CHUNK_BYTES)
    )
    chunked_body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return (
        format_response_headers({"Transfer-Encoding": "chunked"})
        + chunked_body
        + b"0\r\n\r\n"
    )


def format_response_headers(headers: Mapping[str, object]) -> bytes:
    return _format_headers(
        "HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", **headers}
    )


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over an iterable of byte chunks that holds only the current chunk in memory."""

    def __init__(self, pieces: Iterable[bytes]):
        self._pieces = filter(None, pieces)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if not (bytes_read := self._current.readinto(buffer)):
            self._current = io.BytesIO(next(self._pieces, b""))
        return bytes_read or self._current.readinto(buffer)


def parse_records(
    archive: bytes | Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(headers, block)` for each record, with header names lowercased.

    The archive may be uncompressed or gzipped, and passed as bytes or as an iterable of byte chunks.
    """
    stream = io.BufferedReader(
        _ConcatenatedStream([archive] if isinstance(archive, bytes) else archive)
    )
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while version_line := stream.readline():
            if not version_line.strip():
                continue
            if not version_line.startswith(b"WARC/"):
                raise CorruptRecordError("no record starts here")
            headers = _fields(stream)
            yield headers, _read_exactly(stream, int(headers["content-length"]))
    except (
        EOFError,
        KeyError,
        OSError,
        OverflowError,
        ValueError,
        zlib.error,
    ) as error:
        raise CorruptRecordError(f"unreadable archive: {error}") from error


def parse_response(block: bytes, has_body: bool = True) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP response into `(headers, payload)`, decoding any chunked transfer encoding."""
    stream = io.BytesIO(block)
    stream.readline()
    headers = _fields(stream)
    if not has_body or "chunked" not in headers.get("transfer-encoding", "").lower():
        return headers, stream.read()
    chunks = []
    try:
        while chunk_size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(_read_exactly(stream, chunk_size))
            if stream.readline().strip():
                raise CorruptRecordError("a chunk is longer than announced")
    except (OverflowError, ValueError) as error:
        raise CorruptRecordError(f"broken chunk framing: {error}") from error
    return headers, b"".join(chunks)


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _LINE_END * 2


def _fields(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().rstrip(_LINE_END).decode(errors="replace"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if size < 0 or len(data := stream.read(size)) < size:
        raise CorruptRecordError("it is cut short")
    return data
