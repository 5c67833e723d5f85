"""Serialisation and parsing of WARC 1.1 records (ISO 28500) and their chunked HTTP messages (RFC 9112)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

LINE_END = b"\r\n"
BLANK_LINE = 2 * LINE_END
GZIP_MAGIC = b"\x1f\x8b"
CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
# Spark's size limit for a single value.
MAX_BLOCK_BYTES = (1 << 31) - 1


class WarcFormatError(ValueError):
    """Malformed WARC or HTTP data. The message is the status to report."""


def format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header block, omitting fields whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse the fields after the start line into a dict keyed by lowercase name. Folded lines are joined."""
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        format_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + BLANK_LINE
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a plain or gzip file, decompressing lazily."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    try:
        while header_block := _read_header_block(stream):
            fields = parse_headers(header_block)
            length = parse_int64(fields.get("content-length"))
            if (
                not header_block.startswith(b"WARC/")
                or length is None
                or not 0 <= length <= MAX_BLOCK_BYTES
            ):
                raise WarcFormatError("unreadable")
            block = stream.read(length)
            if len(block) < length or stream.read(len(BLANK_LINE)) != BLANK_LINE:
                raise WarcFormatError("unreadable")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcFormatError("unreadable") from error


def parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and abs(2 * int(text) + 1) < 1 << 64
        else None
    )


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding. Chunk extensions and trailer fields are skipped."""
    chunks, offset = [], 0
    while header := CHUNK_HEADER_PATTERN.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if body[end : end + len(LINE_END)] != LINE_END:
            break
        chunks.append(body[header.end() : end])
        offset = end + len(LINE_END)
    raise WarcFormatError("bad_chunks")


def _read_header_block(stream: BinaryIO) -> bytes:
    lines = []
    while line := stream.readline():
        if line != LINE_END:
            lines.append(line)
        elif lines:
            break
    return b"".join(lines)
