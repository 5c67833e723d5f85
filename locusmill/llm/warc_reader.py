"""Read WARC archives, reassembling segmented records and removing HTTP framing."""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from locusmill.llm.warc_format import (
    BLANK_LINE,
    WarcFormatError,
    decode_chunked,
    parse_headers,
    parse_records,
    parse_int64,
)
from locusmill.llm.workers import SLICE_BYTES
from locusmill.runtime.arrow import map_batches

RECORD_SCHEMA = (
    "file string, record_id string, record_type string, url string, page_id long, refers_to_record string, "
    "refers_to long, status string, payload binary, payload_bytes long, payload_digest string"
)
SEGMENT_SCHEMA = "origin string, number long, file string, fields string, block binary"
# Approximate size of a row, excluding its payload or block.
ROW_OVERHEAD_BYTES = 1000


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Return one ``RECORD_SCHEMA`` row per logical record in the plain or gzip archives at ``path``.

    A record's segments may be spread across files in any order. They are grouped by the first segment's id, sorted
    by number and validated against the total length; unsegmented records are not shuffled. A task loads one file at
    a time, and each file must be under 2 GiB.

    ``payload`` is the de-chunked body of an HTTP message, or the whole block for other content, and
    ``payload_digest`` is its SHA-1 in hex. A revisit has no payload, but reports its declared length and digest.
    ``page_id`` and ``refers_to`` are null unless ``write_warc`` wrote the record.

    Corrupt records are always reported and never fail the job. They have no payload, and instead of ``ok`` their
    ``status`` is ``missing_segment``, ``conflicting_segments``, ``wrong_length``, ``bad_chunks`` or ``wrong_digest``.
    A single ``unreadable`` row represents the remainder of a corrupt file. Duplicate records produce duplicate rows,
    continuations are deduplicated, and an empty file or folder produces no rows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    unsegmented = map_batches(
        files,
        lambda batches: _to_column_batches(
            _read_unsegmented_records(batches), "payload"
        ),
        RECORD_SCHEMA,
    )
    segments = map_batches(
        files,
        lambda batches: _to_column_batches(_read_segments(batches), "block"),
        SEGMENT_SCHEMA,
    )
    ordered = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", ascending=[True, False]
    )
    reassembled = map_batches(
        ordered,
        lambda batches: _to_column_batches(_reassemble_segments(batches), "payload"),
        RECORD_SCHEMA,
    )
    return unsegmented.unionByName(reassembled)


def _read_raw_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, dict, bytes | WarcFormatError]]:
    """Yield the file, header fields and block of each physical record. A parse error replaces the block."""
    for batch in batches:
        for file, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            try:
                yield from (
                    (file, fields, block)
                    for fields, block in parse_records(content.as_py())
                )
            except WarcFormatError as error:
                yield file, {}, error


def _is_segment(fields: dict) -> bool:
    return "warc-segment-number" in fields or fields.get("warc-type") == "continuation"


def _read_unsegmented_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        _record_to_row(file, fields, block)
        for file, fields, block in _read_raw_records(batches)
        if not _is_segment(fields)
    )


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for file, fields, block in _read_raw_records(batches):
        if _is_segment(fields):
            origin_id = fields.get(
                "warc-segment-origin-id", fields.get("warc-record-id")
            )
            number = parse_int64(fields.get("warc-segment-number")) or 0
            yield {
                "origin": origin_id,
                "number": number,
                "file": file,
                "fields": json.dumps(fields),
                "block": block,
            }


def _reassemble_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Reassemble records from segments sorted by origin, then by descending segment number.

    This order ensures that all continuations are buffered before any copy of the first segment is reached.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for origin_id, segments in groupby(rows, itemgetter("origin")):
        blocks = {}
        declared_length = None
        has_conflict = False
        for segment in segments:
            fields = json.loads(segment["fields"])
            has_conflict |= (
                blocks.setdefault(segment["number"], segment["block"])
                != segment["block"]
            )
            declared_length = fields.get("warc-segment-total-length", declared_length)
            if segment["number"] == 1:
                block = (
                    WarcFormatError("conflicting_segments")
                    if has_conflict
                    else _concat_blocks(blocks, declared_length)
                )
                yield _record_to_row(segment["file"], fields, block)
        if 1 not in blocks:
            yield _record_to_row(
                segment["file"],
                fields | {"warc-record-id": origin_id},
                WarcFormatError("missing_segment"),
            )


def _concat_blocks(
    blocks: dict[int, bytes], declared_length: str | None
) -> bytes | WarcFormatError:
    segment_numbers = range(1, len(blocks) + 1)
    if declared_length is None or any(
        number not in blocks for number in segment_numbers
    ):
        return WarcFormatError("missing_segment")
    block = b"".join(blocks[number] for number in segment_numbers)
    return (
        block
        if len(block) == parse_int64(declared_length)
        else WarcFormatError("wrong_length")
    )


def _record_to_row(file: str, fields: dict, block: bytes | WarcFormatError) -> dict:
    try:
        status, (payload, n_bytes, digest) = "ok", _extract_payload(fields, block)
    except WarcFormatError as error:
        status, payload, n_bytes, digest = str(error), None, None, None
    return {
        "file": file,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": parse_int64(fields.get("page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": parse_int64(fields.get("refers-to-page-id")),
        "status": status,
        "payload": payload,
        "payload_bytes": n_bytes,
        "payload_digest": digest,
    }


def _extract_payload(
    fields: dict, block: bytes | WarcFormatError
) -> tuple[bytes | None, int | None, str | None]:
    """Return a record's payload, payload length and digest."""
    if isinstance(block, WarcFormatError):
        raise block
    http_headers = {}
    payload = block
    declared_digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    if fields.get("content-type", "").lower().startswith("application/http"):
        header_block, _, payload = block.partition(BLANK_LINE)
        http_headers = parse_headers(header_block)
    if fields.get("warc-type") == "revisit":
        return None, parse_int64(http_headers.get("content-length")), declared_digest
    if http_headers.get("transfer-encoding", "").lower().endswith("chunked"):
        payload = decode_chunked(payload)
    digest = hashlib.sha1(payload).hexdigest()
    if declared_digest not in (None, digest):
        raise WarcFormatError("wrong_digest")
    return payload, len(payload), digest


def _parse_sha1_digest(header_value: str) -> str | None:
    """Convert a labelled Base32 or hex SHA-1 digest to lowercase hex. Return None for any other digest."""
    match = re.fullmatch(
        r"SHA1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", header_value.upper()
    )
    return match and (
        base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    )


def _to_column_batches(rows: Iterable[dict], binary_col: str) -> Iterator[dict]:
    """Group rows into columnar batches of bounded size, estimating each row's size from ``binary_col``."""
    rows = iter(rows)
    while batch := list(_take_batch(rows, binary_col)):
        yield {name: [row[name] for row in batch] for name in batch[0]}


def _take_batch(rows: Iterator[dict], binary_col: str) -> Iterator[dict]:
    n_bytes = 0
    while n_bytes < SLICE_BYTES and (row := next(rows, None)):
        n_bytes += ROW_OVERHEAD_BYTES + len(row[binary_col] or b"")
        yield row
