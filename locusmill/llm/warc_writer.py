"""Write pages as WARC archives, deduplicating large payloads and segmenting long records."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.llm.columns import text_or_empty
from locusmill.llm.warc_format import format_headers, format_record, encode_chunked
from locusmill.llm.workers import iter_text_slices
from locusmill.runtime.arrow import map_batches
from locusmill.runtime.files import published
from locusmill.runtime.joins import join_lookup
from locusmill.runtime.scratch import materialize_with_count

# The standard profile URI for a revisit whose payload is identical to an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTML_CONTENT_TYPE = "text/html; charset=utf-8"
# A gzip member ends with its uncompressed length, whose last byte is zero below this size.
MAX_RECORD_BYTES = 1 << 24


@dataclass(frozen=True)
class ArchiveLayout:
    # Payloads of at least this size are deduplicated.
    min_revisit_bytes: int = 1000
    # Maximum sizes of an HTTP chunk and of a record's block. Longer blocks are split into continuation records.
    chunk_bytes: int = 8 << 10
    segment_bytes: int = 16 << 10
    # Together with segment_bytes, this bounds the size of the file that a reader task must hold in memory.
    records_per_file: int = 8192
    compression_level: int = 1


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per row to ``.warc.gz`` files in a new ``folder``, which appears only once it is complete.

    Among pages with the same large payload, the one with the largest integer id is written as a response and the
    rest as revisits. Smaller payloads are always responses. Deduplication aggregates only digests and salts hot keys.

    Null html becomes an empty payload, and payloads are never truncated. A null URL is omitted, and invalid URL
    characters are percent-encoded. A row without an id is never the target of a revisit. Duplicate rows produce
    duplicate records, empty input produces no records, and no other columns are read.
    """
    payload = F.col("payload")
    hashed_pages = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        F.col(url).cast("string").cast("binary").alias("url"),
        text_or_empty(html).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2(payload, 256)))
    by_digest = hashed_pages.where(
        F.length(payload) >= layout.min_revisit_bytes
    ).groupBy("digest")
    duplicates = (
        by_digest.agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    duplicates, n_duplicates = materialize_with_count(duplicates)
    joined = join_lookup(
        hashed_pages, duplicates, "digest", n_duplicates, "page_id", "left"
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def encode_members(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for rows in iter_text_slices(batch["payload"]):
                records = (
                    record
                    for page in batch[rows].to_pylist()
                    for record in _records(layout, date, **page)
                )
                yield {
                    "member": [
                        _gzip_line(record, layout.compression_level)
                        for record in records
                    ]
                }

    # Spark's text writer passes bytes through, commits each task's files exactly once and supports any file system.
    lines = map_batches(joined.drop("digest"), encode_members, "member binary").select(
        F.col("member").cast("string")
    )
    with published(pages.sparkSession, folder) as staging:
        writer = lines.write.option("maxRecordsPerFile", layout.records_per_file)
        writer.text(staging.location, compression="none", lineSep="\0")
        for name in staging.sizes():
            staging.child(name).rename(
                staging.child(name.removesuffix(".txt") + ".warc.gz")
            )


def _gzip_line(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member, minus the final zero byte that the writer adds as its line separator."""
    if len(record) >= MAX_RECORD_BYTES:
        raise ValueError(
            f"a record's fields and segment must be smaller than {MAX_RECORD_BYTES} bytes"
        )
    return zlib.compress(record, level, wbits=16 + zlib.MAX_WBITS)[:-1]


def _records(
    layout: ArchiveLayout,
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: int | None,
) -> Iterator[bytes]:
    digest = hashlib.sha1(payload).digest()
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, punctuation),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original not in (None, page_id):
        fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE}
        fields |= {
            "WARC-Refers-To": _record_id(original, digest),
            "Refers-To-Page-ID": original,
        }
        yield format_record(
            fields, _format_http_headers({"Content-Length": len(payload)})
        )
        return

    block = _format_http_headers({"Transfer-Encoding": "chunked"}) + encode_chunked(
        payload, layout.chunk_bytes
    )
    segments = [
        block[start : start + layout.segment_bytes]
        for start in range(0, len(block), layout.segment_bytes)
    ]
    yield format_record(
        fields | {"WARC-Segment-Number": 1 if segments[1:] else None}, segments[0]
    )
    for number, segment in enumerate(segments[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page_id, digest, number),
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if number == len(segments) else None
            ),
        }
        yield format_record(continuation_fields, segment)


def _format_http_headers(framing_headers: dict) -> bytes:
    return format_headers(
        "HTTP/1.1 200 OK", {"Content-Type": HTML_CONTENT_TYPE, **framing_headers}
    )


def _record_id(page_id: int | None, digest: bytes, segment_number: int = 1) -> str:
    """Build a deterministic id, so a revisit can reference its response and a retried task writes the same ids."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest.hex()}/{segment_number}')}>"
