import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from locusmill.llm.warc_format import format_record, decode_chunked, encode_chunked
from locusmill.llm.warc_reader import read_warc
from locusmill.llm.warc_writer import ArchiveLayout, write_warc
from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS + b"3;note=x\r\nabc\r\nA\r\n0123\r\n6789\r\n0\r\nTrailer: y\r\n\r\n"
)


def make_response_record(name, block, **fields):
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    return format_record(default_fields | fields, block)


def make_segmented_records(name, message=CHUNKED_RESPONSE, total=len(CHUNKED_RESPONSE)):
    """Split a message into 11 segments so that numeric and lexicographic segment order differ."""
    blocks = [*(message[start : start + 8] for start in range(0, 80, 8)), message[80:]]
    records = [make_response_record(name, blocks[0], **{"WARC-Segment-Number": 1})]
    for segment_number, block in enumerate(blocks[1:], 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": name,
            "WARC-Segment-Number": segment_number,
        }
        records.append(
            format_record(
                fields
                | {
                    "WARC-Segment-Total-Length": total if segment_number == 11 else None
                },
                block,
            )
        )
    return records


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert decode_chunked(encode_chunked(payload, chunk_size)) == payload


def test_segmented_pages_round_trip_across_multiple_files(any_spark, tmp_path):
    framing_text = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40
    pages = [
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        *9 * [framing_text],
        *3 * ["é" * 500],
        *3 * ["x" * 999],
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(pages, -3)
    ]
    rows += [
        (None, None, framing_text),
        (None, None, "y" * 3000),
        *2 * [(2**63 - 1, None, "z" * 3000)],
    ]
    layout = ArchiveLayout(chunk_bytes=300, segment_bytes=700, records_per_file=100)
    write_warc(
        with_conflicting_columns(create_df(any_spark, rows, PAGE_SCHEMA), "payload"),
        f"{tmp_path}/crawl",
        layout,
    )

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        latest_id = max(
            (
                other_id
                for other_id, _, other_html in rows
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 1000 and latest_id != page_id
        record_fields = (
            ("revisit", latest_id, None) if is_revisit else ("response", None, payload)
        )
        return (
            page_id,
            url,
            "ok",
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *record_fields,
        )

    columns = (
        "page_id",
        "url",
        "status",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    records = read_warc(any_spark, f"{tmp_path}/crawl").collect()
    assert sort_rows(
        tuple(row[name] for name in columns) for row in records
    ) == sort_rows(build_expected_row(*row) for row in rows)
    page_id_by_record_id = {row.record_id: row.page_id for row in records}
    assert all(
        page_id_by_record_id.get(row.refers_to_record) == row.refers_to
        for row in records
    )


def test_files_are_standard_gzip_archives(spark, tmp_path):
    pages_df = create_df(
        spark, [(1, "http://example.org/é\r\nWARC-Type: x", "hi")], PAGE_SCHEMA
    )
    write_warc(
        pages_df, f"{tmp_path}/crawl", captured_at=datetime(2024, 5, 6, tzinfo=UTC)
    )
    (archive,) = tmp_path.glob("crawl/part-*.warc.gz")
    header, _, body = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block += b"2\r\nhi\r\n0\r\n\r\n"
    assert (
        header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and body == block + b"\r\n\r\n"
    )
    assert set(header.decode().split("\r\n")) >= {
        "WARC-Date: 2024-05-06T00:00:00Z",
        "WARC-Target-URI: http://example.org/%C3%A9%0D%0AWARC-Type:%20x",
        f"Content-Length: {len(block)}",
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/crawl")


def test_reports_corruption_per_record(spark, tmp_path):
    # These records are intentionally corrupted.
    records = (
        make_segmented_records("shuffled")[::-1]
        + make_segmented_records("shuffled")[3:5]
    )
    records += (
        make_segmented_records("headless")[1:]
        + make_segmented_records("cut")[:-1]
        + make_segmented_records("gap")[:4]
        + make_segmented_records("gap")[5:]
    )
    records += (
        make_segmented_records("length", total=5)
        + make_segmented_records("conflict")
        + make_segmented_records("conflict", CHUNKED_RESPONSE.upper())[3:4]
    )
    records += [
        make_response_record("whole", CHUNKED_RESPONSE),
        make_response_record("chunks", CHUNKED_HEADERS + b"5\r\nabc\r\n0\r\n\r\n"),
    ]
    records += [
        make_response_record(
            "digest", CHUNKED_RESPONSE, **{"WARC-Payload-Digest": f"sha1:{40 * '0'}"}
        )
    ]
    metadata_record = format_record(
        {"WARC-Type": "metadata", "WARC-Record-ID": "note"}, b"a: b"
    )
    (tmp_path / "even.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "odd.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    (tmp_path / "short.warc").write_bytes(metadata_record + metadata_record[:-6])
    (tmp_path / "short.warc.gz").write_bytes(gzip.compress(metadata_record)[:30])
    (tmp_path / "other.txt").write_bytes(b"not an archive")
    (tmp_path / "empty.warc").touch()

    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "record_id", "status", "payload"
    ) == sort_rows(
        [
            *(
                (record_id, "ok", b"abc0123\r\n6789")
                for record_id in ("shuffled", "whole")
            ),
            *(
                (record_id, "missing_segment", None)
                for record_id in ("headless", "cut", "gap")
            ),
            ("length", "wrong_length", None),
            ("conflict", "conflicting_segments", None),
            ("chunks", "bad_chunks", None),
            ("digest", "wrong_digest", None),
            ("note", "ok", b"a: b"),
            *3 * [(None, "unreadable", None)],
        ]
    )


def test_handles_empty_input(spark, tmp_path):
    write_warc(create_df(spark, [], PAGE_SCHEMA), f"{tmp_path}/crawl")
    assert read_warc(spark, f"{tmp_path}/crawl").collect() == []
