import base64
import gzip
import hashlib
import random

import pytest

from tests.llm.support import random_text
from tests.support import assert_same_rows, read_rows
from tripflow.llm import jobs, tables, warc
from tripflow.llm.warc import read_warc, write_warc
from tripflow.llm.warc_records import (
    CorruptRecordError,
    format_record,
    format_response,
    parse_records,
    parse_response,
)
from tripflow.sources import file_bytes

LONG_TEXT = random_text("long", 8_000)
# A payload that mimics HTTP chunk and WARC record framing.
WARC_LIKE_PAYLOAD = "é\0\r\n0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def pages(spark, rows):
    schema = "page_id long, url string, html string, payload string, first string"
    return spark.createDataFrame([(*row, "a", "b") for row in rows], schema).coalesce(3)


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def read_warc_columns(spark, folder, *columns):
    return read_warc(spark, str(folder)).select(*columns)


@pytest.mark.parametrize("broadcast_rows", [0, tables.BROADCAST_ROWS])
def test_round_trip_stores_duplicates_as_revisits_of_min_page_id(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    responses = [
        *[(1, "u", LONG_TEXT)] * 2,
        (2, None, ""),
        (3, "u", WARC_LIKE_PAYLOAD),
        (None, "u", "alone"),
        (3, "v", "other"),
    ]
    revisits = [(9, "u", LONG_TEXT, 1), (None, "v", LONG_TEXT, 1), (4, "u", None, 2)]
    write_warc(
        pages(spark, responses + [row[:3] for row in revisits]),
        f"{tmp_path}/warc",
        segment_bytes=1_000,
    )
    expected = [
        (*row, "response", html.encode(), len(html.encode()), digest(html), None)
        for *row, html in responses
    ]
    expected += [
        (*row[:2], "revisit", None, len(row[2] or ""), digest(row[2] or ""), row[3])
        for row in revisits
    ]
    actual_df = read_warc(spark, f"{tmp_path}/warc")
    assert_same_rows(
        actual_df.filter("problem IS NULL").drop("segments", "problem"), expected
    )
    assert actual_df.filter("segments > 50").count() == 2 and actual_df.count() == len(
        expected
    )


def test_writes_standard_gzipped_warc_files(spark, tmp_path):
    rows = [(1, "http://a.example/x y\r\nForged: 1", "tiny"), (2, "u", "tiny")]
    write_warc(pages(spark, rows), f"{tmp_path}/warc", min_revisit_bytes=5)
    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "warc").glob("*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 2
    assert b"WARC-Target-URI: http://a.example/x%20y%0D%0AForged:%201\r\n" in content
    assert content.endswith(b"4\r\ntiny\r\n0\r\n\r\n\r\n\r\n")


def build_segmented_records(
    page_id: int, block: bytes, total_length: int | None = None
) -> list[bytes]:
    origin_id = f"<urn:test:{page_id}>"
    segment_size = len(block) // 3
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Page-ID": page_id,
        "WARC-Segment-Number": 1,
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": origin_id,
    }
    last_headers = {
        **continuation_headers,
        "WARC-Segment-Number": 3,
        "WARC-Segment-Total-Length": total_length or len(block),
    }
    return [
        format_record(
            {**first_headers, "WARC-Payload-Digest": f"sha1:{digest(LONG_TEXT)}"},
            block[:segment_size],
        ),
        format_record(
            {**continuation_headers, "WARC-Segment-Number": 2},
            block[segment_size : 2 * segment_size],
        ),
        format_record(last_headers, block[2 * segment_size :]),
    ]


@pytest.mark.parametrize("whole_file_bytes", [0, file_bytes.WHOLE_FILE_BYTES])
def test_reassembles_segments_across_files_and_reports_errors(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(file_bytes, "WHOLE_FILE_BYTES", whole_file_bytes)
    monkeypatch.setattr(file_bytes, "PIECE_BYTES", 5_000)
    # These records are intentionally corrupted.
    block = format_response(LONG_TEXT.encode())
    records = [
        *build_segmented_records(1, block),
        build_segmented_records(1, block)[1],
        *build_segmented_records(2, block)[::2],
        *build_segmented_records(3, block)[:2],
    ]
    records += [
        *build_segmented_records(4, block, len(block) + 1),
        *build_segmented_records(5, format_response(b"else")),
        *build_segmented_records(6, block)[1:],
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "0.warc.gz").write_bytes(b"".join(records[0::2]))
    truncated_record = b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"
    (tmp_path / "1.warc").write_bytes(
        gzip.decompress(b"".join(records[1::2])) + truncated_record
    )
    missing_segments_error = "segments are missing or conflict"
    expected = [
        (1, len(LONG_TEXT), None),
        (2, None, missing_segments_error),
        (3, None, missing_segments_error),
        (None, None, missing_segments_error),
        (4, None, "the total length is wrong"),
        (5, None, "the payload does not have its digest"),
        (None, None, "unreadable archive: it is cut short"),
    ]
    assert_same_rows(
        read_warc_columns(spark, tmp_path, "page_id", "payload_bytes", "problem"),
        expected,
    )


def test_chunked_encoding_supports_extensions_and_trailers():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    assert (
        parse_response(
            headers + b"A;x=1\r\n0123456789\r\n1\r\n!\r\n0\r\nExpires: never\r\n\r\n"
        )[1]
        == b"0123456789!"
    )
    for malformed_body in (
        b"5\r\nabc",
        b"1\r\nabc\r\n0\r\n\r\n",
        b"1\r\na\r\n",
        b"zz\r\n",
        b"-1\r\n",
    ):
        with pytest.raises(CorruptRecordError):
            parse_response(headers + malformed_body)


def test_single_byte_corruption_only_raises_corrupt_record_error():
    archive = format_record({"WARC-Type": "response"}, format_response(b"payload"))
    for offset in range(len(archive)):
        try:
            list(
                parse_records(
                    archive[:offset]
                    + bytes([archive[offset] ^ 0x55])
                    + archive[offset + 1 :]
                )
            )
        except CorruptRecordError:
            continue


def test_archived_pages_matches_reference_on_full_table_with_large_page(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "FILE_BYTES", 2 << 20)
    rows = [
        (row["page_id"], row["url"], row["html"])
        for row in read_rows(sample_dir, "pages")
    ]
    rows.append((-1, "u", LONG_TEXT * 200))
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    min_id_by_html = {html: page_id for page_id, _, html in sorted(rows, reverse=True)}
    expected = []
    for page_id, _, html in rows:
        record = (
            ("response", None)
            if min_id_by_html[html] == page_id
            else ("revisit", min_id_by_html[html])
        )
        expected.append((page_id, len(html.encode()), digest(html), *record, None))
    assert_same_rows(
        jobs.archived_pages(spark, str(tmp_path)).drop("segments"), expected
    )


def test_empty_table_produces_no_records(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(jobs.archived_pages(spark, str(tmp_path)), [])
