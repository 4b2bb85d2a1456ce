"""Read and write web pages as WARC archives.

Payloads are deduplicated: repeat captures are stored as revisit records. Large responses are split into segments,
which may appear in any file and in any order. The reader groups segments by their origin record ID, sorts them by
segment number, validates the total length and then decodes the chunked transfer encoding.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.filesystem import FileSystem, glob_literal
from tripflow.llm.columns import sanitize_text
from tripflow.llm.tables import is_small, stored
from tripflow.llm.warc_records import (
    CorruptRecordError,
    format_record,
    format_response,
    parse_records,
    parse_response,
    format_response_headers,
)
from tripflow.operators.skew import skew_join
from tripflow.scratch import ScratchDir
from tripflow.sources import file_bytes, range_tasks
from tripflow.sources.files import normalize_listing

SEGMENT_BYTES = 32 << 10
# Maximum total size of the record blocks in one output file, before compression.
FILE_BYTES = 1 << 30
_MAX_SEGMENT_BYTES = 8 << 20
_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"

_SEGMENTS_SCHEMA = (
    "origin string, number int, total_length long, block binary, page_id long, url string, record_type string, "
    "stated_digest string, refers_to long, problem string"
)
_CAPTURES_SCHEMA = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, "
    "refers_to long, segments int, problem string"
)
# Each row is either a decoded capture or a segment awaiting reassembly.
_PARSED_SCHEMA = f"{_SEGMENTS_SCHEMA}, payload binary, payload_bytes long, payload_digest string, segments int"
_HEADER_COLUMNS = ("page_id", "url", "record_type", "stated_digest", "refers_to")


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write each row's `html` as a capture, with its `page_id` and `url`, to .warc.gz files in a new folder.

    Among duplicate payloads of at least `min_revisit_bytes`, the row with the smallest `page_id` becomes the response
    and the others become revisit records. Null IDs sort last and ties are broken by the hash of `url`; rows that match
    on all three columns produce identical records. Null HTML is written as an empty payload, and a null ID or URL is
    omitted from the record. Whitespace and control characters in URLs are percent-encoded. Long pages are split into
    segments of `segment_bytes`, never truncated. An empty DataFrame produces no records, and other columns are ignored.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES:
        raise ValueError(f"segment_bytes must be between 1 and {_MAX_SEGMENT_BYTES}")
    spark = pages.sparkSession
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        sanitize_text("html").cast("binary").alias("payload"),
    )
    hashed = payloads.withColumns(
        {"sha1": F.unhex(F.sha1("payload")), "url_hash": F.xxhash64("url")}
    )
    sort_key = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "url_hash")

    with ScratchDir(spark) as scratch:
        by_digest = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "sha1"
        )
        duplicates = by_digest.agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        ).where("copies > 1")
        originals = stored(duplicates.drop("copies"), scratch)
        if is_small(originals):
            joined = hashed.join(F.broadcast(originals), "sha1", "left")
        else:
            joined = skew_join(hashed, originals, ["sha1"], "left")
        original = F.when(F.col("first") != sort_key, F.col("first")).alias("original")
        records = joined.select(
            "page_id", "url", "url_hash", "payload", "sha1", original
        ).mapInArrow(
            lambda batches: _format_batches(batches, warc_date, segment_bytes),
            "record binary",
        )
        # Spark's text writer provides the commit protocol and file system support, but requires a line separator. A
        # gzip member under 16 MB ends in a zero byte, so we strip that byte and let the writer add it as the separator.
        writer = records.select(F.col("record").cast("string")).write
        writer.option("maxRecordsPerFile", FILE_BYTES // segment_bytes).text(
            folder, compression="none", lineSep="\0"
        )

    fs = FileSystem(spark, folder)
    for name in fs.names(folder):
        if name.endswith(".txt"):
            fs.rename(
                f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read a folder's .warc and .warc.gz files, returning one row per response or revisit record.

    Each row has `page_id`, `url`, `record_type`, `payload` (null for a revisit), `payload_bytes` and `payload_digest`
    (base32 SHA-1) of the full payload, `refers_to` (the original page of a revisit), the number of `segments`, and
    `problem`. `problem` is null unless segments are missing or conflict, or the total length, framing or digest is
    invalid, in which case the payload is null. A truncated archive yields its earlier records plus one error row.

    Each file is parsed once and the result is materialized in the shared folder, which takes much less space when
    `with_payloads` is false. Large files are streamed and decompressed by Spark, so a corrupt gzip stream in one of
    them fails the job instead of producing an error row.
    """
    output_schema = StructType.fromDDL(_CAPTURES_SCHEMA)
    parsed_schema = to_arrow_schema(StructType.fromDDL(_PARSED_SCHEMA))
    capture_schema = to_arrow_schema(output_schema)
    null_fields = dict.fromkeys(["block"] if with_payloads else ["block", "payload"])

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row if row["number"] else _decode_capture(row) | null_fields
            for row in _parse_segments(batches)
        )
        return _batch_rows(rows, parsed_schema, "block", "payload")

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_rows(
            (_decode_capture(record) | null_fields for record in _iter_rows(batches)),
            capture_schema,
            "payload",
        )

    with ScratchDir(spark) as scratch:
        chunk_dfs = _read_archive_chunks(spark, folder, scratch)
        parsed = stored(
            reduce(
                DataFrame.union,
                (df.mapInArrow(parse_partition, _PARSED_SCHEMA) for df in chunk_dfs),
            )
        )
    reassembled = reassemble_segments(
        parsed.where(F.col("block").isNotNull())
    ).mapInArrow(decode_partition, output_schema)
    return (
        parsed.where(F.col("block").isNull())
        .select(*output_schema.fieldNames())
        .unionByName(reassembled)
    )


def _read_archive_chunks(
    spark: SparkSession, folder: str, scratch: ScratchDir
) -> Iterator[DataFrame]:
    """Yield DataFrames of `file_name` and `content`, with each archive's chunks consecutive within one partition."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(glob_literal(folder))
    )
    is_large = F.col("size_bytes") > file_bytes.WHOLE_FILE_BYTES
    is_compressed = F.col("file_name").endswith(".gz")
    yield normalize_listing(listing, "content").where(~is_large).select(
        "file_name", "content"
    )

    large_files = normalize_listing(listing).where(is_large)
    if compressed_files := list(
        file_bytes.get_file_sizes(large_files.where(is_compressed))
    ):
        split_chunks = partial(
            range_tasks.cut_into_pieces, piece_bytes=file_bytes.PIECE_BYTES
        )
        yield file_bytes.read_lines(spark, compressed_files).mapInArrow(
            split_chunks, from_arrow_schema(range_tasks.PIECE_SCHEMA)
        )
    if large_files.where(~is_compressed).count():
        chunks = file_bytes.read_pieces(large_files.where(~is_compressed), scratch)
        yield chunks.repartition("file_name").sortWithinPartitions(
            "file_name", "offset"
        )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate the segments of each `origin` in `number` order, reporting validation errors in `problem`.

    Segments are deduplicated before the shuffle. Each record is emitted once per occurrence of its first segment.
    """
    is_first = F.col("number") == 1
    grouped = segments.groupBy("origin").agg(
        F.sort_array(F.collect_set(F.struct("number", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        F.count_if(is_first).alias("copies"),
        *(F.max(F.when(is_first, F.col(name))).alias(name) for name in _HEADER_COLUMNS),
    )
    block = F.array_join(F.col("parts.block").cast("array<string>"), "").cast("binary")
    in_sequence = F.col("parts.number") == F.sequence(F.lit(1), F.size("parts"))
    problem = (
        F.when(
            ~in_sequence | F.col("total_length").isNull(),
            "segments are missing or conflict",
        )
        .when(F.length(block) != F.col("total_length"), "the total length is wrong")
        .alias("problem")
    )
    exploded = grouped.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))
    )
    return exploded.select(
        *_HEADER_COLUMNS,
        block.alias("block"),
        F.size("parts").alias("segments"),
        problem,
    )


def _format_batches(
    batches: Iterator[pa.RecordBatch], warc_date: str, segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (
        {"record": record[:-1]}
        for page in _iter_rows(batches)
        for record in _format_page_records(page, warc_date, segment_bytes)
    )
    return _batch_rows(records, pa.schema({"record": pa.binary()}), "record")


def _format_page_records(
    page: dict, warc_date: str, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a page's revisit record, or its response record followed by any continuation records."""
    record_id = _record_id(page, page["sha1"])
    original = page["original"]
    url = page["url"] and re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
    )
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"], fields["WARC-Refers-To"] = _REVISIT_PROFILE, _record_id(
            original, page["sha1"]
        )
        fields["Refers-To-Page-ID"] = original["page_id"]
        yield format_record(
            fields, format_response_headers({"Content-Length": len(page["payload"])})
        )
        return
    block = format_response(page["payload"])
    offsets = range(0, len(block), segment_bytes)
    for number, offset in enumerate(offsets, 1):
        if number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page, page["sha1"], number),
                **common_fields,
            }
            fields["WARC-Segment-Origin-ID"] = record_id
            fields["WARC-Segment-Total-Length"] = (
                len(block) if number == len(offsets) else None
            )
        fields["WARC-Segment-Number"] = number if len(offsets) > 1 else None
        yield format_record(fields, block[offset : offset + segment_bytes])


def _record_id(page: dict, sha1: bytes, segment: int = 1) -> str:
    name = f"{page['page_id']} {page['url_hash']} {sha1.hex()} {segment}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _parse_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for file_name, chunks in groupby(_iter_rows(batches), itemgetter("file_name")):
        try:
            for fields, block in parse_records(map(itemgetter("content"), chunks)):
                if fields.get("warc-type") in ("response", "revisit", "continuation"):
                    yield {
                        "origin": fields.get("warc-segment-origin-id")
                        or fields.get("warc-record-id"),
                        "number": _parse_int_field(fields, "warc-segment-number"),
                        "total_length": _parse_int_field(
                            fields, "warc-segment-total-length"
                        ),
                        "block": block,
                        "page_id": _parse_int_field(fields, "page-id"),
                        "url": fields.get("warc-target-uri"),
                        "record_type": fields["warc-type"],
                        "stated_digest": fields.get("warc-payload-digest"),
                        "refers_to": _parse_int_field(fields, "refers-to-page-id"),
                    }
        except CorruptRecordError as error:
            yield {"number": None, "url": file_name, "problem": str(error)}


def _decode_capture(record: dict) -> dict:
    """Decode a complete record's block and validate the payload against the declared digest."""
    capture = {"segments": 1, **record}
    if record.get("problem"):
        return capture
    algorithm, _, declared_digest = (record["stated_digest"] or "").partition(":")
    is_revisit = record["record_type"] == "revisit"
    try:
        fields, payload = parse_response(record["block"], has_body=not is_revisit)
    except CorruptRecordError as error:
        return {**capture, "problem": str(error)}
    if is_revisit:
        return {
            **capture,
            "payload_bytes": _parse_int_field(fields, "content-length"),
            "payload_digest": declared_digest or None,
        }
    sha1 = hashlib.sha1(payload).digest()
    digest = base64.b32encode(sha1).decode()
    if algorithm.lower() == "sha1" and declared_digest.upper() not in (
        digest,
        sha1.hex().upper(),
    ):
        return {**capture, "problem": "the payload does not have its digest"}
    return {
        **capture,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    value = fields.get(name, "")
    return int(value) if re.fullmatch(r"-?[0-9]{1,19}", value) else None


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
        for offset in range(0, len(batch), rows_per_slice):
            yield from batch.slice(offset, rows_per_slice).to_pylist()


def _batch_rows(
    rows: Iterable[dict], schema: pa.Schema, *large_columns: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of bounded size, estimating each row's size from `large_columns`."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(len(row.get(name) or b"") for name in large_columns) + 256
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
