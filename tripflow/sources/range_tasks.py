"""Executor-side processing of the byte ranges into which Spark's text source splits a large file.

A range contains the lines that start within it. The input has one row per line, in file order, with the `file_name`,
`file_size` and `start` of its range and the `line` itself, terminated by a line feed.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tripflow.sources.file_tasks import RECORD_PATTERN

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORD_REGEX = re.compile(RECORD_PATTERN.encode())
_RANGE_FIELDS = [
    ("file_name", pa.string()),
    ("file_size", pa.int64()),
    ("start", pa.int64()),
]

PIECE_SCHEMA = pa.schema(
    [
        *_RANGE_FIELDS,
        ("within", pa.int64()),
        ("length", pa.int64()),
        ("content", pa.binary()),
    ]
)
# Each list has two entries: one assuming the range starts outside quotes, and one assuming it starts inside them.
RANGE_STATS_SCHEMA = pa.schema(
    [
        *_RANGE_FIELDS,
        ("length", pa.int64()),
        ("ends_quoted", pa.list_(pa.int32())),
        ("records", pa.list_(pa.int64())),
    ]
)
# A block with a non-null `fragment` is part of a record that spans multiple ranges.
BLOCK_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("records_before", pa.int64()),
        ("fragment", pa.int64()),
        ("block", pa.binary()),
    ]
)


class RangeContext(NamedTuple):
    """Parsing context for a CSV range, derived from the file's other ranges: boundary state and record offset."""

    length: int
    starts_quoted: bool
    is_continued: bool
    records_before: int


def cut_into_pieces(
    batches: Iterable[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each range into pieces of at most `piece_bytes`. `within` is the piece's byte offset in the range."""
    for range_key, chunks in _iter_ranges(batches, piece_bytes):
        chunk_offset = 0
        for chunk in chunks:
            for piece_offset in range(0, len(chunk), piece_bytes):
                piece = chunk[piece_offset : piece_offset + piece_bytes]
                yield _single_row_batch(
                    PIECE_SCHEMA,
                    *range_key,
                    chunk_offset + piece_offset,
                    len(piece),
                    piece,
                )
            chunk_offset += len(chunk)


def survey_csv(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Compute each range's final quote state and the number of records starting in it, for both initial states."""
    for range_key, chunks in _iter_ranges(batches, block_bytes):
        length, quote_states, record_counts = 0, [0, 1], [0, 0]
        for chunk in chunks:
            scans = {state: _Scan.of(chunk, bool(state)) for state in set(quote_states)}
            record_counts = [
                count + scans[state].records
                for count, state in zip(record_counts, quote_states)
            ]
            quote_states = [int(scans[state].is_open) for state in quote_states]
            length += len(chunk)
        yield _single_row_batch(
            RANGE_STATS_SCHEMA, *range_key, length, quote_states, record_counts
        )


def cut_csv(
    batches: Iterable[pa.RecordBatch],
    places: Mapping[tuple[str, int], RangeContext],
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Split each range into blocks of complete records and fragments of records that cross range boundaries."""
    for (file_name, _, start), chunks in _iter_ranges(batches, block_bytes):
        if (context := places.get((file_name, start))) is None:
            raise RuntimeError(
                f"{file_name} has changed, or is split differently, since it was surveyed"
            )
        for records_before, is_fragment, block in _iter_blocks(
            _read_exactly(chunks, context.length, file_name), context
        ):
            yield _single_row_batch(
                BLOCK_SCHEMA,
                file_name,
                records_before,
                start if is_fragment else None,
                block,
            )


class _Scan(NamedTuple):
    """Record boundaries in a chunk: a carried-over record ends at `head`, and an incomplete one starts at `tail`."""

    head: int
    tail: int
    records: int
    is_open: bool

    @classmethod
    def of(cls, chunk: bytes, starts_quoted: bool) -> "_Scan":
        head = _RECORD_REGEX.match(b'"' + chunk).end() - 1 if starts_quoted else 0
        record_count, last_match = 0, None
        for last_match in _RECORD_REGEX.finditer(chunk, head):
            record_count += 1
        tail = (
            last_match.start()
            if last_match and last_match.end() == len(chunk)
            else len(chunk)
        )
        return cls(
            head,
            tail,
            record_count,
            tail < len(chunk) or (starts_quoted and head == len(chunk)),
        )


def _iter_blocks(
    chunks: Iterable[bytes], context: RangeContext
) -> Iterator[tuple[int, bool, bytes]]:
    record_count, buffer = context.records_before, []
    is_open = from_prior_range = context.starts_quoted
    for chunk in chunks:
        scan = _Scan.of(chunk, is_open)
        if is_open:
            buffer.append(chunk[: scan.head])
            if scan.head == len(chunk):
                continue
            yield record_count - 1, from_prior_range, b"".join(buffer)
        yield record_count, False, chunk[scan.head : scan.tail]
        record_count = record_count + scan.records
        buffer = [chunk[scan.tail :]]
        is_open = scan.is_open
        from_prior_range = False
    if is_open:
        yield record_count - 1, from_prior_range or context.is_continued, b"".join(
            buffer
        )


def _read_exactly(
    chunks: Iterable[bytes], length: int, file_name: str
) -> Iterator[bytes]:
    """Yield exactly `length` bytes. Tolerate one extra input byte: the line feed added to an unterminated last line."""
    for chunk in chunks:
        yield chunk[: max(length, 0)]
        length -= len(chunk)
    if length not in (0, -1):
        raise RuntimeError(
            f"{file_name} has changed, or is split differently, since it was surveyed"
        )


def _iter_ranges(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Yield each range's key and its content as line-aligned chunks of about `chunk_bytes` bytes."""
    chunks = (
        chunk for batch in batches for chunk in _iter_line_chunks(batch, chunk_bytes)
    )
    return (
        (range_key, map(itemgetter(1), group))
        for range_key, group in groupby(chunks, itemgetter(0))
    )


def _iter_line_chunks(
    batch: pa.RecordBatch, chunk_bytes: int
) -> Iterator[tuple[tuple, bytes]]:
    """Yield (range key, chunk) pairs. Arrow stores a batch's lines contiguously, so each chunk is a single slice."""
    lines = batch["line"].cast(pa.large_binary())
    file_names = batch["file_name"]
    _, offsets, data = lines.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        lines.offset : lines.offset + len(lines) + 1
    ]
    is_new_file = pc.not_equal(file_names[1:], file_names[:-1]).to_numpy(
        zero_copy_only=False
    )
    is_boundary = (
        is_new_file
        | (np.diff(batch["start"].to_numpy()) != 0)
        | (np.diff(bounds[:-1] // chunk_bytes) != 0)
    )
    for start_row, end_row in pairwise(
        [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
    ):
        range_key = tuple(batch[name][start_row].as_py() for name, _ in _RANGE_FIELDS)
        yield range_key, data[bounds[start_row] : bounds[end_row]].to_pybytes()


def _single_row_batch(schema: pa.Schema, *values: object) -> pa.RecordBatch:
    return pa.record_batch([[value] for value in values], schema)
