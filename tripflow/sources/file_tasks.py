"""Byte-level operations with no Spark built-in: unzipping archives and splitting CSV files into blocks.

They run in `mapInArrow` tasks and stream their data, so no member has to fit in memory. Each input row's `content` is
either a whole file or one piece of an archive split (identified by the `share` column); see `archive_shares`.
"""

import hashlib
import io
import re
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches one non-empty CSV record, in both Python and Java. A quote opens a quoted field only at the start of a field.
# The possessive groups never backtrack, so matching takes linear time on any input.
RECORD_PATTERN = r'(?:[^"\r\n]+|\r(?!\n)|(?<![^,\n])"(?:[^"]+|"")*+"?|")++'

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_COPY_BYTES = 1 << 20

MEMBER_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("load_month", pa.string()),
        ("readable", pa.bool_()),
        ("member", pa.string()),
        ("size_bytes", pa.int64()),
        ("sha256", pa.string()),
        ("is_trip_csv", pa.bool_()),
        ("landed_as", pa.string()),
        ("share", pa.int64()),
        ("place", pa.int32()),
        ("last_byte", pa.int32()),
    ]
)
# A split covers the members that start in [`share`, `share_end`), plus the archive's tail from offset `directory`.
SHARE_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("modified_at", pa.timestamp("us", "UTC")),
        *(
            (name, pa.int64())
            for name in ("file_size", "directory", "share", "share_end")
        ),
    ]
)
CHUNK_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("number", pa.int64()), ("chunk", pa.binary())]
)
BLOCK_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("records_before", pa.int64()), ("block", pa.binary())]
)
FINGERPRINT_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("size_bytes", pa.int64()), ("sha256", pa.string())]
)


def unzip(
    batches: Iterable[pa.RecordBatch], folder: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield member metadata for each archive. Given a `folder` such as "file:/raw/{month}", also extract trip files.

    An unreadable or empty archive or split yields one row with a null member.
    """

    def iter_member_rows() -> Iterator[dict]:
        for archive in _iter_archives(batches):
            metadata = {
                name: archive.get(name)
                for name in ("file_name", "modified_at", "load_month", "share")
            }
            members = _extract_archive(
                archive, folder and folder.replace("{month}", archive["load_month"])
            )
            yield from (
                {**metadata, "readable": members is not None, **member}
                for member in members or [{}]
            )

    return _to_record_batches(iter_member_rows(), MEMBER_SCHEMA)


def plan_shares(
    batches: Iterable[pa.RecordBatch], share_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Assign each archive's members to splits, given the archive's tail.

    If the central directory starts before that tail, yield a row with a null `share` and the offset to read from. An
    unreadable or empty archive gets one empty split, so that the split's task detects and reports it.
    """
    for archive in _iter_archives(batches):
        guard = _StorageErrorGuard()
        tail = _open(archive)
        split_starts = {}
        size, metadata = archive["file_size"], {
            name: archive[name] for name in SHARE_SCHEMA.names
        }
        with guard.despite_damage(), zipfile.ZipFile(
            _GuardedFile(guard, tail, size)
        ) as zip_file:
            # The central directory is copied to every split, so use larger splits when it is large.
            split_size = max(share_bytes, 4 * (size - zip_file.start_dir))
            for entry in _list_members(zip_file):
                split_starts.setdefault(
                    _member_offset(entry, size) // split_size,
                    _member_offset(entry, size),
                )
        if tail.first_missing is not None:
            yield pa.RecordBatch.from_pylist(
                [{**metadata, "directory": tail.first_missing}], SHARE_SCHEMA
            )
        else:
            bounds = (
                pairwise([*split_starts.values(), size + 1])
                if split_starts
                else [(0, 0)]
            )
            yield from _to_record_batches(
                (
                    {**metadata, "share": start, "share_end": end}
                    for start, end in bounds
                ),
                SHARE_SCHEMA,
            )


def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the `chosen` members of valid archives as chunks, each without its trailing `last_byte` separator."""
    for archive in _iter_archives(batches):
        with zipfile.ZipFile(_open(archive)) as zip_file:
            entries = _list_members(zip_file)
            for entry in (entries[index] for index in sorted(archive["chosen"])):
                name = _build_landed_name(archive["file_name"], entry.filename)
                with zip_file.open(entry) as source:
                    for chunk_index, chunk in enumerate(
                        _split_on_separator(source, bytes([archive["last_byte"]]))
                    ):
                        yield pa.record_batch(
                            [[name], [chunk_index], [chunk]], CHUNK_SCHEMA
                        )


def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the size and checksum of each file from its pieces, which must be in offset order."""
    for file_name, pieces in groupby(_iter_rows(batches), itemgetter("file_name")):
        digest, size = hashlib.sha256(), 0
        for piece in pieces:
            digest.update(piece["content"])
            size += len(piece["content"])
        yield pa.record_batch(
            [[file_name], [size], [digest.hexdigest()]], FINGERPRINT_SCHEMA
        )


def cut_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split CSV files into blocks at record boundaries, each with the number of preceding records in its file."""
    rows, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        with _open(file) as stream:
            for records_before, block in split_into_blocks(stream, block_bytes):
                rows.append(
                    {
                        "file_name": file["file_name"],
                        "records_before": records_before,
                        "block": block,
                    }
                )
                buffered_bytes += len(block)
                if buffered_bytes >= block_bytes:
                    yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)


def split_into_blocks(
    stream: BinaryIO, block_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield `(records_before, block)` pairs for one file. A small file is yielded as one block without being parsed."""
    record_regex = re.compile(RECORD_PATTERN.encode())
    records_before = 0
    buffer = stream.read(len(BYTE_ORDER_MARK) + block_bytes).removeprefix(
        BYTE_ORDER_MARK
    )
    while chunk := stream.read(max(block_bytes, len(buffer) // 2)):
        starts = [match.start() for match in record_regex.finditer(buffer)]
        if (
            len(starts) > 1
        ):  # The last record may be incomplete, so carry it over to the next block.
            yield records_before, buffer[: starts[-1]]
            records_before += len(starts) - 1
            buffer = buffer[starts[-1] :]
        buffer += chunk
    yield records_before, buffer


class _StorageErrorGuard:
    """Distinguishes storage errors from corruption by where they are raised, since decoders can raise any exception.

    A storage error must fail the task, so that Spark retries it instead of rejecting a valid archive. The error is
    recorded because zipfile converts some of them into its own exceptions.
    """

    def __init__(self):
        self.failure: Exception | None = None

    def call(self, operation: Callable, *args):
        try:
            return operation(*args)
        except Exception as error:
            self.failure = error
            raise

    @contextmanager
    def despite_damage(self) -> Iterator[None]:
        """Suppress errors caused by a corrupt archive, but propagate storage and memory errors."""
        try:
            yield
        except MemoryError:
            raise
        except Exception:
            pass
        if self.failure:
            raise self.failure


class _GuardedFile:
    """File wrapper that routes all I/O through a `_StorageErrorGuard`. An out-of-bounds seek counts as corruption."""

    def __init__(self, guard: _StorageErrorGuard, file: BinaryIO, size: int = 0):
        self._storage = guard
        self._file = file
        self._size = size

    def read(self, size: int = -1) -> bytes:
        remaining = self._size - self.tell()
        return self._storage.call(
            self._file.read, remaining if size < 0 else min(size, remaining)
        )

    def write(self, data: bytes) -> int:
        return self._storage.call(self._file.write, data)

    def tell(self) -> int:
        return self._storage.call(self._file.tell)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self.tell(), self._size)[whence]
        if not 0 <= position <= self._size:
            raise OSError("the archive points outside itself")
        return self._storage.call(self._file.seek, position)

    def seekable(self) -> bool:
        return True


class _PartialArchiveFile(io.RawIOBase):
    """File-like view of part of an archive. The tail comes first and is buffered; the other pieces are streamed once.

    Reading anywhere else returns no bytes, as in a truncated file, and records the first such offset in `first_missing`.
    """

    def __init__(self, size: int, pieces: Iterator[tuple[int, bytes]]):
        self.first_missing: int | None = None
        self._size = size
        self._position = 0
        self._pieces = pieces
        self._passing = (0, b"")
        tail_parts = []
        for offset, content in pieces:
            tail_parts.append(content)
            if offset + len(content) == size:
                break
        self._end = (size - sum(map(len, tail_parts)), b"".join(tail_parts))

    def read(self, size: int = -1) -> bytes:
        parts = []
        stop = self._size if size < 0 else min(self._position + size, self._size)
        while self._position < stop:
            offset, content = self._piece_at(self._position)
            if offset > self._position:
                self.first_missing = (
                    self._position if self.first_missing is None else self.first_missing
                )
                break
            parts.append(content[self._position - offset : stop - offset])
            self._position += len(parts[-1])
        return b"".join(parts)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self._position, self._size)[whence]) < 0:
            raise OSError("the archive points outside itself")
        self._position = position
        return position

    def seekable(self) -> bool:
        return True

    def _piece_at(self, position: int) -> tuple[int, bytes]:
        """Return the first available piece that ends after `position`."""
        if position >= self._end[0]:
            return self._end
        while self._passing[0] + len(self._passing[1]) <= position:
            self._passing = next(self._pieces, self._end)
        return self._passing


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, size: int = 4_096
) -> Iterator[pa.RecordBatch]:
    for _, indexed_rows in groupby(enumerate(rows), lambda pair: pair[0] // size):
        yield pa.RecordBatch.from_pylist([row for _, row in indexed_rows], schema)


def _iter_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield whole-archive rows unchanged, and each split's first row with a `pieces` iterator over all its rows."""
    for _, rows in groupby(
        _iter_rows(batches), lambda row: (row["file_name"], row.get("share"))
    ):
        first_row = next(rows)
        if "offset" in first_row:
            yield {
                **first_row,
                "pieces": map(
                    itemgetter("offset", "content"), chain([first_row], rows)
                ),
            }
        else:
            yield from chain([first_row], rows)


def _extract_archive(archive: dict, folder: str | None) -> list[dict] | None:
    """Return the archive's members, or None if any part is corrupt. Files are committed only for a valid archive."""
    guard, members = _StorageErrorGuard(), None
    landing = _Landing(folder, guard) if folder else None
    with _open(archive) as stream, guard.despite_damage():
        members = list(
            _members(
                archive,
                _GuardedFile(guard, stream, stream.seek(0, io.SEEK_END)),
                landing,
            )
        )
    if landing and members is None:
        landing.abandon()
    elif landing:
        landing.complete()
    return members


def _members(
    archive: dict, stream: _GuardedFile, landing: "_Landing | None"
) -> Iterator[dict]:
    with zipfile.ZipFile(stream) as zip_file:
        for index, entry in enumerate(_list_members(zip_file)):
            if "pieces" in archive and not _is_in_split(entry, archive):
                continue
            is_trip_csv = _is_trip_member(archive["load_month"], entry.filename)
            landed_as = (
                _build_landed_name(archive["file_name"], entry.filename)
                if is_trip_csv
                else None
            )
            output_context = (
                landing.create(landed_as) if landing and landed_as else nullcontext()
            )
            with zip_file.open(entry) as source, output_context as target:
                stats = _copy_and_hash(source, target)
            yield {
                "member": entry.filename,
                "place": index,
                "is_trip_csv": is_trip_csv,
                "landed_as": landed_as,
                **stats,
            }


def _list_members(zip_file: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """List non-directory members in offset order, deduplicated by name and keeping the last entry."""
    entries_by_name = {
        entry.filename: entry
        for entry in zip_file.infolist()
        if not entry.filename.endswith("/")
    }
    return sorted(entries_by_name.values(), key=lambda entry: entry.header_offset)


def _is_in_split(entry: zipfile.ZipInfo, share: dict) -> bool:
    return (
        share["share"] <= _member_offset(entry, share["file_size"]) < share["share_end"]
    )


def _member_offset(entry: zipfile.ZipInfo, size: int) -> int:
    """Return a member's start offset, clamped so it falls in a split even if the central directory is corrupt."""
    return min(max(entry.header_offset, 0), size)


def _is_trip_member(month: str | None, name: str) -> bool:
    return (
        bool(month)
        and "/" not in name
        and name.startswith(month.replace("-", ""))
        and name.endswith(".csv")
    )


def _build_landed_name(file_name: str, member: str) -> str:
    """Build the output name from YYYYMM and hashes of the archive and member names, preventing path traversal."""
    archive_digest, member_digest = (
        hashlib.sha256(name.encode()).hexdigest()[:32] for name in (file_name, member)
    )
    return f"{file_name[:6]}-{archive_digest}-{member_digest}.csv"


def _copy_and_hash(source: BinaryIO, target: BinaryIO | None) -> dict:
    digest = hashlib.sha256()
    size = 0
    last_byte = None
    while chunk := source.read(_COPY_BYTES):
        digest.update(chunk)
        size, last_byte = size + len(chunk), chunk[-1]
        if target is not None:
            target.write(chunk)
    return {"size_bytes": size, "sha256": digest.hexdigest(), "last_byte": last_byte}


def _split_on_separator(source: BinaryIO, separator: bytes) -> Iterator[bytes]:
    """Yield chunks that reproduce `source` when `separator` is appended to each. `source` must end with `separator`."""
    buffer = []
    while data := source.read(_COPY_BYTES):
        before, found, after = data.rpartition(separator)
        if found:
            yield b"".join([*buffer, before])
            buffer = []
        buffer.append(after)


class _Landing:
    """Stages an archive's files on a mounted disk under hidden names until all are complete. Retries are idempotent."""

    def __init__(self, folder: str, guard: _StorageErrorGuard):
        self._storage = guard
        self._files = fs.LocalFileSystem()
        self._folder = "/" + folder.removeprefix("file:").lstrip("/")
        self._files.create_dir(self._folder)
        self._partial = {}

    @contextmanager
    def create(self, name: str) -> Iterator[_GuardedFile]:
        self._partial[name] = f"{self._folder}/_{uuid4().hex}.part"
        stream = self._storage.call(
            self._files.open_output_stream, self._partial[name], None
        )
        try:
            yield _GuardedFile(self._storage, stream)
        finally:
            self._storage.call(stream.close)

    def complete(self) -> None:
        for name, temp_path in self._partial.items():
            self._files.move(temp_path, f"{self._folder}/{name}")

    def abandon(self) -> None:
        for temp_path in self._partial.values():
            self._files.delete_file(temp_path)


def _open(file: dict) -> BinaryIO:
    return (
        _PartialArchiveFile(file["file_size"], file["pieces"])
        if "pieces" in file
        else io.BytesIO(file["content"])
    )
