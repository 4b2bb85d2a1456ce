"""Single-machine reference implementations of the file-based jobs, using the standard library's csv and zipfile."""

import csv
import hashlib
import io
import re
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime

from tripflow.schema import TRIP_COLUMNS

TIMES, NUMBERS = (2, 3), (8, 9, 10, 11)


def parse_csv_records(text: str) -> list[list[str]]:
    return [
        fields
        for fields in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if fields
    ][1:]


def time_of(text: str) -> datetime | None:
    if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text):
        try:
            return datetime.strptime(
                text, "%Y-%m-%d %H:%M:%S" + (".%f" if "." in text else "")
            ).replace(tzinfo=UTC)
        except ValueError:
            return None
    return None


def number_of(text: str) -> float | None:
    return (
        float(text) if re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", text) else None
    )


def typed(fields: list[str]) -> tuple:
    padded = (fields + [""] * len(TRIP_COLUMNS))[: len(TRIP_COLUMNS)]
    parsers = {**dict.fromkeys(TIMES, time_of), **dict.fromkeys(NUMBERS, number_of)}
    return tuple(
        parsers.get(index, str)(text) if text else None
        for index, text in enumerate(padded)
    )


def faults(fields: list[str]) -> list[str]:
    invalid = {
        index
        for index, (text, value) in enumerate(zip(fields, typed(fields)))
        if text and value is None
    }
    checks = {
        "too_many_fields": len(fields) > 13,
        "bad_time": invalid & set(TIMES),
        "bad_number": invalid & set(NUMBERS),
    }
    return [name for name, failed in checks.items() if failed]


def accepted_rows(csv_texts: Iterable[str]) -> list[tuple]:
    """Return the typed records from all CSV files, or an empty list if any record is malformed."""
    records = [fields for text in csv_texts for fields in parse_csv_records(text)]
    return [] if any(map(faults, records)) else list(map(typed, records))


def members(content: bytes) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {
                name: archive.read(name)
                for name in archive.namelist()
                if not name.endswith("/")
            }
    except Exception:
        return None


def is_trip_member(file_name: str, member: str) -> bool:
    is_archive = re.fullmatch(r"\d{6}.*\.zip", file_name) is not None
    return (
        is_archive
        and "/" not in member
        and member[:6] == file_name[:6]
        and member.endswith(".csv")
    )


def trip_members(archive: dict) -> dict[str, bytes]:
    all_members = members(archive["content"]) or {}
    return {
        name: content
        for name, content in all_members.items()
        if is_trip_member(archive["file_name"], name)
    }


def archive_rows(archive: dict) -> list[tuple]:
    return accepted_rows(content.decode() for content in trip_members(archive).values())


def month_rows(archives: list[dict], month: str) -> list[tuple]:
    prefix = month.replace("-", "")
    return [
        row
        for archive in archives
        if archive["file_name"].startswith(prefix)
        for row in archive_rows(archive)
    ]


def merge_deliveries(table: list[tuple], *batches: list[tuple]) -> list[tuple]:
    """Merge batches in order, inserting the distinct rows whose ride ID is null or not already in the table."""
    for batch in batches:
        existing_ids = {row[0] for row in table} - {None}
        table = table + [
            row for row in dict.fromkeys(batch) if row[0] not in existing_ids
        ]
    return table


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()
