"""Generate a small synthetic dataset by sampling from short lists of edge-case values.

The low cardinality makes ties, duplicates, boundary values and nulls occur in every combination.
"""

import csv
import io
import random
import zipfile
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at, trip_table, build_zip
from tripflow.schema import TRIP_COLUMNS

STATION_NAMES = [
    "Alder",
    "Alder",
    "Alder",
    "Birch",
    "Birch",
    "alder",
    "Alder ",
    "",
    None,
    'Ce,"dar"\n\\',
]
# These two sort in opposite order by UTF-16 code unit and by code point.
STATION_NAMES += ["\uffee", "\U0001f600"]
STATION_IDS = [
    "HB001",
    "HB001",
    "007",
    "7",
    "7.0",
    "hb001",
    "",
    None,
    None,
    None,
    "Alder",
]
RIDER_TYPES = ["member", "member", "casual", "casual", "Member", "casual ", "", None]
BIKE_TYPES = ["classic_bike", "electric_bike", "electric_bike", "docked_bike", None]
DAYS = [
    "2020-02-29",
    "2020-07-01",
    "2020-10-01",
    "2020-12-31",
    "2021-02-28",
    "2021-03-01",
    "2021-03-07",
    "2021-03-14",
]
DAYS += ["2021-03-31", "2021-04-01", "2021-06-05", "2021-06-06"]
CLOCK_SECONDS = [
    0,
    0,
    0.000001,
    59,
    60,
    60.000001,
    120,
    1800,
    1860,
    3660.000001,
    6 * 3600,
    18 * 3600,
    86340,
    86399.9,
]
DURATIONS = [
    0,
    -150,
    -0.5,
    59.9,
    60,
    61,
    120,
    299.999,
    300,
    600,
    600,
    600,
    660,
    7199,
    7200,
    86400,
    86401,
    20 * 86400,
]
COORDINATES = [
    (44.6, -33.2),
    (44.6, -33.2),
    (44.6009, -33.2),
    (44.6009, -33.1991),
    (44.6044, -33.2),
    (44.62, -33.17),
]
COORDINATES += [
    (0.0, 0.0),
    (-0.0, 0.001),
    (0.0, 0.001),
    (90.0, 0.0),
    (89.999, 170.0),
    (10.0, 180.0),
    (10.0, -179.999),
]
COORDINATES += [
    (None, None),
    (44.6, None),
    (91.0, 0.0),
    (float("nan"), 1.0),
    (float("inf"), 1.0),
]
MONTHS = [
    "2020-04",
    "2020-10",
    "2020-11",
    "2020-12",
    "2021-03",
    "2021-06",
    "2021-06",
    "2021-13",
    "2021-6",
    "",
]
# Deliberately malformed fields, as (column index, value) pairs.
BAD_FIELDS = [
    (2, "2021"),
    (3, "2021-02-30 10:00:00"),
    (2, "2021-03-01 24:00:00"),
    (3, "2021-03-01 10:00:00.1234567"),
]
BAD_FIELDS += [
    (8, "NaN"),
    (9, " 1.5"),
    (10, "1.5f"),
    (11, ".5"),
    (8, "1.5\n"),
    (13, ""),
    (2, "2021-03-01T10:00:00"),
]


def write_dataset(folder: Path, seed: int = 1, size: int = 900) -> Path:
    rng = random.Random(seed)
    base_trips = [_random_trip(rng, size) for _ in range(size)]

    def sample_trips(count: int) -> list[dict]:
        return [
            _maybe_correct_trip(rng, rng.choice(base_trips), size) for _ in range(count)
        ]

    staged = [{**row, "load_month": rng.choice(MONTHS)} for row in sample_trips(size)]
    tables = {
        "trips": trip_table(
            [
                row
                for row in sample_trips(2 * size)
                if not (row["ride_id"] or "").endswith(("1", "2", "3"))
            ]
        ),
        "staged_trips": trip_table(staged + staged[::7], staged=True),
        "raw_trip_files": _files(
            rng,
            {
                f"2021{n % 12 + 1:02}-{n}.csv": _format_csv(rng, sample_trips(n))
                for n in range(30)
            },
        ),
        "trip_archives": _files(
            rng, dict(_random_archive(rng, index, sample_trips) for index in range(40))
        ),
        "load_runs": _random_runs(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=500)
    return folder


def write_empty_dataset(folder: Path, template_dir: Path) -> Path:
    for path in template_dir.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return folder


def _random_trip(rng: random.Random, size: int) -> dict:
    started_at = at(rng.choice(DAYS)) + timedelta(seconds=rng.choice(CLOCK_SECONDS))
    ended_at = started_at + timedelta(seconds=rng.choice(DURATIONS))
    row = {
        "ride_id": rng.choice(
            [None, "4.52E+15", "", "a", "A", "a ", *[f"r{rng.randrange(size)}"] * 30]
        ),
        "rideable_type": rng.choice(BIKE_TYPES),
        "started_at": started_at if rng.random() > 0.04 else None,
        "ended_at": ended_at if rng.random() > 0.04 else None,
        "member_casual": rng.choice(RIDER_TYPES),
    }
    for side in ("start", "end"):
        number = rng.randrange(40)
        is_rare = rng.random() < 0.15
        row[f"{side}_station_name"] = (
            f"Stop {number // 2}" if is_rare else rng.choice(STATION_NAMES)
        )
        row[f"{side}_station_id"] = (
            f"S{(number + rng.randrange(2)) // 3}"
            if is_rare
            else rng.choice(STATION_IDS)
        )
        jittered = (
            44.6 + rng.randrange(-12, 12) / 1024,
            -33.2 + rng.randrange(-12, 12) / 1024,
        )
        row[f"{side}_lat"], row[f"{side}_lng"] = (
            jittered if rng.random() < 0.3 else rng.choice(COORDINATES)
        )
    return row


def _maybe_correct_trip(rng: random.Random, row: dict, size: int) -> dict:
    updates = _random_trip(rng, size)
    return {
        **row,
        **{
            name: updates[name]
            for name in rng.sample(TRIP_COLUMNS, rng.choice([0, 0, 0, 1, 1, 3]))
        },
    }


def _format_csv(rng: random.Random, trips: list[dict]) -> str:
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "", "\ufeff", "\n", "\ufeff\r\n"]))
    inject_errors = rng.random() < 0.3
    for fields in [TRIP_COLUMNS, *(_fields(rng, row, inject_errors) for row in trips)]:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\n", "\r\n", "\n\n", "\r\n\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(fields)
    return buffer.getvalue().rstrip("\r\n") if rng.random() < 0.3 else buffer.getvalue()


def _fields(rng: random.Random, row: dict, inject_errors: bool) -> list[str]:
    fields = [_format_csv_field(rng, row[name]) for name in TRIP_COLUMNS]
    while inject_errors and rng.random() < 0.2:
        position, value = rng.choice(BAD_FIELDS)
        fields[position : position + 1] = [value]
    return fields[: rng.randrange(1, 13)] if rng.random() < 0.1 else fields


def _format_csv_field(rng: random.Random, value: object) -> str:
    if isinstance(value, float):
        return (
            rng.choice([f"{value}", f"{value:+.12f}", f"{value:.12E}"])
            if abs(value) < 1000
            else ""
        )
    if hasattr(value, "strftime"):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
        return rng.choice([text, text.rstrip("0") if value.microsecond else text[:19]])
    return value or ""


def _random_archive(rng: random.Random, index: int, sample_trips) -> tuple[str, bytes]:
    month = rng.choice(
        ["202003", "202004", "202011", "202105", "202106", "202106", "202106", "209999"]
    )
    file_name = rng.choice(
        [*[f"{month}-{index}.zip"] * 8, f"{month}-{index}.ZIP", f"sample {index}.zip"]
    )
    trip_members = [
        f"{month}.csv",
        f"{month} 100%é.csv",
        f"{month}{'x' * 300}.csv",
        f"{month}\\..\\up.csv",
    ]
    other_members = [
        f"{month}.CSV",
        f"../{month}.csv",
        f"{month}/in.csv",
        "201912.csv",
        "notes.txt",
        "__MACOSX/",
    ]
    members = rng.sample(trip_members, rng.choice([0, 1, 1, 1, 1, 2])) + rng.sample(
        other_members, rng.randrange(3)
    )
    content = build_zip(
        {name: _format_csv(rng, sample_trips(12)) for name in members},
        rng.choice([0, zipfile.ZIP_DEFLATED]),
    )
    # Some archives are truncated, have a flipped bit or are replaced by an HTML error page.
    corrupted = content[:90] + bytes(byte ^ 1 for byte in content[90:91]) + content[91:]
    return file_name, rng.choice(
        [*[content] * 14, content[:-30], corrupted, b"<html>Not found</html>", b""]
    )


def _files(rng: random.Random, contents: dict) -> pa.Table:
    modified_times = [
        at("2021-07-01") + timedelta(days=rng.randrange(6)) for _ in contents
    ]
    return pa.table(
        {
            "file_name": list(contents),
            "modified_at": modified_times,
            "content": list(contents.values()),
        }
    )


def _random_runs(rng: random.Random) -> pa.Table:
    dates = [
        date(2020, 5, 15),
        date(2020, 12, 14),
        date(2020, 12, 15),
        date(2021, 1, 14),
        date(2021, 1, 31),
    ]
    dates += [date(2021, 4, 30), date(2021, 7, 15), date(2021, 8, 1), date(2022, 3, 1)]
    launch_times = [
        None,
        *(at("2021-08-01") + timedelta(hours=hours) for hours in range(6)),
    ]
    run_ids = rng.sample(range(100), 20)
    return pa.table(
        {
            "run_id": run_ids,
            "run_date": [rng.choice(dates) for _ in run_ids],
            "run_type": ["manual"] * len(run_ids),
            "launched_at": [rng.choice(launch_times) for _ in run_ids],
        }
    )
