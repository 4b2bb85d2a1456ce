import io
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import brute_force
from tests.support import (
    HEADER,
    assert_same_rows,
    at,
    csv_text,
    create_files_df,
    read_rows,
    records,
    rows,
)
from tripflow.sources import file_tasks, jobs, trip_csv
from tripflow.sources.dataset import read_table
from tripflow.sources.files import list_files
from tripflow.sources.quarantine import GOOD_RECORDS_TABLE, stage_with_quarantine


def parsed_files(data_dir):
    files = read_rows(data_dir, "raw_trip_files")
    return {
        file["file_name"]: brute_force.parse_csv_records(file["content"])
        for file in files
    }


def test_read_trip_csv_matches_csv_module(spark, data_dir):
    files = read_rows(data_dir, "raw_trip_files")
    expected = [
        (file["file_name"], *row)
        for file in files
        for row in brute_force.accepted_rows([file["content"]])
    ]
    assert_same_rows(jobs.read_trip_csv(spark, data_dir), expected)


def test_validation_counts_records_by_category(spark, data_dir):
    expected = []
    for name, csv_records in parsed_files(data_dir).items():
        error_counts = Counter(
            error for fields in csv_records for error in brute_force.faults(fields)
        )
        short_count = sum(len(fields) < 13 for fields in csv_records)
        invalid_count = sum(bool(brute_force.faults(fields)) for fields in csv_records)
        expected.append(
            (
                name,
                len(csv_records),
                short_count,
                *(error_counts[error] for error in trip_csv.PARSE_ERRORS[:3]),
                invalid_count,
                invalid_count == 0,
            )
        )
    assert_same_rows(jobs.validate_trip_files(spark, data_dir), expected)


def test_quarantine_reports_record_location_and_reason(spark, data_dir):
    expected = [
        (name, record_number, brute_force.faults(fields)[0], fields[0] or None)
        for name, csv_records in parsed_files(data_dir).items()
        for record_number, fields in enumerate(csv_records, start=1)
        if brute_force.faults(fields)
    ]
    assert expected
    assert_same_rows(jobs.quarantine_bad_records(spark, data_dir), expected)


def test_quarantine_stages_valid_records_from_invalid_file(spark, warehouse):
    # The second record is intentionally malformed.
    files_df = create_files_df(spark, {"a.csv": csv_text("r1", "r2,,yesterday", "r3")})
    assert rows(stage_with_quarantine(warehouse, files_df)) == [
        ("a.csv", 2, "bad_time", "r2", "r2,,yesterday")
    ]
    staged_df = spark.table(warehouse.table_name(GOOD_RECORDS_TABLE))
    assert_same_rows(staged_df.select("ride_id"), [("r1",), ("r3",)])


def test_parser_preserves_literal_field_content(spark):
    text = f'\ufeff\r\n{HEADER}\r\n\r\n 007 ,"a,""b""\r\nc\\",2024-03-10 02:30:00.5,,#x,"",5" pipe,\rz\n""\n \n,\r'
    first_row, *other_rows = records(
        trip_csv.parse_records(create_files_df(spark, {"a.csv": text}))
    )
    assert [first_row[name] for name in HEADER.split(",")[:8]] == [
        *(" 007 ", 'a,"b"\r\nc\\', at("2024-03-10 02:30:00.5"), None),
        *("#x", None, '5" pipe', "\rz"),
    ]
    assert [
        (row["record_number"], row["ride_id"], row["rideable_type"])
        for row in other_rows
    ] == [
        (2, None, None),
        (3, " ", None),
        (4, None, "\r"),
    ]
    assert all(
        row["is_short"] and row["reason"] is None for row in [first_row, *other_rows]
    )


def test_malformed_values_are_parse_errors_not_nulls(spark):
    # All of these records are intentionally malformed, although Spark's casts would accept most of them.
    expected_reasons = {
        "r,,2024": "bad_time",
        "r,,10:00:00": "bad_time",
        "r,,2023-02-29 10:00:00": "bad_time",
        "r,,,2024-01-01 10:00:60": "bad_time",
        "r,,0000-01-01 10:00:00": "bad_time",
        "r,,2024-01-01 10:00:00Z": "bad_time",
        "r,,,,,,,,Infinity": "bad_number",
        "r,,,,,,,,,1d": "bad_number",
        "r,,,,,,,,,,,\u0661": "bad_number",
        "r,,x,,,,,,x,,,,,": "too_many_fields",
        'r,"never closed': "unclosed_quote",
    }
    parsed_df = trip_csv.parse_records(
        create_files_df(spark, {"a.csv": csv_text(*expected_reasons).rstrip()})
    )
    assert_same_rows(parsed_df.select("text", "reason"), expected_reasons.items())


def test_long_quoted_field_is_not_truncated(spark):
    station_name = 'a"\n,' * 600_000
    escaped_name = station_name.replace('"', '""')
    parsed_df = trip_csv.parse_records(
        create_files_df(spark, {"a.csv": csv_text(f'r1,,,,"{escaped_name}"', "r2")})
    )
    assert_same_rows(
        parsed_df.select("record_number", "start_station_name"),
        [(1, station_name), (2, None)],
    )


def test_parses_files_without_header(spark):
    parsed_df = trip_csv.parse_records(
        create_files_df(spark, {"a.csv": "r1\nr2"}), header=False
    )
    assert_same_rows(
        parsed_df.select("record_number", "ride_id"), [(1, "r1"), (2, "r2")]
    )


def test_empty_and_header_only_files_are_accepted(spark):
    validation_df = trip_csv.validate_files(
        create_files_df(spark, {"a.csv": "", "b.csv": HEADER, "c.csv": "\n\n"})
    )
    assert_same_rows(
        validation_df,
        [(name, 0, 0, 0, 0, 0, 0, True) for name in ("a.csv", "b.csv", "c.csv")],
    )


@pytest.mark.parametrize("on_storage", [False, True])
def test_block_parsing_matches_whole_file_parsing(
    spark, awkward_dir, tmp_path, on_storage
):
    files_df = read_table(spark, awkward_dir, "raw_trip_files")
    expected = rows(trip_csv.parse_records(files_df))
    if on_storage:
        for file in read_rows(awkward_dir, "raw_trip_files"):
            (tmp_path / file["file_name"]).write_bytes(file["content"].encode())
        files_df = list_files(spark, str(tmp_path), "*.csv")
    assert_same_rows(trip_csv.parse_records(files_df, block_bytes=700), expected)


@given(st.text('a,"\r\n', max_size=60), st.integers(1, 20))
def test_blocks_preserve_record_boundaries_and_counts(text, block_bytes):
    record_pattern = re.compile(file_tasks.RECORD_PATTERN.encode())
    seen_records = []
    for record_offset, block in file_tasks.split_into_blocks(
        io.BytesIO(text.encode()), block_bytes
    ):
        assert record_offset == len(seen_records)
        seen_records += record_pattern.findall(block)
    assert seen_records == record_pattern.findall(text.encode())
