"""Tests for splitting large archives and CSV files across tasks. Thresholds are lowered so every file is split."""

import random
import zipfile

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    csv_text,
    create_files_df,
    read_rows,
    rows,
    build_zip,
)
from tests.test_archives import expected_archive_rows
from tripflow.scratch import ScratchDir
from tripflow.session import default_settings
from tripflow.sources import archive_shares, archives, file_bytes, trip_csv
from tripflow.sources.archive_shares import ArchiveSplits
from tripflow.sources.files import list_files
from tripflow.sources.raw_zone import RawZone
from tripflow.sources.stores import mount


def split_size_config(split_bytes: int) -> dict[str, str]:
    """Return Spark settings that split files into byte ranges of the given size and pack them into a few tasks."""
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }


def stored(spark, folder, contents: dict[str, bytes]):
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return list_files(spark, mount(spark, str(folder)), "*.???")


@pytest.fixture
def small_shares(spark, monkeypatch):
    monkeypatch.setattr(file_bytes, "WHOLE_FILE_BYTES", 10)
    monkeypatch.setattr(file_bytes, "PIECE_BYTES", 700)
    monkeypatch.setattr(archive_shares, "SHARE_BYTES", 3_000)
    monkeypatch.setattr(archive_shares, "END_BYTES", 100)
    with default_settings(spark, split_size_config(5_000)):
        yield


@pytest.fixture(scope="module")
def members():
    rng = random.Random(4)
    contents = [
        rng.randbytes(rng.randint(0, 6_000)) + rng.choice([b"\n", b"r"])
        for _ in range(30)
    ]
    return {f"202401-{i}.csv": content for i, content in enumerate(contents)}


@pytest.mark.parametrize(("range_bytes", "block_bytes"), [(7, 3), (40, 9)])
def test_split_parsing_matches_whole_file_records_and_numbering(
    spark, tmp_path, range_bytes, block_bytes
):
    rng = random.Random(range_bytes)
    texts = [
        "".join(rng.choices('aé,,""\r\n\n', k=rng.randint(0, 150))) for _ in range(80)
    ]
    contents = {
        f"{i} +%.csv": "\ufeff" * (i % 3) + text for i, text in enumerate(texts)
    }
    contents["long field.csv"] = csv_text('r1,"' + 'a""\n' * 200 + '",b', "r2")
    expected = rows(
        trip_csv.parse_records(create_files_df(spark, contents), header=False)
    )
    files_df = stored(
        spark, tmp_path, {name: text.encode() for name, text in contents.items()}
    )
    with default_settings(spark, split_size_config(range_bytes)):
        assert_same_rows(
            trip_csv.parse_records(files_df, header=False, block_bytes=block_bytes),
            expected,
        )


def test_single_file_is_parsed_in_parallel_without_shuffle(spark, tmp_path):
    text = csv_text(*(f'r{i},"bike, ""red"""' for i in range(20_000)))
    files_df = stored(spark, tmp_path, {"large.csv": text.encode()})
    with default_settings(spark, split_size_config(len(text) // 8 + 1)):
        parsed_df = trip_csv.parse_records(files_df, block_bytes=10_000)
        actual = rows(
            parsed_df.select("record_number", "ride_id", F.spark_partition_id())
        )
        assert (
            "Exchange" not in parsed_df._jdf.queryExecution().executedPlan().toString()
        )
    assert sorted(row[:2] for row in actual) == [
        (i + 1, f"r{i}") for i in range(20_000)
    ]
    assert len({row[2] for row in actual}) == 8


def test_parsing_fails_when_splits_change_between_passes(spark, tmp_path):
    files_df = stored(spark, tmp_path, {"large.csv": csv_text(*["r"] * 500).encode()})
    with default_settings(spark, split_size_config(300)):
        parsed_df = trip_csv.parse_records(files_df, block_bytes=100)
    with pytest.raises(Exception, match="split differently"):
        parsed_df.count()


@pytest.mark.filterwarnings("ignore:Duplicate name")
@pytest.mark.parametrize("on_storage", [False, True])
def test_split_extraction_matches_whole_archive(
    spark, awkward_dir, tmp_path, small_shares, members, on_storage
):
    contents = {
        row["file_name"]: row["content"]
        for row in read_rows(awkward_dir, "trip_archives")
    }
    contents = {
        name: content for name, content in contents.items() if name.endswith(".zip")
    }
    rng = random.Random(2)
    valid = build_zip(
        [*members.items(), ("202401-3.csv", "the last of its name"), ("folder/", "")]
    )
    contents |= {
        "202401-many.zip": valid,
        "202401-marked.zip": b"\xef\xbb\xbf" + valid,
        "202401-cut.zip": valid[:-1],
    }
    # Deliberately corrupt one byte in each copy, mostly in the ZIP central directory.
    for offset in [
        *rng.sample(range(len(valid)), 5),
        *rng.sample(range(len(valid) - 1_900, len(valid)), 25),
    ]:
        contents[f"202401-{offset}.zip"] = (
            valid[:offset] + bytes([valid[offset] ^ 0x41]) + valid[offset + 1 :]
        )
    published_df = (
        stored(spark, tmp_path, contents)
        if on_storage
        else create_files_df(spark, contents)
    )
    expected = expected_archive_rows(
        [{"file_name": name, "content": content} for name, content in contents.items()]
    )
    assert_same_rows(archives.expand_archives(published_df), expected)


def test_large_archive_is_divided_into_small_splits(
    spark, tmp_path, small_shares, members
):
    content = build_zip(members)
    splits = ArchiveSplits(
        stored(spark, tmp_path, {"202401.zip": content}), ScratchDir(spark)
    )
    sizes = [
        size for _, size in rows(splits.task_input().groupBy("share").sum("length"))
    ]
    assert (
        len(sizes) >= 10
        and max(sizes) < len(content) / 4
        and sum(sizes) < 1.5 * len(content)
    )


def test_corrupt_member_excludes_entire_archive_from_raw_zone(
    spark, tmp_path, small_shares, members
):
    # Deliberately corrupt the last member of the second archive.
    valid = build_zip({**members, "notes.txt": "intact"}, zipfile.ZIP_STORED)
    contents = {
        "202401-a.zip": valid,
        "202401-b.zip": valid.replace(b"intact", b"broken"),
    }
    raw_zone = RawZone(spark, str(tmp_path / "raw"))
    landing = raw_zone.land(stored(spark, tmp_path, contents))
    errors_df = landing.archives().select("archive", "problem")
    assert_same_rows(
        errors_df, [("202401-a.zip", None), ("202401-b.zip", "unreadable")]
    )
    expected = [
        ("202401-a.zip", name, brute_force.sha256(content))
        for name, content in members.items()
    ]
    assert_same_rows(
        raw_zone.inventory().select("archive", "member", "sha256"), expected
    )
