import io
import random
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    csv_text,
    create_files_df,
    read_rows,
    rows,
    build_zip,
)
from tripflow.sources import archives, file_tasks, jobs
from tripflow.sources.files import list_files


def live_files(warehouse) -> dict[str, list[bytes]]:
    partitions = Path(warehouse.path("raw").removeprefix("file:")).glob("load_month=*")
    return {
        partition.name[-7:]: sorted(file.read_bytes() for file in partition.glob("*/*"))
        for partition in partitions
    }


def expected_archive_rows(source_archives: list[dict]) -> list[tuple]:
    expected = []
    for archive in source_archives:
        name = archive["file_name"]
        members = brute_force.members(archive["content"])
        if members is None:
            expected.append((name, None, False, None, None, None))
        for member, content in (members or {}).items():
            is_trip_csv = brute_force.is_trip_member(name, member)
            expected.append(
                (
                    name,
                    member,
                    True,
                    len(content),
                    brute_force.sha256(content),
                    is_trip_csv,
                )
            )
    return expected


def test_expansion_matches_zipfile(spark, data_dir):
    assert_same_rows(
        jobs.expand_archives(spark, data_dir),
        expected_archive_rows(read_rows(data_dir, "trip_archives")),
    )


def test_expansion_from_directory_matches_expansion_from_table(
    spark, awkward_dir, tmp_path
):
    source_archives = [
        row
        for row in read_rows(awkward_dir, "trip_archives")
        if row["file_name"].endswith(".zip")
    ]
    for archive in source_archives:
        (tmp_path / archive["file_name"]).write_bytes(archive["content"])
    assert not all(archive["content"] for archive in source_archives)
    assert_same_rows(
        archives.expand_archives(list_files(spark, str(tmp_path), "*.zip")),
        expected_archive_rows(source_archives),
    )


def test_landed_files_match_archive_members(spark, data_dir):
    expected = [
        (
            f"{name[:4]}-{name[4:6]}",
            name,
            member,
            len(content),
            brute_force.sha256(content),
        )
        for archive in read_rows(data_dir, "trip_archives")
        for name in [archive["file_name"]]
        for member, content in brute_force.trip_members(archive).items()
    ]
    assert_same_rows(jobs.land_raw_csv(spark, data_dir), expected)


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_lands_only_trip_members_and_keeps_last_duplicate(spark, warehouse):
    members = [
        ("202401.csv", "old"),
        ("202401.csv", "new"),
        ("../202401.csv", "x"),
        ("202312.csv", "x"),
    ]
    source_archives = {
        "202401-a.zip": build_zip(members),
        "202401-b.zip": build_zip({"202401.csv": ""}),
        "x.zip": build_zip(members),
    }
    warehouse.raw_zone.land(create_files_df(spark, source_archives))
    assert live_files(warehouse) == {"2024-01": [b"", b"new"]}
    assert [
        (row[1], row[3]) for row in sorted(rows(warehouse.raw_zone.inventory()))
    ] == [
        ("202401-a.zip", 3),
        ("202401-b.zip", 0),
    ]


def test_relanding_month_overwrites_only_its_partition(spark, warehouse):
    initial_archives = {
        name: build_zip({f"{name[:6]}.csv": name})
        for name in ("202401-a.zip", "202401-b.zip", "202402-a.zip")
    }
    warehouse.raw_zone.land(create_files_df(spark, initial_archives))
    warehouse.raw_zone.land(
        create_files_df(spark, {"202401-a.zip": build_zip({"202401.csv": "corrected"})})
    )
    assert live_files(warehouse) == {
        "2024-01": [b"corrected"],
        "2024-02": [b"202402-a.zip"],
    }


def test_corrupt_archive_is_reported_and_lands_no_files(spark, warehouse):
    # Corrupt the second member so the error surfaces only after the first has been written.
    valid_zip = build_zip(
        {"202401-1.csv": csv_text("r1"), "202401-2.csv": "intact"}, zipfile.ZIP_STORED
    )
    source_archives = {
        "202401-a.zip": valid_zip.replace(b"intact", b"broken"),
        "202401-b.zip": build_zip({"notes.txt": ""}),
    }
    landing = warehouse.raw_zone.land(create_files_df(spark, source_archives))
    assert live_files(warehouse) == {"2024-01": []}
    errors_df = landing.archives().select("archive", "problem")
    assert_same_rows(
        errors_df, [("202401-a.zip", "unreadable"), ("202401-b.zip", "no_trip_member")]
    )


def test_unzip_task_is_idempotent_on_retry(tmp_path):
    archive = {
        "file_name": "202401-a.zip",
        "modified_at": None,
        "load_month": "2024-01",
    }
    batch = pa.RecordBatch.from_pylist(
        [{**archive, "content": build_zip({"202401-1.csv": "a", "202401-2.csv": "b"})}]
    )
    first_result, retry_result = (
        list(file_tasks.unzip([batch], f"file:{tmp_path}/{{month}}")) for _ in range(2)
    )
    assert first_result == retry_result
    assert sorted(file.read_text() for file in tmp_path.glob("*/*")) == ["a", "b"]


def test_large_archive_is_streamed(spark, tmp_path):
    content = random.Random(5).randbytes(3 << 20)
    (tmp_path / "202401-a.zip").write_bytes(build_zip({"202401.csv": content}))
    (tmp_path / "202401-b.zip").write_bytes(content)
    assert_same_rows(
        archives.expand_archives(list_files(spark, str(tmp_path), "*.zip")).select(
            "file_name", "sha256"
        ),
        [("202401-a.zip", brute_force.sha256(content)), ("202401-b.zip", None)],
    )


def unzip_archive(content: bytes) -> list[dict]:
    archive = {
        "file_name": "202401-a.zip",
        "modified_at": None,
        "load_month": "2024-01",
        "content": content,
    }
    return next(file_tasks.unzip([pa.RecordBatch.from_pylist([archive])])).to_pylist()


def test_single_byte_corruption_never_raises():
    # Corrupt the archive by trying every possible value at each byte offset.
    valid_zip = build_zip({"202401.csv": "r1,r1,r1,r1"})
    for offset in range(len(valid_zip)):
        for value in range(256):
            actual = unzip_archive(
                valid_zip[:offset] + bytes([value]) + valid_zip[offset + 1 :]
            )
            assert all(row["readable"] for row in actual) or [
                row["member"] for row in actual
            ] == [None]


@pytest.mark.parametrize("sound_reads", range(5))
def test_storage_error_fails_task_instead_of_rejecting_archive(
    monkeypatch, sound_reads
):
    class FailingStream(io.BytesIO):
        left = sound_reads

        def read(self, size=-1):
            self.left -= 1
            if self.left < 0:
                raise OSError("the disk has gone")
            return super().read(size)

    monkeypatch.setattr(
        file_tasks, "_open", lambda file: FailingStream(file["content"])
    )
    with pytest.raises(OSError, match="the disk has gone"):
        unzip_archive(build_zip({"202401.csv": "r1"}))


def test_corrupt_redelivery_preserves_existing_raw_files(spark, warehouse):
    for content in (build_zip({"202401.csv": "sound"}), b"<html>Not found</html>"):
        warehouse.raw_zone.land(create_files_df(spark, {"202401-a.zip": content}))
    assert live_files(warehouse) == {"2024-01": [b"sound"]}
