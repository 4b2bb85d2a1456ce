"""Object store tests, using a viewfs mount that is accessible only through the Spark session, not from Python I/O."""

import random
from datetime import date

import pytest

from tests import brute_force
from tests.support import assert_same_rows, csv_text, build_zip
from tests.test_loading import expected_june_rows
from tripflow.filesystem import FileSystem
from tripflow.plans import jobs, loading
from tripflow.session import default_settings
from tripflow.sources import stores
from tripflow.sources.files import list_files
from tripflow.sources.raw_zone import RawZone
from tripflow.sources.stores import ATOMIC_SCHEMES_KEY, UnsafeStoreError, mount
from tripflow.sources.warehouse import STAGING_TABLE, Warehouse


def test_object_store_load_matches_reference_merge(spark, data_dir, tmp_path):
    loaded_df = jobs.load_on_object_store(spark, data_dir, store=str(tmp_path))
    assert all(path.startswith("viewfs://") for path in loaded_df.inputFiles())
    assert_same_rows(loaded_df, expected_june_rows(data_dir))
    assert list(tmp_path.glob("*/raw/load_month=2021-06/*/*.csv"))


def test_supports_archives_raw_files_and_tables_on_object_store(spark, tmp_path):
    (source_dir := tmp_path / "publisher").mkdir()
    (source_dir / "202401 [a]+%41.zip").write_bytes(
        build_zip({"202401.csv": "\ufeff" + csv_text("r1", "r2").rstrip()})
    )
    (source_dir / "202401-empty.zip").touch()
    store = mount(spark, str(tmp_path))
    warehouse = Warehouse(spark, f"{store}/bikes", "on_a_store")
    result = loading.load_month(
        warehouse, list_files(spark, f"{store}/publisher", "*.zip"), date(2024, 2, 15)
    )
    assert_same_rows(
        result.rejected_archives.select("archive", "reason"),
        [("202401-empty.zip", "unreadable")],
    )
    for trips_df in (
        warehouse.read_trips(),
        spark.table(warehouse.table_name(STAGING_TABLE)),
    ):
        assert_same_rows(trips_df.select("ride_id"), [("r1",), ("r2",)])


def test_landed_files_are_byte_identical_regardless_of_trailing_bytes(spark, tmp_path):
    payload = random.Random(1).randbytes(3 << 20)
    contents = [
        b"",
        b"\n",
        b"\xef\xbb\xbfa\r\n\n",
        b"no line end",
        b"dd",
        payload + b"\x00",
        payload + b"\xff",
    ]
    members = {f"202401-{i}.csv": content for i, content in enumerate(contents)}
    (tmp_path / "202401.zip").write_bytes(build_zip({**members, "notes.txt": "!"}))
    (tmp_path / "202402.zip").write_bytes(b"<html>Not found</html>")
    store = mount(spark, str(tmp_path))
    raw_zone = RawZone(spark, f"{store}/raw")
    assert raw_zone.land(list_files(spark, store, "*.zip")).months == [
        "2024-01",
        "2024-02",
    ]
    assert sorted(
        file.read_bytes() for file in tmp_path.glob("raw/load_month=*/*/[!.]*")
    ) == sorted(contents)
    expected = [
        (name, len(content), brute_force.sha256(content))
        for name, content in members.items()
    ]
    assert_same_rows(
        raw_zone.inventory().select("member", "size_bytes", "sha256"), expected
    )


@pytest.mark.parametrize(
    "store", ["s3a://bucket/bikes", "gs://bucket", "WASBS://box@account/bikes"]
)
def test_rejects_store_without_atomic_rename(spark, empty_dir, store):
    with pytest.raises(UnsafeStoreError, match="without atomic renames"):
        jobs.load_on_object_store(spark, empty_dir, store=store)


def test_rejects_mounted_unsafe_store_before_writing(spark, tmp_path, monkeypatch):
    root = f"{mount(spark, str(tmp_path))}/new/bikes"
    monkeypatch.setattr(stores, "_COPYING_SCHEMES", {"file"})
    with pytest.raises(UnsafeStoreError, match=r"without atomic renames \(file\)"):
        Warehouse(spark, root)
    assert list(tmp_path.iterdir()) == []
    with default_settings(spark, {ATOMIC_SCHEMES_KEY: "gs, file"}):
        assert Warehouse(spark, root).root == root


def test_azure_account_requires_hierarchical_namespace(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        FileSystem, "resolve", lambda self, path: "abfss://box@account/bikes"
    )
    with pytest.raises(UnsafeStoreError):
        Warehouse(spark, str(tmp_path))
    monkeypatch.setattr(FileSystem, "offers", lambda self, path, capability: True)
    Warehouse(spark, str(tmp_path))
