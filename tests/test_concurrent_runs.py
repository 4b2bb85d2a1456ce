"""Tests for concurrent runs on one trip table. Runs share storage but not table handles or catalog entries."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    csv_text,
    create_files_df,
    rows,
    trip,
    create_trips_df,
    build_zip,
)
from tests.test_trip_table import SimulatedFailure, failing_table
from tripflow.filesystem import FileSystem
from tripflow.operators.merge import find_new_rides
from tripflow.plans import loading, maintenance
from tripflow.scratch import materialize
from tripflow.session import default_settings
from tripflow.sources import journal
from tripflow.sources.dataset import read_trips
from tripflow.sources.journal import ChangeInProgressError, read_consistent_snapshot
from tripflow.sources.lease import (
    LEASE_SECONDS_KEY,
    WAIT_SECONDS_KEY,
    Lease,
    WriteConflictError,
)
from tripflow.sources.trip_table import TripTable, read_trip_files
from tripflow.sources.warehouse import TRIP_TABLE, Warehouse
from tripflow.streaming.followers import DailyTripCounts


def ids(warehouse: Warehouse) -> list[str]:
    return sorted(
        ride_id for (ride_id,) in rows(warehouse.read_trips().select("ride_id"))
    )


def list_warehouse_paths(warehouse: Warehouse) -> set[Path]:
    return {
        path
        for path in Path(warehouse.root.removeprefix("file:")).rglob("*")
        if "alive" not in path.name
    }


def table_with_rename_hook(warehouse: Warehouse, after_rename) -> TripTable:
    class HookedFileSystem(FileSystem):
        def rename(self, source, target):
            super().rename(source, target)
            after_rename()

    spark = warehouse.spark
    location = warehouse.trip_location
    return TripTable(
        spark,
        warehouse.table_name(TRIP_TABLE),
        location,
        HookedFileSystem(spark, location),
    )


@pytest.fixture
def silent_runs(spark, monkeypatch):
    """Disable lease renewal to simulate crashed runs, and let other runs wait for the lease to expire."""
    monkeypatch.setattr(Lease, "_renew", lambda *_: None)
    with default_settings(spark, {LEASE_SECONDS_KEY: "1", WAIT_SECONDS_KEY: "30"}):
        yield


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        for trial in range(10):
            assert (
                sum(pool.map(fs.claim, [f"{tmp_path}/{trial}"] * 8, map(str, range(8))))
                == 1
            )


def test_concurrent_writes_are_rejected_without_side_effects(spark, warehouse):
    first_writer = warehouse.ensure_trip_table()
    other_warehouse = warehouse.reopened()
    second_writer = other_warehouse.ensure_trip_table()
    staged_df = create_trips_df(spark, [trip("b", load_month="2021-03")])
    archives_df = create_files_df(
        spark, {"202401.zip": build_zip({"202401.csv": csv_text("b")})}
    )
    operations = [
        lambda: loading.load_month(other_warehouse, archives_df, date(2024, 2, 15)),
        lambda: loading.backfill(
            other_warehouse, archives_df, date(2024, 2, 15), date(2024, 2, 15)
        ),
        lambda: loading.merge_new_rides(second_writer, staged_df, "2021-03"),
        lambda: loading.backfill_staged(second_writer, staged_df),
        lambda: maintenance.upsert_corrections(second_writer, staged_df),
        lambda: maintenance.reload_month(second_writer, staged_df, "2021-03"),
        lambda: maintenance.compact(second_writer),
        lambda: second_writer.append(staged_df),
        lambda: second_writer.subscribe("reader"),
        lambda: DailyTripCounts().follow(other_warehouse, Warehouse.temporary(spark)),
    ]
    with first_writer.writing():
        paths_before = list_warehouse_paths(warehouse)
        for operation in operations:
            with pytest.raises(
                WriteConflictError, match=r"is being changed by run \w+ of local"
            ):
                operation()
        assert list_warehouse_paths(warehouse) == paths_before
        first_writer.append(create_trips_df(spark, [trip("a"), trip("b")]))
    assert loading.merge_new_rides(second_writer, staged_df, "2021-03") == 0


def test_writers_waiting_for_lease_insert_shared_ride_once(spark, warehouse):
    def run_merge(ride_id: str) -> int:
        session = spark.newSession()
        session.conf.set(WAIT_SECONDS_KEY, "300")
        table = Warehouse(session, warehouse.root).reopened().ensure_trip_table()
        return loading.merge_new_rides(
            table, create_trips_df(session, [trip("shared"), trip(ride_id)]), "2021-03"
        )

    with ThreadPoolExecutor(3) as pool:
        assert sorted(pool.map(run_merge, "abc")) == [1, 1, 2]
    assert ids(warehouse) == ["a", "b", "c", "shared"]


def test_write_based_on_stale_snapshot_is_rejected(spark, warehouse):
    first_writer = warehouse.ensure_trip_table()
    incoming_df = create_trips_df(spark, [trip("a")])
    inserts_df = materialize(find_new_rides(incoming_df, first_writer.scan()))
    loading.merge_new_rides(
        warehouse.reopened().ensure_trip_table(), incoming_df, "2021-03"
    )
    with pytest.raises(WriteConflictError, match="has changed since it was read"):
        first_writer.append(inserts_df)
    assert ids(warehouse) == ["a"]


def test_active_writer_renews_lease(spark, warehouse):
    second_writer = warehouse.reopened().ensure_trip_table()
    with default_settings(
        spark, {LEASE_SECONDS_KEY: "3"}
    ), warehouse.ensure_trip_table().writing():
        time.sleep(4)
        with pytest.raises(WriteConflictError):
            maintenance.compact(second_writer)


def test_stalled_writer_cannot_commit_after_lease_takeover(
    spark, warehouse, silent_runs
):
    stalled_writer = warehouse.ensure_trip_table()
    incoming_df = create_trips_df(spark, [trip("a")])
    with stalled_writer.writing():
        assert (
            loading.merge_new_rides(
                warehouse.reopened().ensure_trip_table(), incoming_df, "2021-03"
            )
            == 1
        )
        with pytest.raises(WriteConflictError, match="was taken over"):
            stalled_writer.append(incoming_df)
    assert ids(warehouse) == ["a"]


def test_stalled_writer_does_not_undo_commit_recovered_by_another_run(
    spark, warehouse, silent_runs
):
    warehouse.ensure_trip_table().append(create_trips_df(spark, [trip("old")]))
    stalled_writer = table_with_rename_hook(
        warehouse, lambda: warehouse.reopened().ensure_trip_table()
    )
    with pytest.raises(WriteConflictError, match="was taken over"):
        stalled_writer.replace_days(
            create_trips_df(spark, [trip("new")]), [date(2021, 3, 1)]
        )
    assert ids(warehouse) == ["new"]


def test_reader_never_sees_partial_commit(spark, warehouse, monkeypatch):
    def record_read_result():
        try:
            read_results.append(ids(warehouse))
            assert read_trips(spark, warehouse.root).count() == len(read_results[-1])
        except ChangeInProgressError:
            read_results.append("error")
            with pytest.raises(
                ChangeInProgressError, match="in the middle of change 2"
            ):
                read_trips(spark, warehouse.root)

    monkeypatch.setattr(journal, "READER_PAUSES", ())
    old_trips = [trip(f"old {day}", f"2021-03-0{day}") for day in (1, 2, 3)]
    new_trips = [trip(f"new {day}", f"2021-03-0{day}") for day in (2, 3, 4)]
    warehouse.ensure_trip_table().append(create_trips_df(spark, old_trips))
    read_results = []
    table_with_rename_hook(warehouse, record_read_result).replace_days(
        create_trips_df(spark, new_trips), [date(2021, 3, 1), date(2021, 3, 2)]
    )
    assert read_results == [
        ["old 1", "old 2", "old 3"],
        *["error"] * 4,
        ["new 2", "new 3", "new 4", "old 3"],
    ]


def test_file_listing_is_retried_after_concurrent_commit(spark, warehouse):
    def read_with_concurrent_commit():
        snapshots.append(read_trip_files(spark, warehouse.trip_location))
        if len(snapshots) == 1:
            table.append(create_trips_df(spark, [trip("a")]))
        return snapshots[-1]

    table = warehouse.ensure_trip_table()
    snapshots = []
    assert (
        read_consistent_snapshot(
            spark, warehouse.trip_location, read_with_concurrent_commit
        ).count()
        == 1
        and len(snapshots) == 2
    )


def test_reader_waits_for_recovery_of_interrupted_commit(spark, warehouse):
    with pytest.raises(SimulatedFailure):
        failing_table(warehouse, 2).append(
            create_trips_df(spark, [trip("a", "2021-03-01"), trip("b", "2021-03-02")])
        )
    with ThreadPoolExecutor(1) as pool:
        read_future = pool.submit(ids, warehouse)
        time.sleep(1)
        assert not read_future.done()
        warehouse.reopened().ensure_trip_table()
    assert read_future.result() == ["a", "b"]


def test_snapshot_is_unaffected_by_append_and_fails_after_compaction(spark, warehouse):
    table = warehouse.ensure_trip_table()
    table.append(create_trips_df(spark, [trip("a")]))
    snapshot_df = warehouse.read_trips()
    table.append(create_trips_df(spark, [trip("b")]))
    assert_same_rows(snapshot_df.select("ride_id"), [("a",)])
    maintenance.compact(table)
    ignore_missing_files = default_settings(
        spark, {"spark.sql.files.ignoreMissingFiles": "true"}
    )
    with ignore_missing_files, pytest.raises(Exception, match="FILE_NOT_EXIST"):
        snapshot_df.count()
