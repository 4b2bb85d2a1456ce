import math
import re
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, at, read_rows, rows, trip, create_trips_df
from tripflow.filesystem import FileSystem
from tripflow.operators import merge
from tripflow.plans import cleaning, loading, maintenance
from tripflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripflow.session import default_settings
from tripflow.sources.dataset import read_staged, read_trips
from tripflow.sources.trip_table import STATION_ORDER, TripTable
from tripflow.sources.warehouse import TRIP_TABLE, Warehouse


class SimulatedFailure(Exception):
    pass


class FailingFileSystem(FileSystem):
    """File system that raises SimulatedFailure on rename after a given number of successful renames."""

    def __init__(self, spark, path, renames_before_failure):
        super().__init__(spark, path)
        self.left = renames_before_failure

    def rename(self, source, target):
        self.left -= 1
        if self.left < 0:
            raise SimulatedFailure
        super().rename(source, target)


def failing_table(warehouse: Warehouse, max_renames: int) -> TripTable:
    spark = warehouse.spark
    location = warehouse.trip_location
    return TripTable(
        spark,
        warehouse.table_name(TRIP_TABLE),
        location,
        FailingFileSystem(spark, location, max_renames),
    )


def data_files(table: TripTable) -> list[Path]:
    return sorted(
        Path(table.folder.path.removeprefix("file:")).glob("trip_date=*/*.parquet")
    )


def assert_files_in_station_order(table: TripTable) -> None:
    for file in data_files(table):
        stations = pq.read_table(
            file, columns=STATION_ORDER, partitioning=None
        ).to_pylist()
        sort_keys = [
            [(name is not None, name or "") for name in row.values()]
            for row in stations
        ]
        assert sort_keys == sorted(sort_keys)


def test_rows_are_partitioned_by_date_and_sorted_by_station(
    spark, warehouse, awkward_dir
):
    table = warehouse.ensure_trip_table()
    trips = read_rows(awkward_dir, "trips")
    assert table.append(read_trips(spark, awkward_dir)) == len(trips)
    assert_files_in_station_order(table)
    assert set(table.dates()) == {
        row["started_at"] and row["started_at"].date() for row in trips
    }


def test_large_partition_is_written_by_multiple_tasks(spark, warehouse):
    nulls = {field.name: F.lit(None).cast(field.dataType) for field in TRIP_SCHEMA}
    ride_columns = {
        "ride_id": F.sha2(F.col("id").cast("string"), 256),
        "started_at": F.lit(at("2021-03-01")),
    }
    table = warehouse.ensure_trip_table()
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        table.append(
            spark.range(0, 60_000, 1, 6).withColumns({**nulls, **ride_columns})
        )
    assert table.sizes()[date(2021, 3, 1)].files >= 3 and table.scan().count() == 60_000


def test_existing_table_is_registered_in_new_namespace(spark, warehouse):
    warehouse.ensure_trip_table().append(
        create_trips_df(spark, [trip("a"), trip("b", None)]), months=["2021-03"]
    )
    reopened_table = Warehouse(
        spark, warehouse.root, f"{warehouse.namespace}_again"
    ).ensure_trip_table()
    assert (reopened_table.scan().count(), reopened_table.completed_months()) == (
        2,
        ["2021-03"],
    )


def test_rejects_table_name_registered_at_different_location(
    spark, warehouse, tmp_path
):
    table_name = warehouse.ensure_trip_table().name
    with pytest.raises(ValueError, match="is stored at"):
        TripTable(spark, table_name, str(tmp_path))


def test_scan_prunes_partitions_outside_date_range(spark, warehouse):
    table = warehouse.ensure_trip_table()
    table.append(
        create_trips_df(
            spark, [trip(str(day), f"2021-03-0{day} 00:00") for day in range(1, 6)]
        )
    )
    first_file, *_, second_last_file, last_file = data_files(table)
    for pruned_file in (first_file, second_last_file, last_file):
        pruned_file.write_bytes(b"deliberately not Parquet")
    start = datetime(2021, 3, 1, 19, tzinfo=timezone(timedelta(hours=-5)))
    assert_same_rows(
        table.scan(start, datetime(2021, 3, 4)).select("ride_id"), [("2",), ("3",)]
    )


def test_incomplete_commit_blocks_further_writes(spark, warehouse):
    table = failing_table(warehouse, 1)
    with pytest.raises(SimulatedFailure):
        table.append(create_trips_df(spark, [trip(None)]))
    with pytest.raises(RuntimeError, match="unfinished change"):
        table.append(create_trips_df(spark, [trip(None)]))
    assert warehouse.ensure_trip_table().scan().count() == 1


@pytest.mark.parametrize("renames", [0, 20, 70])
def test_failed_backfill_resumes_without_data_loss_or_duplicates(
    spark, warehouse, awkward_dir, renames
):
    staged_df = read_staged(spark, awkward_dir)
    staged_rows = read_rows(awkward_dir, "staged_trips")
    months = sorted({row["load_month"] for row in staged_rows})
    with pytest.raises(SimulatedFailure):
        loading.backfill_staged(
            failing_table(warehouse, renames), staged_df, months_per_pass=4
        )

    table = warehouse.ensure_trip_table()
    completed_months = table.completed_months()
    assert completed_months + loading.backfill_staged(table, staged_df) == months
    assert loading.backfill_staged(table, staged_df) == []

    def normalize_row(row: dict) -> tuple:
        """Convert a row to a tuple, reusing one NaN object so that NaNs compare equal, as they do in the merge."""
        return tuple(
            math.nan if row[name] != row[name] else row[name] for name in TRIP_COLUMNS
        )

    deliveries = (
        [normalize_row(row) for row in staged_rows if row["load_month"] == month]
        for month in months
    )
    assert_same_rows(table.scan(), brute_force.merge_deliveries([], *deliveries))
    assert_files_in_station_order(table)


def test_compaction_recovers_from_failure_with_one_sorted_file_per_partition(
    spark, warehouse, awkward_dir
):
    table = warehouse.ensure_trip_table()
    table.append(read_trips(spark, awkward_dir))
    table.append(read_staged(spark, awkward_dir))
    rows_before = rows(table.scan())
    with pytest.raises(SimulatedFailure):
        maintenance.compact(failing_table(warehouse, 6))

    table = warehouse.ensure_trip_table()
    assert_same_rows(table.scan(), rows_before)
    assert maintenance.compact(table) == []
    assert {size.files for size in table.sizes().values()} == {1}
    assert_files_in_station_order(table)


def test_compaction_splits_large_partition_by_station_range(spark, warehouse):
    table = warehouse.ensure_trip_table()
    for batch in range(6):
        trips = [trip(f"{batch}-{i}", start_station_id=f"{i:03}") for i in range(200)]
        table.append(
            create_trips_df(
                spark, [*trips, *([trip("q", "2021-03-02")] if batch < 2 else [])]
            )
        )
    report_df = maintenance.compact_and_report(table, target_bytes=16_000)
    large_partition, small_partition = sorted(rows(report_df))
    assert small_partition == (date(2021, 3, 2), 2, 1, 2, 1)
    assert (
        large_partition[:4] == (date(2021, 3, 1), 1200, 1200, 6)
        and large_partition[4] > 1
    )
    stations = (
        pq.read_table(file, partitioning=None)["start_station_id"]
        for file in data_files(table)[:-1]
    )
    ranges = sorted((column[0].as_py(), column[-1].as_py()) for column in stations)
    assert all(
        previous[1] <= current[0] for previous, current in zip(ranges, ranges[1:])
    )


def test_upsert_moves_corrected_ride_to_new_partition(spark, warehouse):
    table = warehouse.ensure_trip_table()
    table.append(
        create_trips_df(
            spark, [trip("moved", "2021-03-01"), trip("kept", "2021-03-05")]
        )
    )
    unaffected_file = data_files(table)[-1]
    staged_rows = [
        trip("moved", f"2021-03-0{month}", load_month=f"2021-0{month}")
        for month in (3, 4)
    ]
    for _ in range(2):
        maintenance.upsert_corrections(
            table,
            create_trips_df(spark, [*staged_rows, trip(None, load_month="2021-04")]),
        )
        stored_df = table.stored().select("ride_id", "trip_date")
        assert_same_rows(
            stored_df, [("moved", date(2021, 3, 4)), ("kept", date(2021, 3, 5))]
        )
    assert unaffected_file in data_files(table)


def test_reload_month_replaces_only_that_months_partitions(spark, warehouse):
    table = warehouse.ensure_trip_table()
    existing_rows = [
        trip("feb", "2021-02-28 23:59"),
        trip("gone", "2021-03-31"),
        trip("undated", None),
    ]
    table.append(create_trips_df(spark, existing_rows))
    unaffected_files = [
        file for file in data_files(table) if "2021-03" not in file.parent.name
    ]
    staged_rows = [
        trip(ride_id, "2021-03-02", load_month="2021-05")
        for ride_id in ("new", "feb", "undated", None)
    ]
    for _ in range(2):
        maintenance.reload_month(table, create_trips_df(spark, staged_rows), "2021-03")
        assert_same_rows(
            table.scan().select("ride_id"), [("feb",), ("undated",), ("new",), (None,)]
        )
    assert set(unaffected_files) < set(data_files(table))


def test_read_during_incomplete_commit_does_not_rename_files(spark, warehouse):
    warehouse.ensure_trip_table().append(create_trips_df(spark, [trip("old")]))
    with pytest.raises(SimulatedFailure):
        failing_table(warehouse, 1).append(create_trips_df(spark, [trip("new")]))
    root = Path(warehouse.root.removeprefix("file:"))
    paths_before = set(root.rglob("*"))
    assert_same_rows(
        warehouse.read_trips(start=datetime(2021, 3, 1)).select("ride_id"), [("old",)]
    )
    assert set(root.rglob("*")) == paths_before


def test_large_merge_does_not_shuffle_stored_ids(spark, warehouse, monkeypatch):
    monkeypatch.setattr(merge, "SMALL_DELIVERY_BYTES", 0)
    table = warehouse.ensure_trip_table()
    table.append(create_trips_df(spark, [trip("a"), trip("b")]))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ids_df = merge.find_existing_ids(
            create_trips_df(spark, [trip("b"), trip("c")]),
            table.scan(),
            table.ride_index(),
        )
        assert ids_df.collect() == [("b",)]
    plan = (
        ids_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert re.search(
        r"ShuffledHashJoin.*\n(?:(?!.*Exchange).*\n)*?.*FileScan.*ride_ids.*Bucketed: true",
        plan,
    )


def test_ride_index_stays_consistent_after_failure_upsert_and_reload(
    spark, warehouse, monkeypatch
):
    def merge_rides(table: TripTable, *ids: str) -> int:
        return loading.merge_new_rides(
            table,
            create_trips_df(spark, [trip(id_, "2021-04-01") for id_ in ids]),
            "2021-04",
        )

    monkeypatch.setattr(merge, "SMALL_DELIVERY_BYTES", 0)
    table = warehouse.ensure_trip_table()
    table.append(create_trips_df(spark, [trip("march", "2021-03-01")]))
    assert merge_rides(table, "march", "a") == 1
    with pytest.raises(SimulatedFailure):
        merge_rides(failing_table(warehouse, 2), "b")

    table = warehouse.ensure_trip_table()
    corrections = [
        trip(ride_id, "2021-04-02", load_month="2021-05") for ride_id in ("a", "c")
    ]
    maintenance.upsert_corrections(table, create_trips_df(spark, corrections))
    assert merge_rides(table, "march", "a", "b", "c", "d") == 1
    maintenance.reload_month(
        table,
        create_trips_df(spark, [trip("e", "2021-03-05", load_month="2021-05")]),
        "2021-03",
    )
    assert merge_rides(table, "march", "a", "e") == 1
    assert_same_rows(
        table.scan().select("ride_id"), [(ride_id,) for ride_id in ("march", *"abcde")]
    )


def test_sentinel_dates_support_append_compaction_and_upsert(spark, warehouse):
    table = warehouse.ensure_trip_table()
    sentinel_trips = [trip("first", "0001-01-01", 0), trip("last", "9999-12-31", 0)]
    for _ in range(2):
        table.append(create_trips_df(spark, sentinel_trips))
    assert maintenance.compact_and_report(table).select("files_after").collect() == [
        (1,),
        (1,),
    ]
    maintenance.upsert_corrections(
        table, create_trips_df(spark, [trip("first", load_month="2021-03")])
    )
    assert table.dates() == [date(2021, 3, 1), date(9999, 12, 31)]


def test_cleaning_assigns_first_rejection_reason_and_overwrites_both_tables(
    spark, warehouse
):
    coords = {"start_lat": 1.0, "start_lng": 0.0, "end_lat": 1.0, "end_lng": 1.0}
    valid = [trip("b", seconds=60, **coords), trip("c", "2021-03-02", 86_400, **coords)]
    invalid_by_reason = {
        "no_ride_id": trip(None, None),
        "missing_time": trip("b", seconds=None),
        "bad_duration": trip("b", seconds=59.9),
        "bad_position": trip("b"),
        "repeated_id": trip("b", seconds=60, rideable_type="after null", **coords),
        "repeated_ride": {**valid[0], "ride_id": "d"},
    }
    cleaned_df = cleaning.clean_trips(
        warehouse,
        create_trips_df(spark, [*invalid_by_reason.values(), *valid, valid[1]]),
    )
    expected = [
        *invalid_by_reason.items(),
        ("repeated_id", valid[1]),
        *((None, row) for row in valid),
    ]
    assert_same_rows(
        cleaned_df, [{**row, "reason": reason} for reason, row in expected]
    )
    assert_same_rows(
        cleaning.clean_trips(warehouse, create_trips_df(spark, valid[:1])),
        [{**valid[0], "reason": None}],
    )
