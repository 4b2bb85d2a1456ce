import math
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_rows,
    records,
    rows,
    trip,
    trip_table,
    create_trips_df,
)
from tests.test_trip_table import SimulatedFailure, failing_table
from tripflow import cli, filesystem
from tripflow.audits.intake import IntakeLog
from tripflow.plans import jobs, maintenance
from tripflow.plans.retention import (
    expire_history,
    get_reader_backlogs,
    unregister_reader,
)
from tripflow.schema import TRIP_COLUMNS
from tripflow.sources.change_feed import UnknownReaderError
from tripflow.streaming.followers import DailyTripCounts


def run_expire_history(warehouse, **options) -> list[tuple[str, bool]]:
    return rows(expire_history(warehouse, **options).select("kind", "freed"))


def test_expiry_preserves_rows_for_lagging_reader_with_low_storage_overhead(
    spark, data_dir
):
    def count_daily_trips(months: list[str]) -> Counter:
        deliveries = (
            [normalize_row(row) for row in staged_rows if row["load_month"] == month]
            for month in months
        )
        return Counter(
            row[2] and row[2].date()
            for row in brute_force.merge_deliveries([], *deliveries)
        )

    def normalize_row(row: dict) -> tuple:
        return tuple(
            math.nan if row[name] != row[name] else row[name] for name in TRIP_COLUMNS
        )

    staged_rows = read_rows(data_dir, "staged_trips")
    months = sorted({row["load_month"] for row in staged_rows})
    final = count_daily_trips(months)
    initial = count_daily_trips([month for month in months if month < "2021-01"])
    report_df = jobs.expire_table_history(spark, data_dir)
    expected = [
        (day, trip_count, initial[day], trip_count - initial[day])
        for day, trip_count in final.items()
    ]
    assert_same_rows(report_df.drop("live_bytes", "kept_bytes"), expected)
    ((live_bytes, retained_bytes),) = rows(
        report_df.select("live_bytes", "kept_bytes").distinct()
    )
    assert live_bytes < retained_bytes < 1.2 * live_bytes + 50_000


def test_expiry_retains_only_live_files_after_repeated_compaction(spark, warehouse):
    table = warehouse.ensure_trip_table()
    for batch in range(10):
        table.append(create_trips_df(spark, [trip(f"{batch}-{i}") for i in range(200)]))
        maintenance.compact(table)
    assert run_expire_history(warehouse, keep=timedelta(days=1)) == []

    bytes_before = table.folder.files.size(table.folder.path).size_bytes
    report = records(expire_history(warehouse))
    assert [(row["kind"], row["freed"]) for row in report] == [("replaced", True)] * 9
    freed_bytes = bytes_before - table.folder.files.size(table.folder.path).size_bytes
    assert sum(row["size_bytes"] for row in report) == pytest.approx(
        freed_bytes, abs=200
    )
    assert (
        len(list(Path(warehouse.root.removeprefix("file:")).rglob("*part-*.parquet")))
        == 1
    )
    assert (
        run_expire_history(warehouse) == [] and warehouse.read_trips().count() == 2_000
    )


def test_change_is_retained_until_all_readers_acknowledge(spark, warehouse):
    reader = IntakeLog(warehouse)
    reader.catch_up()
    table = warehouse.ensure_trip_table()
    table.subscribe("slow")
    table.append(create_trips_df(spark, [trip("a")]))
    version = reader.catch_up()
    assert run_expire_history(warehouse) == []
    warehouse.change_feed.acknowledge("slow", version)
    assert run_expire_history(warehouse) == [("taken_changes", True)]


def test_unregistered_reader_does_not_block_expiry_and_rebuilds_on_next_run(
    spark, warehouse
):
    def refresh_counts() -> list[tuple]:
        return rows(DailyTripCounts().follow(warehouse, warehouse).select("TripsCount"))

    def append_trip(ride_id: str) -> None:
        warehouse.ensure_trip_table().append(create_trips_df(spark, [trip(ride_id)]))

    append_trip("a")
    assert refresh_counts() == [(1,)]
    append_trip("b")
    (backlog,) = get_reader_backlogs(warehouse)
    assert (backlog.reader, backlog.changes) == (
        "daily_trip_counts",
        1,
    ) and backlog.size_bytes > 0
    assert run_expire_history(warehouse) == []

    unregister_reader(warehouse, backlog.reader)
    append_trip("c")
    warehouse.change_feed.acknowledge(backlog.reader, backlog.version + 1)
    assert get_reader_backlogs(warehouse) == [] and run_expire_history(warehouse) == [
        ("taken_changes", True)
    ]
    with pytest.raises(UnknownReaderError):
        unregister_reader(warehouse, backlog.reader)

    assert refresh_counts() == [(3,)]
    append_trip("d")
    assert refresh_counts() == [(4,)] and [
        backlog.changes for backlog in get_reader_backlogs(warehouse)
    ] == [0]


def test_readers_command_lists_and_unregisters_readers(
    spark, warehouse, monkeypatch, capsys
):
    def run_readers_command(*options: str) -> list[str]:
        cli.main(["readers", "--warehouse", warehouse.root, *options])
        return capsys.readouterr().out.splitlines()[1:]

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    warehouse.ensure_trip_table().subscribe("slow")
    assert (
        run_readers_command() == ["slow\t1\t0\t0"]
        and run_readers_command("--release", "slow") == []
    )
    with pytest.raises(SystemExit, match="keeps no changes"):
        run_readers_command("--release", "slow")


@pytest.mark.parametrize(("renames", "stored"), [(0, 0), (1, 1)])
def test_draft_is_deleted_only_after_commit_completes_or_aborts(
    spark, warehouse, renames, stored
):
    with pytest.raises(SimulatedFailure):
        failing_table(warehouse, renames).append(create_trips_df(spark, [trip("a")]))
    assert run_expire_history(warehouse) == [("abandoned_draft", True)]
    assert warehouse.read_trips().count() == stored


def test_files_from_previous_process_are_reported_but_not_deleted(
    spark, warehouse, monkeypatch
):
    table = warehouse.ensure_trip_table()
    table.append(create_trips_df(spark, [trip("a")]))
    monkeypatch.setattr(filesystem, "_made_here", set())
    table.append(create_trips_df(spark, [trip("b")]))
    maintenance.compact(table)
    assert (
        run_expire_history(warehouse)
        == run_expire_history(warehouse)
        == [("replaced", False)]
    )


def test_preexisting_external_files_are_reported_but_not_deleted(spark, warehouse):
    (
        partition_dir := Path(warehouse.trip_location.removeprefix("file:"))
        / "trip_date=2021-03-01"
    ).mkdir(parents=True)
    pq.write_table(trip_table([trip("a")]), partition_dir / "imported.parquet")
    table = warehouse.ensure_trip_table()
    table.append(create_trips_df(spark, [trip("b")]))
    maintenance.compact(table)
    assert run_expire_history(warehouse) == [("replaced", False)]
