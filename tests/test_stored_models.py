from pathlib import Path

import pytest

from tests.support import assert_same_rows, at, rows, trip, create_trips_df
from tests.test_trip_table import SimulatedFailure, failing_table
from tripflow.models.definitions import AVG_DURATION, DAILY_TRIPS, START_STATIONS
from tripflow.models.publish import publish_models, read_models
from tripflow.models.stored import TOTALS_TABLE, update_models
from tripflow.plans import loading, maintenance
from tripflow.sources.change_feed import ChangeFeed
from tripflow.sources.dataset import read_staged, read_trips
from tripflow.sources.period_table import PeriodTable


def daily_counts(warehouse) -> list[int]:
    return [row[-1] for row in rows(read_models(warehouse)[DAILY_TRIPS])]


def test_incremental_update_matches_full_rebuild_including_row_order(
    spark, warehouse, awkward_dir
):
    table = warehouse.ensure_trip_table()
    staged_df = read_staged(spark, awkward_dir)
    operations = [
        lambda: table.append(read_trips(spark, awkward_dir)),
        lambda: loading.merge_new_rides(
            table, staged_df.filter("load_month = '2021-06'"), "2021-06"
        ),
        lambda: maintenance.upsert_corrections(table, staged_df),
        lambda: (
            maintenance.compact(table),
            maintenance.reload_month(table, staged_df, "2021-03"),
        ),
    ]
    for operation in operations:
        operation()
        update_models(warehouse)
        rebuilt_warehouse = warehouse.reopened()
        rebuilt_warehouse.ensure_trip_table()
        publish_models(rebuilt_warehouse)
        for name, model_df in read_models(rebuilt_warehouse).items():
            assert_same_rows(
                read_models(warehouse)[name], model_df.toArrow(), ordered=True
            )


def test_correction_retracts_old_row_without_touching_other_partitions(
    spark, warehouse
):
    table = warehouse.ensure_trip_table()
    trips = [
        trip("moved", start_station_name="A"),
        trip("same day", seconds=None),
        trip("older", "2020-07-01"),
    ]
    table.append(create_trips_df(spark, trips))
    models = update_models(warehouse)
    totals_dir = Path(warehouse.path("derived", TOTALS_TABLE).removeprefix("file:"))
    unaffected_files = set(totals_dir.glob("stored_under=2020-*/*.parquet"))

    correction = trip(
        "moved", seconds=None, start_station_name="Z", load_month="2021-04"
    )
    maintenance.upsert_corrections(table, create_trips_df(spark, [correction]))
    changes_df, _ = warehouse.change_feed.read(after=0)
    assert_same_rows(
        changes_df.select("start_station_name", "sign"), [("A", -1), ("Z", 1)]
    )
    for file in Path(warehouse.trip_location.removeprefix("file:")).glob(
        "trip_date=*/*.parquet"
    ):
        file.write_bytes(b"deliberately not Parquet")
    models.catch_up()

    expected_weekly_counts = [
        (None, at("2020-06-28"), 1),
        (None, at("2021-02-28"), 1),
        ("Z", at("2021-02-28"), 1),
    ]
    assert rows(read_models(warehouse)[START_STATIONS]) == expected_weekly_counts
    assert rows(read_models(warehouse)[AVG_DURATION]) == [
        (None, None, "Monday", None),
        (None, None, "Wednesday", 10.0),
    ]
    assert len(unaffected_files) == 2 and unaffected_files == set(
        totals_dir.glob("stored_under=2020-*/*.parquet")
    )


@pytest.mark.parametrize(
    "step",
    [(PeriodTable, "add"), (ChangeFeed, "acknowledge")],
    ids=["storing", "acknowledging"],
)
def test_changes_apply_exactly_once_after_failed_update(
    spark, warehouse, monkeypatch, step
):
    def raise_failure(*_, **__):
        raise SimulatedFailure

    for expected in ([1], [2]):
        warehouse.ensure_trip_table().append(create_trips_df(spark, [trip(None)]))
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(*step, raise_failure)
            update_models(warehouse)
        warehouse = warehouse.reopened()
        update_models(warehouse)
        assert daily_counts(warehouse) == expected


def test_models_apply_only_committed_changes(spark, warehouse):
    models = update_models(warehouse)
    with pytest.raises(SimulatedFailure):
        failing_table(warehouse, 2).append(create_trips_df(spark, [trip("a")]))
    models.catch_up()
    assert daily_counts(warehouse) == []
    warehouse.ensure_trip_table()
    models.catch_up()
    assert daily_counts(warehouse) == [1]


def test_rows_inserted_and_deleted_between_updates_leave_no_aggregate(spark, warehouse):
    models = update_models(warehouse)
    table = warehouse.ensure_trip_table()
    table.append(create_trips_df(spark, [trip("a")]))
    maintenance.reload_month(
        table,
        create_trips_df(spark, [trip("b", "2021-04-01", load_month="2021-04")]),
        "2021-03",
    )
    models.catch_up()
    assert spark.table(warehouse.table_name(TOTALS_TABLE)).count() == 0


def test_models_are_rebuilt_when_change_history_is_missing(
    spark, warehouse, monkeypatch
):
    warehouse.ensure_trip_table().append(create_trips_df(spark, [trip("a")]))
    models = update_models(warehouse)
    monkeypatch.setattr(ChangeFeed, "readers", lambda self: {})
    warehouse.ensure_trip_table().append(create_trips_df(spark, [trip("b")]))
    models.catch_up()
    assert daily_counts(warehouse) == [2]
