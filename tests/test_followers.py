from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import at, rows, trip, create_trips_df
from tests.test_trip_table import SimulatedFailure
from tripflow.plans import maintenance
from tripflow.plans.retention import trim_feed
from tripflow.sources.change_feed import ChangeFeed
from tripflow.sources.dataset import read_trips, stream_table
from tripflow.sources.warehouse import Warehouse
from tripflow.streaming import jobs
from tripflow.streaming.followers import (
    AvgTripDuration,
    DailyTripCounts,
    StationBusySessions,
)

STREAMING_JOBS = [
    jobs.stream_daily_trip_counts,
    jobs.stream_weekly_station_counts,
    jobs.stream_avg_trip_duration,
    jobs.stream_sliding_station_demand,
    jobs.stream_station_busy_spells,
]


def load(warehouse: Warehouse, *trips: dict) -> None:
    warehouse.ensure_trip_table().append(create_trips_df(warehouse.spark, trips))


def correct(warehouse: Warehouse, *trips: dict) -> None:
    staged_df = create_trips_df(
        warehouse.spark, [{**row, "load_month": "2021-06"} for row in trips]
    )
    maintenance.upsert_corrections(warehouse.ensure_trip_table(), staged_df)


def departure(ride_id: str, start: str) -> dict:
    return trip(ride_id, start, start_station_name="A")


def test_correction_splits_session_across_midnight_and_reads_only_affected_days(
    warehouse, monkeypatch
):
    def refresh_sessions() -> list[tuple]:
        return sorted(
            rows(
                StationBusySessions()
                .follow(warehouse, warehouse)
                .select("first_departure", "departures")
            )
        )

    start_times = ["2021-03-31 23:30", "2021-03-31 23:55", "2021-04-01 00:20"]
    load(warehouse, *map(departure, "abc", start_times))
    assert refresh_sessions() == [(at(start_times[0]), 3)]

    scanned_days, read_days = [], warehouse.read_days
    monkeypatch.setattr(
        warehouse,
        "read_days",
        lambda days: scanned_days.extend(map(str, days)) or read_days(days),
    )
    correct(warehouse, departure("b", "2021-04-09 12:00"))
    assert refresh_sessions() == [
        (at(start_times[0]), 1),
        (at(start_times[2]), 1),
        (at("2021-04-09 12:00"), 1),
    ]
    assert sorted(scanned_days) == ["2021-03-31", "2021-04-09"]


def test_empty_group_is_removed_and_group_without_durations_has_null_mean(warehouse):
    def refresh_means() -> list[tuple]:
        return sorted(
            row[2:] for row in rows(AvgTripDuration().follow(warehouse, warehouse))
        )

    assert refresh_means() == []
    load(warehouse, trip("a", "2021-03-01 08:00"))
    assert refresh_means() == [("Monday", 1, 10.0)]
    correct(warehouse, trip("a", "2021-03-02 08:00", None))
    assert refresh_means() == [("Tuesday", 0, None)]


def test_change_feed_consumers_advance_independently_and_recover_from_failure(
    spark, warehouse, monkeypatch
):
    def refresh_counts(target: Warehouse) -> list[tuple]:
        return rows(DailyTripCounts().follow(warehouse, target).select("TripsCount"))

    def raise_failure(*_) -> None:
        raise SimulatedFailure

    fast_consumer = Warehouse.temporary(spark)
    slow_consumer = Warehouse.temporary(spark)
    load(warehouse, trip("a"))
    assert refresh_counts(fast_consumer) == refresh_counts(slow_consumer) == [(1,)]
    load(warehouse, trip("b"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(ChangeFeed, "acknowledge", raise_failure)
        refresh_counts(fast_consumer)
    assert refresh_counts(fast_consumer) == [(2,)]
    trim_feed(warehouse)
    assert len(warehouse.change_feed.sizes()) == 1 and refresh_counts(
        slow_consumer
    ) == [(2,)]


def test_job_without_target_warehouse_is_read_only_and_runs_during_a_load(
    spark, warehouse
):
    load(warehouse, trip("a"))
    root = Path(warehouse.root.removeprefix("file:"))
    with warehouse.ensure_trip_table().writing():
        paths_before = set(root.rglob("*"))
        assert rows(
            jobs.stream_daily_trip_counts(spark, warehouse.root).select("TripsCount")
        ) == [(1,)]
        assert set(root.rglob("*")) == paths_before
    with pytest.raises(ValueError, match="rewritten in place"):
        stream_table(spark, warehouse.root, "trips")
