"""Test that corrections shuffle and copy only the affected rows, and stay correct when many rows are affected."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, trip, create_trips_df
from tests.test_trip_table import data_files
from tripflow.models.definitions import DAILY_TRIPS
from tripflow.models.stored import update_models
from tripflow.operators import merge, sieve
from tripflow.plans import maintenance
from tripflow.sources import trip_table
from tripflow.sources.trip_table import STATION_ORDER
from tripflow.sources.warehouse import Warehouse
from tripflow.streaming.followers import StationBusySessions

STATION = {"start_station_name": "A", "end_station_id": "0"}
RIDES = [
    trip(
        f"r{i}",
        f"2021-03-0{1 + i % 2} 08:00",
        60 + i,
        start_station_id=str(i % 7),
        **STATION,
    )
    for i in range(400)
]


@pytest.fixture
def moved(monkeypatch):
    """Count the full trip rows passed to a shuffle, either for a join or to repartition before a write."""
    counts = Counter()

    def spy_on(module, func_name: str, counter_key: str) -> None:
        def counting_wrapper(df, *args):
            counts[counter_key] += df.count() if "ended_at" in df.columns else 0
            return original(df, *args)

        original = getattr(module, func_name)
        monkeypatch.setattr(module, func_name, counting_wrapper)

    spy_on(maintenance, "skew_join", "joined")
    spy_on(trip_table, "spread_over_tasks", "spread")
    return counts


def staged(spark, trips: list[dict]):
    return create_trips_df(spark, [{**row, "load_month": "2021-04"} for row in trips])


def test_correction_does_not_shuffle_unchanged_rides_from_same_day(
    spark, warehouse, moved
):
    table = warehouse.ensure_trip_table()
    sessions = StationBusySessions()
    table.append(create_trips_df(spark, RIDES))
    sessions.follow(warehouse, warehouse)
    moved.clear()
    correction = trip("r0", "2021-03-01 12:00", start_station_id="3", **STATION)
    maintenance.upsert_corrections(table, staged(spark, [correction]))

    assert moved == {"joined": 1, "spread": 1}
    assert_same_rows(table.scan(), [correction, *RIDES[1:]])
    assert_same_rows(
        sessions.follow(warehouse, warehouse).select("departures"),
        [(199,), (1,), (200,)],
    )
    for file in data_files(table):
        stations = [
            tuple(row.values())
            for row in pq.ParquetFile(file).read(STATION_ORDER).to_pylist()
        ]
        assert stations == sorted(stations)


def test_bloom_filter_false_positives_are_not_replaced(
    spark, warehouse, moved, monkeypatch
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", 1)
    table = warehouse.ensure_trip_table()
    unchanged = [*RIDES[40:], RIDES[40], trip(None), trip(None)]
    table.append(create_trips_df(spark, [*RIDES[:40], RIDES[0], *unchanged]))
    table.subscribe("reader")
    corrections = [{**row, "member_casual": "member"} for row in RIDES[:40]]
    maintenance.upsert_corrections(table, staged(spark, corrections))

    assert 100 < moved["joined"] < 400
    assert_same_rows(table.scan(), [*corrections, *unchanged])
    changes = [
        *({**row, "sign": 1} for row in corrections),
        *({**row, "sign": -1} for row in [*RIDES[:40], RIDES[0]]),
    ]
    assert_same_rows(warehouse.change_feed.read(after=0)[0], changes)


def test_correction_spanning_all_days_shuffles_only_affected_rides_and_updates_models(
    spark, warehouse, moved
):
    table = warehouse.ensure_trip_table()
    table.append(create_trips_df(spark, RIDES))
    update_models(warehouse)
    moved.clear()
    maintenance.upsert_corrections(
        table,
        staged(spark, [trip(ride_id, "2021-03-03 08:00") for ride_id in ("r0", "r1")]),
    )

    assert moved == {"joined": 2, "spread": 2}
    daily_counts_df = (
        update_models(warehouse.reopened()).read()[DAILY_TRIPS].select("TripsCount")
    )
    assert_same_rows(daily_counts_df, [(199,), (199,), (2,)], ordered=True)


@pytest.mark.parametrize(
    ("words", "compared"), [(sieve.FILTER_WORDS, range(120, 121)), (1, range(200, 480))]
)
def test_only_staged_rides_with_possible_duplicate_ids_are_joined(
    spark, monkeypatch, words, compared
):
    def counting_wrapper(df, *args):
        joined_counts.append(df.count())
        return skew_join(df, *args)

    joined_counts, skew_join = [], merge.skew_join
    monkeypatch.setattr(merge, "skew_join", counting_wrapper)
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    conflicting = [
        {**row, "member_casual": rider_type}
        for row in RIDES[:20]
        for rider_type in ("member", "casual")
    ]
    march_rows = [
        {**row, "load_month": "2021-03"} for row in [*RIDES, *RIDES[20:40], trip(None)]
    ]
    april_rows = [
        {**row, "load_month": "2021-04"}
        for row in [*conflicting, *conflicting[::2], trip(None)]
    ]
    deliveries_df = create_trips_df(
        spark, [*march_rows, *april_rows, trip("undated", load_month=None)]
    )

    assert_same_rows(
        merge.get_latest_versions(deliveries_df, "load_month"),
        [*conflicting, *RIDES[20:]],
    )
    assert sum(joined_counts) in compared


def test_large_write_uses_more_tasks_than_cores(spark, tmp_path):
    create_trips_df(spark, RIDES).repartition(6).write.parquet(
        input_dir := str(tmp_path / "trips")
    )
    # This session plans as if there were one core and each file held 20 MB.
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.openCostInBytes", "20m")
    table = Warehouse.temporary(session).ensure_trip_table()
    table.append(
        session.read.parquet(input_dir).withColumn(
            "member_casual", F.spark_partition_id().cast("string")
        )
    )

    assert_same_rows(
        table.scan().select("member_casual").distinct(), [("0",), ("1",), ("2",)]
    )
    assert_same_rows(table.scan().drop("member_casual"), RIDES)
    assert session.conf.get("spark.sql.files.maxPartitionBytes", None) is None
