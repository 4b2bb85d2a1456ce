"""Edge-case tests for the reports, using small hand-written datasets."""

from datetime import date

from tests.support import (
    SQL_FILES,
    assert_same_rows,
    at,
    ride,
    run_sql,
    create_trips_df,
)
from tripflow.reports import fleet, jobs, stations


def test_peak_usage_counts_multi_day_trip_on_each_day(spark):
    trips = [
        ride("A", "B", "2021-03-01 23:00", 49 * 3600),
        ride("A", "B", "2021-03-03 08:00", 600),
        ride("A", "B", "2021-03-03 08:10", 600),
        ride("A", "B", "2021-03-09 08:00", 0),
    ]
    assert_same_rows(
        fleet.peak_bikes_in_use(create_trips_df(spark, trips)),
        [
            (date(2021, 3, 1), 1, at("2021-03-01 23:00"), 0),
            (date(2021, 3, 2), 1, at("2021-03-02"), 1),
            (date(2021, 3, 3), 2, at("2021-03-03 08:00"), 1),
        ],
    )


def test_rebalancing_nets_simultaneous_arrival_and_departure(spark):
    trips = [
        ride("A", "B", "2021-03-01 08:00", 600),
        ride("B", None, "2021-03-01 08:10", 600),
    ]
    day = date(2021, 3, 1)
    rebalancing_df = fleet.station_rebalancing_need(create_trips_df(spark, trips))
    assert_same_rows(rebalancing_df, [("A", day, 1, 0, 1, 0), ("B", day, 1, 1, 0, 0)])


def test_group_rides_match_within_one_minute_and_are_not_transitive(spark):
    starts = [
        "2021-03-01 23:59:00",
        "2021-03-02 00:00:00",
        "2021-03-02 00:01:00",
        "2021-03-02 00:02:00.000001",
    ]
    trips = [
        *(ride("A", "B", start) for start in starts),
        ride("A", "C", starts[0]),
        ride("A", "B", starts[0], 900),
    ]
    companions_df = fleet.group_rides(create_trips_df(spark, trips)).select(
        "started_at", "companions"
    )
    assert_same_rows(
        companions_df, [(at(starts[0]), 1), (at(starts[1]), 2), (at(starts[2]), 1)]
    )


def test_top_stations_report_previous_week_rank_outside_top_n(spark):
    weeks = {"2021-03-01": "AABBCDD", "2021-03-08": "CCCDDE", "2021-03-22": "C"}
    trips_df = create_trips_df(
        spark, [ride(name, None, day) for day, names in weeks.items() for name in names]
    )
    top_df = stations.top_stations_weekly(trips_df, places=2).select(
        "Station", "position", "previous_position"
    )
    assert_same_rows(
        top_df,
        [("A", 1, None), ("B", 2, None), ("C", 1, 4), ("D", 2, 3), ("C", 1, None)],
    )


def test_reverted_station_name_creates_new_version(spark):
    names = {1: "Old", 2: "Old", 5: "New", 9: "Old"}
    trips = [
        ride(name, None, f"2021-03-0{day}", start_station_id="7")
        for day, name in names.items()
    ]
    assert_same_rows(
        stations.station_name_history(create_trips_df(spark, trips)),
        [
            ("7", 1, "Old", date(2021, 3, 1), date(2021, 3, 5), 2),
            ("7", 2, "New", date(2021, 3, 5), date(2021, 3, 9), 1),
            ("7", 3, "Old", date(2021, 3, 9), None, 1),
        ],
    )


def test_station_directory_overwrites_existing_table(
    spark, warehouse, awkward_dir, sample_dir
):
    for input_dir in (sample_dir, awkward_dir):
        jobs.station_directory(spark, input_dir, warehouse)
    expected = run_sql(SQL_FILES["station_directory"].read_text(), awkward_dir)
    assert_same_rows(spark.table(warehouse.table_name("stations")), expected)
