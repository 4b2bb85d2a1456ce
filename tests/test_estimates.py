import math
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from tests.support import assert_same_rows, read_rows, records, rows, run_sql
from tripflow.reports import estimates, jobs
from tripflow.schema import TRIP_COLUMNS
from tripflow.sources.dataset import read_trips


def is_close(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= max(0.05 * exact_count, 2 * (exact_count > 0))


def route_of(row: dict) -> tuple | None:
    route = row["start_station_name"], row["end_station_name"]
    return None if None in route else route


def month_of(row: dict) -> str | None:
    return row["started_at"] and f"{row['started_at']:%Y-%m}"


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    trips_by_period = defaultdict(list)
    for row in read_rows(data_dir, "trips"):
        trips_by_period[month_of(row) or "unknown"].append(row)
        trips_by_period["all"].append(row)
    actual = rows(jobs.approx_distinct_rides_and_routes(spark, data_dir))
    assert {period: trip_count for period, trip_count, *_ in actual} == {
        period: len(trips) for period, trips in trips_by_period.items()
    }
    for period, _, ride_id_count, route_count in actual:
        assert is_close(
            ride_id_count,
            len({row["ride_id"] for row in trips_by_period[period]} - {None}),
        )
        assert is_close(
            route_count, len(set(map(route_of, trips_by_period[period])) - {None})
        )


def test_approx_rolling_destinations_are_within_tolerance(spark, data_dir):
    weekly_destinations = defaultdict(list)
    for row in read_rows(data_dir, "trips"):
        if row["started_at"] and route_of(row):
            day = row["started_at"].date()
            weekly_destinations[
                row["start_station_name"], day - timedelta(day.isoweekday() % 7)
            ].append(row["end_station_name"])
    actual = rows(jobs.approx_rolling_destinations(spark, data_dir))
    assert Counter((station, week.date()) for station, week, *_ in actual) == Counter(
        weekly_destinations.keys()
    )
    for station, week, departure_count, destination_count in actual:
        window_destinations = [
            destination
            for lag in range(4)
            for destination in weekly_destinations.get(
                (station, week.date() - timedelta(weeks=lag)), []
            )
        ]
        assert departure_count == len(window_destinations) and is_close(
            destination_count, len(set(window_destinations))
        )


def test_percentile_estimates_are_within_one_percent_in_rank(spark, data_dir):
    durations_by_station = defaultdict(list)
    for row in read_rows(data_dir, "trips"):
        if row["started_at"] and row["ended_at"]:
            durations_by_station[row["start_station_name"]].append(
                int((row["ended_at"] - row["started_at"]).total_seconds())
            )
    actual = rows(jobs.approx_duration_percentiles(spark, data_dir))
    assert {station: trip_count for station, trip_count, *_ in actual} == {
        station: len(durations) for station, durations in durations_by_station.items()
    }
    for station, trip_count, *percentiles in actual:
        for percent, estimate in zip((50, 90, 99), percentiles):
            low, high = (
                sorted(durations_by_station[station])[-(-trip_count * bound // 100) - 1]
                for bound in (percent - 1, percent + 1)
            )
            assert low <= estimate <= high


def assert_frequent_routes(actual: list[tuple], route_counts: Counter) -> None:
    total = route_counts.total()
    assert {
        route for route, count in route_counts.items() if count >= 0.001 * total
    } <= {row[:2] for row in actual}
    for origin, destination, estimate, reported_total in actual:
        exact_count = route_counts[origin, destination]
        assert (
            reported_total == total
            and exact_count >= 0.0005 * total
            and abs(estimate - exact_count) <= 0.0005 * total
        )


def test_finds_all_frequent_routes(spark, data_dir):
    route_counts = Counter(filter(None, map(route_of, read_rows(data_dir, "trips"))))
    assert_frequent_routes(
        rows(jobs.approx_frequent_routes(spark, data_dir)), route_counts
    )


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    station_id = F.when(
        F.col("id") % 5 == 0, F.floor(F.sqrt(F.col("id") % 9_973))
    ).otherwise(F.col("id"))
    trips_df = spark.range(0, 300_000, 1, 6).select(
        F.concat(F.lit("1:\U0001f600"), station_id).alias("start_station_name"),
        F.lit(":").alias("end_station_name"),
    )
    actual = rows(estimates.frequent_routes(trips_df))
    assert actual
    assert_frequent_routes(actual, Counter(rows(trips_df)))


def test_sample_has_exact_stratum_sizes_and_is_subset_of_input(spark, data_dir):
    trips = read_rows(data_dir, "trips")
    sample = records(jobs.stratified_trip_sample(spark, data_dir))
    stratum_sizes = Counter(
        (month_of(row), row["member_casual"], row["rideable_type"]) for row in trips
    )
    sample_sizes = Counter(
        (row["start_month"], row["member_casual"], row["rideable_type"], row["weight"])
        for row in sample
    )
    assert sample_sizes == {
        (*stratum, n / math.ceil(n / 100)): math.ceil(n / 100)
        for stratum, n in stratum_sizes.items()
    }

    def count_normalized_rows(trip_rows):
        return Counter(
            repr([row[name] for name in TRIP_COLUMNS]).replace("-0.0,", "0.0,")
            for row in trip_rows
        )

    assert count_normalized_rows(sample) <= count_normalized_rows(
        records(read_trips(spark, data_dir))
    )


def test_sample_is_deterministic_and_representative(spark, sample_dir):
    trips_df = read_trips(spark, sample_dir)
    sample_df = estimates.stratified_trip_sample(trips_df, one_in=5)
    assert_same_rows(
        estimates.stratified_trip_sample(trips_df.repartition(7, "end_lat"), one_in=5),
        rows(sample_df),
    )
    hourly_weights = Counter()
    for row in records(sample_df):
        hourly_weights[row["started_at"] and row["started_at"].hour] += row["weight"]
    hourly_counts = run_sql(
        "SELECT hour(started_at) AS hour, count(*) AS trips FROM trips GROUP BY ALL",
        sample_dir,
    )
    assert all(
        abs(hourly_weights[row["hour"]] - row["trips"]) < 0.02 * hourly_weights.total()
        for row in hourly_counts.to_pylist()
    )
