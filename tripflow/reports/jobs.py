"""Job entry points that run each report on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.reports import demand, durations, estimates, fleet, places, stations
from tripflow.sources.dataset import read_trips
from tripflow.sources.warehouse import Warehouse


def daily_trips_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily trip counts per rider and bike type, with a 7-day moving average and a running total."""
    return demand.daily_trips_trend(read_trips(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year trip growth per rider type."""
    return demand.monthly_growth(read_trips(spark, data_dir))


def ridership_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and mean minutes by month, rider type and bike type, with all subtotals."""
    return demand.ridership_subtotals(read_trips(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip demand by rider type, weekday and hour."""
    return demand.hourly_demand_profile(read_trips(spark, data_dir))


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with under half, or over twice, the baseline ridership of the preceding weeks."""
    return demand.unusual_demand_days(read_trips(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact trip duration percentiles by rider type, bike type and weekday."""
    return durations.duration_percentiles(read_trips(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in five-minute duration bins per rider and bike type."""
    return durations.duration_histogram(read_trips(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose duration is an outlier for their route."""
    return durations.route_duration_outliers(read_trips(spark, data_dir))


def station_directory(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the station table from the trips, overwrite any stored version, and return it."""
    directory = stations.station_directory(read_trips(spark, data_dir))
    return (warehouse or Warehouse.temporary(spark)).replace_table(
        "stations", directory
    )


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each station id, with validity dates."""
    return stations.station_name_history(read_trips(spark, data_dir))


def station_idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of a week or more with no departures or arrivals at a station, which may indicate a closure."""
    return stations.station_idle_spells(read_trips(spark, data_dir))


def top_ten_stations_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten busiest start and end stations, with their previous week's rank."""
    return stations.top_stations_weekly(read_trips(spark, data_dir), places=10)


def station_net_flow_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly net flow of bikes per station."""
    return stations.station_net_flow_weekly(read_trips(spark, data_dir))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between each pair of stations, in both directions."""
    return stations.origin_destination_matrix(read_trips(spark, data_dir))


def station_rider_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rider type counts and electric, weekend and round-trip shares per start station."""
    return stations.station_rider_mix(read_trips(spark, data_dir))


def trip_distance_and_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return straight-line distance (km) and speed by month, rider type and bike type."""
    return places.trip_distance_and_speed(read_trips(spark, data_dir))


def trip_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip starts and ends per grid cell."""
    return places.trip_heatmap(read_trips(spark, data_dir))


def nearest_station_for_dockless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station within 500 metres of each dockless trip start."""
    return places.nearest_station_for_dockless(read_trips(spark, data_dir))


def dockless_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of dockless pickups and drop-offs as candidate sites for new stations."""
    return places.dockless_hotspots(read_trips(spark, data_dir))


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, for fleet sizing."""
    return fleet.peak_bikes_in_use(read_trips(spark, data_dir))


def station_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bikes and free docks each station needed at the start of each day."""
    return fleet.station_rebalancing_need(read_trips(spark, data_dir))


def group_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start and end within a minute of another trip on the same route."""
    return fleet.group_rides(read_trips(spark, data_dir))


def approx_distinct_rides_and_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ride id and route counts per month and overall."""
    return estimates.distinct_rides_and_routes(read_trips(spark, data_dir))


def approx_rolling_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a weekly sketch per station, and estimate four-week destination counts from the stored sketches."""
    sketches = estimates.weekly_destination_sketches(read_trips(spark, data_dir))
    return estimates.rolling_destinations(
        Warehouse.temporary(spark).replace_table("destination_sketches", sketches)
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration percentiles per start station."""
    return estimates.station_duration_percentiles(read_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of all trips, with estimated counts."""
    return estimates.frequent_routes(read_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% stratified sample of trips, with sampling weights."""
    return estimates.stratified_trip_sample(read_trips(spark, data_dir))
