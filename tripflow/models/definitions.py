"""DataFrame definitions of the four analytics models.

No data cleaning is applied: duplicates, negative durations and missing stations are all included, and null keys
form their own groups. Days and weeks are always derived from the trip start time in UTC, and weeks start on Sunday.
The unsorted variants also accept streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import rounded_mean
from tripflow.functions.time import (
    day_start,
    duration_minutes,
    week_start,
    weekday_name,
)

# The names under which the models are published.
AVG_DURATION = "Avg_Trip_Duration_DOW"
START_STATIONS = "Top_Start_Stations_Weekly"
END_STATIONS = "Top_End_Stations_Weekly"
DAILY_TRIPS = "Trips_Count_Per_Customer_Bike_Daily"

RIDER_AND_BIKE = ["CustomerType", "RideableType"]


def customer_type() -> Column:
    return F.col("member_casual").alias("CustomerType")


def rideable_type() -> Column:
    return F.col("rideable_type").alias("RideableType")


def station_name(direction: str) -> Column:
    """Return the "start" or "end" station name column. Station IDs that share a name are grouped together."""
    return F.col(f"{direction}_station_name").alias("Station")


def count_trips(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("TripsCount"))


def order_by_week_and_trip_count(weekly_df: DataFrame) -> DataFrame:
    return weekly_df.orderBy("WEEK", F.desc("TripsCount"), "Station")


def trip_time_fields(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each trip's model dimensions, weekday, day, week and duration in whole minutes."""
    return trips.select(
        "ride_id",
        customer_type(),
        rideable_type(),
        F.col("start_station_name").alias("StartStation"),
        F.col("end_station_name").alias("EndStation"),
        weekday_name("started_at").alias("DayOfWeek"),
        day_start("started_at").alias("Day"),
        week_start("started_at").alias("WEEK"),
        duration_minutes().alias("DurationMins"),
        *extra_columns,
    )


def weekday_durations(trips: DataFrame) -> DataFrame:
    """Count and average non-null trip durations by rider type, bike type and weekday.

    Durations are truncated to whole minutes before averaging.
    """
    duration_count = F.count("DurationMins")
    return (
        trip_time_fields(trips)
        .groupBy(*RIDER_AND_BIKE, "DayOfWeek")
        .agg(
            duration_count.alias("timed_trips"),
            rounded_mean(F.sum("DurationMins"), duration_count).alias(
                "TripDurationMins"
            ),
        )
    )


def weekly_station_counts(trips: DataFrame, direction: str) -> DataFrame:
    return count_trips(
        trips, station_name(direction), week_start("started_at").alias("WEEK")
    )


def weekly_counts_by_direction(trips: DataFrame) -> DataFrame:
    """Compute weekly start and end station counts in a single pass, labelled by `direction`."""
    unpivoted_stations = F.stack(
        F.lit(2), F.lit("start"), "start_station_name", F.lit("end"), "end_station_name"
    )
    visits_df = trips.select(
        unpivoted_stations.alias("direction", "Station"),
        week_start("started_at").alias("WEEK"),
    )
    return count_trips(visits_df, "direction", "Station", "WEEK")


def daily_counts(trips: DataFrame) -> DataFrame:
    return count_trips(
        trips, customer_type(), rideable_type(), day_start("started_at").alias("Day")
    )


def avg_trip_duration_dow(trips: DataFrame) -> DataFrame:
    """Compute average minutes by rider type, bike type and weekday. Weekdays sort alphabetically, Friday first."""
    return (
        weekday_durations(trips)
        .drop("timed_trips")
        .orderBy(*RIDER_AND_BIKE, "DayOfWeek")
    )


def top_start_stations_weekly(trips: DataFrame) -> DataFrame:
    """Count departures per station and week, sorted by week and descending trip count."""
    return order_by_week_and_trip_count(weekly_station_counts(trips, "start"))


def top_end_stations_weekly(trips: DataFrame) -> DataFrame:
    """Count arrivals per station and trip start week, sorted by week and descending trip count."""
    return order_by_week_and_trip_count(weekly_station_counts(trips, "end"))


def trips_count_per_customer_bike_daily(trips: DataFrame) -> DataFrame:
    """Count trips per day, rider type and bike type. Days without trips are omitted."""
    return daily_counts(trips).orderBy("Day", *RIDER_AND_BIKE)
