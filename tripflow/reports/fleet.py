"""Fleet usage and rebalancing. Trips are processed as departure and arrival events to avoid pairwise self-joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.time import (
    MICROS_PER_SECOND,
    day_start,
    duration_micros,
    start_of_day,
    utc_date,
)
from tripflow.operators.neighbours import count_neighbours
from tripflow.operators.running import balance_extremes, cumulative_window
from tripflow.operators.sightings import unpivot_trip_endpoints
from tripflow.operators.skew import skew_join
from tripflow.schema import ROUTE_COLUMNS
from tripflow.scratch import materialize


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips, the time of the peak, and the count at midnight.

    A trip is active over the half-open interval [started_at, ended_at), which may span multiple days.
    """
    delta = F.when(F.col("is_start"), 1).otherwise(-1)
    events = unpivot_trip_endpoints(trips.filter(duration_micros() > 0), "at").select(
        utc_date("at").alias("day"),
        "at",
        delta.alias("change"),
        F.when(F.col("at") == day_start("at"), delta)
        .otherwise(0)
        .alias("midnight_change"),
    )
    daily = balance_extremes(events, ["day"], sums=["midnight_change"])

    # The data is now one row per day. Forward-fill each closing balance across the following days with no events.
    closing_balance = F.sum("net").over(cumulative_window([], "day"))
    gap_days = F.when(
        closing_balance > 0,
        F.datediff(F.lead("day").over(Window.orderBy("day")), "day") - 1,
    ).otherwise(0)
    daily_balances = daily.withColumns(
        {"closing": closing_balance, "quiet_days": gap_days}
    )
    filled_balances = daily_balances.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "quiet_days"))
    )

    has_events = F.col("offset") == 0
    opening_balance = F.col("closing") - F.col("net")
    midnight_count = F.when(
        has_events, opening_balance + F.col("midnight_change")
    ).otherwise(F.col("closing"))
    peaks_after_midnight = has_events & (
        opening_balance + F.col("highest") > midnight_count
    )
    day = F.date_add("day", "offset")
    peaks = filled_balances.select(
        day.alias("day"),
        F.when(peaks_after_midnight, opening_balance + F.col("highest"))
        .otherwise(midnight_count)
        .alias("peak_trips"),
        F.when(peaks_after_midnight, F.col("highest_at"))
        .otherwise(start_of_day(day))
        .alias("peak_at"),
        midnight_count.alias("at_midnight"),
    )
    return peaks.filter(F.col("peak_trips") > 0)


def station_rebalancing_need(trips: DataFrame) -> DataFrame:
    """Return the bikes and free docks each station needed at the start of each day to serve that day's trips."""
    departure_flag = F.col("is_start").cast("int")
    events = unpivot_trip_endpoints(trips, "station_name", "at").select(
        F.col("station_name").alias("Station"),
        utc_date("at").alias("day"),
        "at",
        (1 - 2 * departure_flag).alias("change"),
        departure_flag.alias("departures"),
    )
    daily = balance_extremes(events.dropna(), ["Station", "day"], sums=["departures"])
    return daily.select(
        "Station",
        "day",
        "departures",
        (F.col("departures") + F.col("net")).alias("arrivals"),
        F.greatest(-F.col("lowest"), F.lit(0)).alias("bikes_needed"),
        F.greatest("highest", F.lit(0)).alias("docks_needed"),
    )


def group_rides(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Return trips that start and end within `tolerance_seconds` of others on the same route, with the match count."""
    trip_times = trips.dropna(subset=["started_at", "ended_at", *ROUTE_COLUMNS]).select(
        "ride_id",
        "started_at",
        *ROUTE_COLUMNS,
        F.unix_micros("started_at").alias("x"),
        F.unix_micros("ended_at").alias("y")
    )
    neighbour_counts = materialize(
        count_neighbours(
            trip_times, ROUTE_COLUMNS, tolerance_seconds * MICROS_PER_SECOND
        )
    )
    matched_trips = skew_join(trip_times, neighbour_counts, [*ROUTE_COLUMNS, "x", "y"])
    return matched_trips.drop("x", "y").withColumnRenamed("neighbours", "companions")
