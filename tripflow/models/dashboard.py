"""Ridership dashboard metrics, derived from the published models without reading the trips directly."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.time import start_of_day, month_start, weekday_name
from tripflow.models.definitions import (
    AVG_DURATION,
    DAILY_TRIPS,
    END_STATIONS,
    START_STATIONS,
)

TOP_STATIONS = 10


def dashboard_extract(
    models: Mapping[str, DataFrame], top_stations: int = TOP_STATIONS
) -> DataFrame:
    """Return one row per dashboard data point, with its `panel`, that panel's dimensions and its `value`.

    The panels are total_trips, trips_by_rider, trips_by_bike, trips_by_weekday, trips_by_month, trips_by_day,
    mean_minutes_by_weekday, top_start_stations and top_end_stations. The station charts exclude trips with a null
    station, which are counted in trips_without_start_station and trips_without_end_station. Durations stay at
    the model's grain, because averages cannot be rolled up without their weights.
    """
    daily_df = models[DAILY_TRIPS]
    panels = {
        "total_trips": _trips(daily_df),
        "trips_by_rider": _trips(daily_df, "CustomerType"),
        "trips_by_bike": _trips(daily_df, "RideableType"),
        "trips_by_weekday": _trips(
            daily_df, "CustomerType", weekday_name("Day").alias("DayOfWeek")
        ),
        "trips_by_month": _trips(
            daily_df,
            "CustomerType",
            "RideableType",
            start_of_day(month_start("Day")).alias("Period"),
        ),
        "trips_by_day": _trips(daily_df, "CustomerType", F.col("Day").alias("Period")),
        "mean_minutes_by_weekday": models[AVG_DURATION].withColumnRenamed(
            "TripDurationMins", "value"
        ),
    }
    for direction, weekly_df in (
        ("start", models[START_STATIONS]),
        ("end", models[END_STATIONS]),
    ):
        station_totals_df = _trips(
            weekly_df.filter(F.col("Station").isNotNull()), "Station"
        )
        panels[f"top_{direction}_stations"] = station_totals_df.orderBy(
            F.desc("value"), "Station"
        ).limit(top_stations)
        panels[f"trips_without_{direction}_station"] = _trips(
            weekly_df.filter(F.col("Station").isNull())
        )

    labelled_dfs = (
        panel_df.withColumn("panel", F.lit(panel)) for panel, panel_df in panels.items()
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
    return combined_df.select(
        "panel",
        "CustomerType",
        "RideableType",
        "DayOfWeek",
        "Station",
        "Period",
        "value",
    )


def _trips(counts_df: DataFrame, *dimensions: Column | str) -> DataFrame:
    return counts_df.groupBy(*dimensions).agg(
        F.coalesce(F.sum("TripsCount"), F.lit(0)).cast("double").alias("value")
    )
