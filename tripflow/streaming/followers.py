"""Incremental views over a warehouse's trip table that stay correct across merges, corrections and reloads.

Spark's file streams require immutable files, but trip table files can be rewritten. These views consume the table's
change feed instead. Each returns the same rows as the corresponding streaming query would over the current table.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import rounded_mean
from tripflow.functions.time import month_start, utc_date, week_of
from tripflow.models.definitions import RIDER_AND_BIKE, trip_time_fields
from tripflow.operators.intervals import build_partial_sessions, merge_sessions
from tripflow.schema import ELECTRIC_BIKE, TRIP_SCHEMA
from tripflow.scratch import ScratchDir
from tripflow.sources.change_feed import SIGN_COLUMN, to_change_rows
from tripflow.sources.dated_table import collect_distinct_days, day_filter
from tripflow.sources.period_table import PeriodTable
from tripflow.sources.warehouse import Warehouse
from tripflow.streaming.live_models import (
    SESSION_COLUMNS,
    SESSION_GAP_SECONDS,
    station_departures,
)


class IncrementalView(ABC):
    """An aggregate over a trip table that is materialized once and then updated from the change feed."""

    name: str

    def follow(self, source: Warehouse, target: Warehouse) -> DataFrame:
        """Refresh the view in `target` from the trips in `source`, which may be the same warehouse.

        Each change is applied exactly once, even across restarts. `source` retains changes until they are consumed.
        """
        empty_changes_df = to_change_rows(target.spark.createDataFrame([], TRIP_SCHEMA))
        table = target.period_table(
            f"followed_{self.name}",
            self._summary(empty_changes_df).schema,
            self._period(),
        )
        # Several warehouses may consume the same change feed, each tracking its own progress.
        consumer_suffix = (
            ""
            if target.root == source.root
            else f"-{sha256(target.root.encode()).hexdigest()[:16]}"
        )

        def apply_changes(changes_df: DataFrame, version: int, change_id: str) -> None:
            self._update(table, source, changes_df, change_id)

        source.follow_trips(self.name + consumer_suffix, table, apply_changes)
        return self._result(table.read())

    def snapshot(self, source: Warehouse) -> DataFrame:
        """Compute the view directly from the trip table, without writing or subscribing to the change feed."""
        return self._result(self._summary(to_change_rows(source.read_trips())))

    @abstractmethod
    def _summary(self, trips: DataFrame) -> DataFrame:
        """Aggregate trips into the rows to materialize."""

    @abstractmethod
    def _update(
        self,
        table: PeriodTable,
        source: Warehouse,
        changes_df: DataFrame,
        change_id: str,
    ) -> None:
        """Apply change rows to the materialized table in a single commit identified by `change_id`."""

    def _period(self) -> Column | None:
        return None

    def _result(self, summary_df: DataFrame) -> DataFrame:
        return summary_df


class _AdditiveView(IncrementalView):
    """Per-key sums maintained by adding inserts and subtracting deletes, without rescanning the trip table."""

    keys: Sequence[str]
    # Column holding each group's trip count. A group is deleted when its count reaches zero.
    size = "TripsCount"

    def _update(
        self,
        table: PeriodTable,
        source: Warehouse,
        changes_df: DataFrame,
        change_id: str,
    ) -> None:
        deltas_df = self._summary(changes_df)
        has_nonzero_delta = " OR ".join(
            f"{name} != 0" for name in deltas_df.drop(*self.keys).columns
        )
        with ScratchDir(table.spark) as scratch:
            table.add(
                scratch.keep(deltas_df.filter(has_nonzero_delta)),
                self.keys,
                change_id,
                keep=F.col(self.size) != 0,
            )


class DailyTripCounts(_AdditiveView):
    """Trip counts per day, rider type and bike type."""

    name = "daily_trip_counts"
    keys = (*RIDER_AND_BIKE, "Day")

    def _summary(self, trips: DataFrame) -> DataFrame:
        return (
            trip_time_fields(trips, SIGN_COLUMN)
            .groupBy(*self.keys)
            .agg(F.sum(SIGN_COLUMN).alias(self.size))
        )

    def _period(self) -> Column:
        return month_start("Day")


class WeeklyStationCounts(_AdditiveView):
    """Departure and arrival counts per station and week."""

    name = "weekly_station_counts"
    keys = ("direction", "Station", "WEEK")

    def _summary(self, trips: DataFrame) -> DataFrame:
        endpoints = F.stack(
            F.lit(2), F.lit("start"), "StartStation", F.lit("end"), "EndStation"
        )
        unpivoted_df = trip_time_fields(trips, SIGN_COLUMN).select(
            endpoints.alias("direction", "Station"), "WEEK", SIGN_COLUMN
        )
        return unpivoted_df.groupBy(*self.keys).agg(F.sum(SIGN_COLUMN).alias(self.size))

    def _period(self) -> Column:
        return month_start("WEEK")


class AvgTripDuration(_AdditiveView):
    """Count and mean length in minutes of trips with a known duration, per rider type, bike type and weekday."""

    name = "avg_trip_duration"
    keys = (*RIDER_AND_BIKE, "DayOfWeek")

    def _summary(self, trips: DataFrame) -> DataFrame:
        minutes = F.col("DurationMins")
        grouped = trip_time_fields(trips, SIGN_COLUMN).groupBy(*self.keys)
        timed_trips = _signed_sum(minutes.isNotNull()).alias("timed_trips")
        total_minutes = _signed_sum(minutes).alias("minutes")
        return grouped.agg(
            F.sum(SIGN_COLUMN).alias(self.size), timed_trips, total_minutes
        )

    def _result(self, summary_df: DataFrame) -> DataFrame:
        mean_minutes = F.when(
            F.col("timed_trips") > 0,
            rounded_mean(F.col("minutes"), F.col("timed_trips")),
        )
        return summary_df.select(
            *self.keys, "timed_trips", mean_minutes.alias("TripDurationMins")
        )


class SlidingStationDemand(_AdditiveView):
    """Departures per station over sliding event-time windows. Each window configuration has its own table."""

    keys = ("Station", "window_start", "window_end")
    size = "departures"

    def __init__(self, window_minutes: int = 60, slide_minutes: int = 30):
        self.name = f"station_demand_{window_minutes}_every_{slide_minutes}"
        self._window = partial(
            F.window,
            "started_at",
            f"{window_minutes} minutes",
            f"{slide_minutes} minutes",
        )

    def _summary(self, trips: DataFrame) -> DataFrame:
        grouped = station_departures(trips, SIGN_COLUMN).groupBy(
            "Station", self._window()
        )
        electric_count = _signed_sum(F.col("rideable_type") == ELECTRIC_BIKE).alias(
            "electric_departures"
        )
        counts_df = grouped.agg(F.sum(SIGN_COLUMN).alias(self.size), electric_count)
        window_bounds = (
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
        )
        return counts_df.select(
            "Station", *window_bounds, self.size, "electric_departures"
        )

    def _period(self) -> Column:
        return week_of("window_start")


class StationBusySessions(IncrementalView):
    """Sessions of continuous activity per station. Each session gap has its own table.

    Deleting a departure can split a session, so sessions cannot be maintained additively. They are stored as partial
    sessions per day, and the affected days are recomputed from the trip table. If a concurrent load modifies one of
    those days, its partial sessions reflect a newer table version than the others until the next refresh.
    """

    def __init__(self, gap_seconds: int = SESSION_GAP_SECONDS):
        self.name = f"busy_spells_{gap_seconds}"
        self._gap_seconds = gap_seconds

    def _summary(self, trips: DataFrame) -> DataFrame:
        departures = station_departures(trips).withColumn("day", utc_date("started_at"))
        return build_partial_sessions(
            departures, ["Station", "day"], "started_at", self._gap_seconds
        )

    def _update(
        self,
        table: PeriodTable,
        source: Warehouse,
        changes_df: DataFrame,
        change_id: str,
    ) -> None:
        if not table.dates():
            table.append(self._summary(source.read_trips()), change_id)
            return
        affected_days = collect_distinct_days(
            station_departures(changes_df), utc_date("started_at")
        )
        affected_months = collect_distinct_days(
            station_departures(changes_df), month_start("started_at")
        )
        unchanged_df = table.read(affected_months).filter(
            ~day_filter("day", affected_days)
        )
        table.replace(
            unchanged_df.unionByName(self._summary(source.read_days(affected_days))),
            affected_months,
            change_id,
        )

    def _period(self) -> Column:
        return month_start("first")

    def _result(self, summary_df: DataFrame) -> DataFrame:
        return merge_sessions(
            summary_df.drop("day"), ["Station"], self._gap_seconds
        ).toDF(*SESSION_COLUMNS)


def _signed_sum(value: Column) -> Column:
    """Sum a numeric or boolean column weighted by each change row's sign, treating null as 0."""
    return F.sum(F.col(SIGN_COLUMN) * F.coalesce(value.cast("long"), F.lit(0)))
