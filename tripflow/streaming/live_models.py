"""Streaming jobs that maintain aggregate tables. Each call processes the new trips and returns the updated table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.time import (
    MICROS_PER_SECOND,
    duration_micros,
    month_start,
    week_of,
)
from tripflow.models.definitions import (
    RIDER_AND_BIKE,
    daily_counts,
    station_name,
    weekday_durations,
    weekly_counts_by_direction,
)
from tripflow.operators.intervals import build_partial_sessions, merge_sessions
from tripflow.schema import ELECTRIC_BIKE
from tripflow.scratch import ScratchDir
from tripflow.sources.dated_table import collect_distinct_days
from tripflow.sources.period_table import PERIOD_COLUMN, PeriodTable
from tripflow.sources.warehouse import Warehouse
from tripflow.streaming.batches import process_available_batches

SESSION_GAP_SECONDS = 30 * 60
# Compact a week once it has this many times as many appended rows as compacted rows. This amortizes each compaction
# over the rows appended since the last one, so all compactions together rewrite at most 1.5 times the input.
COMPACTION_RATIO = 2
SESSION_COLUMNS = ["Station", "first_departure", "last_departure", "departures"]

_WINDOW_KEYS = ["Station", "window_start", "window_end"]


def daily_trip_counts(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Update and return trip counts per day, rider type and bike type."""
    keys = [*RIDER_AND_BIKE, "Day"]
    return _materialize_streaming_aggregate(
        warehouse, "daily_trip_counts", daily_counts(trips), keys, month_start("Day")
    )


def weekly_station_counts(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Update and return departure and arrival counts per station and week, in a single pass over the stream."""
    counts_df = weekly_counts_by_direction(trips)
    return _materialize_streaming_aggregate(
        warehouse,
        "weekly_station_counts",
        counts_df,
        ["direction", "Station", "WEEK"],
        month_start("WEEK"),
    )


def avg_trip_duration(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Update and return the count and mean minutes of trips with a duration, per rider type, bike type and weekday."""
    return _materialize_streaming_aggregate(
        warehouse,
        "avg_trip_duration",
        weekday_durations(trips),
        [*RIDER_AND_BIKE, "DayOfWeek"],
    )


def sliding_station_demand(
    warehouse: Warehouse,
    trips: DataFrame,
    length: str = "60 minutes",
    slide: str = "30 minutes",
) -> DataFrame:
    """Update and return departure counts per station over sliding event-time windows.

    There are about as many windows as trips, too many to keep in streaming state indefinitely. Each micro-batch's
    counts are appended to a table instead, so a window may have several stored rows, which are summed on read.
    """

    def count_by_window(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("Station", F.window("started_at", length, slide)).agg(
            F.count("*").alias("departures"),
            F.count_if(F.col("rideable_type") == ELECTRIC_BIKE).alias(
                "electric_departures"
            ),
        )
        bounds = (
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
        )
        return counts_df.select("Station", *bounds, "departures", "electric_departures")

    def sum_partial_counts(df: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).alias(name) for name in ("departures", "electric_departures")
        )
        return df.groupBy(*_WINDOW_KEYS).agg(*totals)

    departures_df = station_departures(trips)
    schema = _with_merged_flag(count_by_window(departures_df), True).schema
    table = warehouse.period_table(
        "sliding_station_demand", schema, week_of("window_start")
    )

    def append_and_compact(
        batch_df: DataFrame, change_id: str, scratch: ScratchDir
    ) -> None:
        if table.folder.is_applied(change_id):
            return
        counts_df = _with_merged_flag(
            scratch.keep(count_by_window(batch_df)), False
        ).withColumn(PERIOD_COLUMN, week_of("window_start"))
        weeks_to_compact = set()
        if existing_weeks := table.periods_of(counts_df).intersection(table.dates()):
            combined_df = (
                table.stored()
                .filter(table.on_dates(existing_weeks))
                .unionByName(counts_df.filter(table.on_dates(existing_weeks)))
            )
            needs_compaction = F.count_if(
                ~F.col("folded")
            ) >= COMPACTION_RATIO * F.count_if("folded")
            weeks_to_compact = collect_distinct_days(
                combined_df.groupBy(PERIOD_COLUMN)
                .agg(needs_compaction.alias("due"))
                .filter("due"),
                F.col(PERIOD_COLUMN),
            )
        output_df = (
            counts_df.withColumn("folded", ~table.on_dates(existing_weeks))
            .filter(~table.on_dates(weeks_to_compact))
            .drop(PERIOD_COLUMN)
        )
        if weeks_to_compact:
            compacted_df = sum_partial_counts(
                table.read(weeks_to_compact).unionByName(
                    counts_df.filter(table.on_dates(weeks_to_compact)).drop(
                        PERIOD_COLUMN
                    )
                )
            )
            output_df = output_df.unionByName(_with_merged_flag(compacted_df, True))
        table.replace(output_df, weeks_to_compact, change_id)

    process_available_batches(
        departures_df,
        warehouse.path("checkpoints", "sliding_station_demand"),
        append_and_compact,
    )
    return sum_partial_counts(table.read())


def station_busy_spells(
    warehouse: Warehouse, trips: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize departures by station. A late-arriving record may extend a stored session or merge two.

    Sessions are partitioned by the week they end in. A micro-batch only appends its own sessions, so its cost is
    independent of table size. After the backlog is processed, they are merged once with stored sessions within the gap.
    """
    departures_df = station_departures(trips).drop("rideable_type")

    def sessionize(df: DataFrame) -> DataFrame:
        return merge_sessions(
            build_partial_sessions(df, ["Station"], "started_at", gap_seconds),
            ["Station"],
            gap_seconds,
        )

    schema = _with_merged_flag(
        build_partial_sessions(departures_df, ["Station"], "started_at", gap_seconds),
        True,
    ).schema
    table = warehouse.period_table("busy_spells", schema, week_of("last"))

    def append_batch(batch_df: DataFrame, change_id: str, _: ScratchDir) -> None:
        table.append(
            _with_merged_flag(sessionize(batch_df), not table.dates()), change_id
        )

    process_available_batches(
        departures_df, warehouse.path("checkpoints", "busy_spells"), append_batch
    )
    _merge_appended_sessions(table, gap_seconds)
    return table.read().drop("folded").toDF(*SESSION_COLUMNS)


def station_departures(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the trips with a non-null start time and start `Station`."""
    return trips.select(
        station_name("start"), "started_at", "rideable_type", *extra_columns
    ).dropna(subset=["Station", "started_at"])


def _merge_appended_sessions(table: PeriodTable, gap_seconds: int) -> None:
    """Merge appended sessions with stored ones, rewriting only the affected weekly partitions.

    A week is affected if it contains an appended session, or a session within `gap_seconds` of the time range
    spanned by the same station's appended sessions in any one week.
    """
    appended_df = table.stored().filter(~F.col("folded"))
    if not (affected_weeks := collect_distinct_days(appended_df, F.col(PERIOD_COLUMN))):
        return
    time_ranges_df = appended_df.groupBy("Station", PERIOD_COLUMN).agg(
        F.min("first").alias("since"), F.max("last").alias("until")
    )
    distance_micros = F.greatest(
        duration_micros("last", "since"), duration_micros("until", "first")
    )
    candidates_df = (
        table.stored()
        .filter(~table.on_dates(affected_weeks))
        .join(time_ranges_df.drop(PERIOD_COLUMN), "Station")
    )
    affected_weeks |= collect_distinct_days(
        candidates_df.filter(distance_micros <= gap_seconds * MICROS_PER_SECOND),
        F.col(PERIOD_COLUMN),
    )
    table.replace(
        _with_merged_flag(
            merge_sessions(table.read(affected_weeks), ["Station"], gap_seconds), True
        ),
        affected_weeks,
    )


def _with_merged_flag(df: DataFrame, is_merged: bool) -> DataFrame:
    """Add the `folded` column, which flags whether rows have been merged with all overlapping stored rows."""
    return df.withColumn("folded", F.lit(is_merged))


def _materialize_streaming_aggregate(
    warehouse: Warehouse,
    name: str,
    aggregate_df: DataFrame,
    keys: list[str],
    period: Column | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows into a table and return the table's contents."""
    table = warehouse.period_table(name, aggregate_df.schema, period)

    def upsert_batch(
        updates_df: DataFrame, change_id: str, scratch: ScratchDir
    ) -> None:
        # Consuming the micro-batch advances Spark's state store, so materialize it even if it was already applied.
        table.upsert(scratch.keep(updates_df), keys, change_id)

    process_available_batches(
        aggregate_df,
        warehouse.path("checkpoints", name),
        upsert_batch,
        output_mode="update",
    )
    return table.read()
