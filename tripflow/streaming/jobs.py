"""Streaming jobs that run over a dataset directory.

Each job processes the source table's new files and then stops. Rerunning with the same `warehouse` resumes where the
last run ended, even after a failure; without one, the job starts in a new warehouse in the shared scratch directory.

If the dataset directory is itself a warehouse, the trip aggregates consume its change feed, including corrections.
Without a `warehouse` to resume from, they read a snapshot instead, so that no changes are retained for them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.time import utc_date
from tripflow.plans.maintenance import upsert_corrections
from tripflow.sources.dataset import is_warehouse, read_staged, read_trips, stream_table
from tripflow.sources.warehouse import Warehouse
from tripflow.streaming import followers, ingest, live_models


def ingest_arriving_archives(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    slice_bytes: int = ingest.SLICE_BYTES,
) -> DataFrame:
    """Merge archives into the trip table in arrival order, and return the table."""
    # The source files are not in arrival order, so list them all in one batch before sorting and slicing.
    archives = stream_table(spark, data_dir, "trip_archives", batch_bytes=None)
    return ingest.ingest_new_archives(
        warehouse or Warehouse.temporary(spark), archives, slice_bytes
    ).scan()


def stream_raw_csv_to_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage raw CSV files as they arrive, and count staged records and distinct ride ids per file and start date."""
    files = stream_table(spark, data_dir, "raw_trip_files")
    records = ingest.stage_new_files(warehouse or Warehouse.temporary(spark), files)
    return records.groupBy("file_name", utc_date("started_at").alias("trip_date")).agg(
        F.count("*").alias("records"), F.count_distinct("ride_id").alias("ride_ids")
    )


def stream_unseen_rides(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Emit the deduplicated staged rides that are not in the trip table."""
    staged_df = stream_table(spark, data_dir, "staged_trips")
    return ingest.append_unseen_rides(
        warehouse or Warehouse.temporary(spark), staged_df, read_trips(spark, data_dir)
    )


def stream_daily_trip_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update daily trip counts by rider type and bike type."""
    return _run_live_model(
        spark,
        data_dir,
        warehouse,
        live_models.daily_trip_counts,
        followers.DailyTripCounts(),
    )


def stream_weekly_station_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update weekly departure and arrival counts per station."""
    return _run_live_model(
        spark,
        data_dir,
        warehouse,
        live_models.weekly_station_counts,
        followers.WeeklyStationCounts(),
    )


def stream_avg_trip_duration(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update the average trip duration by rider type, bike type and weekday."""
    return _run_live_model(
        spark,
        data_dir,
        warehouse,
        live_models.avg_trip_duration,
        followers.AvgTripDuration(),
    )


def stream_sliding_station_demand(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update departure counts per station over one-hour windows that slide every 30 minutes."""
    return _run_live_model(
        spark,
        data_dir,
        warehouse,
        live_models.sliding_station_demand,
        followers.SlidingStationDemand(),
    )


def stream_station_busy_spells(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally sessionize each station's departures with a maximum gap of 30 minutes."""
    return _run_live_model(
        spark,
        data_dir,
        warehouse,
        live_models.station_busy_spells,
        followers.StationBusySessions(),
    )


def update_sessions_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build station sessions, then refresh them after upserting staged rides that correct or move stored rides."""
    warehouse = Warehouse.temporary(spark)
    sessions_view = followers.StationBusySessions()
    warehouse.ensure_trip_table().append(read_trips(spark, data_dir))
    sessions_view.follow(warehouse, warehouse)
    upsert_corrections(warehouse.ensure_trip_table(), read_staged(spark, data_dir))
    return sessions_view.follow(warehouse, warehouse)


def _run_live_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    run_file_stream: Callable[[Warehouse, DataFrame], DataFrame],
    view: followers.IncrementalView,
) -> DataFrame:
    if not is_warehouse(spark, data_dir):
        return run_file_stream(
            warehouse or Warehouse.temporary(spark),
            stream_table(spark, data_dir, "trips"),
        )
    source = Warehouse(spark, data_dir).reopened()
    return view.follow(source, warehouse) if warehouse else view.snapshot(source)
