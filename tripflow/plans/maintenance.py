"""Trip table maintenance: upserts, month reloads and compaction.

Each acquires the table's write lease and rewrites only the affected day partitions, in a single commit.
"""

import logging
import math
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.time import start_of_day
from tripflow.operators.merge import find_new_rides, get_latest_versions, ride_ids
from tripflow.operators.sieve import split_by_bloom_filter
from tripflow.operators.skew import skew_join
from tripflow.schema import TRIP_COLUMNS, project_trips
from tripflow.scratch import ScratchDir
from tripflow.sources.change_feed import to_change_rows
from tripflow.sources.dated_table import Day, collect_distinct_days
from tripflow.sources.trip_table import (
    DAY_COLUMN,
    STATION_ORDER,
    TripTable,
    cluster_by_station,
)

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 << 20


def upsert_corrections(table: TripTable, staged: DataFrame) -> None:
    """Upsert the latest staged version of each ride, even if that moves it to another day partition.

    Staged rows with a null id cannot match and are skipped, which keeps the upsert idempotent.
    Only the table's ids and possibly outdated rows are shuffled. Other rows in the affected partitions are copied.
    """
    with table.writing(), ScratchDir(table.spark) as scratch:
        latest = scratch.keep(get_latest_versions(staged, "load_month", scratch))
        stored_ids = table.stored().select("ride_id", DAY_COLUMN)
        outdated = scratch.keep(
            skew_join(stored_ids, ride_ids(latest), ["ride_id"], "left_semi").distinct()
        )
        days = collect_distinct_days(outdated, F.col(DAY_COLUMN))
        affected = project_trips(table.stored().filter(table.on_dates(days)))
        id_hash = F.xxhash64("ride_id")
        candidates, unchanged = split_by_bloom_filter(
            affected, [id_hash], outdated.select(id_hash.alias("hash")), scratch
        )
        outdated_flags = ride_ids(outdated).withColumn("is_outdated", F.lit(True))
        flagged = scratch.keep(
            skew_join(candidates, outdated_flags, ["ride_id"], "left")
        )
        unmatched = project_trips(flagged.filter(F.col("is_outdated").isNull()))
        replaced = flagged.filter("is_outdated")
        table.replace_days(
            unmatched.unionByName(latest),
            days,
            difference=to_change_rows(latest, replaced),
            staying=unchanged,
        )


def reload_month(table: TripTable, staged: DataFrame, month: str) -> None:
    """Overwrite the day partitions of `month` (YYYY-MM) with the staged trips that started in that month.

    A staged row is skipped if its id already exists in another month. Days without staged rows end up empty.
    """
    month_start = date.fromisoformat(f"{month}-01")
    next_month = (month_start + timedelta(days=31)).replace(day=1)
    days = [
        month_start + timedelta(days=offset)
        for offset in range((next_month - month_start).days)
    ]
    started_at = F.col("started_at")
    started_in_month = (started_at >= start_of_day(F.lit(month_start))) & (
        started_at < start_of_day(F.lit(next_month))
    )
    with table.writing(), ScratchDir(table.spark) as scratch:
        remaining = table.stored().filter(
            ~table.on_dates(days) | F.col(DAY_COLUMN).isNull()
        )
        table.replace_days(
            find_new_rides(staged.filter(started_in_month), remaining, scratch=scratch),
            days,
            drops_ids=True,
        )


def compact(table: TripTable, target_bytes: int = TARGET_FILE_BYTES) -> list[Day]:
    """Compact the day partitions whose files average under half the target size, and return those days.

    A partition that fits the target becomes one file. A larger one is range-partitioned by station, so its files do
    not overlap and each station's trips span few files. The ride id index is also compacted.
    """
    with table.writing():
        days = _compact_days(table, target_bytes)
        table.ride_index().compact()
    logger.info("compacted %d days", len(days))
    return days


def _compact_days(table: TripTable, target_bytes: int) -> list[Day]:
    sizes = {
        day: size.size_bytes
        for day, size in table.sizes().items()
        if size.files > 1 and size.size_bytes < size.files * target_bytes / 2
    }
    if sizes:
        is_large = table.on_dates(
            day for day, size_bytes in sizes.items() if size_bytes > target_bytes
        )
        # The hash is a tiebreaker that lets a range boundary fall within one route, even between duplicate rows.
        range_keys = [
            *map(F.col, STATION_ORDER),
            F.xxhash64(F.col("_metadata.file_path"), "_metadata.row_index"),
        ]
        trips = (
            table.stored()
            .filter(table.on_dates(sizes))
            .withColumn("_range", F.when(is_large, F.struct(*range_keys)))
        )
        num_partitions = max(
            math.ceil(sum(sizes.values()) / target_bytes),
            table.spark.sparkContext.defaultParallelism,
        )
        repartitioned = trips.repartitionByRange(
            num_partitions, DAY_COLUMN, "_range"
        ).select(*TRIP_COLUMNS, DAY_COLUMN)
        table.write(cluster_by_station(repartitioned), replace=sizes)
    return list(sizes)


def compact_and_report(
    table: TripTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the table, then report each day's trip count, distinct ride id count and file counts before and after."""
    before = table.sizes()
    compact(table, target_bytes)
    after = table.sizes()
    file_counts = pa.table(
        {
            "day": pa.array([day and str(day) for day in after], pa.string()),
            "files_before": pa.array([before[day].files for day in after], pa.int64()),
            "files_after": pa.array(
                [size.files for size in after.values()], pa.int64()
            ),
        }
    )
    aggregations = (
        F.count("*").alias("trips"),
        F.count_distinct("ride_id").alias("ride_ids"),
    )
    daily_counts = table.stored().groupBy(DAY_COLUMN).agg(*aggregations)
    join_condition = F.col(DAY_COLUMN).eqNullSafe(F.col("day").cast("date"))
    return daily_counts.join(
        table.spark.createDataFrame(file_counts), join_condition
    ).drop("day")
