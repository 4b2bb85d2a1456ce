"""Streaming ingestion: archives into the trip table, CSV files into staging, and new rides into a derived table."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripflow.functions.time import month_start, week_of
from tripflow.operators.merge import (
    find_new_rides,
    find_new_rides_in_order,
    anti_join_null_safe,
)
from tripflow.operators.skew import skew_join
from tripflow.plans.staging import stage_landing, unreadable
from tripflow.schema import TRIP_COLUMNS, TRIP_SCHEMA, project_trips
from tripflow.scratch import ScratchDir
from tripflow.sources.archives import scan_archives
from tripflow.sources.files import file_size, list_empty_files
from tripflow.sources.folder import JournaledFolder
from tripflow.sources.ride_index import RideIndex
from tripflow.sources.trip_csv import (
    filter_accepted_records,
    parse_records,
    rejected_files,
)
from tripflow.sources.trip_table import TripTable
from tripflow.sources.warehouse import Warehouse
from tripflow.streaming.batches import process_available_batches

RECORD_SCHEMA = StructType([StructField("file_name", StringType()), *TRIP_SCHEMA])
_HASHED_SCHEMA = StructType([*TRIP_SCHEMA, StructField("row_hash", LongType())])

# An archive backlog is committed in slices of about this size, which bounds reprocessing after an interruption.
SLICE_BYTES = 64 << 30


def ingest_new_archives(
    warehouse: Warehouse,
    archives: DataFrame,
    slice_bytes: int = SLICE_BYTES,
    after_merge: Callable[[], None] = lambda: None,
) -> TripTable:
    """Land, validate and merge the archives that have arrived on a stream since the last call.

    The result is equivalent to merging each archive individually, ordered by `modified_at` and then name,
    although each slice needs only one merge. The stream should deliver all available archives in a single batch,
    since ordering only applies within a batch. Ride ids are deduplicated against the table itself, so there is no
    cutoff for late data. `after_merge` is called after each slice is committed. The table's write lock is held
    throughout, which also prevents concurrent calls from using the stream's checkpoint.
    """
    table = warehouse.ensure_trip_table()

    def merge_batch(batch_df: DataFrame, change_id: str, scratch: ScratchDir) -> None:
        prefix = f"{change_id}-through-"
        for last_position, slice_df in _iter_archive_slices(
            batch_df, table.folder.last_applied(prefix) or 0, slice_bytes, scratch
        ):
            landing = warehouse.raw_zone.land(
                slice_df, replace=False, name=f"{prefix}{last_position}"
            )
            with ScratchDir(warehouse.spark) as slice_scratch:
                staged = stage_landing(warehouse, landing, slice_scratch)
                arrival_order = F.struct("modified_at", "archive").alias("arrival")
                arrivals_df = slice_scratch.keep(
                    landing.archives().select("archive_key", arrival_order)
                )
                incoming_df = skew_join(staged.trips, arrivals_df, ["archive_key"])
                inserts_df = find_new_rides_in_order(
                    incoming_df,
                    table.scan(),
                    "arrival",
                    table.ride_index(),
                    slice_scratch,
                )
                table.append(inserts_df, f"{prefix}{last_position}")
            after_merge()

    with table.writing():
        process_available_batches(
            archives, warehouse.path("checkpoints", "archives"), merge_batch
        )
    return table


def report_empty_archives(warehouse: Warehouse, folder: str, pattern: str) -> None:
    """Report currently empty archives in a watched directory as rejected, since the stream skips zero-byte files."""
    if (empty_files := list_empty_files(warehouse.spark, folder, pattern)) is not None:
        warehouse.report("rejected_archives", unreadable(scan_archives(empty_files)))


def _iter_archive_slices(
    archives: DataFrame, num_processed: int, slice_bytes: int, scratch: ScratchDir
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (last archive position, slice) pairs in arrival order, skipping the first `num_processed` archives."""
    # The window is unpartitioned, but only processes each archive's name, timestamp and size.
    arrival_window = Window.orderBy("modified_at", "file_name")
    metadata_df = archives.select(
        "modified_at", "file_name", file_size(archives).cast("long").alias("size")
    )
    byte_offset = F.sum("size").over(arrival_window) - F.col("size")
    ranked_df = metadata_df.withColumns(
        {
            "place": F.row_number().over(arrival_window),
            "slice": F.floor(byte_offset / slice_bytes),
        }
    )
    ranked_df = ranked_df.filter(F.col("place") > num_processed)
    slices = sorted(ranked_df.groupBy("slice").agg(F.max("place")).collect())
    if len(slices) == 1 and not num_processed:
        yield slices[0][1], archives
    elif slices:
        sliced_df = archives.join(ranked_df.select("file_name", "slice"), "file_name")
        sliced_df = scratch.keep(sliced_df.repartitionByRange("slice", "file_name"))
        yield from (
            (last_position, sliced_df.filter(F.col("slice") == slice_id).drop("slice"))
            for slice_id, last_position in slices
        )


def stage_new_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append the parsed records of newly arrived CSV files to a staging table, and return that table.

    A file with any invalid record is reported and rejected entirely. Records are not merged or deduplicated.
    """
    table = warehouse.period_table(
        "streamed_records", RECORD_SCHEMA, month_start("started_at")
    )

    def append_batch(batch_df: DataFrame, change_id: str, scratch: ScratchDir) -> None:
        if table.folder.is_applied(change_id):
            return
        records = scratch.keep(parse_records(batch_df))
        table.append(
            filter_accepted_records(
                records, warehouse.report("rejected_files", rejected_files(records))
            ),
            change_id,
        )

    process_available_batches(
        files, warehouse.path("checkpoints", "records"), append_batch
    )
    return table.read()


def append_unseen_rides(
    warehouse: Warehouse, staged_df: DataFrame, trips: DataFrame
) -> DataFrame:
    """Append each distinct streamed row whose id is not in `trips` exactly once, and return all rows appended so far.

    Duplicate rows share a start time, so each batch is compared by row hash against only the weekly partitions it
    overlaps. Full rows are read only for weeks with a hash match. The ids in `trips` are bucketed once per call,
    when the first large batch needs them.
    """
    spark = warehouse.spark
    table = warehouse.period_table(
        "unseen_rides", _HASHED_SCHEMA, week_of("started_at")
    )
    index_dir = ScratchDir(spark)
    index_name = warehouse.table_name(f"known_ids_{index_dir.path.rpartition('/')[2]}")
    index = RideIndex(JournaledFolder(spark, index_dir.path), index_name, lambda: trips)

    def append_batch(batch_df: DataFrame, change_id: str, scratch: ScratchDir) -> None:
        if table.folder.is_applied(change_id):
            return
        new_rides_df = scratch.keep(
            find_new_rides(batch_df, trips, index, scratch).withColumn(
                "row_hash", F.xxhash64(*TRIP_COLUMNS)
            )
        )
        if overlapping_weeks := table.periods_of(new_rides_df).intersection(
            table.dates()
        ):
            hash_matches_df = scratch.keep(
                new_rides_df.join(
                    table.read(overlapping_weeks).select("row_hash"),
                    "row_hash",
                    "left_semi",
                )
            )
            candidate_duplicates_df = table.read(
                table.periods_of(hash_matches_df)
            ).join(hash_matches_df, "row_hash", "left_semi")
            new_rides_df = anti_join_null_safe(new_rides_df, candidate_duplicates_df)
        table.append(new_rides_df, change_id)

    with index_dir:
        process_available_batches(
            project_trips(staged_df),
            warehouse.path("checkpoints", "unseen_rides"),
            append_batch,
        )
        index.unregister()
    return project_trips(table.read())
