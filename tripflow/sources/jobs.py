"""Jobs that extract, parse and store the data in a dataset folder."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.scratch import materialize
from tripflow.sources import archives, trip_csv
from tripflow.sources.dataset import read_table, read_trips
from tripflow.sources.files import file_size
from tripflow.sources.quarantine import stage_with_quarantine
from tripflow.sources.warehouse import Warehouse


def scan_archives(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """List the published archives for the given months (all by default), with modification time and size."""
    archives_df = archives.scan_archives(
        read_table(spark, data_dir, "trip_archives"), months
    )
    size = file_size(archives_df).cast("long").alias("size_bytes")
    return archives_df.select("load_month", "file_name", "modified_at", size)


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every archive with size and checksum, flagging trip files and unreadable archives."""
    return archives.expand_archives(read_table(spark, data_dir, "trip_archives"))


def land_raw_csv(
    spark: SparkSession, data_dir: str, land_again: Sequence[str] = ("2021-06",)
) -> DataFrame:
    """Land every month's trip files, reload the months in `land_again`, and return the raw zone inventory."""
    warehouse = Warehouse.temporary(spark)
    raw_zone = warehouse.raw_zone
    archives_df = read_table(spark, data_dir, "trip_archives")
    landing = raw_zone.land(archives_df)
    warehouse.report(
        "unusable_archives",
        landing.archives().filter(F.col("problem").isNotNull()).drop("archive_key"),
    )
    raw_zone.land(archives.scan_archives(archives_df, land_again))
    return raw_zone.inventory()


def read_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw files into typed records. A file with any bad record is reported and skipped entirely."""
    records_df = materialize(
        trip_csv.parse_records(read_table(spark, data_dir, "raw_trip_files"))
    )
    rejected_df = Warehouse.temporary(spark).report(
        "rejected_files", trip_csv.rejected_files(records_df)
    )
    return trip_csv.filter_accepted_records(records_df, rejected_df)


def validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the short and bad records in each raw file, and flag whether it can be loaded."""
    return trip_csv.validate_files(read_table(spark, data_dir, "raw_trip_files"))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the good records from all raw files, then quarantine and return the bad records."""
    files_df = read_table(spark, data_dir, "raw_trip_files")
    return stage_with_quarantine(Warehouse.temporary(spark), files_df).drop("text")


def write_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trips by start day and station, then reopen the table and return them with their partition date."""
    warehouse = Warehouse.temporary(spark)
    warehouse.ensure_trip_table().append(read_trips(spark, data_dir))
    return warehouse.ensure_trip_table().stored()


def scan_trips_by_day_and_station(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2020, 7, 1, 6),
    end: datetime = datetime(2020, 10, 1, 18),
    stations: Sequence[str] = ("HB001", "007"),
) -> DataFrame:
    """Write all trips, then query them by time range and start station, using partition pruning."""
    table = Warehouse.temporary(spark).ensure_trip_table()
    table.append(read_trips(spark, data_dir))
    return table.scan(start, end, stations)
