"""Audit jobs that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.audits import deliveries, stored
from tripflow.operators import merge
from tripflow.sources.dataset import read_staged, read_trips


def distinct_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each staged month and count the occurrences of each row."""
    return merge.deduplicate_with_counts(read_staged(spark, data_dir))


def unseen_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge: return the staged rows whose ride ID is not in the trip table."""
    return merge.unseen_rides(read_staged(spark, data_dir), read_trips(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected merge outcome of each staged month and the table's row count after each."""
    return deliveries.load_reconciliation(
        read_staged(spark, data_dir), read_trips(spark, data_dir)
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections that an insert-only merge discards."""
    return deliveries.ignored_corrections(
        read_staged(spark, data_dir), read_trips(spark, data_dir)
    )


def late_rides_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start months in each delivery and how late their rides arrived."""
    return deliveries.late_rides_by_month(read_staged(spark, data_dir))


def profile_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each staged month to detect drift before merging."""
    return deliveries.profile_columns(read_staged(spark, data_dir))


def conflicting_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ride IDs with conflicting rows in the trip table."""
    return stored.conflicting_ride_ids(read_trips(spark, data_dir))


def rides_under_several_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides stored under more than one ID in the trip table."""
    return stored.rides_under_several_ids(read_trips(spark, data_dir))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month with missing IDs, timestamps, stations or coordinates, or implausible durations."""
    return stored.trip_quality_report(read_trips(spark, data_dir))
