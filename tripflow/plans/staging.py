"""Parse archives into validated, typed rows. This module does not access the trip table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.skew import skew_join
from tripflow.schema import TRIP_COLUMNS
from tripflow.scratch import ScratchDir, materialize
from tripflow.sources.raw_zone import LandingResult, archive_key, parse_landed_month
from tripflow.sources.trip_csv import parse_records
from tripflow.sources.warehouse import Warehouse

# Maximum number of rejected archive keys (39 characters each) to broadcast.
BROADCAST_ARCHIVES = 100_000

_VALIDATION_COLUMNS = ["archive", "load_month", "reason", "bad_records", "archive_key"]


@dataclass(frozen=True)
class StagedArchives:
    """`trips` holds accepted archives' rows with `load_month` and `archive_key`; `rejected` lists rejected archives."""

    trips: DataFrame
    rejected: DataFrame
    accepted_months: list[str]


def stage_landing(
    warehouse: Warehouse, landing: LandingResult, scratch: ScratchDir
) -> StagedArchives:
    """Parse the landed files once, rejecting an entire archive if it is unusable or contains a bad record."""
    records = scratch.keep(parse_records(landing.files))
    validated = scratch.keep(_validate_archives(landing, records))
    is_rejected = F.col("reason").isNotNull()
    rejected_count, months = validated.agg(
        F.count_if(is_rejected),
        F.collect_set(F.when(~is_rejected, F.col("load_month"))),
    ).first()
    rejected = warehouse.report(
        "rejected_archives", validated.filter(is_rejected), rejected_count
    )

    lineage_cols = (
        parse_landed_month("file_name").alias("load_month"),
        archive_key("file_name").alias("archive_key"),
    )
    trips = records.select(*TRIP_COLUMNS, *lineage_cols)
    rejected_keys = rejected.select("archive_key")
    if rejected_count > BROADCAST_ARCHIVES:
        trips = skew_join(trips, rejected_keys, ["archive_key"], "left_anti")
    elif rejected_count:
        trips = trips.join(F.broadcast(rejected_keys), "archive_key", "left_anti")
    return StagedArchives(trips, rejected, sorted(months))


def audit_landing(landing: LandingResult) -> DataFrame:
    """Report each landed archive's total and bad record counts, and the `reason` if a load would reject it."""
    records = materialize(
        parse_records(landing.files).select("file_name", "record_number", "reason")
    )
    record_counts = records.groupBy(archive_key("file_name").alias("archive_key")).agg(
        F.count("*").alias("records")
    )
    audited = (
        _validate_archives(landing, records)
        .join(record_counts, "archive_key", "left")
        .fillna(0, "records")
    )
    is_accepted = F.col("reason").isNull().alias("accepted")
    return audited.select(
        "archive", "load_month", "records", "bad_records", "reason", is_accepted
    )


def unreadable(archives: DataFrame) -> DataFrame:
    """Build validation results that mark `archives` as unreadable, in the format reported by `stage_landing`."""
    result_cols = (
        F.lit("unreadable"),
        F.lit(0).cast("long"),
        F.lit(None).cast("string"),
    )
    return archives.select("file_name", "load_month", *result_cols).toDF(
        *_VALIDATION_COLUMNS
    )


def _validate_archives(landing: LandingResult, records: DataFrame) -> DataFrame:
    """Return each archive's bad record count and rejection reason: unreadable, no trip file, or first record error."""
    bad_records = records.filter(F.col("reason").isNotNull())
    errors = bad_records.groupBy(archive_key("file_name").alias("archive_key")).agg(
        F.count("*").alias("bad_records"),
        F.min_by("reason", F.struct("record_number", "reason")).alias("fault"),
    )
    validated = (
        landing.archives().join(errors, "archive_key", "left").fillna(0, "bad_records")
    )
    return validated.withColumn("reason", F.coalesce("problem", "fault")).select(
        *_VALIDATION_COLUMNS
    )
