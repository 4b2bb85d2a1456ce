"""Monthly loads, model refreshes and backfills.

Each acquires the trip table's write lease before reading or landing data. If another run holds the lease, it raises
`WriteConflictError` and changes nothing.
"""

import logging
from dataclasses import dataclass, field
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.models.publish import Materialization, publish_models
from tripflow.operators.merge import find_new_rides, find_new_rides_in_order
from tripflow.plans.schedule import get_due_month, get_due_months
from tripflow.plans.staging import stage_landing
from tripflow.scratch import ScratchDir
from tripflow.sources.archives import scan_archives
from tripflow.sources.trip_table import TripTable, month_position
from tripflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MONTHS_PER_PASS = 12


class MissingMonthError(LookupError):
    """The publisher has no archive for the month that is due."""


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: `months` were loaded, and `missing_months` were due but had no valid archive."""

    months: list[str]
    inserted_rows: int
    rejected_archives: DataFrame
    missing_months: list[str] = field(default_factory=list)


def merge_new_rides(
    table: TripTable, source: DataFrame, month: str, run_id: str | None = None
) -> int:
    """Insert a month's distinct rows whose ride id is not yet in the table, and return the inserted row count.

    Merging a month again reinserts its null-id rows, unless it is a retry with the same `run_id`.
    """
    with table.writing(), ScratchDir(table.spark) as scratch:
        inserts = find_new_rides(source, table.scan(), table.ride_index(), scratch)
        return table.append(inserts, run_id and f"run {run_id}", [month])


def load_month(
    warehouse: Warehouse, archives: DataFrame, run_date: date, run_id: str | None = None
) -> LoadResult:
    """Land, validate and merge the month that is due on `run_date`.

    Pass the scheduler's `run_id` to make retries idempotent. Raises `MissingMonthError`, before making any
    changes, if the month has no archive. If all its archives are rejected, neither the month nor the
    run is recorded, so a retry or a backfill loads it once an archive is fixed.
    """
    month = get_due_month(warehouse.spark, run_date)
    due_archives = scan_archives(archives, [month])
    if due_archives.select("file_name").isEmpty():
        raise MissingMonthError(f"no archive has been published for {month}")
    table = warehouse.ensure_trip_table()
    with table.writing(), ScratchDir(warehouse.spark) as scratch:
        landing = warehouse.raw_zone.land(due_archives)
        warehouse.replace_staging_table(month)
        staged = stage_landing(warehouse, landing, scratch)
        if not staged.accepted_months:
            return LoadResult(
                [], 0, staged.rejected, _report_missing(warehouse, [month])
            )
        inserted_count = merge_new_rides(table, staged.trips, month, run_id)
    logger.info("loaded %s: %d rows inserted", month, inserted_count)
    return LoadResult([month], inserted_count, staged.rejected)


def refresh(
    warehouse: Warehouse,
    archives: DataFrame,
    run_date: date,
    as_of: date,
    run_id: str | None = None,
    materialize: Materialization = "view",
) -> LoadResult:
    """Load the month that is due, then publish the models unless a newer month is already due at `as_of`."""
    result = load_month(warehouse, archives, run_date, run_id)
    if max(result.months + result.missing_months) >= get_due_month(
        warehouse.spark, as_of
    ):
        publish_models(warehouse, materialize)
    return result


def backfill(
    warehouse: Warehouse,
    archives: DataFrame,
    first_run: date,
    as_of: date,
    materialize: Materialization = "view",
) -> LoadResult:
    """Load every month due between two dates in one merge, then publish the models once.

    This is equivalent to loading the months one at a time, oldest first. A month without a valid archive
    is reported and left for a later run. Months that the table records as completed are skipped.
    """
    table = warehouse.ensure_trip_table()
    with table.writing(), ScratchDir(warehouse.spark) as scratch:
        completed = set(table.completed_months())
        months = [
            month
            for month in get_due_months(warehouse.spark, first_run, as_of)
            if month not in completed
        ]
        landing = warehouse.raw_zone.land(scan_archives(archives, months))
        staged = stage_landing(warehouse, landing, scratch)
        accepted = staged.accepted_months
        missing = _report_missing(
            warehouse, [month for month in months if month not in accepted]
        )
        inserted_count = table.append(
            _get_rows_to_insert(table, staged.trips, accepted, scratch), months=accepted
        )
    logger.info("loaded %d months: %d rows inserted", len(accepted), inserted_count)
    publish_models(warehouse, materialize)
    return LoadResult(accepted, inserted_count, staged.rejected, missing)


def backfill_staged(
    table: TripTable, staged: DataFrame, months_per_pass: int = MONTHS_PER_PASS
) -> list[str]:
    """Merge staged months in ascending order, resuming where an earlier call stopped. Returns the months merged.

    Each month is committed and marked as completed separately. Months are computed in batches to avoid
    reshuffling the existing ids for each one; an interruption loses at most one batch of work.
    """
    with table.writing():
        completed = set(table.completed_months())
        months = sorted(
            {row.load_month for row in staged.select("load_month").distinct().collect()}
            - completed
        )
        for start in range(0, len(months), months_per_pass):
            batch = months[start : start + months_per_pass]
            with ScratchDir(table.spark) as scratch:
                table.append_month_by_month(
                    _get_rows_to_insert(table, staged, batch, scratch),
                    "position",
                    batch,
                )
    return months


def _report_missing(warehouse: Warehouse, months: list[str]) -> list[str]:
    if months:
        warehouse.report(
            "missing_months",
            warehouse.spark.createDataFrame(pa.table({"load_month": months})),
        )
    return months


def _get_rows_to_insert(
    table: TripTable, staged: DataFrame, months: list[str], scratch: ScratchDir
) -> DataFrame:
    """Return the rows that merging `months` in order would insert, each with its month's `position` in that list."""
    incoming = staged.filter(F.col("load_month").isin(months)).withColumn(
        "position", month_position(months)
    )
    return find_new_rides_in_order(
        incoming, table.scan(), "position", table.ride_index(), scratch
    )
