"""Jobs that run the load plans on a dataset directory. Each uses a new warehouse in the shared directory."""

import logging
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.audits.intake import IntakeLog
from tripflow.models.publish import read_models, union_models
from tripflow.operators.merge import find_new_rides
from tripflow.plans import cleaning, loading, maintenance, retention, schedule, staging
from tripflow.scratch import ScratchDir, get_checkpoint_dir
from tripflow.sources.dataset import read_staged, read_table, read_trips
from tripflow.sources.lease import WriteConflictError
from tripflow.sources.stores import mount, open_safe_store
from tripflow.sources.trip_table import DAY_COLUMN, TripTable
from tripflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def monthly_load(
    spark: SparkSession, data_dir: str, run_date: date = date(2021, 7, 15)
) -> DataFrame:
    """Merge the archives for the month due on `run_date` into the trip table, and return the table."""
    warehouse, table = _create_warehouse_with_trips(spark, data_dir)
    loading.load_month(
        warehouse, read_table(spark, data_dir, "trip_archives"), run_date
    )
    return table.scan()


def load_on_object_store(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2021, 7, 15),
    store: str | None = None,
) -> DataFrame:
    """Run the monthly load with the raw zone and trip table on a store accessible only through the session config.

    The warehouse is a new directory under `store` (by default, the shared directory), accessed through a mount.
    A store on which an interrupted write could corrupt the table is rejected up front.
    """
    store = store or f"{get_checkpoint_dir(spark)}/tripflow"
    name = f"tripflow_{uuid4().hex}"
    open_safe_store(spark, store).make_folder(store)
    warehouse = Warehouse(spark, f"{mount(spark, store)}/{name}", name)
    warehouse.ensure_trip_table().append(read_trips(spark, data_dir))
    loading.load_month(
        warehouse, read_table(spark, data_dir, "trip_archives"), run_date
    )
    return warehouse.read_trips()


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2021, 7, 15),
    as_of: date = date(2021, 7, 15),
) -> DataFrame:
    """Load the latest month, publish the four models, and return their union."""
    warehouse, _ = _create_warehouse_with_trips(spark, data_dir)
    loading.refresh(
        warehouse, read_table(spark, data_dir, "trip_archives"), run_date, as_of
    )
    return union_models(read_models(warehouse))


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2020, 5, 15),
    as_of: date = date(2021, 7, 10),
) -> DataFrame:
    """Backfill an empty table from the archives of every month due since the first run, and return it."""
    warehouse = Warehouse.temporary(spark)
    loading.backfill(
        warehouse, read_table(spark, data_dir, "trip_archives"), first_run, as_of
    )
    return warehouse.ensure_trip_table().scan()


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run every month's load, and report each archive's record counts and rejection reason, if any."""
    return staging.audit_landing(
        Warehouse.temporary(spark).raw_zone.land(
            read_table(spark, data_dir, "trip_archives")
        )
    )


def merge_new_rides(
    spark: SparkSession, data_dir: str, month: str = "2021-06"
) -> DataFrame:
    """Merge one staged month into the trip table, and return the table."""
    _, table = _create_warehouse_with_trips(spark, data_dir)
    loading.merge_new_rides(
        table, read_staged(spark, data_dir).filter(F.col("load_month") == month), month
    )
    return table.scan()


def run_concurrent_loads(
    spark: SparkSession, data_dir: str, first: str = "2021-05", second: str = "2021-06"
) -> DataFrame:
    """Start a merge while another is in progress, retry it after the write conflict, and return the table."""
    warehouse, table = _create_warehouse_with_trips(spark, data_dir)

    def read_staged_month(month: str) -> DataFrame:
        return read_staged(spark, data_dir).filter(F.col("load_month") == month)

    def merge_second_month() -> None:
        loading.merge_new_rides(
            warehouse.reopened().ensure_trip_table(), read_staged_month(second), second
        )

    with table.writing(), ScratchDir(spark) as scratch:
        inserts = scratch.keep(
            find_new_rides(read_staged_month(first), table.scan(), table.ride_index())
        )
        try:
            merge_second_month()
        except WriteConflictError as exc:
            logger.warning("the merge of %s has to wait: %s", second, exc)
        table.append(inserts, months=[first])
    merge_second_month()
    return warehouse.read_trips()


def expire_table_history(
    spark: SparkSession, data_dir: str, pause_at: str = "2021-01"
) -> DataFrame:
    """Load all months with a lagging reader, compact, expire history, and report daily trips, reads and table size."""
    warehouse = Warehouse.temporary(spark)
    staged = read_staged(spark, data_dir)
    table = warehouse.ensure_trip_table()
    reader = IntakeLog(warehouse)
    reader.catch_up()
    loading.backfill_staged(table, staged.filter(F.col("load_month") < pause_at))
    paused_at = reader.catch_up()
    loading.backfill_staged(table, staged)
    maintenance.compact(table)
    warehouse.report("expired_folders", retention.expire_history(warehouse))
    reader.catch_up()
    warehouse.report("expired_folders", retention.expire_history(warehouse))

    read_counts = reader.added_around(paused_at).withColumnRenamed(DAY_COLUMN, "day")
    report = (
        retention.storage_by_day(table)
        .join(read_counts, F.col(DAY_COLUMN).eqNullSafe(F.col("day")), "left")
        .fillna(0)
    )
    return report.select(
        DAY_COLUMN, "trips", "read_before", "read_after", "live_bytes", "kept_bytes"
    )


def plan_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month that each scheduled or manual run loads, and whether that month has archives."""
    runs = read_table(spark, data_dir, "load_runs")
    archives = read_table(spark, data_dir, "trip_archives")
    return schedule.plan_load_runs(runs, archives)


def replay_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trip table from the scheduler's log, and report what each run added."""
    table = Warehouse.temporary(spark).ensure_trip_table()
    return schedule.replay_load_runs(
        table, read_table(spark, data_dir, "load_runs"), read_staged(spark, data_dir)
    )


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged version of each ride, and return the table."""
    _, table = _create_warehouse_with_trips(spark, data_dir)
    maintenance.upsert_corrections(table, read_staged(spark, data_dir))
    return table.scan()


def reload_month(
    spark: SparkSession, data_dir: str, month: str = "2021-03"
) -> DataFrame:
    """Overwrite one month's day partitions with the staged trips that started on those days, and return the table."""
    _, table = _create_warehouse_with_trips(spark, data_dir)
    maintenance.reload_month(table, read_staged(spark, data_dir), month)
    return table.scan()


def clean_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid, deduplicated rides to a clean table, quarantine the rest, and return both with rejection reasons."""
    return cleaning.clean_trips(Warehouse.temporary(spark), read_trips(spark, data_dir))


def _create_warehouse_with_trips(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, TripTable]:
    warehouse = Warehouse.temporary(spark)
    table = warehouse.ensure_trip_table()
    table.append(read_trips(spark, data_dir))
    return warehouse, table
