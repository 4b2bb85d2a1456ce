"""Storage layout for a deployment: one root directory and one catalog namespace."""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from functools import cached_property, partial
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.filesystem import FileSystem, glob_literal
from tripflow.schema import TRIP_SCHEMA, project_trips
from tripflow.scratch import ScratchDir, write_and_read
from tripflow.sources.change_feed import ChangeFeed, to_change_rows
from tripflow.sources.dataset import table_path
from tripflow.sources.dated_table import Day, day_filter, sql_string_literal
from tripflow.sources.folder import JournaledFolder
from tripflow.sources.journal import read_consistent_snapshot
from tripflow.sources.period_table import PeriodTable
from tripflow.sources.raw_zone import RawZone
from tripflow.sources.stores import open_safe_store
from tripflow.sources.trip_table import (
    DAY_COLUMN,
    TripTable,
    read_trip_files,
    select_trips,
)

logger = logging.getLogger(__name__)

TRIP_TABLE = "trips"
STAGING_TABLE = "staged_month"

_SOURCE_VERSION_PREFIX = "trips through "


class Warehouse:
    """The raw zone, trip table, published models and load reports of one deployment.

    It can use any storage accessible through the session's Hadoop configuration. Storage without atomic renames is
    rejected on construction, before anything is written.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "tripflow"):
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"a namespace has only letters, digits and underscores, not {namespace!r}"
            )
        self.spark = spark
        self.files = open_safe_store(spark, root)
        self.root = self.files.qualify(root)
        self.namespace = namespace

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty, isolated warehouse in the shared scratch directory."""
        return cls(spark, ScratchDir(spark).path, f"tripflow_{uuid4().hex}")

    def reopened(self) -> Self:
        """Reopen the same storage under a new, empty namespace, as a run with its own catalog would see it."""
        return type(self)(self.spark, self.root, f"tripflow_{uuid4().hex}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def trip_location(self) -> str:
        """The trip table path. It matches the dataset layout, so that every report can also run on a warehouse."""
        return table_path(self.root, TRIP_TABLE)

    def table_name(self, name: str) -> str:
        """Return the qualified table name, creating the namespace on first use."""
        return f"{self._created_namespace}.{name}"

    @cached_property
    def _created_namespace(self) -> str:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {sql_string_literal(self.path('tables'))}"
        )
        return self.namespace

    @property
    def raw_zone(self) -> RawZone:
        return RawZone(self.spark, self.path("raw"))

    @property
    def change_feed(self) -> ChangeFeed:
        return ChangeFeed(self.spark, self.trip_location, self.files)

    def journaled_locations(self) -> list[str]:
        """List the trip table, raw zone and derived table directories that have a journal."""
        derived_locations = (
            self.path("derived", name)
            for name in self.files.names(self.path("derived"))
        )
        locations = (self.trip_location, self.path("raw"), *derived_locations)
        return [
            location
            for location in locations
            if self.files.exists(f"{location}/_journal")
        ]

    def ensure_trip_table(self) -> TripTable:
        """Open the trip table for writing, creating it if needed and completing any interrupted commit."""
        return TripTable(self.spark, self.table_name(TRIP_TABLE), self.trip_location)

    def read_trips(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        station_ids: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the stored trips with the same filters as `TripTable.scan`.

        Read-only and safe during a concurrent load: it returns the snapshot from before or after the load, or fails.
        """
        return select_trips(self._dated_trips(), start, end, station_ids)

    def read_days(self, days: Iterable[Day]) -> DataFrame:
        """Read the trips that started on the given days, with the same consistency guarantee as `read_trips`."""
        return project_trips(self._dated_trips().filter(day_filter(DAY_COLUMN, days)))

    def _dated_trips(self) -> DataFrame:
        return read_consistent_snapshot(
            self.spark,
            self.trip_location,
            partial(read_trip_files, self.spark, self.trip_location),
        )

    def follow_trips(
        self,
        consumer: str,
        target: PeriodTable,
        apply_changes: Callable[[DataFrame, int, str], None],
    ) -> int:
        """Apply unprocessed trip changes to a derived table exactly once, and return the source version reached.

        `apply_changes` receives the change rows, the resulting source version, and the change id it must commit
        under. That id tracks progress, so an interruption at any point neither loses nor duplicates rows. If the
        consumer is new or its changes were not retained, the target is truncated and rebuilt from a full snapshot.
        """
        feed = self.change_feed
        with target.writing():
            applied_version = target.folder.last_applied(_SOURCE_VERSION_PREFIX)
            acked_version = feed.readers().get(consumer)
            if (
                applied_version is not None
                and acked_version is not None
                and acked_version <= applied_version
            ):
                changes_df, version = feed.read(applied_version)
            else:
                trips, version = self.ensure_trip_table().subscribe(consumer)
                changes_df = to_change_rows(trips)
                if target.dates():
                    target.overwrite(target.read().limit(0))
            if changes_df is not None:
                apply_changes(changes_df, version, f"{_SOURCE_VERSION_PREFIX}{version}")
            feed.acknowledge(consumer, version)
        return version

    def period_table(
        self, name: str, schema: StructType, period: Column | None = None
    ) -> PeriodTable:
        """Open a derived table that is updated in place, creating it if needed."""
        return PeriodTable(
            self.spark,
            self.table_name(name),
            self.path("derived", name),
            schema,
            period,
        )

    def read_period_table(self, name: str, schema_ddl: str) -> DataFrame | None:
        """Read a table created by `period_table`, or return None if it is missing. Read-only; needs no catalog."""
        location = self.path("derived", name)
        if not self.files.exists(location):
            return None
        reader = self.spark.read.schema(schema_ddl).option("ignoreMissingFiles", False)
        return read_consistent_snapshot(
            self.spark, location, partial(reader.parquet, glob_literal(location))
        )

    def attach_trips(self, path: str) -> str:
        """Register external Parquet files as the namespace's trip table, for reading. No data is copied."""
        name = self.table_name(TRIP_TABLE)
        location = sql_string_literal(FileSystem(self.spark, path).qualify(path))
        self.spark.sql(
            f"CREATE TABLE {name} ({TRIP_SCHEMA.toDDL()}) USING parquet LOCATION {location}"
        )
        return name

    def replace_staging_table(self, month: str) -> str:
        """Point the staging table at a landed month, so that it can be queried with SQL. No files are modified.

        Malformed values appear as null. The merge reads the same files through the validating reader.
        """
        name = self.table_name(STAGING_TABLE)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"""
            CREATE TABLE {name} ({TRIP_SCHEMA.toDDL()}) USING csv
            OPTIONS (header true, multiLine true, escape '"', timeZone 'UTC', recursiveFileLookup true)
            LOCATION {sql_string_literal(self.raw_zone.month_location(month))}
            """)
        return name

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a derived table in the namespace from `df`, and read it back."""
        folder = JournaledFolder(self.spark, self.path("derived", name))
        with folder.writing(), folder.draft() as draft:
            write_and_read(df, f"{draft.path}/current")
            folder.publish(draft.path, replace=["current"])
        table = self.table_name(name)
        location = sql_string_literal(f"{folder.path}/current")
        schema_ddl = df.schema.toNullable().toDDL()
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema_ddl}) USING parquet LOCATION {location}"
        )
        return self.spark.table(table)

    def read_table(self, name: str) -> DataFrame | None:
        """Read a catalog table, falling back to the last output of `replace_table`, or else None. Read-only."""
        if self.spark.catalog.tableExists(table := f"{self.namespace}.{name}"):
            self.spark.catalog.refreshTable(table)
            return self.spark.table(table)
        location = self.path("derived", name, "current")
        return (
            self.spark.read.parquet(location) if self.files.exists(location) else None
        )

    def report(
        self, topic: str, findings: DataFrame, count: int | None = None
    ) -> DataFrame:
        """Write a run's findings to reports/<topic>/, log their `count` if nonzero, and read them back."""
        path = self.path(
            "reports", topic, f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )
        report_df = write_and_read(findings, path, self.spark)
        if count := report_df.count() if count is None else count:
            logger.warning("%d %s; see %s", count, topic.replace("_", " "), path)
        return report_df

    def reports(self, topic: str) -> DataFrame:
        """Read the findings for a topic across all runs."""
        return self.spark.read.option("recursiveFileLookup", True).parquet(
            self.path("reports", topic)
        )
