"""The trip table, partitioned by UTC start date, with each file sorted by start station id and then end station id.

Two auxiliary datasets are created on demand in the table directory and then updated atomically with the table: the
ride id index and the change feed.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.filesystem import FileSystem, glob_literal
from tripflow.functions.time import utc_date
from tripflow.schema import TRIP_COLUMNS, TRIP_SCHEMA, project_trips
from tripflow.sources.change_feed import SIGN_COLUMN, ChangeFeed, to_change_rows
from tripflow.sources.dated_table import (
    DatePartitionedTable,
    Day,
    spread_over_tasks,
    write_partitions,
)
from tripflow.sources.folder import partition_name
from tripflow.sources.ride_index import RideIndex

DAY_COLUMN = "trip_date"
STATION_ORDER = ["start_station_id", "end_station_id"]

_MONTH_CHANGE_PREFIX = "month "


def cluster_by_station(df: DataFrame, *leading_cols: str) -> DataFrame:
    """Sort within partitions by day and station, so that Parquet statistics allow data skipping by station."""
    return df.sortWithinPartitions(*leading_cols, DAY_COLUMN, *STATION_ORDER)


def month_position(months: Sequence[str]) -> Column:
    """Return the zero-based index of a row's `load_month` in `months`."""
    return (
        F.array_position(F.lit(list(months)).cast("array<string>"), F.col("load_month"))
        - 1
    ).cast("int")


def read_trip_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the trips at a location with their partition column, bypassing the catalog and modifying nothing."""
    reader = spark.read.schema(f"{TRIP_SCHEMA.toDDL()}, {DAY_COLUMN} DATE").option(
        "ignoreMissingFiles", False
    )
    return reader.parquet(glob_literal(location))


def select_trips(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    station_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Filter trips by start time in [start, end) and by start station id. Naive datetimes are treated as UTC.

    Spark prunes partitions only on the partition column, so each bound is applied to that column as well.
    """
    if start is not None:
        start = _to_utc(start)
        df = df.filter(
            (F.col(DAY_COLUMN) >= start.date()) & (F.col("started_at") >= start)
        )
    if end is not None:
        end = _to_utc(end)
        last_day = (end - timedelta(microseconds=1)).date()
        df = df.filter((F.col(DAY_COLUMN) <= last_day) & (F.col("started_at") < end))
    if station_ids is not None:
        df = df.filter(F.col("start_station_id").isin(list(station_ids)))
    return project_trips(df)


class TripTable(DatePartitionedTable):
    """A date-partitioned table of trips that tracks which months have been merged."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        files: FileSystem | None = None,
    ):
        super().__init__(spark, name, location, TRIP_SCHEMA, DAY_COLUMN, files)
        self._changes = ChangeFeed(spark, self.folder.path, self.folder.files)

    def scan(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        station_ids: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read trips, optionally filtered by time range and start station id; see `select_trips`."""
        return select_trips(self.stored(), start, end, station_ids)

    def ride_index(self) -> RideIndex:
        return RideIndex(self.folder, f"{self.name}_ride_ids", self.scan)

    def subscribe(self, consumer: str) -> tuple[DataFrame, int]:
        """Retain all later changes for a consumer, and return the current snapshot and table version."""
        with self.writing(), self.folder.draft() as draft:
            self._changes.acknowledge(consumer, self.folder.version + 1)
            # An empty commit prevents drafts written before this subscription from being published.
            self.folder.publish(draft.path)
            return read_trip_files(self.spark, self.folder.path), self.folder.version

    def completed_months(self) -> list[str]:
        change_ids = self.folder.applied_changes()
        return sorted(
            change_id.removeprefix(_MONTH_CHANGE_PREFIX)
            for change_id in change_ids
            if change_id.startswith(_MONTH_CHANGE_PREFIX)
        )

    def append(
        self, trips: DataFrame, change_id: str | None = None, months: Sequence[str] = ()
    ) -> int:
        """Append trips without deduplication, mark `months` as completed, and return the number of rows written.

        Passing a `change_id` makes the append idempotent across retries.
        """
        if change_id is not None and self.folder.is_applied(change_id):
            return 0
        change_ids = [_MONTH_CHANGE_PREFIX + month for month in months]
        output_df, observation = _prepare_for_write(trips)
        self.write(
            output_df,
            (),
            change_ids if change_id is None else [change_id, *change_ids],
            self._accompany_inserts,
        )
        return observation.get["rows"]

    def append_month_by_month(
        self, trips: DataFrame, month_index_col: str, months: Sequence[str]
    ) -> int:
        """Write several months in one job, then commit each one separately, in order, marking it as completed.

        `month_index_col` holds each row's index in `months`. Returns the number of rows written.
        """
        output_df, observation = _prepare_for_write(trips, month_index_col)
        with self.folder.draft() as draft:
            write_partitions(output_df, draft.path, month_index_col, DAY_COLUMN)
            for month_index, month in enumerate(months):
                month_draft_path = (
                    f"{draft.path}/{partition_name(month_index_col, month_index)}"
                )
                if draft.exists(month_draft_path):
                    self._accompany_inserts(month_draft_path)
                self.folder.publish(month_draft_path, [_MONTH_CHANGE_PREFIX + month])
            self.register_partitions()
        return observation.get["rows"]

    def replace_days(
        self,
        trips: DataFrame,
        days: Iterable[Day],
        drops_ids: bool = False,
        difference: DataFrame | None = None,
        staying: DataFrame | None = None,
    ) -> int:
        """Clear the partitions for `days` and write `trips` in one commit, returning the number of rows written.

        `trips` may read from this table. Set `drops_ids` if a ride id may be removed from the table: the index is
        then invalidated and rebuilt on demand. By default, the change feed records all old rows as deletes and all
        new rows as inserts. If most rows are unchanged, pass the net changes (see `to_change_rows`) as `difference`.

        Rows read directly from this table's files are already grouped by day. Pass them as `staying` to write them
        without a shuffle; `trips` is then written to separate files alongside them, as in an append.
        """
        output_df, observation = _prepare_for_write(trips, staying=staying)
        days = set(days)

        def get_change_rows(draft_path: str) -> DataFrame:
            if difference is not None:
                return difference
            return to_change_rows(
                read_trip_files(self.spark, draft_path),
                self.stored().filter(self.on_dates(days)),
            )

        self.write(
            output_df,
            days,
            (),
            lambda path: self._accompany(
                path, lambda: get_change_rows(path), drops_ids
            ),
        )
        return observation.get["rows"]

    def _accompany_inserts(self, draft_path: str) -> Sequence[str]:
        return self._accompany(
            draft_path,
            cache(lambda: to_change_rows(read_trip_files(self.spark, draft_path))),
        )

    def _accompany(
        self,
        draft_path: str,
        get_change_rows: Callable[[], DataFrame],
        drops_ids: bool = False,
    ) -> Sequence[str]:
        """Add change feed and index updates to a draft, and return the directories that it makes obsolete."""
        index = self.ride_index()
        if self._changes.readers():
            self._changes.record(get_change_rows(), draft_path, self.folder.version + 1)
        if drops_ids:
            return index.folders()
        if index.folders():
            index.draft_additions(
                get_change_rows().filter(F.col(SIGN_COLUMN) > 0), draft_path
            )
        return ()


def _prepare_for_write(
    trips: DataFrame, *leading_cols: str, staying: DataFrame | None = None
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    columns = [*TRIP_COLUMNS, *leading_cols, utc_date("started_at").alias(DAY_COLUMN)]
    partitioned_df = spread_over_tasks(
        trips.select(*columns), *leading_cols, DAY_COLUMN
    )
    if staying is not None:
        partitioned_df = partitioned_df.unionByName(staying.select(*columns))
    return (
        cluster_by_station(
            partitioned_df.observe(observation, F.count("*").alias("rows")),
            *leading_cols,
        ),
        observation,
    )


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )
