"""Parquet tables that are partitioned by one date column, registered in the catalog and updated through a journal."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.filesystem import FileSystem, FolderSize
from tripflow.scratch import WRITE_SETTINGS
from tripflow.session import default_settings, configure_listing_parallelism
from tripflow.sources.folder import NULL_PARTITION, JournaledFolder, partition_name

# A partition value: a date, a string if outside Python's supported years (1 to 9999), or None for a null date.
Day = date | str | None

# Enough shuffle partitions for most dates to get their own; AQE then resizes them to fit the data.
_DATE_BUCKETS = 1_024
# Shuffle input per write task scales with the cluster's core count, clamped to these bounds.
_TASK_MB_PER_CORE = 2
_LEAST_TASK_MB = 16
_MOST_TASK_MB = 256
# A scan task that feeds a write buffers its rows to sort or shuffle them, at about seven times their on-disk size.
_READ_TASK_MB = 32


def parse_day(text: str | None) -> Day:
    try:
        return None if text in (None, NULL_PARTITION) else date.fromisoformat(text)
    except ValueError:
        return text


def collect_distinct_days(df: DataFrame, date_col: Column) -> set[Day]:
    """Collect the distinct values of a date column. The result size is bounded by the number of calendar days."""
    return {
        parse_day(text)
        for (text,) in df.select(date_col.alias("day"))
        .distinct()
        .selectExpr("string(day)")
        .collect()
    }


def day_filter(column: str, days: Iterable[Day]) -> Column:
    """Build a predicate that matches a date column against `days` and supports partition pruning."""
    days = set(days)
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days - {None}, key=str))
    predicate = (
        F.expr(f"{column} IN ({date_literals})") if date_literals else F.lit(False)
    )
    return predicate | F.col(column).isNull() if None in days else predicate


def spread_over_tasks(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance rows for writing, coalescing small partitions and splitting large ones across tasks."""
    return df.hint("rebalance", _DATE_BUCKETS, *partition_columns)


def write_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Write partitioned Parquet, with task sizes tuned to the cluster unless the session overrides them.

    Large clusters benefit from large files. With few cores, it matters more to spread a skewed date across them
    and to use them all even for a small write, because opening a file costs more than a few kilobytes of rows.
    Input splits are kept small, so a larger input produces more tasks instead of tasks that spill.
    """
    spark = df.sparkSession
    task_mb = min(
        max(_TASK_MB_PER_CORE * spark.sparkContext.defaultParallelism, _LEAST_TASK_MB),
        _MOST_TASK_MB,
    )
    size_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{task_mb}m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        "spark.sql.files.maxPartitionBytes": f"{_READ_TASK_MB}m",
    }
    with default_settings(spark, {**WRITE_SETTINGS, **size_settings}):
        df.write.partitionBy(*partition_columns).parquet(path)


def sql_string_literal(text: str) -> str:
    """Escape and quote a SQL string literal, for statements that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class DatePartitionedTable:
    """A date-partitioned table. Opening it creates it only if it is missing and completes any interrupted commit."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        date_column: str,
        fs: FileSystem | None = None,
    ):
        configure_listing_parallelism(spark)
        self.spark = spark
        self.name = name
        self.date_column = date_column
        self.folder = JournaledFolder(spark, location, fs)
        if spark.catalog.tableExists(name):
            self._check_location()
        else:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}, {date_column} DATE) "
                f"USING parquet PARTITIONED BY ({date_column}) LOCATION {sql_string_literal(self.folder.path)}"
            )
        if self.folder.partitions():
            self.register_partitions()

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold exclusive write access for the block, refreshing the catalog if another writer has committed."""
        known_version = self.folder.version
        with self.folder.writing():
            if self.folder.version != known_version:
                self.register_partitions()
            yield

    def stored(self) -> DataFrame:
        """Return all rows, including the date partition column."""
        return self.spark.table(self.name)

    def on_dates(self, dates: Iterable[Day]) -> Column:
        """Build a partition filter for the given dates."""
        return day_filter(self.date_column, dates)

    def dates(self) -> list[Day]:
        return [parse_day(name.partition("=")[2]) for name in self.folder.partitions()]

    def sizes(self) -> dict[Day, FolderSize]:
        paths = {
            day: f"{self.folder.path}/{partition_name(self.date_column, day)}"
            for day in self.dates()
        }
        return {day: self.folder.files.size(path) for day, path in paths.items()}

    def write(
        self,
        df: DataFrame,
        replace: Iterable[Day] = (),
        changes: Sequence[str] = (),
        pre_commit: Callable[[str], Iterable[str]] = lambda staging_path: (),
    ) -> None:
        """Clear the `replace` partitions and append `df` in one commit. `df` may read this table and is not shuffled.

        `pre_commit` may add files to the staged output, and returns the names of additional folders to replace.
        """
        with self.folder.draft() as staging:
            write_partitions(df, staging.path, self.date_column)
            replaced_folders = [
                *(partition_name(self.date_column, day) for day in replace),
                *pre_commit(staging.path),
            ]
            self.folder.publish(staging.path, changes, replaced_folders)
            self.register_partitions()

    def register_partitions(self) -> None:
        """Sync added and removed partitions to the catalog without listing their files."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        catalog_days = {parse_day(name.partition("=")[2]) for (name,) in partition_rows}
        stored_days = set(self.dates())
        to_drop = catalog_days - stored_days
        to_add = stored_days - catalog_days
        for action, separator, days in (
            ("DROP IF EXISTS", ", ", to_drop),
            ("ADD IF NOT EXISTS", " ", to_add),
        ):
            if days:
                values = ("NULL" if day is None else f"'{day}'" for day in days)
                partition_specs = separator.join(
                    f"PARTITION ({self.date_column} = {value})" for value in values
                )
                self.spark.sql(f"ALTER TABLE {self.name} {action} {partition_specs}")
        self.spark.catalog.refreshTable(self.name)

    def _check_location(self) -> None:
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        location = details.get("Location")
        if location is None or self.folder.files.qualify(location) != self.folder.path:
            raise ValueError(
                f"{self.name} is stored at {location}, not at {self.folder.path}"
            )
