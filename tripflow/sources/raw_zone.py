"""The raw zone: byte-for-byte copies of the publisher's CSV files, partitioned by month.

<raw>/load_month=2021-06/<landing>/202106-<archive digest>-<member digest>.csv
<raw>/_manifests/<landing>/        manifest of the archive members in that landing
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.archives import MEMBER_SCHEMA, extract_trip_files, scan_archives
from tripflow.sources.file_bytes import fingerprints
from tripflow.sources.files import list_files
from tripflow.sources.folder import JournaledFolder, partition_name

_MONTH_COLUMN = "load_month"


def archive_key(landed_name: Column | str) -> Column:
    """Extract the prefix of a landed file's name that identifies its source archive."""
    return F.substring_index(landed_name, "-", 2)


def parse_landed_month(landed_name: Column | str) -> Column:
    return F.concat_ws(
        "-", F.substring(landed_name, 1, 4), F.substring(landed_name, 5, 2)
    )


@dataclass(frozen=True)
class LandingResult:
    """The result of `RawZone.land`: the months that had archives, the archive members and the landed CSV files."""

    months: list[str]
    members: DataFrame
    files: DataFrame

    def archives(self) -> DataFrame:
        """Return one row per archive, with either its `archive_key` or the `problem` that kept it from landing."""
        key = F.max(archive_key("landed_as"))
        problem = F.when(~F.col("readable"), "unreadable").when(
            key.isNull(), "no_trip_member"
        )
        per_archive = self.members.groupBy(
            F.col("file_name").alias("archive"),
            _MONTH_COLUMN,
            "modified_at",
            "readable",
        )
        return per_archive.agg(key.alias("archive_key"), problem.alias("problem")).drop(
            "readable"
        )


class RawZone:
    """Extracts archives into the raw zone and lists the landed files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = JournaledFolder(spark, path)

    def month_location(self, month: str) -> str:
        return f"{self.folder.path}/{partition_name(_MONTH_COLUMN, month)}"

    def land(
        self, archives_df: DataFrame, replace: bool = True, name: str | None = None
    ) -> LandingResult:
        """Extract the archives' trip files into their month partitions, either overwriting or appending.

        A month with no extracted files keeps its existing data. Executors write the files. Passing a `name`
        makes the landing idempotent: repeating the call returns the result of that landing.
        """
        name = name or uuid4().hex
        with self.folder.writing(), self.folder.draft() as draft:
            if not self.folder.is_applied(name):
                target_template = (
                    f"{draft.path}/{partition_name(_MONTH_COLUMN, '{month}')}/{name}"
                )
                extract_trip_files(
                    scan_archives(archives_df),
                    target_template,
                    f"{draft.path}/_manifests/{name}",
                )
                months = [
                    entry
                    for entry in draft.names(draft.path)
                    if replace and entry.startswith(_MONTH_COLUMN)
                ]
                non_empty_months = [
                    month
                    for month in months
                    if draft.size(f"{draft.path}/{month}").files
                ]
                self.folder.publish(draft.path, [name], replace=non_empty_months)
        months = [
            month.removeprefix(f"{_MONTH_COLUMN}=")
            for month, landing in self._landings()
            if landing == name
        ]
        members_df = self._members(f"{self.folder.path}/_manifests/{name}")
        path = F.concat(
            F.lit(self.month_location("")),
            _MONTH_COLUMN,
            F.lit(f"/{name}/"),
            "landed_as",
        )
        files_df = members_df.filter("is_trip_csv").select(
            "landed_as", "size_bytes", path
        )
        return LandingResult(
            months, members_df, files_df.toDF("file_name", "size_bytes", "path")
        )

    def inventory(self) -> DataFrame:
        """List every file in the raw zone, with its source and the size and checksum of its stored bytes."""
        members_df = self._members(f"{self.folder.path}/_manifests").filter(
            F.col("landed_as").isNotNull()
        )
        lineage_df = members_df.select(
            "landed_as", _MONTH_COLUMN, F.col("file_name").alias("archive"), "member"
        ).distinct()
        stored_df = fingerprints(
            list_files(
                self.spark,
                self.folder.path,
                f"{partition_name(_MONTH_COLUMN, '*')}/*/*.csv",
            )
        )
        inventory_df = stored_df.join(
            lineage_df, F.col("file_name") == F.col("landed_as"), "left"
        )
        return inventory_df.select(
            _MONTH_COLUMN, "archive", "member", "size_bytes", "sha256"
        )

    def _landings(self) -> list[tuple[str, str]]:
        """List the (month partition, landing name) pairs in the raw zone."""
        return [
            names
            for names in self.folder.files.nested_names(self.folder.path)
            if names[0].startswith(_MONTH_COLUMN)
        ]

    def _members(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(MEMBER_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
