"""List and extract the publisher's monthly ZIP archives."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripflow.filesystem import WorkFolder
from tripflow.functions.months import archive_month
from tripflow.scratch import ScratchDir
from tripflow.sources import file_bytes, file_tasks
from tripflow.sources.archive_shares import ArchiveSplits
from tripflow.sources.files import file_size

MEMBER_SCHEMA = from_arrow_schema(file_tasks.MEMBER_SCHEMA)


def scan_archives(
    archives: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Filter to archives named YYYYMM*.zip for the given months (all by default) and add `load_month`."""
    if months is not None:
        # Prefix filters are pushed down to the scan; a filter on the derived month would not be.
        prefix_filters = (
            F.col("file_name").startswith(month.replace("-", "")) for month in months
        )
        archives = archives.where(reduce(or_, prefix_filters, F.lit(False)))
    return archives.withColumn("load_month", archive_month("file_name")).where(
        F.col("load_month").isNotNull()
    )


def expand_archives(archives: DataFrame) -> DataFrame:
    """Return one row per archive member with its size and checksum, plus one row per unreadable archive."""
    members = _ArchiveExtractor(archives, ScratchDir(archives.sparkSession)).members()
    listing_df = members.where(F.col("member").isNotNull() | ~F.col("readable"))
    return listing_df.select(
        "file_name", "member", "readable", "size_bytes", "sha256", "is_trip_csv"
    )


def extract_trip_files(archives: DataFrame, folder: str, manifest: str) -> None:
    """Extract trip files from valid archives to a `folder` such as ".../{month}" and list all members in `manifest`.

    An unreadable or empty archive gets one manifest row with a null member. On a mounted disk, a small archive is
    validated and extracted in the same task. Otherwise, archives are validated first, and the valid ones are then
    decompressed and written through Spark's writer.
    """
    spark = archives.sparkSession
    is_mounted = folder.startswith("file:")
    with ScratchDir(spark) as scratch:
        extractor = _ArchiveExtractor(archives, scratch)
        extractor.members(folder if is_mounted else None).write.parquet(manifest)
        if extractor.shares or not is_mounted:
            members = spark.read.schema(MEMBER_SCHEMA).parquet(manifest)
            with WorkFolder(spark, manifest.rpartition("/")[0]) as work_folder:
                extractor.write(
                    members.dropna(subset="share") if is_mounted else members,
                    folder,
                    work_folder,
                )


class _ArchiveExtractor:
    """Extracts archives, processing each small one in a single task and large ones in splits (`shares`)."""

    def __init__(self, archives: DataFrame, scratch: ScratchDir):
        is_large = file_size(archives) > file_bytes.WHOLE_FILE_BYTES
        self._scratch = scratch
        self._small = archives.where(~is_large)
        self.shares = (
            ArchiveSplits(archives.where(is_large), scratch)
            if archives.where(is_large).count()
            else None
        )

    def members(self, landing_folder: str | None = None) -> DataFrame:
        """Decompress and validate every member. One corrupt split marks its whole archive as unreadable."""
        members = _read_whole_archives(self._small).mapInArrow(
            partial(file_tasks.unzip, folder=landing_folder), MEMBER_SCHEMA
        )
        if self.shares is None:
            return members
        split_members = self.shares.task_input().mapInArrow(
            file_tasks.unzip, MEMBER_SCHEMA
        )
        first_corrupt_split = F.min(F.when(~F.col("readable"), F.col("share"))).over(
            Window.partitionBy("file_name")
        )
        validated_df = split_members.withColumn("damaged", first_corrupt_split).where(
            "damaged IS NULL OR share = damaged"
        )
        return members.unionByName(validated_df.drop("damaged"))

    def write(self, members: DataFrame, folder: str, work_folder: WorkFolder) -> None:
        """Write the trip files among the validated members, running one job per distinct `last_byte`."""

        def build_target_path(name: str) -> str:
            return f"{folder.replace('{month}', f'{name[:4]}-{name[4:6]}')}/{name}"

        trip_files = members.where("is_trip_csv")
        last_bytes_agg = F.collect_set(F.when(F.col("is_trip_csv"), F.col("last_byte")))
        months, last_bytes = members.agg(
            F.collect_set("load_month"), last_bytes_agg
        ).first()
        for month in months:
            work_folder.make_folder(folder.replace("{month}", month))
        for (name,) in (
            trip_files.where(F.col("size_bytes") == 0).select("landed_as").collect()
        ):
            work_folder.write_text(build_target_path(name), "")

        members_by_task = trip_files.groupBy("last_byte", "file_name", "share").agg(
            F.collect_list("place").alias("chosen")
        )
        members_by_task = self._scratch.keep(members_by_task)
        for last_byte in last_bytes:
            chunks = self._chunks(
                members_by_task.where(F.col("last_byte") == last_byte)
            )
            for name, path in file_bytes.write_files(
                chunks, last_byte, f"{work_folder.path}/{last_byte}"
            ):
                work_folder.rename(path, build_target_path(name))

    def _chunks(self, selected_df: DataFrame) -> DataFrame:
        unsplit_df = selected_df.where(F.col("share").isNull()).drop("share")
        inputs = [
            _read_whole_archives(
                self._small.join(unsplit_df, "file_name", "left_semi")
            ).join(unsplit_df, "file_name")
        ]
        if self.shares:
            inputs.append(self.shares.task_input(selected_df))
        schema = from_arrow_schema(file_tasks.CHUNK_SCHEMA)
        return reduce(
            DataFrame.union,
            (df.mapInArrow(file_tasks.extract, schema) for df in inputs),
        )


def _read_whole_archives(archives: DataFrame) -> DataFrame:
    return file_bytes.with_content(archives).withColumn(
        "load_month", archive_month("file_name")
    )
