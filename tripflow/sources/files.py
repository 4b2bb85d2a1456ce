"""File listings as DataFrames.

A files DataFrame has a unique `file_name`, `modified_at`, and either inline bytes in `content` or the `path` and
`size_bytes` of a file on shared storage. The `file_bytes` module reads such files, regardless of size.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.filesystem import FileSystem

# By default, a file stream ignores files more than a week older than the newest file it has seen.
NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the files in a folder that match a glob such as "*.zip", including the empty files that Spark skips.

    Use a nested glob such as "*/*.csv" only when all matching files are at that depth.
    """
    dir_glob, _, name_glob = pattern.rpartition("/")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=name_glob, recursiveFileLookup=bool(dir_glob)
    )
    listing_df = normalize_listing(reader.load(folder))
    empty_files_df = list_empty_files(spark, folder, pattern)
    return (
        listing_df if empty_files_df is None else listing_df.unionByName(empty_files_df)
    )


def list_empty_files(
    spark: SparkSession, folder: str, pattern: str
) -> DataFrame | None:
    """List the matching zero-byte files, or return None if there are none."""
    if not (empty_files := FileSystem(spark, folder).empty_files(folder, pattern)):
        return None
    paths, mtimes = zip(*empty_files)
    modified_at = pa.array(mtimes, pa.timestamp("ms", "UTC")).cast(
        pa.timestamp("us", "UTC")
    )
    listing = pa.table(
        {"path": paths, "modificationTime": modified_at, "length": [0] * len(paths)}
    )
    return normalize_listing(spark.createDataFrame(listing))


def watch_files(
    spark: SparkSession, folder: str, pattern: str, recursive: bool = False
) -> DataFrame:
    """Return a streaming DataFrame of the matching files in a folder. Spark skips zero-byte files.

    Set `recursive` only when file names are unique across subfolders, as in the raw zone.
    """
    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    return normalize_listing(
        reader.options(
            pathGlobFilter=pattern,
            recursiveFileLookup=recursive,
            **NO_AGE_LIMIT_OPTIONS,
        ).load(folder)
    )


def file_size(files_df: DataFrame) -> Column:
    return (
        F.octet_length("content")
        if "content" in files_df.columns
        else F.col("size_bytes")
    )


def normalize_listing(listing_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Map the columns of Spark's `binaryFile` source to this module's schema."""
    return listing_df.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "path",
        *extra_columns,
    )
