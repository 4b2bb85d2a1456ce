"""Readers for a dataset: a folder with one Parquet file or folder per table, named <table>.parquet.

A dataset holds the input for every stage of a load, so any job can run against it with no other source.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tripflow.filesystem import FileSystem, glob_literal
from tripflow.schema import STAGED_SCHEMA, TRIP_SCHEMA
from tripflow.sources.files import NO_AGE_LIMIT_OPTIONS
from tripflow.sources.journal import read_consistent_snapshot

# Backlog bytes read per micro-batch, which also caps how much is reprocessed after a restart.
BATCH_BYTES = 1 << 40


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "staged_trips": STAGED_SCHEMA,
    "raw_trip_files": _build_schema(
        file_name=StringType(), modified_at=TimestampType(), content=StringType()
    ),
    "trip_archives": _build_schema(
        file_name=StringType(), modified_at=TimestampType(), content=BinaryType()
    ),
    "load_runs": _build_schema(
        run_id=LongType(),
        run_date=DateType(),
        run_type=StringType(),
        launched_at=TimestampType(),
    ),
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, dropping any discovered partition columns.

    The trips table may belong to a warehouse with a load in progress, so it is read from a consistent snapshot.
    """
    schema = SCHEMAS[table]
    location = table_path(data_dir, table)
    read = partial(
        spark.read.schema(schema).option("ignoreMissingFiles", False).parquet, location
    )
    return (
        read_consistent_snapshot(spark, location, read) if table == "trips" else read()
    ).select(*schema.fieldNames())


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_trips")


def is_warehouse(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the dataset's trips table is a journaled table that loads modify in place."""
    location = table_path(data_dir, "trips")
    return FileSystem(spark, location).exists(f"{location}/_journal")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream a table's files in micro-batches of about `batch_bytes`, or all available files at once if it is None.

    A warehouse's trip table is rejected because its files are rewritten, so a file stream would double-count rows.
    """
    if table == "trips" and is_warehouse(spark, data_dir):
        raise ValueError(
            f"the trips in {data_dir} are rewritten in place; follow them with streaming.followers"
        )
    reader = spark.readStream.schema(SCHEMAS[table]).options(**NO_AGE_LIMIT_OPTIONS)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file stream source rejects a path to a single file, but accepts a glob pattern.
    return reader.parquet(f"{glob_literal(str(data_dir))}/{{{table}.parquet}}")
