"""Read and write raw file bytes on any storage system through Spark's built-in sources and sinks.

Python workers have no Hadoop client, so they cannot use the session's mounts or credentials. All I/O goes through the
executor JVM instead: a small file is read as one `binaryFile` row, and a large one as lines from the text source,
which is splittable across tasks and accepts arbitrary bytes in a line.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripflow.filesystem import FileSystem, glob_literal
from tripflow.operators.running import cumulative_window
from tripflow.scratch import ScratchDir
from tripflow.sources import file_tasks, range_tasks
from tripflow.sources.files import normalize_listing, file_size

# Maximum size of a file that may be read as a single row. Larger files are always processed in pieces.
WHOLE_FILE_BYTES = 32 << 20
PIECE_BYTES = 1 << 20

# Parquet reads a whole row group at a time, and by default the writer only checks its size after 100 rows.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.enable.dictionary": "false",
}


def get_file_sizes(files: DataFrame) -> dict[str, int]:
    """Collect the size of each non-empty file by path. Spark needs such a listing on the driver to plan any scan."""
    return dict(
        files.where(F.col("size_bytes") > 0).select("path", "size_bytes").collect()
    )


def read_whole_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each non-empty file as a single row with its `content`."""
    reader = spark.read.format("binaryFile").options(
        ignoreMissingFiles=False, ignoreCorruptFiles=False
    )
    return normalize_listing(
        reader.load([glob_literal(path) for path in paths]), "content"
    )


def with_content(files: DataFrame) -> DataFrame:
    """Return the `file_name`, `modified_at` and binary `content` of small files, reading from storage if needed."""
    columns = ("file_name", "modified_at", F.col("content").cast("binary"))
    if "content" in files.columns:
        return files.select(*columns)
    empty_files = (
        files.where(F.col("size_bytes") == 0)
        .withColumn("content", F.lit(""))
        .select(*columns)
    )
    return (
        read_whole_files(files.sparkSession, list(get_file_sizes(files)))
        .select(*columns)
        .unionByName(empty_files)
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files as lines for `range_tasks`. A line feed is appended to every line, and a leading BOM is dropped."""
    # Unless this is set, range boundaries depend on the core count. They must stay stable if an executor is lost.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set(
            "spark.sql.files.minPartitionNum",
            str(spark.sparkContext.defaultParallelism),
        )
    reader = spark.read.options(
        lineSep="\n", ignoreMissingFiles=False, ignoreCorruptFiles=False
    )
    return reader.text([glob_literal(path) for path in paths]).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("start"),
        F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("line"),
    )


def unpadded_length() -> Column:
    """Return each range's `length`, excluding the line feed `read_lines` adds to a file with no trailing newline."""
    file_window = Window.partitionBy("file_name")
    extra_bytes = F.sum("length").over(file_window) - F.col("file_size")
    is_last = F.col("start") == F.max("start").over(file_window)
    return F.col("length") - (
        is_last & extra_bytes.isin(1, 1 - len(file_tasks.BYTE_ORDER_MARK))
    ).cast("long")


def read_pieces(files: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Read large files as one row per piece, with `file_name`, `file_size`, `offset`, `length` and `content`.

    The offset of a range's first line is unknown at read time, so it is derived from the lengths of the file's ranges.
    """
    if "content" in files.columns:
        whole_file_columns = (
            file_size(files).cast("long"),
            F.lit(0).cast("long"),
            F.col("content").cast("binary"),
        )
        lines = files.select("file_name", *whole_file_columns).toDF(
            "file_name", "file_size", "start", "line"
        )
    else:
        lines = read_lines(files.sparkSession, list(get_file_sizes(files)))
    split_task = partial(range_tasks.cut_into_pieces, piece_bytes=PIECE_BYTES)
    pieces = scratch.keep(
        lines.mapInArrow(split_task, from_arrow_schema(range_tasks.PIECE_SCHEMA)),
        _LARGE_ROW_WRITE_OPTIONS,
    )

    range_lengths = pieces.groupBy("file_name", "file_size", "start").agg(
        F.sum("length").alias("length")
    )
    range_lengths = range_lengths.withColumn("length", unpadded_length())
    bytes_to_eof = F.sum("length").over(
        cumulative_window(["file_name"], F.desc("start"))
    )
    range_offsets = scratch.keep(
        range_lengths.withColumn("origin", F.col("file_size") - bytes_to_eof).drop(
            "length"
        )
    )

    positioned_df = pieces.join(range_offsets.drop("file_size"), ["file_name", "start"])
    positioned_df = positioned_df.withColumn(
        "offset", F.col("origin") + F.col("within")
    )
    length = F.least("length", F.col("file_size") - F.col("offset"))
    trimmed_df = positioned_df.withColumns(
        {"length": length, "content": F.substr("content", F.lit(1), length.cast("int"))}
    )
    bom_df = range_offsets.where(
        (F.col("start") == 0) & (F.col("origin") > 0)
    ).withColumns(
        {
            "offset": F.col("start"),
            "length": F.col("origin"),
            "content": F.lit(file_tasks.BYTE_ORDER_MARK),
        }
    )
    columns = ("file_name", "file_size", "offset", "length", "content")
    return (
        trimmed_df.select(*columns)
        .unionByName(bom_df.select(*columns))
        .where(F.col("length") > 0)
    )


def fingerprints(files: DataFrame) -> DataFrame:
    """Compute the `size_bytes` and `sha256` of each file. Large files are hashed incrementally, in offset order."""
    is_large = file_size(files) > WHOLE_FILE_BYTES
    size = F.octet_length("content").cast("long")
    digest = F.sha2("content", 256)
    small_df = with_content(files.where(~is_large)).select(
        "file_name", size.alias("size_bytes"), digest.alias("sha256")
    )
    if files.where(is_large).isEmpty():
        return small_df
    pieces = read_pieces(files.where(is_large), ScratchDir(files.sparkSession))
    sorted_pieces = pieces.repartition("file_name").sortWithinPartitions(
        "file_name", "offset"
    )
    return small_df.unionByName(
        sorted_pieces.mapInArrow(file_tasks.fingerprint, small_df.schema.toNullable())
    )


def write_files(
    chunks: DataFrame, last_byte: int, folder: str
) -> Iterator[tuple[str, str]]:
    """Write files that all end in `last_byte` to a new folder, and return each `file_name` with its output path.

    The text sink appends a separator to every row. Using `last_byte` as the separator, with each file's numbered
    `chunk`s split on that byte, reproduces the file exactly. Spark's commit protocol makes task retries safe.
    """
    sorted_chunks = chunks.sortWithinPartitions("file_name", "number").select(
        "file_name", F.col("chunk").cast("string")
    )
    writer = sorted_chunks.write.options(
        encoding="ISO-8859-1", maxRecordsPerFile=0
    ).partitionBy("file_name")
    writer.text(folder, compression="none", lineSep=chr(last_byte))
    output_files = FileSystem(chunks.sparkSession, folder).nested_names(folder)
    return (
        (name.removeprefix("file_name="), f"{folder}/{name}/{part}")
        for name, part in output_files
        if "=" in name
    )
