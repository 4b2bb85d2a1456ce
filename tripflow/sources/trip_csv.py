"""Parse the publisher's CSV files against the 13-column trip schema.

Records with too few fields are accepted; those with extra or malformed fields are not. No Spark CSV mode makes that
distinction, Spark casts "2021" and "10:00:00" to timestamps, and its reader cannot number records. Records and fields
are therefore split in the JVM with built-in regex functions, and every value is validated before it is cast.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, DoubleType, TimestampType

from tripflow.operators.skew import skew_join
from tripflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripflow.sources import file_tasks
from tripflow.sources.csv_ranges import read_blocks_by_range
from tripflow.sources.file_bytes import read_whole_files, get_file_sizes

BLOCK_BYTES = 2 << 20

# Parse errors in priority order. The first that applies becomes the record's `reason`.
PARSE_ERRORS = ("too_many_fields", "bad_time", "bad_number", "unclosed_quote")

_FIELD_PATTERN = r',("(?:[^"]+|"")*+"?[^,]*|[^,]*)'
_UNCLOSED_FIELD_PATTERN = r'\A"(?:[^"]+|"")*+\z'
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)
_NUMBER_PATTERN = r"\A[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def parse_records(
    files_df: DataFrame, header: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Parse files into one row per record, with `file_name`, `record_number`, typed columns and validation flags.

    The flags are `is_short` and one per parse error. A bad record also has its first error in `reason`
    and its original `text`.
    """
    records_df = _split_records(_read_blocks(files_df, block_bytes), header)
    source_columns = ["file_name", "record_number", "text"]
    fields_df = records_df.select(
        *source_columns, _split_fields(F.col("text")).alias("fields")
    )
    last_field = F.element_at("fields", -1)
    raw_df = fields_df.select(
        *source_columns,
        (F.size("fields") < len(TRIP_COLUMNS)).alias("is_short"),
        (F.size("fields") > len(TRIP_COLUMNS)).alias("too_many_fields"),
        (last_field.startswith('"') & last_field.rlike(_UNCLOSED_FIELD_PATTERN)).alias(
            "unclosed_quote"
        ),
        *(
            _unquote(F.get("fields", position)).alias(f"_{name}")
            for position, name in enumerate(TRIP_COLUMNS)
        ),
    )
    typed_df = raw_df.withColumns(
        {
            field.name: _cast_field(F.col(f"_{field.name}"), field.dataType)
            for field in TRIP_SCHEMA
        }
    )
    validated_df = typed_df.withColumns(
        {
            "bad_time": _has_malformed_field(TimestampType()),
            "bad_number": _has_malformed_field(DoubleType()),
        }
    )
    reason = F.coalesce(*(F.when(F.col(error), error) for error in PARSE_ERRORS))
    return validated_df.select(
        "file_name",
        "record_number",
        *TRIP_COLUMNS,
        "is_short",
        *PARSE_ERRORS,
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("text")).alias("text"),
    )


def bad_records(records_df: DataFrame) -> DataFrame:
    return records_df.where(F.col("reason").isNotNull()).select(
        "file_name", "record_number", "reason", "ride_id", "text"
    )


def filter_good_records(records_df: DataFrame) -> DataFrame:
    return records_df.where(F.col("reason").isNull()).select("file_name", *TRIP_COLUMNS)


def rejected_files(records_df: DataFrame) -> DataFrame:
    """Return each file that has bad records, with their count and the record number and reason of the first."""
    return (
        bad_records(records_df)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("bad_records"),
            F.min("record_number").alias("first_bad_record"),
            F.min_by("reason", "record_number").alias("reason"),
        )
    )


def filter_accepted_records(records_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the typed records from files that were not rejected."""
    return skew_join(
        filter_good_records(records_df),
        rejected_df.select("file_name"),
        ["file_name"],
        "left_anti",
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Count each file's records by error type, and flag whether the file can be loaded."""
    count_exprs = {
        "records": F.count("*"),
        "short_records": F.count_if("is_short"),
        "wide_records": F.count_if("too_many_fields"),
        "bad_time_records": F.count_if("bad_time"),
        "bad_number_records": F.count_if("bad_number"),
        "bad_records": F.count("reason"),
    }
    counts_df = (
        parse_records(files_df)
        .groupBy("file_name")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    all_files_df = (
        files_df.select("file_name")
        .join(counts_df, "file_name", "left")
        .fillna(0, list(count_exprs))
    )
    return all_files_df.withColumn("accepted", F.col("bad_records") == 0)


def _read_blocks(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Read files as text blocks of complete records, balanced across tasks even when file sizes are skewed.

    Files on storage are parsed by the tasks that read them: small files as a single block, large files by byte range.
    Only files with inline `content` are shuffled.
    """
    if "content" in files_df.columns:
        split_blocks = partial(file_tasks.cut_into_blocks, block_bytes=block_bytes)
        contents_df = files_df.select("file_name", F.col("content").cast("binary"))
        blocks_df = contents_df.mapInArrow(
            split_blocks, from_arrow_schema(file_tasks.BLOCK_SCHEMA)
        )
        blocks_df = blocks_df.hint("rebalance", "file_name", "records_before")
    else:
        spark = files_df.sparkSession
        sizes = get_file_sizes(files_df)
        small_files_df = read_whole_files(
            spark, [path for path, size in sizes.items() if size <= block_bytes]
        )
        bom = F.lit(file_tasks.BYTE_ORDER_MARK)
        start_pos = F.when(
            F.startswith("content", bom), F.octet_length(bom) + 1
        ).otherwise(1)
        block = F.substr("content", start_pos).alias("block")
        blocks_df = small_files_df.select(
            "file_name", F.lit(0).cast("long").alias("records_before"), block
        )
        if large_paths := [path for path, size in sizes.items() if size > block_bytes]:
            blocks_df = blocks_df.unionByName(
                read_blocks_by_range(spark, large_paths, block_bytes)
            )
    return blocks_df.withColumn("block", F.col("block").cast("string"))


def _split_records(blocks_df: DataFrame, header: bool) -> DataFrame:
    record_texts = F.regexp_extract_all("block", F.lit(file_tasks.RECORD_PATTERN), 0)
    records_df = blocks_df.select(
        "file_name",
        "records_before",
        F.posexplode(record_texts).alias("position", "text"),
    )
    record_number = F.col("records_before") + F.col("position") + (0 if header else 1)
    return records_df.select(
        "file_name", record_number.alias("record_number"), "text"
    ).where(F.col("record_number") > 0)


def _split_fields(record: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return (
        F.when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)
    )


def _cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if it is malformed."""
    if data_type == TimestampType():
        return F.when(
            text.rlike(_TIMESTAMP_PATTERN),
            F.concat(text, F.lit("Z")).try_cast(data_type),
        )
    if data_type == DoubleType():
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    return text


def _has_malformed_field(data_type: DataType) -> Column:
    """Check whether any field of this type has a non-null raw value that failed to parse."""
    names = [field.name for field in TRIP_SCHEMA if field.dataType == data_type]
    return reduce(
        or_, (F.col(f"_{name}").isNotNull() & F.col(name).isNull() for name in names)
    )
