"""Helpers to read corpus tables, materialise intermediate results, and join results back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.scratch import ScratchDir
from tripflow.session import default_settings

# Broadcast threshold for tables of narrow, fixed-width rows, equivalent to tens of megabytes.
BROADCAST_ROWS = 500_000
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless already configured. The setting is left in place because evaluation is lazy.

    Each batch is held in several copies, off-heap and in Python, so ten thousand documents use a lot of memory.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, "4m")


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, scratch: ScratchDir | None = None) -> DataFrame:
    """Materialise `df` to shared storage so it survives executor loss, and clean up its upstream shuffle files.

    The data is deleted along with `scratch`. If none is given, it is retained so that lazy results can still read it.
    """
    limit_arrow_batch_size(df.sparkSession)
    with default_settings(df.sparkSession, _STEP_SETTINGS):
        return (scratch or ScratchDir(df.sparkSession)).keep(df)


def is_small(table: DataFrame) -> bool:
    """Return whether a narrow materialised table is small enough to broadcast. The count reads only file footers."""
    return table.count() <= BROADCAST_ROWS


def look_up(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join a wide `df` to a narrow materialised table. `df` is shuffled only if the table is too large to broadcast."""
    return df.join(
        F.broadcast(table) if is_small(table) else table, list(join_keys), how
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
