"""Split large CSV files into blocks of records in parallel, without shuffling their contents.

A task that starts mid-file cannot tell whether its first line is inside a quoted field. The first pass therefore parses
each byte range from both quote states, a prefix scan over those few rows resolves the actual state, and the second pass
splits each range in the task that reads it. Only records that span a range boundary are shuffled.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripflow.operators.running import cumulative_window
from tripflow.sources import range_tasks
from tripflow.sources.file_bytes import read_lines, unpadded_length
from tripflow.sources.range_tasks import RangeContext


def read_blocks_by_range(
    spark: SparkSession, paths: Sequence[str], block_bytes: int
) -> DataFrame:
    """Read CSV files as rows of `file_name`, `records_before` and the binary `block`."""
    lines = read_lines(spark, paths)
    stats_task = partial(range_tasks.survey_csv, block_bytes=block_bytes)
    # Safe to collect: one row per range, and the driver already holds an entry per range to plan the scan.
    context_rows = _resolve_range_contexts(
        lines.mapInArrow(stats_task, from_arrow_schema(range_tasks.RANGE_STATS_SCHEMA))
    ).collect()
    contexts = {
        (file_name, start): RangeContext(*fields)
        for file_name, start, *fields in context_rows
    }

    def split_ranges(df: DataFrame) -> DataFrame:
        task = partial(range_tasks.cut_csv, places=contexts, block_bytes=block_bytes)
        return df.mapInArrow(task, from_arrow_schema(range_tasks.BLOCK_SCHEMA))

    blocks = split_ranges(lines).where(F.col("fragment").isNull()).drop("fragment")
    if not (
        fragment_ranges := [
            key
            for key, context in contexts.items()
            if context.starts_quoted or context.is_continued
        ]
    ):
        return blocks
    file_names, starts = map(set, zip(*fragment_ranges))
    fragments = split_ranges(
        lines.where(F.col("file_name").isin(file_names) & F.col("start").isin(starts))
    ).dropna(subset="fragment")
    merged_record = F.expr("listagg(block) WITHIN GROUP (ORDER BY fragment)").alias(
        "block"
    )
    return blocks.unionByName(
        fragments.groupBy("file_name", "records_before").agg(merged_record)
    )


def _resolve_range_contexts(stats_df: DataFrame) -> DataFrame:
    """Resolve each range's quote state with a prefix scan, where 1 means inside a quoted field.

    A range either preserves the state, flips it, or resets it to a fixed value. The state after a range is therefore
    the value of the last reset, flipped once for each flip since.
    """
    running_window = cumulative_window(["file_name"], "start")
    ordered_window = Window.partitionBy("file_name").orderBy("start")
    end_if_unquoted = F.col("ends_quoted")[0]
    end_if_quoted = F.col("ends_quoted")[1]
    flip_count = F.count_if(end_if_unquoted > end_if_quoted).over(running_window)
    last_reset = F.last(
        F.when(end_if_unquoted == end_if_quoted, end_if_unquoted + F.col("flips")),
        ignorenulls=True,
    ).over(running_window)
    end_state = (F.coalesce(last_reset, F.lit(0)) + F.col("flips")) % 2
    end_states_df = stats_df.withColumn("flips", flip_count).withColumn(
        "after", end_state
    )
    states_df = end_states_df.withColumn(
        "before", F.lag("after", 1, 0).over(ordered_window).cast("int")
    )
    record_count = F.get("records", "before")
    return states_df.select(
        "file_name",
        "start",
        unpadded_length().alias("length"),
        (F.col("before") == 1).alias("starts_quoted"),
        (F.lead("before", 1, 0).over(ordered_window) == 1).alias("is_continued"),
        (F.sum(record_count).over(running_window) - record_count).alias(
            "records_before"
        ),
    )
