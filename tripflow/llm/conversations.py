"""Sort conversation turns and group them into rows of bounded size.

A turns table has `conv_id`, `turn`, `role` and `text`. Turns are ordered by `turn`, nulls first, with ties broken by
role and then text. A null role or text becomes the empty string, duplicate rows are kept, and rows with a null
`conv_id` form one conversation. Extra columns are ignored regardless of their names.

Almost every conversation fits in one row. Oversized ones, such as bot logs or turns sharing a default id, are split
into segments.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow.llm.columns import sanitize_text
from tripflow.llm.tables import is_small, stored
from tripflow.operators.running import cumulative_window
from tripflow.operators.skew import skew_join
from tripflow.scratch import ScratchDir

# Maximum turns per segment. Every TURN_BYTES of a turn's size counts as one additional turn.
SEGMENT_TURNS = 1_024
TURN_BYTES = 4_096


class Segments(NamedTuple):
    """Single-row conversations (`whole`) and the segments of split conversations (`cut`, or None if there are none).

    Both have `conv_id`, the zero-based `segment` of `n_segments`, the conversation's `n_turns`, the number of
    `turns_before` the segment, and the segment's sorted `turns`.
    """

    whole: DataFrame
    cut: DataFrame | None

    def together(self) -> DataFrame:
        return self.whole if self.cut is None else self.whole.unionByName(self.cut)


def conversation_key() -> Column:
    """Wrap `conv_id` in a struct for use as a null-safe join key."""
    return F.struct("conv_id").alias("conversation")


def segment_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> Segments:
    """Group each conversation's turns into segments. The text of unsplit conversations is shuffled only once."""
    if segment_turns < 2:
        raise ValueError("a segment must have room for two turns")
    turn_number = F.col("turn").cast("long").alias("turn")
    turn_struct = F.struct(
        turn_number, sanitize_text("role").alias("role"), sanitize_text().alias("text")
    )
    size_bytes = F.octet_length("said.role").cast("long") + F.octet_length("said.text")
    df = turns.select(conversation_key(), turn_struct.alias("said"))
    df = df.withColumn(
        "weight", F.least(F.floor(size_bytes / TURN_BYTES) + 1, F.lit(segment_turns))
    )

    weights = df.groupBy("conversation").agg(F.sum("weight").alias("weight"))
    oversized_keys = stored(
        weights.where(F.col("weight") > segment_turns).select("conversation")
    )
    if oversized_keys.isEmpty():
        return Segments(_collect_turns(df), None)
    if is_small(oversized_keys):
        join_oversized = partial(df.join, F.broadcast(oversized_keys), "conversation")
    else:
        join_oversized = partial(skew_join, df, oversized_keys, ["conversation"])
    return Segments(
        _collect_turns(join_oversized("left_anti")),
        _split_into_segments(join_oversized("left_semi"), segment_turns),
    )


def aggregate_segments(
    segments: DataFrame,
    sum_cols: Sequence[str],
    hash_cols: Sequence[str],
    joined: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Aggregate segments into one row per conversation.

    Sums the long columns in `sum_cols`, concatenates the short strings in `joined`, and computes the SHA-256 of each
    column in `hash_cols` over its non-empty values joined by `separator`. Partial SHA-256 digests cannot be merged, so
    a conversation's segments stream through a single task, in order and one batch at a time.
    """
    columns = ["conv_id", *sum_cols, *joined]
    unsplit_df = segments.where(F.col("n_segments") == 1)
    unsplit_df = unsplit_df.select(
        *columns, *(F.sha2(name, 256).alias(name) for name in hash_cols)
    )
    schema = to_arrow_schema(unsplit_df.schema.toNullable())

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        for conv_id, conv_segments in groupby(rows, itemgetter("conv_id")):
            aggregates = {
                "conv_id": conv_id,
                **dict.fromkeys(sum_cols, 0),
                **dict.fromkeys(joined, ""),
            }
            digests, pending_separators = {
                name: hashlib.sha256() for name in hash_cols
            }, dict.fromkeys(hash_cols, "")
            for segment in conv_segments:
                for name in (*sum_cols, *joined):
                    aggregates[name] += segment[name]
                for name in filter(segment.get, hash_cols):
                    digests[name].update(
                        (pending_separators[name] + segment[name]).encode()
                    )
                    pending_separators[name] = separator
            aggregates |= {name: digest.hexdigest() for name, digest in digests.items()}
            yield pa.RecordBatch.from_pylist([aggregates], schema)

    split_df = segments.where(F.col("n_segments") > 1).select(
        "segment", *columns, *hash_cols
    )
    sorted_df = split_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return unsplit_df.unionByName(
        sorted_df.mapInArrow(aggregate_partition, unsplit_df.schema.toNullable())
    )


def _collect_turns(df: DataFrame) -> DataFrame:
    conversations = df.groupBy("conversation.conv_id").agg(
        F.sort_array(F.collect_list("said")).alias("turns")
    )
    segment_cols = {
        "segment": F.lit(0),
        "n_segments": F.lit(1),
        "n_turns": F.size("turns"),
        "turns_before": F.lit(0),
    }
    return conversations.withColumns(
        {name: value.cast("long") for name, value in segment_cols.items()}
    )


def _split_into_segments(df: DataFrame, segment_turns: int) -> DataFrame:
    """Segment turns by numbering them within range partitions. Conversation-wide windows see one row per range."""
    with ScratchDir(df.sparkSession) as scratch:
        # `serial` lets a range boundary fall between identical rows. It and `range` are materialized so that a task
        # retry cannot reassign a row.
        numbered = stored(
            df.withColumn("serial", F.monotonically_increasing_id()), scratch
        )
        repartitioned = numbered.repartitionByRange("conversation", "said", "serial")
        with_range_ids = stored(
            repartitioned.withColumn("range", F.spark_partition_id()), scratch
        )

        running_window = cumulative_window(["conversation"], "range")
        conversation_window = Window.partitionBy("conversation")
        range_sizes = with_range_ids.groupBy("conversation", "range").agg(
            F.count("*").alias("size"), F.sum("weight").alias("load")
        )
        range_offsets = range_sizes.select(
            "conversation",
            "range",
            (F.sum("size").over(running_window) - F.col("size")).alias("earlier_turns"),
            (F.sum("load").over(running_window) - F.col("load")).alias("earlier_load"),
            F.sum("size").over(conversation_window).alias("n_turns"),
            F.ceil(F.sum("load").over(conversation_window) / segment_turns).alias(
                "n_segments"
            ),
        )
        range_window = cumulative_window(["conversation", "range"], "said", "serial")
        with_segment_ids = with_range_ids.join(
            range_offsets, ["conversation", "range"]
        ).withColumns(
            {
                "place": F.col("earlier_turns") + F.count("*").over(range_window) - 1,
                "segment": F.floor(
                    (F.col("earlier_load") + F.sum("weight").over(range_window) - 1)
                    / segment_turns
                ),
            }
        )
        agg_exprs = (
            F.min("place").alias("turns_before"),
            F.sort_array(F.collect_list("said")).alias("turns"),
        )
        return stored(
            with_segment_ids.groupBy(
                "conversation.conv_id", "segment", "n_segments", "n_turns"
            ).agg(*agg_exprs)
        )
