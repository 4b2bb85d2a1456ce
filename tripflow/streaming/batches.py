"""Exactly-once processing of streaming micro-batches into a journaled table."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripflow.filesystem import FileSystem
from tripflow.scratch import ScratchDir
from tripflow.session import default_settings

# Receives a micro-batch, its change id, and a scratch directory that is deleted once the batch succeeds.
BatchHandler = Callable[[DataFrame, str, ScratchDir], None]


def process_available_batches(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last call with this checkpoint, then stop.

    On restart, Spark replays an unfinished batch with the same batch id. The change id combines the query id
    and the batch id, so a journaled table skips any batch that it has already applied.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            FileSystem(spark, checkpoint).read_text(f"{checkpoint}/metadata")
        )["id"]
        with ScratchDir(spark) as scratch:
            handler(batch_df, f"batch-{query_id}-{batch_id}", scratch)

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    # Every shuffle partition has a state store to commit, and adaptive query execution cannot coalesce them.
    with default_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    ):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
