"""End-to-end streaming pipeline: merge archives into the trip table and update the four models from the inserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tripflow.models.publish import union_models
from tripflow.models.stored import update_models
from tripflow.plans.retention import trim_feed
from tripflow.sources.warehouse import Warehouse
from tripflow.streaming.ingest import SLICE_BYTES, ingest_new_archives


def follow_archives(
    warehouse: Warehouse,
    archives: DataFrame,
    slice_bytes: int = SLICE_BYTES,
    on_batch: Callable[[DataFrame], None] = lambda models: None,
) -> DataFrame:
    """Merge newly arrived archives from a stream, and return the union of the four stored and published models.

    After each slice of archives, the models match a full rebuild from the trip table and are passed to `on_batch`.
    The slice's change feed entry is purged unless another consumer needs it. Each call first applies any changes
    the models have missed: merges from an interrupted run, monthly loads, corrections and reloads.
    """
    models = update_models(warehouse)

    def refresh_models() -> None:
        models.catch_up()
        trim_feed(warehouse)
        on_batch(union_models(models.read()))

    ingest_new_archives(warehouse, archives, slice_bytes, refresh_models)
    return union_models(models.read())
