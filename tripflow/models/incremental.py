"""Materialize the three count models as tables and refresh them incrementally from new trips.

The merge is insert-only, so counts can only increase by the inserted rows. Existing trips are never recounted, and
only the month partitions affected by the new rows are rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.time import month_start
from tripflow.models.definitions import (
    DAILY_TRIPS,
    END_STATIONS,
    START_STATIONS,
    daily_counts,
    weekly_station_counts,
)
from tripflow.models.publish import union_models
from tripflow.schema import ROUTE_COLUMNS
from tripflow.scratch import materialize
from tripflow.sources.period_table import PeriodTable
from tripflow.sources.warehouse import Warehouse

_CHANGE_KEYS = ["model", "Station", "CustomerType", "RideableType", "Period"]


def build_count_models(trips_df: DataFrame) -> dict[str, DataFrame]:
    return {
        START_STATIONS: weekly_station_counts(trips_df, "start"),
        END_STATIONS: weekly_station_counts(trips_df, "end"),
        DAILY_TRIPS: daily_counts(trips_df),
    }


def stored_table_name(model: str) -> str:
    """Return a count model's table name, suffixed to distinguish it from the model's view."""
    return f"{model}_Stored"


def store_count_models(warehouse: Warehouse, trips_df: DataFrame) -> None:
    """Run a full refresh of the stored count models."""
    for model, counts_df in build_count_models(trips_df).items():
        _table(warehouse, model, counts_df).overwrite(counts_df)


def refresh_count_models(
    warehouse: Warehouse, inserted_df: DataFrame, load: str
) -> DataFrame:
    """Add a load's inserted trips to the stored models and return the new or updated model rows.

    This is idempotent: a retry with the same `load` name does not double-count and returns the same changes.
    """
    deltas = build_count_models(
        materialize(
            inserted_df.select(
                "member_casual", "rideable_type", "started_at", *ROUTE_COLUMNS
            )
        )
    )
    updated_dfs = {}
    for model, counts_df in deltas.items():
        table = _table(warehouse, model, counts_df)
        updated_dfs[model] = table.read(
            table.add(counts_df, counts_df.drop("TripsCount").columns, load)
        )

    count_after = F.sum("TripsCount")
    count_delta = F.sum("gain")
    deltas_df = union_models(deltas).withColumnRenamed("TripsCount", "gain")
    grouped = (
        union_models(updated_dfs)
        .unionByName(deltas_df, allowMissingColumns=True)
        .groupBy(*_CHANGE_KEYS)
    )
    changes_df = grouped.agg(
        (count_after - count_delta).alias("count_before"),
        count_after.alias("TripsCount"),
    )
    return changes_df.filter(F.col("count_before").isNotNull())


def _table(warehouse: Warehouse, model: str, counts_df: DataFrame) -> PeriodTable:
    period_column = "WEEK" if "WEEK" in counts_df.columns else "Day"
    return warehouse.period_table(
        stored_table_name(model), counts_df.schema, month_start(period_column)
    )
