"""Maintain the four models as stored aggregates from the trip table's change feed, without rescanning the table.

Each change adds its new rows to the aggregates and retracts its old rows, so corrections and reloads are handled
like merges. Averages are stored as a sum and a count. All four models share one table, so they are updated together,
and each is published under its own name as a view over that table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.time import month_start
from tripflow.models.definitions import (
    AVG_DURATION,
    DAILY_TRIPS,
    END_STATIONS,
    RIDER_AND_BIKE,
    START_STATIONS,
    trip_time_fields,
)
from tripflow.models.publish import publish_view
from tripflow.scratch import ScratchDir
from tripflow.sources.change_feed import SIGN_COLUMN
from tripflow.sources.warehouse import Warehouse

TOTALS_TABLE = "model_totals"

_TOTALS_SCHEMA = """
    model STRING, CustomerType STRING, RideableType STRING, DayOfWeek STRING, Station STRING, Period TIMESTAMP,
    TripsCount BIGINT, minutes BIGINT, timed_trips BIGINT
"""
_KEYS = ["model", *RIDER_AND_BIKE, "DayOfWeek", "Station", "Period"]
# Grouping keys per model. The last key is unique to its model, so it identifies the grouping set.
_GROUPING_KEYS = {
    AVG_DURATION: [*RIDER_AND_BIKE, "DayOfWeek"],
    START_STATIONS: ["WEEK", "StartStation"],
    END_STATIONS: ["WEEK", "EndStation"],
    DAILY_TRIPS: [*RIDER_AND_BIKE, "Day"],
}
_MEAN_DURATION_SQL = (
    "CAST(round(try_divide(CAST(minutes AS DECIMAL(20, 0)), timed_trips), 2) AS DOUBLE)"
)
_WEEKLY_VIEW = ("Station, Period AS WEEK, TripsCount", "WEEK, TripsCount DESC, Station")
# The SELECT list and ORDER BY clause of each model's view.
_VIEWS = {
    AVG_DURATION: (
        f"CustomerType, RideableType, DayOfWeek, {_MEAN_DURATION_SQL} AS TripDurationMins",
        "1, 2, 3",
    ),
    START_STATIONS: _WEEKLY_VIEW,
    END_STATIONS: _WEEKLY_VIEW,
    DAILY_TRIPS: (
        "CustomerType, RideableType, Period AS Day, TripsCount",
        "Day, CustomerType, RideableType",
    ),
}


class StoredModels:
    """A warehouse's incrementally maintained models. All state is persisted, so updates can resume after a restart."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._totals = warehouse.period_table(
            TOTALS_TABLE, StructType.fromDDL(_TOTALS_SCHEMA), month_start("Period")
        )

    def catch_up(self) -> None:
        """Apply the trip table's changes since the last call. The first call processes the full table.

        Only month partitions whose aggregates changed are rewritten. Groups whose trip count reaches zero are deleted.
        """

        def apply_changes(changes_df: DataFrame, version: int, change_id: str) -> None:
            with ScratchDir(self._warehouse.spark) as scratch:
                self._totals.add(
                    scratch.keep(_compute_deltas(changes_df)),
                    _KEYS,
                    change_id,
                    keep=F.col("TripsCount") != 0,
                )

        self._warehouse.follow_trips(TOTALS_TABLE, self._totals, apply_changes)

    def publish(self) -> None:
        """Publish each model as a view over the totals table, replacing any view or table with the same name."""
        for model in _VIEWS:
            publish_view(
                self._warehouse,
                model,
                _build_view_query(model).format(totals=self._totals.name),
            )

    def read(self) -> dict[str, DataFrame]:
        return _models_from_totals(self._totals.read())


def update_models(warehouse: Warehouse) -> StoredModels:
    """Refresh and publish the stored models, building them if they do not exist."""
    models = StoredModels(warehouse)
    models.catch_up()
    models.publish()
    return models


def read_stored_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the stored models, if any, directly from storage, bypassing the catalog. This is read-only."""
    totals_df = warehouse.read_period_table(TOTALS_TABLE, _TOTALS_SCHEMA)
    return {} if totals_df is None else _models_from_totals(totals_df)


def _compute_deltas(changes_df: DataFrame) -> DataFrame:
    """Aggregate signed trip changes into a delta per model row in a single pass, omitting all-zero deltas."""
    grouping_columns = list(
        dict.fromkeys(key for keys in _GROUPING_KEYS.values() for key in keys)
    )
    model = F.coalesce(
        *(
            F.when(F.grouping(keys[-1]) == 0, name)
            for name, keys in _GROUPING_KEYS.items()
        )
    )
    sign = F.col(SIGN_COLUMN)
    minutes = F.col("DurationMins")
    grouped = trip_time_fields(changes_df, SIGN_COLUMN).groupingSets(
        list(_GROUPING_KEYS.values()), *grouping_columns
    )
    aggregated_df = grouped.agg(
        model.alias("model"),
        F.sum(sign).alias("TripsCount"),
        F.sum(sign * minutes).alias("minutes"),
        F.sum(F.when(minutes.isNotNull(), sign)).alias("timed_trips"),
    )
    is_duration_model = F.col("model") == AVG_DURATION
    measures = {
        name: F.coalesce(F.when(is_duration_model, F.col(name)), F.lit(0))
        for name in ("minutes", "timed_trips")
    }
    dimensions = {
        "Station": F.coalesce("StartStation", "EndStation"),
        "Period": F.coalesce("WEEK", "Day"),
    }
    deltas_df = aggregated_df.withColumns(dimensions | measures).select(
        *_KEYS, "TripsCount", *measures
    )
    return deltas_df.filter("TripsCount != 0 OR minutes != 0 OR timed_trips != 0")


def _models_from_totals(totals_df: DataFrame) -> dict[str, DataFrame]:
    return {
        model: totals_df.sparkSession.sql(_build_view_query(model), totals=totals_df)
        for model in _VIEWS
    }


def _build_view_query(model: str) -> str:
    columns, order_by = _VIEWS[model]
    return (
        f"SELECT {columns} FROM {{totals}} WHERE model = '{model}' ORDER BY {order_by}"
    )
