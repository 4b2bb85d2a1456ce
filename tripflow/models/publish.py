"""Publish the models as named views or tables in the warehouse's namespace.

Views shared across sessions must be defined in SQL, so the model logic is duplicated here on top of a shared CTE.
Tests verify that the SQL and DataFrame definitions return the same rows in the same order.
"""

from collections.abc import Mapping
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.models.definitions import (
    AVG_DURATION,
    DAILY_TRIPS,
    END_STATIONS,
    START_STATIONS,
)
from tripflow.sources.warehouse import TRIP_TABLE, Warehouse

Materialization = Literal["view", "table"]

_FIELDS_CTE = """
    WITH dated AS (
        SELECT *, date_from_unix_date(CAST(floor(unix_seconds(started_at) / 86400) AS INT)) AS start_date
        FROM {trips}
    ), fields AS (
        SELECT member_casual AS CustomerType, rideable_type AS RideableType, start_station_name, end_station_name,
            elt(dayofweek(start_date), 'Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday')
                AS DayOfWeek,
            timestamp_seconds(unix_date(start_date) * 86400L) AS Day,
            timestamp_seconds((unix_date(start_date) - dayofweek(start_date) + 1) * 86400L) AS WEEK,
            (unix_micros(ended_at) - unix_micros(started_at)) DIV 60000000 AS minutes
        FROM dated
    )
"""
_WEEKLY_QUERY = """
    SELECT {side}_station_name AS Station, WEEK, count(*) AS TripsCount
    FROM fields GROUP BY ALL ORDER BY WEEK, TripsCount DESC, Station
"""
MODEL_QUERIES = {
    AVG_DURATION: """
        SELECT CustomerType, RideableType, DayOfWeek,
            CAST(round(try_divide(CAST(sum(minutes) AS DECIMAL(20, 0)), count(minutes)), 2) AS DOUBLE)
                AS TripDurationMins
        FROM fields GROUP BY ALL ORDER BY CustomerType, RideableType, DayOfWeek
    """,
    START_STATIONS: _WEEKLY_QUERY.format(side="start"),
    END_STATIONS: _WEEKLY_QUERY.format(side="end"),
    DAILY_TRIPS: """
        SELECT CustomerType, RideableType, Day, count(*) AS TripsCount
        FROM fields GROUP BY ALL ORDER BY Day, CustomerType, RideableType
    """,
}

_UNION_COLUMNS = "model CustomerType RideableType DayOfWeek Station Period TripsCount TripDurationMins".split()


def publish_models(warehouse: Warehouse, materialize: Materialization = "view") -> None:
    """Create or replace the four models over the namespace's trip table.

    Views need no upfront computation and are always current. Tables are computed at publish time and are cheap to read.
    """
    if materialize not in ("view", "table"):
        raise ValueError(
            f"models are published as 'view' or 'table', not as {materialize!r}"
        )
    fields_cte = _FIELDS_CTE.format(trips=warehouse.table_name(TRIP_TABLE))
    for model, query in MODEL_QUERIES.items():
        if materialize == "view":
            publish_view(warehouse, model, fields_cte + query)
        else:
            _drop_from_catalog(warehouse, model, "view")
            warehouse.replace_table(model, warehouse.spark.sql(fields_cte + query))


def publish_view(warehouse: Warehouse, model: str, query: str) -> None:
    """Create a view in the namespace, replacing any view or table with the same name."""
    _drop_from_catalog(warehouse, model, "table")
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.table_name(model)} AS {query}"
    )


def read_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        model: warehouse.spark.table(warehouse.table_name(model))
        for model in MODEL_QUERIES
    }


def union_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Union the models into one DataFrame, adding a `model` column and renaming `WEEK` or `Day` to `Period`."""
    labelled_dfs = (
        model_df.withColumnsRenamed({"WEEK": "Period", "Day": "Period"}).withColumn(
            "model", F.lit(model)
        )
        for model, model_df in models.items()
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
    return combined_df.select(
        *(name for name in _UNION_COLUMNS if name in combined_df.columns)
    )


def _drop_from_catalog(
    warehouse: Warehouse, model: str, object_type: Materialization
) -> None:
    """Drop a model from the catalog if it was published as `object_type`. A table's data files are not deleted."""
    catalog = warehouse.spark.catalog
    name = warehouse.table_name(model)
    if catalog.tableExists(name) and (catalog.getTable(name).tableType == "VIEW") == (
        object_type == "view"
    ):
        warehouse.spark.sql(f"DROP {object_type} {name}")
