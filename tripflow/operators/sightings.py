"""Unpivot trips into their start and end points, and derive station positions from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import valid_position
from tripflow.operators.quantiles import banded_percentiles

# Maps each endpoint field to its (start, end) trip columns.
_ENDPOINT_COLUMNS = {
    "station_id": ("start_station_id", "end_station_id"),
    "station_name": ("start_station_name", "end_station_name"),
    "lat": ("start_lat", "end_lat"),
    "lng": ("start_lng", "end_lng"),
    "at": ("started_at", "ended_at"),
}
# Coordinates are ranked in bands about five metres wide.
_BANDS_PER_DEGREE = 20_000


def unpivot_trip_endpoints(trips: DataFrame, *fields: str) -> DataFrame:
    """Return two rows per trip in one scan, each with `started_at`, `is_start` and the requested endpoint fields."""
    is_start = F.col("is_start")
    endpoints = trips.withColumn("is_start", F.explode(F.lit([True, False])))
    exprs = {
        name: F.when(is_start, F.col(start)).otherwise(F.col(end))
        for name, (start, end) in _ENDPOINT_COLUMNS.items()
    }
    return endpoints.select(
        "started_at", is_start, *(exprs[name].alias(name) for name in fields)
    )


def station_positions(endpoints: DataFrame) -> DataFrame:
    """Return the lower median `lat` and `lng` for each `station_id`, ignoring invalid positions."""
    valid = endpoints.filter(
        F.col("station_id").isNotNull() & valid_position(F.col("lat"), F.col("lng"))
    )
    coordinates = valid.select(
        "station_id", F.posexplode(F.array("lat", "lng")).alias("axis", "degrees")
    )
    histogram = coordinates.groupBy("station_id", "axis", "degrees").count()
    band = F.floor(F.col("degrees") * _BANDS_PER_DEGREE)
    medians = banded_percentiles(
        histogram, ["station_id", "axis"], "degrees", {"median": 50}, band
    )
    lat, lng = (
        F.max(F.when(F.col("axis") == axis, F.col("median"))) for axis in (0, 1)
    )
    return medians.groupBy("station_id").agg(lat.alias("lat"), lng.alias("lng"))
