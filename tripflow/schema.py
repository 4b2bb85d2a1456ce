"""Trip schemas for the publisher's source files and the stored trip table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The publisher's 13 fields, in file order. All are nullable and ride_id is not unique.
TRIP_SCHEMA = StructType(
    [
        StructField("ride_id", StringType()),
        StructField("rideable_type", StringType()),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
        StructField("start_station_name", StringType()),
        StructField("start_station_id", StringType()),
        StructField("end_station_name", StringType()),
        StructField("end_station_id", StringType()),
        StructField("start_lat", DoubleType()),
        StructField("start_lng", DoubleType()),
        StructField("end_lat", DoubleType()),
        StructField("end_lng", DoubleType()),
        StructField("member_casual", StringType()),
    ]
)
STAGED_SCHEMA = StructType([*TRIP_SCHEMA, StructField("load_month", StringType())])

TRIP_COLUMNS = TRIP_SCHEMA.fieldNames()
RIDE_DETAIL_COLUMNS = [name for name in TRIP_COLUMNS if name != "ride_id"]
ROUTE_COLUMNS = ["start_station_name", "end_station_name"]
SIDES = ("start", "end")
RIDER_TYPES = ("member", "casual")
ELECTRIC_BIKE = "electric_bike"


def project_trips(df: DataFrame) -> DataFrame:
    """Select the 13 trip columns in schema order, dropping metadata columns."""
    return df.select(*TRIP_COLUMNS)
