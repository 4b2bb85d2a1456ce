"""Geospatial column expressions, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def valid_position(lat: Column, lng: Column) -> Column:
    """Check that coordinates are in range. Nulls, NaN and (0, 0), which signals a failed GPS fix, are invalid."""
    in_range = lat.between(-90, 90) & lng.between(-180, 180)
    return F.coalesce(in_range & ~((lat == 0) & (lng == 0)), F.lit(False))


def has_position(side: str) -> Column:
    """Check that a trip's "start" or "end" has valid coordinates."""
    return valid_position(F.col(f"{side}_lat"), F.col(f"{side}_lng"))


def great_circle_km(
    lat: Column, lng: Column, other_lat: Column, other_lng: Column
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(other_lat - lat) / 2)
    sin_half_dlng = F.sin(F.radians(other_lng - lng) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat))
        * F.cos(F.radians(other_lat))
        * sin_half_dlng
        * sin_half_dlng
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def trip_km() -> Column:
    """Return the great-circle distance in kilometres between a trip's start and end."""
    return great_circle_km(
        F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng")
    )


def grid_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid row index for a latitude, or the column index for a longitude."""
    return F.floor(degrees * cells_per_degree).cast("int")
