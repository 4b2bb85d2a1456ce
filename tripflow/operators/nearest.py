"""Nearest-site search on the sphere, using a spatial join on grid cells."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import EARTH_RADIUS_KM, great_circle_km
from tripflow.operators.skew import skew_join
from tripflow.scratch import ScratchDir

# If any cell has more candidate sites than this, a smaller radius is searched first.
CROWDED_CELL = 128
_RADIUS_SHRINK_FACTOR = 4
_MIN_RADIUS_METRES = 0.1


def nearest_site(points: DataFrame, sites: DataFrame, max_metres: float) -> DataFrame:
    """Return the nearest `site` and its distance in `metres` for each distinct `lat` and `lng` with one in range.

    `sites` has `site`, `lat` and `lng`; ties go to the smallest site. The search expands from a radius at which
    no cell is dense, and only unmatched points are retried at the next radius, so the result is exact and dense
    areas never need an all-pairs comparison.
    """
    scratch = ScratchDir(points.sparkSession)
    sites = scratch.keep(
        sites.groupBy("lat", "lng")
        .agg(F.min("site"))
        .toDF("site_lat", "site_lng", "site")
    )
    radii = [max_metres]
    while radii[0] > _MIN_RADIUS_METRES and _has_dense_cells(sites, radii[0]):
        radii.insert(0, radii[0] / _RADIUS_SHRINK_FACTOR)

    unmatched = scratch.keep(points.select("lat", "lng").distinct())
    matches = _nearest_within(unmatched, sites, radii[0])
    for radius in radii[1:]:
        matches = scratch.keep(matches)
        unmatched = scratch.keep(unmatched.join(matches, ["lat", "lng"], "left_anti"))
        matches = matches.unionByName(_nearest_within(unmatched, sites, radius))
    return matches


def _nearest_within(points: DataFrame, sites: DataFrame, radius: float) -> DataFrame:
    cell = F.xxhash64(
        *(F.floor(coord) for coord in _to_grid_coordinates("lat", "lng", radius))
    )
    pairs = skew_join(
        points.withColumn("cell", cell), _site_cells(sites, radius), ["cell"]
    )
    metres = 1000 * great_circle_km(
        F.col("lat"), F.col("lng"), F.col("site_lat"), F.col("site_lng")
    )
    within_radius = pairs.withColumn("metres", metres).filter(F.col("metres") <= radius)
    nearest = within_radius.groupBy("lat", "lng").agg(
        F.min(F.struct("metres", "site")).alias("best")
    )
    return nearest.select("lat", "lng", "best.site", "best.metres")


def _site_cells(sites: DataFrame, radius: float) -> DataFrame:
    """Replicate each site to the eight grid cells that a sphere of `radius` around it can intersect."""
    corner = dict(
        zip(
            "xyz",
            (
                F.floor(coord - 0.5)
                for coord in _to_grid_coordinates("site_lat", "site_lng", radius)
            ),
        )
    )
    cells = (
        F.xxhash64(F.col("x") + x, F.col("y") + y, F.col("z") + z)
        for x, y, z in product((0, 1), repeat=3)
    )
    return sites.withColumns(corner).select(
        *sites.columns, F.explode(F.array(*cells)).alias("cell")
    )


def _has_dense_cells(sites: DataFrame, radius: float) -> bool:
    return (
        not _site_cells(sites, radius)
        .groupBy("cell")
        .count()
        .filter(F.col("count") > CROWDED_CELL)
        .isEmpty()
    )


def _to_grid_coordinates(lat: str, lng: str, radius: float) -> list[Column]:
    """Convert to 3D Cartesian coordinates, in units of grid cells just over two radii wide.

    The poles and the antimeridian need no special handling.
    """
    scale = 1000 * EARTH_RADIUS_KM / (2.001 * radius)
    lat_rad, lng_rad = F.radians(lat), F.radians(lng)
    return [
        scale * F.cos(lat_rad) * F.cos(lng_rad),
        scale * F.cos(lat_rad) * F.sin(lng_rad),
        scale * F.sin(lat_rad),
    ]
