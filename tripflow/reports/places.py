"""Geospatial reports based on trip coordinates, including trips with no start or end station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import grid_index, has_position, trip_km, valid_position
from tripflow.functions.time import (
    MICROS_PER_HOUR,
    duration_micros,
    month_label,
    month_start,
)
from tripflow.models.definitions import customer_type, rideable_type
from tripflow.operators.components import connected_components
from tripflow.operators.nearest import nearest_site
from tripflow.operators.sightings import unpivot_trip_endpoints, station_positions
from tripflow.operators.skew import skew_join
from tripflow.scratch import materialize

# (row, column) offsets for four of a cell's eight neighbours; the other four are covered by symmetry.
_FORWARD_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def trip_distance_and_speed(trips: DataFrame) -> DataFrame:
    """Return straight-line distance (km) and speed by month, rider type and bike type."""
    valid_trips = trips.filter(
        has_position("start") & has_position("end") & (duration_micros() > 0)
    )
    totals = (
        valid_trips.withColumn("km", trip_km())
        .groupBy(
            month_start("started_at").alias("month"), customer_type(), rideable_type()
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum("km").alias("total_km"),
            F.avg("km").alias("mean_km"),
            F.max("km").alias("max_km"),
            (F.sum("km") / F.sum(duration_micros() / MICROS_PER_HOUR)).alias(
                "speed_kmh"
            ),
        )
    )
    return totals.withColumn("month", month_label("month"))


def trip_heatmap(trips: DataFrame, cells_per_degree: int = 256) -> DataFrame:
    """Count total and dockless trip starts and ends per grid cell."""
    is_start = F.col("is_start")
    is_dockless = F.col("station_id").isNull()
    cells = _get_valid_endpoints(trips).groupBy(*_grid_cell_columns(cells_per_degree))
    return cells.agg(
        F.count_if(is_start).alias("starts"),
        F.count_if(~is_start).alias("ends"),
        F.count_if(is_start & is_dockless).alias("dockless_starts"),
        F.count_if(~is_start & is_dockless).alias("dockless_ends"),
    )


def nearest_station_for_dockless(
    trips: DataFrame, max_metres: float = 500
) -> DataFrame:
    """Return each dockless trip start with the nearest station within `max_metres`, or null if there is none."""
    starts = trips.filter(has_position("start")).select(
        "ride_id",
        "started_at",
        F.col("start_station_id").alias("station_id"),
        F.col("start_lat").alias("lat"),
        F.col("start_lng").alias("lng"),
    )
    stations = station_positions(starts).withColumnRenamed("station_id", "site")
    dockless = starts.filter(F.col("station_id").isNull()).drop("station_id")
    with_nearest_station = skew_join(
        dockless, nearest_site(dockless, stations, max_metres), ["lat", "lng"], "left"
    )
    return with_nearest_station.withColumnsRenamed(
        {"lat": "start_lat", "lng": "start_lng", "site": "station_id"}
    )


def dockless_hotspots(
    trips: DataFrame, cells_per_degree: int = 1024, density_factor: int = 3
) -> DataFrame:
    """Find connected components of grid cells with a high density of dockless pickups and drop-offs.

    A cell is dense if its count is at least `density_factor` times the mean of non-empty cells. Dense cells connect
    by edge or corner. Each hotspot is identified by its southernmost, then westernmost, cell.
    """
    cells = materialize(
        _get_valid_endpoints(trips)
        .filter(F.col("station_id").isNull())
        .groupBy(*_grid_cell_columns(cells_per_degree))
        .agg(
            F.count("*").alias("points"),
            F.sum("lat").alias("lat_sum"),
            F.sum("lng").alias("lng_sum"),
        )
    )
    cell_count, total_points = cells.agg(
        F.count("*"), F.coalesce(F.sum("points"), F.lit(0))
    ).first()
    # The stride exceeds the column range, so node ids sort in row-major order and neighbours never wrap across rows.
    row_stride = 720 * cells_per_degree
    dense_cells = cells.filter(
        F.col("points") * cell_count >= density_factor * total_points
    ).withColumn(
        "node", F.col("cell_row").cast("long") * row_stride + F.col("cell_col")
    )
    neighbours = F.array(
        *(
            F.col("node") + row_offset * row_stride + col_offset
            for row_offset, col_offset in _FORWARD_NEIGHBOR_OFFSETS
        )
    )
    candidate_edges = dense_cells.select(
        F.col("node").alias("from"), F.explode(neighbours).alias("node")
    )
    components = connected_components(
        candidate_edges.join(dense_cells, "node", "left_semi")
    )
    labelled_cells = dense_cells.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    hotspots = labelled_cells.groupBy("component").agg(
        F.min_by("cell_row", "node").alias("cell_row"),
        F.min_by("cell_col", "node").alias("cell_col"),
        F.count("*").alias("cells"),
        F.sum("points").alias("points"),
        (F.sum("lat_sum") / F.sum("points")).alias("lat"),
        (F.sum("lng_sum") / F.sum("points")).alias("lng"),
    )
    return hotspots.drop("component")


def _get_valid_endpoints(trips: DataFrame) -> DataFrame:
    return unpivot_trip_endpoints(trips, "station_id", "lat", "lng").filter(
        valid_position(F.col("lat"), F.col("lng"))
    )


def _grid_cell_columns(cells_per_degree: int) -> tuple[Column, Column]:
    return (
        grid_index(F.col("lat"), cells_per_degree).alias("cell_row"),
        grid_index(F.col("lng"), cells_per_degree).alias("cell_col"),
    )
