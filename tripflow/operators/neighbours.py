"""Count the neighbours in a square around each 2D point (orthogonal range counting), without generating pairs.

Spark aggregates duplicate points and partitions them into overlapping tiles along x. Within a task, the points in
range along x form an index range, and counting those in range along y takes one sort per doubling of that range.

A tile too dense for one task is counted by inclusion-exclusion: a square's count is the signed sum of the dominance
sums (the weight below and to the left) at its four corners. Each dominance sum has three parts: the corner's own slab
along x, its own slab along y, and whole cells of the grid that the slabs form. Every point and corner is shuffled a
fixed number of times, regardless of density.
"""

import math
import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.skew import skew_join
from tripflow.scratch import materialize

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_TASK = 250_000
_TILE_WIDTH_FACTOR = 10
# Dense tiles are detected from a sample in which a full task would have this many points.
_SAMPLES_PER_TASK = 500


def count_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    radius: int,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """For each distinct (keys, x, y), count the other rows with the same keys within `radius` on both integer axes.

    Returns only the points with a non-zero count, in `neighbours`. Duplicates of a row count as its neighbours.
    Keys and coordinates must not be null.
    """
    width = _TILE_WIDTH_FACTOR * radius
    points = materialize(df.groupBy(*keys, "x", "y").agg(F.count("*").alias("weight")))
    with_home_tile = points.withColumn("home", _tile(F.col("x"), width))
    tile_range = F.sequence(
        _tile(F.col("x") - radius, width), _tile(F.col("x") + radius, width)
    )
    tiled = with_home_tile.withColumn("tile", F.explode(tile_range)).withColumn(
        "asks", F.col("tile") == F.col("home")
    )
    tile_keys = [*keys, "tile"]
    tiled = tiled.withColumn("place", F.xxhash64(*tile_keys))

    sample_fraction = min(1.0, _SAMPLES_PER_TASK / points_per_task)
    sample_counts = (
        tiled.select("place").sample(sample_fraction, seed=0).groupBy("place").count()
    )
    dense_tiles = materialize(
        sample_counts.filter(F.col("count") > sample_fraction * points_per_task)
    )
    max_dense_count = dense_tiles.agg(F.max("count")).first()[0]
    sparse_points = (
        skew_join(tiled, dense_tiles, ["place"], "left_anti")
        if max_dense_count
        else tiled
    )

    num_buckets = max(
        math.ceil(points.count() / points_per_task),
        4 * df.sparkSession.sparkContext.defaultParallelism,
    )
    schema = points.withColumnRenamed("weight", "neighbours").schema
    sparse_counts = (
        sparse_points.select(
            *tile_keys,
            "x",
            "y",
            "weight",
            "asks",
            F.pmod("place", F.lit(num_buckets)).alias("bucket"),
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda table: _count_in_bucket(table, keys, radius), schema.toNullable()
        )
    )
    if not max_dense_count:
        return sparse_counts
    # Increase the slab size only if one tile's grid would otherwise be larger than a slab.
    rows_per_slab = max(
        points_per_task, (5 * max_dense_count / sample_fraction) ** (2 / 3)
    )
    dense_points = skew_join(tiled, dense_tiles, ["place"], "left_semi")
    return sparse_counts.unionByName(
        _count_by_corners(dense_points, keys, radius, rows_per_slab)
    )


def _tile(x: Column, width: int) -> Column:
    return F.call_function("div", x - F.pmod(x, F.lit(width)), F.lit(width))


def _count_by_corners(
    dense_points: DataFrame, keys: Sequence[str], radius: int, rows_per_slab: float
) -> DataFrame:
    tile_keys = [*keys, "tile"]
    x = F.col("x")
    y = F.col("y")

    def make_event(u: Column, v: Column, weight: Column, sign: int) -> Column:
        return F.struct(
            u.alias("u"), v.alias("v"), weight.alias("mass"), F.lit(sign).alias("sign")
        )

    bounds = ((radius + 1, 1), (-radius, -1))
    corners = F.array(
        *(
            make_event(x + dx, y + dy, F.lit(0).cast("long"), sx * sy)
            for dx, sx in bounds
            for dy, sy in bounds
        )
    )
    point_event = make_event(x, y, F.col("weight"), 0)
    all_events = F.when(F.col("asks"), F.array_append(corners, point_event)).otherwise(
        F.array(point_event)
    )
    events = materialize(
        dense_points.select(*tile_keys, "x", "y", F.inline(all_events))
    )
    num_slabs = math.ceil(events.count() / rows_per_slab)

    partial_sums = []
    for axis, other_axis in ("uv", "vu"):
        # Corners sort before points at the same coordinate, because dominance is strict.
        partitioned = events.repartitionByRange(
            num_slabs, *tile_keys, axis, F.col("sign") == 0, other_axis
        )
        events = materialize(
            partitioned.withColumn("slab", F.spark_partition_id().cast("long"))
        )
        partial_sums.append(_with_dominance_sum(events, [*tile_keys, "slab"]))
        events = events.withColumn(axis, F.col("slab"))
    cells = _with_dominance_sum(
        events.groupBy(*tile_keys, "u", "v").agg(F.sum("mass").alias("mass")), tile_keys
    )
    partial_sums.append(events.join(cells.drop("mass"), [*tile_keys, "u", "v"]))

    by_point = (
        reduce(DataFrame.unionByName, partial_sums)
        .filter(F.col("sign") != 0)
        .groupBy(*keys, "x", "y")
    )
    return by_point.agg(
        (F.sum(F.col("sign") * F.col("below")) - 1).alias("neighbours")
    ).filter(F.col("neighbours") > 0)


def _with_dominance_sum(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `below`, the total `mass` of the rows in the same group with both a smaller `u` and a smaller `v`."""

    def append_dominance_sum(table: pa.Table) -> pa.Table:
        table = table.sort_by("u")
        u, v, weight = (table[name].to_numpy() for name in ("u", "v", "mass"))
        sums = _sum_in_ranges(
            v,
            weight,
            np.zeros_like(u),
            np.searchsorted(u, u),
            np.full_like(v, v.min()),
            v - 1,
        )
        return table.append_column("below", pa.array(sums))

    schema = events.withColumn("below", F.col("mass")).schema.toNullable()
    return events.groupBy(*keys).applyInArrow(append_dominance_sum, schema)


def _count_in_bucket(table: pa.Table, keys: Sequence[str], radius: int) -> pa.Table:
    codes = [
        pc.dictionary_encode(table[name].combine_chunks()).indices.to_numpy()
        for name in (*keys, "tile")
    ]
    order = np.lexsort([table["x"].to_numpy(), *codes])
    x, y, weight, is_query = (
        table[name].to_numpy()[order] for name in ("x", "y", "weight", "asks")
    )

    # Map all groups onto one axis. Group boundaries and gaps wider than the radius become gaps of radius + 1.
    is_new_group = np.any([np.diff(code[order]) != 0 for code in codes], axis=0)
    packed_x = np.concatenate(
        [
            [0],
            np.cumsum(
                np.where(is_new_group, radius + 1, np.minimum(np.diff(x), radius + 1))
            ),
        ]
    )
    start = np.searchsorted(packed_x, packed_x - radius)
    end = np.searchsorted(packed_x, packed_x + radius, "right")

    neighbours = _sum_in_ranges(y, weight, start, end, y - radius, y + radius) - 1
    mask = is_query & (neighbours > 0)
    selected = table.take(order[mask])
    return pa.table(
        {
            **{name: selected[name] for name in (*keys, "x", "y")},
            "neighbours": neighbours[mask],
        }
    )


def _sum_in_ranges(
    y: np.ndarray,
    weight: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    y_min: np.ndarray,
    y_max: np.ndarray,
) -> np.ndarray:
    """For each point, sum the weights at indices [start, end) whose y is in [y_min, y_max].

    Each index range is decomposed into aligned blocks of 1, 2, 4, ... points, at most two of each size.
    """
    values, rank = np.unique(y, return_inverse=True)
    low_rank = np.searchsorted(values, y_min)
    high_rank = np.searchsorted(values, y_max, "right")
    sums = np.zeros_like(weight)
    block = np.arange(len(y))
    while (is_active := start < end).any():
        block_y_keys = block * len(values) + rank
        order = np.argsort(block_y_keys)
        sorted_keys = block_y_keys[order]
        prefix_sums = np.concatenate([[0], np.cumsum(weight[order])])
        for mask, boundary_block in (
            (is_active & (start % 2 == 1), start),
            (is_active & (end % 2 == 1), end - 1),
        ):
            base = boundary_block[mask] * len(values)
            sums[mask] += prefix_sums[
                np.searchsorted(sorted_keys, base + high_rank[mask])
            ]
            sums[mask] -= prefix_sums[
                np.searchsorted(sorted_keys, base + low_rank[mask])
            ]
        start = (start + 1) // 2
        end = end // 2
        block = block // 2
    return sums
