"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step links nodes to the smallest node in
a neighbourhood, so even a long path takes a logarithmic number of iterations, and the edge count never grows.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripflow.operators import skew
from tripflow.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of a two-column edge list with the smallest node that they are connected to.

    Returns `node` and `component`. The smallest node of each component gets no row.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    oriented_edges = checkpointer.advance(_orient_edges(edges).distinct())
    while (stats := _get_convergence_stats(oriented_edges)).unsettled:
        # The convergence check also returns the maximum degree, which usually lets us skip hot key detection.
        hot_keys = () if stats.degree < skew.HEAVY_ROWS else None
        oriented_edges = checkpointer.advance(
            _small_star(_large_star(oriented_edges, hot_keys), hot_keys)
        )
    return oriented_edges.toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return non_loop_edges.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )


def _large_star(edges: DataFrame, hot_keys: Collection[int] | None) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = skew.skew_join(edges, min_neighbours, ["low"], "left", hot_keys)
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: Collection[int] | None) -> DataFrame:
    """Link each node and all its lower neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    child = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew.skew_join(edges, min_neighbours, ["high"], heavy=hot_keys)
    return joined.select(child.alias("high"), F.col("lowest").alias("low")).distinct()


def _get_convergence_stats(edges: DataFrame) -> Row:
    """Return the maximum `degree` and the number of `unsettled` nodes, which have a parent and another edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("hangs", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("degree")
    )
    is_unconverged = (F.col("hangs") == 1) & (F.col("degree") > 1)
    return nodes.agg(
        F.max("degree").alias("degree"), F.count_if(is_unconverged).alias("unsettled")
    ).first()
