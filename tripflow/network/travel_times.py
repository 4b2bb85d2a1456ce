"""Shortest paths over median ride durations, using frontier-based Bellman-Ford relaxation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.time import duration_seconds
from tripflow.operators.quantiles import exact_percentiles
from tripflow.schema import ROUTE_COLUMNS
from tripflow.scratch import IterationCheckpointer, materialize


def median_leg_durations(trips: DataFrame, min_seconds: int = 60) -> DataFrame:
    """Return the ride count `n` and median duration `cost` per `origin` and `destination`.

    Round trips and rides shorter than `min_seconds` are excluded.
    """
    rides = trips.select(*ROUTE_COLUMNS, duration_seconds()).toDF(
        "origin", "destination", "seconds"
    )
    valid_rides = rides.filter(
        (F.col("origin") != F.col("destination")) & (F.col("seconds") >= min_seconds)
    )
    return exact_percentiles(
        valid_rides, ["origin", "destination"], "seconds", {"cost": 50}
    )


def fastest_times_from_hub(trips: DataFrame) -> DataFrame:
    """Return the minimum `seconds` from the busiest station to each reachable one, breaking ties by fewest `legs`."""
    legs = materialize(median_leg_durations(trips))
    departures = legs.groupBy(F.col("origin").alias("Station")).agg(
        F.sum("n").alias("rides")
    )
    return fastest_times(
        legs, departures.orderBy(F.desc("rides"), "Station").limit(1).select("Station")
    )


def fastest_times(legs: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute shortest paths from any `Station` in `sources` over legs with a positive `cost`.

    Iteration k finds the best paths of k legs. A path replaces an earlier one only if it is strictly faster, so ties
    keep the fewest legs, and the frontier after iteration k consists of the stations whose path has k legs.
    """
    checkpointer = IterationCheckpointer(legs.sparkSession)
    best = checkpointer.advance(
        sources.select(
            "Station", F.lit(0).cast("long").alias("seconds"), F.lit(0).alias("legs")
        )
    )
    num_legs = 0
    while not (frontier := best.filter(F.col("legs") == num_legs)).isEmpty():
        num_legs += 1
        outgoing = legs.join(frontier, F.col("origin") == F.col("Station"))
        candidates = outgoing.select(
            "destination", F.col("seconds") + F.col("cost"), F.lit(num_legs)
        )
        shortest = (
            best.union(candidates)
            .groupBy("Station")
            .agg(F.min(F.struct("seconds", "legs")).alias("chain"))
        )
        best = checkpointer.advance(shortest.select("Station", "chain.*"))
    return best
