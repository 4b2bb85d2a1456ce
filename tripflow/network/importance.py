"""PageRank over the observed trips.

A dangling node (a station without departures) distributes its score uniformly, as teleportation does, so both only
scale the solution. It is enough to solve `score = 1 + damping * inflow` and normalise, so no iteration needs a
global sum. Plain power iteration gains one digit of accuracy in 14 steps; applying reduced rank extrapolation
(Eddy, 1979) to each block of iterates gains one in about three.
"""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.skew import skew_join
from tripflow.schema import ROUTE_COLUMNS
from tripflow.scratch import ScratchDir, IterationCheckpointer

DAMPING = 0.85
TOLERANCE = 1e-9
_ITERATIONS_PER_BLOCK = 10
_MAX_BLOCKS = 100


def station_importance(
    trips: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each station's departures and PageRank score. Scores sum to 1, with an L1 error of at most `tolerance`."""
    scratch = ScratchDir(trips.sparkSession)
    checkpointer = IterationCheckpointer(trips.sparkSession)
    routes = scratch.keep(
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("Station", "destination", "trips")
    )
    endpoints = routes.select(
        F.stack(F.lit(2), "Station", "trips", "destination", F.lit(0).cast("long"))
    )
    stations = scratch.keep(
        endpoints.toDF("Station", "trips")
        .groupBy("Station")
        .agg(F.sum("trips").alias("departures"))
    )
    if stations.isEmpty():
        return stations.withColumn("score", F.lit(0.0))

    transitions = scratch.keep(_build_transition_edges(routes, stations, damping))
    scores = stations.select("Station", F.lit(1 / (1 - damping)).alias("x0"))
    for _ in range(_MAX_BLOCKS):
        iterates = checkpointer.advance(_run_power_iterations(scores, transitions))
        deltas = [
            F.col(f"x{step + 1}") - F.col(f"x{step}")
            for step in range(_ITERATIONS_PER_BLOCK)
        ]
        weights = _extrapolation_weights(iterates, deltas)
        score = _weighted_sum(
            weights, [F.col(f"x{step + 1}") for step in range(_ITERATIONS_PER_BLOCK)]
        )
        total, residual = iterates.agg(
            F.sum(score), F.sum(F.abs(_weighted_sum(weights, deltas)))
        ).first()
        if 2 * residual * damping / (1 - damping) <= tolerance * total:
            return stations.join(
                iterates.select("Station", (score / total).alias("score")), "Station"
            )
        scores = iterates.select("Station", score.alias("x0"))
    raise RuntimeError(
        f"the scores did not settle in {_MAX_BLOCKS * _ITERATIONS_PER_BLOCK} iterations"
    )


def _build_transition_edges(
    routes: DataFrame, stations: DataFrame, damping: float
) -> DataFrame:
    """Return each route's damped transition probability, plus a zero-weight self-loop (`keeps`) per station."""
    probability = damping * F.col("trips") / F.col("departures")
    route_edges = skew_join(routes, stations, ["Station"]).select(
        "Station",
        "destination",
        probability.alias("share"),
        F.lit(False).alias("keeps"),
    )
    return route_edges.union(
        stations.select("Station", "Station", F.lit(0.0), F.lit(True))
    )


def _run_power_iterations(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add the iterates x1, x2, ... The `keeps` self-loops carry earlier ones forward, so the plan stays linear."""
    for step in range(_ITERATIONS_PER_BLOCK):
        previous_iterates = (
            F.expr(f"max(if(keeps, x{i}, NULL)) AS x{i}") for i in range(step + 1)
        )
        next_iterate = F.expr(f"1 + sum(share * x{step}) AS x{step + 1}")
        # Build the hash table on the smaller scores side. The transitions are shuffled once and reused in every step.
        contributions = transitions.join(scores.hint("shuffle_hash"), "Station")
        scores = contributions.groupBy(F.col("destination").alias("Station")).agg(
            *previous_iterates, next_iterate
        )
    return scores


def _extrapolation_weights(iterates: DataFrame, deltas: list[Column]) -> np.ndarray:
    """Return weights summing to 1 that minimise the combined deltas' norm. Spark aggregates the small Gram matrix."""
    rows, columns = np.triu_indices(len(deltas))
    products = iterates.agg(
        *(F.sum(deltas[row] * deltas[column]) for row, column in zip(rows, columns))
    ).first()
    gram = np.zeros((len(deltas), len(deltas)))
    gram[rows, columns] = gram[columns, rows] = products
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return np.eye(len(deltas))[norms.argmin()]
    regularised = gram / np.outer(norms, norms) + 1e-13 * np.eye(len(deltas))
    weights = np.linalg.solve(regularised, 1 / norms) / norms
    return weights / weights.sum()


def _weighted_sum(weights: np.ndarray, terms: list[Column]) -> Column:
    return reduce(add, (float(weight) * term for weight, term in zip(weights, terms)))
