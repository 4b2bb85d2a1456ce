"""Detect service areas with the Louvain method (Blondel et al., 2008), applying each iteration's moves in parallel.

Moves that raise modularity individually can lower it together, as when neighbours swap communities. So only a
hash-sampled fraction of the candidate nodes moves. An iteration is accepted only if it raises modularity; otherwise
the fraction is halved. The highest-gain move is always applied, which guarantees progress. Gains are exact integers,
so the result is deterministic.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripflow.operators.components import connected_components
from tripflow.operators.skew import estimate_hot_keys, skew_join
from tripflow.schema import ROUTE_COLUMNS
from tripflow.scratch import ScratchDir

# The search has converged when the total modularity gain of the remaining moves is below this threshold.
TOLERANCE = 1e-3
_MOVE_FRACTION = 0.6


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each `node` with its current `community` and its `best` candidate community.

    `promise` is the estimated modularity gain of all those moves, and `keenest` is the node with the highest gain.
    """

    nodes: DataFrame
    modularity: float
    promise: float
    keenest: str


def station_communities(trips: DataFrame) -> DataFrame:
    """Return each station's trip count to or from others and its community, labelled by its smallest station."""
    scratch = ScratchDir(trips.sparkSession)
    routes = (
        trips.select(*ROUTE_COLUMNS).toDF("a", "b").filter(F.col("a") != F.col("b"))
    )
    bidirectional = routes.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other")
    )
    edges = scratch.keep(
        bidirectional.groupBy("node", "other").agg(F.count("*").alias("weight"))
    )
    stations = scratch.keep(_init_singleton_communities(edges))

    with ScratchDir(trips.sparkSession) as louvain_scratch:
        members = scratch.keep(
            _louvain(edges, stations, louvain_scratch).select(
                "node", "degree", "community"
            )
        )
    labels = members.groupBy("community").agg(F.min("node").alias("name"))
    labelled = skew_join(members, labels, ["community"])
    return labelled.select("node", "degree", "name").toDF(
        "Station", "trip_ends", "community"
    )


def _louvain(edges: DataFrame, members: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Alternate station and whole-community moves until convergence. The resulting modularity is never negative."""
    total_degree = members.agg(F.sum("degree")).first()[0]
    if total_degree is None:
        return members

    assignment, _ = _local_moves(edges, members, total_degree, scratch)
    while True:
        graph = scratch.keep(_aggregate_graph(edges, assignment.nodes))
        merged, has_moved = _local_moves(
            graph,
            scratch.keep(_init_singleton_communities(graph)),
            total_degree,
            scratch,
        )
        if not has_moved:
            break
        mapping = merged.nodes.select("node", "community").toDF("community", "joined")
        relabelled = skew_join(assignment.nodes, mapping, ["community"]).withColumn(
            "community", F.col("joined")
        )
        assignment, _ = _local_moves(
            edges,
            scratch.keep(relabelled.select(*members.columns)),
            total_degree,
            scratch,
        )

    if assignment.modularity >= 0:
        return assignment.nodes
    components = members.join(
        connected_components(edges.select("node", "other")), "node", "left"
    )
    return components.withColumn("community", F.coalesce("component", "node"))


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    return (
        graph.groupBy("node")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("community", F.col("node"))
    )


def _local_moves(
    graph: DataFrame, members: DataFrame, total_degree: int, scratch: ScratchDir
) -> tuple[_CommunityAssignment, bool]:
    """Move nodes to their best neighbouring community until convergence. Also return whether any node moved."""
    hot_keys = estimate_hot_keys(graph, ["other"])
    initial = assignment = _evaluate_moves(
        graph, members, total_degree, hot_keys, scratch
    )
    move_fraction = _MOVE_FRACTION
    for iteration in count():
        if assignment.promise < TOLERANCE:
            return assignment, assignment is not initial
        is_sampled = F.pmod(
            F.xxhash64("node", F.lit(iteration)), F.lit(1 << 30)
        ) < move_fraction * (1 << 30)
        should_move = is_sampled | (F.col("node") == assignment.keenest)
        moved = assignment.nodes.withColumn(
            "community",
            F.when(should_move, F.col("best")).otherwise(F.col("community")),
        )
        candidate = _evaluate_moves(graph, moved, total_degree, hot_keys, scratch)
        if candidate.modularity > assignment.modularity:
            assignment = candidate
            move_fraction = min(_MOVE_FRACTION, 1.5 * move_fraction)
        else:
            move_fraction /= 2


def _evaluate_moves(
    graph: DataFrame,
    members: DataFrame,
    total_degree: int,
    hot_keys: Collection[int],
    scratch: ScratchDir,
) -> _CommunityAssignment:
    """Compute each node's best move and the modularity of the current assignment."""
    # A self-loop moves with its node, so it contributes to modularity but does not affect the choice of community.
    is_loop = F.col("node") == F.col("other")
    neighbours = skew_join(
        graph,
        members.select(F.col("node").alias("other"), "community"),
        ["other"],
        heavy=hot_keys,
    )
    weights = {
        "weight": F.when(~is_loop, F.col("weight")),
        "loop": F.when(is_loop, F.col("weight")),
    }
    current = members.select("node", "community", F.col("degree").alias("own_degree"))
    candidates = (
        neighbours.withColumns(weights)
        .unionByName(current, allowMissingColumns=True)
        .groupBy("node", "community")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("weight", "loop", "own_degree")
            )
        )
        .join(
            members.groupBy("community").agg(F.sum("degree").alias("volume")),
            "community",
        )
        .join(members.select("node", "degree"), "node")
    )
    is_current = F.col("own_degree") > 0
    degree = _as_decimal("degree")
    score = _as_decimal("weight") * total_degree - degree * (
        F.col("volume") - F.col("own_degree")
    )
    modularity_term = (
        _as_decimal("weight") + F.col("loop")
    ) * total_degree - degree * F.col("volume")
    best = F.max(F.struct(score.alias("worth"), is_current, "community"))
    best_moves = candidates.groupBy("node", "degree").agg(
        F.max(F.when(is_current, F.col("community"))).alias("community"),
        best["community"].alias("best"),
        (2 * (best["worth"] - F.max(F.when(is_current, score)))).alias("gain"),
        F.max(F.when(is_current, modularity_term)).alias("term"),
    )
    stats = Observation()
    metrics = (
        F.sum("term").alias("terms"),
        F.sum("gain").alias("gains"),
        F.max(F.struct("gain", "node")).alias("top"),
    )
    nodes = scratch.keep(best_moves.observe(stats, *metrics).drop("gain", "term"))
    return _CommunityAssignment(
        nodes,
        int(stats.get["terms"]) / total_degree**2,
        int(stats.get["gains"]) / total_degree**2,
        stats.get["top"][1],
    )


def _as_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(18, 0)")


def _aggregate_graph(graph: DataFrame, members: DataFrame) -> DataFrame:
    """Collapse each community into a single node. Intra-community edges become a self-loop."""
    labels = members.select("node", "community")
    labelled = skew_join(
        skew_join(graph, labels.toDF("node", "from"), ["node"]),
        labels.toDF("other", "to"),
        ["other"],
    )
    return (
        labelled.groupBy("from", "to")
        .agg(F.sum("weight"))
        .toDF("node", "other", "weight")
    )
