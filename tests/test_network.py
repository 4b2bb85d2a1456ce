import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, read_rows, ride, rows, create_trips_df
from tripflow.network import communities, importance, jobs, travel_times
from tripflow.sources.dataset import read_trips


def extract_routes(trips: list[dict]) -> list[tuple[str, str]]:
    pairs = ((row["start_station_name"], row["end_station_name"]) for row in trips)
    return [pair for pair in pairs if None not in pair]


def expected_importance(trips: list[dict]) -> list[tuple]:
    routes = extract_routes(trips)
    names = sorted({name for route in routes for name in route})
    adjacency = np.zeros((len(names), len(names)))
    for (origin, destination), count in Counter(routes).items():
        adjacency[names.index(origin), names.index(destination)] = count
    departures = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        departures > 0, adjacency / np.maximum(departures, 1), 1 / len(names)
    )
    pagerank = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transition_matrix.T,
        np.full(len(names), 0.15 / len(names)),
    )
    return list(zip(names, departures.ravel().astype(int).tolist(), pagerank.tolist()))


def modularity(trips: list[dict], community: dict[str, str]) -> float:
    routes = [
        (community[src], community[dst])
        for src, dst in extract_routes(trips)
        if src != dst
    ]
    degrees = Counter(name for route in routes for name in route)
    internal_fraction = sum(src == dst for src, dst in routes) / len(routes)
    return internal_fraction - sum(
        (degree / (2 * len(routes))) ** 2 for degree in degrees.values()
    )


def test_importance_matches_exact_pagerank_solution(spark, data_dir):
    assert_same_rows(
        jobs.station_importance(spark, data_dir),
        expected_importance(read_rows(data_dir, "trips")),
    )


@pytest.mark.parametrize("routes", [["AA"], ["AB"], ["AB", "BA", "CA"]])
def test_importance_on_small_graphs(spark, routes):
    trips = [ride(*route) for route in routes]
    assert_same_rows(
        importance.station_importance(create_trips_df(spark, trips)),
        expected_importance(trips),
    )


def test_fastest_times_match_dijkstra(spark, data_dir):
    durations = defaultdict(lambda: defaultdict(list))
    for row in read_rows(data_dir, "trips"):
        origin = row["start_station_name"]
        destination = row["end_station_name"]
        if (
            None not in (origin, destination, row["started_at"], row["ended_at"])
            and origin != destination
        ):
            if (
                elapsed := int((row["ended_at"] - row["started_at"]).total_seconds())
            ) >= 60:
                durations[origin][destination].append(elapsed)
    hub = min(
        durations, key=lambda name: (-sum(map(len, durations[name].values())), name)
    )
    visited, queue = {}, [(0, 0, hub)]
    while queue:
        cost, hops, name = heapq.heappop(queue)
        if name not in visited:
            visited[name] = (name, cost, hops)
            for destination, samples in durations[name].items():
                heapq.heappush(
                    queue,
                    (
                        cost + sorted(samples)[(len(samples) - 1) // 2],
                        hops + 1,
                        destination,
                    ),
                )
    assert_same_rows(jobs.fastest_times_from_hub(spark, data_dir), visited.values())


def test_shortest_path_ties_are_broken_by_fewest_hops(spark):
    edge_seconds = {
        "AB": 60,
        "BC": 60,
        "AC": 120,
        "CD": 60,
        "AD": 181,
        "EA": 60,
        "AF": 59,
    }
    trips_df = create_trips_df(
        spark,
        [ride(*route, seconds=seconds) for route, seconds in edge_seconds.items()],
    )
    expected = [("A", 0, 0), ("B", 60, 1), ("C", 120, 1), ("D", 180, 2)]
    assert_same_rows(travel_times.fastest_times_from_hub(trips_df), expected)


def converged_modularity(trips: list[dict]) -> float:
    """Return the modularity reached by sequential Louvain, moving one node at a time until convergence."""
    routes = [route for route in extract_routes(trips) if route[0] != route[1]]
    community = {name: name for route in routes for name in route}
    while True:
        adjacency = defaultdict(Counter)
        for src, dst in routes + [route[::-1] for route in routes]:
            adjacency[community[src]][community[dst]] += 1
        labels, volumes = {node: node for node in adjacency}, {
            node: adjacency[node].total() for node in adjacency
        }
        changed = True
        while changed:
            changed = False
            for node in sorted(adjacency):
                weights, degree, current = (
                    Counter({labels[node]: 0}),
                    adjacency[node].total(),
                    labels[node],
                )
                for dst, count in adjacency[node].items():
                    weights[labels[dst]] += count * (dst != node)
                volumes[current] -= degree
                gains = {
                    label: (
                        2 * len(routes) * weights[label] - degree * volumes[label],
                        label == current,
                    )
                    for label in weights
                }
                labels[node] = max(gains, key=gains.get)
                volumes[labels[node]] += degree
                changed |= labels[node] != current
        if len(set(labels.values())) == len(labels):
            return modularity(trips, community)
        community = {name: labels[node] for name, node in community.items()}


def test_communities_converge_on_planted_partition_graph(spark):
    rng, trips = random.Random(0), []
    for _ in range(6_000):
        src = rng.randrange(600)
        dst = (
            rng.randrange(600)
            if rng.random() < 0.3
            else src - src % 50 + rng.randrange(50)
        )
        trips.append(ride(f"S{src}", f"S{dst}"))
    community = {
        name: label
        for name, _, label in rows(
            communities.station_communities(create_trips_df(spark, trips))
        )
    }
    assert modularity(trips, community) >= converged_modularity(trips) - 0.01


def test_communities_reach_reference_modularity_and_are_independent_of_row_order(
    spark, sample_dir
):
    trips = read_rows(sample_dir, "trips")
    actual = rows(jobs.station_communities(spark, sample_dir))
    community = {name: label for name, _, label in actual}
    assert modularity(trips, community) >= converged_modularity(trips) - 0.01
    assert all(
        label <= name and community[label] == label for name, label in community.items()
    )
    degrees = Counter(
        name
        for route in extract_routes(trips)
        if route[0] != route[1]
        for name in route
    )
    assert {name: degree for name, degree, _ in actual} == degrees
    assert_same_rows(
        communities.station_communities(read_trips(spark, sample_dir).repartition(5)),
        actual,
    )


@pytest.mark.parametrize(
    "routes", [["AB"], ["AB", "BC", "CA", "XY", "ZZ"], ["AB", "AC", "AD", "AE"]]
)
def test_communities_on_small_graphs_have_non_negative_modularity(spark, routes):
    trips = [ride(*route) for route in routes]
    community = {
        name: label
        for name, _, label in rows(
            communities.station_communities(create_trips_df(spark, trips))
        )
    }
    assert modularity(trips, community) >= -1e-12
    assert "Z" not in community and community.get("X") != community["A"]
