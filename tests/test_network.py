"""Test the graph jobs against reference implementations of standard algorithms."""

import heapq
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import pairwise

import numpy as np
import pytest

from legwork.plans import network
from legwork.plans.sql_forms import SERVED_PAIRS
from legwork.session import settings
from tests.by_hand import zoned
from tests.support import (
    NO_BROADCAST,
    collect_rows,
    run_sql,
    read_table_rows,
    collect_sorted_values,
    write_tables,
)

HUB = "QXH"
READY_TIME = datetime(2026, 3, 16, tzinfo=UTC)


def leg(
    origin: str,
    destination: str,
    departure_hours: float = 0,
    arrival_hours: float = 1,
    **extra,
) -> dict:
    departure, arrival = (
        (READY_TIME + timedelta(hours=hours)).isoformat()
        for hours in (departure_hours, arrival_hours)
    )
    return {
        "origin": origin,
        "destination": destination,
        "departure_time": departure,
        "arrival_time": arrival,
        **extra,
    }


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory):
    """Write a graph with a long path, a slow shortcut, a disconnected cycle, a sink and borderline connection times."""
    stops = [HUB, *random.Random(1).sample([f"S{n:02}" for n in range(24)], 24)]
    cycle = random.Random(2).sample([f"R{n:03}" for n in range(300)], 300)
    legs = [leg(a, b, 2 * n, 2 * n + 1) for n, (a, b) in enumerate(pairwise(stops))]
    legs += [
        leg(HUB, stops[5], 0, 9),
        leg(stops[2], HUB, 5, 6),
        leg(stops[1], "MISSED", 1.99, 3),
        leg(HUB, "GONE", -0.01, 1),
    ]
    legs += [leg(HUB, stops[8], 0, 20), leg(stops[8], "END", 21, 22)]
    legs += [leg(a, b, flight_type="F") for a, b in pairwise([*cycle, cycle[0]])]
    rows = [row | {"solution_id": n} for n, row in enumerate(legs)]
    distant_pairs = [
        (stops[1], stops[-1]),
        (stops[2], "END"),
        (stops[9], stops[3]),
        (stops[2], "GONE"),
    ]
    for n, (start, end) in enumerate(distant_pairs):
        rows += [leg(start, "", solution_id=-1 - n), leg("", end, solution_id=-1 - n)]
    return write_tables(tmp_path_factory.mktemp("sparse"), staged_segments=rows)


@pytest.fixture(
    params=["sample_dir", "messy_dir", "empty_dir", "sparse_dir", "unbroadcast"]
)
def graph_dir(request, spark):
    with settings(spark, NO_BROADCAST if request.param == "unbroadcast" else {}):
        yield request.getfixturevalue(
            "small_dir" if request.param == "unbroadcast" else request.param
        )


def read_edge_segments(data_dir: str) -> list[dict]:
    segments = {
        row["segment_id"]: row for row in read_table_rows(data_dir, "staged_segments")
    }.values()
    return [
        row
        for row in segments
        if row["origin"] and row["destination"] and row["origin"] != row["destination"]
    ]


def flights(data_dir: str) -> list[tuple]:
    parsed_flights = [
        (
            zoned(row["departure_time"]),
            zoned(row["arrival_time"]),
            row["origin"],
            row["destination"],
        )
        for row in read_edge_segments(data_dir)
    ]
    return sorted(
        {
            flight
            for flight in parsed_flights
            if flight[0] and flight[1] and flight[1] > flight[0]
        }
    )


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(list)
    for origin, destination, weight in set(edges):
        adjacency[origin].append((destination, weight))
    return adjacency


def dijkstra(graph: dict, source: str) -> dict[str, int]:
    distances, queue = {}, [(0, source)]
    while queue:
        distance, airport = heapq.heappop(queue)
        if airport not in distances:
            distances[airport] = distance
            for destination, weight in graph[airport]:
                if destination not in distances:
                    heapq.heappush(queue, (distance + weight, destination))
    return distances


def test_shortest_paths_from_hub(spark, graph_dir):
    edges = [
        (a, b, int((arrival - departure).total_seconds()))
        for departure, arrival, a, b in flights(graph_dir)
    ]
    hops = dijkstra(build_adjacency((a, b, 1) for a, b, _ in edges), HUB)
    seconds = dijkstra(build_adjacency(edges), HUB)
    assert collect_sorted_values(network.reach_from_hub(spark, graph_dir), "*") == [
        (code, hops[code], seconds[code]) for code in sorted(hops)
    ]


def test_earliest_arrivals(spark, graph_dir):
    arrivals = defaultdict(list, {HUB: [(READY_TIME - timedelta(hours=1), 0)]})
    for departure, arrival, origin, destination in flights(graph_dir):
        cutoff = departure - timedelta(hours=1)
        feasible_hops = [
            hops
            for inbound_arrival, hops in arrivals[origin]
            if inbound_arrival <= cutoff
        ]
        if feasible_hops:
            arrivals[destination].append((arrival, min(feasible_hops) + 1))
    earliest = {
        code: min(candidates)
        for code, candidates in arrivals.items()
        if candidates and code != HUB
    }
    expected = [
        (code, ts.astimezone(UTC).replace(tzinfo=None), hops)
        for code, (ts, hops) in sorted(earliest.items())
    ]
    assert (
        collect_sorted_values(network.earliest_arrivals(spark, graph_dir), "*")
        == expected
    )


def test_connected_components(spark, graph_dir):
    edges = [
        ((row["flight_type"], row["origin"]), (row["flight_type"], row["destination"]))
        for row in read_edge_segments(graph_dir)
    ]
    graph, expected = (
        build_adjacency(edge for a, b in edges for edge in ((a, b, 1), (b, a, 1))),
        {},
    )
    for root in sorted(graph):
        if root not in expected:
            members = dijkstra(graph, root)
            expected |= dict.fromkeys(members, (root[1], len(members)))
    actual = collect_sorted_values(
        network.route_network_components(spark, graph_dir), "*"
    )
    assert actual == [
        (*airport, *component) for airport, component in sorted(expected.items())
    ]


def test_pagerank_matches_exact_solution_within_tolerance(spark, graph_dir):
    weights = Counter(
        (row["origin"], row["destination"]) for row in read_edge_segments(graph_dir)
    )
    index = {
        code: n
        for n, code in enumerate(sorted({code for edge in weights for code in edge}))
    }
    actual = collect_sorted_values(
        network.airport_importance(spark, graph_dir), "airport", "score", "out_segments"
    )
    assert [airport for airport, _, _ in actual] == list(index)
    if index:
        adjacency = np.zeros((len(index), len(index)))
        for (origin, destination), weight in weights.items():
            adjacency[index[destination], index[origin]] = weight
        assert [out_degree for _, _, out_degree in actual] == adjacency.sum(
            axis=0
        ).tolist()
        adjacency[:, adjacency.sum(axis=0) == 0] = 1
        exact_scores = np.linalg.solve(
            np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0),
            np.full(len(index), 0.15 / len(index)),
        )
        assert [score for _, score, _ in actual] == pytest.approx(
            exact_scores, rel=0.001
        )
        assert sum(score for _, score, _ in actual) == pytest.approx(1, abs=1e-9)


def test_hub_closure_impact(spark, graph_dir):
    edges = [
        (row["origin"], row["destination"], 1) for row in read_edge_segments(graph_dir)
    ]
    graphs = [
        build_adjacency(edges),
        build_adjacency(edge for edge in edges if HUB not in edge),
    ]
    get_distances = cache(lambda origin: [dijkstra(graph, origin) for graph in graphs])
    pair_counts = Counter(
        (row["origin"], row["destination"])
        for row in collect_rows(run_sql(graph_dir, SERVED_PAIRS))
    )
    expected = [
        (
            origin,
            destination,
            count,
            *[hops.get(destination) for hops in get_distances(origin)],
        )
        for (origin, destination), count in pair_counts.items()
        if origin and destination and len({origin, destination, HUB}) == 3
    ]
    assert collect_sorted_values(
        network.hub_closure_impact(spark, graph_dir), "*"
    ) == sorted(expected)
