"""Tests for the iterative graph algorithms on difficult topologies."""

from collections import Counter
from itertools import combinations

import numpy as np
from pytest import approx

from skytally.network import queries
from skytally.network.communities import airport_communities
from skytally.network.components import airline_network_components
from skytally.network.graph import build_weighted_edges
from skytally.network.pagerank import pagerank
from skytally.network.paths import earliest_arrival_from_hub, shortest_paths_from_hub
from skytally.operators.sightings import flight_legs
from skytally.schemas import (
    FLIGHTS_SCHEMA,
    FLOAT,
    LONG,
    ROUTE,
    STRING,
    build_schema,
    select_fields,
)
from skytally.sources.dataset import Dataset
from tests.support import at, flight, frame, make_rows, collect_sorted_rows

EDGES_SCHEMA = build_schema(source=STRING, target=STRING, weight=LONG)
ROUTES_SCHEMA = build_schema(select_fields(FLIGHTS_SCHEMA, *ROUTE), distance=FLOAT)


def table(spark, schema, rows):
    return frame(spark, make_rows(" ".join(schema.names), *rows), schema)


def test_pagerank_matches_exact_solution_with_chain_cycle_and_dangling_node(spark):
    edges = [(n, n + 1, 1) for n in range(14)] + [
        (14, 11, 3),
        (3, 15, 2),
        (16, 17, 1),
        (17, 16, 5),
    ]
    adjacency = np.zeros((18, 18))
    for source, target, weight in edges:
        adjacency[target, source] = weight
    adjacency[:, 15] = 1
    expected = np.linalg.solve(
        np.eye(18) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(18, 0.15 / 18)
    )

    scores = pagerank(
        table(spark, EDGES_SCHEMA, [(f"{a:02}", f"{b:02}", w) for a, b, w in edges])
    )
    assert [score for _, score in collect_sorted_rows(scores)] == approx(
        expected, rel=1e-9
    )


def test_components_span_long_chain_and_exclude_other_airlines_edges(spark):
    chain = [flight("a", f"{n + 1:03}", f"{n:03}") for n in range(150) if n != 99]
    bridge = flight("b", "099", "100", airline_icao="BET")
    components = airline_network_components(frame(spark, [*chain, bridge]))
    assert collect_sorted_rows(components) == [
        *[("ALP", f"{n:03}", "000", 100) for n in range(100)],
        *[("ALP", f"{n:03}", "100", 51) for n in range(100, 151)],
        ("BET", "099", "099", 2),
        ("BET", "100", "099", 2),
    ]


def test_shortest_paths_minimise_hops_and_distance_independently(spark):
    chain = [(f"{n:02}", f"{n + 1:02}", 1.0) for n in range(12)]
    routes = [
        *chain,
        ("00", "12", 50.0),
        ("12", "no length", None),
        ("unreached", "00", 1.0),
    ]
    assert collect_sorted_rows(
        shortest_paths_from_hub(table(spark, ROUTES_SCHEMA, routes))
    ) == [
        *[("00", f"{n:02}", n, float(n)) for n in range(12)],
        ("00", "12", 1, 12.0),
    ]


def test_connection_requires_at_least_one_hour(spark):
    timetable = [
        ("HUB", "AAA", at(0), at(1)),
        ("HUB", "AAA", at(0), at(5)),
        ("HUB", "BBB", at(8), at(9)),
        ("AAA", "BBB", at(2), at(3)),
        ("AAA", "CCC", at(2, microseconds=-1), at(3)),
        ("BBB", "HUB", at(4), at(5)),
    ]
    records = [
        flight(str(n), origin, destination, time)
        for n, (origin, destination, *times) in enumerate(timetable)
        for time in times
    ]
    arrivals = earliest_arrival_from_hub(flight_legs(frame(spark, records)))
    assert collect_sorted_rows(arrivals) == [
        ("HUB", "AAA", at(1)),
        ("HUB", "BBB", at(3)),
    ]


def test_detects_planted_communities_with_connected_hubs(spark):
    internal_edges = [
        (f"{community}{a}", f"{community}{b}", 3 if a else 10)
        for community in "ABCD"
        for a, b in combinations(range(6), 2)
    ]
    hub_edges = [(f"{a}0", f"{b}0", 12) for a, b in combinations("ABCD", 2)]
    result = collect_sorted_rows(
        airport_communities(
            table(spark, EDGES_SCHEMA, [*internal_edges, *hub_edges, ("Y", "Z", 1)])
        )
    )
    assert [row[:3] for row in result] == [
        *[
            (f"{community}{n}", f"{community}0", 6)
            for community in "ABCD"
            for n in range(6)
        ],
        ("Y", "Y", 2),
        ("Z", "Y", 2),
    ]
    assert [row[3:] for row in result[:2]] == [(86, approx(50 / 86)), (22, 1.0)]


def test_empty_graph_returns_no_rows(spark):
    assert pagerank(table(spark, EDGES_SCHEMA, [])).isEmpty()
    assert airport_communities(table(spark, EDGES_SCHEMA, [])).isEmpty()
    assert shortest_paths_from_hub(table(spark, ROUTES_SCHEMA, [])).isEmpty()
    assert airline_network_components(frame(spark, [])).isEmpty()


def test_communities_have_higher_modularity_than_continents(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    edges = collect_sorted_rows(build_weighted_edges(dataset.flights()))

    def compute_modularity(groups):
        total_weight = 2 * sum(edge[2] for edge in edges)
        internal_weight = 0
        strength = Counter()
        for source, target, weight in edges:
            strength[groups.get(source)] += weight
            strength[groups.get(target)] += weight
            internal_weight += 2 * weight * (groups.get(source) == groups.get(target))
        return internal_weight / total_weight - sum(
            (value / total_weight) ** 2 for value in strength.values()
        )

    communities = collect_sorted_rows(
        queries.airport_communities(spark, sample_dir), "airport_iata", "community"
    )
    assert [airport for airport, _ in communities] == sorted(
        {a for edge in edges for a in edge[:2]}
    )
    continents = collect_sorted_rows(dataset.airports(), "iata_code", "continent")
    assert (
        compute_modularity(dict(communities))
        > compute_modularity(dict(continents)) + 0.03
    )


def test_uniform_ring_splits_into_contiguous_segments(spark):
    ring = [(f"{n:03}", f"{(n + 1) % 100:03}", 1) for n in range(100)]
    result = collect_sorted_rows(
        airport_communities(table(spark, EDGES_SCHEMA, ring), min_gain=0.02)
    )
    communities = [row[1] for row in result]
    n_boundaries = sum(
        community != communities[n - 1] for n, community in enumerate(communities)
    )
    assert 5 <= n_boundaries <= 20
