"""Tests that compare the graph algorithms with dense-matrix reference implementations."""

import numpy as np
import pytest

from meterhouse.operators.graph import (
    page_rank,
    find_connected_components,
    shortest_paths,
)
from meterhouse.reports import queries
from tests.builders import create_df
from tests.comparing import assert_same_rows, connect_to_snapshot

KNOWN_ZONES_FILTER = """
    pickup_location_id IN (SELECT location_id FROM dim_location)
    AND dropoff_location_id IN (SELECT location_id FROM dim_location)
"""


def solve_pagerank(nodes: list, edges: list) -> dict:
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, ranks))


def floyd_warshall(edges: list) -> list[tuple]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    costs = np.full((len(nodes), len(nodes)), np.inf)
    for source, target, length in edges:
        costs[nodes.index(source), nodes.index(target)] = length * 1000 + 1
    for via in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    return [
        (nodes[i], nodes[j], *divmod(int(costs[i, j]), 1000))
        for i, j in np.argwhere(costs < np.inf)
        if i != j
    ]


@pytest.mark.parametrize(
    "edges",
    [[], [(0, 1, 1), (1, 0, 1), (2, 0, 5), (3, 3, 2), (4, 3, 10**9), (4, 5, 1)]],
    ids=["no edges", "cycle, trap and dead end"],
)
def test_page_rank(spark, edges):
    nodes = list(range(7))
    ranks_df = page_rank(
        create_df(spark, "node long", zip(nodes)),
        create_df(spark, "src long, dst long, weight long", edges),
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        solve_pagerank(nodes, edges), rel=1e-4
    )


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    edges = [
        *[(node, node + 1, 1) for node in range(9)],
        (0, 9, 10),
        (2, 5, 3),
        (9, 7, 4),
        (20, 21, 10**9),
    ]
    paths_df = shortest_paths(
        create_df(spark, "src long, dst long, length long", edges)
    )
    assert_same_rows(paths_df.collect(), floyd_warshall(edges))


def test_connected_components_span_long_chains_and_cycles(spark):
    chain = [(node, min(node + 1, 99)) for node in range(100)]
    cycle = [(200 + node, 200 + (node + 1) % 37) for node in range(37)]
    labels = dict(
        find_connected_components(
            create_df(spark, "node long, target long", [*chain, *cycle, (-1, -1)])
        ).collect()
    )
    assert labels == {node: 99 for node, _ in chain} | {
        node: 200 for node, _ in cycle
    } | {-1: -1}


def test_zone_flow_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    with connect_to_snapshot(folder) as conn:
        zones = [
            zone
            for (zone,) in conn.sql("SELECT location_id FROM dim_location").fetchall()
        ]
        trips = conn.sql(f"""
            SELECT pickup_location_id, dropoff_location_id, 1 FROM fact_trip WHERE {KNOWN_ZONES_FILTER}
        """).fetchall()
    rows = queries.zone_flow_rank(spark, folder).collect()
    assert {row.location_id: row.score for row in rows} == pytest.approx(
        solve_pagerank(zones, trips), rel=1e-4
    )
    for row in rows:
        assert [row.pickups, row.dropoffs] == [
            sum(trip[endpoint] == row.location_id for trip in trips)
            for endpoint in (0, 1)
        ]


def test_zone_fastest_paths(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    with connect_to_snapshot(folder) as conn:
        edges = conn.sql(f"""
            SELECT pickup_location_id, dropoff_location_id,
                quantile_disc(date_diff('minute', a.full_datetime, b.full_datetime), 0.5)
            FROM fact_trip
            JOIN dim_datetime a ON a.datetime_id = pickup_datetime_id
            JOIN dim_datetime b ON b.datetime_id = dropoff_datetime_id
            WHERE {KNOWN_ZONES_FILTER} AND pickup_location_id <> dropoff_location_id AND a.datetime_id < b.datetime_id
            GROUP BY ALL
        """).fetchall()
    direct_minutes = {(source, target): minutes for source, target, minutes in edges}
    expected = [(*path, direct_minutes.get(path[:2])) for path in floyd_warshall(edges)]
    assert_same_rows(queries.zone_fastest_paths(spark, folder).collect(), expected)
