"""Tests for root resolution and connected components against pure-Python reference implementations."""

import random
from collections import defaultdict

import pytest

from rowtide.operators import graph
from rowtide.operators.graph import connected_components, resolve_roots
from rowtide.plans.audits import order_identity_groups
from rowtide.sources.literals import create_local_df
from tests.support import to_multiset, fetch, to_tuples


def components(edges) -> list[set]:
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    result, visited = [], set()
    for start in neighbors:
        if start not in visited:
            component, frontier = {start}, {start}
            while (
                frontier := {n for node in frontier for n in neighbors[node]}
                - component
            ):
                component |= frontier
            visited |= component
            result.append(component)
    return result


def walk(node, nodes):
    path = [node]
    while (parent := nodes[path[-1]][0]) is not None:
        if parent not in nodes or parent in path:
            return (node, "CYCLE" if parent in nodes else "BROKEN", None, None, None)
        path.append(parent)
    return (node, "OK", path[-1], len(path) - 1, sum(nodes[n][1] or 0 for n in path))


def test_resolve_roots_handles_long_chains_cycles_and_missing_parents(spark):
    nodes = {n: (n - 1, n % 3 or None) for n in range(1, 300)} | {0: (None, 5)}
    nodes |= {n: (n + 1, 1) for n in range(1000, 1070)}
    nodes |= {n: (n + 1, 1) for n in range(2000, 2040)} | {2040: (2030, 1), -1: (-1, 1)}
    edges = ((n, *edge) for n, edge in nodes.items())
    edges_df = create_local_df(spark, edges, "node long, parent long, weight int")
    assert to_multiset(resolve_roots(edges_df)) == to_multiset(
        walk(node, nodes) for node in nodes
    )


@pytest.mark.parametrize("links_per_chunk", [40, 10_000])
def test_connected_components_on_chain_star_and_random_edges(
    spark, monkeypatch, links_per_chunk
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_chunk)
    monkeypatch.setattr(graph, "BATCHES_PER_CHUNK", 1)
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, -n) for n in range(2, 500)]
        + [(900, 900)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    nodes_by_component = defaultdict(set)
    for node, component_id in connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect():
        nodes_by_component[component_id].add(node)
    expected = [component for component in components(edges) if len(component) > 1]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_order_identity_groups(spark, data_dir):
    id_pairs_sql = """SELECT row_id, order_id FROM customer_orders
                   UNION SELECT row_id, order_id FROM order_changes"""
    edges = [
        (("row", row_id), ("key", order_id) if order_id else ("row", row_id))
        for row_id, order_id in to_tuples(fetch(data_dir, id_pairs_sql))
    ]
    expected = []
    for component in components(edges):
        row_ids = [value for kind, value in component if kind == "row"]
        expected += [
            (row_id, min(row_ids), len(row_ids), len(component) - len(row_ids))
            for row_id in row_ids
        ]
    assert to_multiset(order_identity_groups(spark, data_dir)) == to_multiset(expected)
