from __future__ import annotations

import random
from collections import defaultdict

import pytest

from fraudmart.operators import graph
from fraudmart.operators.rows import create_literal_df
from fraudmart.settings import SPLIT_ROWS
from tests.support.tables import to_multiset


@pytest.fixture
def edges():
    """Return edges for a long chain, cycle, hub, random subgraph and self-loop, with shuffled IDs."""
    rng = random.Random(0)
    pairs = [(n, n + 1) for n in range(200)]
    pairs += [(300 + n, 300 + (n + 1) % 37) for n in range(37)]
    pairs += [(400, 401 + n) for n in range(150)]
    pairs += [(rng.randrange(600, 660), rng.randrange(600, 660)) for _ in range(90)]
    node_ids = [f"{n:03d}" for n in rng.sample(range(1000), 1000)]
    return [(node_ids[a], node_ids[b]) for a, b in [*pairs, *pairs[:5], (700, 700)]]


@pytest.fixture
def passes(monkeypatch, configure):
    """Record each materialized table's purpose, with the split threshold below the hub's degree."""
    configure({SPLIT_ROWS.name: 100})
    purposes = []
    original_materialize = graph.materialize

    def materialize_spy(df, purpose):
        purposes.append(purpose)
        return original_materialize(df, purpose)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    return purposes


def breadth_first_search(edges, seeds):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited, frontier, distance = {}, sorted((seed, node) for node, seed in seeds), 0
    while frontier:
        for seed, node in frontier:
            visited.setdefault(node, (distance, seed))
        frontier = {
            (s, n) for s, node in frontier for n in neighbours[node] if n not in visited
        }
        frontier, distance = sorted(frontier), distance + 1
    return visited


def test_connected_components(spark, edges, passes):
    component_ids = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in component_ids:
            component_ids |= dict.fromkeys(
                breadth_first_search(edges, [(node, node)]), node
            )
    result_df = graph.connected_components(
        create_literal_df(spark, edges, "src string, dst string")
    )
    assert to_multiset(result_df) == to_multiset(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
    assert passes.count("edges") <= 12


def test_nearest_seeds(spark, edges, passes):
    # Seed one end of the chain, two cycle nodes that tie on distance, a hub leaf, and one node twice.
    seed_by_edge_index = {0: "z", 200: "b", 204: "a", 240: "c", 400: "e", 401: "d"}
    seeds = [(edges[index][1], seed) for index, seed in seed_by_edge_index.items()] + [
        (edges[0][1], "y")
    ]
    result_df = graph.find_nearest_seeds(
        create_literal_df(spark, edges, "src string, dst string"),
        create_literal_df(spark, seeds, "node string, seed string"),
    )
    assert to_multiset(result_df) == to_multiset(
        (node, *label) for node, label in breadth_first_search(edges, seeds).items()
    )
    assert passes.count("labels") <= 12


def test_nearest_seeds_writes_only_improved_labels_on_branching_chain(
    spark, monkeypatch
):
    edges = [(f"n{n}", dst) for n in range(32) for dst in (f"n{n + 1}", f"leaf{n}")]
    row_counts = []
    original_materialize = graph.materialize

    def materialize_spy(df, purpose):
        materialized_df = original_materialize(df, purpose)
        if purpose == "labels":
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    monkeypatch.setattr(graph, "_MAX_LABEL_TABLES", 3)
    result_df = graph.find_nearest_seeds(
        create_literal_df(spark, edges, "src string, dst string"),
        create_literal_df(spark, [("n0", "s")], "node string, seed string"),
    )
    expected = breadth_first_search(edges, [("n0", "s")])
    assert to_multiset(result_df) == to_multiset(
        (node, *label) for node, label in expected.items()
    )
    assert sum(row_counts) == len(expected) and len(row_counts) <= 9


def test_graphs_without_edges(spark):
    edges_df = create_literal_df(spark, [], "src string, dst string")
    seeds_df = create_literal_df(spark, [("a", "s")], "node string, seed string")
    assert graph.connected_components(edges_df).isEmpty()
    assert to_multiset(graph.find_nearest_seeds(edges_df, seeds_df)) == to_multiset(
        [("a", 0, "s")]
    )
