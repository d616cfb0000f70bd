"""Tests for the graph algorithms against a pure Python breadth-first search."""

import random
from collections import defaultdict
from functools import cache

import pytest

from stageloom.operators import graph
from tests.support import collect_dict, collect_distinct

NODES = range(130)


def _generate_edges():
    """Generate random edges with duplicates and self-loops, a long path with a shortcut, and a long cycle.

    Some nodes are left isolated.
    """
    rng = random.Random(3)
    random_edges = [(rng.randrange(70), rng.randrange(70)) for _ in range(85)]
    path_edges = [(node + 1, node) for node in range(70, 105)]
    cycle_edges = [(110 + offset, 110 + (offset + 1) % 13) for offset in range(13)]
    return [
        *random_edges,
        *random_edges[:5],
        (4, 4),
        *path_edges,
        (90, 72),
        *cycle_edges,
        (110, 105),
        (123, 124),
        (124, 123),
        (123, 110),
    ]


EDGES = _generate_edges()


def distances_from(start, edges):
    distances, frontier = {start: 0}, {start}
    while frontier:
        discovered = {
            parent: distances[child] + 1
            for child, parent in edges
            if child in frontier and parent not in distances
        }
        distances |= discovered
        frontier = discovered.keys()
    return distances


DISTANCES_BY_NODE = {node: distances_from(node, EDGES) for node in NODES}


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame(EDGES, "child bigint, parent bigint")


@pytest.fixture(scope="module")
def nodes(spark):
    return spark.range(len(NODES)).toDF("node")


def groups(components_df):
    nodes_by_component = defaultdict(set)
    for node, component in collect_dict(components_df, "node", "component").items():
        nodes_by_component[component].add(node)
    return set(map(frozenset, nodes_by_component.values()))


def test_transitive_closure(links):
    expected = {
        (child, parent, hops)
        for child in NODES
        for parent, hops in DISTANCES_BY_NODE[child].items()
        if hops
    }
    assert (
        collect_distinct(graph.transitive_closure(links), "child", "parent", "hops")
        == expected
    )


def test_shortest_distances_include_nearest_seed(spark, links):
    seeds = {70: 0, 5: 0, 9: 0, 100: 40}
    seeds_df = spark.createDataFrame(
        [(n, d, n) for n, d in seeds.items()], "node bigint, distance int, seed bigint"
    )
    candidates_by_node = {
        node: [
            (DISTANCES_BY_NODE[node][s] + offset, s)
            for s, offset in seeds.items()
            if s in DISTANCES_BY_NODE[node]
        ]
        for node in NODES
    }
    expected = {
        (node, *min(candidates))
        for node, candidates in candidates_by_node.items()
        if candidates
    }
    assert (
        collect_distinct(
            graph.shortest_distances(links, seeds_df), "node", "distance", "seed"
        )
        == expected
    )


def test_longest_path_lengths(links, nodes):
    cycle_nodes = {
        node
        for node in NODES
        if any(
            node in DISTANCES_BY_NODE[other]
            for other in DISTANCES_BY_NODE[node]
            if other != node
        )
    }

    @cache
    def compute_depth(node):
        if cycle_nodes & DISTANCES_BY_NODE[node].keys():
            return None
        return max(
            (
                compute_depth(parent) + 1
                for child, parent in EDGES
                if child == node != parent
            ),
            default=0,
        )

    assert collect_dict(graph.longest_path_lengths(links, nodes), "node", "depth") == {
        node: compute_depth(node) for node in NODES
    }


def test_connected_components(links, nodes):
    undirected_edges = EDGES + [edge[::-1] for edge in EDGES]
    expected = {frozenset(distances_from(node, undirected_edges)) for node in NODES}
    assert groups(graph.connected_components(links, nodes)) == expected


def test_strongly_connected_components(links):
    expected = {
        frozenset(
            other
            for other in DISTANCES_BY_NODE[node]
            if node in DISTANCES_BY_NODE[other]
        )
        for node in NODES
    }
    actual = groups(graph.strongly_connected_components(links))
    assert {component for component in actual if len(component) > 1} == {
        component for component in expected if len(component) > 1
    }


def test_chained_cycles_form_separate_components(spark):
    cycle_edges = [
        (3 * cycle + offset, 3 * cycle + (offset + 1) % 3)
        for cycle in range(12)
        for offset in range(3)
    ]
    edges_df = spark.createDataFrame(
        cycle_edges + [(3 * cycle, 3 * cycle + 3) for cycle in range(11)],
        "child int, parent int",
    )
    assert groups(graph.strongly_connected_components(edges_df)) == {
        frozenset(range(start, start + 3)) for start in range(0, 36, 3)
    }
