"""Graph algorithms over an edge DataFrame with the columns ``child`` and ``parent``.

Nodes can be of any orderable type. There is no depth limit: each algorithm runs until it converges.
Each iteration chains several steps into one query, at the cost of one shuffle per step, and then
materializes the state to shared scratch space to truncate the lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.operators.frames import union_all
from stageloom.operators.skew import find_hot_keys, salted_join
from stageloom.runtime import materialize

_STEPS_PER_PASS = 5
# Shortcutting costs about as much as an iteration, and most graphs converge before it would pay off.
_PASSES_BEFORE_SHORTCUTS = 3
# Pruning continues as long as each step retains at most this fraction of the edges.
_PRUNE_THRESHOLD = 0.8
# Longer than any shortest path; only shortcuts that loop around a cycle can hit this cap.
_MAX_SHORTCUT_LENGTH = 2**48


@dataclass(frozen=True)
class _Graph:
    """Materialized edges, plus the high-degree parents that need salting to avoid join skew."""

    rows: DataFrame
    hot_parents: list[int]

    @classmethod
    def of(cls, edges: DataFrame) -> _Graph:
        distinct_edges = materialize(edges.filter("child <> parent").distinct())
        return cls(distinct_edges, *find_hot_keys(distinct_edges, ["parent"]))

    def propagate(
        self, values: DataFrame, message_expr: str, agg_func: Callable[[str], Column]
    ) -> DataFrame:
        """Propagate ``value`` from parents to children for one iteration, merging values with ``agg_func``."""
        edges = self.rows.withColumnRenamed("parent", "node")
        candidates_expr = f"inline(array(struct(node, value), struct(child AS node, {message_expr} AS value)))"
        for _ in range(_STEPS_PER_PASS):
            values = (
                salted_join(
                    edges, values, ["node"], self.hot_parents, ["child"], "right"
                )
                .selectExpr(candidates_expr)
                .filter("node IS NOT NULL")
                .groupBy("node")
                .agg(agg_func("value").alias("value"))
            )
        return materialize(values)

    def with_shortcuts(self, kept_nodes: DataFrame | None = None) -> _Graph:
        """Compress paths by bypassing parents that have one outgoing edge and are not in ``kept_nodes``.

        This halves every chain without adding edges; the ``length`` column counts the edges replaced.
        """
        single_parent_nodes = (
            self.rows.groupBy(F.expr("child AS node"))
            .agg(
                F.count("*").alias("ways"),
                F.min(F.struct("parent", "length")).alias("way"),
            )
            .filter("ways = 1")
        )
        if kept_nodes is not None:
            single_parent_nodes = single_parent_nodes.join(
                kept_nodes, "node", "left_anti"
            )
        edges = self.rows.withColumnRenamed("parent", "node")
        joined = salted_join(
            edges, single_parent_nodes, ["node"], self.hot_parents, ["child"]
        )
        shortcuts = joined.groupBy(
            "child", F.expr("coalesce(way.parent, node) AS parent")
        ).agg(
            F.expr(
                f"least(min(length + coalesce(way.length, 0)), {_MAX_SHORTCUT_LENGTH}) AS length"
            )
        )
        return _Graph.of(shortcuts)


def shortest_distances(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return every node that can reach a seed, with the minimum sum of hop count and seed ``distance``.

    ``seeds`` has one row per ``node``. Its other columns are propagated from the nearest seed, with ties broken
    by the smallest values. With shortcutting, the number of iterations is logarithmic in the length of a chain.
    """
    payload_columns = [
        name for name in seeds.columns if name not in ("node", "distance")
    ]

    def state_expr(distance: str, prefix: str, steps: str) -> str:
        fields = [
            f"bigint({distance}) AS distance",
            *(f"{prefix}{name} AS {name}" for name in payload_columns),
        ]
        return f"struct({', '.join(fields)}, {steps} AS steps)"

    graph = _Graph.of(edges.withColumn("length", F.expr("1L")))
    reached = seeds
    for iteration in count(1):
        initial = reached.selectExpr(
            "node", f"{state_expr('distance', '', '0')} AS value"
        )
        values = graph.propagate(
            initial,
            state_expr("value.distance + length", "value.", "value.steps + 1"),
            F.min,
        )
        reached = values.select("node", "value.*").select(*seeds.columns)
        if _has_converged(values.select("value.steps")):
            return reached
        if iteration >= _PASSES_BEFORE_SHORTCUTS:
            graph = graph.with_shortcuts(kept_nodes=reached)


def longest_path_lengths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the length of the longest path from each ``node``, or null if it can reach a cycle.

    After k steps, each node's depth is either final or at least k. Depths are contiguous, so if none equals
    k - 1, the nodes that are still active have unbounded depth. Only active nodes enter the next iteration.
    """
    graph, finalized = _Graph.of(edges), []
    active = nodes.selectExpr("node", "0 AS value")
    for steps in count(_STEPS_PER_PASS, _STEPS_PER_PASS):
        values = graph.propagate(active, "value + 1", F.max)
        if values.filter(f"value = {steps - 1}").isEmpty():
            return union_all([*finalized, values]).selectExpr(
                "node", f"nullif(value, {steps}) AS depth"
            )
        finalized.append(values.filter(f"value < {steps}"))
        active = values.filter(f"value = {steps}")


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Pair each ``child`` with every other node it can reach, as ``parent``, and the minimum number of ``hops``.

    Each iteration extends only the frontier (the longest paths so far), one edge at a time, and materializes only
    new pairs. Paths grow at the child end, so any skew comes from high-degree parents, whose edges are salted.
    """
    graph = _Graph.of(edges)
    first_edges = graph.rows.withColumnRenamed("parent", "via")
    results = [graph.rows.withColumn("hops", F.lit(1))]
    for length in count(1, _STEPS_PER_PASS):
        paths = results[-1].filter(f"hops = {length}")
        extended_paths = []
        if paths.isEmpty():
            return union_all(results)
        for hops in range(length + 1, length + 1 + _STEPS_PER_PASS):
            frontier = paths.selectExpr("child AS via", "parent")
            paths = (
                salted_join(
                    first_edges, frontier, ["via"], graph.hot_parents, ["child"]
                )
                .drop("via")
                .distinct()
            )
            extended_paths.append(paths.withColumn("hops", F.lit(hops)))
        shortest = (
            union_all(extended_paths)
            .groupBy("child", "parent")
            .agg(F.min("hops").alias("hops"))
        )
        new_pairs = shortest.join(union_all(results), ["child", "parent"], "left_anti")
        results.append(materialize(new_pairs).filter("child <> parent"))


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` the ID of its connected ``component``, ignoring edge direction.

    Nodes are clustered by the lowest nearby ID, and each cluster is contracted to one node for the next iteration.
    """
    node_ids, edges = _numbered(nodes, edges)
    members = node_ids.withColumnRenamed("label", "component")
    graph = _Graph.of(
        edges.selectExpr("stack(2, child, parent, parent, child) AS (child, parent)")
    )
    while not graph.rows.isEmpty():
        initial_labels = graph.rows.selectExpr(
            "child AS node", "child AS label"
        ).distinct()
        clusters = _propagate_labels(graph, initial_labels).drop("steps")
        members = members.join(
            clusters.withColumnRenamed("node", "component"), "component", "left"
        )
        members = members.selectExpr("node", "coalesce(label, component) AS component")
        graph = _Graph.of(_contract_edges(graph.rows, clusters))
    return materialize(members)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` on a cycle the ID of its strongly connected ``component``.

    Each node is labelled with the lowest IDs reachable forwards and backwards. If the two match, that is its
    component ID. Nodes in any other component must share both labels, which splits the graph into subgraphs.
    These are pruned and split again in parallel until no edges remain. A node that is not on a cycle may be
    returned as a singleton component or omitted.
    """
    node_ids, edges = _numbered(_find_internal_nodes(edges), edges)
    components = [node_ids.selectExpr("label", "label AS component").limit(0)]
    while not (edges := _prune_dead_ends(edges)).isEmpty():
        min_labels = _find_min_reachable_labels(edges)
        components.append(
            min_labels.filter("above = below").selectExpr(
                "node AS label", "above AS component"
            )
        )
        unassigned = min_labels.filter("above <> below").selectExpr(
            "node", "struct(above, below) AS label"
        )
        edges = (
            _with_endpoint_labels(edges, unassigned)
            .filter("child_label = parent_label")
            .select("child", "parent")
        )
    return materialize(node_ids.join(union_all(components), "label").drop("label"))


def _find_internal_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have both a parent and a child; only these can be on a cycle."""
    endpoints = edges.selectExpr("stack(2, child, 1, parent, 2) AS (node, role)")
    return (
        endpoints.groupBy("node")
        .agg(F.bit_or("role").alias("roles"))
        .filter("roles = 3")
        .select("node")
    )


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Repeatedly drop the edges of source and sink nodes, stopping early once a step removes too few."""
    edges = materialize(edges.filter("child <> parent"))
    edge_count = edges.count()
    while edge_count:
        edges = materialize(
            _contract_edges(
                edges, _find_internal_nodes(edges).withColumn("label", F.col("node"))
            )
        )
        edge_count, previous_count = edges.count(), edge_count
        if edge_count > _PRUNE_THRESHOLD * previous_count:
            break
    return edges


def _numbered(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``node`` with a numeric ID as ``label``, and the edges among these nodes mapped to those IDs.

    Numeric IDs are cheap to compare. They are assigned in hash order, so the lowest IDs are spread across
    the graph regardless of how its nodes are named.
    """
    hash_ordered = (
        nodes.select("node").distinct().sortWithinPartitions(F.xxhash64("node"), "node")
    )
    node_ids = materialize(
        hash_ordered.withColumn("label", F.monotonically_increasing_id())
    )
    return node_ids, _contract_edges(edges, node_ids)


def _find_min_reachable_labels(edges: DataFrame) -> DataFrame:
    """For each ``node``, find the lowest ID it can reach (``above``) and the lowest that can reach it (``below``)."""
    # Use even IDs for the forward graph and odd IDs for the reversed graph, so one run covers both directions.
    both_directions = "stack(2, 2 * child, 2 * parent, 2 * parent + 1, 2 * child + 1) AS (child, parent)"
    graph = _Graph.of(edges.selectExpr(both_directions, "1L AS length"))
    nodes = graph.rows.selectExpr("explode(array(child, parent)) AS node").distinct()
    labels = nodes.selectExpr("node", "node DIV 2 AS label")
    for iteration in count(1):
        labels = _propagate_labels(graph, labels)
        if _has_converged(labels):
            min_labels = labels.groupBy(F.expr("node DIV 2 AS node")).agg(
                F.min_by("label", "node").alias("above"),
                F.max_by("label", "node").alias("below"),
            )
            return materialize(min_labels)
        if iteration >= _PASSES_BEFORE_SHORTCUTS:
            graph = graph.with_shortcuts()


def _propagate_labels(graph: _Graph, labels: DataFrame) -> DataFrame:
    """Propagate labels for one iteration, returning each node's minimum ``label`` and its distance in ``steps``."""
    base = _STEPS_PER_PASS + 1
    values = graph.propagate(
        labels.selectExpr("node", f"label * {base} AS value"), "value + 1", F.min
    )
    return values.selectExpr(
        "node", f"value DIV {base} AS label", f"value % {base} AS steps"
    )


def _has_converged(values: DataFrame) -> bool:
    """Return whether the last step of an iteration changed nothing, i.e. no value has the maximum ``steps``."""
    return values.filter(f"steps = {_STEPS_PER_PASS}").isEmpty()


def _with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("child", "parent"):
        edges = edges.join(
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
        )
    return edges


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return _with_endpoint_labels(edges, labels).selectExpr(
        "child_label AS child", "parent_label AS parent"
    )
