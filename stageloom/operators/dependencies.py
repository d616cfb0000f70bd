"""Analyze table and column dependencies by traversing the foreign key graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.operators import graph
from stageloom.operators.frames import COLUMN, TABLE, renamed
from stageloom.operators.skew import join_summary


def compute_load_levels(table_map: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Compute the earliest level (``wave``) at which each table can load after its parents; cycles block loading."""
    edges = _build_edges(foreign_keys, TABLE)
    parent_counts = edges.groupBy(F.expr("child AS node")).agg(
        F.count_distinct("parent").alias("parents")
    )
    return (
        graph.longest_path_lengths(edges, _tables(table_map))
        .join(parent_counts, "node", "left")
        .selectExpr(
            "node.*",
            "coalesce(parents, 0) AS parent_count",
            "depth AS wave",
            "depth IS NULL AS blocked",
        )
    )


def find_dependents(foreign_keys: DataFrame) -> DataFrame:
    """Return each table's direct and transitive dependents, with the shortest path length to each."""
    return graph.transitive_closure(_build_edges(foreign_keys, TABLE)).selectExpr(
        "parent.*",
        "child.table_schema AS dependent_schema",
        "child.table_name AS dependent_table",
        "hops",
    )


def find_cycles(foreign_keys: DataFrame) -> DataFrame:
    """Find strongly connected components of two or more tables, each labeled by the member that sorts first."""
    return _label_components(
        graph.strongly_connected_components(_build_edges(foreign_keys, TABLE)), "group"
    ).filter("group_size > 1")


def find_subject_areas(
    table_map: DataFrame, foreign_keys: DataFrame, shared_schema: str
) -> DataFrame:
    """Find connected components of tables, ignoring foreign keys that cross the shared schema's boundary."""
    same_side = (F.col("fk_table_schema") == shared_schema) == (
        F.col("pk_table_schema") == shared_schema
    )
    members = graph.connected_components(
        _build_edges(foreign_keys.filter(same_side), TABLE), _tables(table_map)
    )
    return _label_components(members, "area")


def find_key_roots(foreign_keys: DataFrame) -> DataFrame:
    """Trace each foreign key column to its nearest root column, or null if every path ends in a cycle."""
    edges = _build_edges(foreign_keys, COLUMN)
    children = edges.selectExpr("child AS node").distinct()
    roots = (
        foreign_keys.groupBy(foreign_key_node("pk_", COLUMN).alias("node"))
        .agg(F.min("pk_new_column_name").alias("root_key_name"))
        .join(children, "node", "left_anti")
        .selectExpr("node", "0 AS distance", "node AS root", "root_key_name")
    )
    return children.join(
        graph.shortest_distances(edges, roots), "node", "left"
    ).selectExpr(
        "node.*",
        "root.table_schema AS root_schema",
        "root.table_name AS root_table",
        "root.column_name AS root_column",
        "int(distance) AS hops",
        "root_key_name",
    )


def foreign_key_node(prefix: str, node_columns: Sequence[str]) -> Column:
    """Build a graph node from the child (``fk_``) or parent (``pk_``) side of a foreign key."""
    return F.struct(*renamed([prefix + name for name in node_columns], node_columns))


def _build_edges(foreign_keys: DataFrame, node_columns: Sequence[str]) -> DataFrame:
    endpoints = foreign_key_node("fk_", node_columns).alias("child"), foreign_key_node(
        "pk_", node_columns
    ).alias("parent")
    return foreign_keys.select(*endpoints).filter("child <> parent")


def _tables(table_map: DataFrame) -> DataFrame:
    return table_map.select(F.struct(*TABLE).alias("node"))


def _label_components(members: DataFrame, prefix: str) -> DataFrame:
    components = members.groupBy("component").agg(
        F.min("node").alias("head"), F.count("*").alias(f"{prefix}_size")
    )
    return join_summary(members, components, ["component"]).selectExpr(
        "node.*",
        f"head.table_schema AS {prefix}_schema",
        f"head.table_name AS {prefix}_table",
        f"{prefix}_size",
    )
