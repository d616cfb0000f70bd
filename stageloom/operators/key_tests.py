"""Key uniqueness and referential integrity checks on table data.

Child and parent keys are unioned and aggregated instead of joined. Rows are partially aggregated before
the shuffle, so neither a hot parent key nor its many versions can cause skew or inflate a count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from stageloom.functions.conversions import fits_surrogate, unchecked_surrogate_key
from stageloom.functions.names import quoted
from stageloom.operators.frames import union_all
from stageloom.operators.graph import shortest_distances
from stageloom.runtime import materialize


@dataclass(frozen=True)
class Key:
    """A table name and its key columns."""

    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Reference:
    """A foreign key relationship, possibly self-referencing, whose columns are matched by position."""

    child: Key
    parent: Key


def compute_key_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of null and duplicate counts for a key; rows with any null key column count only as null."""
    keys = _select_key_parts(df, columns)
    return (
        keys.groupBy(*keys.columns)
        .count()
        .withColumn("tested", F.when(_all_not_null(keys.columns), F.col("count")))
        .selectExpr(
            *_ROW_COUNTS,
            "count_if(tested > 1) AS repeated_keys",
            "coalesce(sum(tested) FILTER (WHERE tested > 1), 0) AS repeated_rows",
            "coalesce(max(tested), 0) AS largest_key_rows",
        )
    )


def compute_reference_statistics(
    child: DataFrame,
    child_columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str],
) -> DataFrame:
    """Return one row counting orphaned child rows and keys; rows with any null key column are not checked."""
    keys = _key_presence(
        _select_key_parts(child, child_columns),
        _select_key_parts(parent, parent_columns),
    )
    is_tested = _all_not_null(_key_part_names(child_columns)) & F.expr("count > 0")
    return keys.withColumn("tested", F.when(is_tested, F.col("count"))).selectExpr(
        *_ROW_COUNTS,
        "coalesce(sum(tested) FILTER (WHERE NOT in_parent), 0) AS orphan_rows",
        "count(tested) FILTER (WHERE NOT in_parent) AS orphan_keys",
    )


def resolve_join_key_types(
    child: DataFrame,
    child_columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str],
) -> list[DataType]:
    """Return the common type of each join key pair: numeric types widen, and other mismatches become strings."""
    left = _select_key_parts(child, child_columns)
    right = _select_key_parts(parent, parent_columns)
    schema = (
        left.schema
        if left.dtypes == right.dtypes
        else _key_presence(left, right).schema
    )
    return [schema[part].dataType for part in left.columns]


def orphan_keys(child: DataFrame, parent: DataFrame) -> DataFrame:
    """Return distinct, fully non-null ``child`` keys missing from ``parent``; both must have only key columns."""
    keys = _key_presence(
        _select_key_parts(child, child.columns).dropna(),
        _select_key_parts(parent, parent.columns),
    )
    return keys.filter("NOT in_parent").drop("count", "in_parent").toDF(*child.columns)


def with_orphan_flag(
    df: DataFrame, columns: Sequence[str], parent_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add a flag that is true where ``columns`` are all non-null but have no match in ``parent_keys``.

    The wide rows are joined only to the orphan keys, which are materialized first so that Spark knows their size.
    A small set is broadcast; a large one uses a plain shuffle join whose skewed partitions Spark can split.
    """
    orphans = materialize(orphan_keys(df.select(*columns), parent_keys)).withColumn(
        flag_col, F.lit(True)
    )
    return df.join(orphans, list(columns), "left").select(
        *df.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def find_surrogate_violations(
    df: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Return the two-column keys that are out of range for a surrogate key, with a collision count for each.

    In-range pairs never collide with each other, so only those that share a violating pair's surrogate matter.
    """
    first_fits = fits_surrogate(F.col(first_col))
    second_fits = fits_surrogate(F.col(second_col))
    pairs = df.select(
        first_col,
        second_col,
        unchecked_surrogate_key(F.col(first_col), F.col(second_col)).alias(
            "unchecked_key"
        ),
    )
    violations = materialize(
        pairs.filter(~(first_fits & second_fits))
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("row_count"))
    )
    invalid_keys = violations.select("unchecked_key")
    valid_matches = (
        pairs.filter(first_fits & second_fits)
        .select("unchecked_key")
        .intersect(invalid_keys)
    )
    collisions = (
        invalid_keys.union(valid_matches)
        .groupBy("unchecked_key")
        .agg(F.expr("count(*) - 1 AS colliding_pairs"))
    )
    bad_part = (
        F.when(first_fits, second_col).when(second_fits, first_col).otherwise("both")
    )
    return violations.join(collisions, "unchecked_key").select(
        first_col,
        second_col,
        bad_part.alias("bad_part"),
        "unchecked_key",
        "colliding_pairs",
        "row_count",
    )


def find_transitive_orphan_keys(
    tables: Mapping[str, DataFrame],
    keys: Sequence[Key],
    references: Sequence[Reference],
) -> DataFrame:
    """Return all keys that reference a missing key, directly or transitively.

    Tables are processed in topological order, parents first, so only self-references need iteration. A missing
    key is treated as an orphan at depth -1, which puts the keys that reference it directly at depth 0.
    """
    table_keys = {key.table: key for key in keys}
    parents = {
        name: {ref.parent.table for ref in references if ref.child.table == name}
        - {name}
        for name in table_keys
    }

    def select_nodes(key: Key, **extra_cols: Column) -> DataFrame:
        non_null = tables[key.table].dropna(subset=list(key.columns))
        return non_null.select(
            _node_id(key).alias("node"),
            *(col.alias(name) for name, col in extra_cols.items()),
        )

    orphans_by_table: dict[str, DataFrame] = {}
    for name in TopologicalSorter(parents).static_order():
        key = table_keys[name]
        incoming = [select_nodes(ref.child) for ref in references if ref.parent == key]
        seeds, self_ref_edges = [], []
        if incoming:
            seeds.append(
                orphan_keys(union_all(incoming), select_nodes(key)).withColumn(
                    "distance", F.expr("-1L")
                )
            )
        for ref in (ref for ref in references if ref.child.table == name):
            edges = select_nodes(ref.child, child=_node_id(key))
            if ref.parent == key:
                self_ref_edges.append(edges.selectExpr("child", "node AS parent"))
            else:
                orphan_edges = edges.join(orphans_by_table[ref.parent.table], "node")
                seeds.append(
                    orphan_edges.selectExpr("child AS node", "distance + 1 AS distance")
                )
        if not seeds:
            continue
        orphans = (
            union_all(seeds).groupBy("node").agg(F.min("distance").alias("distance"))
        )
        if self_ref_edges:
            orphans_by_table[name] = shortest_distances(
                union_all(self_ref_edges), orphans
            )
        else:
            orphans_by_table[name] = materialize(orphans) if incoming else orphans
    return union_all(
        orphans.filter("distance >= 0").select(
            F.lit(name).alias("table_name"),
            _node_id_string(table_keys[name]).alias("key_text"),
            F.expr("int(distance) AS depth"),
        )
        for name, orphans in orphans_by_table.items()
    )


_ROW_COUNTS = (
    "coalesce(sum(count), 0) AS row_count",
    "coalesce(sum(count) FILTER (WHERE tested IS NULL), 0) AS null_rows",
    "count(tested) AS distinct_keys",
)


def _key_part_names(columns: Sequence[str]) -> list[str]:
    return [f"part_{i}" for i in range(len(columns))]


def _select_key_parts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*map(quoted, columns)).toDF(*_key_part_names(columns))


def _all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def _key_presence(child: DataFrame, parent: DataFrame) -> DataFrame:
    """Return each distinct key from either side with its child row ``count`` and an ``in_parent`` flag."""
    key_exprs = []
    for child_field, parent_field in zip(child.schema, parent.schema, strict=True):
        types = (child_field.dataType, parent_field.dataType)
        compatible = types[0].simpleString() == types[1].simpleString() or all(
            isinstance(t, NumericType) for t in types
        )
        key_exprs.append(
            child_field.name
            if compatible
            else f"string({child_field.name}) AS {child_field.name}"
        )
    return (
        child.selectExpr(*key_exprs, "true AS is_child")
        .union(parent.selectExpr(*key_exprs, "false"))
        .groupBy(*child.columns)
        .agg(
            F.expr("count_if(is_child) AS count"),
            F.expr("bool_or(NOT is_child) AS in_parent"),
        )
    )


def _node_id(key: Key) -> Column:
    parts = [
        F.col(quoted(column)).alias(part)
        for column, part in zip(key.columns, _key_part_names(key.columns))
    ]
    return parts[0] if len(parts) == 1 else F.struct(*parts)


def _node_id_string(key: Key) -> Column:
    parts = (
        ["node"]
        if len(key.columns) == 1
        else [f"node.{part}" for part in _key_part_names(key.columns)]
    )
    return F.concat_ws(",", *parts)
