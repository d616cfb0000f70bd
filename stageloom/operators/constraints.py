"""Deduplicate the source's constraint and index extracts and prepare them for joining to the table map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageloom.operators.frames import (
    COLUMN,
    CONSTRAINT,
    CONSTRAINT_PART,
    SOURCE_TABLE,
    TABLE,
    prefix_columns,
    renamed,
    union_all,
)
from stageloom.operators.skew import join_summary

REFERENCED_CONSTRAINT = ["unique_constraint_schema", "unique_constraint_name"]


def filter_foreign_key_constraints(constraints: DataFrame) -> DataFrame:
    """Return only the foreign key constraint rows."""
    return constraints.filter("constraint_type = 'FOREIGN KEY'")


def get_constraint_columns(constraints: DataFrame, key_columns: DataFrame) -> DataFrame:
    """Return one row per constraint column, using source names.

    ``is_primary`` flags each table's primary key. If there are several, the first by schema and name is chosen.
    """
    constraint_id = F.struct(*CONSTRAINT)
    primary_key_id = F.min(
        F.when(F.expr("constraint_type = 'PRIMARY KEY'"), constraint_id)
    )
    constraint_types = constraints.select(
        *TABLE, *CONSTRAINT, F.struct("constraint_type").alias("kind")
    )
    constraint_columns = key_columns.select(
        *TABLE, *CONSTRAINT, F.struct("ordinal_position", "column_name").alias("part")
    )
    # Union the extracts so that one shuffle by table covers deduplication, matching and primary key selection.
    return (
        union_all([constraint_types, constraint_columns])
        .repartition(*TABLE)
        .groupBy(*TABLE, *CONSTRAINT)
        .agg(F.collect_set("kind").alias("kinds"), F.collect_set("part").alias("parts"))
        .select(*TABLE, *CONSTRAINT, "parts", F.inline("kinds"))
        .withColumn(
            "is_primary",
            constraint_id.eqNullSafe(primary_key_id.over(Window.partitionBy(*TABLE))),
        )
        .dropna(subset=[*TABLE, *CONSTRAINT])
        .select("*", F.inline("parts"))
        .select(
            *CONSTRAINT_PART,
            "constraint_type",
            "is_primary",
            *prefix_columns("ms_", COLUMN),
        )
    )


def get_declared_references(references: DataFrame) -> DataFrame:
    """Return one row per foreign key, with the key or unique index that it references."""
    return references.select(*CONSTRAINT, *REFERENCED_CONSTRAINT).distinct()


def filter_indexes(
    indexes: DataFrame, table_map: DataFrame, excluded_prefixes: Sequence[str]
) -> DataFrame:
    """Return the potentially unique indexes of mapped tables, each with its table's primary key name.

    Duplicate indexes are resolved by keeping the last exported line. The exported ``pk_name`` is often
    stale, so it is only kept for tables whose primary key index is not in the export.
    """
    is_excluded = F.lit(False)
    for prefix in excluded_prefixes:
        is_excluded |= F.col("table_name").startswith(prefix)
    primary_index = F.expr("min(if(is_primary_key, index_name, NULL))").over(
        Window.partitionBy(*TABLE)
    )
    return (
        indexes.filter(~is_excluded)
        .groupBy(*TABLE, "index_name")
        .agg(
            F.expr(
                "max_by(struct(is_unique, is_primary_key, type_desc, pk_name), line_id) AS latest"
            )
        )
        .select(*TABLE, "index_name", "latest.*")
        .filter("(is_unique OR is_primary_key) IS NOT FALSE")
        .join(table_map.select(*renamed(SOURCE_TABLE, TABLE)), TABLE, "left_semi")
        .withColumn("pk_name", F.coalesce(primary_index, "pk_name"))
    )


def with_target_index(references: DataFrame, unique_indexes: DataFrame) -> DataFrame:
    """Join each reference to its target unique index.

    Index names are unique only within a table, so ``index_table`` and ``pk_name`` are valid only
    where ``index_count`` is 1. All three are null if no index matches.
    """
    targets = unique_indexes.groupBy(
        *renamed(["table_schema", "index_name"], REFERENCED_CONSTRAINT)
    ).agg(
        F.count("*").alias("index_count"),
        F.min("table_name").alias("index_table"),
        F.min("pk_name").alias("pk_name"),
    )
    return join_summary(references, targets, REFERENCED_CONSTRAINT, "left")
