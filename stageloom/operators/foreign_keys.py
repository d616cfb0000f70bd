"""Resolve foreign keys to their parent columns, and collapse two-column keys into single-column links.

All three resolution strategies start from the mapped ``key_columns`` and the declared ``references``. They agree on
ordinary keys, but differ when a foreign key references a unique index or when key columns were not replicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageloom.functions.script_text import surrogate_text
from stageloom.operators.constraints import (
    REFERENCED_CONSTRAINT,
    filter_foreign_key_constraints,
)
from stageloom.operators.frames import (
    CHILD_TABLE,
    COLUMN,
    CONSTRAINT,
    CONSTRAINT_PART,
    PARENT_TABLE,
    SOURCE_TABLE,
    TABLE,
    join_within_groups,
    prefix_columns,
    renamed,
    union_all,
)
from stageloom.operators.primary_keys import resolve_column_name, primary_key_columns

_MAPPED_COLUMN = [*COLUMN, "new_column_name"]
_CHILD_COLUMNS = [f"fk_{name}" for name in _MAPPED_COLUMN]
_PARENT_COLUMNS = [f"pk_{name}" for name in _MAPPED_COLUMN]

COMPOSITE_KEY_COLUMNS = [
    "fk_key_part_1",
    "fk_key_part_2",
    "pk_key_part_1",
    "pk_key_part_2",
    "pk_new_primary_key_name",
]
LINK_COLUMNS = [
    "constraint_name",
    *CHILD_TABLE,
    "fk_new_column_name",
    "pk_constraint_name",
    *PARENT_TABLE,
    "pk_new_column_name",
    "pk_ordinal_position",
    "pk_total_columns",
]


def resolve_through_index(
    key_columns: DataFrame, indexed_references: DataFrame
) -> DataFrame:
    """Match foreign key columns by ordinal position to the primary key of the referenced index's table.

    A foreign key on any unique index therefore resolves to the primary key. A single-column bitmask foreign
    key takes the name of the key that it references. ``COMPOSITE_KEY_COLUMNS`` describe both keys as a whole.
    """
    index_table = ["unique_constraint_schema", "index_table"]
    parents = primary_key_columns(key_columns).select(
        *renamed(SOURCE_TABLE, index_table),
        "ordinal_position",
        *prefix_columns(
            "pk_", [*_MAPPED_COLUMN, "key_part_1", "key_part_2", "new_primary_key_name"]
        ),
        "pk_columns",
    )
    constraint_window = Window.partitionBy(*CONSTRAINT)
    composite_key_exprs = {
        "fk_columns": F.count("*").over(constraint_window),
        "fk_key_part_1": F.min_by("fk_column_name", "ordinal_position").over(
            constraint_window
        ),
        "fk_key_part_2": F.max_by("fk_column_name", "ordinal_position").over(
            constraint_window
        ),
    }
    link_name = "if(fk_columns = 1 AND endswith(fk_column_name, '_BW'), pk_new_column_name, fk_new_column_name)"
    targets = (
        indexed_references.filter("index_count = 1")
        .select(*CONSTRAINT, *index_table)
        .join(parents, index_table)
    )
    return (
        join_within_groups(
            targets, _select_child_columns(key_columns), CONSTRAINT, "ordinal_position"
        )
        .withColumns(composite_key_exprs)
        .withColumn("fk_new_column_name", F.expr(link_name))
        .select(
            *CONSTRAINT_PART,
            *_CHILD_COLUMNS,
            "fk_columns",
            *_PARENT_COLUMNS,
            "pk_columns",
            *COMPOSITE_KEY_COLUMNS,
        )
    )


def resolve_directly(key_columns: DataFrame, references: DataFrame) -> DataFrame:
    """Match foreign key columns to the primary key that they reference, without needing the index export."""
    parents = primary_key_columns(key_columns).select(
        *renamed(["ms_table_schema", "constraint_name"], REFERENCED_CONSTRAINT),
        "ordinal_position",
        *prefix_columns("pk_", _MAPPED_COLUMN),
        "pk_columns",
    )
    return (
        _select_child_columns(key_columns)
        .join(references, CONSTRAINT)
        .join(parents, [*REFERENCED_CONSTRAINT, "ordinal_position"])
        .select(*CONSTRAINT_PART, *_CHILD_COLUMNS, *_PARENT_COLUMNS, "pk_columns")
    )


def resolve_by_rank(key_columns: DataFrame, indexed_references: DataFrame) -> DataFrame:
    """Match replicated child and parent columns by rank; the index's ``pk_name`` identifies the parent key."""
    constraint_window = Window.partitionBy(*CONSTRAINT, "constraint_type")
    rank = F.row_number().over(constraint_window.orderBy("ordinal_position"))
    ranked = key_columns.withColumns(
        {
            "ordinal_position": rank,
            "total_columns": F.count("*").over(constraint_window),
        }
    )
    parent_constraint = ["unique_constraint_schema", "pk_name"]
    parents = (
        ranked.filter("constraint_type IN ('PRIMARY KEY', 'UNIQUE')")
        .withColumn("new_column_name", resolve_column_name())
        .select(
            *renamed(CONSTRAINT, parent_constraint),
            "ordinal_position",
            *prefix_columns(
                "pk_",
                [
                    "ordinal_position",
                    "constraint_name",
                    *_MAPPED_COLUMN,
                    "total_columns",
                ],
            ),
        )
    )
    return (
        _select_child_columns(ranked)
        .join(indexed_references.filter("index_count = 1"), CONSTRAINT)
        .join(parents, [*parent_constraint, "ordinal_position"])
        .select(
            *CONSTRAINT,
            "pk_ordinal_position",
            *_CHILD_COLUMNS,
            "pk_constraint_name",
            *_PARENT_COLUMNS,
            "pk_total_columns",
        )
    )


def find_collapsible_keys(foreign_keys: DataFrame) -> DataFrame:
    """Return the first row of each foreign key that has two columns on both sides."""
    return foreign_keys.filter(
        "fk_columns = 2 AND pk_columns = 2 AND ordinal_position = 1"
    )


def collapse_composite_keys(foreign_keys: DataFrame) -> DataFrame:
    """Collapse each two-column foreign key into a single link to the parent's surrogate key.

    The child's surrogate key is built from its own columns, in key order. ``parts_agree`` is false when
    their names differ from the parent's, which may mean that they were declared in reverse order.
    """
    return (
        find_collapsible_keys(foreign_keys)
        .withColumn("fk_expression", surrogate_text("fk_key_part_1", "fk_key_part_2"))
        .selectExpr(
            "constraint_schema",
            "constraint_name || '--NEW' AS constraint_name",
            *CHILD_TABLE,
            "pk_new_primary_key_name AS fk_new_column_name",
            "fk_expression",
            *PARENT_TABLE,
            "fk_key_part_2 || ',' || fk_key_part_1 = pk_key_part_2 || ',' || pk_key_part_1 AS parts_agree",
        )
    )


def collapsed_to_foreign_keys(collapsed_links: DataFrame) -> DataFrame:
    """Convert collapsed links to the resolved foreign key schema: one column on each side, at position 0."""
    surrogate_name = F.col("fk_new_column_name")
    column_names = dict.fromkeys(
        ["fk_column_name", "pk_column_name", "pk_new_column_name"], surrogate_name
    )
    column_counts = dict.fromkeys(["fk_columns", "pk_columns"], F.lit(1).cast("bigint"))
    foreign_keys = collapsed_links.withColumns(
        {"ordinal_position": F.lit(0), **column_names, **column_counts}
    )
    return foreign_keys.select(
        *CONSTRAINT_PART, *_CHILD_COLUMNS, "fk_columns", *_PARENT_COLUMNS, "pk_columns"
    )


def filter_composite_key_links(links: DataFrame) -> DataFrame:
    """Return the rank-resolved links whose parent key has two columns."""
    return links.filter("pk_total_columns = 2")


def replace_composite_key_links(links: DataFrame, table_keys: DataFrame) -> DataFrame:
    """Replace two-column links with links to the parent's surrogate key.

    A pair of tables gets the new link only if at least one key column has the same name on both sides.
    """
    children = table_keys.select(*prefix_columns("fk_", [*TABLE, "new_table_name"]))
    parents = table_keys.dropna(subset="new_primary_key_expression").select(
        *prefix_columns("pk_", [*TABLE, "new_table_name"]), "new_primary_key_name"
    )
    linked_columns = [
        "fk_column_name",
        "fk_new_column_name",
        "pk_column_name",
        "pk_new_column_name",
    ]
    surrogate_links = (
        filter_composite_key_links(links)
        .filter("fk_new_column_name = pk_new_column_name")
        .select(*CHILD_TABLE, *PARENT_TABLE)
        .distinct()
        .join(children, CHILD_TABLE)
        .join(parents, PARENT_TABLE)
        .selectExpr(
            *CHILD_TABLE,
            *PARENT_TABLE,
            *(f"new_primary_key_name AS {name}" for name in linked_columns),
            "'NFK_' || fk_new_table_name || pk_new_table_name AS constraint_name",
            "'NPK_' || pk_new_table_name AS pk_constraint_name",
            "1 AS pk_ordinal_position",
            "1L AS pk_total_columns",
        )
    )
    return union_all([links.filter("pk_total_columns <> 2"), surrogate_links])


def _select_child_columns(key_columns: DataFrame) -> DataFrame:
    child_columns = filter_foreign_key_constraints(key_columns).withColumn(
        "new_column_name", resolve_column_name()
    )
    return child_columns.select(
        *CONSTRAINT_PART, *prefix_columns("fk_", _MAPPED_COLUMN)
    )
