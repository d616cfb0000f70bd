"""Resolve view and column name collisions, and name foreign key columns after the keys they reference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageloom.operators.dependencies import foreign_key_node
from stageloom.operators.frames import (
    CHILD_TABLE,
    COLUMN,
    TABLE,
    prefix_columns,
    renamed,
    union_all,
)
from stageloom.operators.graph import connected_components
from stageloom.operators.skew import join_summary
from stageloom.runtime import materialize

# A key without a parent falls back to its own table, which avoids skew on a null join key.
_REFERENCED_TABLE_EXPR = "coalesce(parent, struct(table_schema, table_name))"


def disambiguate_names(
    df: DataFrame, scope: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Make ``name`` unique within each scope, counting each row's renames in ``moves``.

    When names collide, the row with the fewest renames keeps the name. Ties are broken by the
    ``precedence`` expressions, which must define a total order. The other rows are renamed to ``stem`` plus
    ``tail``, and if that is also taken, a number is appended to the stem. A new name can collide again, so
    this repeats until no row is renamed.

    Once a row keeps a name it is final, because later candidates have more renames. Only the first iteration
    therefore sorts all rows; later ones rank the newly renamed rows against those already using their new names.
    """
    name_key = [*scope, "name"]
    window = Window.partitionBy(*name_key).orderBy("moves", *map(F.expr, precedence))
    stem = "if(name = stem || tail, concat_ws('_', nullif(stem, ''), claim), stem)"
    rename_exprs = {
        "stem": F.expr(stem),
        "name": F.expr(f"{stem} || tail"),
        "moves": F.expr("moves + 1"),
    }
    same_name = [F.expr(f"{column} <=> wanted_{column}") for column in name_key]
    candidates = df.withColumn("moves", F.lit(0))
    resolved = []
    while True:
        ranked = materialize(
            candidates.withColumn("claim", F.row_number().over(window)).filter(
                f"moves = {len(resolved)}"
            )
        )
        resolved.append(ranked.filter("claim = 1").drop("claim", "stem", "tail"))
        pending = ranked.filter("claim > 1").withColumns(rename_exprs)
        if pending.isEmpty():
            return union_all(resolved)
        if len(resolved) == 1:
            # Materialize the renamed rows separately so Spark knows their size and the semi join avoids a shuffle.
            pending = materialize(pending)
        existing = union_all(resolved).join(
            pending.select(*prefix_columns("wanted_", name_key)), same_name, "left_semi"
        )
        candidates = union_all([pending, existing.select(*name_key, "moves")])


def resolve_names(
    classified: DataFrame,
    table_map: DataFrame,
    table_keys: DataFrame,
    foreign_keys: DataFrame,
    collapsed_links: DataFrame,
) -> DataFrame:
    """Return each staged column with its final view and column names, and the reason for any rename.

    1. A view whose name collides within its schema falls back to its raw table name.
    2. A key named after its table is renamed along with the table. A key that is also a foreign key takes
       the name of the key it is inherited from, resolved transitively.
    3. A foreign key takes the name of its parent's key. If it already has a role prefix, or the table
       references that key more than once, the role is kept as a prefix: ``OWNER_ID`` becomes
       ``OWNER_USER_ID``. A column with several parents uses the smallest. ``foreign_keys`` must only reference
       primary keys: a reference to another unique index holds different values and keeps its own name.
    4. Any other colliding column falls back to its raw name and origin. Keys always take precedence.
    """
    views = disambiguate_names(
        table_map.selectExpr(
            *TABLE,
            "new_table_name",
            "new_table_name AS name",
            "table_name AS stem",
            "'' AS tail",
        ),
        ["table_schema"],
        ["table_name <> new_table_name", "table_name"],
    ).withColumnRenamed("name", "resolved_table_name")
    tables = views.join(
        table_keys.dropna(subset="primary_key_name").drop("new_table_name"),
        TABLE,
        "left",
    )
    columns = materialize(
        _with_parents(classified, tables, foreign_keys, collapsed_links)
    )
    key_names = materialize(_resolve_key_names(columns))

    has_role = "endswith(new_column_name, '_' || parent_key)"
    role = rf"""if({has_role}, left(new_column_name, length(new_column_name) - length(parent_key) - 1),
        regexp_replace(new_column_name, r'(?<=.)_ID\z', ''))"""
    preferred_name = f"""CASE
        WHEN is_key THEN own_key
        WHEN parent_key IS NULL OR new_column_name = parent_key THEN new_column_name
        WHEN links_to_key = 1 AND NOT {has_role} THEN parent_key
        ELSE stem || tail
    END"""
    default_stem = (
        "if(origin = 'source', column_name, column_name || '_' || upper(origin))"
    )
    # Most columns are neither primary nor foreign keys, so they skip the joins and the sort that count references.
    is_pk_or_fk = F.expr("is_key OR parent IS NOT NULL")
    key_columns = (
        columns.filter(is_pk_or_fk)
        .join(
            key_names.selectExpr("node AS followed", "key_name"),
            F.expr(f"followed = {_REFERENCED_TABLE_EXPR}"),
            "left",
        )
        .withColumn("parent_key", F.expr("if(parent IS NULL, NULL, key_name)"))
        .drop("followed", "key_name")
        .join(key_names.selectExpr("node.*", "key_name AS own_key"), TABLE, "left")
        .withColumn(
            "links_to_key", F.count("*").over(Window.partitionBy(*TABLE, "parent_key"))
        )
    )
    proposed = (
        union_all([key_columns, columns.filter(~is_pk_or_fk)])
        .repartition(*TABLE)
        .withColumn("stem", F.expr(f"if(parent_key IS NULL, {default_stem}, {role})"))
        .withColumn("tail", F.expr("coalesce('_' || parent_key, '')"))
        .withColumn("name", F.expr(preferred_name))
    )
    change_reason = """CASE
        WHEN name = new_column_name THEN NULL
        WHEN parent_key IS NOT NULL THEN 'follows_parent'
        WHEN is_key THEN 'follows_table'
        ELSE 'clash'
    END"""
    return disambiguate_names(
        proposed, TABLE, ["NOT is_key", "name <> new_column_name", "column_order"]
    ).selectExpr(
        *TABLE,
        "new_table_name",
        "resolved_table_name",
        "column_order",
        "column_name",
        "origin",
        "new_column_name",
        "name AS resolved_column_name",
        "is_key",
        "parent.table_schema AS parent_schema",
        "parent.table_name AS parent_table",
        f"{change_reason} AS change",
    )


def apply_resolved_names(
    classified: DataFrame, resolved: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the classified columns and their tables with the names from :func:`resolve_names` applied."""
    # Aggregate names to one row per table so the columns are shuffled only once, by table, as the scripts require.
    names_by_order = F.map_from_entries(
        F.collect_list(F.struct("column_order", "resolved_column_name"))
    )
    names = resolved.groupBy(*TABLE).agg(names_by_order.alias("names")).hint("merge")
    columns = classified.join(names, TABLE).withColumn(
        "new_column_name", F.expr("names[column_order]")
    )
    tables = resolved.filter("column_order = 1").selectExpr(
        *TABLE, "resolved_table_name AS new_table_name"
    )
    return columns.drop("names"), tables


def _with_parents(
    classified: DataFrame,
    tables: DataFrame,
    foreign_keys: DataFrame,
    collapsed_links: DataFrame,
) -> DataFrame:
    """Flag each table's key column, and add the ``parent`` table to each column that references an entire key."""
    eligible_fks = foreign_keys.filter(
        "pk_columns = 1 AND pk_new_primary_key_name IS NOT NULL"
    )
    single_column_fks = eligible_fks.withColumnRenamed("fk_column_name", "made_from")
    parents = (
        union_all(
            [
                single_column_fks,
                collapsed_links.withColumnRenamed("fk_expression", "made_from"),
            ]
        )
        .dropna(subset="made_from")
        .repartition(*CHILD_TABLE)
        .groupBy(*renamed(CHILD_TABLE, TABLE), "made_from")
        .agg(F.min(foreign_key_node("pk_", TABLE)).alias("parent"))
        .groupBy(*TABLE)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("made_from", "parent"))).alias(
                "parents"
            )
        )
    )
    # Several columns may share the key's name; prefer the one derived from the key itself.
    is_name_only_match = (
        "column_name <> primary_key_name OR origin NOT IN ('source', 'key')"
    )
    key_column = F.expr(
        f"min(if(is_pk = 1 AND pk_columns <= 2, struct({is_name_only_match}, column_order), NULL))"
    )
    key_order = key_column.over(Window.partitionBy(*TABLE))["column_order"]
    aliased = F.expr(
        "collect_set(if(origin = 'alias', struct(column_name), NULL))"
    ).over(Window.partitionBy(*TABLE))
    flags = {
        "is_key": key_order.eqNullSafe(F.col("column_order")),
        "has_alias": F.array_contains(aliased, F.struct("column_name")),
    }
    # A bit mask keeps its name and its alias acts as the foreign key; a companion date is never a foreign key.
    can_have_parent = F.expr(
        "is_key OR origin IN ('alias', 'link') OR (origin = 'source' AND NOT has_alias)"
    )
    # The joins and the windows share one sort by table. The materialized columns compress so well that Spark
    # would broadcast them without the merge hints.
    return (
        classified.join(tables.hint("merge"), TABLE)
        .join(parents.hint("merge"), TABLE, "left")
        .withColumn(
            "parent", F.expr("parents[coalesce(new_column_expression, column_name)]")
        )
        .drop("parents")
        .withColumns(flags)
        .select(
            *COLUMN,
            "new_table_name",
            "resolved_table_name",
            "column_order",
            "origin",
            "new_column_name",
            "is_key",
            F.when(can_have_parent, F.col("parent")).alias("parent"),
        )
    )


def _resolve_key_names(columns: DataFrame) -> DataFrame:
    """Return each table's final ``key_name``, inherited from the root table or, in a cycle, the smallest table."""
    keys = columns.filter("is_key").selectExpr(
        "struct(table_schema, table_name) AS node",
        "parent",
        "if(new_column_name = new_table_name || '_ID', resolved_table_name || '_ID', new_column_name) AS key_name",
    )
    components = keys.join(
        connected_components(keys.selectExpr("node AS child", "parent"), keys), "node"
    )
    root_names = components.groupBy("component").agg(
        F.expr(
            "min(struct((parent <> node) IS TRUE, node, key_name)).key_name AS key_name"
        )
    )
    return join_summary(
        components.select("node", "component"), root_names, ["component"]
    ).drop("component")
