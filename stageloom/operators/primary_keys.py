"""Map primary keys to warehouse columns, name them, and build surrogate keys for two-column keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageloom.functions.names import standard_key_name
from stageloom.functions.script_text import surrogate_text
from stageloom.operators.frames import (
    COLUMN,
    CONSTRAINT,
    SOURCE_COLUMN,
    SOURCE_TABLE,
    TABLE,
    join_within_groups,
)
from stageloom.operators.skew import join_summary
from stageloom.runtime import materialize

_KEY_NAMES = ["primary_key_name", "new_primary_key_name"]
_KEY_PARTS = ["key_part_1", "key_part_2"]


def map_key_columns(constraint_columns: DataFrame, column_map: DataFrame) -> DataFrame:
    """Return the replicated columns of all declared constraints, each with its table's primary key metadata.

    All other key data is derived by filtering or joining these rows. In a primary key, a bare ``ID`` or a
    bit mask that is the only key column gets a ``key_name`` based on the table name.
    The key itself is named after its column at position 1, or after its surrogate if it has two columns.
    """
    # Each table has one source table, so partitioning by both is equivalent and reuses the join's partitioning.
    position_window = Window.partitionBy(*SOURCE_TABLE, *TABLE).orderBy(
        "ordinal_position", *CONSTRAINT
    )
    table_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    uses_table_name = F.expr(
        "column_name = 'ID' OR (endswith(column_name, '_BW') AND size(names) = 1)"
    )
    key_metadata = {
        "key_name": F.when(uses_table_name, standard_key_name()).otherwise(
            F.col("new_column_name")
        ),
        "key_part_1": F.expr("try_element_at(names, 1)"),
        "key_part_2": F.expr("try_element_at(names, -1)"),
        "pk_column_names": F.expr("array_join(names, ',')"),
        "pk_columns": F.expr("bigint(size(names))"),
    }
    surrogate_name = F.when(F.expr("pk_columns = 2"), standard_key_name())
    is_first_pk_column = F.expr("is_primary AND ordinal_position = 1")
    pk_name_exprs = {
        name: F.max(
            F.when(is_first_pk_column, F.coalesce(surrogate_name, source))
        ).over(table_window)
        for name, source in zip(_KEY_NAMES, ("column_name", "key_name"), strict=True)
    }
    columns = column_map.selectExpr(
        *SOURCE_COLUMN,
        *COLUMN,
        "new_table_name",
        "new_column_name",
        "data_type = 'NUMBER' AND numeric_scale <=> 0 AS is_whole_number",
    )
    return (
        join_within_groups(columns, constraint_columns, SOURCE_TABLE, "ms_column_name")
        .select(
            *dict.fromkeys(
                [*SOURCE_COLUMN, *constraint_columns.columns, *columns.columns]
            )
        )
        .withColumn(
            "names",
            F.expr("collect_list(if(is_primary, column_name, NULL))").over(
                table_window
            ),
        )
        .withColumns(key_metadata)
        .withColumns(pk_name_exprs)
        .withColumn("speaks_for_table", F.row_number().over(position_window) == 1)
        .drop("names")
    )


def primary_key_columns(key_columns: DataFrame) -> DataFrame:
    """Return each table's primary key columns, with ``new_column_name`` set to their ``key_name``."""
    return key_columns.filter("is_primary").withColumn(
        "new_column_name", F.col("key_name")
    )


def resolve_primary_keys(primary_columns: DataFrame) -> DataFrame:
    """Return the primary key columns with the number of tables in the schema whose key has the same raw name."""
    # Most tables in a schema can share one key name, so aggregate instead of using a window to avoid skew.
    group_keys = ["table_schema", "column_name"]
    table_counts = primary_columns.groupBy(*group_keys).agg(
        F.count_distinct("table_name").alias("pk_tables")
    )
    return join_summary(primary_columns, table_counts, group_keys).select(
        *TABLE,
        "ordinal_position",
        "constraint_name",
        "column_name",
        "new_column_name",
        *_KEY_PARTS,
        "pk_column_names",
        "pk_columns",
        "pk_tables",
        *SOURCE_COLUMN,
    )


def table_keys(key_columns: DataFrame) -> DataFrame:
    """Return one row per table with any key column: its primary key's column count, names and surrogate expression."""
    has_surrogate = F.expr("pk_columns = 2 AND primary_key_name IS NOT NULL")
    return key_columns.filter("speaks_for_table").select(
        *TABLE,
        "new_table_name",
        "pk_columns",
        *_KEY_NAMES,
        F.when(has_surrogate, surrogate_text(*_KEY_PARTS)).alias(
            "new_primary_key_expression"
        ),
        F.when(has_surrogate, F.concat_ws(",", "key_part_2", "key_part_1")).alias(
            "new_primary_key_unique_columns"
        ),
    )


def summarise_keys(
    table_map: DataFrame, keys: DataFrame, primary_keys: DataFrame
) -> DataFrame:
    """Join every table to its :func:`table_keys` row, which is all null if the first key column was not replicated."""
    first_columns = primary_keys.filter("ordinal_position = 1").select(
        *TABLE, "pk_tables"
    )
    return table_map.join(
        keys.drop("new_table_name").join(first_columns, TABLE), TABLE, "left"
    ).select(
        *TABLE,
        "new_table_name",
        "pk_columns",
        "pk_tables",
        *_KEY_NAMES,
        "new_primary_key_expression",
        "new_primary_key_unique_columns",
    )


def resolve_column_name() -> Column:
    """Return the new key name for the key column, else ``new_column_name``; rows must have their table's key names."""
    return F.expr(
        "if(column_name = primary_key_name, new_primary_key_name, new_column_name)"
    )


def build_surrogate_entries(primary_columns: DataFrame) -> DataFrame:
    """Build one surrogate entry at position 0 per two-column key; it is computable only if ``numeric_parts`` is true."""
    return (
        primary_columns.filter("pk_columns = 2 AND primary_key_name IS NOT NULL")
        .groupBy(*TABLE, "primary_key_name", *_KEY_PARTS)
        .agg(F.bool_and("is_whole_number").alias("numeric_parts"))
        .selectExpr(
            *TABLE,
            "'PK-' || table_name AS constraint_name",
            "primary_key_name AS column_name",
            "0 AS ordinal_position",
            *_KEY_PARTS,
            "numeric_parts",
        )
    )


def surrogates_as_key_rows(surrogates: DataFrame, primary_keys: DataFrame) -> DataFrame:
    """Enrich surrogate entries with the key-level metadata from the first row of their primary key."""
    metadata = primary_keys.filter("ordinal_position = 1").select(
        *TABLE, "pk_column_names", "pk_columns", "pk_tables"
    )
    return surrogates.join(metadata, TABLE).withColumn(
        "new_column_name", F.col("column_name")
    )


def link_master_keys(primary_columns: DataFrame) -> DataFrame:
    """Find each key column's master tables: the differently named tables that own the column's name.

    A table owns a name if that is its single-column key and equals the table name plus ``_ID``. A common name
    has many owners and many referencing tables, so to avoid a many-to-many join the owners are counted and only
    the two smallest with distinct table names are kept. At most one of those can share the referencing table's name.
    """
    keys = primary_columns.select(
        *TABLE,
        "ordinal_position",
        "new_column_name",
        (
            F.expr("pk_columns = 1") & (F.col("new_column_name") == standard_key_name())
        ).alias("owns_name"),
    )
    owners_by_name = materialize(
        keys.filter("owns_name")
        .groupBy("new_column_name", "table_name")
        .agg(F.count("*").alias("namesakes"), F.min(F.struct(*TABLE)).alias("owner"))
    )
    owner_counts = owners_by_name.groupBy("new_column_name").agg(
        F.sum("namesakes").alias("owners")
    )
    top_two_owners = (
        owners_by_name.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("new_column_name").orderBy("owner")),
        )
        .filter("place <= 2")
        .groupBy("new_column_name")
        .agg(
            F.min("owner").alias("smallest"),
            F.expr("min(if(place = 2, owner, NULL)) AS runner_up"),
        )
    )
    return (
        join_summary(
            keys,
            owner_counts.join(top_two_owners, "new_column_name"),
            ["new_column_name"],
            "left",
        )
        .join(owners_by_name.drop("owner"), ["new_column_name", "table_name"], "left")
        .withColumn(
            "master_count", F.expr("coalesce(owners, 0) - coalesce(namesakes, 0)")
        )
        .withColumn(
            "master",
            F.expr("if(smallest.table_name = table_name, runner_up, smallest)"),
        )
        .selectExpr(
            *keys.columns,
            "master_count",
            "master_count > 0 AS is_master_id",
            "master.table_schema AS master_schema",
            "master.table_name AS master_table",
        )
    )
