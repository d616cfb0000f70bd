"""Match warehouse tables and columns to their source counterparts across different naming conventions.

Both sides are unioned and grouped by a match key, so a single shuffle deduplicates extract rows, resolves
key collisions in favour of the smallest name, and matches the two sides. Columns are far more numerous,
so they are matched as one array per table to avoid shuffling the table names with every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageloom.conventions import Conventions, Rules
from stageloom.functions.conversions import row_hash
from stageloom.functions.names import (
    apply_rules,
    source_match_key,
    standard_column_name,
    warehouse_match_key,
)
from stageloom.operators.frames import COLUMN, SOURCE_TABLE, TABLE, prefix_columns

CATALOG_CHECKSUM = "catalog_checksum"
"""Column of a merged column map with the checksum of each table's catalog metadata and conventions at match time."""

_COLUMN_DETAILS = [
    "data_type",
    "character_maximum_length",
    "numeric_precision",
    "numeric_scale",
    "datetime_precision",
    "ordinal_position",
]
_SIDES = ["warehouse", "source"]
_NAMES_PER_BLOCK = 256


def standardise_table_names(tables_df: DataFrame, rules: Rules) -> DataFrame:
    """Apply ``rules`` to each table name and flag the names that change."""
    renamed_df = tables_df.select(
        *TABLE, apply_rules("table_name", rules).alias("new_table_name")
    )
    return renamed_df.withColumn("renamed", F.expr("new_table_name <> table_name"))


def match_tables(
    warehouse: DataFrame, source: DataFrame, conventions: Conventions
) -> DataFrame:
    """Return one row per replicated table, with its warehouse, source and standard names."""
    return (
        _union_table_candidates(warehouse, source, conventions)
        .groupBy("match_key")
        .agg(*(F.min(side).alias(side) for side in _SIDES))
        .dropna(subset=_SIDES)
        .selectExpr(
            "warehouse.*",
            "source.table_schema AS ms_table_schema",
            "source.table_name AS ms_table_name",
        )
        .withColumn(
            "new_table_name", apply_rules("table_name", conventions.table_rules)
        )
    )


def match_columns(
    table_map: DataFrame,
    warehouse: DataFrame,
    source: DataFrame,
    conventions: Conventions,
) -> DataFrame:
    """Return one row per column present on both sides of a matched table, with its type and standard name."""
    included_df = warehouse.filter(~_is_in_list(COLUMN, conventions.excluded_columns))
    dwh_df = _collect_sorted_per_table(
        included_df, F.struct("column_name", *_COLUMN_DETAILS)
    ).toDF(*TABLE, "copies")
    src_df = _collect_sorted_per_table(source, F.col("column_name")).toDF(
        *SOURCE_TABLE, "originals"
    )
    match_keys = {
        "copy_keys": F.transform("copies.column_name", warehouse_match_key),
        "original_keys": F.transform("originals", source_match_key),
    }
    # The arrays are sorted, so array_position finds the smallest name when match keys collide.
    return (
        dwh_df.join(src_df.join(table_map, SOURCE_TABLE), TABLE)
        .withColumns(match_keys)
        .selectExpr("*", "posexplode(copies) AS (place, warehouse)")
        .filter("array_position(copy_keys, copy_keys[place]) = place + 1")
        .withColumn(
            "source_place",
            F.expr("int(array_position(original_keys, copy_keys[place]))"),
        )
        .filter("source_place > 0")
        .selectExpr(
            *TABLE,
            "warehouse.column_name",
            *SOURCE_TABLE,
            "get(originals, source_place - 1) AS ms_column_name",
            *(f"warehouse.{detail}" for detail in _COLUMN_DETAILS),
            "new_table_name",
        )
        .withColumn("new_column_name", standard_column_name("column_name", conventions))
    )


def unmatched_tables(
    warehouse: DataFrame, source: DataFrame, conventions: Conventions
) -> DataFrame:
    """Return the tables on either side that :func:`match_tables` drops, with the reason."""
    dropped_df = _find_dropped_candidates(
        _union_table_candidates(warehouse, source, conventions), ["match_key"]
    )
    out_of_scope_df = warehouse.filter(~_in_scope(conventions)).selectExpr(
        "'warehouse'", *TABLE, "'out_of_scope'"
    )
    return dropped_df.select("side", "name.*", "reason").union(out_of_scope_df)


def unmatched_columns(
    table_map: DataFrame,
    warehouse: DataFrame,
    source: DataFrame,
    conventions: Conventions,
) -> DataFrame:
    """Return the columns that :func:`match_columns` drops, with match key and reason, excluding dlt metadata."""
    columns_df = _union_column_candidates(
        table_map, warehouse.join(table_map, TABLE, "left_semi"), source, conventions
    )
    return (
        _find_dropped_candidates(
            columns_df.withColumn("warehouse", F.col("warehouse.column_name")),
            [*TABLE, "match_key"],
        )
        .selectExpr(*TABLE, "side", "name AS column_name", "reason", "match_key")
        .filter("NOT (side = 'warehouse' AND startswith(column_name, '_DLT_'))")
    )


def with_likely_renames(unmatched_df: DataFrame) -> DataFrame:
    """For each column with no match, add the closest unmatched name on its table's other side by edit distance.

    Names are compared within an array expression, against blocks of bounded size, so even very wide tables
    never produce a row per pair of columns.
    """
    group_key = [*TABLE, "side", "reason"]
    row_number = F.row_number().over(
        Window.partitionBy(*group_key).orderBy("column_name")
    )
    blocks_df = (
        unmatched_df.filter("reason = 'no_partner'")
        .withColumn("block", F.floor(row_number / _NAMES_PER_BLOCK))
        .groupBy(*group_key, "block")
        .agg(F.collect_list(F.struct("match_key", "column_name")).alias("others"))
        .withColumn("side", F.expr("if(side = 'source', 'warehouse', 'source')"))
    )
    nearest_in_block = F.expr(
        """array_min(transform(others, other -> struct(
        levenshtein(match_key, other.match_key) AS edit_distance, other.column_name AS closest_name)))"""
    )
    return (
        unmatched_df.join(blocks_df, group_key, "left")
        .groupBy(*TABLE, "side", "column_name", "reason")
        .agg(F.min(nearest_in_block).alias("nearest"))
        .select(
            *TABLE,
            "side",
            "column_name",
            "reason",
            "nearest.closest_name",
            "nearest.edit_distance",
        )
    )


def with_catalog_checksums(
    table_map: DataFrame,
    warehouse: DataFrame,
    source: DataFrame,
    conventions: Conventions,
) -> DataFrame:
    """Add a checksum to each table pair, covering all of its inputs to :func:`match_columns`."""

    def sum_hashes_per_table(
        columns_df: DataFrame, key_cols: Sequence[str], sum_col: str
    ) -> DataFrame:
        hashes = row_hash(columns_df.drop("_dlt_load_id").schema).cast("decimal(19,0)")
        return columns_df.groupBy(*TABLE).agg(F.sum(hashes)).toDF(*key_cols, sum_col)

    hash_sums_df = table_map.join(
        sum_hashes_per_table(warehouse, TABLE, "warehouse"), TABLE, "left"
    )
    hash_sums_df = hash_sums_df.join(
        sum_hashes_per_table(source, SOURCE_TABLE, "source"), SOURCE_TABLE, "left"
    )
    checksum = F.xxhash64(F.lit(repr(conventions)), row_hash(hash_sums_df.schema))
    return hash_sums_df.select(*table_map.columns, checksum.alias(CATALOG_CHECKSUM))


def merge_column_map(
    stored_df: DataFrame | None,
    pairs_df: DataFrame,
    warehouse: DataFrame,
    source: DataFrame,
    conventions: Conventions,
) -> DataFrame:
    """Incrementally update a stored column map with ``pairs_df`` from :func:`with_catalog_checksums`.

    Rows are kept for table pairs with an unchanged checksum and dropped for pairs that no longer exist. Only new and
    changed pairs have their columns matched. If the stored map has no checksums, all pairs are matched again.
    """
    merge_key = [*TABLE, CATALOG_CHECKSUM]

    def build_column_map(table_map: DataFrame) -> DataFrame:
        return match_columns(table_map, warehouse, source, conventions).join(
            table_map.select(*merge_key), TABLE
        )

    if stored_df is None or CATALOG_CHECKSUM not in stored_df.columns:
        return build_column_map(pairs_df)
    changed_df = pairs_df.join(
        stored_df.select(*merge_key).distinct(), merge_key, "left_anti"
    )
    warehouse = warehouse.join(changed_df, TABLE, "left_semi")
    return build_column_map(changed_df).unionByName(
        stored_df.join(pairs_df, merge_key, "left_semi")
    )


def column_map_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report whether each table was kept, inserted or deleted between two column maps, with its column counts."""
    combined_df = before.selectExpr(*TABLE, "false AS is_after").union(
        after.selectExpr(*TABLE, "true")
    )
    counts_df = combined_df.groupBy(*TABLE).agg(
        F.expr("count_if(NOT is_after) AS columns_before"),
        F.expr("count_if(is_after) AS columns_after"),
    )
    action = "CASE WHEN columns_before = 0 THEN 'inserted' WHEN columns_after = 0 THEN 'deleted' ELSE 'kept' END"
    return counts_df.selectExpr(
        *TABLE, f"{action} AS action", "columns_before", "columns_after"
    )


def _in_scope(conventions: Conventions) -> Column:
    """Build a filter for replicated warehouse tables that excludes views, auxiliary copies and dlt metadata tables."""
    schema = F.col("table_schema")
    condition = F.expr(
        "table_type = 'BASE TABLE' AND substr(table_name, 2, 3) <> 'DLT'"
    )
    condition &= schema.startswith(f"{conventions.database_prefix}_")
    if conventions.schemas:
        condition &= schema.isin(*conventions.schemas)
    return condition & ~_is_in_list(TABLE, conventions.excluded_tables)


def _is_in_list(key: Sequence[str], key_values: Sequence[Sequence[str]]) -> Column:
    if not key_values:
        return F.lit(False)
    return F.array(*key).isin(*(F.lit(list(names)) for names in key_values))


def _union_table_candidates(
    warehouse: DataFrame, source: DataFrame, conventions: Conventions
) -> DataFrame:
    """Return each candidate table's ``match_key``, with its names in its side's column and null in the other."""
    full_name = F.concat_ws(".", *TABLE)
    names = F.struct(*TABLE)
    warehouse_key = F.replace(
        warehouse_match_key(full_name),
        F.lit(conventions.database_prefix.replace("_", "")),
    )
    dwh_df = warehouse.filter(_in_scope(conventions)).select(
        warehouse_key, names, F.lit(None)
    )
    return dwh_df.union(
        source.select(source_match_key(full_name), F.lit(None), names)
    ).toDF("match_key", *_SIDES)


def _union_column_candidates(
    table_map: DataFrame,
    warehouse: DataFrame,
    source: DataFrame,
    conventions: Conventions,
) -> DataFrame:
    """Union both sides' candidate columns, keyed by warehouse table. Warehouse columns include type metadata."""
    dwh_df = warehouse.filter(
        ~_is_in_list(COLUMN, conventions.excluded_columns)
    ).select(
        *TABLE,
        warehouse_match_key("column_name"),
        F.struct("column_name", *_COLUMN_DETAILS),
        F.lit(None),
    )
    src_df = (
        source.select(*prefix_columns("ms_", TABLE), "column_name")
        .join(table_map, SOURCE_TABLE)
        .select(*TABLE, source_match_key("column_name"), F.lit(None), "column_name")
    )
    return dwh_df.union(src_df).toDF(*TABLE, "match_key", *_SIDES)


def _collect_sorted_per_table(columns_df: DataFrame, value: Column) -> DataFrame:
    """Collect the distinct results of ``value`` into one array per table, in ascending order."""
    # Force a sort-merge join: Spark estimates an array's size as one element and would broadcast far too much data.
    return (
        columns_df.dropna(subset=TABLE)
        .groupBy(*TABLE)
        .agg(F.sort_array(F.collect_set(value)))
        .hint("merge")
    )


def _find_dropped_candidates(candidates_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return unmatched candidates. After deduplication, each key's window holds only the spellings of one name."""
    key_window = Window.partitionBy(*key)
    reason = """CASE
        WHEN smallest_warehouse IS NULL OR smallest_source IS NULL THEN 'no_partner'
        WHEN warehouse <> smallest_warehouse OR source <> smallest_source THEN 'ambiguous'
    END"""
    return (
        candidates_df.distinct()
        .withColumns(
            {f"smallest_{side}": F.min(side).over(key_window) for side in _SIDES}
        )
        .selectExpr(
            *key,
            "if(source IS NULL, 'warehouse', 'source') AS side",
            "coalesce(warehouse, source) AS name",
            f"{reason} AS reason",
        )
        .dropna(subset="reason")
    )
