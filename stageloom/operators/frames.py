"""Join keys for the metadata tables, and DataFrame helpers shared by all operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TABLE = ["table_schema", "table_name"]
COLUMN = [*TABLE, "column_name"]
STAGED_NAME = [*TABLE, "new_column_name"]
SOURCE_TABLE = ["ms_table_schema", "ms_table_name"]
SOURCE_COLUMN = [*SOURCE_TABLE, "ms_column_name"]
CHILD_TABLE = ["fk_table_schema", "fk_table_name"]
PARENT_TABLE = ["pk_table_schema", "pk_table_name"]
CONSTRAINT = ["constraint_schema", "constraint_name"]
CONSTRAINT_PART = [*CONSTRAINT, "ordinal_position"]


def renamed(names: Sequence[str], new_names: Sequence[str]) -> list[Column]:
    """Return the columns ``names`` aliased as ``new_names``."""
    return [
        F.expr(f"{name} AS {new_name}")
        for name, new_name in zip(names, new_names, strict=True)
    ]


def prefix_columns(prefix: str, names: Sequence[str]) -> list[Column]:
    """Return the columns ``names`` aliased with ``prefix``, such as ``pk_`` for the parent side."""
    return renamed(names, [prefix + name for name in names])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def union_by_table(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results into one DataFrame with a leading ``table_name`` column."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )


def aggregate_to_rows(
    df: DataFrame, agg_structs: Iterable[Column], schema: str, *group_keys: str
) -> DataFrame:
    """Compute structs of aggregates in one pass and explode each into a row matching ``schema``."""
    struct_array = (
        F.array(*agg_structs).cast(f"array<struct<{schema}>>").alias("records")
    )
    return (
        df.groupBy(*group_keys)
        .agg(struct_array)
        .select(*group_keys, F.inline("records"))
    )


def null_safe_anti_join(
    df: DataFrame, existing: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Nulls compare equal, which keeps inserts idempotent."""
    existing_keys = existing.select(*prefix_columns("known_", join_keys))
    return df.join(
        existing_keys,
        [F.expr(f"{name} <=> known_{name}") for name in join_keys],
        "left_anti",
    )


def join_within_groups(
    left: DataFrame, right: DataFrame, group_keys: Sequence[str], member_key: str
) -> DataFrame:
    """Inner join on ``group_keys`` and ``member_key``, for small groups such as a table's or constraint's columns.

    Both sides are shuffled by ``group_keys`` only. This co-locates the names repeated within a group so that they
    compress well, and a window over the group needs no further shuffle.
    """
    value_columns = [
        name for name in right.columns if name not in (*group_keys, member_key)
    ]
    # Force a sort-merge join: Spark estimates an array at the size of one element and would broadcast far too much.
    right_grouped = (
        right.groupBy(*group_keys)
        .agg(F.collect_list(F.struct(member_key, *value_columns)).alias("others"))
        .hint("merge")
    )
    matches = (
        f"explode(filter(others, item -> item.{member_key} = {member_key})) AS other"
    )
    joined = left.join(right_grouped, list(group_keys)).selectExpr(
        *left.columns, matches
    )
    return joined.select(*left.columns, *(f"other.{name}" for name in value_columns))


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of schema or config values that is evaluated without Python workers."""
    row_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(row_type.names, record, strict=True)) for record in records]
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(row_type)))
    )
