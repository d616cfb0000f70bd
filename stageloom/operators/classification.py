"""Classify staged columns into the categories that determine their order in a view."""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageloom.operators.frames import CHILD_TABLE, TABLE, renamed

VIEW_ORDER = ["column_category", "new_column_name", "column_name", "origin"]
CLASSIFICATION_COLUMNS = [
    *TABLE,
    "column_order",
    "column_name",
    "origin",
    "new_column_name",
    "is_pk",
    "is_fk",
    "column_category",
]


class ColumnCategory(IntEnum):
    """Column categories, in the order they appear in a staged view."""

    PRIMARY_KEY = 1
    FOREIGN_KEY = 2
    OTHER_ID = 3
    DATE_TIMESTAMP = 4
    BOOLEAN = 5
    TEXT = 6
    NUMERIC = 7
    ROW_ITERATION_DLT = 8
    OTHER = 9


def category_name(category_col: Column | str = "column_category") -> Column:
    """The label of a category, such as ``1_PRIMARY_KEY``."""
    return F.elt(
        category_col,
        *(F.lit(f"{category}_{category.name}") for category in ColumnCategory),
    )


def classify_columns(
    column_plan: DataFrame,
    table_keys: DataFrame,
    foreign_keys: DataFrame,
    collapsed_fks: DataFrame,
) -> DataFrame:
    """Add key flags, a category and an ordinal position to each column in the plan."""
    column_key = [*CHILD_TABLE, "fk_new_column_name"]
    # Collect one set per table (bounded by its column count) so both joins reuse the column plan's partitioning.
    fk_names = (
        foreign_keys.select(*column_key)
        .union(collapsed_fks.select(*column_key))
        .groupBy(*renamed(CHILD_TABLE, TABLE))
        .agg(F.collect_set("fk_new_column_name").alias("link_names"))
    )
    category_expr = f"""CASE
        WHEN startswith(new_column_name, '_') THEN {ColumnCategory.ROW_ITERATION_DLT}
        WHEN is_pk = 1 THEN {ColumnCategory.PRIMARY_KEY}
        WHEN is_fk = 1 THEN {ColumnCategory.FOREIGN_KEY}
        WHEN new_primary_key_name IS NOT NULL AND endswith(new_column_name, '_ID')
            AND (data_type IS NULL OR data_type IN ('NUMBER', 'NUMERIC', 'INTEGER')) THEN {ColumnCategory.OTHER_ID}
        WHEN data_type IN ('DATE', 'TIMESTAMP_NTZ') OR new_column_type IN ('DATE', 'TIMESTAMP_NTZ')
            THEN {ColumnCategory.DATE_TIMESTAMP}
        WHEN data_type = 'BOOLEAN' THEN {ColumnCategory.BOOLEAN}
        WHEN data_type IN ('TEXT', 'VARCHAR') THEN {ColumnCategory.TEXT}
        WHEN data_type IN ('NUMBER', 'NUMERIC', 'INTEGER', 'FLOAT', 'DECIMAL') THEN {ColumnCategory.NUMERIC}
        ELSE {ColumnCategory.OTHER}
    END"""
    key_flags = {
        "is_pk": F.expr("if(new_column_name = new_primary_key_name, 1, 0)"),
        "is_fk": F.expr("if(array_contains(link_names, new_column_name), 1, 0)"),
    }
    order_window = Window.partitionBy(*TABLE).orderBy(*VIEW_ORDER)
    return (
        column_plan.join(
            table_keys.select(*TABLE, "new_primary_key_name"), TABLE, "left"
        )
        .join(fk_names, TABLE, "left")
        .withColumns(key_flags)
        .withColumn("column_category", F.expr(category_expr))
        .drop("link_names", "new_primary_key_name")
        .withColumn("column_order", F.row_number().over(order_window))
    )
