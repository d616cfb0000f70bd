"""Jobs that plan and classify the staged columns.

``column_plan`` rebuilds the full plan and overwrites the persisted table. The four single-step jobs update that
table incrementally: each appends its missing rows and leaves existing rows unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.operators.column_plan import (
    PLAN_COLUMNS,
    PLAN_KEY,
    plan_row_version_columns,
)
from stageloom.operators.frames import COLUMN, STAGED_NAME, TABLE
from stageloom.plans.metadata import METADATA_FOLDER, Options, StagingMetadata

COLUMN_PLAN = f"{METADATA_FOLDER}/column_plan"


def temporal_column_plan(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Plan each date or timestamp column's type and name, deriving a date for timestamps with a time component."""
    metadata = StagingMetadata(spark, data_dir, **options)
    _append_missing_plan_rows(metadata, metadata.temporal_columns)
    return metadata.temporal_columns


def load_id_column_plan(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Plan string, numeric and timestamp load ID columns for every staged table."""
    metadata = StagingMetadata(spark, data_dir, **options)
    _append_missing_plan_rows(
        metadata, metadata.load_id_columns.withColumn("origin", F.lit("load")), PLAN_KEY
    )
    return metadata.load_id_columns


def row_version_column_plan(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Mark binary row versions as technical columns, and plan a derived numeric column for each."""
    metadata = StagingMetadata(spark, data_dir, **options)
    plan_rows = plan_row_version_columns(metadata.column_map)
    _append_missing_plan_rows(metadata, plan_rows)
    return plan_rows


def bitmask_alias_plan(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Plan an alias ending in ``_ID`` for each bitmask column, so it can be used like any other join key.

    All aliases are returned, but only those whose name is not already used in their table are persisted.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    _append_missing_plan_rows(
        metadata,
        metadata.bitmask_aliases.withColumn("origin", F.lit("alias")),
        STAGED_NAME,
    )
    return metadata.bitmask_aliases


def column_plan(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Persist the full list of staged columns: renamed source columns and all derived columns."""
    return StagingMetadata(spark, data_dir, **options).stored("column_plan")


def column_classification(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Assign each staged column a category and position, and register the temp view ``column_classification``."""
    classification = StagingMetadata(spark, data_dir, **options).column_classification
    classification.createOrReplaceTempView("column_classification")
    return classification


def view_select_items(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """List each view's columns in order, with their category and SELECT expression."""
    select_items = StagingMetadata(spark, data_dir, **options).view_columns
    return select_items.select(
        *TABLE, "column_order", "new_column_name", "category_name", "select_item"
    )


def view_column_details(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Build a data dictionary with each view column's position, raw column, data types and SELECT expression."""
    columns, table_map = StagingMetadata(spark, data_dir, **options).tables(
        "view_columns", "table_map"
    )
    return columns.join(table_map, TABLE).selectExpr(
        *TABLE,
        "'STG_' || new_table_name AS view_name",
        "column_order",
        "category_name",
        "new_column_name",
        "origin",
        "column_name",
        "data_type",
        "new_column_type",
        "select_item",
    )


def _append_missing_plan_rows(
    metadata: StagingMetadata,
    df: DataFrame,
    key_columns: Sequence[str] = (*COLUMN, "origin"),
) -> None:
    aligned_df = df.selectExpr(
        *(
            name if name in df.columns else f"string(NULL) AS {name}"
            for name in PLAN_COLUMNS
        )
    )
    metadata.store.append_absent(COLUMN_PLAN, aligned_df, key_columns)
