"""Derive a column catalog from file schemas, for data without catalog metadata."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stageloom.functions.logical_types import to_logical_type
from stageloom.operators.frames import create_literal_df

_CATALOG_SCHEMA = """table_name string, column_name string, ordinal_position int,
    data_type string, numeric_precision int, numeric_scale int"""


def build_column_catalog(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per column in ``tables``, using warehouse-style column names and data types."""
    columns = (
        (table_name, field.name.upper(), position, *to_logical_type(field.dataType))
        for table_name, df in tables.items()
        for position, field in enumerate(df.schema, start=1)
    )
    return create_literal_df(spark, columns, _CATALOG_SCHEMA)
