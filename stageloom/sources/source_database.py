"""Extract catalog metadata from the live SQL Server source and conform it to the input table schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stageloom.operators.frames import TABLE
from stageloom.operators.ordering import with_running_totals
from stageloom.sources.index_export import format_index_line
from stageloom.sources.schemas import DECLARED_SCHEMAS

SystemViews = Callable[[str], DataFrame]
"""Callable that reads a system view from the source database by its qualified name."""

# Maps each extract table to the INFORMATION_SCHEMA view it snapshots.
STANDARD_VIEWS = {
    "src_tables": "INFORMATION_SCHEMA.TABLES",
    "src_columns": "INFORMATION_SCHEMA.COLUMNS",
    "src_constraints": "INFORMATION_SCHEMA.TABLE_CONSTRAINTS",
    "src_key_columns": "INFORMATION_SCHEMA.KEY_COLUMN_USAGE",
    "src_references": "INFORMATION_SCHEMA.REFERENTIAL_CONSTRAINTS",
}
INDEX_EXTRACT = "src_index_lines"
EXTRACTS = (*STANDARD_VIEWS, INDEX_EXTRACT)


def jdbc_views(spark: SparkSession, url: str, **options: str) -> SystemViews:
    """Return a function that reads system views over JDBC. ``options`` are passed to Spark's JDBC reader."""
    jdbc_options = {"url": url, "fetchsize": "10000", **options}
    return (
        lambda view: spark.read.format("jdbc")
        .options(**jdbc_options, dbtable=view)
        .load()
    )


def read_extract(read_view: SystemViews, name: str, load_id: str) -> DataFrame:
    """Read one of the ``EXTRACTS`` and conform it to its declared schema."""
    if name == INDEX_EXTRACT:
        lines_df = read_unique_source_indexes(read_view).withColumn(
            "line", format_index_line()
        )
        numbered_df, _ = with_running_totals(
            lines_df, [*TABLE, "index_name"], line_id=F.lit(1)
        )
        return numbered_df.selectExpr(
            "line_id", "'indexes_' || table_schema || '.csv' AS file_name", "line"
        )
    df = read_view(STANDARD_VIEWS[name]).withColumn("_dlt_load_id", F.lit(load_id))
    schema = StructType.fromDDL(DECLARED_SCHEMAS[name])
    return df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


def read_unique_source_indexes(read_view: SystemViews) -> DataFrame:
    """Read the source's unique indexes, each with its schema, table and that table's primary key index name.

    INFORMATION_SCHEMA exposes constraints but not indexes, although a foreign key can reference either.
    """
    schemas_df = read_view("sys.schemas").selectExpr(
        "schema_id", "name AS table_schema"
    )
    tables_df = read_view("sys.tables").selectExpr(
        "object_id", "schema_id", "name AS table_name"
    )
    pk_name = F.expr("min(if(is_primary_key, index_name, NULL))").over(
        Window.partitionBy("object_id")
    )
    return (
        read_view("sys.indexes")
        .filter("is_unique")
        .withColumnRenamed("name", "index_name")
        .withColumn("pk_name", pk_name)
        .join(tables_df, "object_id")
        .join(schemas_df, "schema_id")
        .select(
            *TABLE, "index_name", "is_unique", "is_primary_key", "type_desc", "pk_name"
        )
    )
