"""Entry points for the nightly run: build the metadata, then use it to stage every table."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.errors import MissingInputError
from stageloom.operators.frames import TABLE, create_literal_df, union_all
from stageloom.plans.metadata import (
    LINK_INPUTS,
    METADATA_FOLDER,
    Options,
    StagingMetadata,
)
from stageloom.plans.staged_tables import (
    StagedTable,
    read_column_descriptions,
    write_staged_tables,
)
from stageloom.runtime import run_concurrently
from stageloom.sources.catalog_views import create_namespace, publish_view
from stageloom.sources.inputs import warehouse_name

WORKING_TABLES = (
    "table_map",
    "column_map",
    "timestamp_profile",
    "primary_keys",
    "table_key_summary",
    "surrogate_key_rows",
    "unique_indexes",
    "foreign_keys",
    "collapsed_foreign_keys",
    "column_plan",
    "column_classification",
)

_STAGED_COLUMN_FIELDS = [
    "staged_table",
    "position",
    "column_name",
    "spark_type",
    "row_count",
    "filled_count",
]
_WRITE_RESULT_SCHEMA = (
    "table_schema string, staged_table string, action string, rows_written bigint"
)


def staging_metadata_build(
    spark: SparkSession,
    data_dir: str,
    namespace: str = "staging_meta",
    **options: Unpack[Options],
) -> DataFrame:
    """Build and persist all staging metadata, and return the row count of each working table.

    The tables are also published as catalog views in ``namespace``. A missing input fails the job before
    anything is written. Reruns rebuild only missing or stale tables.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    metadata.inputs.require(LINK_INPUTS)
    _require_raw_tables(metadata)
    create_namespace(metadata.store, namespace, METADATA_FOLDER)
    tables = metadata.store_all(WORKING_TABLES)

    def publish_and_count(name: str) -> DataFrame:
        publish_view(
            metadata.store,
            f"{METADATA_FOLDER}/{name}",
            namespace,
            name,
            tables[name].columns,
        )
        return tables[name].selectExpr(
            f"'{name}' AS working_table", "count(*) AS row_count"
        )

    return union_all(run_concurrently(spark, publish_and_count, WORKING_TABLES))


def stage_all_tables(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Stage every raw table according to the metadata, and return a summary of each staged column.

    Each table is registered as a temp view, written to ``<schema>/stg_<name>`` and, if ``namespace`` is set,
    published as a catalog view. Tables whose data and schema are unchanged since the last write are not
    rewritten, so an interrupted run resumes where it left off. Tables that cannot be staged are logged
    and listed in ``reports/skipped_tables``.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    write_results = write_staged_tables(metadata, StagedTable.restage, namespace)
    return read_column_descriptions(metadata.store, write_results).select(
        *_STAGED_COLUMN_FIELDS
    )


def stage_schemas(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Profile and stage the raw tables of all schemas in ``raw_dirs``, keeping same-named tables separate.

    Each table is profiled independently, so same-named tables can have different staged columns. Views outside
    ``conventions.raw_schema`` are named ``<schema>_stg_<name>``. Returns the ``stage_all_tables`` summary plus each
    column's table schema and the profiled number of values with a time component in its raw column.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    columns = read_column_descriptions(
        metadata.store, write_staged_tables(metadata, StagedTable.restage, namespace)
    )
    profile = metadata.timestamp_profile.withColumnRenamed("column_name", "raw_column")
    profiled_columns = columns.join(profile, [*TABLE, "raw_column"], "left")
    return profiled_columns.selectExpr(
        "upper(table_schema) AS table_schema", *_STAGED_COLUMN_FIELDS, "has_time_count"
    )


def refresh_staged_tables(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Incrementally refresh the staged tables from the raw data, and report the action taken for each.

    The resulting tables match those of ``stage_all_tables``. Missing rows are ``appended``, including rows added to an
    existing load. A table is ``rebuilt`` only if the new profile or catalog changes its columns, or if raw rows were
    updated or deleted. An interrupted run leaves each table in its old or new state; the next run finishes the refresh.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    write_results = write_staged_tables(metadata, StagedTable.catch_up, namespace)
    join_keys = ["table_schema", "staged_table"]
    table_stats = (
        read_column_descriptions(metadata.store, write_results)
        .groupBy(*join_keys)
        .agg(
            F.max("row_count").alias("row_count"),
            F.sum("filled_count").alias("filled_values"),
            F.expr(
                "listagg(column_name, ',') WITHIN GROUP (ORDER BY position) AS column_names"
            ),
        )
    )
    return create_literal_df(spark, write_results, _WRITE_RESULT_SCHEMA).join(
        table_stats, join_keys
    )


def _require_raw_tables(metadata: StagingMetadata) -> None:
    for name in metadata.conventions.required_raw_tables:
        table = metadata.raw_tables.get(
            (metadata.conventions.raw_schema, warehouse_name(name))
        )
        if not table:
            raise MissingInputError(
                f"input table {name} of {metadata.conventions.raw_schema} is missing"
            )
        table.inputs.read(name)
