"""Jobs that reconcile the warehouse catalog with the source catalog."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.conventions import DEFAULTS, Conventions
from stageloom.operators import reconcile
from stageloom.operators.frames import union_all
from stageloom.plans.layouts import PLAIN_TABLE_NAMES
from stageloom.plans.metadata import (
    COLUMN_INPUTS,
    METADATA_FOLDER,
    Options,
    StagingMetadata,
)
from stageloom.runtime import run_concurrently, materialize
from stageloom.sources import source_database
from stageloom.sources.file_catalog import build_column_catalog
from stageloom.sources.inputs import Inputs, warehouse_name
from stageloom.sources.store import TableStore, provenance_properties

COLUMN_MAP = f"{METADATA_FOLDER}/column_map"
INITIAL_MERGE_TIME = datetime(2025, 4, 1, tzinfo=UTC)


def table_name_rules(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULTS
) -> DataFrame:
    """Return each warehouse table's standard name after applying ``conventions.table_rules`` in order."""
    return reconcile.standardise_table_names(
        Inputs(spark, data_dir).read("wh_tables"), conventions.table_rules
    )


def table_map(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Match each replicated warehouse table to its source table, and persist the mapping."""
    return StagingMetadata(spark, data_dir, **options).stored("table_map")


def column_map(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Match the columns of mapped tables, assign their standard names, and persist the mapping."""
    return StagingMetadata(spark, data_dir, **options).stored("column_map")


def unmatched_tables(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULTS
) -> DataFrame:
    """List the tables in either catalog that are not staged, with the reason."""
    inputs = Inputs(spark, data_dir)
    return reconcile.unmatched_tables(
        inputs.read("wh_tables"), inputs.read("src_tables"), conventions
    )


def unmatched_columns(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Report schema drift: columns of mapped tables that exist in only one catalog, with likely renames."""
    metadata = StagingMetadata(spark, data_dir, **options)
    warehouse = metadata.inputs.read("wh_columns")
    source = metadata.inputs.read("src_columns")
    unmatched = reconcile.unmatched_columns(
        metadata.table_map, warehouse, source, metadata.conventions
    )
    return reconcile.with_likely_renames(materialize(unmatched))


def metadata_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    known_before: datetime = INITIAL_MERGE_TIME,
    **options: Unpack[Options],
) -> DataFrame:
    """Merge new and changed tables into the persisted column map, and report the changes per table.

    If the map does not exist, it is seeded from the tables created before ``known_before``. Inserts and deletes
    are committed atomically, so an interrupted run leaves the old or new state. Downstream jobs use the merged map.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    inputs = metadata.inputs
    store = metadata.store
    conventions = metadata.conventions
    inputs.require(COLUMN_INPUTS)
    catalogs = inputs.read("wh_columns"), inputs.read("src_columns")

    def build_merged_map(
        existing_map: DataFrame | None, tables: DataFrame
    ) -> DataFrame:
        tables_with_checksums = materialize(
            reconcile.with_catalog_checksums(tables, *catalogs, conventions)
        )
        return reconcile.merge_column_map(
            existing_map, tables_with_checksums, *catalogs, conventions
        )

    if not store.exists(COLUMN_MAP):
        seed_tables = inputs.read("wh_tables").filter(F.col("created") < known_before)
        store.replace(
            COLUMN_MAP,
            build_merged_map(
                None,
                reconcile.match_tables(
                    seed_tables, inputs.read("src_tables"), conventions
                ),
            ),
        )
    before = store.read(COLUMN_MAP)
    after = store.replace(
        COLUMN_MAP,
        build_merged_map(before, metadata.table_map),
        provenance_properties(metadata.origin("column_map")),
    )
    return reconcile.column_map_changes(before, after)


def catalog_scan(
    spark: SparkSession, data_dir: str, plain_tables: Sequence[str] = PLAIN_TABLE_NAMES
) -> DataFrame:
    """Build a column catalog from the file schemas of the raw tables and ``plain_tables``."""
    inputs = Inputs(spark, data_dir)
    tables = inputs.all_as_stored([*inputs.raw_names, *plain_tables])
    return build_column_catalog(
        spark, {warehouse_name(name): df for name, df in tables.items()}
    )


def extract_source_catalog(
    spark: SparkSession, views: source_database.SystemViews, out_dir: str | None = None
) -> DataFrame:
    """Snapshot the source catalog into the extract tables under a single load ID, and return their row counts."""
    store = TableStore(spark, out_dir)
    load_id = f"{time.time():.6f}"

    def extract_table(name: str) -> DataFrame:
        snapshot = store.replace(
            name, source_database.read_extract(views, name, load_id)
        )
        return snapshot.selectExpr(
            f"'{name}' AS extract_table", "count(*) AS row_count"
        )

    return union_all(run_concurrently(spark, extract_table, source_database.EXTRACTS))
