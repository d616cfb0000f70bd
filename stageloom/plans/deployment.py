"""Jobs that generate, export and report on the warehouse view scripts."""

from __future__ import annotations

import logging
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.operators import scripts
from stageloom.operators.frames import TABLE
from stageloom.operators.name_clashes import apply_resolved_names
from stageloom.plans.metadata import Options, StagingMetadata
from stageloom.sources.text_files import write_named_files, write_text_in_parts

logger = logging.getLogger(__name__)

SCRIPTS_FOLDER = "scripts"
MASTER_SCRIPT = "master_script"
VIEW_MANIFEST = "reports/view_files"
FILES_PER_SCHEMA = "reports/view_files_per_schema"
BUNDLE_MANIFEST = "reports/bundle_files"


def view_scripts(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Generate the DDL script of every staged view, and register the result as the temp view ``view_scripts``."""
    scripts_df = StagingMetadata(spark, data_dir, **options).view_scripts
    scripts_df.createOrReplaceTempView("view_scripts")
    return scripts_df


def resolved_view_scripts(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Generate the view scripts using the names from ``resolve_name_clashes``, so no view overwrites another."""
    metadata = StagingMetadata(spark, data_dir, **options)
    conventions = metadata.conventions
    columns, tables = apply_resolved_names(
        *metadata.store_all(["classified_columns", "resolved_names"]).values()
    )
    return scripts.build_views(
        scripts.view_columns(columns, conventions), tables, conventions
    ).drop("items")


def export_view_files(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Write each view script to ``scripts/<schema>/STG_<name>.sql``, and return the manifest.

    Files from a previous run are replaced. The file count per schema is persisted as a report.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    store = metadata.store
    folder = metadata.store.folder.path(SCRIPTS_FOLDER)
    files = scripts.deduplicate_scripts_by_path(
        metadata.view_scripts
    ).withColumnRenamed("ddl_script", "text")
    manifest = store.replace(VIEW_MANIFEST, write_named_files(files, folder))
    store.replace(
        FILES_PER_SCHEMA,
        manifest.groupBy("table_schema").agg(F.count("*").alias("file_count")),
    )
    logger.info(
        "wrote %d view files to %s; %s counts them per schema",
        manifest.count(),
        folder,
        FILES_PER_SCHEMA,
    )
    return manifest.select(
        "file_path", *TABLE, "byte_count", "line_count", "shadowed_tables"
    )


def schema_deploy_bundles(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Write each schema's view scripts in deployment order to ``scripts/<schema>/_DEPLOY_ALL.sql``.

    File writes are streamed. The returned scripts are concatenated lazily, only if the caller reads that column.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    store = metadata.store
    views = metadata.stored("view_scripts")
    manifest = write_named_files(
        scripts.build_bundle_fragments(views),
        store.folder.path(SCRIPTS_FOLDER),
        scripts.DEPLOYMENT_ORDER,
    )
    store.replace(BUNDLE_MANIFEST, manifest)
    return scripts.build_bundle_scripts(views)


def master_deploy_script(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Write a single deployment script for all schemas, and return its fragments with their byte offsets.

    Each run creates a new directory under ``master_script``. Concatenate its part files by name to get the script.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    fragments = scripts.build_master_fragments(metadata.stored("view_scripts"))
    folder = write_text_in_parts(
        fragments,
        "piece_text",
        "piece_number",
        metadata.store.folder.path(MASTER_SCRIPT),
    )
    logger.info("wrote the master script to %s", folder)
    return fragments


def view_inventory(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """List all views, numbered in deployment order, with their names, paths and script sizes."""
    metadata = StagingMetadata(spark, data_dir, **options)
    return scripts.build_inventory(
        metadata.stored("view_scripts"), metadata.conventions
    )


def schema_statistics(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Return the view count, distinct view name count and mean script length per schema."""
    return scripts.statistics_per_schema(
        StagingMetadata(spark, data_dir, **options).view_scripts
    )


def category_breakdown(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Count the staged columns per category across the catalog."""
    return scripts.count_columns_per_category(
        StagingMetadata(spark, data_dir, **options).view_columns
    )
