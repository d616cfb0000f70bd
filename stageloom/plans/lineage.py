"""Jobs that analyze foreign key dependencies and lineage across the catalog."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from stageloom.operators import dependencies
from stageloom.plans.metadata import Options, StagingMetadata


def table_load_order(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Sort tables topologically into load levels, so that every parent is staged and tested before its children."""
    metadata = StagingMetadata(spark, data_dir, **options)
    return dependencies.compute_load_levels(
        *metadata.tables("table_map", "foreign_keys")
    )


def table_impact_closure(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """List each table's direct and transitive dependents, to assess the impact of renaming a key."""
    return dependencies.find_dependents(
        StagingMetadata(spark, data_dir, **options).foreign_keys
    )


def foreign_key_cycles(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Find groups of tables that form a foreign key cycle and must be loaded together."""
    return dependencies.find_cycles(
        StagingMetadata(spark, data_dir, **options).foreign_keys
    )


def subject_areas(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Split the catalog into groups that can be migrated independently once the shared schema is in place."""
    metadata = StagingMetadata(spark, data_dir, **options)
    return dependencies.find_subject_areas(
        *metadata.tables("table_map", "foreign_keys"),
        metadata.conventions.shared_schema,
    )


def key_root_lineage(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Trace each foreign key column through inherited keys to the root table where the key originates."""
    return dependencies.find_key_roots(
        StagingMetadata(spark, data_dir, **options).foreign_keys
    )
