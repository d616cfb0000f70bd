"""Jobs that validate the metadata before views are deployed and report findings for review."""

from __future__ import annotations

import logging
from typing import NamedTuple, Unpack

from pyspark.sql import DataFrame, SparkSession

from stageloom.errors import CheckFailedError
from stageloom.operators import audits
from stageloom.plans.metadata import Options, StagingMetadata

logger = logging.getLogger(__name__)

QUALITY_VIOLATIONS = "reports/quality_offenders"


class QualityGateResult(NamedTuple):
    """The quality gate's overall pass/fail status, per-check results and persisted violations."""

    passed: bool
    checks: DataFrame
    offenders: DataFrame


def metadata_quality_gate(
    spark: SparkSession,
    data_dir: str,
    enforce: bool = False,
    **options: Unpack[Options],
) -> DataFrame:
    """Run all metadata quality checks, persist the violations, and return the result of each check.

    If ``enforce`` is set, any violation fails the job, but only after all checks have run.
    """
    result = run_quality_gate(StagingMetadata(spark, data_dir, **options))
    message = (
        "the quality gate passed"
        if result.passed
        else f"the quality gate failed; see {QUALITY_VIOLATIONS}"
    )
    if enforce and not result.passed:
        raise CheckFailedError(message)
    logger.log(logging.INFO if result.passed else logging.WARNING, message)
    return result.checks


def run_quality_gate(metadata: StagingMetadata) -> QualityGateResult:
    """Run the quality checks and persist the violations, leaving failure handling to the caller."""
    checks = {
        "column_names": audits.find_column_name_collisions(metadata.column_plan),
        "table_names": audits.find_table_name_collisions(metadata.table_map),
        "repeated_links": audits.repeated_links(metadata.foreign_keys).filter(
            "same_parent_links > 1"
        ),
        "key_columns": _find_key_gaps(metadata).filter(
            "problem IN ('unmapped', 'partial')"
        ),
        "part_names": metadata.collapsed_foreign_keys.filter("NOT parts_agree"),
        "surrogate_types": metadata.surrogate_key_rows.filter("NOT numeric_parts"),
        "missing_names": metadata.temporal_columns.filter("new_column_name IS NULL"),
    }
    violations = metadata.store.replace(
        QUALITY_VIOLATIONS, audits.union_violations(checks)
    )
    return QualityGateResult(
        violations.isEmpty(),
        audits.summarize_checks(violations, list(checks)),
        violations,
    )


def duplicate_table_names(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Find tables that map to the same standard name."""
    return audits.find_table_name_collisions(
        StagingMetadata(spark, data_dir, **options).table_map
    )


def duplicate_column_names(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Find duplicate staged column names within a table, which would break its view."""
    return audits.find_column_name_collisions(
        StagingMetadata(spark, data_dir, **options).column_plan
    )


def duplicate_foreign_keys(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Find columns with multiple foreign keys, whether they reference the same parent or different ones."""
    return audits.repeated_links(
        StagingMetadata(spark, data_dir, **options).foreign_keys
    )


def multi_link_table_pairs(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Find child-parent table pairs related by multiple single-column foreign keys."""
    return audits.find_repeated_parent_references(
        StagingMetadata(spark, data_dir, **options).foreign_keys
    )


def primary_key_gaps(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """List the staged tables that have no usable primary key, with the reason."""
    return _find_key_gaps(StagingMetadata(spark, data_dir, **options))


def foreign_key_resolution_audit(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Classify each declared foreign key as resolved directly, redirected through an index, or unresolved."""
    metadata = StagingMetadata(spark, data_dir, **options)
    table_names = (
        "declared_key_columns",
        "indexed_references",
        "table_map",
        "foreign_keys",
        "direct_foreign_keys",
    )
    return audits.audit_foreign_key_resolution(
        metadata.inputs.read("src_constraints"), *metadata.tables(*table_names)
    )


def foreign_key_naming_audit(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Compare each single-column foreign key's name with the parent key name and the standard name."""
    metadata = StagingMetadata(spark, data_dir, **options)
    return audits.audit_foreign_key_naming(metadata.foreign_keys, metadata.table_map)


def id_column_audit(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Report which ID-like columns match a known table key and which are not covered by a declared key."""
    metadata = StagingMetadata(spark, data_dir, **options)
    return audits.audit_id_columns(
        metadata.classified_columns, metadata.table_keys, metadata.primary_key_columns
    )


def bitmask_link_review(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """List all foreign keys of tables with a bitmask foreign key, and whether each has a staged column."""
    metadata = StagingMetadata(spark, data_dir, **options)
    return audits.audit_bitmask_foreign_keys(
        *metadata.tables("foreign_keys", "column_plan")
    )


def collapsed_link_review(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """List each surrogate foreign key with its component columns, distinguishing renamed from swapped columns."""
    return audits.audit_collapsed_foreign_keys(
        StagingMetadata(spark, data_dir, **options).foreign_keys
    )


def link_resolution_differences(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Find foreign key columns that ``foreign_keys`` and ``secondary_keys`` resolve to different parents."""
    metadata = StagingMetadata(spark, data_dir, **options)
    return audits.find_resolution_differences(
        *metadata.tables("foreign_keys", "secondary_keys")
    )


def date_cast_review(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """List the timestamp columns that are staged as dates, with their profiling results."""
    return audits.audit_date_casts(
        *StagingMetadata(spark, data_dir, **options).tables(
            "column_plan", "timestamp_profile"
        )
    )


def column_rename_review(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """List each distinct column rename and how often it applies."""
    return audits.summarize_column_renames(
        StagingMetadata(spark, data_dir, **options).column_plan
    )


def key_totals(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Return control totals for the resolved keys: tables by key column count, key columns and foreign key rows."""
    metadata = StagingMetadata(spark, data_dir, **options)
    return audits.count_keys(
        *metadata.tables(
            "primary_key_columns", "foreign_keys", "collapsed_foreign_keys"
        )
    )


def _find_key_gaps(metadata: StagingMetadata) -> DataFrame:
    return audits.find_primary_key_issues(
        *metadata.tables("table_map", "declared_key_columns", "primary_key_columns")
    )
