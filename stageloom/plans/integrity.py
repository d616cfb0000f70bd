"""Jobs that validate key constraints and referential integrity against the table data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.operators import key_tests
from stageloom.operators.declared_keys import validate_declared_keys
from stageloom.operators.frames import (
    CHILD_TABLE,
    CONSTRAINT,
    PARENT_TABLE,
    TABLE,
    create_literal_df,
    union_all,
    union_by_table,
)
from stageloom.operators.key_tests import Key, Reference
from stageloom.operators.skew import find_hot_keys, salted_join
from stageloom.operators.versions import find_conflicting_versions
from stageloom.plans.layouts import (
    APPLICATIONS,
    EVENTS,
    JOBS,
    PLAIN_KEYS,
    PLAIN_REFERENCES,
    REPLICATED_REFERENCES,
    REPLICATED_TABLES,
    USERS,
)
from stageloom.plans.metadata import Options, StagingMetadata
from stageloom.runtime import materialize
from stageloom.sources.inputs import Inputs, RawTable

logger = logging.getLogger(__name__)

_PRIMARY_KEY_REPORT_SCHEMA = """table_name string, pk_column_names string, row_count bigint, null_key_rows bigint,
    distinct_keys bigint, repeated_keys bigint, largest_key_rows bigint, passed boolean"""
_FOREIGN_KEY_REPORT_SCHEMA = """constraint_schema string, constraint_name string, fk_table_name string,
    pk_table_name string, child_rows bigint, null_rows bigint, orphan_rows bigint, orphan_keys bigint,
    passed boolean"""


def primary_key_tests(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Check the resolved primary key of each table with raw data for nulls and duplicates.

    Tables outside ``conventions.raw_schema`` are reported as ``<schema>.<table>``.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    tables = metadata.raw_tables
    primary_keys = (
        metadata.primary_key_columns.filter(metadata.has_rows())
        .groupBy(F.struct(*TABLE), "pk_column_names")
        .agg(F.collect_list("column_name"))
    )
    empty_report = create_literal_df(spark, [], _PRIMARY_KEY_REPORT_SCHEMA)
    results = [
        key_tests.compute_key_statistics(tables[table].rows(), columns).select(
            F.lit(tables[table].label),
            F.lit(column_names),
            "row_count",
            "null_rows",
            "distinct_keys",
            "repeated_keys",
            "largest_key_rows",
            F.expr("null_rows = 0 AND repeated_keys = 0"),
        )
        for table, column_names, columns in primary_keys.collect()
        if _is_testable(tables[table], columns)
    ]
    return union_all(
        [result.toDF(*empty_report.columns) for result in results] or [empty_report]
    )


def foreign_key_tests(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Check each resolved foreign key between tables with raw data for orphans, including cross-schema keys."""
    metadata = StagingMetadata(spark, data_dir, **options)
    foreign_keys = (
        metadata.foreign_keys.filter(
            metadata.has_rows("fk_") & metadata.has_rows("pk_")
        )
        .groupBy(*CONSTRAINT, F.struct(*CHILD_TABLE), F.struct(*PARENT_TABLE))
        .agg(F.collect_list(F.struct("fk_column_name", "pk_column_name")))
    )
    empty_report = create_literal_df(spark, [], _FOREIGN_KEY_REPORT_SCHEMA)
    results = []
    for schema, name, *table_ids, column_pairs in foreign_keys.collect():
        child, parent = (metadata.raw_tables[table_id] for table_id in table_ids)
        child_columns, parent_columns = zip(*column_pairs, strict=True)
        if _is_testable(child, child_columns) and _is_testable(parent, parent_columns):
            stats = key_tests.compute_reference_statistics(
                child.rows(), child_columns, parent.rows(), parent_columns
            )
            name_columns = map(F.lit, (schema, name, child.label, parent.label))
            passed = F.expr("orphan_rows = 0")
            results.append(
                stats.select(
                    *name_columns,
                    "row_count",
                    "null_rows",
                    "orphan_rows",
                    "orphan_keys",
                    passed,
                )
            )
    return union_all(
        [result.toDF(*empty_report.columns) for result in results] or [empty_report]
    )


def declared_key_tests(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[Key] = PLAIN_KEYS,
    references: Sequence[Reference] = PLAIN_REFERENCES,
) -> DataFrame:
    """Validate manually declared keys and references for tables without a constraint catalog."""
    all_keys = [
        *keys,
        *(
            key
            for reference in references
            for key in (reference.child, reference.parent)
        ),
    ]
    tables = Inputs(spark, data_dir).all_as_stored({key.table for key in all_keys})
    return validate_declared_keys(tables, keys, references)


def two_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List application keys in events that match no application, and flag whether the job and user each exist."""
    inputs = Inputs(spark, data_dir)
    inputs.require(table.input_name for table in REPLICATED_TABLES)
    key_columns = list(APPLICATIONS.key)
    orphans = materialize(
        inputs.read(EVENTS.input_name)
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("event_rows"),
            F.count_distinct("id").alias("event_count"),
        )
        .join(
            inputs.read(APPLICATIONS.input_name).select(*key_columns).distinct(),
            key_columns,
            "left_anti",
        )
    )
    hot_keys = find_hot_keys(orphans, JOBS.key, USERS.key)
    for parent, parent_hot_keys, flag_column in zip(
        (JOBS, USERS), hot_keys, ("job_known", "user_known"), strict=True
    ):
        parent_keys = (
            inputs.read(parent.input_name)
            .select(*parent.raw_key.columns)
            .toDF(*parent.key)
            .distinct()
        )
        orphans = salted_join(
            orphans,
            materialize(parent_keys).withColumn(flag_column, F.lit(True)),
            parent.key,
            parent_hot_keys,
            key_columns,
        )
    return orphans.fillna(False).select(
        *key_columns, "event_rows", "event_count", "job_known", "user_known"
    )


def surrogate_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find application keys that are out of range for the surrogate key, and the collisions they would cause."""
    return key_tests.find_surrogate_violations(
        Inputs(spark, data_dir).read(APPLICATIONS.input_name), *APPLICATIONS.key
    )


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with the same key and row version but different values, which only a manual edit can cause."""
    tables = Inputs(spark, data_dir).raw_tables()
    conflicts = {
        table.name: find_conflicting_versions(
            tables[table.name], table.raw_key.columns, table.source_of(table.version)
        )
        for table in REPLICATED_TABLES
    }
    return union_by_table(conflicts)


def orphan_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all keys that must be excluded to preserve referential integrity in the published tables."""
    keys = [table.raw_key for table in REPLICATED_TABLES]
    return key_tests.find_transitive_orphan_keys(
        Inputs(spark, data_dir).raw_tables(), keys, REPLICATED_REFERENCES
    )


def _is_testable(table: RawTable, columns: Sequence[str]) -> bool:
    missing = {name.lower() for name in columns} - {
        name.lower() for name in table.rows().columns
    }
    if missing:
        logger.warning(
            "skipping a key of %s, whose rows lack %s",
            table.label,
            ", ".join(sorted(missing)),
        )
    return not missing
