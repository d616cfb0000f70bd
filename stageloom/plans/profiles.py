"""Jobs that compute exact or approximate profiles of the raw data."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from stageloom.operators import containment, estimates, profiling
from stageloom.operators.frames import union_by_table
from stageloom.operators.profiling import profile_tables
from stageloom.operators.staging import count_lossy_conversions
from stageloom.operators.versions import LOAD_TIME
from stageloom.plans.layouts import APPLICATIONS, EVENTS, JOBS, REPLICATED_TABLES, USERS
from stageloom.plans.metadata import Options, StagingMetadata
from stageloom.sources.inputs import Inputs
from stageloom.sources.source_database import STANDARD_VIEWS

_SINGLE_COLUMN_KEYS = (USERS.raw_key, JOBS.raw_key, EVENTS.raw_key)
_JOIN_COLUMNS = (
    (APPLICATIONS, ("job_id", "user_id")),
    (EVENTS, ("job_id", "user_id", "created_user_id")),
)


def timestamp_profile(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Identify date-only timestamp columns, and store the profile with the time of analysis."""
    return StagingMetadata(spark, data_dir, **options).stored("timestamp_profile")


def date_only_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the load at which each timestamp column stopped being date-only."""
    return profiling.find_date_only_drift(Inputs(spark, data_dir).raw_tables())


def sampled_date_only_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen timestamp columns on a sample, so that only date-only candidates need a full profile."""
    return profile_tables(
        Inputs(spark, data_dir).raw_tables(), estimates.screen_timestamps
    )


def column_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, distinct values and length."""
    return profiling.profile_columns(Inputs(spark, data_dir).raw_tables())


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column, to distinguish keys from lookup codes."""
    return profile_tables(
        Inputs(spark, data_dir).raw_tables(), estimates.estimate_cardinality
    )


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the source extracts and the raw tables."""
    inputs = Inputs(spark, data_dir)
    return profile_tables(
        inputs.all_as_stored([*STANDARD_VIEWS, *inputs.raw_names]),
        profiling.count_repeated_rows,
    )


def lossy_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lossy casts: timestamps truncated to dates, and load ids, versions or surrogate keys that become null."""
    tables = Inputs(spark, data_dir).raw_tables()
    return union_by_table(
        {
            t.name: count_lossy_conversions(tables[t.name], t.layout)
            for t in REPLICATED_TABLES
        }
    )


def reference_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the containment of each id column in each key, to discover undeclared foreign keys."""
    tables = Inputs(spark, data_dir).raw_tables()
    return containment.measure_containment(
        tables, containment.find_id_columns(tables), _SINGLE_COLUMN_KEYS
    )


def approx_reference_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the containment of each id column in each key, without shuffling the columns."""
    tables = Inputs(spark, data_dir).raw_tables()
    return containment.estimate_containment(
        tables, containment.find_id_columns(tables), _SINGLE_COLUMN_KEYS
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find foreign key values whose estimated relative frequency reaches ``share`` and would skew a join."""
    inputs = Inputs(spark, data_dir)
    hot_keys = {
        table.name: estimates.estimate_hot_keys(
            inputs.read(table.input_name), columns, share
        )
        for table, columns in _JOIN_COLUMNS
    }
    return union_by_table(hot_keys)


def approx_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ingestion lag of events, in seconds, for each load date."""
    return estimates.estimate_lag(
        EVENTS.staged(Inputs(spark, data_dir)), "occurred_at", LOAD_TIME
    )
