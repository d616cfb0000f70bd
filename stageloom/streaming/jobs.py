"""Structured Streaming jobs.

The loader can redeliver a row after an arbitrary delay, so these jobs do not use watermarks. Late rows are
never dropped, and results do not depend on how files are split into micro-batches.
"""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.functions.conversions import comparison_key, load_number
from stageloom.operators.frames import union_all
from stageloom.operators.profiling import profile_timestamps, timestamp_columns
from stageloom.operators.staging import stage
from stageloom.operators.versions import LOAD_ID
from stageloom.plans.layouts import APPLICATIONS, EVENTS, JOBS
from stageloom.sources.current_state import CurrentStateTable
from stageloom.streaming.runner import StreamOptions, StreamRunner

# Deduplication key for event deliveries. The load ID is deliberately excluded.
_DELIVERY_COLUMNS = [
    "application_event_id",
    "_row_iteration_num",
    "created_by_user_id",
    "job_id",
    "user_id",
    "occurred_at",
    "detail",
    "event_type",
    "duration_ms",
]


def stream_stage_events(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Stage event rows as their load files arrive, with exactly-once semantics."""
    runner = StreamRunner(spark, data_dir, f"streams/{EVENTS.view_name}", **options)
    return runner.append(stage(runner.read(EVENTS.input_name), EVENTS.layout))


def stream_upsert_jobs(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Upsert a stream of row versions into a table holding the latest record for each job posting."""
    runner = StreamRunner(spark, data_dir, f"current/{JOBS.view_name}", **options)
    state_table = CurrentStateTable(
        runner.store, runner.name, JOBS.key, JOBS.precedence
    )
    staged_df = stage(runner.read(JOBS.input_name), JOBS.layout)
    runner.for_each_batch(
        staged_df, "append", lambda batch_df, _: state_table.merge(batch_df)
    )
    return state_table.read()


def stream_timestamp_profile(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Incrementally profile application timestamps for date-only values, without rereading earlier loads.

    Counts are kept in the streaming state store, and each micro-batch overwrites the stored profile with them.
    """
    runner = StreamRunner(
        spark, data_dir, "streams/application_timestamp_profile", **options
    )
    applications_df = runner.inputs.read(APPLICATIONS.input_name)
    if not runner.store.exists(runner.name):
        runner.store.replace(runner.name, profile_timestamps(applications_df.limit(0)))
    profile_df = profile_timestamps(
        runner.read(APPLICATIONS.input_name, timestamp_columns(applications_df))
    )
    runner.for_each_batch(
        profile_df,
        "complete",
        lambda batch_df, _: runner.store.replace(runner.name, batch_df),
    )
    return runner.store.read(runner.name)


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Deduplicate event versions, regardless of how often or how late they are redelivered.

    The deduplication state stores hashes in place of long strings.
    """
    runner = StreamRunner(
        spark, data_dir, "streams/distinct_application_event", **options
    )
    events_df = stage(runner.read(EVENTS.input_name), EVENTS.layout).select(
        *_DELIVERY_COLUMNS
    )
    dedup_keys = {
        f"seen_{field.name}": comparison_key(field) for field in events_df.schema
    }
    return runner.append(
        events_df.withColumns(dedup_keys)
        .dropDuplicates(list(dedup_keys))
        .drop(*dedup_keys)
    )


def stream_pending_references(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Track late-arriving and missing applications that are referenced by events.

    The streaming state holds two load numbers per application. The stored row is upserted whenever either
    changes, so once a missing parent arrives it is either marked as late or dropped from the result.
    """
    runner = StreamRunner(spark, data_dir, "streams/pending_references", **options)
    key_columns = list(APPLICATIONS.key)
    tables_by_load_column = {
        "first_event_load": EVENTS,
        "first_parent_load": APPLICATIONS,
    }
    key_loads_df = union_all(
        runner.read(table.input_name, [*key_columns, LOAD_ID])
        .withColumn(column, load_number(F.col(LOAD_ID)))
        .dropna()
        for column, table in tables_by_load_column.items()
    )
    first_loads_df = key_loads_df.groupBy(*key_columns).agg(
        *(F.min(column).alias(column) for column in tables_by_load_column)
    )
    state_table = CurrentStateTable(
        runner.store, runner.name, key_columns, ["revision"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.merge(
            batch_df.withColumn("revision", F.lit(batch_id).cast("bigint"))
        )

    runner.for_each_batch(
        first_loads_df.dropna(subset="first_event_load"), "update", upsert_batch
    )
    status_sql = """CASE
        WHEN first_parent_load IS NULL THEN 'missing'
        WHEN first_parent_load > first_event_load THEN 'late_parent'
    END"""
    return (
        state_table.read()
        .selectExpr(*key_columns, f"{status_sql} AS status", *tables_by_load_column)
        .dropna(subset="status")
    )
