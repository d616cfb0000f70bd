"""Jobs that build curated tables from the loader's append-only data and audit the loads."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.errors import CheckFailedError
from stageloom.operators import versions
from stageloom.operators.frames import union_by_table
from stageloom.operators.key_tests import compute_key_statistics, with_orphan_flag
from stageloom.operators.skew import find_hot_keys, salted_join
from stageloom.operators.versions import LOAD_ID, LOAD_TIME
from stageloom.plans.layouts import APPLICATIONS, EVENTS, JOBS, REPLICATED_TABLES, USERS
from stageloom.runtime import run_concurrently
from stageloom.sources.current_state import CurrentStateTable
from stageloom.sources.inputs import Inputs
from stageloom.sources.load_archive import LoadArchive
from stageloom.sources.store import TableStore

logger = logging.getLogger(__name__)

VALIDATED_EVENTS = f"validated/{EVENTS.view_name}"
PUBLISHED_EVENTS = f"published/{EVENTS.view_name}"
QUARANTINED_EVENTS = f"quarantine/{EVENTS.view_name}"
ARCHIVED_EVENTS = f"archive/{EVENTS.view_name}"
CURRENT_USERS = f"current/{USERS.view_name}"
CURRENT_APPLICATIONS = f"current/{APPLICATIONS.view_name}"
JOB_HISTORY = f"history/{JOBS.view_name}"

BACKFILL_BEFORE = date(2025, 4, 1)
"""Loads before this date form the backfill, which is written first as a separate batch."""

_REJECTION_REASON_EXPR = """CASE
    WHEN _dlt_load_id_num IS NULL THEN 'bad_load_id'
    WHEN _row_iteration_num IS NULL THEN 'bad_version'
    WHEN (job_id IS NULL) <> (user_id IS NULL) THEN 'partial_key'
    WHEN job_id IS NOT NULL AND job_application_id IS NULL THEN 'key_out_of_range'
    WHEN is_orphan THEN 'orphan'
END"""


def publish_events_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish valid staged events, quarantine the rest, and return the quarantined rows with a rejection reason.

    Both outputs are written in a single pass. They replace the previous outputs only if their row counts add up
    to the input row count.
    """
    inputs = Inputs(spark, data_dir)
    staged_df = EVENTS.staged(inputs)
    application_keys_df = inputs.read(APPLICATIONS.input_name).select(*APPLICATIONS.key)
    flagged_df = with_orphan_flag(
        staged_df, APPLICATIONS.key, application_keys_df, "is_orphan"
    )
    validated_df = flagged_df.withColumn("reason", F.expr(_REJECTION_REASON_EXPR)).drop(
        "is_orphan"
    )

    def check_row_counts(published_df: DataFrame, quarantined_df: DataFrame) -> None:
        expected_count = staged_df.count()
        actual_count = published_df.count() + quarantined_df.count()
        if actual_count != expected_count:
            raise CheckFailedError(
                f"{actual_count} events were published or quarantined, but {expected_count} were staged"
            )

    store = TableStore(spark, out_dir)
    store.replace_split(
        VALIDATED_EVENTS,
        PUBLISHED_EVENTS,
        QUARANTINED_EVENTS,
        validated_df,
        "reason",
        check_row_counts,
    )
    return store.read(QUARANTINED_EVENTS).select(
        *EVENTS.key, *APPLICATIONS.key, LOAD_ID, "reason"
    )


def upsert_staged_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_before: date = BACKFILL_BEFORE,
) -> DataFrame:
    """Upsert the backfill and then the later loads into a table holding the latest row per user.

    Merged loads are recorded, so restarts and later runs read only new loads. Each batch is stored alongside the
    base table, which is compacted only after enough batches have accumulated.
    """
    inputs = Inputs(spark, data_dir)
    staged_df = USERS.staged(inputs)
    state_table = CurrentStateTable(
        TableStore(spark, out_dir), CURRENT_USERS, USERS.key, USERS.precedence
    )
    if not state_table.store.exists(state_table.ledger_name):
        state_table.merge_new_loads(staged_df.filter(_loaded_before(backfill_before)))
    state_table.merge_new_loads(staged_df)
    return state_table.read()


def current_job_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate applications to the latest staged row per key, and write them if their surrogate keys are unique."""

    def check_unique_surrogate_keys(written_df: DataFrame) -> None:
        duplicate_key_count = (
            compute_key_statistics(written_df, ["job_application_id"])
            .first()
            .repeated_keys
        )
        if duplicate_key_count:
            raise CheckFailedError(
                f"{duplicate_key_count} surrogates stand for more than one application"
            )

    latest_df = APPLICATIONS.current(Inputs(spark, data_dir))
    return TableStore(spark, out_dir).replace(
        CURRENT_APPLICATIONS, latest_df, check=check_unique_surrogate_keys
    )


def incremental_stage_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_before: date = BACKFILL_BEFORE,
) -> DataFrame:
    """Append new event loads to the archive, partitioned by load date, and return the ledger.

    For a new archive, the backfill is appended first in a separate run. Runs then repeat until one finds no new
    rows, so loads that arrive in the meantime are picked up. Existing rows are never modified: if a load has grown
    since it was archived, only its missing rows are appended.
    """

    def read_staged_events() -> DataFrame:
        return EVENTS.staged(Inputs(spark, data_dir))

    archive = event_archive(TableStore(spark, out_dir))
    if archive.run_count() == 0:
        archive.append_new_loads(
            read_staged_events().filter(_loaded_before(backfill_before))
        )
    while row_count := archive.append_new_loads(read_staged_events()):
        logger.info("run %d appended %d rows", archive.run_count(), row_count)
    return archive.ledger()


def event_archive(store: TableStore) -> LoadArchive:
    """Return the archive maintained by :func:`incremental_stage_events`."""
    metrics = {
        "event_count": F.count_distinct(*EVENTS.key),
        "oldest_occurred_date": F.min("occurred_date"),
    }
    return LoadArchive(store, ARCHIVED_EVENTS, metrics)


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load time, row count, key count and version range for each load of each raw table."""
    inputs = Inputs(spark, data_dir)
    inputs.require(table.input_name for table in REPLICATED_TABLES)
    load_summaries = {
        table.name: versions.summarise_loads(
            table.staged(inputs), table.key, table.version
        )
        for table in REPLICATED_TABLES
    }
    return union_by_table(load_summaries)


def load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, updated, resent and late-arriving applications in each load."""
    return versions.count_changes(
        APPLICATIONS.staged(Inputs(spark, data_dir)),
        APPLICATIONS.key,
        APPLICATIONS.version,
    )


def job_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild and store each job posting's change history from its row versions, regardless of arrival order."""
    tracked_columns = ["title", "salary_to", "live_until", "paid"]
    history_df = versions.build_version_history(
        JOBS.staged(Inputs(spark, data_dir)), JOBS.key, JOBS.version, tracked_columns
    )
    return TableStore(spark, out_dir).replace(JOB_HISTORY, history_df)


def events_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current event to its current application, job posting and user, salting hot keys to handle skew."""
    inputs = Inputs(spark, data_dir)
    inputs.require(table.input_name for table in REPLICATED_TABLES)
    join_keys = "job_application_id", "job_id", "user_id"
    steps = (
        lambda: find_hot_keys(
            EVENTS.staged(inputs), *([join_key] for join_key in join_keys)
        ),
        lambda: EVENTS.current(inputs, *join_keys, "occurred_date", "event_type"),
        lambda: APPLICATIONS.current(
            inputs, "job_application_id", "status", "applied_date"
        ).drop(*APPLICATIONS.key),
        lambda: JOBS.current(inputs, "title", "recruiter_user_id"),
        lambda: USERS.current(inputs, "contact_channel_id"),
    )
    hot_keys_per_join, events_df, *parent_dfs = run_concurrently(
        spark, lambda step: step(), steps
    )
    parents = dict(zip(join_keys, parent_dfs, strict=True))
    for (join_key, parent_df), hot_keys in zip(
        parents.items(), hot_keys_per_join, strict=True
    ):
        events_df = salted_join(events_df, parent_df, [join_key], hot_keys, EVENTS.key)
    parent_columns = (
        name
        for join_key, parent_df in parents.items()
        for name in parent_df.columns
        if name != join_key
    )
    return events_df.select(
        *EVENTS.key,
        "job_application_id",
        "job_id",
        "occurred_date",
        "event_type",
        *parent_columns,
    )


def _loaded_before(cutoff_date: date) -> Column:
    return F.col(LOAD_TIME).cast("date") < F.lit(cutoff_date.isoformat()).cast("date")
