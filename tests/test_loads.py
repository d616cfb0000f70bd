"""Tests for upserts, version history, quarantine and incremental loads."""

from decimal import Decimal

from stageloom.equivalent_sql import equivalent_sql
from stageloom.plans import loads
from tests.datasets import FEBRUARY_LOAD, JANUARY_LOAD, MAY_LOAD
from tests.support import (
    as_multiset,
    collect_dict,
    stopped_before_commit,
    collect_distinct,
)


def test_upsert_resumes_and_ignores_late_arriving_stale_versions(awkward):
    with stopped_before_commit(loads.CURRENT_USERS, after=1):
        awkward.run("upsert_staged_users")
    assert collect_distinct(awkward.store.read(loads.CURRENT_USERS), "user_id") == {
        (1,),
        (3,),
        (4,),
        (5,),
    }

    emails = collect_dict(awkward.run("upsert_staged_users"), "user_id", "email")
    # User 1's latest version has no email. User 2's rows tie on version and load, so the higher inviter ID is kept.
    assert emails == {1: None, 2: "a", 3: None, 4: None, 5: None}
    batch_paths = awkward.store.locations(loads.CURRENT_USERS)
    assert [awkward.spark.read.parquet(path).count() for path in batch_paths] == [4, 2]
    awkward.run("upsert_staged_users")
    assert awkward.store.locations(loads.CURRENT_USERS) == batch_paths
    batch_by_load = collect_dict(
        awkward.store.read(f"{loads.CURRENT_USERS}_ledger"),
        "_dlt_load_id",
        "batch_number",
    )
    assert batch_by_load == {JANUARY_LOAD: 1, MAY_LOAD: 2, "manual": 2, "": 2}


def test_staged_events_are_split_into_published_and_quarantined(awkward):
    awkward.run("publish_events_with_quarantine")
    rejected_df = awkward.run("publish_events_with_quarantine")
    assert as_multiset(rejected_df.select("application_event_id", "reason")) == {
        (3, "partial_key"): 1,
        (4, "key_out_of_range"): 1,
        (5, "orphan"): 2,
        (7, "bad_load_id"): 1,
        (8, "bad_version"): 1,
    }
    published_df, quarantined_df = map(
        awkward.store.read, (loads.PUBLISHED_EVENTS, loads.QUARANTINED_EVENTS)
    )
    assert as_multiset(published_df) + as_multiset(
        quarantined_df.drop("reason")
    ) == as_multiset(awkward.run("stage_application_events"))
    assert not any("/published/" in path for path in quarantined_df.inputFiles())
    assert len(awkward.store.unused_locations(loads.VALIDATED_EVENTS)) == 1


def test_incremental_staging_is_idempotent_after_interrupted_commits(awkward):
    with stopped_before_commit(f"{loads.ARCHIVED_EVENTS}_ledger"):
        awkward.run("incremental_stage_events")
    with stopped_before_commit(loads.ARCHIVED_EVENTS):
        awkward.run("incremental_stage_events")
    expected = as_multiset(awkward.sql(equivalent_sql("incremental_stage_events")))
    assert as_multiset(awkward.run("incremental_stage_events")) == expected

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (awkward.out_dir / loads.ARCHIVED_EVENTS).rglob("*")
        }

    mtimes_before_rerun = get_file_mtimes()
    assert as_multiset(awkward.run("incremental_stage_events")) == expected
    assert get_file_mtimes() == mtimes_before_rerun
    assert any(path.name == "load_date=2025-01-04" for path in mtimes_before_rerun)
    archived_df = loads.event_archive(awkward.store).rows()
    assert as_multiset(archived_df.drop("load_date")) == as_multiset(
        awkward.run("stage_application_events")
    )


def test_history_is_ordered_by_version_not_arrival_time(awkward):
    history_df = awkward.run("job_version_history")
    assert collect_distinct(
        history_df,
        "version_rank",
        "title",
        "deliveries",
        "next_version_num",
        "is_current",
    ) == {
        (1, "edited", 2, 2, False),
        (2, "second", 1, 2**64 - 1, False),
        (3, "third", 1, None, True),
    }


def test_change_counts_compare_against_highest_previously_loaded_version(awkward):
    assert set(as_multiset(awkward.run("load_change_counts"))) == {
        (Decimal(JANUARY_LOAD), 5, 0, 0, 0),
        (Decimal(FEBRUARY_LOAD), 0, 0, 0, 1),
        (Decimal(MAY_LOAD), 0, 0, 1, 0),
    }


def test_date_only_drift_reports_first_load_with_time_component(awkward):
    drifted_df = awkward.run("date_only_drift").filter("drifted")
    assert set(as_multiset(drifted_df)) == {
        ("JOB_APPLICATIONS", "AVAILABLE_FROM", Decimal(MAY_LOAD), 2, 2, True)
    }


def test_surrogate_key_range_violations_report_collisions(awkward):
    assert collect_distinct(
        awkward.run("surrogate_range_violations"),
        "bad_part",
        "unchecked_key",
        "colliding_pairs",
    ) == {
        ("job_id", 10**12 + 1, 1),
        ("both", -(2**63) * 10**12 - 1, 0),
    }


def test_orphans_cascade_from_missing_keys_but_not_from_cycles(awkward):
    assert set(as_multiset(awkward.run("orphan_cascade"))) == {
        ("USERS", "2", 0),
        ("USERS", "3", 1),
        ("JOBS", "2", 2),
        ("JOB_APPLICATIONS", "2,1", 3),
        ("APPLICATION_EVENT_FACT", "6", 4),
        ("JOB_APPLICATIONS", "1000000000001,0", 0),
        ("JOB_APPLICATIONS", "-1,-9223372036854775808", 0),
        ("JOB_APPLICATIONS", "999999999999,999999999999", 0),
        ("APPLICATION_EVENT_FACT", "4", 1),
        ("APPLICATION_EVENT_FACT", "5", 0),
    }
