"""Job tests on small synthetic raw datasets with hand-computed expected results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stageloom.operators.key_tests import Key, Reference
from tests.datasets import (
    JANUARY_LOAD,
    MAY_LOAD,
    MIDNIGHT,
    DST_GAP_TIMESTAMP,
    core_database,
    version,
)
from tests.support import Dataset, collect_sorted

BASE = 10**12
STREAMED_TABLES = ("raw_jobs", "raw_job_applications", "raw_application_event_fact")


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    db = core_database()
    may_load = {"_dlt_load_id": MAY_LOAD}
    invalid_load = {"_dlt_load_id": "x"}

    for row_version in (1, 2, 2):
        db.add(
            "raw_users",
            user_id=1,
            contact_channel_bw=row_version,
            row_iteration=version(row_version),
        )
    db.add(
        "raw_users",
        user_id=2,
        created_user_id=9,
        contact_channel_bw=4,
        row_iteration=version(1),
    )
    db.add(
        "raw_users",
        user_id=2,
        created_user_id=9,
        contact_channel_bw=3,
        row_iteration=version(1),
        **may_load,
    )
    db.add(
        "raw_users",
        user_id=3,
        created_user_id=1,
        date_of_birth=DST_GAP_TIMESTAMP,
        **invalid_load,
    )

    for suffix, title in (("z", "A wins"), ("y", "Z loses")):
        db.add(
            "raw_jobs",
            id=1,
            ecruiter_user_id=1,
            description="a" * 900 + suffix,
            title=title,
            time_stamp=version(1),
        )
    db.add("raw_jobs", id=2, ecruiter_user_id=7, title="new", time_stamp=version(2**63))
    db.add(
        "raw_jobs",
        id=2,
        ecruiter_user_id=1,
        title="old",
        time_stamp=version(5),
        **may_load,
    )

    def add_application(job_id, user_id, **values):
        db.add(
            "raw_job_applications",
            job_id=job_id,
            user_id=user_id,
            app_row_iteration=version(1),
            **values,
        )

    for note, status in (("b", "applied"), ("a", "withdrawn"), (None, "zero")):
        add_application(1, 1, cover_note=note, status=status, applied_on=MIDNIGHT)
    for score in (0.9, math.nan):
        add_application(2, 2, status="scored", match_score=score, **may_load)
    add_application(-1, 1, status="odd", applied_on=DST_GAP_TIMESTAMP)
    add_application(-2, 1, interview_date=MIDNIGHT)

    def add_event(event_id, job_id, user_id, **values):
        keys = {"id": event_id, "job_id": job_id, "user_id": user_id}
        db.add("raw_application_event_fact", **keys, row_iteration=version(1), **values)

    add_event(1, 1, 1, detail="b", event_type="opened")
    add_event(1, 1, 1, detail="a", event_type="viewed")
    for load in ({}, may_load):
        add_event(
            2,
            2,
            2,
            event_type="sent",
            created_user_id=1,
            occurred_at=DST_GAP_TIMESTAMP,
            **load,
        )
        add_event(3, 1, 2)
    add_event(4, 1, 2, created_user_id=8, **may_load)
    add_event(5, 7, 3, **invalid_load)
    add_event(6, None, 1)
    add_event(7, -1, 1)
    return Dataset(
        spark,
        db.write(tmp_path_factory.mktemp("worked")),
        tmp_path_factory.mktemp("out"),
    )


def test_events_join_current_parents_with_long_text_tiebreaker(worked):
    assert collect_sorted(worked.run("events_with_parents")) == [
        (1, BASE + 1, 1, None, "opened", "applied", MIDNIGHT.date(), "A wins", 1, 2),
        (
            2,
            2 * BASE + 2,
            2,
            DST_GAP_TIMESTAMP.date(),
            "sent",
            "scored",
            None,
            "new",
            7,
            3,
        ),
        (3, 2 * BASE + 1, 1, None, None, None, None, "A wins", 1, 3),
        (4, 2 * BASE + 1, 1, None, None, None, None, "A wins", 1, 3),
        (5, 3 * BASE + 7, 7, None, None, None, None, None, None, None),
        (6, None, None, None, None, None, None, None, None, 2),
        (7, None, -1, None, None, None, None, None, None, 2),
    ]


def test_version_history_breaks_ties_by_description(worked):
    history = worked.run("job_version_history").select(
        "job_id", "version_rank", "is_current", "deliveries", "title"
    )
    assert collect_sorted(history) == [
        (1, 1, True, 2, "A wins"),
        (2, 1, False, 1, "old"),
        (2, 2, True, 1, "new"),
    ]


def test_current_applications_keep_whole_rows_and_allow_null_surrogate_keys(worked):
    select_exprs = (
        "job_id",
        "user_id",
        "job_application_id",
        "cover_note",
        "status",
        "isnan(match_score)",
    )
    assert collect_sorted(
        worked.run("current_job_applications").selectExpr(*select_exprs)
    ) == [
        (-2, 1, None, None, None, False),
        (-1, 1, None, None, "odd", False),
        (1, 1, BASE + 1, "b", "applied", False),
        (2, 2, 2 * BASE + 2, None, "scored", True),
    ]


def test_foreign_key_checks_skip_nulls_and_do_not_fan_out_on_parent_versions(worked):
    assert collect_sorted(
        worked.run("foreign_key_tests").drop("constraint_schema")
    ) == [
        ("FK_Actor", "APPLICATION_EVENT_FACT", "USERS", 10, 7, 1, 1, False),
        ("FK_Advert", "JOB_APPLICATIONS", "JOBS", 7, 0, 2, 2, False),
        ("FK_Applicant", "JOB_APPLICATIONS", "USERS", 7, 0, 0, 0, True),
        (
            "FK_Application",
            "APPLICATION_EVENT_FACT",
            "JOB_APPLICATIONS",
            10,
            1,
            4,
            2,
            False,
        ),
        ("FK_Inviter", "USERS", "USERS", 6, 3, 2, 1, False),
        ("FK_Recruiter", "JOBS", "USERS", 4, 0, 1, 1, False),
    ]


def test_composite_key_can_be_orphaned_when_both_parts_exist(worked):
    assert collect_sorted(worked.run("two_key_orphans")) == [
        (1, 2, 3, 2, True, True),
        (7, 3, 1, 1, False, True),
    ]


def test_version_conflicts_ignore_redeliveries(worked):
    first_version = "0000000000000001"
    assert collect_sorted(worked.run("version_conflicts")) == [
        ("APPLICATION_EVENT_FACT", "1", first_version, 2, 2),
        ("JOBS", "1", first_version, 2, 2),
        ("JOB_APPLICATIONS", "1,1", first_version, 3, 3),
        ("JOB_APPLICATIONS", "2,2", first_version, 2, 2),
        ("USERS", "2", first_version, 2, 2),
    ]


def test_duplicate_rows_are_counted_only_within_a_load(worked):
    assert collect_sorted(
        worked.run("repeated_row_report").filter("startswith(table_name, 'raw_')")
    ) == [
        ("raw_application_event_fact", 10, 9, 1, 2),
        ("raw_job_applications", 7, 7, 0, 1),
        ("raw_jobs", 4, 4, 0, 1),
        ("raw_users", 6, 5, 1, 2),
    ]


def test_lossy_cast_report_counts_only_non_null_inputs(worked):
    assert collect_sorted(
        worked.run("lossy_cast_report").filter("lost_values > 0")
    ) == [
        ("APPLICATION_EVENT_FACT", "_dlt_load_id_num", 10, 1),
        ("APPLICATION_EVENT_FACT", "job_application_id", 9, 1),
        ("JOB_APPLICATIONS", "job_application_id", 7, 2),
        ("USERS", "_dlt_load_id_num", 6, 1),
        ("USERS", "birth_date", 1, 1),
    ]


def test_load_ledger_includes_invalid_load_ids_and_unsigned_versions(worked):
    january_ts = datetime(2025, 1, 4, 14, 13, 20, 500_000)
    may_ts = datetime(2025, 5, 11, 21, 46, 40)
    assert collect_sorted(
        worked.run("load_ledger").filter("table_name IN ('USERS', 'JOBS')")
    ) == [
        ("JOBS", JANUARY_LOAD, january_ts, 3, 2, 1, 2**63),
        ("JOBS", MAY_LOAD, may_ts, 1, 1, 5, 5),
        ("USERS", JANUARY_LOAD, january_ts, 4, 2, 1, 2),
        ("USERS", MAY_LOAD, may_ts, 1, 1, 1, 1),
        ("USERS", "x", None, 1, 1, None, None),
    ]


EXPECTED_STREAM_RESULTS = {
    "stream_stage_events": (
        ["application_event_id"],
        [(n,) for n in (1, 1, 2, 2, 3, 3, 4, 5, 6, 7)],
    ),
    "stream_drop_redeliveries": (
        ["application_event_id"],
        [(n,) for n in (1, 1, 2, 3, 4, 5, 6, 7)],
    ),
    "stream_upsert_jobs": (["job_id", "title"], [(1, "A wins"), (2, "new")]),
    "stream_timestamp_profile": (
        ["*"],
        [
            ("APPLIED_ON", 4, 3, 1, False),
            ("AVAILABLE_FROM", 0, 0, 0, True),
            ("INTERVIEW_DATE", 1, 1, 0, True),
        ],
    ),
    "stream_pending_references": (
        ["*"],
        [
            (1, 2, "missing", Decimal(JANUARY_LOAD), None),
            (2, 2, "late_parent", Decimal(JANUARY_LOAD), int(MAY_LOAD)),
        ],
    ),
}


@pytest.mark.parametrize("job", EXPECTED_STREAM_RESULTS)
def test_stream_starts_on_empty_directory_and_processes_first_files(
    worked, tmp_path, job
):
    landing = Dataset(worked.spark, tmp_path / "in", tmp_path / "out")
    table_dirs = [landing.data_dir / f"{name}.parquet" for name in STREAMED_TABLES]
    for table_dir in table_dirs:
        table_dir.mkdir(parents=True)
    assert landing.run(job).count() == (3 if job == "stream_timestamp_profile" else 0)
    for table_dir in table_dirs:
        (table_dir / "load.parquet").write_bytes(
            (worked.data_dir / table_dir.name).read_bytes()
        )
    columns, expected = EXPECTED_STREAM_RESULTS[job]
    assert collect_sorted(landing.run(job).select(*columns)) == expected


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("plain")
    evening_ts = datetime(2025, 3, 9, 23, 30)
    tables = {
        "orders": {"o_orderkey": [1, 1, 2]},
        "lineitem": {
            "l_orderkey": [1, 1, 3, 3, None],
            "l_linenumber": [4, 4, 1, 2, 1],
            "l_shipdate": [evening_ts] * 5,
        },
        "events": {
            "event_type": ["click"],
            "ts": [evening_ts],
            "user_id": [6],
            "event_id": [5],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return Dataset(spark, data_dir, data_dir)


def test_declared_key_checks_count_every_violating_row(plain):
    keys = [
        Key("orders", ("o_orderkey",)),
        Key("lineitem", ("l_orderkey", "l_linenumber")),
    ]
    references = [Reference(Key("lineitem", ("l_orderkey",)), keys[0])]
    assert collect_sorted(
        plain.run("declared_key_tests", keys=keys, references=references)
    ) == [
        ("lineitem", "foreign", "l_orderkey", 5, 1, 2, 2),
        ("lineitem", "primary", "l_orderkey,l_linenumber", 5, 1, 3, 2),
        ("orders", "primary", "o_orderkey", 3, 0, 2, 2),
    ]


def test_staging_plain_tables_adds_surrogate_key_and_derived_date(plain):
    expected_date = date(2025, 3, 9)
    expected_line_item = {
        "line_item_id": 4 * BASE + 1,
        "order_id": 1,
        "ship_date": expected_date,
        "line_number": 4,
    }
    assert list(plain.run("stage_line_items").first().asDict().items()) == list(
        expected_line_item.items()
    )
    events = plain.run("stage_tracking_events")
    assert events.columns == [
        "event_id",
        "customer_id",
        "occurred_at",
        "occurred_date",
        "event_type",
    ]
    assert collect_sorted(events) == [
        (5, 6, datetime(2025, 3, 9, 23, 30), expected_date, "click")
    ]
