"""Tests for refreshes after synthetic raw rows are inserted, updated or deleted, and for multi-schema runs."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stageloom.errors import CheckFailedError
from stageloom.operators.differences import compare_rows
from stageloom.plans import loads
from tests.datasets import (
    JANUARY_LOAD,
    MAY_LOAD,
    MIDNIGHT,
    DST_GAP_TIMESTAMP,
    DatabaseBuilder,
    write_table,
)
from tests.support import (
    Dataset,
    as_multiset,
    collect_dict,
    collect_sorted,
    stopped_before_commit,
)

VISITS = "LIVEDB_DBO/stg_visit"


def write_visits(data_dir, file_name, rows):
    table = pa.Table.from_pylist(
        [dict(zip(("id", "seen_on", "_dlt_load_id"), row, strict=True)) for row in rows]
    )
    path = data_dir / "raw_visit.parquet" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path, compression="none")
    return path


@pytest.fixture
def visits(spark, tmp_path):
    db = DatabaseBuilder()
    for schema in ("dbo", "Old"):
        db.table(f"{schema}.Visit", "Id SeenOn:TIMESTAMP_TZ", "Id")
    db.link("dbo.Visit", "FK_Earlier", "Id", "Old.PK_Visit")
    return Dataset(spark, db.write(tmp_path / "in"), tmp_path / "out")


def test_compare_rows_accounts_for_duplicates_and_null_positions(spark):
    def create_df(*rows):
        return spark.sql(
            f"VALUES {', '.join(rows)} AS t(_dlt_load_id, a, b)"
        ).selectExpr("*", "map(0, a) AS row")

    target_df = create_df(
        "('same', 1, 1)", "('grown', 1, 1)", "('moved', 1, NULL)", "('gone', 1, 1)"
    )
    source_df = create_df(
        "('same', 1, 1)",
        *["('grown', 1, 1)"] * 3,
        "('moved', NULL, 1)",
        *["(NULL, 2, 2)"] * 2,
    )
    missing_df, missing_count, surplus_count = compare_rows(source_df, target_df)
    assert as_multiset(missing_df.drop("row")) == {
        ("grown", 1, 1): 2,
        ("moved", None, 1): 1,
        (None, 2, 2): 2,
    }
    assert (missing_count, surplus_count) == (5, 2)
    duplicates_diff = compare_rows(
        spark.range(25_003).selectExpr("1 AS a"), spark.range(2).selectExpr("1 AS a")
    )
    assert duplicates_diff.missing.count() == duplicates_diff.missing_count == 25_001


def test_refresh_appends_or_rebuilds_only_when_needed(visits):
    def refresh():
        (report,) = visits.run("refresh_staged_tables", namespace="refreshed").collect()
        stored_rows = as_multiset(visits.store.read(VISITS))
        assert (
            stored_rows
            == as_multiset(visits.spark.table("stg_visit"))
            == as_multiset(visits.spark.table("refreshed.stg_visit"))
        )
        return (
            report.action,
            report.rows_written,
            report.row_count,
            report.column_names.split(",_dlt")[0],
        )

    first_row = (1, MIDNIGHT, JANUARY_LOAD)
    date_columns = "visit_id,seen_date"
    timestamp_columns = "visit_id,seen_at,seen_date"
    write_visits(visits.data_dir, "a.parquet", [first_row, (2, None, "")])
    assert refresh() == ("created", 2, 2, date_columns)

    write_visits(
        visits.data_dir,
        "b.parquet",
        [first_row, (3, MIDNIGHT, ""), (4, MIDNIGHT, MAY_LOAD)],
    )
    with stopped_before_commit(VISITS):
        visits.run("refresh_staged_tables")
    assert visits.store.read(VISITS).count() == 2
    assert refresh() == ("appended", 3, 5, date_columns)
    assert refresh() == ("unchanged", 0, 5, date_columns)

    write_visits(visits.data_dir, "a.parquet", [(2, None, ""), first_row])
    assert refresh() == ("unchanged", 0, 5, date_columns)
    write_visits(visits.data_dir, "a.parquet", [(9, None, ""), first_row])
    assert refresh() == ("rebuilt", 5, 5, date_columns)
    write_visits(visits.data_dir, "c.parquet", [(5, DST_GAP_TIMESTAMP, MAY_LOAD)])
    assert refresh() == ("rebuilt", 6, 6, timestamp_columns)


def test_modified_file_of_same_size_is_reprofiled_and_restaged(visits):
    file_size = (
        write_visits(visits.data_dir, "a.parquet", [(1, MIDNIGHT, JANUARY_LOAD)])
        .stat()
        .st_size
    )
    assert visits.run("stage_all_tables").filter("column_name = 'seen_at'").isEmpty()
    assert (
        write_visits(
            visits.data_dir, "a.parquet", [(1, DST_GAP_TIMESTAMP, JANUARY_LOAD)]
        )
        .stat()
        .st_size
        == file_size
    )
    assert (
        visits.run("timestamp_profile")
        .filter("table_name = 'VISIT'")
        .first()
        .is_date_only
        is False
    )
    visits.run("stage_all_tables")
    assert visits.store.read(VISITS).first().seen_at == DST_GAP_TIMESTAMP.replace(
        tzinfo=None
    )


def test_same_table_name_in_two_schemas_does_not_collide(visits, tmp_path):
    write_visits(
        tmp_path / "live",
        "a.parquet",
        [(1, DST_GAP_TIMESTAMP, MAY_LOAD), (2, MIDNIGHT, MAY_LOAD)],
    )
    write_visits(tmp_path / "old", "a.parquet", [(1, MIDNIGHT, JANUARY_LOAD)] * 3)
    raw_dirs = {
        "LIVEDB_DBO": str(tmp_path / "live"),
        "LIVEDB_OLD": str(tmp_path / "old"),
    }
    assert collect_sorted(
        visits.run("stage_schemas", raw_dirs=raw_dirs).filter(
            "NOT startswith(column_name, '_')"
        )
    ) == [
        ("LIVEDB_DBO", "stg_visit", 1, "visit_id", "bigint", 2, 2, None),
        ("LIVEDB_DBO", "stg_visit", 2, "seen_at", "timestamp_ntz", 2, 2, 1),
        ("LIVEDB_DBO", "stg_visit", 3, "seen_date", "date", 2, 2, 1),
        ("LIVEDB_OLD", "stg_visit", 1, "visit_id", "bigint", 3, 3, None),
        ("LIVEDB_OLD", "stg_visit", 2, "seen_date", "date", 3, 3, 0),
    ]
    assert as_multiset(visits.spark.table("livedb_old_stg_visit")) == as_multiset(
        visits.store.read("LIVEDB_OLD/stg_visit")
    )
    assert as_multiset(visits.spark.table("stg_visit")) == as_multiset(
        visits.store.read(VISITS)
    )
    pk_results_df = visits.run("primary_key_tests", raw_dirs=raw_dirs)
    assert collect_dict(pk_results_df, "table_name", "passed") == {
        "VISIT": True,
        "LIVEDB_OLD.VISIT": False,
    }
    expected = ("dbo", "FK_Earlier", "VISIT", "LIVEDB_OLD.VISIT", 2, 0, 1, 1, False)
    assert collect_sorted(visits.run("foreign_key_tests", raw_dirs=raw_dirs)) == [
        expected
    ]


@pytest.fixture
def events(spark, tmp_path):
    return Dataset(spark, tmp_path / "in", tmp_path / "out")


def write_events(dataset, rows):
    name = "raw_application_event_fact"
    write_table(
        dataset.data_dir / f"{name}.parquet",
        name,
        ({"id": id_, "_dlt_load_id": load_id} for id_, load_id in rows),
    )


FIRST_BATCH = [(1, JANUARY_LOAD), (2, ""), (3, MAY_LOAD)]
SECOND_BATCH = [(1, JANUARY_LOAD), (4, JANUARY_LOAD), (5, ""), (6, "1.74e9")]


def test_late_arriving_rows_are_archived_for_valid_and_invalid_load_ids(events):
    write_events(events, FIRST_BATCH)
    events.run("incremental_stage_events")
    write_events(events, FIRST_BATCH + SECOND_BATCH)
    ledger_df = events.run("incremental_stage_events").select(
        "_dlt_load_id", "run_number", "row_count", "event_count"
    )
    assert collect_sorted(ledger_df) == [
        ("", 4, 2, 2),
        ("1.74e9", 4, 1, 1),
        (JANUARY_LOAD, 4, 3, 2),
        (MAY_LOAD, 2, 1, 1),
    ]
    archived_df = loads.event_archive(events.store).rows()
    assert as_multiset(archived_df.drop("load_date")) == as_multiset(
        events.run("stage_application_events")
    )


def test_single_file_stream_ingests_new_rows_and_fails_on_removed_rows(events):
    write_events(events, FIRST_BATCH)
    events.run("stream_stage_events")
    write_events(events, SECOND_BATCH + FIRST_BATCH)
    assert as_multiset(events.run("stream_stage_events")) == as_multiset(
        events.run("stage_application_events")
    )
    write_events(events, SECOND_BATCH)
    with pytest.raises(
        CheckFailedError,
        match="3 rows of raw_application_event_fact were changed or removed",
    ):
        events.run("stream_stage_events")
