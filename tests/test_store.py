"""Tests for TableStore and the table abstractions built on it."""

from types import SimpleNamespace

import pytest

from stageloom.errors import (
    CheckFailedError,
    ConcurrentWriteError,
    MissingInputError,
    StagingError,
)
from stageloom.runtime import materialize, new_scratch_path
from stageloom.sources.current_state import CurrentStateTable
from stageloom.sources.load_archive import LoadArchive
from stageloom.sources.store import TableStore
from tests.support import as_multiset, collect_dict


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, store):
    original_df = store.replace("numbers", spark.range(3))
    original_locations = store.locations("numbers")
    store.replace("numbers", original_df.filter("id > 0"))
    assert store.unused_locations("numbers") == original_locations
    assert (original_df.count(), store.read("numbers").count()) == (3, 2)


def test_failed_check_prevents_commit(spark, store):
    def fail_check(df):
        raise CheckFailedError(f"{df.count()} rows")

    with pytest.raises(CheckFailedError, match="5 rows"):
        store.replace("numbers", spark.range(5), check=fail_check)
    with pytest.raises(MissingInputError):
        store.read("numbers")


def test_write_conflict_fails_second_commit_and_preserves_first(spark, store):
    store.append("numbers", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        store.append(
            "numbers",
            spark.range(10),
            check=lambda _: store.append("numbers", spark.range(100)),
        )
    assert store.read("numbers").count() == 101


def test_append_absent_uses_null_safe_key_comparison(spark, store):
    store.append_absent("keys", spark.sql("VALUES (1), (NULL)"), ["col1"])
    store.append_absent("keys", spark.sql("VALUES (1), (2), (NULL)"), ["col1"])
    assert as_multiset(store.read("keys")) == {(1,): 1, (2,): 1, (None,): 1}


def test_pending_batches_are_merged_on_read_and_compacted(spark, store):
    state = CurrentStateTable(store, "state", ["key"], ["version"], max_pending=2)
    expected, location_counts = {}, []
    for key, version in [(1, 5), (1, 3), (2, 1), (1, 7), (2, 0)]:
        state.merge(spark.sql(f"SELECT {key} AS key, {version} AS version"))
        expected[key] = max(version, expected.get(key, 0))
        assert collect_dict(state.read(), "key", "version") == expected
        location_counts.append(len(store.locations("state")))
    assert location_counts == [1, 2, 3, 1, 2]


def test_load_is_merged_again_when_row_count_increases(spark, store):
    state = CurrentStateTable(store, "state", ["id"], [])
    for row_count in (2, 2, 3):
        state.merge_new_loads(
            spark.range(row_count).selectExpr("id", "'manual' AS _dlt_load_id")
        )
    assert state.read().count() == 3
    assert collect_dict(store.read(state.ledger_name), "batch_number", "load_rows") == {
        1: 2,
        2: 3,
    }


def test_large_load_is_written_by_multiple_tasks(spark, store):
    df = spark.range(1000).selectExpr(
        "id", "'1' AS _dlt_load_id", "TIMESTAMP_NTZ '2025-01-01' AS _dlt_load_id_at"
    )
    archive = LoadArchive(store, "archive", {}, rows_per_file=100)
    assert archive.append_new_loads(df) == 1000
    assert archive.rows().count() == 1000
    assert len(archive.rows().inputFiles()) > 3


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    yarn_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, _jsc=spark._jsc
    )
    with pytest.raises(StagingError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(
                sparkContext=yarn_context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
            )
        )
