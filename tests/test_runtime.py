"""Tests that scratch scopes clean up their own intermediate files and leave other data intact."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from stageloom.runtime import run_concurrently, materialize, scratch_scope
from stageloom.sources.store import TableStore


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_scope_deletes_own_intermediate_results_and_keeps_stored_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialize(unscoped_df)
        with scratch_scope(spark):
            thread_dirs = run_concurrently(
                spark, lambda _: get_input_folder(materialize(scoped_df)), range(2)
            )
            assert all(scratch_dir.exists() for scratch_dir in thread_dirs)
        assert not any(scratch_dir.exists() for scratch_dir in thread_dirs)
        stored_df = TableStore(spark).replace("numbers", scoped_df)
    assert not get_input_folder(scoped_df).exists()
    assert unscoped_df.count() == stored_df.count() == 3


def test_scratch_scope_cleans_up_on_exception(spark):
    with pytest.raises(RuntimeError, match="stopped"), scratch_scope(spark):
        scratch_dir = get_input_folder(materialize(spark.range(3)))
        raise RuntimeError("stopped")
    assert not scratch_dir.exists()
