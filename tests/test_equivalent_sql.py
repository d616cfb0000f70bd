"""Tests that each job exactly matches its equivalent SQL and handles empty tables."""

import pytest

from stageloom.equivalent_sql import equivalent_sql, get_statement_names
from stageloom.runtime import run_concurrently
from tests.support import JOBS, as_multiset

# Tables without catalog metadata exist only in the sample dataset.
PLAIN_TABLE_JOBS = {
    "catalog_scan",
    "declared_key_tests",
    "stage_orders",
    "stage_line_items",
    "stage_tracking_events",
}

# These jobs return a header, or one row per table, column or check, even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_cardinality": 52,
    "approx_reference_overlap": 32,
    "column_data_profile": 52,
    "date_only_drift": 11,
    "key_totals": 1,
    "lossy_cast_report": 15,
    "master_deploy_script": 1,
    "metadata_quality_gate": 7,
    "reference_discovery": 32,
    "repeated_row_report": 9,
    "sampled_date_only_screen": 11,
    "staging_metadata_build": 11,
    "stream_timestamp_profile": 3,
    "timestamp_profile": 11,
}


def check_against_sql(dataset, job):
    actual_df = dataset.run(job)
    expected = dataset.sql(equivalent_sql(job))
    assert actual_df.columns == expected.column_names
    assert as_multiset(actual_df) == as_multiset(expected), f"on {dataset.data_dir}"


def check_without_rows(dataset, job):
    assert len(dataset.run(job).collect()) == EMPTY_INPUT_ROW_COUNTS.get(job, 0)


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_sql_and_handles_empty_input(
    spark, sample, tangled, empty, tmp_path, job
):
    if job == "metadata_incremental_merge":
        # The SQL models an initial merge, but other jobs have already written the full map to the shared directories.
        sample = sample.writing_to(tmp_path / "sample")
        tangled = tangled.writing_to(tmp_path / "tangled")
    checks = {}
    if job in get_statement_names():
        checks = dict.fromkeys(
            [sample] if job in PLAIN_TABLE_JOBS else [sample, tangled],
            check_against_sql,
        )
    if job not in PLAIN_TABLE_JOBS:
        checks[empty] = check_without_rows
    if job.startswith("stream_"):
        for dataset, check in checks.items():
            check(dataset, job)
    else:
        run_concurrently(spark, lambda dataset: checks[dataset](dataset, job), checks)
