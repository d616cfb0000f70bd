"""Tests for checkpoint recovery of streaming jobs as new load files arrive."""

import pyarrow.parquet as pq
import pytest

from stageloom.equivalent_sql import equivalent_sql
from tests.support import JOBS, Dataset, as_multiset

STREAMED_TABLES = ("raw_jobs", "raw_job_applications", "raw_application_event_fact")


@pytest.mark.parametrize(
    "job", sorted(name for name in JOBS if name.startswith("stream_"))
)
def test_restart_does_not_drop_or_duplicate_rows(tangled, tmp_path, job):
    landing = Dataset(tangled.spark, tmp_path / "in", tmp_path / "out")

    def write_batch(batch_index):
        for name in STREAMED_TABLES:
            table = pq.read_table(tangled.data_dir / f"{name}.parquet")
            table_dir = landing.data_dir / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table[batch_index::2], table_dir / f"load-{batch_index}.parquet"
            )

    write_batch(0)
    landing.run(job)
    # Delete the commit log entries so the batch is treated as incomplete, simulating a crash just before commit.
    for commit_file in landing.out_dir.glob("progress/*/*/commits/*"):
        commit_file.unlink()
    write_batch(1)
    assert as_multiset(landing.run(job)) == as_multiset(
        tangled.sql(equivalent_sql(job))
    )
