"""Test helpers for running jobs, comparing results and injecting commit failures."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from stageloom.cli import get_available_jobs, get_job_parameters
from stageloom.sources.folder import Folder
from stageloom.sources.store import TableStore

JOBS = get_available_jobs()


@dataclass(frozen=True)
class Dataset:
    """An input directory and the output directory shared by jobs that run on it."""

    spark: SparkSession
    data_dir: Path
    out_dir: Path

    @property
    def store(self) -> TableStore:
        return TableStore(self.spark, str(self.out_dir))

    def writing_to(self, out_dir: Path) -> Dataset:
        return replace(self, out_dir=out_dir)

    def run(self, job_name: str, **options: object) -> DataFrame:
        job = JOBS[job_name]
        if "out_dir" in get_job_parameters(job):
            options["out_dir"] = str(self.out_dir)
        if "namespace" in get_job_parameters(job):
            options.setdefault("namespace", self.out_dir.name)
        return job(self.spark, str(self.data_dir), **options)

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for path in self.data_dir.glob("*.parquet"):
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
            return connection.sql(query).to_arrow_table()


def as_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return rows as a multiset of tuples, with floats formatted to 12 significant digits and NaNs comparing equal."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = (
        [f"{v + 0:.12g}" if isinstance(v, float) else v for v in column.to_pylist()]
        for column in table.columns
    )
    return Counter(zip(*columns, strict=True))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_distinct(df: DataFrame, *columns: str) -> set[tuple]:
    """Collect the distinct values of the given columns as a set of tuples."""
    return {tuple(row) for row in df.select(*columns).collect()}


def collect_dict(df: DataFrame, key_expr: str, value_expr: str) -> dict:
    """Collect a dict mapping ``key_expr`` to ``value_expr``, asserting that the keys are unique."""
    pairs = df.selectExpr(key_expr, value_expr).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Fail the enclosed job between writing and committing ``table``, letting its first ``after`` commits succeed."""
    original_create_text = Folder.create_text
    commit_attempts = Counter()

    def create_text_or_fail(folder: Folder, relative_path: str, text: str) -> None:
        if relative_path.startswith(f"{table}/_commits/"):
            commit_attempts[table] += 1
            if commit_attempts[table] > after:
                raise OSError("simulated stop")
        original_create_text(folder, relative_path, text)

    with mock.patch.object(Folder, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
