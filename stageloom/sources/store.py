"""Parquet tables with atomic overwrites and appends.

Overwriting a directory in place deletes the old data before the new data exists. Instead, each write goes
to a new directory, followed by a small commit file that lists the table's data directories::

    <table>/commit=000002-5f0c9a1e/part-....parquet
    <table>/_commits/000002.json

A failed job leaves the previous snapshot intact, a table can be overwritten from its own data, and nothing
is ever deleted. Concurrency is optimistic: if two writers start from the same version, the second commit fails.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stageloom import __version__
from stageloom.errors import ConcurrentWriteError, MissingInputError
from stageloom.functions.names import quoted
from stageloom.operators.frames import null_safe_anti_join
from stageloom.runtime import new_scratch_path
from stageloom.sources.folder import Folder

logger = logging.getLogger(__name__)

Check = Callable[[DataFrame], None]
"""Callback that validates written data before it is committed. If it raises, the table is unchanged."""

CommitProperties = Mapping[str, Any]
"""Custom metadata stored with a commit, such as its batch number."""


def provenance_properties(dependencies: object) -> dict[str, str]:
    """Return commit properties that fingerprint ``dependencies``, whose ``repr`` must change if the output could."""
    return {
        "fingerprint": hashlib.sha256(
            repr((__version__, dependencies)).encode("utf-8")
        ).hexdigest()
    }


@dataclass(frozen=True)
class _Commit:
    """A table snapshot. Paths in ``folders`` are relative to the store root."""

    folders: list[str]
    schema: dict
    partition_by: Sequence[str] = ()
    notes: CommitProperties = field(default_factory=dict)


class TableStore:
    """Versioned tables under ``out_dir``, which defaults to a new directory in shared scratch storage."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, out_dir or new_scratch_path(spark))

    def exists(self, name: str) -> bool:
        """Return whether the table has at least one commit."""
        return self.folder.exists(_commit_file(name, 1))

    def notes(self, name: str) -> CommitProperties:
        """Return the properties of the latest commit, or an empty mapping if the table does not exist."""
        return self._latest(name).notes if self.exists(name) else {}

    def locations(self, name: str) -> list[str]:
        """Return the data directories of the current snapshot, oldest first."""
        return [self.folder.path(folder) for folder in self._latest(name).folders]

    def unused_locations(self, name: str) -> list[str]:
        """Return directories from old snapshots and uncommitted writes, which can be deleted once no job uses them."""
        active = self._latest(name).folders
        written = (
            f"{name}/{folder}" for folder in self.folder.names(f"{name}/commit=*")
        )
        return [
            self.folder.path(folder)
            for folder in written
            if not any(path.startswith(folder) for path in active)
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._scan(name, self._latest(name))

    def read_first_write(self, name: str) -> DataFrame:
        """Read the table, excluding rows appended since the last overwrite."""
        commit = self._latest(name)
        return self._scan(name, replace(commit, folders=commit.folders[:1]))

    def read_last_write(self, name: str) -> DataFrame:
        """Read only the rows from the most recent write."""
        commit = self._latest(name)
        return self._scan(name, replace(commit, folders=commit.folders[-1:]))

    def replace(
        self,
        name: str,
        df: DataFrame,
        notes: CommitProperties | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the new snapshot, read back from storage."""
        version = self._commit_count(name) + 1
        commit = _Commit(
            [self._write(name, version, df.write)],
            df.schema.jsonValue(),
            notes=notes or {},
        )
        written_df = self._scan(name, commit)
        if check:
            check(written_df)
        self._commit(name, version, commit)
        return written_df

    def refresh(
        self, name: str, build: Callable[[], DataFrame], dependencies: object
    ) -> DataFrame:
        """Overwrite the table with the result of ``build``, unless its ``dependencies`` are unchanged.

        In both cases, return the build output without any rows appended since.
        """
        properties = provenance_properties(dependencies)
        if self.notes(name) == properties:
            logger.info("%s is up to date", name)
            return self.read_first_write(name)
        return self.replace(name, build(), properties)

    def replace_split(
        self,
        name: str,
        accepted_table: str,
        rejected_table: str,
        df: DataFrame,
        reason_col: str,
        check: Callable[[DataFrame, DataFrame], None],
    ) -> None:
        """Overwrite the accepted and rejected tables in one pass, rejecting rows with a non-null ``reason_col``.

        The accepted table omits ``reason_col``. Data files are written under a third table, ``name``,
        so neither table's directory contains the other's rows.
        """
        versions = {
            table: self._commit_count(table) + 1
            for table in (rejected_table, accepted_table, name)
        }
        outcome = F.when(F.col(reason_col).isNull(), "accepted").otherwise("rejected")
        folder = self._write(
            name,
            versions[name],
            df.withColumn("outcome", outcome).write.partitionBy("outcome"),
        )
        commits = {name: _Commit([folder], df.schema.jsonValue())}
        for table, label, schema_df in (
            (rejected_table, "rejected", df),
            (accepted_table, "accepted", df.drop(reason_col)),
        ):
            partition = f"{folder}/outcome={label}"
            commits[table] = _Commit(
                [partition] if self.folder.exists(partition) else [],
                schema_df.schema.jsonValue(),
            )
        check(
            *(
                self._scan(table, commits[table])
                for table in (accepted_table, rejected_table)
            )
        )
        for table, version in versions.items():
            self._commit(table, version, commits[table])

    def append(
        self,
        name: str,
        df: DataFrame,
        notes: CommitProperties | None = None,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> None:
        """Append ``df``, creating the table if needed. ``check`` validates the full table, including the new rows."""
        version = self._commit_count(name) + 1
        existing_folders = (
            self._numbered(name, version - 1).folders if version > 1 else []
        )
        folders = [
            *existing_folders,
            self._write(name, version, df.write.partitionBy(*partition_by)),
        ]
        commit = _Commit(folders, df.schema.jsonValue(), partition_by, notes or {})
        if check:
            check(self._scan(name, commit))
        self._commit(name, version, commit)

    def append_absent(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table, preserving the commit properties."""
        self.append(
            name,
            (
                null_safe_anti_join(df, self.read(name), key_cols)
                if self.exists(name)
                else df
            ),
            self.notes(name),
        )

    def undo_appends(self, name: str) -> None:
        """Roll back all appends since the last overwrite."""
        version = self._commit_count(name)
        commit = self._numbered(name, version)
        if len(commit.folders) > 1:
            self._commit(name, version + 1, replace(commit, folders=commit.folders[:1]))

    def annotate(self, name: str, notes: CommitProperties) -> None:
        """Replace the commit properties with ``notes`` in a metadata-only commit."""
        version = self._commit_count(name)
        self._commit(
            name, version + 1, replace(self._numbered(name, version), notes=notes)
        )

    def _write(self, name: str, version: int, writer: DataFrameWriter) -> str:
        folder = f"{name}/commit={version:06d}-{uuid.uuid4().hex[:8]}"
        writer.parquet(self.folder.path(folder))
        return folder

    def _commit(self, name: str, version: int, commit: _Commit) -> None:
        try:
            self.folder.create_text(
                _commit_file(name, version), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job has written {self.folder.path(name)} meanwhile"
            ) from error
        logger.info("stored %s", self.folder.path(name))

    def _scan(self, name: str, commit: _Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        reader = self.spark.read.schema(schema)
        paths = map(self.folder.path, commit.folders)
        if not commit.partition_by:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self.folder.path(name))
            .parquet(*paths)
            .select(*map(quoted, schema.names))
        )

    def _latest(self, name: str) -> _Commit:
        return self._numbered(name, self._commit_count(name))

    def _numbered(self, name: str, version: int) -> _Commit:
        if version == 0:
            raise MissingInputError(
                f"table {name} has not been stored in {self.folder.uri}"
            )
        return _Commit(**json.loads(self.folder.read_text(_commit_file(name, version))))

    def _commit_count(self, name: str) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""

        def is_uncommitted(version: int) -> bool:
            return not self.folder.exists(_commit_file(name, version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=is_uncommitted)


def _commit_file(name: str, version: int) -> str:
    return f"{name}/_commits/{version:06d}.json"
