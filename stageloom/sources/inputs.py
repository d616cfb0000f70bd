"""Readers for the input tables: source and warehouse catalogs, constraint extracts and raw data."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stageloom.errors import MissingInputError
from stageloom.runtime import run_concurrently
from stageloom.sources.folder import TableFingerprint
from stageloom.sources.schemas import DECLARED_SCHEMAS
from stageloom.sources.store import TableStore

_RAW_PREFIX = "raw_"
_SUFFIX = ".parquet"


def warehouse_name(input_name: str) -> str:
    """Convert an input name to its warehouse table name, e.g. ``raw_users`` to ``USERS``."""
    return input_name.removeprefix(_RAW_PREFIX).upper()


class Inputs:
    """Reader for a directory of tables, each a Parquet file or subdirectory named ``<name>.parquet``.

    A table committed to the same directory by a job, such as the catalog extract, takes precedence.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._store = TableStore(spark, data_dir)
        self._folder = self._store.folder
        self._locks: dict[str, Lock] = {}
        self._entries: dict[str, str] = {}
        self._stored: dict[str, DataFrame] = {}
        self._declared: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the fully qualified path of a table."""
        return self._folder.path(self._entry(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its inferred schema, falling back to the declared schema if it has no files."""
        with self._locks.setdefault(name, Lock()):
            if name not in self._stored:
                self._stored[name] = self._open(name)
        return self._stored[name]

    def all_as_stored(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read tables concurrently with their inferred schemas and return them keyed by name."""
        names = list(names)
        run_concurrently(
            self.spark,
            self.as_stored,
            [name for name in names if name not in self._stored],
        )
        return {name: self._stored[name] for name in names}

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, if any. Missing columns raise an error instead of reading as null."""
        if name not in DECLARED_SCHEMAS:
            return self.as_stored(name)
        if name not in self._declared:
            actual_cols = {column.lower() for column in self.as_stored(name).columns}
            df = self.spark.read.schema(DECLARED_SCHEMAS[name]).parquet(self.path(name))
            missing_cols = [
                column for column in df.columns if column not in actual_cols
            ]
            if missing_cols:
                raise MissingInputError(
                    f"input table {name} lacks the columns {', '.join(missing_cols)}"
                )
            self._declared[name] = df
        return self._declared[name]

    def require(self, names: Iterable[str]) -> None:
        """Fail fast if any of the tables is missing or lacks a declared column."""
        run_concurrently(
            self.spark,
            self.read,
            [name for name in names if name not in self._declared],
        )

    @cached_property
    def raw_names(self) -> list[str]:
        """Names of all raw input tables."""
        return [
            name.removesuffix(_SUFFIX)
            for name in self._folder.names(f"{_RAW_PREFIX}*{_SUFFIX}")
        ]

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return all raw tables with their inferred schemas, keyed by warehouse table name."""
        if not self.raw_names:
            raise MissingInputError(
                f"there are no {_RAW_PREFIX} tables in {self._folder.uri}"
            )
        return {
            warehouse_name(name): df
            for name, df in self.all_as_stored(self.raw_names).items()
        }

    def is_single_file(self, name: str) -> bool:
        """Return whether a table is a single file rather than a directory that can receive new files."""
        return self._folder.is_file(self._entry(name))

    def signature(self, name: str) -> TableFingerprint:
        """Return a fingerprint of the table's files, for detecting changes between runs."""
        return self._folder.signature(self._entry(name))

    def _open(self, name: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if (
                error.getCondition() != "UNABLE_TO_INFER_SCHEMA"
                or name not in DECLARED_SCHEMAS
            ):
                raise
            return self.spark.read.schema(DECLARED_SCHEMAS[name]).parquet(
                self.path(name)
            )

    def _entry(self, name: str) -> str:
        if name not in self._entries:
            if self._store.exists(name):
                (location,) = self._store.locations(name)
                self._entries[name] = location.removeprefix(self._folder.path(""))
            elif self._folder.exists(name + _SUFFIX):
                self._entries[name] = name + _SUFFIX
            else:
                raise MissingInputError(
                    f"input table {name} is missing from {self._folder.uri}"
                )
        return self._entries[name]


class SignedInputs(Inputs):
    """Inputs for cached results. Each table is fingerprinted once, before it is read.

    A file that arrives between the two steps then invalidates the result. In reverse order, it would never be read.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark, data_dir)
        self._signatures: dict[str, TableFingerprint] = {}

    def signature(self, name: str) -> TableFingerprint:
        if name not in self._signatures:
            self._signatures.setdefault(name, super().signature(name))
        return self._signatures[name]

    def _open(self, name: str) -> DataFrame:
        self.signature(name)
        return super()._open(name)


@dataclass(frozen=True)
class RawTable:
    """A raw copy of a table in a warehouse schema. Tables in the home schema use unqualified names."""

    inputs: SignedInputs
    input_name: str
    schema: str
    is_home: bool

    @property
    def name(self) -> str:
        """The table's name in the warehouse."""
        return warehouse_name(self.input_name)

    @property
    def label(self) -> str:
        """Display name used in reports."""
        return self.name if self.is_home else f"{self.schema}.{self.name}"

    @cached_property
    def row_count(self) -> int:
        """Number of rows in the table."""
        return self.rows().count()

    def rows(self) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        return self.inputs.as_stored(self.input_name)

    def signature(self) -> TableFingerprint:
        """Return a fingerprint of the table's files, for detecting changes between runs."""
        return self.inputs.signature(self.input_name)
