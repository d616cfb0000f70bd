"""Resolve layouts for staged tables, write and validate the tables, and record their column statistics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stageloom.errors import CheckFailedError
from stageloom.functions.names import quoted
from stageloom.operators.differences import compare_rows
from stageloom.operators.frames import aggregate_to_rows, create_literal_df
from stageloom.operators.staging import (
    Layout,
    find_layout_error,
    staged_column_from_plan,
    stage,
)
from stageloom.plans.metadata import StagingMetadata
from stageloom.runtime import run_concurrently
from stageloom.sources.catalog_views import create_namespace, publish_view
from stageloom.sources.inputs import RawTable
from stageloom.sources.store import TableStore, provenance_properties

logger = logging.getLogger(__name__)

SKIPPED_TABLES = "reports/skipped_tables"

_COLUMN_DESCRIPTIONS = "reports/staged_columns"
_COLUMN_DESCRIPTION_SCHEMA = """table_schema string, table_name string, raw_column string, staged_table string, position int,
    column_name string, spark_type string, row_count bigint, filled_count bigint"""


class WriteResult(NamedTuple):
    """The result of a table write. ``action`` is ``created``, ``rebuilt``, ``appended`` or ``unchanged``."""

    table_schema: str
    staged_table: str
    action: str
    rows_written: int


@dataclass(frozen=True)
class StagedTable:
    """A raw table together with its staging layout from the metadata and its target store."""

    store: TableStore
    raw: RawTable
    view_name: str
    layout: Layout

    @property
    def name(self) -> str:
        """The table's name in the store."""
        return f"{self.raw.schema}/{self.view_name}"

    def rows(self) -> DataFrame:
        """Read the raw table and apply the staging layout."""
        return stage(self.raw.rows(), self.layout)

    def restage(self) -> WriteResult:
        """Run a full refresh, unless both the raw files and the layout are unchanged."""
        return self._outcome("unchanged", 0) if self._is_current() else self._replace()

    def catch_up(self) -> WriteResult:
        """Append only the missing rows, or rebuild if the schema changed or stored rows are no longer in the source."""
        if self._is_current():
            return self._outcome("unchanged", 0)
        expected_df = self.rows()
        if (
            not self.store.exists(self.name)
            or self.store.read(self.name).dtypes != expected_df.dtypes
        ):
            return self._replace()
        missing_df, missing_count, extra_count = compare_rows(
            expected_df, self.store.read(self.name)
        )
        if extra_count:
            return self._replace()
        if not missing_count:
            self.store.annotate(self.name, self._notes())
            return self._outcome("unchanged", 0)
        self.store.append(
            self.name, missing_df, self._notes(), check=self._check_row_count
        )
        return self._outcome("appended", missing_count)

    def describe(self) -> None:
        """Store row and non-null counts for each column of the written table, unless they are already up to date."""

        def describe_columns() -> DataFrame:
            written_df = self.store.read(self.name)
            column_structs = []
            for position, (column, (name, dtype)) in enumerate(
                zip(self.layout, written_df.dtypes, strict=True), start=1
            ):
                column_info = (
                    self.raw.schema,
                    self.raw.name,
                    column.sources[0].upper(),
                    self.view_name,
                    position,
                    name,
                    dtype,
                )
                column_structs.append(
                    F.struct(
                        *map(F.lit, column_info), F.count("*"), F.count(quoted(name))
                    )
                )
            return aggregate_to_rows(
                written_df, column_structs, _COLUMN_DESCRIPTION_SCHEMA
            )

        self.store.refresh(
            f"{_COLUMN_DESCRIPTIONS}/{self.name}",
            describe_columns,
            (self.layout, self.store.locations(self.name)),
        )

    def _replace(self) -> WriteResult:
        action = "rebuilt" if self.store.exists(self.name) else "created"
        self.store.replace(self.name, self.rows(), self._notes(), self._check_row_count)
        return self._outcome(action, self.raw.row_count)

    def _check_row_count(self, written_df: DataFrame) -> None:
        actual_count = written_df.count()
        if actual_count != self.raw.row_count:
            raise CheckFailedError(
                f"{self.name} has {actual_count} rows, but {self.raw.label} has {self.raw.row_count}"
            )

    def _notes(self) -> dict:
        return provenance_properties((self.layout, self.raw.signature()))

    def _is_current(self) -> bool:
        return self.store.notes(self.name) == self._notes()

    def _outcome(self, action: str, rows_written: int) -> WriteResult:
        logger.info("%s: %s, %d rows written", self.name, action, rows_written)
        return WriteResult(self.raw.schema, self.view_name, action, rows_written)


def write_staged_tables(
    metadata: StagingMetadata,
    write_table: Callable[[StagedTable], WriteResult],
    namespace: str | None,
) -> list[WriteResult]:
    """Stage each eligible raw table, register its views and record column statistics. Report why others are skipped."""
    store, skipped_tables = metadata.store, []
    layouts_df = metadata.staged_layouts
    raw_tables = metadata.raw_tables
    if namespace:
        create_namespace(store, namespace, metadata.conventions.raw_schema)

    def stage_table(plan: Row) -> WriteResult | None:
        raw_table = raw_tables[plan.table_schema, plan.table_name]
        table = StagedTable(
            store,
            raw_table,
            plan.view_name,
            [staged_column_from_plan(column) for column in plan.columns],
        )
        if plan.namesakes > 1:
            skip_reason = f"another table is also staged as {table.view_name}"
        else:
            skip_reason = find_layout_error(table.layout, raw_table.rows().columns)
        if skip_reason:
            logger.warning("skipping %s: %s", raw_table.label, skip_reason)
            skipped_tables.append((raw_table.schema, raw_table.name, skip_reason))
            return None
        result = write_table(table)
        view_name = (
            table.view_name
            if raw_table.is_home
            else f"{raw_table.schema.lower()}_{table.view_name}"
        )
        table.rows().createOrReplaceTempView(quoted(view_name))
        if namespace:
            publish_view(
                store,
                table.name,
                namespace,
                view_name,
                [column.name for column in table.layout],
            )
        table.describe()
        return result

    results = run_concurrently(
        metadata.spark, stage_table, layouts_df.toLocalIterator()
    )
    skipped_df = create_literal_df(
        metadata.spark,
        skipped_tables,
        "table_schema string, table_name string, reason string",
    )
    store.replace(SKIPPED_TABLES, skipped_df)
    return [result for result in results if result]


def read_column_descriptions(
    store: TableStore, results: Sequence[WriteResult]
) -> DataFrame:
    """Read the stored descriptions of the tables in ``results`` in a single scan, returning one row per column."""
    names = (
        f"{_COLUMN_DESCRIPTIONS}/{result.table_schema}/{result.staged_table}"
        for result in results
    )
    return store.spark.read.schema(_COLUMN_DESCRIPTION_SCHEMA).parquet(
        *(path for name in names for path in store.locations(name))
    )
