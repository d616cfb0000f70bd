"""The staging metadata: which working table is made from which, and when a stored one can be reused."""

from __future__ import annotations

import copy
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from threading import Lock
from typing import NamedTuple, TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.conventions import DEFAULTS, Conventions
from stageloom.errors import MissingInputError
from stageloom.operators import (
    classification,
    column_plan,
    constraints,
    foreign_keys,
    primary_keys,
    reconcile,
    scripts,
)
from stageloom.operators.frames import CONSTRAINT, SOURCE_COLUMN, TABLE, union_all
from stageloom.operators.name_clashes import resolve_names
from stageloom.operators.profiling import profile_timestamps
from stageloom.operators.staging import layouts_by_table
from stageloom.runtime import run_concurrently
from stageloom.sources.index_export import INDEX_FIELDS, parse_index_lines
from stageloom.sources.inputs import RawTable, SignedInputs
from stageloom.sources.store import TableStore, provenance_properties

METADATA_FOLDER = "metadata"

TABLE_INPUTS = ("wh_tables", "src_tables")
COLUMN_INPUTS = (*TABLE_INPUTS, "wh_columns", "src_columns")
KEY_INPUTS = (*COLUMN_INPUTS, "src_constraints", "src_key_columns")
LINK_INPUTS = (*KEY_INPUTS, "src_references", "src_index_lines")

# Stored for later steps or for the record, but not part of what a job returns.
_PASSTHROUGH_COLUMNS = {
    "column_map": ["new_table_name"],
    "timestamp_profile": ["analyzed_at"],
    "primary_keys": SOURCE_COLUMN,
    "foreign_keys": foreign_keys.COMPOSITE_KEY_COLUMNS,
}


class _Recipe(NamedTuple):
    build: Callable[[StagingMetadata], DataFrame]
    inputs: Sequence[str]
    reads_rows: bool
    always_stored: bool
    follows_conventions: bool


_TABLE_DEFINITIONS: dict[str, _Recipe] = {}


class Options(TypedDict, total=False):
    """The optional arguments of every job that needs the metadata; :class:`StagingMetadata` explains them."""

    out_dir: str | None
    conventions: Conventions
    raw_dirs: Mapping[str, str] | None


def working_table(
    inputs: Sequence[str],
    *,
    reads_rows: bool = False,
    always_stored: bool = False,
    follows_conventions: bool = True,
) -> Callable:
    """Make a method into a working table that is built on first use.

    Args:
        inputs: The catalog inputs that it depends on, directly or not.
        reads_rows: Whether it also depends on the raw rows.
        always_stored: Whether it is used so often, or is so costly, that it must be computed only once.
        follows_conventions: Whether other conventions could change it.
    """

    def as_property(build: Callable[[StagingMetadata], DataFrame]) -> property:
        _TABLE_DEFINITIONS[build.__name__] = _Recipe(
            build, inputs, reads_rows, always_stored, follows_conventions
        )
        return property(lambda self: self._get(build.__name__), doc=build.__doc__)

    return as_property


class StagingMetadata:
    """The working tables of one input folder.

    A stored table remembers a fingerprint of the inputs and conventions that it was built from, and is
    reused while that matches. So a build that stopped resumes where it was, reports that share an
    ``out_dir`` share one build, and a change in the catalog does not have the raw rows profiled again.

    Args:
        out_dir: Where working tables and results are stored; by default a new folder in shared scratch space.
        conventions: The naming rules.
        raw_dirs: For each warehouse schema whose rows are at hand, the folder of its ``raw_`` tables. By default
            that is ``data_dir`` for the conventions' ``raw_schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        conventions: Conventions = DEFAULTS,
        raw_dirs: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.inputs = SignedInputs(spark, data_dir)
        self._raw_dirs = dict(raw_dirs or {conventions.raw_schema: data_dir})
        self._original = self
        self._start(conventions, out_dir)

    def under(self, conventions: Conventions) -> StagingMetadata:
        """The metadata of the same inputs under other conventions, in scratch space. The profile is shared."""
        variant = copy.copy(self)
        variant._start(conventions, None)
        return variant

    @cached_property
    def raw_tables(self) -> dict[tuple[str, str], RawTable]:
        """The tables whose rows are at hand, by warehouse schema and name."""
        tables = []
        for schema, folder in sorted(self._raw_dirs.items()):
            inputs = SignedInputs(self.spark, folder)
            if not inputs.raw_names:
                raise MissingInputError(f"there are no raw_ tables in {folder}")
            tables += [
                RawTable(inputs, x, schema, schema == self.conventions.raw_schema)
                for x in inputs.raw_names
            ]
        run_concurrently(self.spark, RawTable.rows, tables)
        return {(table.schema, table.name): table for table in tables}

    def has_rows(self, side: str = "") -> Column:
        """Whether the table that a row names, in the columns with the prefix ``side``, is among ``raw_tables``."""
        schemas, names = zip(*self.raw_tables, strict=True)
        schema, name = (F.col(side + part) for part in TABLE)
        is_listed = F.concat_ws("/", schema, name).isin(
            ["/".join(table) for table in self.raw_tables]
        )
        return schema.isin(*set(schemas)) & name.isin(*set(names)) & is_listed

    def stored(self, name: str) -> DataFrame:
        """Store a working table unless it is up to date, and return it as read back. Rows appended to it go."""
        return self.store_all([name])[name]

    def store_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """:meth:`stored` for several tables, by name."""
        self._wanted.update(names)
        tables = dict(zip(names, self.tables(*names), strict=True))
        for name in names:
            self.store.undo_appends(f"{METADATA_FOLDER}/{name}")
        return {
            name: rows.drop(*_PASSTHROUGH_COLUMNS.get(name, ()))
            for name, rows in tables.items()
        }

    def extend(
        self, name: str, additions: Callable[[DataFrame], DataFrame], key: Sequence[str]
    ) -> None:
        """Append to a stored working table those of the ``additions`` to it whose key it lacks.

        Columns that they do not have are null. They stay until the table is next replaced, and since the other
        working tables are derived without them, they never change a result.
        """
        self._wanted.add(name)
        table = self._get(name)
        rows = union_all([table.limit(0), additions(table)]).select(*table.columns)
        self.store.append_absent(f"{METADATA_FOLDER}/{name}", rows, key)

    def origin(self, name: str) -> object:
        """Everything that a working table is made from, as of this run."""
        recipe = _TABLE_DEFINITIONS[name]
        rows = (
            {key: table.signature() for key, table in self.raw_tables.items()}
            if recipe.reads_rows
            else None
        )
        return (
            recipe.follows_conventions and self.conventions,
            list(map(self.inputs.signature, recipe.inputs)),
            rows,
        )

    def tables(self, *names: str) -> list[DataFrame]:
        """Several working tables; those that do not depend on each other are built side by side."""
        return run_concurrently(self.spark, lambda name: getattr(self, name), names)

    @working_table(TABLE_INPUTS, always_stored=True)
    def table_map(self) -> DataFrame:
        """Warehouse tables paired with their source tables."""
        return reconcile.match_tables(
            self.inputs.read("wh_tables"),
            self.inputs.read("src_tables"),
            self.conventions,
        )

    @working_table(COLUMN_INPUTS, always_stored=True)
    def column_map(self) -> DataFrame:
        """Warehouse columns paired with their source columns."""
        warehouse = self.inputs.read("wh_columns")
        source = self.inputs.read("src_columns")
        return reconcile.match_columns(
            self.table_map, warehouse, source, self.conventions
        )

    @working_table((), reads_rows=True, always_stored=True, follows_conventions=False)
    def timestamp_profile(self) -> DataFrame:
        """Which timestamp columns hold only dates, and when that was found."""

        def profile(table: RawTable) -> DataFrame:
            names = F.lit(table.schema).alias("table_schema"), F.lit(table.name).alias(
                "table_name"
            )
            return profile_timestamps(table.rows()).select(*names, "*")

        profiles = run_concurrently(self.spark, profile, self.raw_tables.values())
        return union_all(profiles).withColumn("analyzed_at", F.current_timestamp())

    @working_table(
        ("src_constraints", "src_key_columns"),
        always_stored=True,
        follows_conventions=False,
    )
    def declared_key_columns(self) -> DataFrame:
        """The columns of each constraint, as the source declares them."""
        return constraints.get_constraint_columns(
            self.inputs.read("src_constraints"), self.inputs.read("src_key_columns")
        )

    @working_table(KEY_INPUTS, always_stored=True)
    def key_columns(self) -> DataFrame:
        """The replicated columns of each constraint, with facts about their table's primary key."""
        return primary_keys.map_key_columns(
            *self.tables("declared_key_columns", "column_map")
        )

    @working_table(KEY_INPUTS)
    def primary_key_columns(self) -> DataFrame:
        """The key columns that belong to primary keys."""
        return primary_keys.primary_key_columns(self.key_columns)

    @working_table(KEY_INPUTS)
    def table_keys(self) -> DataFrame:
        """The primary key of each table that has key columns."""
        return primary_keys.table_keys(self.key_columns)

    @working_table(KEY_INPUTS)
    def primary_keys(self) -> DataFrame:
        """The primary key columns, with how many tables share each."""
        return primary_keys.resolve_primary_keys(self.primary_key_columns)

    @working_table(KEY_INPUTS)
    def table_key_summary(self) -> DataFrame:
        """Every table with its key."""
        return primary_keys.summarise_keys(
            *self.tables("table_map", "table_keys", "primary_keys")
        )

    @working_table(KEY_INPUTS)
    def surrogate_key_rows(self) -> DataFrame:
        """The surrogate entry of each two-column primary key."""
        return primary_keys.build_surrogate_entries(self.primary_key_columns)

    @working_table(("src_index_lines",))
    def index_lines(self) -> DataFrame:
        """The lines of the index export with their status and fields."""
        return parse_index_lines(self.inputs.read("src_index_lines"))

    @working_table(("src_index_lines",))
    def indexes(self) -> DataFrame:
        """The indexes on the sound lines of the export."""
        return self.index_lines.filter("status = 'ok'").select("line_id", *INDEX_FIELDS)

    @working_table((*TABLE_INPUTS, "src_index_lines"))
    def unique_indexes(self) -> DataFrame:
        """The unique indexes of paired tables."""
        return constraints.filter_indexes(
            self.indexes, self.table_map, self.conventions.scrap_prefixes
        )

    @working_table(("src_references",))
    def references(self) -> DataFrame:
        """The key or index that each foreign key names."""
        return constraints.get_declared_references(self.inputs.read("src_references"))

    @working_table(
        (*TABLE_INPUTS, "src_index_lines", "src_references"), always_stored=True
    )
    def indexed_references(self) -> DataFrame:
        """The references, each with the unique index that it names."""
        return constraints.with_target_index(self.references, self.unique_indexes)

    @working_table(LINK_INPUTS, always_stored=True)
    def foreign_keys(self) -> DataFrame:
        """Foreign keys resolved through unique indexes; these are the ones that staging uses."""
        return foreign_keys.resolve_through_index(
            *self.tables("key_columns", "indexed_references")
        )

    @working_table((*KEY_INPUTS, "src_references"))
    def direct_foreign_keys(self) -> DataFrame:
        """Foreign keys resolved without the index export."""
        return foreign_keys.resolve_directly(self.key_columns, self.references)

    @working_table(LINK_INPUTS)
    def secondary_keys(self) -> DataFrame:
        """Foreign keys resolved by the rank of their replicated columns."""
        return foreign_keys.resolve_by_rank(
            *self.tables("key_columns", "indexed_references")
        )

    @working_table(LINK_INPUTS)
    def collapsed_foreign_keys(self) -> DataFrame:
        """Two-column foreign keys as links on surrogates."""
        return foreign_keys.collapse_composite_keys(self.foreign_keys)

    @working_table(COLUMN_INPUTS, reads_rows=True)
    def temporal_columns(self) -> DataFrame:
        """Types and names of temporal columns, and companion dates."""
        return column_plan.plan_temporal_columns(
            *self.tables("column_map", "timestamp_profile"), self.conventions
        )

    @working_table(COLUMN_INPUTS)
    def load_id_columns(self) -> DataFrame:
        """The three forms of each table's load id."""
        return column_plan.plan_load_id_columns(
            self.table_map, self.inputs.read("wh_columns"), self.column_map
        )

    @working_table(KEY_INPUTS)
    def bitmask_aliases(self) -> DataFrame:
        """The aliases of bit-mask columns."""
        return column_plan.plan_bitmask_aliases(
            *self.tables("column_map", "table_keys"), self.conventions
        )

    @working_table(LINK_INPUTS, reads_rows=True)
    def column_plan(self) -> DataFrame:
        """Every staged column."""
        parts = (
            "column_map",
            "timestamp_profile",
            "table_keys",
            "load_id_columns",
            "collapsed_foreign_keys",
        )
        return column_plan.plan_columns(*self.tables(*parts), self.conventions)

    @working_table(LINK_INPUTS, reads_rows=True)
    def classified_columns(self) -> DataFrame:
        """The column plan together with each column's category and position."""
        plan = self.column_plan
        return classification.classify_columns(
            plan, self.table_keys, self.foreign_keys, self.collapsed_foreign_keys
        )

    @working_table(LINK_INPUTS, reads_rows=True)
    def column_classification(self) -> DataFrame:
        """Each staged column's category and position."""
        return self.classified_columns.select(*classification.CLASSIFICATION_COLUMNS)

    @working_table(LINK_INPUTS, reads_rows=True)
    def view_columns(self) -> DataFrame:
        """The classified columns of the tables that get a view, with their script text."""
        return scripts.view_columns(self.classified_columns, self.conventions)

    @working_table(LINK_INPUTS, reads_rows=True)
    def views(self) -> DataFrame:
        """Each staged view with its warehouse script and the columns in that."""
        return scripts.build_views(self.view_columns, self.table_map, self.conventions)

    @working_table(LINK_INPUTS, reads_rows=True)
    def view_scripts(self) -> DataFrame:
        """The warehouse script of each staged view."""
        return self.views.drop("items")

    @working_table(LINK_INPUTS, reads_rows=True, always_stored=True)
    def staged_layouts(self) -> DataFrame:
        """The view name and ordered column plan of each table whose rows are at hand."""
        return layouts_by_table(
            self.view_columns.join(self.table_map, TABLE).filter(self.has_rows())
        )

    @working_table(LINK_INPUTS, reads_rows=True, always_stored=True)
    def resolved_names(self) -> DataFrame:
        """Each staged column with names for its view and itself that are free of clashes."""
        parts = (
            "classified_columns",
            "table_map",
            "table_keys",
            "collapsed_foreign_keys",
        )
        classified, table_map, table_keys, collapsed = self.tables(*parts)
        to_primary_keys = self.foreign_keys.join(
            self.direct_foreign_keys, CONSTRAINT, "left_semi"
        )
        return resolve_names(
            classified, table_map, table_keys, to_primary_keys, collapsed
        )

    def _start(self, conventions: Conventions, out_dir: str | None) -> None:
        self.conventions = conventions
        self.store = TableStore(self.spark, out_dir)
        self._wanted: set[str] = set()
        self._tables: dict[tuple[str, bool], DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def _get(self, name: str) -> DataFrame:
        recipe = _TABLE_DEFINITIONS[name]
        if self is not self._original and not recipe.follows_conventions:
            return self._original._get(name)
        is_stored = recipe.always_stored or name in self._wanted
        with self._locks.setdefault(name, Lock()):
            if (name, is_stored) not in self._tables:
                self.inputs.require(recipe.inputs)
                self._tables[name, is_stored] = self._make(name, is_stored)
            return self._tables[name, is_stored]

    def _make(self, name: str, is_stored: bool) -> DataFrame:
        """Build a table, or read it if an earlier job has stored it from the same things."""
        build = _TABLE_DEFINITIONS[name].build
        table = f"{METADATA_FOLDER}/{name}"
        if is_stored or (
            self.store.exists(table)
            and self.store.notes(table) == provenance_properties(self.origin(name))
        ):
            return self.store.refresh(
                table, lambda: build(self), self.origin(name)
            ).drop(reconcile.CATALOG_CHECKSUM)
        return build(self)
