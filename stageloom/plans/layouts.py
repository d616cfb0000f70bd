"""Staging layouts, keys and foreign key references for the tables that jobs use by name.

The layouts of the four replicated tables come from the staging metadata. They are pinned here so that
downstream tables and streams keep a stable schema even if later profiling would infer a different one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stageloom.operators.key_tests import Key, Reference
from stageloom.operators.staging import (
    Conversion,
    Layout,
    PlainTableSpec,
    StagedColumn,
    stage,
)
from stageloom.operators.versions import (
    LOAD_ID,
    LOAD_NUMBER,
    LOAD_TIME,
    get_latest_rows,
    get_latest_values,
)
from stageloom.sources.inputs import Inputs, warehouse_name


@dataclass(frozen=True)
class ReplicatedTable:
    """An append-only replica of a source table. ``key`` and ``version`` use staged column names."""

    input_name: str
    view_name: str
    key: tuple[str, ...]
    version: str
    layout: Layout

    @property
    def name(self) -> str:
        """The table's name in the warehouse."""
        return warehouse_name(self.input_name)

    @property
    def raw_key(self) -> Key:
        """The table's key, using raw column names."""
        return Key(
            self.name, tuple(self.source_of(key_column) for key_column in self.key)
        )

    @property
    def precedence(self) -> tuple[str, str]:
        """The ordering columns for deduplication: row version, then load number to break ties between resent rows."""
        return self.version, LOAD_NUMBER

    def source_of(self, staged_name: str) -> str:
        """Return the name of the raw column that a staged column is derived from."""
        return next(
            column.sources[0] for column in self.layout if column.name == staged_name
        )

    def staged(self, inputs: Inputs) -> DataFrame:
        """Read the raw table and apply the staging layout."""
        return stage(inputs.read(self.input_name), self.layout)

    def current(self, inputs: Inputs, *columns: str) -> DataFrame:
        """Return the latest staged row per key. If ``columns`` are given, select only the key and those columns."""
        staged_df = self.staged(inputs)
        if not columns:
            return get_latest_rows(staged_df, self.key, self.precedence)
        return get_latest_values(staged_df, self.key, self.precedence, columns)


def _column(name: str, *sources: str, by: Conversion = Conversion.COPY) -> StagedColumn:
    return StagedColumn(name, by, sources or (name,))


def _row_version_columns(name: str, source: str) -> Layout:
    return _column(name, source), _column(
        f"{name}_num", source, by=Conversion.VERSION_NUMBER
    )


_LOAD_COLUMNS = (
    _column(LOAD_ID),
    _column(LOAD_TIME, LOAD_ID, by=Conversion.LOAD_TIME),
    _column(LOAD_NUMBER, LOAD_ID, by=Conversion.LOAD_NUMBER),
)

USERS = ReplicatedTable(
    input_name="raw_users",
    view_name="stg_user",
    key=("user_id",),
    version="_row_iteration_num",
    layout=(
        _column("user_id"),
        _column("contact_channel_id", "contact_channel_bw"),
        _column("created_by_user_id", "created_user_id"),
        _column("recruiter_team_id", "ecruiter_team_id"),
        _column("birth_date", "date_of_birth", by=Conversion.DATE),
        _column("created_at", "created_on", by=Conversion.WALL_CLOCK),
        _column("created_date", "created_on", by=Conversion.DATE),
        _column("deleted_date", "deleted_on", by=Conversion.DATE),
        _column("terms_date", by=Conversion.DATE),
        _column("is_active"),
        _column("display_name"),
        _column("email"),
        _column("place_of_birth"),
        _column("contact_channel_bw"),
        *_LOAD_COLUMNS,
        *_row_version_columns("_row_iteration", "row_iteration"),
    ),
)

JOBS = ReplicatedTable(
    input_name="raw_jobs",
    view_name="stg_job",
    key=("job_id",),
    version="_row_iteration_num",
    layout=(
        _column("job_id", "id"),
        _column("recruiter_user_id", "ecruiter_user_id"),
        _column("sector_id"),
        _column("updated_by_user_id", "updated_user_id"),
        _column("expires_date", "expires_on", by=Conversion.DATE),
        _column("live_until", by=Conversion.WALL_CLOCK),
        _column("live_until_date", "live_until", by=Conversion.DATE),
        _column("posted_at", "date_posted", by=Conversion.WALL_CLOCK),
        _column("posted_date", "date_posted", by=Conversion.DATE),
        _column("starts_date", "starts_on"),
        _column("paid"),
        _column("description"),
        _column("external_id"),
        _column("title"),
        _column("salary_from"),
        _column("salary_to"),
        *_LOAD_COLUMNS,
        *_row_version_columns("_row_iteration", "time_stamp"),
        _column("logo_hash"),
    ),
)

APPLICATIONS = ReplicatedTable(
    input_name="raw_job_applications",
    view_name="stg_job_application",
    key=("job_id", "user_id"),
    version="_app_row_iteration_num",
    layout=(
        _column("job_application_id", "job_id", "user_id", by=Conversion.SURROGATE),
        _column("job_id"),
        _column("user_id"),
        _column("applied_at", "applied_on", by=Conversion.WALL_CLOCK),
        _column("applied_date", "applied_on", by=Conversion.DATE),
        _column("available_from", by=Conversion.WALL_CLOCK),
        _column("available_from_date", "available_from", by=Conversion.DATE),
        _column("interview_date", by=Conversion.DATE),
        _column("is_withdrawn"),
        _column("cover_note"),
        _column("status"),
        _column("match_score"),
        *_row_version_columns("_app_row_iteration", "app_row_iteration"),
        *_LOAD_COLUMNS,
    ),
)

EVENTS = ReplicatedTable(
    input_name="raw_application_event_fact",
    view_name="stg_application_event",
    key=("application_event_id",),
    version="_row_iteration_num",
    layout=(
        _column("application_event_id", "id"),
        _column("created_by_user_id", "created_user_id"),
        _column("job_application_id", "job_id", "user_id", by=Conversion.SURROGATE),
        _column("job_id"),
        _column("user_id"),
        _column("occurred_at", by=Conversion.WALL_CLOCK),
        _column("occurred_date", "occurred_at", by=Conversion.DATE),
        _column("detail"),
        _column("event_type"),
        _column("duration_ms"),
        *_LOAD_COLUMNS,
        *_row_version_columns("_row_iteration", "row_iteration"),
    ),
)

REPLICATED_TABLES = (USERS, JOBS, APPLICATIONS, EVENTS)

REPLICATED_REFERENCES = (
    Reference(Key(USERS.name, ("created_user_id",)), USERS.raw_key),
    Reference(Key(JOBS.name, ("ecruiter_user_id",)), USERS.raw_key),
    Reference(Key(APPLICATIONS.name, ("job_id",)), JOBS.raw_key),
    Reference(Key(APPLICATIONS.name, ("user_id",)), USERS.raw_key),
    Reference(Key(EVENTS.name, ("created_user_id",)), USERS.raw_key),
    Reference(Key(EVENTS.name, ("job_id", "user_id")), APPLICATIONS.raw_key),
)

# The sales and tracking tables have no catalog metadata, so their keys are declared manually.
PLAIN_KEYS = (
    Key("region", ("r_regionkey",)),
    Key("nation", ("n_nationkey",)),
    Key("customer", ("c_custkey",)),
    Key("supplier", ("s_suppkey",)),
    Key("part", ("p_partkey",)),
    Key("orders", ("o_orderkey",)),
    Key("lineitem", ("l_orderkey", "l_linenumber")),
    Key("events", ("event_id",)),
)
_PLAIN_KEY_BY_TABLE = {key.table: key for key in PLAIN_KEYS}
PLAIN_TABLE_NAMES = tuple(_PLAIN_KEY_BY_TABLE)

PLAIN_REFERENCES = (
    Reference(Key("nation", ("n_regionkey",)), _PLAIN_KEY_BY_TABLE["region"]),
    Reference(Key("customer", ("c_nationkey",)), _PLAIN_KEY_BY_TABLE["nation"]),
    Reference(Key("supplier", ("s_nationkey",)), _PLAIN_KEY_BY_TABLE["nation"]),
    Reference(Key("orders", ("o_custkey",)), _PLAIN_KEY_BY_TABLE["customer"]),
    Reference(Key("events", ("user_id",)), _PLAIN_KEY_BY_TABLE["customer"]),
    Reference(Key("lineitem", ("l_orderkey",)), _PLAIN_KEY_BY_TABLE["orders"]),
    Reference(Key("lineitem", ("l_partkey",)), _PLAIN_KEY_BY_TABLE["part"]),
    Reference(Key("lineitem", ("l_suppkey",)), _PLAIN_KEY_BY_TABLE["supplier"]),
)

ORDERS = PlainTableSpec(
    view_name="stg_order",
    primary_key=_PLAIN_KEY_BY_TABLE["orders"].columns,
    foreign_keys={"o_custkey": "customer_id"},
    rules=(("^o_order", "order_"), ("^o_total", "total_"), ("_key$", "_id")),
    date_only=("o_orderdate",),
)

LINE_ITEMS = PlainTableSpec(
    view_name="stg_line_item",
    primary_key=_PLAIN_KEY_BY_TABLE["lineitem"].columns,
    foreign_keys={
        "l_orderkey": "order_id",
        "l_partkey": "part_id",
        "l_suppkey": "supplier_id",
    },
    rules=(
        ("^l_line", "line_"),
        ("^l_", ""),
        ("price$", "_price"),
        ("flag$", "_flag"),
        ("date$", "_date"),
    ),
    date_only=("l_shipdate",),
)

TRACKING_EVENTS = PlainTableSpec(
    view_name="stg_event",
    primary_key=_PLAIN_KEY_BY_TABLE["events"].columns,
    foreign_keys={"user_id": "customer_id"},
    rules=(("^ts$", "occurred_at"),),
)
