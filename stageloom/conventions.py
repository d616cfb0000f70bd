"""Naming conventions for a replicated database."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path

from stageloom.errors import StagingError

Rules = tuple[tuple[str, str], ...]
"""Pairs of literal text and its replacement, applied in order."""

# Table name rewrites: singularize plurals, fix a legacy spelling, then normalize prefixes and suffixes.
# ^ and $ anchor the start and end of the name. A rule that matches an anchor consumes it.
TABLE_RULES: Rules = (
    ("JOB_APPLICATIONS", "JOB_APPLICATION"),
    ("JOBS_VIEWS", "JOB_VIEW"),
    ("JOBS", "JOB"),
    ("LANGUAGES", "LANGUAGE"),
    ("ORDERS", "ORDER"),
    ("TRANSACTIONS", "TRANSACTION"),
    ("USERS", "USER"),
    ("ECRUITER", "RECRUITER"),
    ("RRECRUITER", "RECRUITER"),
    ("^LOOKUP_", ""),
    ("_FACT$", ""),
    ("_FACT_FK$", ""),
    ("_LOOKUP$", ""),
    ("_TYPES$", "_TYPE"),
)

# Column name rewrites: the second rule undoes the first for names that were already spelled correctly.
COLUMN_RULES: Rules = (
    ("ECRUITER", "RECRUITER"),
    ("RRECRUITER", "RECRUITER"),
)

# Exact-match column renames, as (original name, standard name).
COLUMN_RENAMES: Rules = (
    ("DATE_OF_BIRTH", "BIRTH_DATE"),
    ("CREATED_USER_ID", "CREATED_BY_USER_ID"),
    ("UPDATED_USER_ID", "UPDATED_BY_USER_ID"),
)


@dataclass(frozen=True)
class Conventions:
    """Database-specific configuration for the staging rules.

    Attributes:
        database_prefix: Prefix the loader adds to each source schema name, separated by an underscore.
        shared_schema: Warehouse schema referenced by all modules.
        raw_schema: Warehouse schema whose data is in the input directory. Its views need no prefix.
        required_raw_tables: Raw tables that must exist before the metadata is built.
        table_rules: Rewrite rules that standardize table names.
        column_rules: Rewrite rules that standardize column names.
        column_renames: Exact-match renames applied after ``column_rules``.
        date_word: Columns whose name contains this are treated as dates, regardless of type or profile.
        unaliased_tables: Names of warehouse tables whose bit masks get no alias.
        viewless_tables: Names of warehouse tables that keep their metadata but get no view.
        raw_database: Database the view scripts read raw tables from; empty means the views' own database.
        view_database: Database the views are created in; empty means the current database.
        scrap_prefixes: Name prefixes of source tables whose indexes are ignored.
        schemas: Warehouse schemas to stage; empty means all schemas with the database prefix.
        excluded_tables: Warehouse tables excluded from staging, as (schema, table).
        excluded_columns: Warehouse columns excluded from staging, as (schema, table, column).
    """

    database_prefix: str = "LIVEDB"
    shared_schema: str = "LIVEDB_DBO"
    raw_schema: str = "LIVEDB_DBO"
    required_raw_tables: tuple[str, ...] = (
        "raw_users",
        "raw_jobs",
        "raw_job_applications",
        "raw_application_event_fact",
    )
    table_rules: Rules = TABLE_RULES
    column_rules: Rules = COLUMN_RULES
    column_renames: Rules = COLUMN_RENAMES
    date_word: str = "BIRTH"
    unaliased_tables: tuple[str, ...] = ()
    viewless_tables: tuple[str, ...] = ()
    raw_database: str = ""
    view_database: str = ""
    scrap_prefixes: tuple[str, ...] = ("_", "zKill", "sys")
    schemas: tuple[str, ...] = ()
    excluded_tables: tuple[tuple[str, str], ...] = ()
    excluded_columns: tuple[tuple[str, str, str], ...] = ()

    @classmethod
    def from_toml(cls, path: str | Path) -> Conventions:
        """Load conventions from a TOML file, using defaults for omitted settings."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = settings.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise StagingError(
                f"{path} has unknown settings: {', '.join(sorted(unknown_keys))}"
            )
        return cls(
            **{name: _lists_to_tuples(value) for name, value in settings.items()}
        )


def _lists_to_tuples(value: str | list) -> str | tuple:
    return (
        tuple(_lists_to_tuples(item) for item in value)
        if isinstance(value, list)
        else value
    )


DEFAULTS = Conventions()
