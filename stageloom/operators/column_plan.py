"""Plan the staged columns: new names and types for source columns, plus derived columns.

Each kind of column has a planning step that can be run and inspected independently; :func:`plan_columns` combines
them. ``origin`` identifies the kind: ``source``, ``date``, ``version``, ``load``, ``alias``, ``key``
or ``link``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageloom.conventions import Conventions, Rules
from stageloom.functions.names import replace_all
from stageloom.functions.script_text import (
    LOAD_NUMBER_TYPE,
    LOAD_TIME_TYPE,
    version_number_sql,
)
from stageloom.operators.frames import (
    CHILD_TABLE,
    COLUMN,
    CONSTRAINT,
    STAGED_NAME,
    TABLE,
    union_all,
)

PLAN_KEY = [*COLUMN, "origin", "new_column_name"]
PLAN_COLUMNS = [*PLAN_KEY, "data_type", "new_column_type", "new_column_expression"]

# Strip words that only mark a column as temporal. Names are wrapped as ^_NAME_$, so only whole words match.
_TEMPORAL_WORDS: Rules = (
    ("_DATE_", "_"),
    ("_RANGE_$", ""),
    ("_ON_$", ""),
    ("_AT_$", ""),
    ("^_", ""),
    ("_$", ""),
)

_HAS_TEMPORAL_TYPE = "data_type IN ('DATE', 'TIMESTAMP_TZ')"
_NULL_STRING_SQL = "string(NULL)"


class _ColumnSpec(NamedTuple):
    """A staged column derived from a source column when ``condition`` holds. All fields but ``origin`` are SQL."""

    origin: str
    condition: str
    name: str
    data_type: str = "data_type"
    new_type: str = _NULL_STRING_SQL
    expression: str = _NULL_STRING_SQL


_TEMPORAL_SPEC = _ColumnSpec(
    "source", "is_temporal", "temporal_name", new_type="temporal_type"
)
_COMPANION_DATE_SPEC = _ColumnSpec(
    "date",
    "temporal_type = 'TIMESTAMP_NTZ'",
    "base_column_name || '_DATE'",
    new_type="'DATE'",
)
_ROW_VERSION_SPEC = _ColumnSpec("source", "version_name IS NOT NULL", "version_name")
_VERSION_NUMBER_SPEC = _ColumnSpec(
    "version",
    _ROW_VERSION_SPEC.condition,
    "version_name || '_NUM'",
    "'NUMBER'",
    expression="version_expression",
)
_BITMASK_ALIAS_SPEC = _ColumnSpec(
    "alias", "takes_alias", "replace(column_name, '_BW', '_ID')"
)
_LOAD_ID_SPECS = (
    _ColumnSpec("load", "true", "column_name", new_type="data_type"),
    _ColumnSpec(
        "load", "true", "column_name || '_NUM'", "'TEXT'", f"'{LOAD_NUMBER_TYPE}'"
    ),
    _ColumnSpec(
        "load", "true", "column_name || '_AT'", "'TEXT'", f"'{LOAD_TIME_TYPE}'"
    ),
)
_SOURCE_SPEC = _ColumnSpec(
    "source",
    "true",
    """CASE
        WHEN column_name = primary_key_name THEN new_primary_key_name
        ELSE coalesce(version_name, temporal_name, if(is_temporal, column_name, new_column_name))
    END""",
    new_type="if(coalesce(version_name, temporal_name) IS NULL, NULL, temporal_type)",
)


def plan_temporal_columns(
    column_map: DataFrame, profile: DataFrame, conventions: Conventions
) -> DataFrame:
    """Plan the type and name of each temporal column, plus a companion date for each that remains a timestamp.

    A non-temporal column whose name merely contains the configured date word, such as a birthplace, gets a null name.
    """
    columns = _with_temporal_metadata(column_map, profile, conventions).filter(
        "is_temporal"
    )
    planned = _expand_column_specs(
        columns, [_TEMPORAL_SPEC, _COMPANION_DATE_SPEC], "base_column_name"
    )
    return planned.select(
        *COLUMN, "origin", "base_column_name", "new_column_type", "new_column_name"
    )


def plan_load_id_columns(
    table_map: DataFrame, warehouse_columns: DataFrame, column_map: DataFrame
) -> DataFrame:
    """Plan text, numeric and timestamp load ID columns for each table, skipping names used by source columns."""
    load_ids = warehouse_columns.filter("column_name = '_DLT_LOAD_ID'").join(
        table_map, TABLE, "left_semi"
    )
    return (
        _expand_column_specs(load_ids, _LOAD_ID_SPECS)
        .join(
            column_map.filter("startswith(new_column_name, '_DLT_LOAD_ID')"),
            STAGED_NAME,
            "left_anti",
        )
        .select(*COLUMN, "new_column_name", "data_type", "new_column_type")
    )


def plan_row_version_columns(column_map: DataFrame) -> DataFrame:
    """Plan each binary row version column under its technical name, plus a numeric equivalent."""
    return _expand_column_specs(
        _with_version_metadata(column_map), [_ROW_VERSION_SPEC, _VERSION_NUMBER_SPEC]
    ).drop("new_column_type")


def plan_bitmask_aliases(
    column_map: DataFrame, table_keys: DataFrame, conventions: Conventions
) -> DataFrame:
    """Plan an ``_ID`` alias for each bitmask, except in tables with a two-column key or in ``unaliased_tables``."""
    aliases = _expand_column_specs(
        _with_alias_metadata(column_map, table_keys, conventions), [_BITMASK_ALIAS_SPEC]
    )
    base_name = "replace(column_name, '_BW') AS base_column_name"
    return aliases.selectExpr(*COLUMN, base_name, "new_column_name", "data_type")


def plan_columns(
    column_map: DataFrame,
    profile: DataFrame,
    table_keys: DataFrame,
    load_id_columns: DataFrame,
    collapsed_links: DataFrame,
    conventions: Conventions,
) -> DataFrame:
    """Build the full plan of staged columns.

    Aliases, surrogate keys and surrogate links are optional: in that order of precedence, each is added only if
    its name is unused. Name collisions among the other columns are preserved so that the audits can report them.
    """
    columns = _with_version_metadata(
        _with_temporal_metadata(column_map, profile, conventions)
    )
    columns = _with_alias_metadata(columns, table_keys, conventions)
    candidates = [
        _expand_column_specs(
            columns,
            [
                _SOURCE_SPEC,
                _COMPANION_DATE_SPEC,
                _VERSION_NUMBER_SPEC,
                _BITMASK_ALIAS_SPEC,
            ],
        ),
        load_id_columns.withColumn("origin", F.lit("load")),
        _plan_surrogate_columns(
            table_keys,
            TABLE,
            "key",
            "new_primary_key_name",
            "new_primary_key_expression",
        ),
        _plan_surrogate_columns(
            collapsed_links,
            CHILD_TABLE,
            "link",
            "fk_new_column_name",
            "fk_expression",
            *CONSTRAINT,
        ),
    ]
    precedence_window = Window.partitionBy(*STAGED_NAME).orderBy(
        "yields", "column_name", *CONSTRAINT
    )
    # Repartition by table so that classification and script generation need no further shuffle.
    return (
        union_all(candidates)
        .withColumn(
            "yields", F.expr("array_position(array('alias', 'key', 'link'), origin)")
        )
        .repartition(*TABLE)
        .withColumn("claim", F.row_number().over(precedence_window))
        .filter("yields = 0 OR claim = 1")
        .select(*PLAN_COLUMNS)
    )


def _expand_column_specs(
    columns: DataFrame, specs: Sequence[_ColumnSpec], *passthrough_columns: str
) -> DataFrame:
    """Generate the plan rows for all ``specs`` in a single pass over ``columns``."""
    stack_args = ", ".join(f"'{spec.origin}', {', '.join(spec[1:])}" for spec in specs)
    output_names = "origin, applies, new_column_name, data_type, new_column_type, new_column_expression"
    stacked = columns.selectExpr(
        *COLUMN,
        *passthrough_columns,
        f"stack({len(specs)}, {stack_args}) AS ({output_names})",
    )
    return stacked.filter("applies").drop("applies")


def _with_temporal_metadata(
    columns: DataFrame, profile: DataFrame, conventions: Conventions
) -> DataFrame:
    """Add ``base_column_name``, ``temporal_type`` and ``temporal_name``, which are null for non-temporal columns."""
    base_name = replace_all(F.expr("'^_' || new_column_name || '_$'"), _TEMPORAL_WORDS)
    temporal_type = """CASE
        WHEN has_date_word OR is_date_only THEN 'DATE'
        WHEN data_type = 'TIMESTAMP_TZ' THEN 'TIMESTAMP_NTZ'
    END"""
    temporal_name = r"""base_column_name || CASE
        WHEN 'DATE' IN (data_type, temporal_type) THEN '_DATE'
        WHEN base_column_name RLIKE r'_(FROM|UNTIL|TO)\z' THEN ''
        ELSE '_AT'
    END"""
    return (
        columns.join(profile.select(*COLUMN, "is_date_only"), COLUMN, "left")
        .withColumn(
            "has_date_word",
            F.col("column_name").contains(conventions.date_word)
            & bool(conventions.date_word),
        )
        .withColumn("is_temporal", F.expr(f"{_HAS_TEMPORAL_TYPE} OR has_date_word"))
        .withColumn("base_column_name", F.when(F.expr(_HAS_TEMPORAL_TYPE), base_name))
        .withColumn("temporal_type", F.expr(f"if(is_temporal, {temporal_type}, NULL)"))
        .withColumn("temporal_name", F.expr(temporal_name))
    )


def _with_alias_metadata(
    columns: DataFrame, table_keys: DataFrame, conventions: Conventions
) -> DataFrame:
    """Add each table's primary key metadata and the ``takes_alias`` flag."""
    is_exempt = F.expr("pk_columns <=> 2") | F.col("table_name").isin(
        list(conventions.unaliased_tables)
    )
    takes_alias = F.col("column_name").endswith("_BW") & ~is_exempt
    return columns.join(table_keys, TABLE, "left").withColumn(
        "takes_alias", takes_alias
    )


def _with_version_metadata(columns: DataFrame) -> DataFrame:
    """Add ``version_name`` and ``version_expression``, which are null unless the column is a row version."""
    has_version_name = F.expr(
        "column_name = 'TIME_STAMP' OR endswith(column_name, 'ROW_ITERATION')"
    )
    is_version = has_version_name & F.expr("data_type = 'BINARY'")
    name = F.expr(
        "if(column_name = 'TIME_STAMP', '_ROW_ITERATION', '_' || column_name)"
    )
    expression = version_number_sql("column_name")
    return columns.withColumns(
        {
            "version_name": F.when(is_version, name),
            "version_expression": F.when(is_version, expression),
        }
    )


def _plan_surrogate_columns(
    keys: DataFrame,
    table_columns: Sequence[str],
    origin: str,
    name_column: str,
    expr_column: str,
    *passthrough_columns: str,
) -> DataFrame:
    surrogates = keys.dropna(subset=expr_column).selectExpr(
        *table_columns,
        name_column,
        f"'{origin}'",
        name_column,
        expr_column,
        *passthrough_columns,
    )
    return surrogates.toDF(*PLAN_KEY, "new_column_expression", *passthrough_columns)
