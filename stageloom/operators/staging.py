"""Transform raw rows into staged rows.

A layout is an ordered list of staged columns. Applying it is a single projection: it needs no shuffle,
allows predicate pushdown and column pruning, and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

from stageloom.conventions import Rules
from stageloom.functions import conversions, script_text
from stageloom.functions.logical_types import to_logical_type
from stageloom.functions.names import quoted, rewrite_name
from stageloom.operators.classification import ColumnCategory
from stageloom.operators.frames import TABLE, aggregate_to_rows
from stageloom.operators.profiling import time_of_day_flags


class Conversion(Enum):
    """How a staged value is derived from raw values."""

    COPY = auto()
    DATE = auto()
    WALL_CLOCK = auto()
    LOAD_NUMBER = auto()
    LOAD_TIME = auto()
    VERSION_NUMBER = auto()
    SURROGATE = auto()


@dataclass(frozen=True)
class StagedColumn:
    """A column of a staged table and the raw columns it is derived from."""

    name: str
    conversion: Conversion
    sources: tuple[str, ...]


Layout = Sequence[StagedColumn]


@dataclass(frozen=True)
class PlainTableSpec:
    """Staging configuration for a table without catalog metadata.

    Attributes:
        view_name: Name of the staged view: ``stg_`` followed by a singular noun.
        primary_key: Primary key columns. A two-column key gets a surrogate key named after the view.
        foreign_keys: Mapping from each foreign key column to the staged name of the key it references.
        rules: Rewrite rules that produce the staged names of all other columns.
        date_only: Timestamp columns whose time component is not meaningful.
    """

    view_name: str
    primary_key: tuple[str, ...]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    rules: Rules = ()
    date_only: tuple[str, ...] = ()


_CONVERSION_BY_TYPE = {
    "DATE": Conversion.DATE,
    "TIMESTAMP_NTZ": Conversion.WALL_CLOCK,
    script_text.LOAD_NUMBER_TYPE: Conversion.LOAD_NUMBER,
    script_text.LOAD_TIME_TYPE: Conversion.LOAD_TIME,
}
_CATEGORY_BY_TYPE = {
    "DATE": ColumnCategory.DATE_TIMESTAMP,
    "TIMESTAMP_TZ": ColumnCategory.DATE_TIMESTAMP,
    "TIMESTAMP_NTZ": ColumnCategory.DATE_TIMESTAMP,
    "BOOLEAN": ColumnCategory.BOOLEAN,
    "TEXT": ColumnCategory.TEXT,
    "NUMBER": ColumnCategory.NUMERIC,
    "FLOAT": ColumnCategory.NUMERIC,
}


def stage(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Apply ``layout`` to produce one staged row per raw row."""
    types = _column_types(raw_df)
    return raw_df.select(
        *(_build_staged_expr(column, types).alias(column.name) for column in layout)
    )


def count_lossy_conversions(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Count the input values and lossy conversions for each staged column that can lose information.

    A date conversion is lossy if it drops a time of day that the layout does not keep in another column.
    A numeric conversion is lossy if it returns null although all its inputs are non-null.
    """
    types = _column_types(raw_df)
    time_flags = time_of_day_flags(raw_df)
    wall_clock_sources = {
        column.sources
        for column in layout
        if column.conversion is Conversion.WALL_CLOCK
    }
    metrics = []
    for column in layout:
        if column.conversion in (
            Conversion.LOAD_NUMBER,
            Conversion.VERSION_NUMBER,
            Conversion.SURROGATE,
        ):
            is_lossy = _build_staged_expr(column, types).isNull()
        elif (
            column.conversion is Conversion.DATE
            and column.sources not in wall_clock_sources
        ):
            is_lossy = time_flags.get(column.sources[0].upper(), F.lit(False))
        else:
            continue
        has_input = F.expr(
            " AND ".join(f"{quoted(source)} IS NOT NULL" for source in column.sources)
        )
        metrics.append(
            F.struct(
                F.lit(column.name),
                F.count_if(has_input),
                F.count_if(has_input & is_lossy),
            )
        )
    return aggregate_to_rows(
        raw_df, metrics, "staged_column string, input_values bigint, lost_values bigint"
    )


def find_layout_error(layout: Layout, raw_columns: Sequence[str]) -> str | None:
    """Return an error message if ``layout`` cannot be applied to ``raw_columns``, otherwise None."""
    duplicates = sorted(
        name
        for name, count in Counter(column.name for column in layout).items()
        if count > 1
    )
    if duplicates:
        return f"staged names clash: {', '.join(duplicates)}"
    required = {source.lower() for column in layout for source in column.sources}
    missing = sorted(required - {name.lower() for name in raw_columns})
    return f"raw rows lack columns: {', '.join(missing)}" if missing else None


def layouts_by_table(plan_df: DataFrame) -> DataFrame:
    """Return each table's ``view_name``, its ordered planned ``columns`` and how many tables share that view name."""
    details = (
        "column_order",
        "column_name",
        "origin",
        "new_column_name",
        "new_column_type",
        "new_column_expression",
    )
    by_table = plan_df.groupBy(
        *TABLE, F.expr("'stg_' || lower(new_table_name) AS view_name")
    )
    layouts_df = by_table.agg(
        F.sort_array(F.collect_list(F.struct(*details))).alias("columns")
    )
    return layouts_df.withColumn(
        "namesakes", F.count("*").over(Window.partitionBy("table_schema", "view_name"))
    )


def staged_column_from_plan(plan_row: Row) -> StagedColumn:
    """Build a staged column from a row of the column plan, lowercasing all names."""
    sources = (plan_row.column_name,)
    if plan_row.origin in ("key", "link"):
        conversion, sources = Conversion.SURROGATE, script_text.parse_surrogate_parts(
            plan_row.new_column_expression
        )
    elif plan_row.origin == "version":
        conversion = Conversion.VERSION_NUMBER
    else:
        conversion = _CONVERSION_BY_TYPE.get(plan_row.new_column_type, Conversion.COPY)
    return StagedColumn(
        plan_row.new_column_name.lower(),
        conversion,
        tuple(name.lower() for name in sources),
    )


def infer_plain_layout(schema: StructType, spec: PlainTableSpec) -> Layout:
    """Infer the layout of a table without catalog metadata from its schema and spec."""
    columns: list[tuple[ColumnCategory, StagedColumn]] = []
    if len(spec.primary_key) == 2:
        name = f"{spec.view_name.removeprefix('stg_')}_id"
        columns.append(
            (
                ColumnCategory.PRIMARY_KEY,
                StagedColumn(name, Conversion.SURROGATE, spec.primary_key),
            )
        )
    for raw in schema:
        name = spec.foreign_keys.get(raw.name) or rewrite_name(raw.name, spec.rules)
        if raw.name in spec.date_only:
            outputs = {name: Conversion.DATE}
        elif isinstance(raw.dataType, (TimestampType, TimestampNTZType)):
            outputs = {
                name: Conversion.WALL_CLOCK,
                f"{name.removesuffix('_at')}_date": Conversion.DATE,
            }
        else:
            outputs = {name: Conversion.COPY}
        category = _infer_plain_category(
            raw.name, name, to_logical_type(raw.dataType).name, spec
        )
        columns += [
            (category, StagedColumn(alias, conversion, (raw.name,)))
            for alias, conversion in outputs.items()
        ]
    return [
        column
        for _, column in sorted(columns, key=lambda entry: (entry[0], entry[1].name))
    ]


def _infer_plain_category(
    raw_name: str, staged_name: str, type_name: str, spec: PlainTableSpec
) -> ColumnCategory:
    if staged_name.startswith("_"):
        return ColumnCategory.ROW_ITERATION_DLT
    if spec.primary_key == (raw_name,):
        return ColumnCategory.PRIMARY_KEY
    if raw_name in spec.foreign_keys:
        return ColumnCategory.FOREIGN_KEY
    if staged_name.endswith("_id") and type_name == "NUMBER":
        return ColumnCategory.OTHER_ID
    return _CATEGORY_BY_TYPE.get(type_name, ColumnCategory.OTHER)


def _column_types(raw_df: DataFrame) -> dict[str, DataType]:
    return {column.name.lower(): column.dataType for column in raw_df.schema}


def _build_staged_expr(column: StagedColumn, types: Mapping[str, DataType]) -> Column:
    values = [F.col(quoted(source)) for source in column.sources]
    source_types = [types[source.lower()] for source in column.sources]
    value = values[0]
    is_tz_aware = isinstance(source_types[0], TimestampType)
    match column.conversion:
        case Conversion.COPY:
            return value
        case Conversion.DATE:
            return (
                conversions.utc_date(value) if is_tz_aware else value.try_cast("date")
            )
        case Conversion.WALL_CLOCK:
            return (
                conversions.to_utc_timestamp_ntz(value)
                if is_tz_aware
                else value.try_cast("timestamp_ntz")
            )
        case Conversion.LOAD_NUMBER:
            return conversions.load_number(value)
        case Conversion.LOAD_TIME:
            return conversions.load_time(value)
        case Conversion.VERSION_NUMBER:
            return conversions.version_number(value)
        case Conversion.SURROGATE:
            all_integral = all(
                to_logical_type(source_type).scale == 0 for source_type in source_types
            )
            return (
                conversions.surrogate_key(*values)
                if all_integral
                else F.lit(None).cast("decimal(24,0)")
            )
