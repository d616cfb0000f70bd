"""Exact profiling of raw tables. Each profile scans a column once, regardless of how many metrics it reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from stageloom.functions.conversions import comparison_key, has_time_of_day, load_number
from stageloom.functions.names import quoted
from stageloom.operators.frames import (
    aggregate_to_rows,
    create_literal_df,
    union_all,
    union_by_table,
)
from stageloom.runtime import run_concurrently

PROFILE_KEY = ["table_name", "column_name"]
_NULL_LENGTH_EXPR = "int(NULL)"

Tables = Mapping[str, DataFrame]
"""DataFrames keyed by the table name used in reports."""


def profile_tables(
    tables: Tables, profiler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``profiler`` on each table and union the results, with ``table_name`` as the first column."""
    spark = next(iter(tables.values())).sparkSession
    return union_by_table(
        dict(
            zip(tables, run_concurrently(spark, profiler, tables.values()), strict=True)
        )
    )


def timestamp_columns(rows: DataFrame) -> list[str]:
    """Return the names of all timestamp columns, with or without a time zone."""
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (TimestampType, TimestampNTZType))
    ]


def time_of_day_flags(rows: DataFrame) -> dict[str, Column]:
    """Map each timestamp column's uppercase name to an expression that flags non-midnight values."""

    def build_flag(name: str) -> Column:
        if isinstance(rows.schema[name].dataType, TimestampType):
            return has_time_of_day(quoted(name))
        return F.expr(f"{quoted(name)} <> CAST(date({quoted(name)}) AS timestamp_ntz)")

    return {name.upper(): build_flag(name) for name in timestamp_columns(rows)}


def count_times_of_day(
    rows: DataFrame, flags: Mapping[str, Column], *group_by: str
) -> DataFrame:
    """Compute ``total_rows`` and ``has_time_count`` per group and flagged column in a single aggregation."""
    counts = (
        F.struct(F.lit(name), F.count(flag), F.count_if(flag))
        for name, flag in flags.items()
    )
    return aggregate_to_rows(
        rows,
        counts,
        "column_name string, total_rows bigint, has_time_count bigint",
        *group_by,
    )


def profile_timestamps(rows: DataFrame) -> DataFrame:
    """Report whether each timestamp column of a table or stream is date-only (all midnight, or empty)."""
    return count_times_of_day(rows, time_of_day_flags(rows)).selectExpr(
        "column_name",
        "total_rows",
        "total_rows - has_time_count AS date_only_count",
        "has_time_count",
        "has_time_count = 0 AS is_date_only",
    )


def find_date_only_drift(tables: Tables) -> DataFrame:
    """Find each timestamp column's first load with a non-midnight value, and count the values and loads before it."""

    def count_per_load(rows: DataFrame) -> DataFrame:
        flags = time_of_day_flags(rows)
        names_df = create_literal_df(
            rows.sparkSession, [(name,) for name in flags], "column_name string"
        )
        return union_all([count_times_of_day(rows, flags, "_dlt_load_id"), names_df])

    first_timed_load = F.expr("min(if(has_time_count > 0, load_number, NULL))")
    is_before_drift = "load_number IS NOT NULL AND (first_timed_load IS NULL OR load_number < first_timed_load)"
    return (
        profile_tables(tables, count_per_load)
        .groupBy(*PROFILE_KEY, load_number(F.col("_dlt_load_id")).alias("load_number"))
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.sum("has_time_count").alias("has_time_count"),
        )
        .withColumn(
            "first_timed_load", first_timed_load.over(Window.partitionBy(*PROFILE_KEY))
        )
        .withColumn("clean", F.expr(f"if({is_before_drift}, total_rows, 0)"))
        .groupBy(*PROFILE_KEY, "first_timed_load")
        .agg(
            F.expr("sum(clean) AS clean_values"),
            F.expr("count_if(clean > 0) AS clean_loads"),
        )
        .withColumn(
            "drifted", F.expr("first_timed_load IS NOT NULL AND clean_values > 0")
        )
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Compute the row count, null count, exact distinct count and maximum length of every column.

    All tables are unpivoted into one DataFrame of integers and one of short strings, and each is grouped
    once. Partial aggregation combines duplicates before the shuffle, so frequent values do not cause skew.
    """
    spark = next(iter(tables.values())).sparkSession
    column_lookup, integral_dfs, string_dfs = [], [], []
    for table_name, rows in tables.items():
        integral_exprs, string_exprs = [], []
        for field in rows.schema:
            column_id = F.lit(len(column_lookup))
            column_lookup.append((len(column_lookup), table_name, field.name.upper()))
            if (integral_value := _as_integral(field)) is not None:
                integral_exprs.append(
                    (column_id, integral_value, F.expr(_NULL_LENGTH_EXPR))
                )
            else:
                string_exprs.append((column_id, *_as_string_and_length(field)))
        integral_dfs += _unpivot_columns(rows, integral_exprs)
        string_dfs += _unpivot_columns(rows, string_exprs)
    stats_df = union_all(
        _aggregate_value_stats(union_all(dfs))
        for dfs in (integral_dfs, string_dfs)
        if dfs
    )
    return (
        create_literal_df(
            spark, column_lookup, "column_id int, table_name string, column_name string"
        )
        .join(stats_df, "column_id", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .drop("column_id")
    )


def count_repeated_rows(rows: DataFrame) -> DataFrame:
    """Compute statistics on the exact duplicate rows in a table."""
    comparison_keys = (
        comparison_key(field).alias(f"value_{index}")
        for index, field in enumerate(rows.schema)
    )
    return (
        rows.groupBy(*comparison_keys)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            "count(*) AS distinct_rows",
            "count_if(count > 1) AS repeated_groups",
            "coalesce(max(count), 0) AS most_copies",
        )
    )


def _unpivot_columns(
    rows: DataFrame, column_exprs: list[tuple[Column, Column, Column]]
) -> list[DataFrame]:
    if not column_exprs:
        return []
    stack_args = (expr for exprs in column_exprs for expr in exprs)
    return [
        rows.select(F.stack(F.lit(len(column_exprs)), *stack_args)).toDF(
            "column_id", "value", "length"
        )
    ]


def _aggregate_value_stats(unpivoted_df: DataFrame) -> DataFrame:
    return (
        unpivoted_df.groupBy("column_id", "value")
        .agg(F.count("*").alias("count"), F.max("length").alias("length"))
        .groupBy("column_id")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("bigint(max(length)) AS max_length"),
        )
    )


def _as_integral(field: StructField) -> Column | None:
    name = quoted(field.name)
    if isinstance(field.dataType, (IntegralType, BooleanType)):
        return F.expr(f"bigint({name})")
    if isinstance(field.dataType, DateType):
        return F.expr(f"bigint(unix_date({name}))")
    return F.unix_micros(name) if isinstance(field.dataType, TimestampType) else None


def _as_string_and_length(field: StructField) -> tuple[Column, Column]:
    name = quoted(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return comparison_key(field).cast("string"), F.length(name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        # Adding zero normalises -0.0 to 0.0.
        string_expr = f"string({name} + 0)"
    else:
        string_expr = (
            f"string({name})"
            if isinstance(field.dataType, AtomicType)
            else f"to_json({name})"
        )
    return F.expr(string_expr), F.expr(_NULL_LENGTH_EXPR)
