"""Measure the containment of ID column values in parent keys to help discover undeclared foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stageloom.functions.names import quoted
from stageloom.operators.frames import create_literal_df, union_all
from stageloom.operators.key_tests import Key
from stageloom.runtime import materialize

_BITS_PER_WORD = 63
# At this sample size, a margin of 0.05 on a proportion is nine standard errors.
_SAMPLE_VALUES = 8192
_HASH_RANGE = 2**62


def find_id_columns(tables: Mapping[str, DataFrame]) -> list[Key]:
    """Return the integer columns whose names end in ``_id``."""
    return [
        Key(table_name, (field.name,))
        for table_name, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, IntegralType) and field.name.endswith("_id")
    ]


def measure_containment(
    tables: Mapping[str, DataFrame], children: Sequence[Key], parents: Sequence[Key]
) -> DataFrame:
    """Compute the exact number of distinct values that each child column shares with each parent key.

    All columns are unpivoted and grouped by value once, giving each value a bitmask of the columns
    that contain it. Only the few distinct bitmasks are then exploded into child-parent pairs.
    """
    columns = list(dict.fromkeys([*parents, *children]))
    word_columns = [
        f"word_{i}" for i in range((len(columns) - 1) // _BITS_PER_WORD + 1)
    ]
    bit_mask = f"shiftleft(1L, column_id % {_BITS_PER_WORD})"
    word_index = f"int(column_id DIV {_BITS_PER_WORD})"
    member_ids = f"filter(sequence(0, {len(columns) - 1}), column_id -> (array({', '.join(word_columns)})[{word_index}] & {bit_mask}) <> 0)"
    # Use explode_outer: with a plain explode, the optimizer would infer a filter and evaluate it for every value.
    overlap_counts = materialize(
        _unpivot_values(tables, columns, columns)
        .groupBy("value")
        .agg(
            *(
                F.expr(f"bit_or(if({word_index} = {i}, {bit_mask}, 0)) AS {name}")
                for i, name in enumerate(word_columns)
            )
        )
        .groupBy(*word_columns)
        .count()
        .selectExpr(f"{member_ids} AS members", "count")
        .withColumn("child_id", F.explode_outer("members"))
        .withColumn(
            "parent_id",
            F.expr(
                f"explode(filter(members, id -> id < {len(parents)} OR id = child_id))"
            ),
        )
        .groupBy("child_id", "parent_id")
        .agg(F.sum("count").alias("shared_values"))
    )
    cardinalities = overlap_counts.filter("child_id = parent_id")
    return (
        _build_candidate_pairs(tables, columns, children, parents)
        .join(overlap_counts, ["child_id", "parent_id"], "left")
        .join(
            cardinalities.selectExpr("child_id", "shared_values AS distinct_values"),
            "child_id",
            "left",
        )
        .join(
            cardinalities.selectExpr("parent_id", "shared_values AS parent_values"),
            "parent_id",
            "left",
        )
        .fillna(0, ["distinct_values", "shared_values"])
        .selectExpr(
            "table_name",
            "column_name",
            "parent_table",
            "distinct_values",
            "shared_values",
            "try_divide(shared_values, distinct_values) AS containment",
            "try_divide(shared_values, parent_values) AS coverage",
        )
    )


def estimate_containment(
    tables: Mapping[str, DataFrame],
    children: Sequence[Key],
    parents: Sequence[Key],
    sample_values: int = _SAMPLE_VALUES,
) -> DataFrame:
    """Estimate containment by joining a sample of each child's distinct values to the full parent keys.

    Sampling by hash avoids bias toward frequent values, and the error does not grow with the parent's
    size as it would if both sides were sampled. Only the samples are shuffled.
    """
    columns = list(dict.fromkeys([*parents, *children]))
    child_values = _unpivot_values(tables, columns, children)
    cardinalities = dict(
        child_values.groupBy("column_id")
        .agg(F.approx_count_distinct("value"))
        .collect()
    )
    hash_thresholds = [
        _HASH_RANGE * sample_values // max(cardinalities.get(i, 0), sample_values)
        for i in range(len(columns))
    ]
    is_sampled = f"pmod(xxhash64(value), {_HASH_RANGE}) < array({', '.join(map(str, hash_thresholds))})[column_id]"
    sample = materialize(
        child_values.filter(is_sampled)
        .distinct()
        .withColumnRenamed("column_id", "child_id")
    )
    match_counts = (
        _unpivot_values(tables, columns, parents)
        .join(sample, "value")
        .groupBy("child_id", F.col("column_id").alias("parent_id"))
        .agg(F.count_distinct("value").alias("hits"))
    )
    return (
        _build_candidate_pairs(tables, columns, children, parents)
        .join(match_counts, ["child_id", "parent_id"], "left")
        .join(sample.groupBy("child_id").count(), "child_id", "left")
        .selectExpr(
            "table_name",
            "column_name",
            "parent_table",
            "coalesce(hits, 0) / count AS approx_containment",
        )
    )


def _unpivot_values(
    tables: Mapping[str, DataFrame], columns: list[Key], selected: Sequence[Key]
) -> DataFrame:
    """Unpivot the non-null values of the ``selected`` columns, tagging each with its column's index in ``columns``."""
    unpivoted_dfs = []
    for table_name, df in tables.items():
        stack_args = [
            f"{columns.index(key)}, bigint({quoted(key.columns[0])})"
            for key in selected
            if key.table == table_name
        ]
        if stack_args:
            unpivoted_dfs.append(
                df.selectExpr(
                    f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_id, value)"
                )
            )
    return union_all(unpivoted_dfs).filter("value IS NOT NULL")


def _build_candidate_pairs(
    tables: Mapping[str, DataFrame],
    columns: list[Key],
    children: Sequence[Key],
    parents: Sequence[Key],
) -> DataFrame:
    records = (
        (
            columns.index(child),
            columns.index(parent),
            child.table,
            child.columns[0].upper(),
            parent.table,
        )
        for child in children
        for parent in parents
        if child != parent
    )
    schema = "child_id int, parent_id int, table_name string, column_name string, parent_table string"
    return create_literal_df(next(iter(tables.values())).sparkSession, records, schema)
