"""Validate many primary and foreign keys at once, with a single shuffle of their values.

A key and all references to it form a key group (``family``), whose members' rows are counted per value. Each parent is
therefore read and shuffled once, however many tables reference it. Each member scans only its own columns, so members
of the same table are read in parallel, and low-cardinality members are aggregated separately from high-cardinality ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType

from stageloom.functions.names import quoted
from stageloom.operators.frames import create_literal_df, union_all
from stageloom.operators.key_tests import Key, Reference, resolve_join_key_types

_CHECKS_SCHEMA = (
    "family int, member int, table_name string, kind string, key_columns string"
)
_METRIC_EXPRESSIONS = {
    "row_count": "sum(count)",
    "null_rows": "sum(count) FILTER (WHERE NOT is_complete)",
    "distinct_keys": "count_if(is_complete)",
    "bad_rows": "sum(count) FILTER (WHERE is_complete AND if(member = 0, count > 1, counts[0] = 0))",
}


class _KeyGroup(NamedTuple):
    """A key and the data types used to compare its columns."""

    key: Key
    types: tuple[DataType, ...]


def validate_declared_keys(
    tables: Mapping[str, DataFrame],
    keys: Sequence[Key],
    references: Sequence[Reference],
) -> DataFrame:
    """Return one row of metrics per key (``kind`` primary) and reference (foreign), even for empty tables.

    Rows with a null in any key column count as ``null_rows`` and are not validated. Of the rest, ``bad_rows`` counts
    those with a duplicate primary key or an orphaned foreign key. Every occurrence of a duplicate row is counted.
    """
    key_groups: dict[_KeyGroup, list[Key]] = {}
    checks = []
    for checked_key, parent in [
        *((key, None) for key in keys),
        *((ref.child, ref.parent) for ref in references),
    ]:
        group = _build_key_group(tables, checked_key, parent or checked_key)
        members = key_groups.setdefault(group, [group.key])
        if parent:
            members.append(checked_key)
        member_id, kind = (len(members) - 1, "foreign") if parent else (0, "primary")
        checks.append(
            (
                list(key_groups).index(group),
                member_id,
                checked_key.table,
                kind,
                ",".join(checked_key.columns),
            )
        )

    key_values = _union_key_values(tables, key_groups)
    count_exprs = ", ".join(
        f"count_if(member = {member_id})"
        for member_id in range(max(map(len, key_groups.values())))
    )
    value_counts = key_values.groupBy(*key_values.drop("member").columns).agg(
        F.expr(f"array({count_exprs}) AS counts")
    )
    metrics = (
        value_counts.selectExpr(
            "family", "is_complete", "counts", "posexplode(counts) AS (member, count)"
        )
        .filter("count > 0")
        .groupBy("family", "member")
        .agg(
            *(
                F.expr(expression).alias(name)
                for name, expression in _METRIC_EXPRESSIONS.items()
            )
        )
    )
    report = create_literal_df(key_values.sparkSession, checks, _CHECKS_SCHEMA).join(
        metrics, ["family", "member"], "left"
    )
    return report.drop("family", "member").fillna(0)


def _build_key_group(
    tables: Mapping[str, DataFrame], checked_key: Key, parent: Key
) -> _KeyGroup:
    types = resolve_join_key_types(
        tables[checked_key.table],
        checked_key.columns,
        tables[parent.table],
        parent.columns,
    )
    return _KeyGroup(
        parent,
        tuple(
            LongType() if isinstance(dtype, IntegralType) else dtype for dtype in types
        ),
    )


def _union_key_values(
    tables: Mapping[str, DataFrame], key_groups: Mapping[_KeyGroup, Sequence[Key]]
) -> DataFrame:
    """Union all members' key values. Columns with the same position and type share a slot; unused slots are null."""
    slots = list(
        dict.fromkeys(slot for group in key_groups for slot in enumerate(group.types))
    )
    output_names = [
        "family",
        "member",
        "is_complete",
        *(f"slot_{i}" for i in range(len(slots))),
    ]
    scans = []
    for group_id, (group, members) in enumerate(key_groups.items()):
        for member_id, key in enumerate(members):
            columns_by_slot = dict(
                zip(enumerate(group.types), map(quoted, key.columns), strict=True)
            )
            is_complete = F.expr(
                " AND ".join(
                    f"{column} IS NOT NULL" for column in columns_by_slot.values()
                )
            )
            values = (
                F.expr(columns_by_slot.get((position, dtype), "NULL")).cast(dtype)
                for position, dtype in slots
            )
            scans.append(
                tables[key.table]
                .select(F.lit(group_id), F.lit(member_id), is_complete, *values)
                .toDF(*output_names)
            )
    return union_all(scans)
