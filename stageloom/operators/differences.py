"""Compare a table's expected rows with its actual rows. Every occurrence of a duplicate row is counted."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.functions.conversions import row_hash
from stageloom.operators.versions import LOAD_ID
from stageloom.runtime import materialize

_DUPLICATES_PER_BATCH = 10_000


class TableDiff(NamedTuple):
    """The expected rows missing from a table, their count, and the count of unexpected rows."""

    missing: DataFrame
    missing_count: int
    surplus_count: int


def compare_rows(expected: DataFrame, actual: DataFrame) -> TableDiff:
    """Compare two tables with the same columns, load by load. A table without load IDs counts as a single load.

    Each side is aggregated to a row count and checksum per load. Loads absent from ``actual`` are missing in full;
    of the rest, only those with a count or checksum mismatch are shuffled and compared row by row.
    """
    load_key = F.xxhash64(LOAD_ID) if LOAD_ID in expected.columns else F.lit(0)
    # Two hashes give 128 bits, which makes collisions negligible at any practical row count.
    hashes = [
        row_hash(expected.schema, seed).alias(f"hash_{seed}") for seed in range(2)
    ]
    expected_hashed = expected.select(
        load_key.alias("load"), *hashes, F.expr("1 AS sign"), F.struct("*").alias("row")
    )
    combined = expected_hashed.unionByName(
        actual.select(load_key.alias("load"), *hashes, F.expr("-1 AS sign")),
        allowMissingColumns=True,
    )
    load_diffs = combined.groupBy("load").agg(
        F.expr("min(sign) = 1 AS is_new"),
        F.expr("sum(sign) AS lacking"),
        F.expr("sum(sign * CAST(hash_0 AS decimal(19,0))) AS checksum"),
    )
    mismatched_loads = materialize(load_diffs.filter("lacking <> 0 OR checksum <> 0"))
    new_row_count, changed_load_count = mismatched_loads.selectExpr(
        "sum(if(is_new, lacking, 0))", "count_if(NOT is_new)"
    ).first()
    new_loads_diff = TableDiff(
        expected_hashed.join(
            mismatched_loads.filter("is_new"), "load", "left_semi"
        ).select("row.*"),
        new_row_count or 0,
        0,
    )
    if not changed_load_count:
        return new_loads_diff

    row_diffs = materialize(
        combined.join(mismatched_loads.filter("NOT is_new"), "load", "left_semi")
        .groupBy("hash_0", "hash_1")
        .agg(
            F.sum("sign").alias("lacking"),
            F.first("row", ignorenulls=True).alias("row"),
        )
        .filter("lacking <> 0")
    )
    missing_count, surplus_count = row_diffs.selectExpr(
        "sum(greatest(lacking, 0))", "sum(greatest(-lacking, 0))"
    ).first()
    missing_rows = (
        row_diffs.filter("lacking > 0")
        .selectExpr(
            "*", f"explode(sequence(0, lacking - 1, {_DUPLICATES_PER_BATCH})) AS made"
        )
        .selectExpr(
            "row",
            f"explode(sequence(1, least(lacking - made, {_DUPLICATES_PER_BATCH})))",
        )
    )
    return TableDiff(
        new_loads_diff.missing.union(missing_rows.select("row.*")),
        new_loads_diff.missing_count + missing_count,
        surplus_count,
    )
