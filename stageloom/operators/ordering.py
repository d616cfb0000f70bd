"""Compute global row numbers and running totals without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageloom.runtime import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], **amounts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add a global running total for each integer amount, and also return the grand totals.

    ``order_by`` must uniquely identify a row. Totals include the current row, so ``lit(1)`` yields row
    numbers starting at 1. Rows are range-partitioned and summed in parallel, then each partition is offset
    by the sum of the preceding ones; only the per-partition sums are collected to the driver. Sampling the
    range boundaries reads ``df`` an extra time, so materialize expensive inputs first.
    """
    partitioned = materialize(
        df.withColumns(amounts)
        .repartitionByRange(*order_by)
        .withColumn("range_id", F.spark_partition_id())
    )
    partition_sums = partitioned.groupBy("range_id").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    subtotals = {row.range_id: row for row in partition_sums.collect()}
    range_ids = range(max(subtotals, default=0) + 1)
    running_window = (
        Window.partitionBy("range_id")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals, totals = {}, {}
    for name in amounts:
        *offsets, totals[name] = accumulate(
            (subtotals[i][name] if i in subtotals else 0 for i in range_ids), initial=0
        )
        offset = F.expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})[range_id]"
        )
        running_totals[name] = offset + F.sum(name).over(running_window)
    return partitioned.withColumns(running_totals).drop("range_id"), totals
