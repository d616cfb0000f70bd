"""Low-cost approximations of the exact profiling and key validation metrics. None of them shuffles raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageloom.functions.names import quoted
from stageloom.operators.frames import aggregate_to_rows, create_literal_df
from stageloom.operators.profiling import count_times_of_day, time_of_day_flags

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_CARDINALITY_PRECISION = 14
# A frequent-items sketch of this size has a count error of at most 0.03 percent of the rows.
_TRACKED_VALUES = 10_000
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# At this sample size, a margin of 0.03 is six standard errors, and a proportion of 0.01 is virtually always detected.
_SAMPLE_VALUES = 10_000


def estimate_cardinality(rows: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def build_metrics(name: str) -> Column:
        hashed = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        estimate = F.expr(
            f"hll_sketch_estimate(hll_sketch_agg({hashed}, {_CARDINALITY_PRECISION}))"
        )
        return F.struct(F.lit(name.upper()), F.count(quoted(name)), estimate)

    schema = "column_name string, filled_count bigint, approx_distinct bigint"
    return aggregate_to_rows(rows, map(build_metrics, rows.columns), schema)


def frequent_values(column: Column, min_fraction: float) -> Column:
    """Build an approximate aggregate of the values in at least ``min_fraction`` of non-null rows (``item``, ``count``)."""
    max_items = int(1 / min_fraction) + 1
    top_items = F.call_function(
        "approx_top_k",
        column,
        F.lit(max_items),
        F.lit(max(_TRACKED_VALUES, 10 * max_items)),
    )
    min_count = F.count(column) * min_fraction
    return F.filter(
        top_items,
        lambda entry: entry["item"].isNotNull() & (entry["count"] >= min_count),
    )


def estimate_hot_keys(
    rows: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Find every value that makes up at least ``min_fraction`` of a column, and none below half that threshold."""
    hot_key_exprs = (
        F.struct(
            F.lit(name.upper()),
            frequent_values(F.col(quoted(name)).cast("bigint"), 0.75 * min_fraction),
        )
        for name in columns
    )
    schema = "column_name string, frequent array<struct<key_value bigint, approx_rows bigint>>"
    return aggregate_to_rows(rows, hot_key_exprs, schema).select(
        "column_name", F.inline("frequent")
    )


def estimate_lag(
    rows: DataFrame, event_time_column: str, load_time_column: str
) -> DataFrame:
    """Estimate quantiles of the lag in seconds between two timezone-naive timestamps, per load date."""
    # timestampdiff would treat both as local times and be an hour off across a daylight saving transition.
    lag = f"(({load_time_column} - {event_time_column}) DIV INTERVAL '0.000001' SECOND) / 1e6"
    return (
        rows.selectExpr(f"date({load_time_column}) AS load_date", f"{lag} AS lag")
        .groupBy("load_date")
        .agg(
            F.count("lag").alias("row_count"),
            F.percentile_approx("lag", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "lags"
            ),
        )
        .filter("row_count > 0")
        .selectExpr(
            "load_date",
            "row_count",
            "lags[0] AS lag_p50",
            "lags[1] AS lag_p90",
            "lags[2] AS lag_p99",
        )
    )


def screen_timestamps(
    rows: DataFrame, sample_values: int = _SAMPLE_VALUES, seed: int = 0
) -> DataFrame:
    """Sample each timestamp column to estimate the fraction of its values with a time component.

    A single scan draws nested samples, each a quarter of the previous one, by assigning every row a random depth.
    Each column uses the smallest sample with at least ``sample_values`` values; sparse columns fall back to all rows.
    """
    flags = time_of_day_flags(rows)
    with_depth = rows.withColumn("sample_depth", F.floor(-F.log(4.0, 1 - F.rand(seed))))
    counts = count_times_of_day(with_depth, flags, "sample_depth")
    zero_counts = create_literal_df(
        rows.sparkSession, [(0, name, 0, 0) for name in flags], counts.schema.toDDL()
    )
    cumulative_window = Window.partitionBy("column_name").orderBy(
        F.desc("sample_depth")
    )
    sample_counts = F.struct(
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in ("total_rows", "has_time_count")
        )
    )
    return (
        counts.union(zero_counts)
        .withColumn("sample", sample_counts)
        .filter(f"sample.total_rows >= {sample_values} OR sample_depth = 0")
        .groupBy("column_name")
        .agg(F.min("sample").alias("sample"))
        .selectExpr(
            "column_name",
            "sample.has_time_count / greatest(sample.total_rows, 1) AS time_share",
            "sample.has_time_count = 0 AS needs_full_scan",
        )
    )
