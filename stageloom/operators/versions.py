"""Operators for append-only tables, where a key has many versions that can arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from stageloom.functions.conversions import comparison_key, load_time, row_hash
from stageloom.runtime import materialize

LOAD_ID = "_dlt_load_id"
LOAD_NUMBER = "_dlt_load_id_num"
LOAD_TIME = "_dlt_load_id_at"

# A key's history is ranked in buckets of this many version numbers, which bounds the window partition size.
_VERSIONS_PER_BUCKET = 1_000_000


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, breaking ties on the other columns. Nulls sort lowest.

    Using a max aggregate lets each task reduce a key to one row before the shuffle, and makes the result
    independent of row order, duplicates and batch boundaries.
    """
    other_cols = [
        name for name in df.columns if name not in key and name not in order_by
    ]
    latest = F.max(F.struct(*order_by, *other_cols)).alias("current")
    return df.groupBy(*key).agg(latest).select(*key, "current.*").select(*df.columns)


def get_latest_values(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    **metrics: Column,
) -> DataFrame:
    """Return ``value_cols`` from the rows :func:`get_latest_rows` selects, plus ``metrics`` over all rows of each key.

    String and binary values can be large, so those outside ``value_cols`` are shuffled only as a hash. They affect the
    result only when rows tied on ``order_by`` differ in both them and a value column. A second pass compares those
    rows in full.
    """
    other_cols = [
        name for name in df.columns if name not in key and name not in order_by
    ]
    tiebreakers = other_cols[: max(map(other_cols.index, value_cols)) + 1]
    text_cols = [
        x
        for x in tiebreakers
        if x not in value_cols
        and isinstance(df.schema[x].dataType, (StringType, BinaryType))
    ]
    ranking_cols = [*order_by, *(name for name in tiebreakers if name not in text_cols)]

    def top_rows_differ(hash_col: str) -> Column:
        max_hash = F.max(F.struct(*order_by, F.col(hash_col).alias("value")))["value"]
        min_hash = F.bitwise_not(
            F.max(F.struct(*order_by, F.bitwise_not(hash_col).alias("value")))["value"]
        )
        return max_hash != min_hash

    hashes = {
        "texts_hash": row_hash(df.select(text_cols).schema),
        "wanted_hash": row_hash(df.select(*value_cols).schema),
    }
    is_tied = (
        top_rows_differ("texts_hash") & top_rows_differ("wanted_hash")
        if text_cols
        else F.lit(False)
    )
    aggregated_df = materialize(
        df.withColumns(hashes)
        .groupBy(*key)
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            *(F.max(F.struct(*ranking_cols))[name].alias(name) for name in value_cols),
            is_tied.alias("is_tied"),
        )
    )
    resolved_df = aggregated_df.filter("NOT is_tied").drop("is_tied")
    tied_df = aggregated_df.filter("is_tied")
    if not text_cols or tied_df.isEmpty():
        return resolved_df
    tied_df = materialize(tied_df.select(F.struct(*key).alias("tied_key"), *metrics))
    candidate_df = df.join(tied_df, F.struct(*key) == F.col("tied_key")).select(
        *key, *metrics, *order_by, *tiebreakers
    )
    return resolved_df.union(
        get_latest_rows(candidate_df, [*key, *metrics], order_by).select(
            *resolved_df.columns
        )
    )


def build_version_history(
    df: DataFrame,
    key: Sequence[str],
    version: str,
    value_cols: Sequence[str],
    bucket_size: int = _VERSIONS_PER_BUCKET,
) -> DataFrame:
    """Return one row per staged key and version, with its rank, next version, delivery count and ``value_cols``."""
    version_key = [*key, version]
    metrics = {"first_loaded_at": F.min(LOAD_TIME), "deliveries": F.count("*")}
    versions_df = get_latest_values(
        df.dropna(subset=version), version_key, [LOAD_NUMBER], value_cols, **metrics
    )
    versions_df = materialize(
        versions_df.withColumn(
            "stretch", F.expr(f"{version} - {version} % {bucket_size}")
        )
    )
    key_window = Window.partitionBy(*key).orderBy("stretch")
    buckets_df = (
        versions_df.groupBy(*key, "stretch")
        .agg(F.count("*").alias("size"), F.min(version).alias("first_version"))
        .select(
            *key,
            "stretch",
            (F.sum("size").over(key_window) - F.col("size")).alias("earlier_versions"),
            F.lead("first_version").over(key_window).alias("next_stretch_start"),
        )
    )
    bucket_window = Window.partitionBy(*key, "stretch").orderBy(version)
    next_version = F.coalesce(F.lead(version).over(bucket_window), "next_stretch_start")
    return versions_df.join(buckets_df, [*key, "stretch"]).select(
        *version_key,
        (F.col("earlier_versions") + F.row_number().over(bucket_window))
        .cast("int")
        .alias("version_rank"),
        next_version.alias("next_version_num"),
        next_version.isNull().alias("is_current"),
        "first_loaded_at",
        "deliveries",
        *value_cols,
    )


def find_conflicting_versions(
    raw_df: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    """Find the versions of a key that were delivered with more than one distinct payload, ignoring the load ID."""
    version_key = [*key, version]
    payload = [
        comparison_key(field)
        for field in raw_df.schema
        if field.name not in (*version_key, LOAD_ID)
    ]
    return (
        raw_df.filter(F.col(version).isNotNull())
        .groupBy(*version_key, *payload)
        .agg(F.count("*").alias("copies"))
        .groupBy(*version_key)
        .agg(F.count("*").alias("variants"), F.sum("copies").alias("row_count"))
        .filter("variants > 1")
        .select(
            F.concat_ws(",", *key).alias("key_text"),
            F.hex(version).alias("version_hex"),
            "variants",
            "row_count",
        )
    )


def summarise_loads(
    staged_df: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    """Compute the row count, distinct key count and version range of each load, including invalid load IDs."""
    return (
        staged_df.groupBy(LOAD_ID)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*key).alias("key_count"),
            F.min(version).alias("min_version"),
            F.max(version).alias("max_version"),
        )
        .withColumn("loaded_at", load_time(F.col(LOAD_ID)))
        .select(
            LOAD_ID, "loaded_at", "row_count", "key_count", "min_version", "max_version"
        )
    )


def count_changes(staged_df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Count the keys each load inserted, updated, resent at the same version, or delivered after a newer version.

    Rows are first aggregated to one per key and load, so the number of loads bounds each window partition.
    """
    earlier_loads = (
        Window.partitionBy(*key)
        .orderBy(LOAD_NUMBER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        staged_df.groupBy(*key, LOAD_NUMBER)
        .agg(F.max(version).alias("delivered"))
        .dropna(subset=[LOAD_NUMBER, "delivered"])
        .withColumn("known", F.max("delivered").over(earlier_loads))
        .groupBy(LOAD_NUMBER)
        .agg(
            F.expr("count_if(known IS NULL) AS inserted_keys"),
            F.expr("count_if(delivered > known) AS updated_keys"),
            F.expr("count_if(delivered = known) AS resent_keys"),
            F.expr("count_if(delivered < known) AS late_keys"),
        )
    )
