"""Joins that handle data skew, where a few hot keys account for much of a table.

Spark splits skewed join partitions automatically only when both sides come directly from a shuffle. A side
that was just aggregated to one row per key does not, so either it is materialized first or the join is salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.operators.estimates import frequent_values
from stageloom.runtime import materialize

# A value is hot if it would fill half a partition. This caps the number of hot values at high partition counts.
_MAX_HOT_VALUES = 50_000
# A single task can process this many rows of one value without becoming a straggler.
_HARMLESS_ROWS = 50_000
_SAMPLE_FRACTION = 0.02
# Salts are hash-partitioned, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 4


def join_summary(
    df: DataFrame, summary_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a much smaller summary with one row per key.

    The summary is materialized first, so Spark can broadcast it if it is small enough and split skewed
    partitions otherwise.
    """
    return df.join(materialize(summary_df), list(key), how)


def find_hot_keys(df: DataFrame, *keys: Sequence[str]) -> list[list[int]]:
    """Return the hashes of each key's hot values, including null, in a single pass over the key columns.

    Hot values are estimated from a sample. This affects only how a join is partitioned, never its result.
    """
    min_share = 1 / min(2 * _shuffle_partitions(df), _MAX_HOT_VALUES)
    freq_df = df.sample(_SAMPLE_FRACTION, seed=0).agg(
        *(frequent_values(F.xxhash64(*key), min_share) for key in keys)
    )
    return [
        [item for item, count in items if count > _HARMLESS_ROWS * _SAMPLE_FRACTION]
        for items in freq_df.first()
    ]


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    hot_key_hashes: Sequence[int],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``left_df`` to ``right_df``, which has few rows per key, salting hot keys to spread them over all tasks.

    ``salt_cols`` names columns that vary within a hot key. The salt is their hash, so partitioning is
    deterministic across task retries. The join key must have the same types on both sides. Hot-key rows of
    ``right_df`` are replicated, so a right join can return duplicates.
    """
    if not hot_key_hashes:
        return left_df.join(right_df, list(key), how)
    num_salts = _SALTS_PER_PARTITION * _shuffle_partitions(left_df)
    is_hot = f"xxhash64({', '.join(key)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_key_hashes)})"
    salted_df = left_df.withColumn(
        "salt",
        F.expr(f"if({is_hot}, pmod(hash({', '.join(salt_cols)}), {num_salts}), 0)"),
    )
    replicated_df = right_df.withColumn(
        "salt", F.expr(f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))")
    )
    return salted_df.join(replicated_df, [*key, "salt"], how).drop("salt")


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
