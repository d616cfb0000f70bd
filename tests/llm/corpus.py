"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  padded   on both\nsides  ",
    "ÉCOLE İstanbul STRASSE straße ΣΊΣΥΦΟΣ",
    "no\u00a0break\u2003space\x1cand\x85more",
    "日本語の文章には空白がありません。句読点だけです、はい。",
    "🙂🙃 e\u0301 \x00 \ufffd \U0010ffff",
    "it's we'll 'tis ''s x'll 12'd",
    "same " * 40,
]

_SYLLABLES = [
    "ka",
    "lo",
    "min",
    "tur",
    "es",
    "vo",
    "ré",
    "sha",
    "pi",
    "und",
    "zo",
    "qui",
]


def random_words(seed: int, word_count: int) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def text(seed: int, word_count: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(random_words(seed, word_count))


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from tuples, with at most three partitions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator creates, plus one with a dot in its name."""
    return df.withColumns({name: F.lit(f"own {name}") for name in (*names, "odd.name")})


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by the ``key`` column, asserting that its values are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
