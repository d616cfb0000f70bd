"""Helpers for the two document columns the operators require: ``doc_id`` and ``text``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(text: Column | str = "text") -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key() -> Column:
    """Build a key that distinguishes documents even if ``doc_id`` is null or duplicated. Sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
