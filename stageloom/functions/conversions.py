"""Conversions from raw values to staged values.

All conversions are independent of the session time zone and ANSI mode. Values that cannot be converted
become null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    VariantType,
)

from stageloom.functions.names import quoted

SURROGATE_BASE = 10**12
"""Each part of a two-column composite key occupies twelve decimal digits of the surrogate key."""

_SECONDS_PER_DAY = 86_400
_MICROS_PER_DAY = _SECONDS_PER_DAY * 1_000_000
_LOAD_ID_PATTERN = r"\A[0-9]{1,11}(\.[0-9]{1,7})?\z"
_DIGEST_LENGTH = 64


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr(
        "INTERVAL '0.000001' SECOND"
    ) * F.unix_micros(instant)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def has_time_of_day(instant: Column | str) -> Column:
    """Check whether a timestamp has a time other than midnight UTC."""
    return F.unix_micros(instant) % _MICROS_PER_DAY != 0


def load_number(load_id: Column) -> Column:
    """Parse a load id as exact epoch seconds, returning null unless it matches the plain decimal format."""
    return F.when(load_id.rlike(_LOAD_ID_PATTERN), load_id).cast("decimal(18,7)")


def load_time(load_id: Column) -> Column:
    """Return the load's start time in UTC, truncated to microseconds."""
    return to_utc_timestamp_ntz(load_number(load_id).cast("timestamp"))


def version_number(row_version: Column) -> Column:
    """Decode a row version of one to eight bytes as an unsigned big-endian integer."""
    digits = F.conv(F.hex(row_version), 16, 10)
    return F.when(F.length(row_version).between(1, 8), digits).cast("decimal(20,0)")


def fits_surrogate(key_part: Column) -> Column:
    """Check whether a key part is within the range the surrogate key can encode."""
    return key_part.between(0, SURROGATE_BASE - 1)


def unchecked_surrogate_key(first: Column, second: Column) -> Column:
    """Compute the surrogate key without range checks. Exact for 64-bit parts, but out-of-range pairs can collide."""
    return (second.cast("decimal(19,0)") * SURROGATE_BASE + first).cast("decimal(38,0)")


def surrogate_key(first: Column, second: Column) -> Column:
    """Combine two key columns into a surrogate key. To prevent collisions, return null if either is out of range."""
    in_range = fits_surrogate(first) & fits_surrogate(second)
    return F.when(in_range, unchecked_surrogate_key(first, second)).cast(
        "decimal(24,0)"
    )


def comparison_key(field: StructField) -> Column:
    """Return an equality-preserving key of at most 64 bytes for a column.

    Long string and binary values are replaced with their SHA-256 digest, so grouping never shuffles them.
    A digest is longer than any unhashed value, so the two cannot collide.
    """
    value = F.col(quoted(field.name))
    if not isinstance(field.dataType, (StringType, BinaryType)):
        return value
    digest = F.sha2(value, 256).cast(field.dataType)
    return F.when(F.octet_length(value) >= _DIGEST_LENGTH, digest).otherwise(value)


def row_hash(fields: Iterable[StructField], seed: int = 0) -> Column:
    """Hash the columns to 64 bits. Unlike Spark's built-in hash, this encodes null positions and supports any type."""
    hash_args = [str(seed)]
    for field in fields:
        name = quoted(field.name)
        is_primitive = isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, VariantType
        )
        hash_args += [f"{name} IS NULL", name if is_primitive else f"to_json({name})"]
    return F.expr(f"xxhash64({', '.join(hash_args)})")
