"""Mapping from Spark data types to warehouse logical types."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)


class LogicalType(NamedTuple):
    """A data type as listed in the warehouse catalog."""

    name: str
    precision: int | None = None
    scale: int | None = None


_TYPE_MAPPINGS = (
    (LongType, LogicalType("NUMBER", 19, 0)),
    (IntegralType, LogicalType("NUMBER", 10, 0)),
    ((FloatType, DoubleType), LogicalType("FLOAT")),
    ((StringType, CharType, VarcharType), LogicalType("TEXT")),
    (TimestampType, LogicalType("TIMESTAMP_TZ")),
    (TimestampNTZType, LogicalType("TIMESTAMP_NTZ")),
    (BooleanType, LogicalType("BOOLEAN")),
    (DateType, LogicalType("DATE")),
    (BinaryType, LogicalType("BINARY")),
)


def to_logical_type(data_type: DataType) -> LogicalType:
    """Map a Spark type to its catalog type. Nested and other unmapped types become ``VARIANT``."""
    if isinstance(data_type, DecimalType):
        return LogicalType("NUMBER", data_type.precision, data_type.scale)
    matches = (
        logical_type
        for spark_types, logical_type in _TYPE_MAPPINGS
        if isinstance(data_type, spark_types)
    )
    return next(matches, LogicalType("VARIANT"))
