"""Warehouse SQL for the value conversions, as used in column plans and view scripts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageloom.functions.conversions import SURROGATE_BASE

# Cast targets and expression templates in the warehouse's SQL dialect.
LOAD_NUMBER_TYPE = "NUMBER(18,7)"
LOAD_TIME_TYPE = "NUMBER(18,7)::TIMESTAMP_NTZ(9)"
_VERSION_NUMBER_TEMPLATE = "TO_NUMBER(TO_VARCHAR(%s), 'XXXXXXXXXXXXXXXX')"
_SURROGATE_TEMPLATE = f"(%s * {SURROGATE_BASE} + %s)::NUMERIC(24,0)"

_SURROGATE_PATTERN = re.compile(
    re.escape(_SURROGATE_TEMPLATE).replace("%s", "(.*)"), re.DOTALL
)


def version_number_sql(column_name: Column | str) -> Column:
    """Build the SQL expression that converts a binary row version to a number."""
    return F.format_string(_VERSION_NUMBER_TEMPLATE, column_name)


def surrogate_text(first: Column | str, second: Column | str) -> Column:
    """Build the surrogate key SQL expression from two key column names."""
    return F.format_string(_SURROGATE_TEMPLATE, second, first)


def parse_surrogate_parts(sql: str) -> tuple[str, str]:
    """Extract the first and second column names from a :func:`surrogate_text` expression."""
    second, first = _SURROGATE_PATTERN.fullmatch(sql).groups()
    return first, second
