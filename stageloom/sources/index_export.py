"""Parse and format the CSV export of source indexes, which is ingested as one row per line of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field names and data types of the export, in file order.
INDEX_FIELDS = {
    "table_schema": "string",
    "table_name": "string",
    "index_name": "string",
    "is_unique": "boolean",
    "is_primary_key": "boolean",
    "type_desc": "string",
    "pk_name": "string",
}

# Spark's CSV parser silently repairs unescaped quotes, so this regex enforces a strict grammar.
# Possessive quantifiers prevent backtracking, which keeps very long lines cheap to parse.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'
_SPLIT_EXPR = rf"""CASE
    WHEN NOT contains(line, '"') THEN split(line, ',')
    WHEN line || ',' RLIKE r'\A(?:(?:{_FIELD_PATTERN}),)++\z' THEN transform(
        regexp_extract_all(line || ',', r'({_FIELD_PATTERN}),'),
        field -> if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
END"""
_BOOLEAN_PATTERN = r"r'(?i)\A(1|0|true|false)\z'"
_STATUS_EXPR = f"""CASE
    WHEN NOT is_well_formed THEN 'malformed'
    WHEN table_schema = 'table_schema' THEN 'header'
    WHEN table_schema IS NULL OR table_name IS NULL OR index_name IS NULL THEN 'missing_name'
    WHEN is_unique NOT RLIKE {_BOOLEAN_PATTERN} OR is_primary_key NOT RLIKE {_BOOLEAN_PATTERN} THEN 'bad_flag'
    ELSE 'ok'
END"""


def parse_index_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and typed fields, which are null unless the status is ``ok``.

    Blank lines and headers are skipped. Invalid lines are marked ``malformed``, ``missing_name`` or
    ``bad_flag`` and keep their raw text so they can be quarantined and repaired.
    """
    field_exprs = (
        f"if(get(fields, {position}) IN ('', 'NULL'), NULL, get(fields, {position})) AS {name}"
        for position, name in enumerate(INDEX_FIELDS)
    )
    casts = (
        f"try_cast(if(status = 'ok', {name}, NULL) AS {dtype}) AS {name}"
        for name, dtype in INDEX_FIELDS.items()
    )
    struct_expr = f"struct(size(fields) <=> {len(INDEX_FIELDS)} AS is_well_formed, {', '.join(field_exprs)})"
    # Exploding a single-element array evaluates it once per line; a projection would be inlined at every reference.
    return (
        lines_df.filter("line <> ''")
        .selectExpr("*", f"explode(array({_SPLIT_EXPR})) AS fields")
        .selectExpr("*", f"inline(array({struct_expr}))")
        .selectExpr("*", f"{_STATUS_EXPR} AS status")
        .filter("status <> 'header'")
        .selectExpr(*lines_df.columns, "status", *casts)
    )


def format_index_line() -> Column:
    """Serialize a row's index fields as a CSV line that :func:`parse_index_lines` can read back."""
    escaped = (
        F.replace(F.col(name).cast("string"), F.lit('"'), F.lit('""'))
        for name in INDEX_FIELDS
    )
    return F.concat_ws(
        ",",
        *(
            F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit(""))
            for text in escaped
        ),
    )
