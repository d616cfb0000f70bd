"""Helpers for rewriting and matching table and column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageloom.conventions import Conventions, Rules

START, END = "^", "$"
_STRIP_ANCHOR_RULES: Rules = ((START, ""), (END, ""))


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def replace_all(text: Column | str, rules: Rules) -> Column:
    """Apply literal replacements in order, replacing all occurrences of each."""
    result = F.col(text) if isinstance(text, str) else text
    for old, new in rules:
        result = F.replace(result, F.lit(old), F.lit(new))
    return result


def apply_rules(name: Column | str, rules: Rules) -> Column:
    """Apply ordered rewrite rules to a name, with ``^`` and ``$`` as start and end anchors.

    A rule that matches an anchor consumes it, so at most one prefix rule and one suffix rule can apply.
    """
    return replace_all(
        F.concat(F.lit(START), name, F.lit(END)), (*rules, *_STRIP_ANCHOR_RULES)
    )


def rewrite_name(name: str, rules: Rules) -> str:
    """Rewrite a Python string, such as a schema field name, the same way :func:`apply_rules` rewrites a column."""
    name = START + name + END
    for old, new in (*rules, *_STRIP_ANCHOR_RULES):
        name = name.replace(old, new)
    return name


def standard_column_name(name: Column | str, conventions: Conventions) -> Column:
    """Standardize a column name: apply the rewrite rules and exact-match renames, then strip ``^`` and ``$``."""
    rewritten = replace_all(name, conventions.column_rules)
    if conventions.column_renames:
        renames = F.create_map(
            *(F.lit(text) for pair in conventions.column_renames for text in pair)
        )
        rewritten = F.coalesce(F.try_element_at(renames, rewritten), rewritten)
    return replace_all(rewritten, _STRIP_ANCHOR_RULES)


def warehouse_match_key(name: Column | str) -> Column:
    """Build a join key from a warehouse name by removing underscores, which the loader inserts between words."""
    return F.replace(name, F.lit("_"))


def source_match_key(name: Column | str) -> Column:
    """Build a join key from a source name that matches the :func:`warehouse_match_key` of its replica."""
    return F.upper(warehouse_match_key(name))


def standard_key_name(table_name: Column | str = "new_table_name") -> Column:
    """Return the standard name for a table's primary key, ``<table_name>_ID``."""
    return F.concat(table_name, F.lit("_ID"))
