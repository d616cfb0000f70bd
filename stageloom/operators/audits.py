"""Validation checks and audit reports for the staging metadata."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageloom.functions.names import standard_key_name
from stageloom.operators.constraints import filter_foreign_key_constraints
from stageloom.operators.foreign_keys import find_collapsible_keys
from stageloom.operators.frames import (
    CHILD_TABLE,
    COLUMN,
    CONSTRAINT,
    CONSTRAINT_PART,
    PARENT_TABLE,
    SOURCE_TABLE,
    STAGED_NAME,
    TABLE,
    create_literal_df,
    prefix_columns,
    union_all,
)
from stageloom.operators.skew import join_summary


def find_table_name_collisions(table_map: DataFrame) -> DataFrame:
    """Find tables with the same standard name. Within one schema, their views would overwrite each other."""
    schema_counts = table_map.groupBy("new_table_name", "table_schema").agg(
        F.count("*").alias("same_schema_count")
    )
    total_counts = schema_counts.groupBy("new_table_name").agg(
        F.sum("same_schema_count").alias("name_count")
    )
    counts = schema_counts.join(total_counts.filter("name_count > 1"), "new_table_name")
    collisions = join_summary(table_map, counts, ["new_table_name", "table_schema"])
    return collisions.select(
        *TABLE, "new_table_name", "name_count", "same_schema_count"
    )


def find_column_name_collisions(column_plan: DataFrame) -> DataFrame:
    """Find duplicate staged column names within each table, and list the columns that map to them."""
    return (
        column_plan.groupBy(*STAGED_NAME)
        .agg(
            F.count("*").alias("name_count"),
            F.expr(
                "array_join(sort_array(collect_list(column_name || ':' || origin)), ',') AS sources"
            ),
        )
        .filter("name_count > 1")
    )


def repeated_links(foreign_keys: DataFrame) -> DataFrame:
    """Return the foreign key rows of columns with multiple references, including the count per parent table."""
    column_key = [*CHILD_TABLE, "fk_column_name"]
    return (
        foreign_keys.withColumn(
            "column_links", F.count("*").over(Window.partitionBy(*column_key))
        )
        .filter("column_links > 1")
        .withColumn(
            "same_parent_links",
            F.count("*").over(Window.partitionBy(*column_key, *PARENT_TABLE)),
        )
        .select(
            *CONSTRAINT_PART,
            *column_key,
            *PARENT_TABLE,
            "column_links",
            "same_parent_links",
        )
    )


def find_repeated_parent_references(foreign_keys: DataFrame) -> DataFrame:
    """Find tables with multiple single-column foreign keys to one parent, which cannot all use the parent key name."""
    return (
        foreign_keys.filter("pk_columns = 1")
        .groupBy(*CHILD_TABLE, *PARENT_TABLE)
        .agg(
            F.count("*").alias("link_count"),
            F.expr(
                "array_join(sort_array(collect_set(fk_column_name)), ',') AS child_columns"
            ),
        )
        .filter("link_count > 1")
    )


def find_primary_key_issues(
    table_map: DataFrame, declared_columns: DataFrame, pk_columns: DataFrame
) -> DataFrame:
    """Find tables whose primary key is undeclared, unmapped, partially mapped, or too wide for a surrogate key."""
    missing_expr = "collect_list(if(column_name IS NULL, struct(ordinal_position, ms_column_name), NULL))"
    counts = (
        declared_columns.filter("is_primary")
        .join(
            pk_columns.select(*CONSTRAINT_PART, "column_name"), CONSTRAINT_PART, "left"
        )
        .groupBy(*SOURCE_TABLE)
        .agg(
            F.count("*").alias("declared_columns"),
            F.count("column_name").alias("resolved_columns"),
            F.expr(f"sort_array({missing_expr}).ms_column_name AS missing"),
        )
    )
    problem_expr = """CASE
        WHEN declared_columns = 0 THEN 'undeclared'
        WHEN resolved_columns = 0 THEN 'unmapped'
        WHEN resolved_columns < declared_columns THEN 'partial'
        WHEN resolved_columns > 2 THEN 'wide'
    END"""
    return (
        table_map.join(counts, SOURCE_TABLE, "left")
        .fillna(0, ["declared_columns", "resolved_columns"])
        .selectExpr(
            *TABLE,
            f"{problem_expr} AS problem",
            "declared_columns",
            "resolved_columns",
            "if(resolved_columns < declared_columns, array_join(missing, ','), NULL) AS missing_columns",
        )
        .dropna(subset="problem")
    )


def audit_foreign_key_resolution(
    constraints: DataFrame,
    declared_columns: DataFrame,
    indexed_references: DataFrame,
    table_map: DataFrame,
    foreign_keys: DataFrame,
    direct_keys: DataFrame,
) -> DataFrame:
    """Report whether each declared foreign key was resolved directly, redirected, or left unresolved and why."""
    declared_fks = filter_foreign_key_constraints(declared_columns)
    count_inputs = {
        "declared_columns": declared_fks,
        "resolved_columns": foreign_keys,
        "direct_columns": direct_keys,
    }
    counts = (
        union_all(
            df.selectExpr(*CONSTRAINT_PART, f"'{name}' AS counter")
            for name, df in count_inputs.items()
        )
        .repartition(*CONSTRAINT)
        .distinct()
        .groupBy(*CONSTRAINT)
        .agg(
            *(
                F.expr(f"count_if(counter = '{name}') AS {name}")
                for name in count_inputs
            )
        )
    )
    status_expr = """CASE
        WHEN new_table_name IS NULL THEN 'child_unmapped'
        WHEN unique_constraint_schema IS NULL OR unique_constraint_name IS NULL THEN 'no_reference'
        WHEN index_count IS NULL THEN 'no_index'
        WHEN index_count > 1 THEN 'ambiguous_index'
        WHEN resolved_columns = 0 OR resolved_columns < declared_columns THEN 'incomplete'
        WHEN direct_columns = 0 THEN 'redirected'
        ELSE 'direct'
    END"""
    return (
        filter_foreign_key_constraints(constraints)
        .select(*CONSTRAINT, *prefix_columns("ms_", TABLE))
        .distinct()
        .join(table_map, SOURCE_TABLE, "left")
        .join(indexed_references, CONSTRAINT, "left")
        .join(counts, CONSTRAINT, "left")
        .fillna(0, list(count_inputs))
        .selectExpr(*CONSTRAINT, f"{status_expr} AS status", *count_inputs)
    )


def audit_foreign_key_naming(
    foreign_keys: DataFrame, table_map: DataFrame
) -> DataFrame:
    """Report whether each single-column foreign key matches its parent key's name and the standard key name."""
    verdict_expr = """CASE
        WHEN fk_new_column_name <> pk_new_column_name THEN 'differs'
        WHEN pk_new_column_name = standard_name THEN 'standard'
        ELSE 'equal_only'
    END"""
    parents = table_map.select(
        *prefix_columns("pk_", TABLE), standard_key_name().alias("standard_name")
    )
    return (
        foreign_keys.filter("pk_columns = 1")
        .join(parents, PARENT_TABLE)
        .selectExpr(
            *CONSTRAINT_PART,
            "fk_table_name",
            "fk_new_column_name",
            "pk_table_name",
            "pk_new_column_name",
            "standard_name",
            f"{verdict_expr} AS verdict",
        )
    )


def audit_id_columns(
    classified_columns: DataFrame, table_keys: DataFrame, pk_columns: DataFrame
) -> DataFrame:
    """For each ``_ID`` column, count the tables with a primary key of that name, and flag columns not in any key."""
    key_name_counts = table_keys.groupBy(
        F.expr("new_primary_key_name AS new_column_name")
    ).count()
    key_columns = pk_columns.selectExpr(*COLUMN, "true AS is_key_part").distinct()
    id_columns = classified_columns.filter(
        "new_column_name LIKE '%_ID' AND NOT startswith(new_column_name, '_')"
    )
    return join_summary(
        id_columns.join(key_columns, COLUMN, "left"),
        key_name_counts,
        ["new_column_name"],
        "left",
    ).selectExpr(
        *TABLE,
        "column_order",
        "new_column_name",
        "coalesce(count, 0) AS key_tables",
        "count IS NOT NULL AS known_as_key",
        "is_pk = 0 AND is_fk = 0 AND is_key_part IS NULL AS undeclared",
    )


def audit_bitmask_foreign_keys(
    foreign_keys: DataFrame, column_plan: DataFrame
) -> DataFrame:
    """List all foreign keys of tables with a bitmask foreign key, and whether each is staged under its new name."""
    flagged_fks = foreign_keys.withColumn(
        "is_bitmask", F.expr("endswith(fk_column_name, '_BW')")
    )
    staged_df = column_plan.select(
        *prefix_columns("fk_", [*COLUMN, "new_column_name"])
    ).distinct()
    return (
        flagged_fks.join(
            flagged_fks.filter("is_bitmask").select(*CHILD_TABLE),
            CHILD_TABLE,
            "left_semi",
        )
        .join(staged_df.withColumn("is_staged", F.lit(True)), staged_df.columns, "left")
        .selectExpr(
            *CONSTRAINT_PART,
            "fk_table_name",
            "fk_column_name",
            "fk_new_column_name",
            "pk_table_name",
            "is_bitmask",
            "is_staged IS NOT NULL AS has_staged_column",
        )
    )


def audit_date_casts(column_plan: DataFrame, profile: DataFrame) -> DataFrame:
    """List timestamp columns cast to dates, with the reason and the number of values that lose a time component."""
    return (
        column_plan.filter(
            "origin = 'source' AND new_column_type = 'DATE' AND data_type <> 'DATE'"
        )
        .join(profile, COLUMN, "left")
        .selectExpr(
            *COLUMN,
            "new_column_name",
            "if(is_date_only, 'profile', 'name') AS decided_by",
            "total_rows",
            "has_time_count",
        )
    )


def audit_collapsed_foreign_keys(foreign_keys: DataFrame) -> DataFrame:
    """List each collapsed foreign key with its underlying child and parent columns.

    Swapped key columns need review: the surrogate keys only match if the declared order is intentional.
    """
    verdict_expr = """CASE
        WHEN fk_key_part_1 = pk_key_part_1 AND fk_key_part_2 = pk_key_part_2 THEN 'same'
        WHEN fk_key_part_1 = pk_key_part_2 AND fk_key_part_2 = pk_key_part_1 THEN 'swapped'
        ELSE 'renamed'
    END"""
    return find_collapsible_keys(foreign_keys).selectExpr(
        *CONSTRAINT,
        *CHILD_TABLE,
        "fk_key_part_1",
        "fk_key_part_2",
        *PARENT_TABLE,
        "pk_key_part_1",
        "pk_key_part_2",
        "pk_new_primary_key_name AS surrogate_name",
        f"{verdict_expr} AS part_names",
    )


def find_resolution_differences(
    by_position: DataFrame, by_rank: DataFrame
) -> DataFrame:
    """Find foreign key columns that resolve to different parents by position and by rank, or by only one method."""
    column_key = [*CONSTRAINT, *CHILD_TABLE, "fk_column_name"]
    parent_expr = "concat_ws('.', pk_table_schema, pk_table_name, pk_column_name)"
    resolutions = {"parent_by_position": by_position, "parent_by_rank": by_rank}
    return (
        union_all(
            df.selectExpr(*column_key, f"{parent_expr} AS {name}")
            for name, df in resolutions.items()
        )
        .groupBy(*column_key)
        .agg(*(F.min(name).alias(name) for name in resolutions))
        .filter("NOT parent_by_position <=> parent_by_rank")
    )


def summarize_column_renames(column_plan: DataFrame) -> DataFrame:
    """Count the tables and schemas affected by each source column rename."""
    return (
        column_plan.filter("origin = 'source' AND new_column_name <> column_name")
        .groupBy("column_name", "new_column_name")
        .agg(
            F.count("*").alias("table_count"),
            F.count_distinct("table_schema").alias("schema_count"),
        )
    )


def find_unhandled_affixes(pk_columns: DataFrame) -> DataFrame:
    """List table name prefixes and suffixes around the key's stem, and count how often the naming rules strip them."""
    is_handled = F.col("new_column_name") == standard_key_name()
    return (
        pk_columns.filter("pk_columns = 1 AND endswith(column_name, '_ID')")
        .withColumn(
            "stem", F.expr("left(column_name, length(column_name) - length('_ID'))")
        )
        .filter("stem <> '' AND stem <> table_name AND contains(table_name, stem)")
        .groupBy(
            F.expr("left(table_name, instr(table_name, stem) - 1) AS prefix"),
            F.expr(
                "substr(table_name, instr(table_name, stem) + length(stem)) AS suffix"
            ),
        )
        .agg(
            F.count("*").alias("table_count"),
            F.count_if(is_handled).alias("handled_count"),
            F.min(F.when(~is_handled, F.col("table_name"))).alias("example_table"),
        )
    )


def count_keys(
    pk_columns: DataFrame, foreign_keys: DataFrame, collapsed_fks: DataFrame
) -> DataFrame:
    """Return one row of reconciliation totals: tables by key width, primary key columns and foreign key rows."""
    count_inputs = [
        pk_columns.groupBy(*TABLE, "pk_columns").agg(F.count("*").alias("key_rows")),
        foreign_keys.select("fk_columns"),
        collapsed_fks.select("fk_expression"),
    ]
    return union_all(count_inputs).selectExpr(
        "count(pk_columns) AS total_tables",
        "count_if(pk_columns = 1) AS one_pk_column",
        "count_if(pk_columns = 2) AS two_pk_columns",
        "count_if(pk_columns > 2) AS more_pk_columns",
        "coalesce(sum(key_rows), 0) AS total_columns",
        "count(fk_columns) AS fk_rows",
        "count_if(fk_columns = 2) AS two_column_fk_rows",
        "count(fk_expression) AS collapsed_fk_rows",
    )


def union_violations(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Union the violations of all checks into a common schema: check name, affected table and the full row as JSON."""

    def format_violations(name: str, df: DataFrame) -> DataFrame:
        table_key = TABLE if "table_name" in df.columns else CHILD_TABLE
        return df.select(F.lit(name), *table_key, F.to_json(F.struct("*"))).toDF(
            "check_name", *TABLE, "finding"
        )

    return union_all(format_violations(name, df) for name, df in checks.items())


def summarize_checks(violations: DataFrame, check_names: list[str]) -> DataFrame:
    """Return one summary row per check, including checks with no violations."""
    names_df = create_literal_df(
        violations.sparkSession, [(name,) for name in check_names], "check_name string"
    )
    return (
        union_all([violations, names_df])
        .groupBy("check_name")
        .agg(
            F.count("table_name").alias("violations"),
            F.count_distinct(*TABLE).alias("tables_affected"),
        )
        .withColumn("passed", F.expr("violations = 0"))
    )
