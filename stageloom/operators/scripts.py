"""Generate the warehouse DDL scripts for staged views and combine them into deployment files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.conventions import Conventions
from stageloom.operators.classification import VIEW_ORDER, category_name
from stageloom.operators.frames import TABLE, create_literal_df
from stageloom.operators.ordering import with_running_totals

DEPLOYMENT_ORDER = ["table_schema", "new_table_name", "table_name"]

# Templates for the generated files. The view template takes the view name, source table and select list.
_SEPARATOR = "-- " + "=" * 64
_BUNDLE_SEPARATOR = "-- " + "=" * 70
_VIEW_SCRIPT_TEMPLATE = f"""{_SEPARATOR}
-- View: %1$s
-- Source: %2$s
{_SEPARATOR}

CREATE OR REPLACE VIEW %1$s AS
SELECT
%3$s
FROM %2$s
;
"""
_BUNDLE_HEADER = f"""{_BUNDLE_SEPARATOR}
-- Combined View Deployment Script for %s
-- Total Views: %s
{_BUNDLE_SEPARATOR}
"""
_MASTER_HEADER = f"""{_SEPARATOR}
-- Master View Deployment Script
-- Total Views: %s
{_SEPARATOR}

"""
_MASTER_FRAGMENT_TEMPLATE = "-- Schema: %s | Table: %s\n%s"


def view_columns(classified_df: DataFrame, conventions: Conventions) -> DataFrame:
    """Return the columns of tables that get a view, each with its category label and SQL select item."""
    value_expr = (
        "concat_ws('::', coalesce(new_column_expression, column_name), new_column_type)"
    )
    item = F.expr(
        f"if({value_expr} = new_column_name, new_column_name, {value_expr} || ' AS ' || new_column_name)"
    )
    included_df = classified_df.filter(
        ~F.col("table_name").isin(list(conventions.viewless_tables))
    )
    return included_df.withColumns(
        {"category_name": category_name(), "select_item": item}
    )


def build_views(
    select_items_df: DataFrame, table_map: DataFrame, conventions: Conventions
) -> DataFrame:
    """Build each table's view DDL and its select ``items``, with a heading before each category's first column."""

    def format_select_item(item: Column, index: Column) -> Column:
        is_same_category = F.get("items", index - 1)["column_category"].eqNullSafe(
            item["column_category"]
        )
        heading = F.concat(
            F.lit("    -- Category: "),
            category_name(item["column_category"]),
            F.lit("\n"),
        )
        return F.concat(
            F.when(is_same_category, "").otherwise(heading),
            F.lit("    "),
            item["select_item"],
        )

    select_list = F.array_join(F.transform("items", format_select_item), ",\n")
    source_table = F.concat_ws(".", F.lit(conventions.raw_database or None), *TABLE)
    script = F.format_string(
        _VIEW_SCRIPT_TEMPLATE, _full_view_name(conventions), source_table, select_list
    )
    return (
        select_items_df.groupBy(*TABLE)
        .agg(
            F.sort_array(F.collect_list(F.struct(*VIEW_ORDER, "select_item"))).alias(
                "items"
            )
        )
        .join(table_map, TABLE)
        .select(
            *TABLE,
            "new_table_name",
            F.expr("table_schema || '/STG_' || new_table_name || '.sql' AS file_path"),
            script.alias("ddl_script"),
            "items",
        )
    )


def deduplicate_scripts_by_path(scripts_df: DataFrame) -> DataFrame:
    """Keep the script with the smallest table name for each file path, and count the other tables it shadows."""
    return (
        scripts_df.groupBy("file_path")
        .agg(
            F.expr("min(struct(table_name, table_schema, ddl_script)) AS chosen"),
            F.expr("count(*) - 1 AS shadowed_tables"),
        )
        .select("file_path", "chosen.*", "shadowed_tables")
    )


def build_bundle_fragments(scripts_df: DataFrame) -> DataFrame:
    """Build each schema's deployment file as ``text`` fragments, to be concatenated in deployment order.

    Headers have null table names, so they sort first. A writer can stream the fragments regardless of schema size.
    """
    headers_df = scripts_df.groupBy("table_schema").agg(_bundle_header().alias("text"))
    bodies_df = scripts_df.selectExpr(*DEPLOYMENT_ORDER, r"'\n' || ddl_script AS text")
    fragments_df = bodies_df.unionByName(headers_df, allowMissingColumns=True)
    return fragments_df.withColumn(
        "file_path", F.expr("table_schema || '/_DEPLOY_ALL.sql'")
    )


def build_bundle_scripts(scripts_df: DataFrame) -> DataFrame:
    """Build each schema's deployment file as a single string, which must fit in memory."""
    sorted_scripts = F.sort_array(
        F.collect_list(F.struct("new_table_name", "table_name", "ddl_script"))
    )
    return scripts_df.groupBy("table_schema").agg(
        F.count("*").alias("view_count"),
        F.concat_ws("\n", _bundle_header(), sorted_scripts["ddl_script"]).alias(
            "combined_script"
        ),
    )


def build_master_fragments(scripts_df: DataFrame) -> DataFrame:
    """Build the deployment script for all schemas as numbered fragments, each with its starting byte offset."""
    text = F.format_string(
        _MASTER_FRAGMENT_TEMPLATE, "table_schema", "new_table_name", "ddl_script"
    )
    size_with_newline = F.expr("octet_length(text) + 1")
    numbered_df, totals = with_running_totals(
        scripts_df.select(*DEPLOYMENT_ORDER, text.alias("text")),
        DEPLOYMENT_ORDER,
        piece_number=F.lit(1),
        end_byte=size_with_newline,
    )
    view_count = totals["piece_number"]
    header = _MASTER_HEADER % view_count
    fragments_df = numbered_df.select(
        "piece_number",
        F.col("end_byte") - size_with_newline + len(header.encode("utf-8")),
        F.expr(rf"if(piece_number < {view_count}, text || '\n', text)"),
    )
    schema = "piece_number bigint, start_byte bigint, piece_text string"
    return create_literal_df(scripts_df.sparkSession, [(0, 0, header)], schema).union(
        fragments_df
    )


def build_inventory(scripts_df: DataFrame, conventions: Conventions) -> DataFrame:
    """List all views, numbered in deployment order, with their names, paths and script lengths."""
    lengths_df = scripts_df.selectExpr(
        *DEPLOYMENT_ORDER, "file_path", "bigint(length(ddl_script)) AS script_length"
    )
    numbered_df, _ = with_running_totals(
        lengths_df, DEPLOYMENT_ORDER, view_number=F.lit(1)
    )
    return numbered_df.select(
        "view_number",
        "table_schema",
        F.expr("table_name AS source_table"),
        F.expr("new_table_name AS view_name"),
        _full_view_name(conventions).alias("full_view_name"),
        "file_path",
        "script_length",
    )


def statistics_per_schema(scripts_df: DataFrame) -> DataFrame:
    """Compute the view count, distinct view name count and mean script length for each schema."""
    return scripts_df.groupBy("table_schema").agg(
        F.count("*").alias("table_count"),
        F.count_distinct("new_table_name").alias("unique_table_count"),
        F.avg(F.length("ddl_script")).alias("avg_script_length"),
    )


def count_columns_per_category(classified_df: DataFrame) -> DataFrame:
    """Count the staged columns and distinct tables for each category."""
    return classified_df.groupBy(category_name().alias("category_name")).agg(
        F.count("*").alias("column_count"),
        F.count_distinct(*TABLE).alias("table_count"),
    )


def _full_view_name(conventions: Conventions) -> Column:
    database = F.lit(conventions.view_database or None)
    return F.concat_ws(
        ".", database, "table_schema", F.expr("'STG_' || new_table_name")
    )


def _bundle_header() -> Column:
    return F.format_string(_BUNDLE_HEADER, "table_schema", F.count("*"))
