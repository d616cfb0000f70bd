"""Impact analysis of naming rule changes on the staged views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.operators.frames import TABLE


def find_changed_views(
    current_views: DataFrame, proposed_views: DataFrame
) -> DataFrame:
    """Diff two ``scripts.build_views`` results, returning a row per table whose script was changed, added or removed.

    A column is redefined if it exists in both views with different expressions. A change is breaking if an existing
    query could fail or change meaning: the view is renamed, or a column is removed or redefined.
    """

    def select_for_diff(views: DataFrame, version: str) -> DataFrame:
        definitions = "transform(items, item -> struct(item.new_column_name AS name, item.select_item AS text))"
        select_exprs = (
            f"'STG_' || new_table_name AS {version}_view",
            f"ddl_script AS {version}_script",
            f"{definitions} AS {version}",
        )
        return views.selectExpr(*TABLE, *select_exprs)

    changed_names = "transform(concat(array_except(old, new), array_except(new, old)), item -> item.name)"
    column_diffs = {
        "added_columns": "array_except(new.name, old.name)",
        "removed_columns": "array_except(old.name, new.name)",
        "redefined_columns": f"array_intersect(array_intersect(old.name, new.name), {changed_names})",
    }
    diff_exprs = (
        f"if(size({diff}) = 0, NULL, array_join(sort_array({diff}), ',')) AS {name}"
        for name, diff in column_diffs.items()
    )
    is_breaking = "(old_view <> new_view) IS TRUE OR coalesce(removed_columns, redefined_columns) IS NOT NULL"
    return (
        select_for_diff(current_views, "old")
        .join(select_for_diff(proposed_views, "new"), TABLE, "full")
        .filter("NOT old_script <=> new_script")
        .withColumns(
            {
                version: F.expr(f"coalesce({version}, array())")
                for version in ("old", "new")
            }
        )
        .selectExpr(*TABLE, "old_view", "new_view", *diff_exprs)
        .selectExpr("*", f"{is_breaking} AS breaking")
    )
