"""Tests for custom naming conventions and the rule change impact report."""

from collections import defaultdict
from dataclasses import replace

from stageloom.conventions import DEFAULTS
from stageloom.equivalent_sql import equivalent_sql
from tests.datasets import DatabaseBuilder
from tests.support import Dataset, collect_dict, collect_sorted


def test_impact_report_covers_each_change_type(spark, tmp_path):
    db = DatabaseBuilder()
    db.table("a.Licence", "Id", "Id")
    db.table("a.Users", "Id RightsBw", "Id")
    db.table("a.TariffGrid", "Id", "Id")
    db.table("a.Card", "ExpiryOn:TIMESTAMP_TZ")
    db.table("a.Person", "DateOfBirth:TIMESTAMP_TZ")
    db.table("a.Pass", "ExpiryDate:DATE")
    db.table("a.Fare", "GridId")
    db.link("a.Fare", "FK_Grid", "GridId", "a.PK_TariffGrid")
    dataset = Dataset(spark, db.write(tmp_path / "in"), tmp_path / "out")
    all_columns = "TARIFF_GRID_ID,_DLT_LOAD_ID,_DLT_LOAD_ID_AT,_DLT_LOAD_ID_NUM"
    assert collect_sorted(dataset.run("rule_change_impact").drop("table_schema")) == [
        ("CARD", "STG_CARD", "STG_CARD", None, "EXPIRY_AT", None, True),
        (
            "LICENCE",
            "STG_LICENCE",
            "STG_LICENSE",
            "LICENSE_ID",
            "LICENCE_ID",
            None,
            True,
        ),
        ("PASS", "STG_PASS", "STG_PASS", None, None, "EXPIRY_DATE", True),
        ("PERSON", "STG_PERSON", "STG_PERSON", "BIRTH_AT", None, None, False),
        ("TARIFF_GRID", "STG_TARIFF_GRID", None, None, all_columns, None, True),
        ("USERS", "STG_USER", "STG_USER", None, "RIGHTS_ID", None, True),
    ]


def test_impact_report_on_sample_matches_diff_of_sql_builds(sample):
    # Express the proposed conventions as text replacements in the equivalent SQL.
    proposed_replacements = {
        "['JOB_APPLICATIONS>": "['LICENCE>LICENSE', 'JOB_APPLICATIONS>",
        "contains(column_name, 'BIRTH')": "contains(column_name, 'EXPIRY')",
        "\nWHERE ends_with(column_name, '_BW')": "\nWHERE column_name LIKE '%!_BW' ESCAPE '!'"
        " AND table_name NOT IN ('USERS', 'RECRUITER')",
    }

    def build_views(replacements, excluded_table):
        scripts_sql = equivalent_sql("view_scripts")
        items_sql = equivalent_sql("view_select_items")
        for old, new in replacements.items():
            scripts_sql = scripts_sql.replace(old, new)
            items_sql = items_sql.replace(old, new)
        views_by_table = defaultdict(lambda: (None, None, {}))
        for row in sample.sql(
            f"FROM ({scripts_sql}) WHERE table_name <> '{excluded_table}'"
        ).to_pylist():
            views_by_table[row["table_schema"], row["table_name"]] = (
                f"STG_{row['new_table_name']}",
                row["ddl_script"],
                {},
            )
        for row in sample.sql(
            f"FROM ({items_sql}) WHERE table_name <> '{excluded_table}'"
        ).to_pylist():
            columns = views_by_table[row["table_schema"], row["table_name"]][2]
            columns.setdefault(row["new_column_name"], set()).add(row["select_item"])
        return views_by_table

    proposed_views = build_views(proposed_replacements, "TARIFF_GRID")
    expected = []
    for table, (old_view, old_script, old_columns) in sorted(
        build_views({}, "").items()
    ):
        new_view, new_script, new_columns = proposed_views[table]
        if new_script != old_script:
            changed = {
                name
                for name in old_columns.keys() & new_columns.keys()
                if old_columns[name] != new_columns[name]
            }
            column_diffs = [
                ",".join(sorted(names)) or None
                for names in (
                    new_columns.keys() - old_columns,
                    old_columns.keys() - new_columns,
                    changed,
                )
            ]
            expected.append(
                (
                    *table,
                    old_view,
                    new_view,
                    *column_diffs,
                    old_view != new_view or any(column_diffs[1:]),
                )
            )
    assert collect_sorted(sample.run("rule_change_impact")) == expected != []


def test_views_and_raw_tables_can_use_different_databases(awkward, tmp_path):
    conventions = replace(DEFAULTS, raw_database="LANDING", view_database="CLEAN")
    unqualified_ddl = collect_dict(
        awkward.run("view_scripts"), "table_name", "ddl_script"
    )["HEN"]
    qualified_df = awkward.writing_to(tmp_path).run(
        "view_scripts", conventions=conventions
    )
    expected = unqualified_ddl.replace(
        " LIVEDB_SHOP.STG_", " CLEAN.LIVEDB_SHOP.STG_"
    ).replace(" LIVEDB_", " LANDING.LIVEDB_")
    assert (
        collect_dict(qualified_df, "table_name", "ddl_script")["HEN"]
        == expected
        != unqualified_ddl
    )
