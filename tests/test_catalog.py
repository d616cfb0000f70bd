"""Tests for source and warehouse catalog reconciliation and index export parsing."""

from dataclasses import replace
from unittest import mock

from stageloom.conventions import DEFAULTS
from stageloom.operators import reconcile
from stageloom.plans.catalog import COLUMN_MAP
from stageloom.plans.keys import INDEX_QUARANTINE
from stageloom.sources.index_export import (
    INDEX_FIELDS,
    format_index_line,
    parse_index_lines,
)
from tests.datasets import core_database
from tests.support import (
    Dataset,
    as_multiset,
    collect_dict,
    stopped_before_commit,
    collect_distinct,
)


def test_tables_match_across_naming_styles(awkward):
    mappings = collect_distinct(
        awkward.run("table_map"), "table_name", "ms_table_name", "new_table_name"
    )
    assert ("JOB_APPLICATIONS", "JobApplications", "JOB_APPLICATION") in mappings
    assert ('RÉSUMÉ,"V2"', 'Résumé,"v2"', 'RÉSUMÉ,"V2"') in mappings
    assert ("PRICELIST", "PriceList", "PRICELIST") in mappings


def test_unmatched_tables_report_reason(awkward):
    assert collect_dict(awkward.run("unmatched_tables"), "table_name", "reason") == {
        "XDLT_A": "out_of_scope",
        "REPORT": "out_of_scope",
        "Xdlt_A": "no_partner",
        "Report": "no_partner",
        "NeverCopied": "no_partner",
        "PRICE_LIST": "ambiguous",
    }


def test_unmatched_columns_suggest_closest_name(awkward):
    assert collect_distinct(
        awkward.run("unmatched_columns"),
        "side",
        "column_name",
        "closest_name",
        "edit_distance",
    ) == {
        ("source", "Weight", "WEIGHT_KG", 2),
        ("warehouse", "WEIGHT_KG", "Weight", 2),
        ("source", "Aisle", None, None),
        ("source", "Amount", None, None),
    }


def test_conventions_configure_rules_schemas_and_exclusions(awkward, tmp_path):
    conventions = replace(
        DEFAULTS,
        table_rules=(("^HEN$", "CHICKEN"),),
        column_renames=(),
        schemas=("LIVEDB_SHOP",),
        excluded_tables=(("LIVEDB_SHOP", "EGG"),),
        excluded_columns=(("LIVEDB_SHOP", "HEN", "EGG_ID"),),
    )
    dataset = awkward.writing_to(tmp_path)
    table_map = collect_dict(
        dataset.run("table_map", conventions=conventions),
        "table_name",
        "new_table_name",
    )
    assert (table_map["HEN"], table_map["ORDERS"]) == ("CHICKEN", "ORDERS")
    assert not {"EGG", "USERS"} & table_map.keys()
    column_map_df = dataset.run("column_map", conventions=conventions)
    assert collect_distinct(
        column_map_df.filter("table_name = 'HEN'"), "column_name"
    ) == {("ID",)}


def test_interrupted_incremental_merge_resumes_and_matches_full_build(
    awkward, tmp_path
):
    dataset = awkward.writing_to(tmp_path)
    with stopped_before_commit(COLUMN_MAP, after=1):
        dataset.run("metadata_incremental_merge")
    assert ("PRICE_LIST",) in collect_distinct(
        dataset.store.read(COLUMN_MAP), "table_name"
    )

    changes_df = dataset.run("metadata_incremental_merge").filter("action <> 'kept'")
    assert collect_distinct(
        changes_df, "table_name", "action", "columns_before", "columns_after"
    ) == {
        ("PRICE_LIST", "deleted", 2, 0),
        ("PRICELIST", "inserted", 0, 1),
    }
    assert collect_distinct(dataset.run("metadata_incremental_merge"), "action") == {
        ("kept",)
    }
    full_build_df = awkward.run("column_map")
    assert as_multiset(
        dataset.store.read(COLUMN_MAP).select(full_build_df.columns)
    ) == as_multiset(full_build_df)


def test_merge_rematches_only_changed_tables_and_downstream_jobs_reuse_map(
    spark, tmp_path
):
    db = core_database()
    dataset = Dataset(spark, db.write(tmp_path / "in"), tmp_path / "out")
    dataset.run("metadata_incremental_merge")
    db.source_table("dbo.Jobs", ["Rank"])
    db.add(
        "wh_columns",
        table_schema="LIVEDB_DBO",
        table_name="JOBS",
        column_name="RANK",
        data_type="NUMBER",
    )
    db.write(dataset.data_dir)
    with mock.patch.object(
        reconcile, "match_columns", wraps=reconcile.match_columns
    ) as match_columns_spy:
        dataset.run("metadata_incremental_merge")
        assert dataset.run("column_plan").filter("column_name = 'RANK'").count() == 1
    (call,) = match_columns_spy.call_args_list
    assert collect_distinct(call.args[0], "table_name") == {("JOBS",)}


def test_index_parser_enforces_strict_grammar(spark):
    # The invalid lines are synthetic test data.
    expected_statuses = {
        "a,b,c,1,0,,NULL": "ok",
        '"a","b,""x""","c\nd","TRUE",fAlSe,"",""': "ok",
        'a,b,"' + 'x""' * 50_000 + '",,,,': "ok",
        "a,b,c,1,0,": "malformed",
        "a,b,c,1,0,,,": "malformed",
        'a,b"b,c,1,0,,': "malformed",
        'a,"b" ,c,1,0,,': "malformed",
        'a,b,c,1,0,,"open': "malformed",
        "table_schema,table_name": "malformed",
        " ": "malformed",
        'a,"NULL",c,yes,0,,': "missing_name",
        "a,b,c,yes,0,,": "bad_flag",
        "a,b,c,, 1,,": "bad_flag",
    }
    skipped_lines = [None, "", '"table_schema",,,,,,']
    parsed_df = parse_index_lines(
        spark.createDataFrame(
            [(line,) for line in [*expected_statuses, *skipped_lines]], "line string"
        )
    )
    assert collect_dict(parsed_df, "line", "status") == expected_statuses
    assert collect_distinct(parsed_df.filter("is_unique"), *INDEX_FIELDS) == {
        ("a", "b", "c", True, False, None, None),
        ("a", 'b,"x"', "c\nd", True, False, None, None),
    }
    valid_df = parsed_df.filter("status = 'ok'").select(*INDEX_FIELDS)
    assert as_multiset(
        parse_index_lines(valid_df.select(format_index_line().alias("line"))).select(
            *INDEX_FIELDS
        )
    ) == as_multiset(valid_df)


def test_invalid_index_lines_are_quarantined_with_raw_text(awkward):
    lines_df = awkward.run("index_csv_ingest")
    quarantined = collect_distinct(
        awkward.store.read(INDEX_QUARANTINE), "file_name", "line", "status"
    )
    assert quarantined == {("export.csv", "(21 rows affected)", "malformed")}
    assert awkward.store.read("metadata/indexes").count() == lines_df.count() - 1
