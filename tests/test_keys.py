"""Tests for primary and foreign key resolution."""

from stageloom.plans.keys import LINKS, TWO_KEY_TESTS, merge_two_key_links
from stageloom.plans.metadata import StagingMetadata
from tests.datasets import core_database
from tests.support import (
    Dataset,
    as_multiset,
    collect_dict,
    stopped_before_commit,
    collect_distinct,
)


def test_generic_primary_keys_are_named_after_table(awkward):
    pk_names = collect_dict(
        awkward.run("table_key_summary"), "table_name", "new_primary_key_name"
    )
    assert pk_names["JOBS"] == "JOB_ID"
    assert pk_names["CONTACT_CHANNEL_FACT"] == "CONTACT_CHANNEL_ID"
    assert pk_names["JOB_APPLICATIONS"] == "JOB_APPLICATION_ID"
    assert (pk_names["INVOICE"], pk_names["TARIFF"]) == ("ORDER_ID", "A")
    assert (pk_names["PARCEL"], pk_names["SHELF"]) == (None, None)


def test_key_rows_include_full_composite_key_despite_duplicate_input(awkward):
    tariff_df = awkward.run("primary_keys").filter("table_name = 'TARIFF'")
    assert as_multiset(
        tariff_df.select("key_part_1", "key_part_2", "pk_column_names", "pk_columns")
    ) == {("A", "E", "A,B,C,D,E", 5): 5}


def test_reports_primary_key_gaps(awkward):
    assert collect_distinct(
        awkward.run("primary_key_gaps"), "table_name", "problem", "missing_columns"
    ) == {
        ("PARCEL", "undeclared", None),
        ("PRICELIST", "undeclared", None),
        ("SHELF", "partial", "Aisle"),
        ("TARIFF", "wide", None),
    }


def test_surrogate_key_rows_are_appended_once_with_null_source_names(awkward):
    awkward.run("surrogate_key_rows")
    surrogate_keys_df = awkward.run("surrogate_key_rows")
    assert collect_dict(surrogate_keys_df, "table_name", "numeric_parts") == {
        "JOB_APPLICATIONS": True,
        "WORDING": False,
    }
    primary_keys_df = awkward.store.read("metadata/primary_keys").filter(
        "table_name = 'WORDING'"
    )
    assert collect_dict(primary_keys_df, "ordinal_position", "ms_column_name") == {
        0: None,
        1: "TextId",
        2: "Language",
    }


def test_foreign_key_to_unique_index_resolves_to_primary_key(awkward):
    foreign_key_df = awkward.run("foreign_keys").filter("constraint_name = 'FK_Code'")
    assert collect_distinct(
        foreign_key_df, "fk_column_name", "pk_table_name", "pk_column_name"
    ) == {("ORDER_CODE", "ORDER", "ID")}
    non_direct_df = awkward.run("foreign_key_resolution_audit").filter(
        "status <> 'direct'"
    )
    assert collect_dict(non_direct_df, "constraint_name", "status") == {
        "FK_Code": "redirected",
        "FK_Hidden": "no_reference",
    }


def test_collapsed_foreign_keys_are_appended_once(awkward):
    awkward.run("collapsed_foreign_keys")
    collapsed_df = awkward.run("collapsed_foreign_keys")
    assert collect_dict(collapsed_df, "constraint_name", "parts_agree") == {
        "FK_Application--NEW": True,
        "FK_Swapped--NEW": False,
    }
    assert (
        awkward.store.read("metadata/foreign_keys")
        .filter("ordinal_position = 0")
        .count()
        == 2
    )
    review_results = collect_dict(
        awkward.run("collapsed_link_review"), "constraint_name", "part_names"
    )
    assert review_results == {"FK_Application": "same", "FK_Swapped": "swapped"}


def test_appended_key_rows_do_not_affect_results_and_are_removed_when_stale(
    spark, tmp_path
):
    db = core_database()
    dataset = Dataset(spark, db.write(tmp_path / "in"), tmp_path / "out")

    def run_and_count_key_rows(*jobs):
        for job in jobs:
            dataset.run(job)
        return [
            dataset.store.read(f"metadata/{key_type}_keys").count()
            for key_type in ("primary", "foreign")
        ]

    initial_report = as_multiset(dataset.run("staging_metadata_build"))
    assert run_and_count_key_rows("surrogate_key_rows", "collapsed_foreign_keys") == [
        6 + 1,
        8 + 1,
    ]
    assert dataset.run("key_totals").first().fk_rows == 8
    assert run_and_count_key_rows() == [6 + 1, 8 + 1]
    assert as_multiset(dataset.run("staging_metadata_build")) == initial_report
    assert run_and_count_key_rows() == [6, 8]

    run_and_count_key_rows("surrogate_key_rows", "collapsed_foreign_keys")
    db.rows["src_key_columns"] = [
        row for row in db.rows["src_key_columns"] if row["ordinal_position"] == 1
    ]
    db.write(dataset.data_dir)
    assert run_and_count_key_rows("surrogate_key_rows", "collapsed_foreign_keys") == [
        5,
        7,
    ]


def test_two_key_merge_preserves_foreign_keys_on_interruption_and_is_idempotent(
    awkward,
):
    with stopped_before_commit(LINKS, after=1):
        awkward.run("two_key_link_merge")
    assert awkward.store.read(LINKS).filter("pk_total_columns = 2").count() == 4

    table_keys_df = StagingMetadata(
        awkward.spark, str(awkward.data_dir), str(awkward.out_dir)
    ).table_keys
    merged_df = merge_two_key_links(awkward.store, table_keys_df)
    application_fks_df = merged_df.filter("pk_table_name = 'JOB_APPLICATIONS'")
    assert collect_dict(
        application_fks_df, "constraint_name", "fk_new_column_name"
    ) == {"NFK_APPLICATION_EVENTJOB_APPLICATION": "JOB_APPLICATION_ID"}
    assert as_multiset(
        merge_two_key_links(awkward.store, table_keys_df)
    ) == as_multiset(merged_df)
    assert awkward.store.read(TWO_KEY_TESTS).count() == 4


def test_cycles_block_dependent_tables_in_load_order(awkward):
    load_waves = collect_dict(awkward.run("table_load_order"), "table_name", "wave")
    assert [load_waves[name] for name in ("USERS", "ORDERS", "INVOICE", "REFUND")] == [
        1,
        2,
        3,
        4,
    ]
    assert {name for name, wave in load_waves.items() if wave is None} == {
        "HEN",
        "EGG",
        "OMELETTE",
    }
