"""Tests for reports on a synthetic catalog small enough to compute the expected rows by hand."""

import pytest

from tests.datasets import DatabaseBuilder
from tests.support import Dataset, collect_dict, collect_sorted

A, B = "LIVEDB_A", "LIVEDB_B"


@pytest.fixture(scope="module")
def library(spark, tmp_path_factory):
    db = DatabaseBuilder()
    db.table(
        "a.Book", "Id Title:TEXT AuthorId EditorId GenreBw MoodBw Paid:BOOLEAN", "Id"
    )
    db.table("a.LookupAuthor", "AuthorId DateOfBirth:TIMESTAMP_TZ", "AuthorId")
    db.table("a.GenreFact", "GenreBw", "GenreBw")
    db.table("a.BookCover", "BookId", "BookId")
    db.table("a.Loan", "BookId ReaderId", "BookId ReaderId")
    db.table("b.Book", "Id", "Id")
    db.table("b.BookFact", "Id Code:TEXT", "Id")
    db.table("b.Fine", "BookId ReaderId")
    db.link("a.Book", "FK_Author", "AuthorId", "a.PK_LookupAuthor")
    db.link("a.Book", "FK_AuthorAgain", "AuthorId", "a.PK_LookupAuthor")
    db.link("a.Book", "FK_Editor", "EditorId", "a.PK_LookupAuthor")
    db.link("a.Book", "FK_Genre", "GenreBw", "a.PK_GenreFact")
    db.link("a.Book", "FK_Mood", "MoodBw", "a.PK_GenreFact")
    db.link("a.BookCover", "FK_Cover", "BookId", "a.PK_Book")
    db.link("a.Loan", "FK_Lent", "BookId", "a.PK_BookCover")
    db.link("a.Loan", "FK_Fined", "ReaderId", "b.UQ_Fine")
    db.link("b.Fine", "FK_Loan", "BookId ReaderId", "a.PK_Loan")
    db.constraint("b.Fine", "UQ_Fine", "UNIQUE", ["ReaderId"])
    db.index("b.Fine", "UQ_Fine", "", "0", "UQ_Fine")
    db.index("b.BookFact", "UQ_Code", "1", "0", "PK_Stale")
    db.index("b.BookFact", "IX_Code", "1", "0")
    db.index("b.BookFact", "IX_Code", "0", "0")
    db.index("b.NeverCopied", "PK_NeverCopied", "1", "1")
    dataset = Dataset(
        spark,
        db.write(tmp_path_factory.mktemp("library")),
        tmp_path_factory.mktemp("out"),
    )
    dataset.run("staging_metadata_build")
    return dataset


def test_master_keys_link_only_to_differently_named_tables(library):
    assert collect_sorted(library.run("master_key_links")) == [
        (A, "BOOK", 1, "BOOK_ID", True, 1, True, B, "BOOK_FACT"),
        (A, "BOOK_COVER", 1, "BOOK_ID", False, 3, True, A, "BOOK"),
        (A, "GENRE_FACT", 1, "GENRE_ID", True, 0, False, None, None),
        (A, "LOAN", 1, "BOOK_ID", False, 3, True, A, "BOOK"),
        (A, "LOAN", 2, "READER_ID", False, 0, False, None, None),
        (A, "LOOKUP_AUTHOR", 1, "AUTHOR_ID", True, 0, False, None, None),
        (B, "BOOK", 1, "BOOK_ID", True, 1, True, B, "BOOK_FACT"),
        (B, "BOOK_FACT", 1, "BOOK_ID", True, 2, True, A, "BOOK"),
    ]


def test_unique_indexes_use_last_definition_and_resolve_primary_key(library):
    assert collect_sorted(
        library.run("unique_indexes")
        .filter("table_schema = 'b'")
        .drop("table_schema", "type_desc")
    ) == [
        ("Book", "PK_Book", True, True, "PK_Book"),
        ("BookFact", "PK_BookFact", True, True, "PK_BookFact"),
        ("BookFact", "UQ_Code", True, False, "PK_BookFact"),
        ("Fine", "UQ_Fine", None, False, "UQ_Fine"),
    ]


def test_key_totals(library):
    assert collect_sorted(library.run("key_totals")) == [
        (7, 6, 1, 0, 6 + 2 * 1, 9, 2, 1)
    ]


def test_key_totals_reconcile_on_sample_dataset(sample):
    totals = sample.run("key_totals").first()
    wide_pk_column_count = sample.run("primary_keys").filter("pk_columns > 2").count()
    assert (
        totals.total_tables
        == totals.one_pk_column + totals.two_pk_columns + totals.more_pk_columns
    )
    assert (
        totals.total_columns
        == totals.one_pk_column + 2 * totals.two_pk_columns + wide_pk_column_count
    )
    composite_fk_row_count = sample.run("foreign_keys").filter("pk_columns > 1").count()
    assert (
        sample.run("foreign_key_naming_audit").count()
        == totals.fk_rows - composite_fk_row_count
    )
    sample.run("collapsed_foreign_keys")
    assert (
        sample.store.read("metadata/foreign_keys").count()
        == totals.fk_rows + totals.collapsed_fk_rows
    )


def test_foreign_key_names_are_audited_against_parent_key_and_table(library):
    assert collect_sorted(
        library.run("foreign_key_naming_audit").select(
            "constraint_name", "standard_name", "verdict"
        )
    ) == [
        ("FK_Author", "AUTHOR_ID", "standard"),
        ("FK_AuthorAgain", "AUTHOR_ID", "standard"),
        ("FK_Cover", "BOOK_ID", "standard"),
        ("FK_Editor", "AUTHOR_ID", "differs"),
        ("FK_Genre", "GENRE_ID", "standard"),
        ("FK_Lent", "BOOK_COVER_ID", "equal_only"),
        ("FK_Mood", "GENRE_ID", "standard"),
    ]


def test_duplicate_foreign_key_column_is_counted_twice_but_listed_once(library):
    assert collect_sorted(library.run("multi_link_table_pairs")) == [
        (A, "BOOK", A, "GENRE_FACT", 2, "GENRE_BW,MOOD_BW"),
        (A, "BOOK", A, "LOOKUP_AUTHOR", 3, "AUTHOR_ID,EDITOR_ID"),
    ]


def test_bitmask_named_differently_from_parent_key_has_no_staged_column(library):
    assert collect_sorted(
        library.run("bitmask_link_review").drop("constraint_schema", "ordinal_position")
    ) == [
        ("FK_Author", "BOOK", "AUTHOR_ID", "AUTHOR_ID", "LOOKUP_AUTHOR", False, True),
        (
            "FK_AuthorAgain",
            "BOOK",
            "AUTHOR_ID",
            "AUTHOR_ID",
            "LOOKUP_AUTHOR",
            False,
            True,
        ),
        ("FK_Editor", "BOOK", "EDITOR_ID", "EDITOR_ID", "LOOKUP_AUTHOR", False, True),
        ("FK_Genre", "BOOK", "GENRE_BW", "GENRE_ID", "GENRE_FACT", True, True),
        ("FK_Mood", "BOOK", "MOOD_BW", "GENRE_ID", "GENRE_FACT", True, False),
    ]


def test_only_rank_based_resolution_matches_parent_without_primary_key(library):
    assert collect_sorted(library.run("link_resolution_differences")) == [
        ("a", "FK_Fined", A, "LOAN", "READER_ID", None, "LIVEDB_B.FINE.READER_ID")
    ]


def test_id_column_audit(library):
    audit_df = library.run("id_column_audit").filter(
        f"table_schema = '{A}' AND table_name IN ('BOOK', 'LOAN')"
    )
    assert collect_sorted(audit_df.drop("table_schema")) == [
        ("BOOK", 1, "BOOK_ID", 4, True, False),
        ("BOOK", 2, "AUTHOR_ID", 1, True, False),
        ("BOOK", 3, "EDITOR_ID", 0, False, False),
        ("BOOK", 4, "GENRE_ID", 1, True, False),
        ("BOOK", 5, "MOOD_ID", 0, False, True),
        ("BOOK", 6, "PAID", 0, False, True),
        ("LOAN", 1, "LOAN_ID", 1, True, False),
        ("LOAN", 2, "BOOK_ID", 4, True, False),
        ("LOAN", 3, "READER_ID", 0, False, False),
    ]


def test_rename_review_excludes_derived_columns(library):
    assert collect_sorted(library.run("column_rename_review")) == [
        ("DATE_OF_BIRTH", "BIRTH_DATE", 1, 1),
        ("GENRE_BW", "GENRE_ID", 1, 1),
        ("ID", "BOOK_ID", 3, 2),
    ]


def test_unprofiled_birth_date_is_cast_to_date_based_on_name(library):
    expected = (A, "LOOKUP_AUTHOR", "DATE_OF_BIRTH", "BIRTH_DATE", "name", None, None)
    assert collect_sorted(library.run("date_cast_review")) == [expected]


def test_rename_rule_mining_reports_example_for_unhandled_affixes(library):
    expected = [("", "_COVER", 1, 0, "BOOK_COVER"), ("LOOKUP_", "", 1, 1, None)]
    assert collect_sorted(library.run("rename_rule_mining")) == expected


def test_views_are_numbered_by_new_name_and_counted_per_schema(library):
    scripts = collect_dict(
        library.run("view_scripts"), "struct(table_schema, table_name)", "ddl_script"
    )
    ordered_views = [
        (A, "LOOKUP_AUTHOR", "AUTHOR"),
        (A, "BOOK", "BOOK"),
        (A, "BOOK_COVER", "BOOK_COVER"),
    ]
    ordered_views += [(A, "GENRE_FACT", "GENRE"), (A, "LOAN", "LOAN")]
    ordered_views += [
        (B, "BOOK", "BOOK"),
        (B, "BOOK_FACT", "BOOK"),
        (B, "FINE", "FINE"),
    ]
    assert collect_sorted(library.run("view_inventory")) == [
        (
            number,
            schema,
            table,
            view,
            f"{schema}.STG_{view}",
            f"{schema}/STG_{view}.sql",
            len(scripts[schema, table]),
        )
        for number, (schema, table, view) in enumerate(ordered_views, start=1)
    ]
    script_lengths = [len(scripts[schema, table]) for schema, table, _ in ordered_views]
    expected = [
        (A, 5, 5, sum(script_lengths[:5]) / 5),
        (B, 3, 2, sum(script_lengths[5:]) / 3),
    ]
    assert collect_sorted(library.run("schema_statistics")) == expected


def test_category_counts_reconcile_with_column_plan(library):
    assert collect_sorted(library.run("category_breakdown")) == [
        ("1_PRIMARY_KEY", 7, 7),
        ("2_FOREIGN_KEY", 7, 3),
        ("3_OTHER_ID", 2, 2),
        ("4_DATE_TIMESTAMP", 1, 1),
        ("5_BOOLEAN", 1, 1),
        ("6_TEXT", 2, 2),
        ("7_NUMERIC", 2, 1),
        ("8_ROW_ITERATION_DLT", 24, 8),
    ]
    assert library.run("column_plan").count() == 46


def test_data_dictionary_reports_column_lineage(library):
    details_df = library.run("view_column_details").filter(
        "view_name = 'STG_FINE' AND column_order <= 3"
    )
    assert collect_sorted(
        details_df.select(
            "column_order", "category_name", "origin", "data_type", "select_item"
        )
    ) == [
        (1, "2_FOREIGN_KEY", "source", "NUMBER", "BOOK_ID"),
        (
            2,
            "2_FOREIGN_KEY",
            "link",
            None,
            "(READER_ID * 1000000000000 + BOOK_ID)::NUMERIC(24,0) AS LOAN_ID",
        ),
        (3, "2_FOREIGN_KEY", "source", "NUMBER", "READER_ID"),
    ]
