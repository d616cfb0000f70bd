"""Tests for the outputs and resume behavior of the metadata build and staging entry points."""

from dataclasses import replace
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stageloom.conventions import Conventions
from stageloom.errors import CheckFailedError, MissingInputError
from stageloom.operators.staging import PlainTableSpec
from stageloom.plans import build, staged_tables
from stageloom.plans.layouts import REPLICATED_TABLES
from stageloom.sources.inputs import Inputs
from tests.datasets import (
    MIDNIGHT,
    DatabaseBuilder,
    core_database,
    write_edge_case_dataset,
    write_table,
)
from tests.support import (
    Dataset,
    as_multiset,
    collect_dict,
    stopped_before_commit,
    collect_distinct,
)


def count_commits(dataset, table):
    return len(list((dataset.out_dir / table / "_commits").glob("*.json")))


def test_build_resumes_and_rebuilds_only_changed_tables(spark, tmp_path):
    dataset = Dataset(
        spark, write_edge_case_dataset(tmp_path / "in"), tmp_path / "out with space"
    )
    with stopped_before_commit("metadata/foreign_keys"):
        dataset.run("staging_metadata_build", namespace="resumed")
    counts = collect_dict(
        dataset.run("staging_metadata_build", namespace="resumed"),
        "working_table",
        "row_count",
    )
    assert (
        collect_dict(
            dataset.run("staging_metadata_build", namespace="resumed"),
            "working_table",
            "row_count",
        )
        == counts
    )
    assert {
        count_commits(dataset, f"metadata/{table}") for table in build.WORKING_TABLES
    } == {1}
    assert as_multiset(spark.table("resumed.foreign_keys")) == as_multiset(
        dataset.run("foreign_keys")
    )
    assert (
        dataset.store.read("metadata/timestamp_profile")
        .filter("analyzed_at IS NULL")
        .isEmpty()
    )

    write_table(dataset.data_dir / "src_constraints.parquet", "src_constraints", [])
    assert collect_distinct(
        dataset.run("table_key_summary"), "new_primary_key_name", "pk_columns"
    ) == {(None, None)}
    dataset.run("timestamp_profile")
    assert (
        count_commits(dataset, "metadata/timestamp_profile")
        == count_commits(dataset, "metadata/column_map")
        == 1
    )


def test_build_fails_on_missing_column_before_writing(spark, tmp_path):
    dataset = Dataset(spark, write_edge_case_dataset(tmp_path / "in"), tmp_path / "out")
    path = dataset.data_dir / "src_key_columns.parquet"
    pq.write_table(pq.read_table(path).drop_columns("ordinal_position"), path)
    with pytest.raises(
        MissingInputError, match="src_key_columns lacks the columns ordinal_position"
    ):
        dataset.run("staging_metadata_build")
    assert not dataset.out_dir.exists()


def check_staging_against_pinned_layouts(dataset):
    report_df = dataset.run("stage_all_tables", namespace="staged")
    inputs = Inputs(dataset.spark, str(dataset.data_dir))
    expected_report = set()
    for table in REPLICATED_TABLES:
        expected_df, actual_df = table.staged(inputs), dataset.store.read(
            f"LIVEDB_DBO/{table.view_name}"
        )
        assert (
            actual_df.dtypes
            == dataset.spark.table(table.view_name).dtypes
            == expected_df.dtypes
        )
        rows = expected_df.toArrow()
        assert (
            as_multiset(actual_df)
            == as_multiset(dataset.spark.table(f"staged.{table.view_name}"))
            == as_multiset(rows)
        )
        expected_report |= {
            (
                table.view_name,
                position,
                name,
                dtype,
                rows.num_rows,
                rows.num_rows - rows[name].null_count,
            )
            for position, (name, dtype) in enumerate(expected_df.dtypes, start=1)
        }
    assert set(as_multiset(report_df)) == expected_report


def test_metadata_driven_staging_matches_pinned_layouts(sample):
    check_staging_against_pinned_layouts(sample)


def test_staging_fails_on_row_loss_and_resumes_uncommitted_tables(awkward):
    with mock.patch.object(
        staged_tables, "stage", lambda raw, layout: raw.limit(1)
    ), pytest.raises(CheckFailedError):
        awkward.run("stage_all_tables")
    with stopped_before_commit("LIVEDB_DBO/stg_job"):
        awkward.run("stage_all_tables")
    assert not awkward.store.exists("LIVEDB_DBO/stg_job")
    check_staging_against_pinned_layouts(awkward)
    assert {
        count_commits(awkward, f"LIVEDB_DBO/{table.view_name}")
        for table in REPLICATED_TABLES
    } == {1}


def test_staging_skips_invalid_tables_and_records_reason(spark, tmp_path):
    db = core_database()
    for table, source_column, warehouse_column in (
        ("Users", "Nickname", "NICKNAME"),
        ("Jobs", "StartsDate", "STARTS_DATE"),
    ):
        db.source_table(f"dbo.{table}", [source_column])
        identifiers = {
            "table_schema": "LIVEDB_DBO",
            "table_name": table.upper(),
            "column_name": warehouse_column,
        }
        db.add("wh_columns", **identifiers, data_type="TEXT", ordinal_position=99)
    dataset = Dataset(spark, db.write(tmp_path / "in"), tmp_path / "out")
    staged_names = collect_distinct(dataset.run("stage_all_tables"), "staged_table")
    assert staged_names == {("stg_job_application",), ("stg_application_event",)}
    assert collect_dict(
        dataset.store.read(staged_tables.SKIPPED_TABLES), "table_name", "reason"
    ) == {
        "USERS": "raw rows lack columns: nickname",
        "JOBS": "staged names clash: starts_date",
    }


def test_stages_other_database_with_custom_conventions(spark, tmp_path):
    db = DatabaseBuilder()
    db.source_table("dbo.TblBaskets", ["Shop", "Code", "Net.Price", "FilledOn"])
    columns = {
        "SHOP": "NUMBER",
        "CODE": "TEXT",
        "NET.PRICE": "FLOAT",
        "FILLED_ON": "TIMESTAMP_TZ",
    }
    db.warehouse_table("SHOP_DBO.TBL_BASKETS", columns)
    db.constraint("dbo.TblBaskets", "PK", "PRIMARY KEY", ["Shop", "Code"])
    dataset = Dataset(spark, db.write(tmp_path / "in"), tmp_path / "out")
    baskets = pa.table(
        {"shop": [1], "code": ["x"], "net.price": [2.5], "filled_on": [MIDNIGHT]}
    )
    pq.write_table(baskets, dataset.data_dir / "raw_tbl_baskets.parquet")
    conventions = Conventions(
        database_prefix="SHOP",
        raw_schema="SHOP_DBO",
        required_raw_tables=("raw_tbl_baskets",),
        table_rules=(("BASKETS", "BASKET"), ("^TBL_", "")),
    )

    dataset.run("stage_all_tables", conventions=conventions)
    expected_row = {
        "basket_id": None,
        "filled_date": MIDNIGHT.date(),
        "code": "x",
        "net.price": 2.5,
        "shop": 1,
    }
    assert list(spark.table("stg_basket").first().asDict().items()) == list(
        expected_row.items()
    )
    key_tests_df = dataset.run("primary_key_tests", conventions=conventions)
    assert collect_distinct(
        key_tests_df, "table_name", "pk_column_names", "passed"
    ) == {("TBL_BASKETS", "SHOP,CODE", True)}


def test_rows_with_null_surrogate_key_are_retained_and_logged(awkward, caplog):
    awkward.run("stage_job_applications")
    assert "2 rows of stg_job_application have a key part out of range" in caplog.text
    assert (
        awkward.spark.table("stg_job_application")
        .filter("job_application_id IS NULL")
        .count()
        == 2
    )


def test_plain_tables_use_declared_keys_and_rename_rules(sample):
    spec = PlainTableSpec(
        "stg_purchase",
        ("o_custkey", "o_orderkey"),
        rules=(("^o_", ""), ("orderdate", "placed_at")),
    )
    expected_columns = "purchase_id placed_at placed_date orderpriority orderstatus custkey orderkey totalprice"
    assert sample.run("stage_orders", table=spec).columns == expected_columns.split()
    spec_with_fk = replace(
        spec, primary_key=("o_orderkey",), foreign_keys={"o_custkey": "buyer_id"}
    )
    sample.run("stage_orders", table=spec_with_fk)
    assert sample.spark.table("stg_purchase").columns[:2] == ["orderkey", "buyer_id"]
