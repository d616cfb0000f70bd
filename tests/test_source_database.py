"""Tests for source catalog extraction, using synthetic system views."""

from unittest import mock

from stageloom.plans.catalog import extract_source_catalog
from stageloom.sources.index_export import parse_index_lines
from stageloom.sources.inputs import Inputs
from stageloom.sources.source_database import EXTRACTS, STANDARD_VIEWS, jdbc_views
from tests.support import as_multiset, collect_dict, collect_distinct


def test_extracts_can_be_read_as_inputs(spark, awkward, tmp_path):
    source_inputs = Inputs(spark, str(awkward.data_dir))
    views = {
        view: source_inputs.read(name).drop("_dlt_load_id")
        for name, view in STANDARD_VIEWS.items()
    }
    views = {name: df.toDF(*map(str.upper, df.columns)) for name, df in views.items()}
    views["sys.schemas"] = spark.sql("SELECT 1 AS schema_id, 'shop' AS name")
    views["sys.tables"] = spark.sql(
        """VALUES (7, 1, 'A,"b"'), (8, 1, 'Heap') AS t(object_id, schema_id, name)"""
    )
    views["sys.indexes"] = spark.sql("""VALUES
        (7, 'PK', true, true, 'CLUSTERED'), (7, 'UQ', true, false, 'NONCLUSTERED'),
        (7, 'IX', false, false, 'NONCLUSTERED'), (8, 'UQ', true, false, 'NONCLUSTERED')
        AS t(object_id, name, is_unique, is_primary_key, type_desc)""")

    row_counts = collect_dict(
        extract_source_catalog(spark, views.__getitem__, str(tmp_path)),
        "extract_table",
        "row_count",
    )

    extracted_inputs = Inputs(spark, str(tmp_path))
    assert row_counts == {
        name: extracted_inputs.read(name).count() for name in EXTRACTS
    }
    key_columns_df = extracted_inputs.read("src_key_columns")
    assert as_multiset(key_columns_df.drop("_dlt_load_id")) == as_multiset(
        views[STANDARD_VIEWS["src_key_columns"]]
    )
    assert (
        len(
            collect_distinct(key_columns_df, "_dlt_load_id")
            | collect_distinct(extracted_inputs.read("src_tables"), "_dlt_load_id")
        )
        == 1
    )
    indexes_df = parse_index_lines(extracted_inputs.read("src_index_lines"))
    assert collect_distinct(
        indexes_df, "line_id", "table_name", "index_name", "pk_name"
    ) == {
        (1, 'A,"b"', "PK", "PK"),
        (2, 'A,"b"', "UQ", "PK"),
        (3, "Heap", "UQ", None),
    }


def test_jdbc_options_are_passed_to_reader():
    spark = mock.Mock()
    jdbc_views(spark, "jdbc:example", fetchsize="5")("sys.tables")
    spark.read.format.assert_called_once_with("jdbc")
    spark.read.format().options.assert_called_once_with(
        url="jdbc:example", fetchsize="5", dbtable="sys.tables"
    )
