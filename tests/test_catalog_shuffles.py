"""Tests that columns and keys are matched per table to minimize shuffle size."""

import re

from stageloom.conventions import DEFAULTS
from stageloom.operators import frames
from stageloom.operators.primary_keys import map_key_columns
from stageloom.operators.reconcile import match_columns
from tests.support import as_multiset, collect_sorted

TABLE_NAME_EXPRS = "'S' AS table_schema", "'T' AS table_name"
TABLE_PAIR_EXPRS = (
    *TABLE_NAME_EXPRS,
    "'s' AS ms_table_schema",
    "'t' AS ms_table_name",
    "'T' AS new_table_name",
)


def shuffle_keys(df, capsys):
    df.explain()
    partitionings = re.findall(r"hashpartitioning\((.*?)\)", capsys.readouterr().out)
    return [re.findall(r"(\w+)#", keys) for keys in partitionings]


def stored(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def test_match_columns_shuffles_by_table_and_breaks_ties_by_min_name(
    spark, tmp_path, capsys
):
    single_row_df = spark.range(1)
    numeric_fields = (
        "character_maximum_length",
        "numeric_precision",
        "numeric_scale",
        "datetime_precision",
        "ordinal_position",
    )
    warehouse_df = single_row_df.selectExpr(
        *TABLE_NAME_EXPRS,
        "explode(array('A_B', 'AB', 'AB', 'AC', 'C', NULL)) AS column_name",
        "'TEXT' AS data_type",
        *(f"1 AS {field}" for field in numeric_fields),
    )
    source_df = single_row_df.selectExpr(
        "'s' AS table_schema",
        "'t' AS table_name",
        "explode(array('ab', 'A_b', 'c', 'c', 'd', NULL)) AS column_name",
    )
    inputs = (
        stored(df, tmp_path / str(i))
        for i, df in enumerate(
            [single_row_df.selectExpr(*TABLE_PAIR_EXPRS), warehouse_df, source_df]
        )
    )
    matched_df = match_columns(*inputs, DEFAULTS)
    assert {key for keys in shuffle_keys(matched_df, capsys) for key in keys} == {
        *frames.TABLE,
        *frames.SOURCE_TABLE,
    }
    assert collect_sorted(matched_df.select("column_name", "ms_column_name")) == [
        ("AB", "A_b"),
        ("C", "c"),
    ]


def test_map_key_columns_shuffles_each_side_once(spark, tmp_path, capsys):
    name_exprs = (
        f"'C' || id AS {name}"
        for name in ("ms_column_name", "column_name", "new_column_name")
    )
    columns_df = spark.range(3).selectExpr(
        "id",
        *TABLE_PAIR_EXPRS,
        *name_exprs,
        "'NUMBER' AS data_type",
        "0 AS numeric_scale",
    )
    columns_df = stored(columns_df, tmp_path / "columns")
    key_exprs = (
        "'s' AS constraint_schema",
        "'PK' AS constraint_name",
        "3 - id AS ordinal_position",
        "true AS is_primary",
    )
    mapped_df = map_key_columns(
        columns_df.filter("id > 0").selectExpr(*key_exprs, *frames.SOURCE_COLUMN),
        columns_df,
    )
    assert shuffle_keys(mapped_df, capsys) == [frames.SOURCE_TABLE] * 2
    assert collect_sorted(mapped_df.select("column_name", "pk_column_names")) == [
        ("C1", "C2,C1"),
        ("C2", "C2,C1"),
    ]


def test_join_within_groups_matches_inner_join_with_nulls_and_duplicates(spark):
    key_exprs = "nullif(id % 3, 0) AS owner", "nullif(id % 4, 0) AS part"
    left_df = spark.range(30).selectExpr(*key_exprs, "id")
    right_df = spark.range(20).selectExpr(*key_exprs, "id % 2 AS value")
    assert as_multiset(
        frames.join_within_groups(left_df, right_df, ["owner"], "part")
    ) == as_multiset(left_df.join(right_df, ["owner", "part"]))
