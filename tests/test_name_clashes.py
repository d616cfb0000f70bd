"""Tests that name resolution keeps per-task memory usage low."""

import re
from unittest import mock

from stageloom.operators import name_clashes
from stageloom.operators.constraints import get_constraint_columns
from tests.support import collect_dict, collect_sorted


def test_only_renamed_rows_are_sorted_in_later_passes(spark, capsys):
    name_expr = (
        "CASE WHEN id < 3 THEN 'A' WHEN id = 3 THEN 'B' ELSE 'N' || id END AS name"
    )
    df = spark.range(1000).selectExpr(
        "id", "nullif(id DIV 10, 0) AS scope", name_expr, "'B' AS stem", "'' AS tail"
    )
    with mock.patch.object(
        name_clashes, "materialize", wraps=name_clashes.materialize
    ) as materialize_spy:
        resolved_df = name_clashes.disambiguate_names(df, ["scope"], ["id"])
    expected = {n: (f"N{n}", 0) for n in range(4, 1000)} | {
        0: ("A", 0),
        1: ("B_2", 2),
        2: ("B_3", 2),
        3: ("B", 0),
    }
    assert collect_dict(resolved_df, "id", "struct(name, moves)") == expected

    first_pass_df, *later_pass_dfs = (
        call.args[0] for call in materialize_spy.call_args_list
    )
    first_pass_df.explain("formatted")
    assert len(re.findall(r"\) Sort\n", capsys.readouterr().out)) == 1
    assert {pass_df.count() for pass_df in later_pass_dfs} == {2}


def test_constraint_columns_are_matched_in_one_shuffle_without_broadcast(spark, capsys):
    common_ddl = "constraint_schema string, constraint_name string, table_schema string, table_name string"
    constraints = [
        ("PK_A", "T"),
        ("PK_B", "T"),
        ("PK_C", "U"),
        ("PK_C", "U"),
        ("PK_D", None),
    ]
    key_columns = [
        ("PK_B", "T", 1),
        ("PK_C", "U", 1),
        ("PK_C", "U", 1),
        ("PK_C", "U", 2),
        ("PK_D", None, 1),
        ("X", "U", 1),
    ]
    constraint_columns_df = get_constraint_columns(
        spark.createDataFrame(
            [("s", name, "s", table, "PRIMARY KEY") for name, table in constraints],
            f"{common_ddl}, constraint_type string",
        ),
        spark.createDataFrame(
            [
                ("s", name, "s", table, position, f"C{position}")
                for name, table, position in key_columns
            ],
            f"{common_ddl}, ordinal_position int, column_name string",
        ),
    )
    constraint_columns_df.explain("formatted")
    assert re.findall(r"\) (\w*Exchange)\n", capsys.readouterr().out) == ["Exchange"]
    assert collect_sorted(
        constraint_columns_df.select("constraint_name", "ms_column_name", "is_primary")
    ) == [
        ("PK_B", "C1", False),
        ("PK_C", "C1", True),
        ("PK_C", "C2", True),
    ]
