"""Tests for applying resolved names to classified columns."""

from stageloom.operators.name_clashes import apply_resolved_names
from tests.support import collect_sorted


def test_script_aggregation_reuses_partitioning_from_resolved_name_join(spark, capsys):
    join_key_exprs = (
        "'S' || (id DIV 3) AS table_schema",
        "'T' || (id DIV 3) AS table_name",
        "int(id % 3 + 1) AS column_order",
    )
    classified_df = spark.range(6).selectExpr(
        "id", *join_key_exprs, "'OLD' AS new_column_name"
    )
    resolved_df = spark.range(6).selectExpr(
        *join_key_exprs,
        "'C' || id AS resolved_column_name",
        "'V' || (id DIV 3) AS resolved_table_name",
    )
    columns_df, tables_df = apply_resolved_names(classified_df, resolved_df)
    assert collect_sorted(columns_df.select("id", "new_column_name")) == [
        (n, f"C{n}") for n in range(6)
    ]
    assert collect_sorted(tables_df) == [("S0", "T0", "V0"), ("S1", "T1", "V1")]

    columns_df.groupBy("table_schema", "table_name").agg(
        {"new_column_name": "collect_list"}
    ).explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan
    assert plan.count("Exchange") == 2
