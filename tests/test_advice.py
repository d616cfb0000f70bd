"""Tests for name resolution invariants and model accuracy on held-out data."""

import pytest

from stageloom.operators import type_model
from stageloom.operators.name_clashes import disambiguate_names
from stageloom.plans.advice import PARENT_ACCURACY, TYPE_ACCURACY
from tests.datasets import core_database
from tests.support import Dataset, collect_dict, collect_distinct


@pytest.mark.parametrize("dataset_name", ["sample", "tangled"])
def test_resolved_names_are_unique_and_foreign_keys_end_with_parent_key(
    request, dataset_name
):
    dataset = request.getfixturevalue(dataset_name)
    rows = dataset.run("resolve_name_clashes").collect()
    assert len(rows) == dataset.run("column_plan").count()
    assert len(
        {(row.table_schema, row.table_name, row.resolved_column_name) for row in rows}
    ) == len(rows)
    tables = {(row.table_schema, row.table_name) for row in rows}
    assert len({(row.table_schema, row.resolved_table_name) for row in rows}) == len(
        tables
    )

    key_names = {
        (row.table_schema, row.table_name): row.resolved_column_name
        for row in rows
        if row.is_key
    }
    foreign_keys = [row for row in rows if row.parent_table]
    assert foreign_keys
    for fk in foreign_keys:
        assert f"_{fk.resolved_column_name}".endswith(
            f"_{key_names[fk.parent_schema, fk.parent_table]}"
        )


def test_view_rename_propagates_to_primary_and_foreign_keys(awkward):
    changed_df = awkward.run("resolve_name_clashes").dropna(subset="change")
    assert collect_distinct(
        changed_df,
        "resolved_table_name",
        "new_column_name",
        "resolved_column_name",
        "change",
    ) == {
        ("ORDERS", "ORDER_ID", "ORDERS_ID", "follows_table"),
        ("INVOICE", "ORDER_ID", "ORDERS_ID", "follows_parent"),
        ("REFUND", "ORDER_ID", "ORDERS_ID", "follows_parent"),
        ("ORDERS", "OWNER_ID", "OWNER_USER_ID", "follows_parent"),
        ("ORDERS", "CREATED_DATE", "CREATED_ON_DATE", "clash"),
    }


def test_foreign_key_to_alternate_unique_index_is_not_renamed(awkward):
    fk_df = awkward.run("resolve_name_clashes").filter(
        "table_name = 'PARCEL' AND column_name = 'ORDER_CODE'"
    )
    assert collect_distinct(fk_df, "resolved_column_name", "parent_table") == {
        ("ORDER_CODE", None)
    }


def test_resolved_view_scripts_have_unique_file_paths(awkward):
    scripts = collect_dict(
        awkward.run("resolved_view_scripts"), "file_path", "ddl_script"
    )
    assert len(scripts) == awkward.run("table_map").count()
    assert "    OWNER_ID AS OWNER_USER_ID,\n" in scripts["LIVEDB_SHOP/STG_ORDERS.sql"]
    assert "FROM LIVEDB_SHOP.ORDER\n" in scripts["LIVEDB_SHOP/STG_ORDER.sql"]


def test_colliding_fallback_name_is_suffixed_until_unique(spark):
    names = ["A", "A", "B", "B_2", "B_2_2"]
    rows = [(index, name, "B", "") for index, name in enumerate(names)]
    resolved_df = disambiguate_names(
        spark.createDataFrame(rows, "id int, name string, stem string, tail string"),
        [],
        ["id"],
    )
    assert collect_dict(resolved_df, "id", "name") == dict(
        enumerate(["A", "B_2_2_2", "B", "B_2", "B_2_2"])
    )


def test_parent_suggestions_outperform_name_match_baseline(sample):
    suggestions_df = sample.run("suggest_foreign_key_parents")
    key_columns = "table_schema", "table_name", "column_name"
    held_out = collect_distinct(
        suggestions_df.filter("split = 'held_out'"),
        *key_columns,
        "parent_schema",
        "parent_table",
    )
    foreign_keys_df = sample.run("foreign_keys")
    declared = collect_distinct(
        foreign_keys_df,
        *(f"fk_{name}" for name in key_columns),
        "pk_table_schema",
        "pk_table_name",
    )
    report = sample.store.read(PARENT_ACCURACY).first()
    assert report.held_out == len(held_out) >= 100
    assert report.model_accuracy == len(held_out & declared) / len(held_out)
    assert report.model_accuracy > max(report.rule_accuracy, 0.8)
    assert suggestions_df.filter("NOT score BETWEEN 0 AND 1").isEmpty()


def test_held_out_foreign_keys_do_not_leak_into_training(spark, tmp_path):
    db = core_database()
    db.table("shop.Known", "Id SecretId SponsorId", "Id")
    db.link("shop.Known", "FK_Secret", "SecretId", "dbo.PK_Jobs")
    db.table("shop.Club", "Id SponsorId", "Id")
    db.link("shop.Club", "FK_Sponsor", "SponsorId", "dbo.PK_Users")
    suggestions_df = Dataset(spark, db.write(tmp_path / "in"), tmp_path / "out").run(
        "suggest_foreign_key_parents"
    )
    assert collect_distinct(
        suggestions_df.filter("table_name = 'KNOWN'"),
        "column_name",
        "split",
        "parent_table",
    ) == {
        ("SECRET_ID", "held_out", None),
        ("SPONSOR_ID", "undeclared", "USERS"),
    }


def test_type_predictions_are_no_worse_than_name_lookup_baseline(sample):
    predictions = sample.run("predict_column_types").collect()
    report = sample.store.read(TYPE_ACCURACY).first()
    assert report.held_out == len(predictions) >= 500
    assert report.model_accuracy == sum(
        not row.suspicious for row in predictions
    ) / len(predictions)
    assert report.model_accuracy >= report.rule_accuracy


def test_predicts_type_of_unseen_column_name_from_last_token(spark):
    train_rows = [("CREATED_ON", "DATE"), ("A_ID", "NUMBER"), ("B_ID", "NUMBER")]
    model = type_model.fit_type_model(
        spark.createDataFrame(train_rows, "column_name string, data_type string")
    )
    test_df = spark.createDataFrame([("CLOSED_ON",), ("OTHER",)], "column_name string")
    assert collect_distinct(
        type_model.predict_types(model, test_df),
        "column_name",
        "predicted_type",
        "rule_type",
    ) == {
        ("CLOSED_ON", "DATE", "NUMBER"),
        ("OTHER", "NUMBER", "NUMBER"),
    }
