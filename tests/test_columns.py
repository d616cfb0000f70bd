"""Tests for planning, classifying and validating staged columns."""

import pytest

from stageloom.errors import CheckFailedError
from stageloom.plans.audits import QUALITY_VIOLATIONS
from stageloom.plans.columns import COLUMN_PLAN
from tests.datasets import write_edge_case_dataset
from tests.support import Dataset, as_multiset, collect_dict, collect_distinct

STEPS = [
    "temporal_column_plan",
    "load_id_column_plan",
    "row_version_column_plan",
    "bitmask_alias_plan",
]


@pytest.fixture
def unplanned(spark, tmp_path_factory):
    return Dataset(
        spark,
        write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        tmp_path_factory.mktemp("out"),
    )


def test_temporal_names_and_types(awkward):
    plan = collect_distinct(
        awkward.run("temporal_column_plan"),
        "column_name",
        "origin",
        "new_column_name",
        "new_column_type",
    )
    assert plan >= {
        ("CREATED_ON", "source", "CREATED_AT", "TIMESTAMP_NTZ"),
        ("CREATED_ON", "date", "CREATED_DATE", "DATE"),
        ("VALID_TO", "source", "VALID_TO", "TIMESTAMP_NTZ"),
        ("DELETED_ON", "source", "DELETED_DATE", "DATE"),
        ("DATE_OF_BIRTH", "source", "BIRTH_DATE", "DATE"),
        ("PLACE_OF_BIRTH", "source", None, "DATE"),
        ("DATE", "source", "$_DATE", None),
    }
    assert ("DELETED_ON", "date", "DELETED_DATE", "DATE") not in plan


@pytest.mark.parametrize("step", STEPS)
def test_planning_step_is_idempotent(unplanned, step):
    name_columns = "table_name", "column_name", "new_column_name"
    assert collect_distinct(unplanned.run(step), *name_columns) == collect_distinct(
        unplanned.store.read(COLUMN_PLAN), *name_columns
    )
    initial_plan = as_multiset(unplanned.store.read(COLUMN_PLAN))
    unplanned.run(step)
    assert as_multiset(unplanned.store.read(COLUMN_PLAN)) == initial_plan


def test_full_plan_overwrites_partial_plan_and_later_steps_are_noops(unplanned):
    unplanned.run("temporal_column_plan")
    full_plan = as_multiset(unplanned.run("column_plan"))
    for step in STEPS:
        unplanned.run(step)
    assert as_multiset(unplanned.store.read(COLUMN_PLAN)) == full_plan
    assert unplanned.store.read(COLUMN_PLAN).filter("new_column_name IS NULL").isEmpty()


def test_bitmask_alias_is_omitted_on_key_name_collision_or_surrogate_key(awkward):
    bitmasks_df = awkward.run("column_plan").filter("endswith(column_name, '_BW')")
    assert collect_distinct(bitmasks_df, "table_name", "origin", "new_column_name") == {
        ("USERS", "source", "CONTACT_CHANNEL_BW"),
        ("USERS", "alias", "CONTACT_CHANNEL_ID"),
        ("CONTACT_CHANNEL_FACT", "source", "CONTACT_CHANNEL_ID"),
        ("WORDING", "source", "FLAGS_BW"),
    }


def test_classification_is_exposed_as_a_view(awkward):
    awkward.run("column_classification")
    view_df = awkward.spark.table("column_classification")
    categories = collect_dict(
        view_df.filter("table_name = 'JOBS'"), "new_column_name", "column_category"
    )
    category_examples = "JOB_ID RECRUITER_USER_ID SECTOR_ID POSTED_AT PAID EXTERNAL_ID SALARY_TO _ROW_ITERATION LOGO_HASH"
    assert [categories[name] for name in category_examples.split()] == list(
        range(1, 10)
    )


def test_quality_gate_writes_all_violations_before_failing(awkward):
    with pytest.raises(CheckFailedError):
        awkward.run("metadata_quality_gate", enforce=True)
    assert collect_distinct(
        awkward.store.read(QUALITY_VIOLATIONS), "check_name", "table_name"
    ) == {
        ("table_names", "ORDER"),
        ("table_names", "ORDERS"),
        ("column_names", "ORDERS"),
        ("repeated_links", "ORDERS"),
        ("key_columns", "SHELF"),
        ("part_names", "NOTE"),
        ("surrogate_types", "WORDING"),
        ("missing_names", "USERS"),
    }


def test_quality_gate_passes_without_violations(empty):
    assert collect_distinct(
        empty.run("metadata_quality_gate", enforce=True), "violations", "passed"
    ) == {(0, True)}
