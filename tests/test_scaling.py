"""Tests for physical plans and for code paths that only run on large or skewed tables."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from stageloom.operators import versions
from stageloom.operators.ordering import with_running_totals
from stageloom.operators.reconcile import with_likely_renames
from stageloom.operators.skew import find_hot_keys, salted_join
from tests.support import as_multiset, collect_dict, collect_distinct


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job", ["stage_users", "stage_jobs", "stage_application_events", "stage_orders"]
)
def test_staging_plan_has_no_shuffles_or_python_udfs(sample, capsys, job):
    plan = capture_plan(sample.run(job), capsys)
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_staged_view_supports_predicate_pushdown_and_column_pruning(sample, capsys):
    plan = capture_plan(
        sample.run("stage_jobs").filter("job_id = 5").select("title"), capsys
    )
    assert "EqualTo(id,5)" in plan
    assert "ReadSchema: struct<id:bigint,title:string>" in plan


@pytest.mark.parametrize("job", ["events_with_parents", "job_version_history"])
def test_full_version_scan_does_not_sort_or_shuffle_long_text_columns(
    sample, capsys, job
):
    with mock.patch.object(
        versions, "materialize", wraps=versions.materialize
    ) as materialize_spy:
        sample.run(job)
    materialized_dfs = (call.args[0] for call in materialize_spy.call_args_list)
    main_pass_plans = "".join(
        capture_plan(df, capsys) for df in materialized_dfs if "is_tied" in df.columns
    )
    shuffle_and_sort_inputs = re.findall(
        r"\) (?:Exchange|Sort)\nInput.*", main_pass_plans
    )
    assert shuffle_and_sort_inputs
    assert not re.search(
        "detail|cover_note|description", "".join(shuffle_and_sort_inputs)
    )


def test_declared_key_checks_scan_once_per_key_and_share_one_shuffle(sample, capsys):
    plan = capture_plan(sample.run("declared_key_tests"), capsys)
    assert plan.count("ReadSchema") == 16
    assert len(re.findall(r"hashpartitioning\(.*slot_", plan)) == 1


def test_timestamp_screening_scans_each_table_once(sample, capsys):
    assert (
        capture_plan(sample.run("sampled_date_only_screen"), capsys).count("ReadSchema")
        == 4
    )


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_distributes_hot_and_null_keys_and_matches_left_join(spark):
    fact_df = spark.range(180_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    dim_df = spark.range(100_000).selectExpr("id AS key", "-id AS value").hint("merge")
    (hot_keys,) = find_hot_keys(fact_df, ["key"])
    assert len(hot_keys) == 2

    joined_df = salted_join(fact_df, dim_df, ["key"], hot_keys, ["id"])
    assert as_multiset(joined_df) == as_multiset(fact_df.join(dim_df, "key", "left"))
    partition_sizes = collect_dict(
        joined_df.groupBy(F.spark_partition_id().alias("task")).count(), "task", "count"
    )
    assert max(partition_sizes.values()) < 60_000


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_span_partitions_without_single_partition_shuffle(spark, capsys):
    df = spark.range(1000).selectExpr("id * 37 % 1000 AS id")
    cumulative_df, totals = with_running_totals(
        df, ["id"], number=F.lit(1), so_far=F.col("id")
    )
    assert totals == {"number": 1000, "so_far": 499_500}
    assert collect_distinct(cumulative_df, "id", "number", "so_far") == {
        (n, n + 1, n * (n + 1) // 2) for n in range(1000)
    }
    assert "SinglePartition" not in capture_plan(cumulative_df, capsys)


def test_likely_renames_are_detected_across_blocks_of_wide_table(spark):
    unmatched_df = spark.range(600).selectExpr(
        "'S' AS table_schema",
        "'T' AS table_name",
        "'no_partner' AS reason",
        "stack(2, 'source', 'Q' || id || 'X', 'warehouse', 'Q' || id || 'Y') AS (side, column_name)",
    )
    renames_df = with_likely_renames(
        unmatched_df.withColumn("match_key", F.col("column_name"))
    ).filter("side = 'source'")
    assert collect_dict(renames_df, "column_name", "closest_name") == {
        f"Q{n}X": f"Q{n}Y" for n in range(600)
    }
