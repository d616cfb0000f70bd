"""Tests that shuffle reads stay balanced across tasks with broadcasts disabled and a third of the rows on one key."""

from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stageloom.operators import graph, skew, type_model
from stageloom.sources.schemas import DECLARED_SCHEMAS
from tests.datasets import JANUARY_LOAD
from tests.support import Dataset

ROW_COUNT = 120_000

# Scale the default thresholds down by the same ratio as the test tables relative to production tables.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(autouse=True)
def small_cluster(spark, monkeypatch):
    monkeypatch.setattr(skew, "_HARMLESS_ROWS", 5000)
    original_conf = {name: spark.conf.get(name) for name in SMALL_CLUSTER_CONF}
    for name, value in SMALL_CLUSTER_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@contextmanager
def no_task_reads_the_hot_key_whole(spark):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    records_read = []
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = status_store.taskList(stage_id, 0, ROW_COUNT)
        task_metrics = (
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        )
        records_read += [
            metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics
        ]
    assert 0 < max(records_read) < ROW_COUNT / 5


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Generate skewed data: a third of rows reference job 1, a third user 1, and a third of events have null keys."""
    data_dir = tmp_path_factory.mktemp("skewed")
    hot_key_expr = "if(id % 3 = 0, 1, id)"
    other_hot_key_expr = "if(id % 3 = 1, 1, id)"
    nullable_key_expr = f"if(id % 3 = 2, NULL, {hot_key_expr})"
    tables = {
        "raw_users": {
            "user_id": "id + 1",
            "created_user_id": "if(id = 0, -1, if(id % 3 = 0, 1, NULL))",
        },
        "raw_jobs": {"id": "id", "ecruiter_user_id": hot_key_expr},
        "raw_job_applications": {"job_id": hot_key_expr, "user_id": other_hot_key_expr},
        "raw_application_event_fact": {
            "id": "id",
            "job_id": nullable_key_expr,
            "user_id": nullable_key_expr,
            "created_user_id": other_hot_key_expr,
        },
    }
    for name, column_exprs in tables.items():
        column_exprs |= {"_dlt_load_id": f"'{JANUARY_LOAD}'"}
        schema = StructType.fromDDL(DECLARED_SCHEMAS[name])
        columns = (
            F.expr(column_exprs.get(field.name, "NULL"))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
        spark.range(ROW_COUNT, numPartitions=8).select(*columns).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return Dataset(spark, data_dir, tmp_path_factory.mktemp("out"))


@pytest.mark.parametrize(
    "job", ["events_with_parents", "orphan_cascade", "publish_events_with_quarantine"]
)
def test_jobs_balance_shuffle_reads_on_skewed_input(skewed, job):
    with no_task_reads_the_hot_key_whole(skewed.spark):
        skewed.run(job).write.format("noop").mode("overwrite").save()


def test_unsalted_hot_key_is_still_split_across_tasks(skewed, monkeypatch):
    monkeypatch.setattr(skew, "_HARMLESS_ROWS", ROW_COUNT)
    with no_task_reads_the_hot_key_whole(skewed.spark):
        skewed.run("events_with_parents").write.format("noop").mode("overwrite").save()


def test_type_prediction_avoids_skew_on_frequent_name_token(spark):
    name_expr = "hex(xxhash64(id)) || if(id % 3 = 0, '_ID', '') AS column_name"
    columns_df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        name_expr, "'NUMBER' AS data_type"
    )
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    with no_task_reads_the_hot_key_whole(spark):
        model = type_model.fit_type_model(columns_df.filter("id < 1000"))
        assert (
            type_model.predict_types(model, columns_df)
            .filter("predicted_type = 'NUMBER'")
            .count()
            == ROW_COUNT
        )


def test_transitive_closure_avoids_skew_on_high_degree_node(spark):
    edges_df = spark.range(1, ROW_COUNT // 3, numPartitions=8).selectExpr(
        "id AS child", "if(id <= 2, id - 1, 2) AS parent"
    )
    with no_task_reads_the_hot_key_whole(spark):
        assert (
            graph.transitive_closure(edges_df).count() == 3 * (ROW_COUNT // 3 - 3) + 3
        )
