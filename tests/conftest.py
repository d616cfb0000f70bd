"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stageloom.session import build_session
from tests.datasets import (
    write_edge_case_dataset,
    write_empty_dataset,
    write_random_dataset,
)
from tests.support import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Spark session in a time zone with daylight saving time, to expose results that depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler, whose overhead outweighs its benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": "5",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """Realistic synthetic dataset at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Dataset(
        spark,
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.01",
        tmp_path_factory.mktemp("out"),
    )


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """Dataset with a few hand-written rows for each edge case."""
    return Dataset(
        spark,
        write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        tmp_path_factory.mktemp("out"),
    )


@pytest.fixture(scope="session")
def tangled(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """Random dataset with low-cardinality names and values, to force frequent collisions."""
    return Dataset(
        spark,
        write_random_dataset(tmp_path_factory.mktemp("tangled"), seed=7),
        tmp_path_factory.mktemp("out"),
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """Dataset in which every replicated table is empty."""
    return Dataset(
        spark,
        write_empty_dataset(tmp_path_factory.mktemp("empty")),
        tmp_path_factory.mktemp("out"),
    )


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small results span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
