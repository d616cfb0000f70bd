"""Helpers for shared scratch storage, lineage truncation and concurrent Spark job submission."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stageloom.errors import StagingError
from stageloom.sources.folder import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
_MAX_PREFETCH_ITEMS = 256

_written_in_scope: ContextVar[list[str]] = ContextVar("written_in_scope")


def new_scratch_path(spark: SparkSession) -> str:
    """A new path below ``spark.checkpoint.dir``, which every executor can reach.

    Where that is unset, it becomes Hadoop's working folder on the default file system, unless that is a local disk
    which the executors do not share.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        scratch_root = Folder(
            spark, sc._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        ).uri
        if scratch_root.startswith("file:") and sc.master.partition("[")[0] != "local":
            raise StagingError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    return f"{scratch_root.rstrip('/')}/stageloom-{sc.applicationId}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back to truncate the lineage.

    The result survives executor loss and gives the optimizer accurate size statistics, so it is broadcast
    exactly when it is small enough.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    _written_in_scope.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that :func:`materialize` created in this scope.

    DataFrames built in the scope may depend on those directories, so write or collect them before it exits.
    """
    scratch_paths: list[str] = []
    token = _written_in_scope.set(scratch_paths)
    try:
        yield
    finally:
        _written_in_scope.reset(token)
        for path in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), scratch_paths
        ):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool, so that small jobs share the cluster.

    Prefetching is bounded, so ``items`` can be a long, lazy iterable.
    """
    results, futures = [], deque()
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        for item in items:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(func), item
                )
            )
            if len(futures) > _MAX_PREFETCH_ITEMS:
                results.append(futures.popleft().result())
        return results + [future.result() for future in futures]
