"""Jobs that stage a single table as a temporary view."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.functions.conversions import fits_surrogate
from stageloom.operators.staging import PlainTableSpec, infer_plain_layout, stage
from stageloom.plans.layouts import (
    APPLICATIONS,
    EVENTS,
    JOBS,
    LINE_ITEMS,
    ORDERS,
    TRACKING_EVENTS,
    USERS,
)
from stageloom.sources.inputs import Inputs

logger = logging.getLogger(__name__)


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage user accounts as ``stg_user``, with standardized column names, dates, load time and version number."""
    return _register_view(USERS.staged(Inputs(spark, data_dir)), USERS.view_name)


def stage_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage job postings as ``stg_job``, prefixing the ``id`` column with the table name."""
    return _register_view(JOBS.staged(Inputs(spark, data_dir)), JOBS.view_name)


def stage_job_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage applications as ``stg_job_application``, with a collision-free surrogate for the composite key.

    Rows with an out-of-range key column are kept without a surrogate key, and their count is logged.
    """
    staged_df = APPLICATIONS.staged(Inputs(spark, data_dir))
    job_id_in_range, user_id_in_range = (
        fits_surrogate(F.col(key_col)) for key_col in APPLICATIONS.key
    )
    out_of_range_count = staged_df.filter(~(job_id_in_range & user_id_in_range)).count()
    level = logging.WARNING if out_of_range_count else logging.INFO
    logger.log(
        level,
        "%d rows of %s have a key part out of range",
        out_of_range_count,
        APPLICATIONS.view_name,
    )
    return _register_view(staged_df, APPLICATIONS.view_name)


def stage_application_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage events as ``stg_application_event``, with the application's surrogate key as a foreign key."""
    return _register_view(EVENTS.staged(Inputs(spark, data_dir)), EVENTS.view_name)


def stage_orders(
    spark: SparkSession, data_dir: str, spec: PlainTableSpec = ORDERS
) -> DataFrame:
    """Stage orders, which have no catalog metadata, using their schema and the keys and rules in ``spec``."""
    return _stage_plain(Inputs(spark, data_dir).as_stored("orders"), spec)


def stage_line_items(
    spark: SparkSession, data_dir: str, spec: PlainTableSpec = LINE_ITEMS
) -> DataFrame:
    """Stage line items, which have no catalog metadata, with a surrogate for the composite key."""
    return _stage_plain(Inputs(spark, data_dir).as_stored("lineitem"), spec)


def stage_tracking_events(
    spark: SparkSession, data_dir: str, spec: PlainTableSpec = TRACKING_EVENTS
) -> DataFrame:
    """Stage tracking events, which have no catalog metadata, with a date column derived from the timestamp."""
    return _stage_plain(Inputs(spark, data_dir).as_stored("events"), spec)


def _stage_plain(raw_df: DataFrame, spec: PlainTableSpec) -> DataFrame:
    return _register_view(
        stage(raw_df, infer_plain_layout(raw_df.schema, spec)), spec.view_name
    )


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df
