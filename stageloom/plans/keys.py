"""Jobs that resolve primary keys, indexes and foreign keys."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from stageloom.errors import CheckFailedError
from stageloom.operators.foreign_keys import (
    LINK_COLUMNS,
    collapsed_to_foreign_keys,
    replace_composite_key_links,
    filter_composite_key_links,
)
from stageloom.operators.frames import CONSTRAINT, CONSTRAINT_PART, TABLE
from stageloom.operators.primary_keys import link_master_keys, surrogates_as_key_rows
from stageloom.plans.metadata import METADATA_FOLDER, Options, StagingMetadata
from stageloom.sources.index_export import INDEX_FIELDS
from stageloom.sources.store import TableStore

INDEX_QUARANTINE = "quarantine/index_lines"
LINKS = f"{METADATA_FOLDER}/links"
TWO_KEY_TESTS = f"{METADATA_FOLDER}/two_key_tests"


def primary_keys(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Resolve the source primary keys to warehouse columns, and persist them."""
    return StagingMetadata(spark, data_dir, **options).stored("primary_keys")


def master_key_links(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Find the master table for each key name, and flag the key columns that reuse that name."""
    return link_master_keys(
        StagingMetadata(spark, data_dir, **options).primary_key_columns
    )


def table_key_summary(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Persist each table's key name, key column count and surrogate key expression, resetting stale values to null."""
    return StagingMetadata(spark, data_dir, **options).stored("table_key_summary")


def surrogate_key_rows(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Build a surrogate key row for each two-column primary key, and flag whether its columns are numeric.

    The rows are appended to the persisted ``primary_keys`` at position 0, without source names, unless their table
    already has one. They are dropped when the primary keys are next resolved, so no stale rows remain.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    surrogates = metadata.stored("surrogate_key_rows")
    metadata.extend(
        "primary_keys",
        lambda keys: surrogates_as_key_rows(surrogates, keys),
        [*TABLE, "ordinal_position"],
    )
    return surrogates


def index_csv_ingest(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Ingest the index export into a typed table, quarantine invalid lines, and return the status of each line."""
    metadata = StagingMetadata(spark, data_dir, **options)
    lines = metadata.stored("index_lines")
    metadata.stored("indexes")
    metadata.store.replace(
        INDEX_QUARANTINE, lines.filter("status <> 'ok'").drop(*INDEX_FIELDS)
    )
    return lines.select("line_id", "status", *INDEX_FIELDS)


def unique_indexes(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Persist the unique indexes of mapped tables, each with the name of its table's primary key."""
    return StagingMetadata(spark, data_dir, **options).stored("unique_indexes")


def foreign_keys(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Resolve foreign keys to primary key columns via the unique index they reference, and persist them."""
    return StagingMetadata(spark, data_dir, **options).stored("foreign_keys")


def direct_foreign_keys(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Resolve and persist foreign keys that reference a primary key, for use when no index export is available."""
    return StagingMetadata(spark, data_dir, **options).stored("direct_foreign_keys")


def collapsed_foreign_keys(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Collapse each two-column foreign key into a single reference to its parent's surrogate key.

    The rows are appended to the persisted ``foreign_keys`` at position 0, unless already present. They are dropped
    when the foreign keys are next resolved, so no stale rows remain.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    collapsed_keys = metadata.stored("collapsed_foreign_keys")
    metadata.extend(
        "foreign_keys",
        lambda _: collapsed_to_foreign_keys(collapsed_keys),
        CONSTRAINT_PART,
    )
    return collapsed_keys


def secondary_keys(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Resolve foreign keys by matching child and parent columns by rank, and persist them as ``links``."""
    return _store_links(StagingMetadata(spark, data_dir, **options))


def two_key_link_merge(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Move two-column links to a table for relationship tests, and replace them with surrogate key links."""
    metadata = StagingMetadata(spark, data_dir, **options)
    _store_links(metadata)
    return merge_two_key_links(metadata.store, metadata.table_keys).select(
        *LINK_COLUMNS
    )


def merge_two_key_links(store: TableStore, table_keys: DataFrame) -> DataFrame:
    """Idempotently replace the two-column links in the persisted ``links`` table with surrogate key links.

    The two-column links are copied before they are deleted, and the delete and insert are committed atomically,
    so an interrupted run never loses a link.
    """
    links = store.read(LINKS)
    store.append_absent(
        TWO_KEY_TESTS,
        filter_composite_key_links(links),
        [*CONSTRAINT, "pk_ordinal_position"],
    )
    return store.replace(LINKS, replace_composite_key_links(links, table_keys))


def _store_links(metadata: StagingMetadata) -> DataFrame:
    def validate_column_names(links: DataFrame) -> None:
        invalid_link = links.filter(
            "fk_new_column_name IS NULL OR pk_new_column_name IS NULL"
        ).first()
        if invalid_link:
            raise CheckFailedError(
                f"link {invalid_link.constraint_name} has a column without a standard name"
            )

    return metadata.store.replace(
        LINKS, metadata.secondary_keys, check=validate_column_names
    )
