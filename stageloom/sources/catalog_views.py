"""Register stored tables as views in the session catalog."""

from __future__ import annotations

from collections.abc import Sequence

from stageloom.functions.names import quoted
from stageloom.sources.store import TableStore


def create_namespace(store: TableStore, namespace: str, subdir: str) -> None:
    """Create a namespace in a subdirectory of the store, if it does not already exist."""
    statement = f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION :location"
    store.spark.sql(statement, {"location": store.folder.path(subdir)})


def publish_view(
    store: TableStore, table: str, namespace: str, view: str, columns: Sequence[str]
) -> None:
    """Create or replace a catalog view over the table's current data files."""
    data_dirs = ",".join(
        location.rpartition("/")[2] for location in store.locations(table)
    )
    path_glob = store.folder.path(f"{table}/{{{data_dirs}}}")
    query = f"SELECT {', '.join(map(quoted, columns))} FROM parquet.{quoted(path_glob)}"
    store.spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(namespace)}.{quoted(view)} AS {query}"
    )
