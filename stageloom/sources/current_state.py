"""A current-state table with one row per key, maintained by batch upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.operators.new_loads import NewLoads
from stageloom.operators.versions import get_latest_rows
from stageloom.sources.store import TableStore


@dataclass(frozen=True)
class CurrentStateTable:
    """A merge-on-read table of the latest row per ``key`` across all batches, ordered by ``precedence``.

    Rewriting a large table for every small batch would dominate the cost. Instead, each batch is
    deduplicated and appended as a delta, and the table is compacted after ``max_pending`` deltas.
    Readers always see the merged state.
    """

    store: TableStore
    name: str
    key: Sequence[str]
    precedence: Sequence[str]
    max_pending: int = 16

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df`` atomically, keeping the latest row per key. The operation is idempotent."""
        if (
            self.store.exists(self.name)
            and len(self.store.locations(self.name)) > self.max_pending
        ):
            self.store.replace(
                self.name, self._current(self.store.read(self.name).unionByName(df))
            )
        else:
            self.store.append(self.name, self._current(df))

    def merge_new_loads(self, df: DataFrame) -> None:
        """Upsert loads that are new or have gained rows as one batch, then record them in the ledger.

        If the job fails between the two steps, the next run safely merges the batch again.
        """
        batch_number = self.store.notes(self.ledger_name).get("batch_number", 0) + 1
        ledger_df = (
            self.store.read(self.ledger_name).drop("batch_number")
            if batch_number > 1
            else None
        )
        loads = NewLoads.among(df, ledger_df)
        if loads.load_count or batch_number == 1:
            self.merge(loads.select(df).select(*df.columns))
            entries_df = loads.sizes.withColumn("batch_number", F.lit(batch_number))
            self.store.append(
                self.ledger_name, entries_df, {"batch_number": batch_number}
            )

    @property
    def ledger_name(self) -> str:
        """Name of the ledger table, which tracks the row count and batch number of each merged load."""
        return f"{self.name}_ledger"

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self.store.read(self.name)
        return self._current(df) if len(self.store.locations(self.name)) > 1 else df

    def _current(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.key, self.precedence)
