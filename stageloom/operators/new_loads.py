"""Find the unprocessed loads of an append-only table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.operators.versions import LOAD_ID
from stageloom.runtime import materialize


@dataclass(frozen=True)
class NewLoads:
    """Unprocessed loads: ``sizes`` holds each load's ID and ``load_rows``, and the other fields summarise it."""

    sizes: DataFrame
    load_count: int
    row_count: int | None
    first_id: str | None
    last_id: str | None

    @classmethod
    def among(cls, df: DataFrame, processed: DataFrame | None) -> NewLoads:
        """Find new loads in ``df`` with an anti join on all columns of ``processed``. Reads only the load ID."""
        sizes = df.groupBy(LOAD_ID).agg(F.count("*").alias("load_rows"))
        if processed is not None:
            sizes = sizes.join(processed, processed.columns, "left_anti")
        sizes = materialize(sizes)
        return cls(
            sizes,
            *sizes.agg(
                F.count("*"), F.sum("load_rows"), F.min(LOAD_ID), F.max(LOAD_ID)
            ).first(),
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these loads and add ``load_rows``.

        The ID range filter is pushed down to the scan, so files that contain only earlier loads are skipped.
        """
        return df.filter(F.col(LOAD_ID).between(self.first_id, self.last_id)).join(
            self.sizes, LOAD_ID
        )
