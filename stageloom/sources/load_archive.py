"""An incrementally loaded archive table, partitioned by load date."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.functions.conversions import load_time
from stageloom.operators.differences import compare_rows
from stageloom.operators.new_loads import NewLoads
from stageloom.operators.versions import LOAD_ID, LOAD_TIME, get_latest_rows
from stageloom.sources.store import TableStore


@dataclass(frozen=True)
class LoadArchive:
    """An archive of staged rows, with a ledger of each load's row count and the metrics in ``figures``.

    Each run commits its data before its ledger entries. If it fails before the data commit, its files are never
    read and its loads are staged again. If it fails between the commits, the next run backfills the ledger.
    A load whose row count differs from its entry, due to a partial write or a reused load ID, is compared
    row by row. The input is assumed to be append-only: deletes are not propagated to the archive.
    """

    store: TableStore
    name: str
    figures: Mapping[str, Column]
    rows_per_file: int = 1_000_000

    def append_new_loads(self, staged_df: DataFrame) -> int:
        """Append the rows that are not yet archived and return their count."""
        self._complete_ledger()
        run_number = self.run_count() + 1
        ledger_df = (
            self.ledger().selectExpr(LOAD_ID, "row_count AS load_rows")
            if run_number > 1
            else None
        )
        loads = NewLoads.among(staged_df, ledger_df)
        dated_df = staged_df.withColumn("load_date", F.col(LOAD_TIME).cast("date"))
        new_df = loads.select(dated_df).select(*dated_df.columns)
        row_count = loads.row_count
        if (
            row_count
            and ledger_df is not None
            and not ledger_df.join(loads.sizes, LOAD_ID).isEmpty()
        ):
            new_df, row_count, _ = compare_rows(new_df, self._stored_rows(loads))
        if not row_count:
            self._record(dated_df.filter("false"), run_number)
            return 0
        # Write a small load as one file, and salt a large one across as many tasks as it needs.
        # Salting by input split also spreads exact duplicates, and a retried task reads the same split.
        salt = F.pmod(
            F.spark_partition_id(), F.ceil(F.col("load_rows") / self.rows_per_file)
        )
        num_partitions = (
            self.store.spark.sparkContext.defaultParallelism
            + row_count // self.rows_per_file
        )
        partitioned_df = (
            loads.select(new_df)
            .repartition(num_partitions, "load_date", salt)
            .select(*dated_df.columns)
        )
        self.store.append(
            self.name,
            partitioned_df,
            {"run_number": run_number},
            partition_by=["load_date"],
        )
        self._complete_ledger()
        return row_count

    def run_count(self) -> int:
        """Return the number of committed runs, including those that found no new loads."""
        return max(self._last_run(self.name), self._last_run(self._ledger_name))

    def rows(self) -> DataFrame:
        """Return all archived rows, including the ``load_date`` partition column."""
        return self.store.read(self.name)

    def ledger(self) -> DataFrame:
        """Return one entry per load, with counts read back from the archive and the last run that appended to it."""
        return get_latest_rows(
            self.store.read(self._ledger_name), [LOAD_ID], ["run_number"]
        )

    @property
    def _ledger_name(self) -> str:
        return f"{self.name}_ledger"

    def _last_run(self, table: str) -> int:
        return self.store.notes(table).get("run_number", 0)

    def _stored_rows(self, loads: NewLoads) -> DataFrame:
        """Read the archived rows of the given loads, with partition pruning on ``load_date``."""
        load_dates = loads.sizes.agg(
            F.collect_set(load_time(F.col(LOAD_ID)).cast("date").cast("string"))
        ).first()[0]
        load_date = F.col("load_date").cast("string")
        return loads.select(
            self.rows().filter(load_date.isin(load_dates) | load_date.isNull())
        )

    def _complete_ledger(self) -> None:
        run_number = self._last_run(self.name)
        if run_number > self._last_run(self._ledger_name):
            affected_loads = NewLoads.among(self.store.read_last_write(self.name), None)
            self._record(self._stored_rows(affected_loads), run_number)

    def _record(self, written_df: DataFrame, run_number: int) -> None:
        entries_df = written_df.groupBy(LOAD_ID, "load_date").agg(
            F.lit(run_number).alias("run_number"),
            F.count("*").alias("row_count"),
            *(metric.alias(name) for name, metric in self.figures.items()),
        )
        self.store.append(self._ledger_name, entries_df, {"run_number": run_number})
