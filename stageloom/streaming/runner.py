"""Read raw tables as file streams and run checkpointed streaming queries over them."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stageloom.errors import CheckFailedError
from stageloom.operators.differences import compare_rows
from stageloom.operators.frames import create_literal_df
from stageloom.sources.inputs import Inputs
from stageloom.sources.store import TableStore

# Split a backlog into several micro-batches so that a failure does not lose all progress.
_BACKLOG_BATCHES = 3
_MAX_FILES_PER_BATCH = 2000
_MIN_ROWS_PER_FILE = 20_000


class StreamOptions(TypedDict, total=False):
    """Optional arguments shared by all streaming jobs. See :class:`StreamRunner` for details."""

    out_dir: str | None
    files_per_batch: int | None
    interval: str | None


class StreamRunner:
    """Manages the source files, output table and checkpoint of a streaming job.

    Args:
        name: Output table name. The checkpoint is stored in ``progress/<name>``.
        out_dir: Root directory for the output table and checkpoint. A job restarted with the same directory resumes.
        files_per_batch: Maximum files per micro-batch. Without an interval, defaults to a third of the files.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If omitted, the job processes
            all available files and returns.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        out_dir: str | None = None,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> None:
        self.name = name
        self.store = TableStore(spark, out_dir)
        self._spark = spark
        self.inputs = Inputs(spark, data_dir)
        self._files_per_batch = files_per_batch or (
            _MAX_FILES_PER_BATCH if interval else None
        )
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def read(self, input_name: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Read the given columns of a raw table as a stream, using its declared schema.

        A directory is streamed in place and may start out empty. A single-file table is replayed from a copy split
        into smaller files, because a micro-batch cannot read part of a file. The copy is updated on every start.
        """
        source_df = self.inputs.read(input_name).select(*columns)
        if self.inputs.is_single_file(input_name):
            source_dir, file_count = self._replay(input_name, source_df)
        else:
            source_dir = self.inputs.path(input_name)
            file_count = self.inputs.signature(input_name).file_count
        default_max_files = (
            min(math.ceil(file_count / _BACKLOG_BATCHES), _MAX_FILES_PER_BATCH)
            or _MAX_FILES_PER_BATCH
        )
        reader = self._spark.readStream.schema(source_df.schema)
        return reader.option(
            "maxFilesPerTrigger", self._files_per_batch or default_max_files
        ).parquet(source_dir)

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append the stream to the output table with exactly-once semantics, and return that table."""
        output_path = self.store.folder.path(self.name)
        self._run(stream_df.writeStream.format("parquet").option("path", output_path))
        return self._spark.read.schema(stream_df.schema).parquet(output_path)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Call ``write_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart.

        If no file has ever arrived, ``write_batch`` receives an empty batch so that it can create the output table.
        """
        self._run(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        )
        if not self.store.exists(self.name):
            write_batch(
                create_literal_df(self._spark, [], stream_df.schema.toDDL()), -1
            )

    def _replay(self, input_name: str, source_df: DataFrame) -> tuple[str, int]:
        """Append missing rows to the replay directory, and return its path and the number of new files.

        Missing rows are found by diffing against the directory's contents, so an interrupted copy is resumed.
        """
        replay_name = f"replay/{self.name}/{input_name}"
        replay_dir = self.store.folder.path(replay_name)
        if self.store.folder.exists(replay_name):
            missing_df, row_count, removed_count = compare_rows(
                source_df, self._spark.read.schema(source_df.schema).parquet(replay_dir)
            )
            if removed_count:
                raise CheckFailedError(
                    f"{removed_count} rows of {input_name} were changed or removed after they had been streamed; "
                    "start again in a new output folder"
                )
            if not row_count:
                return replay_dir, 0
        else:
            missing_df = source_df
            row_count = source_df.count()
        rows_per_batch = math.ceil(row_count / _BACKLOG_BATCHES)
        files_per_batch = min(
            rows_per_batch // _MIN_ROWS_PER_FILE + 1,
            self._spark.sparkContext.defaultParallelism,
        )
        missing_df.write.mode("append").option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(replay_dir)
        return replay_dir, files_per_batch * _BACKLOG_BATCHES

    def _run(self, writer: DataStreamWriter) -> None:
        checkpoint_dir = self.store.folder.path(f"progress/{self.name}")
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**self._trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
