"""Executor-side writers for outputs that are text files rather than tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

_MANIFEST_BATCH_ROWS = 1000


def write_named_files(
    chunks_df: DataFrame, output_uri: str, sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Write one UTF-8 file per ``file_path``, concatenating its ``text`` chunks in ``sort_cols`` order.

    Writes are lazy and run when the returned manifest is evaluated. The manifest has one row per file, with
    ``byte_count``, ``line_count`` and the last chunk's other columns. Chunks are streamed to a temporary file
    that is renamed on completion, so tasks are safe to retry. A path that escapes ``output_uri`` fails the job.
    """
    manifest_schema = chunks_df.selectExpr(
        "* EXCEPT (text)", "0L AS byte_count", "0L AS line_count"
    ).schema
    arrow_schema = to_arrow_schema(manifest_schema)

    # This closure is serialized by value, so executors do not need this package installed.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(quote(output_uri, safe=":/@"))
        rows = (row for batch in batches for row in batch.to_pylist())
        manifest = []
        for path, chunks in groupby(rows, itemgetter("file_path")):
            if ".." in path.split("/"):
                raise ValueError(f"{path!r} lies outside the output folder")
            target = f"{root}/{path}"
            parent = target.rpartition("/")[0]
            tmp_path = f"{parent}/.{uuid4().hex}.draft"
            fs.create_dir(parent)
            byte_count = line_count = 0
            with fs.open_output_stream(tmp_path, compression=None) as stream:
                for chunk in chunks:
                    content = chunk["text"].encode("utf-8")
                    stream.write(content)
                    byte_count += len(content)
                    line_count += content.count(b"\n")
            fs.move(tmp_path, target)
            manifest.append(
                {
                    **chunk,
                    "text": None,
                    "byte_count": byte_count,
                    "line_count": line_count,
                }
            )
            if len(manifest) == _MANIFEST_BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(manifest, arrow_schema)
                manifest = []
        yield pa.RecordBatch.from_pylist(manifest, arrow_schema)

    sorted_df = chunks_df.repartition("file_path").sortWithinPartitions(
        "file_path", *sort_cols
    )
    return sorted_df.mapInArrow(write_partition, manifest_schema)


def write_text_in_parts(
    chunks_df: DataFrame, text_col: str, sort_col: str, parent_uri: str
) -> str:
    """Write text as part files to be concatenated in filename order, and return their new directory.

    Every chunk must end with a newline, which is stripped here and added back by Spark's text writer.
    """
    folder = f"{parent_uri}/{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}"
    chunks_df.orderBy(sort_col).selectExpr(
        f"left({text_col}, length({text_col}) - 1)"
    ).write.text(folder, lineSep="\n")
    return folder
