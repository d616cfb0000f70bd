"""Read and write WARC archives, and convert whole-file gzip streams to a seekable format.

An archive compressed as a single gzip stream is not splittable: one task has to read it sequentially. Normalisation
decompresses it once, writes each record as a separate gzip member, and stores the offsets in a sidecar index. This
allows random access to records and parallel reads of a single archive.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stageloom.llm.task_files import open_file, write_file_atomically
from stageloom.llm.warc_format import (
    RECORD_END,
    format_record,
    parse_header_fields,
    parse_record,
    read_block,
    read_header,
    get_record_identity,
)
from stageloom.operators.skew import join_summary
from stageloom.runtime import materialize
from stageloom.sources.folder import Folder

MIN_REVISIT_BYTES = 1000

_INDEX_SUFFIX = ".index.jsonl"
_INDEX_COLUMNS = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
_RECORD_COLUMNS = (
    "archive string, offset bigint, record_type string, record_id string, url string, date string, "
    "refers_to string, payload_bytes bigint, payload_digest string, payload binary"
)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20
_READ_RANGE_BYTES = 8 << 20


def with_revisits(
    pages: DataFrame, priority_col: str, min_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Add ``refers_to``, the canonical page's ``record_id``, for duplicate payloads of at least ``min_bytes``.

    Among pages with the same ``payload``, the canonical page has the highest ``priority_col``, with ties broken by the
    highest id. ``refers_to`` is null for rows with the canonical id and for smaller or null payloads.
    """
    content_hash = F.when(
        F.octet_length("payload") >= min_bytes, F.sha2("payload", 256)
    ).alias("content")
    candidates = pages.select(
        content_hash,
        F.struct(F.col(priority_col).alias("rank"), "record_id").alias("claim"),
    )
    grouped = candidates.where(
        "content IS NOT NULL AND claim.record_id IS NOT NULL"
    ).groupBy("content")
    canonical = grouped.agg(
        F.expr("max(claim).record_id AS holder"), F.expr("count(*) AS copies")
    ).where("copies > 1")
    hashed_pages = pages.drop("refers_to").select(
        content_hash, F.struct("*").alias("page")
    )
    return join_summary(hashed_pages, canonical, ["content"], "left").selectExpr(
        "page.*", "nullif(holder, page.record_id) AS refers_to"
    )


def write_archives(
    pages: DataFrame, out_dir: str, file_bytes: int = 1 << 30, level: int = 6
) -> DataFrame:
    """Write one record per row to whole-file gzip streams, and return each new file's ``path`` and ``n_records``.

    Expects ``record_id``, ``url``, ``captured_at``, ``content_type``, ``payload`` and ``refers_to``. Nulls default to
    a random id, ``about:blank``, the epoch, ``application/octet-stream``, an empty payload and a response record,
    respectively. Files roll over after ``file_bytes`` of uncompressed records. Use only the returned paths: failed
    tasks may leave orphaned files.
    """
    folder = Folder(pages.sparkSession, out_dir).uri
    utc = "timestamp_ntz'1970-01-01' + make_dt_interval(0, 0, 0, coalesce(unix_seconds(captured_at), 0))"
    records = pages.withColumn(
        "payload", F.expr("coalesce(binary(payload), X'')")
    ).selectExpr(
        "coalesce(record_id, 'urn:uuid:' || uuid()) AS record_id",
        "coalesce(url, 'about:blank') AS url",
        f"replace(string({utc}), ' ', 'T') || 'Z' AS date",
        "regexp_replace(coalesce(content_type, 'application/octet-stream'), '[\\r\\n]', ' ') AS content_type",
        "refers_to",
        "octet_length(payload) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "if(refers_to IS NULL, payload, NULL) AS payload",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialized_records = map(format_record, _iter_rows(batches))
        for first_record in serialized_records:
            path = f"{folder}/{uuid4().hex}.warc.gz"
            count = _write_stream(
                path, chain([first_record], serialized_records), file_bytes, level
            )
            yield pa.record_batch({"path": [path], "n_records": [count]})

    return materialize(
        records.mapInArrow(write_partition, "path string, n_records bigint")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every archive in a folder."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path")


def normalise_archives(
    archives: DataFrame, out_dir: str, level: int = 6, salvage: bool = False
) -> DataFrame:
    """Rewrite the archive at each ``path`` with one gzip member per record, and write a sidecar offset index.

    Input may be single-member gzip, multi-member gzip or uncompressed. It is streamed, so neither an archive nor a
    record has to fit in memory. Headers and blocks are copied byte for byte. The output name depends only on the input
    path, so reruns overwrite the same files. Returns ``path``, ``archive`` (the new name), ``n_records`` and ``error``.

    A corrupt archive fails the job. With ``salvage``, complete records before the corruption are indexed and ``error``
    holds the error message. Null paths are ignored, paths are deduplicated, and an empty file yields no records.
    """
    folder = Folder(archives.sparkSession, out_dir).uri
    schema = StructType.fromDDL(
        "path string, archive string, n_records bigint, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_normalise_archive(row["path"], folder, level, salvage)], arrow_schema
            )

    paths = materialize(archives.select("path").dropna().distinct())
    return materialize(
        paths.repartition(max(1, paths.count())).mapInArrow(normalise_partition, schema)
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location, type, id and URL of each record in a folder's normalised archives."""
    if not Folder(spark, folder).exists("."):
        return spark.createDataFrame([], _INDEX_COLUMNS)
    return spark.read.schema(_INDEX_COLUMNS).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given :func:`read_index` rows, reading only their byte ranges.

    ``payload`` is the body for HTTP records and the whole block otherwise; ``payload_bytes`` and ``payload_digest``
    (hex SHA-1) are computed from it. Revisit records have a null payload and report the original payload's size and
    digest as declared in their headers.
    """
    folder = Folder(index.sparkSession, folder).uri
    schema = StructType.fromDDL(_RECORD_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for archive, entries in groupby(_iter_rows(batches), itemgetter("archive")):
            with open_file(f"{folder}/{archive}") as file:
                for entry in entries:
                    content = zlib.decompress(
                        file.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                    )
                    records.append(entry | parse_record(content))
                    buffered_bytes += len(content)
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # Index rows are much smaller than the records they reference, so Spark must not coalesce their partitions by size.
    entries = index.select("archive", "offset", "length")
    num_ranges = (entries.agg(F.sum("length")).first()[0] or 0) // _READ_RANGE_BYTES
    num_tasks = max(num_ranges, index.sparkSession.sparkContext.defaultParallelism)
    sorted_index = entries.repartitionByRange(
        num_tasks, "archive", "offset"
    ).sortWithinPartitions("archive", "offset")
    return sorted_index.mapInArrow(read_partition, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _BATCH_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _write_stream(
    path: str, records: Iterator[bytes], file_bytes: int, level: int
) -> int:
    """Write records to one gzip stream until it reaches ``file_bytes`` uncompressed, and return the record count."""

    def write_records(file: pa.NativeFile) -> int:
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        count = 0
        uncompressed_bytes = 0
        for record in records:
            file.write(compressor.compress(record))
            count = count + 1
            uncompressed_bytes = uncompressed_bytes + len(record)
            if uncompressed_bytes >= file_bytes:
                break
        file.write(compressor.flush())
        return count

    return write_file_atomically(path, write_records)


def _normalise_archive(path: str, folder: str, level: int, salvage: bool) -> dict:
    stem = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    archive = f"{hashlib.sha256(path.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    report = {"path": path, "archive": archive, "n_records": 0, "error": None}

    def copy_and_index(sink: pa.NativeFile, index: pa.NativeFile) -> None:
        with io.BufferedReader(open_file(path), 1 << 20) as file:
            source = (
                gzip.GzipFile(fileobj=file, mode="rb")
                if file.peek(2).startswith(_GZIP_MAGIC)
                else file
            )
            try:
                for entry in _copy_as_gzip_members(source, sink, level):
                    index.write(
                        f"{json.dumps({'archive': archive} | entry)}\n".encode()
                    )
                    report["n_records"] += 1
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                if not salvage:
                    raise ValueError(
                        f"{path} is damaged after {report['n_records']} records: {exc}"
                    ) from exc
                report["error"] = str(exc)

    # Commit the archive first so the index never references a missing file.
    target = f"{folder}/{archive}"
    write_file_atomically(
        target + _INDEX_SUFFIX,
        lambda index: write_file_atomically(
            target, lambda sink: copy_and_index(sink, index)
        ),
    )
    return report


def _copy_as_gzip_members(
    source: BinaryIO, sink: pa.NativeFile, level: int
) -> Iterator[dict]:
    offset = 0
    while header := read_header(source):
        fields, compressor = parse_header_fields(header), zlib.compressobj(
            level, wbits=_GZIP_WBITS
        )
        chunks = chain([header], read_block(source, fields), [RECORD_END])
        length = sum(
            sink.write(compressor.compress(chunk)) for chunk in chunks
        ) + sink.write(compressor.flush())
        yield {"offset": offset, "length": length} | get_record_identity(fields)
        offset += length
