"""URL filtering by host and path, against allowlists and blocklists of any size.

Spark sorts the rules by the 64-bit xxHash of their key and writes them as Arrow files. Workers memory-map the files,
so workers on the same machine share one copy and only the probed pages are loaded. Each URL is expanded into its
candidate rule keys. Their digests are looked up in batches by binary search, and each hit is verified against the
stored key. The URLs are never shuffled.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.llm.batches import (
    map_chunks,
    sizes_to_offsets,
    offsets_to_parent_indices,
    with_struct_fields,
)
from stageloom.llm.documents import sanitize_text
from stageloom.llm.task_files import write_file_atomically
from stageloom.runtime import new_scratch_path
from stageloom.sources.folder import Folder

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_PER_FILE = 1_000_000
_MOUNTED = "file:"


@dataclass(frozen=True)
class RuleIndex:
    """Hash-partitioned index in shared storage: ``files[i]`` holds the sorted digests with ``digest % file_count == i``.

    ``shapes`` lists the rules' distinct (host label count, path length) pairs, which determine the keys to probe.
    """

    files: dict[int, str]
    file_count: int
    shapes: list[list[int]]
    digest_bits: int


def build_rule_index(
    rules: DataFrame,
    out_dir: str | None = None,
    rules_per_file: int = _RULES_PER_FILE,
    digest_bits: int = 64,
) -> RuleIndex:
    """Write an index of (``host``, ``path``, ``verdict``) rules to ``out_dir``, by default in shared scratch space.

    A null path is treated as empty and matches every path. Rules with no host, or a verdict other than allow or block,
    are ignored. Conflicting verdicts resolve to block. Fewer ``digest_bits`` slow lookups but do not affect results.
    """
    spark = rules.sparkSession
    index_dir = Folder(spark, out_dir or new_scratch_path(spark)).uri
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    ).select(
        _lower_ascii(F.col("host")).alias("host"),
        F.expr("coalesce(path, '') AS path"),
        "verdict",
    )
    if not valid_rules.filter(
        "contains(host, '/') OR NOT (path = '' OR startswith(path, '/'))"
    ).isEmpty():
        raise ValueError(
            "a rule's host must hold no slash, and its path must be empty or start with one"
        )
    shape_expr = "array(size(split(host, '[.]')), length(path))"
    rule_count, shapes = valid_rules.selectExpr(
        "count(*)", f"collect_set({shape_expr})"
    ).first()
    file_count = 1 + rule_count // rules_per_file

    def write_index_file(bucket: pa.Table) -> pa.Table:
        sorted_entries = (
            bucket.drop_columns("number").sort_by("digest").combine_chunks()
        )
        uri = f"{index_dir}/url-rules-{uuid4().hex}.arrow"

        def write_ipc(stream: pa.NativeFile) -> None:
            with pa.ipc.new_file(stream, sorted_entries.schema) as writer:
                writer.write_table(sorted_entries)

        write_file_atomically(uri, write_ipc)
        return pa.table({"number": bucket["number"][:1], "uri": [uri]})

    entries = valid_rules.groupBy(F.concat("host", "path").alias("key")).agg(
        F.expr("max(verdict = 'block') AS blocks")
    )
    hashed_entries = entries.withColumn("digest", _digest(F.col("key"), digest_bits))
    buckets = hashed_entries.withColumn(
        "number", F.pmod("digest", F.lit(file_count))
    ).groupBy("number")
    files = dict(
        buckets.applyInArrow(write_index_file, "number bigint, uri string").collect()
    )
    return RuleIndex(files, file_count, sorted(shapes), digest_bits)


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each row's ``url``, the best matching ``rule``, and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest match wins, with ties broken by the longer
    host. If no rule matches, ``rule`` is null and the verdict is ``default``.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    # Files on a mounted filesystem are memory-mapped in place. Remote files are downloaded once per executor.
    remote_uris = {uri for uri in index.files.values() if not uri.startswith(_MOUNTED)}
    for uri in remote_uris:
        pages.sparkSession.sparkContext.addFile(uri)

    def resolve_local_path(uri: str) -> str:
        return (
            SparkFiles.get(uri.rpartition("/")[2])
            if uri in remote_uris
            else uri.removeprefix(_MOUNTED)
        )

    def classify_batch(keys: pa.Array, digests: pa.Array) -> pa.Array:
        local_index = replace(
            index,
            files={
                bucket_id: resolve_local_path(uri)
                for bucket_id, uri in index.files.items()
            },
        )
        return _resolve_verdicts(keys, digests, local_index, default)

    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    keys = _candidate_rule_keys(F.col("host"), F.col("path"), index)
    digests = F.transform(keys, lambda key: _digest(key, index.digest_bits))
    return with_struct_fields(
        parsed, map_chunks(classify_batch, "rule string, verdict string", keys, digests)
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _digest(key: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(key), 64 - bits)


def _candidate_rule_keys(host: Column, path: Column, index: RuleIndex) -> Column:
    """Build lookup keys by concatenating host suffixes, shortest first, with path prefixes."""
    shapes = F.from_json(F.lit(json.dumps(index.shapes)), "array<array<int>>")

    def build_key(shape: Column) -> Column:
        return F.concat(
            F.call_function("substring_index", host, F.lit("."), -shape[0]),
            F.left(path, shape[1]),
        )

    return F.array_distinct(
        F.transform(
            F.filter(shapes, lambda shape: shape[1] <= F.length(path)), build_key
        )
    )


def _resolve_verdicts(
    keys: pa.ListArray, digests: pa.ListArray, index: RuleIndex, default: str
) -> pa.Array:
    row_indices = offsets_to_parent_indices(
        sizes_to_offsets(keys.value_lengths().to_numpy())
    )
    flat_keys = keys.flatten()
    flat_digests = digests.flatten().to_numpy()
    verdicts = np.full(len(row_indices), -1)
    bucket_ids = flat_digests % index.file_count
    for bucket_id in index.files.keys() & set(np.unique(bucket_ids)):
        positions = np.flatnonzero(bucket_ids == bucket_id)
        verdicts[positions] = _probe_index_file(
            index.files[bucket_id], flat_keys.take(positions), flat_digests[positions]
        )
    matches = np.flatnonzero(verdicts >= 0)
    ranked = matches[
        np.argsort(pc.utf8_length(flat_keys.take(matches)).to_numpy(), kind="stable")
    ][::-1]
    matched_rows, first_indices = np.unique(row_indices[ranked], return_index=True)
    best_matches = np.full(len(keys), -1)
    row_verdicts = np.full(len(keys), VERDICTS.index(default))
    best_matches[matched_rows], row_verdicts[matched_rows] = (
        ranked[first_indices],
        verdicts[ranked[first_indices]],
    )
    rules = flat_keys.take(pa.array(best_matches, mask=best_matches < 0))
    return pa.StructArray.from_arrays(
        [rules, pa.array(VERDICTS).take(row_verdicts)], ["rule", "verdict"]
    )


def _probe_index_file(path: str, keys: pa.Array, digests: np.ndarray) -> np.ndarray:
    """Return each key's verdict as an index into ``VERDICTS``, or -1 if the key is not in the file."""
    verdicts = np.full(len(keys), -1)
    with pa.memory_map(path) as mapped_file:
        entries = pa.ipc.open_file(mapped_file).get_batch(0)
        sorted_digests = entries["digest"].to_numpy()
        starts = sorted_digests.searchsorted(digests, "left")
        ends = sorted_digests.searchsorted(digests, "right")
        for collision_offset in range((ends - starts).max()):
            probe_indices = np.flatnonzero(starts + collision_offset < ends)
            candidates = entries.take(starts[probe_indices] + collision_offset)
            is_match = pc.equal(candidates["key"], keys.take(probe_indices)).to_numpy(
                zero_copy_only=False
            )
            verdicts[probe_indices[is_match]] = candidates["blocks"].to_numpy(
                zero_copy_only=False
            )[is_match]
    return verdicts
