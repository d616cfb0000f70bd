"""Near-duplicate detection with SimHash (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.llm.batches import map_chunks
from stageloom.llm.documents import document_key, sanitize_text
from stageloom.llm.vantage_tree import find_hamming_edges
from stageloom.operators.graph import connected_components
from stageloom.operators.skew import join_summary
from stageloom.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a bigint. A bit is set if it is set in over half the word shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle is counted. Text with
    fewer than ``shingle_words`` words forms a single shingle. Null text or text with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(content, shingle_words)
            for content in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return map_chunks(compute_fingerprints, "bigint", sanitize_text(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all null and empty texts
    form one group. Duplicate rows are preserved. Rows with a null id are grouped as usual, but ``component_id`` is
    null only if every id in the group is null. Other columns are ignored.
    """
    members = _assign_duplicate_groups(
        docs, F.col("doc_id"), shingle_words, max_distance
    )
    component_ids = members.groupBy("group").agg(F.min("member").alias("component_id"))
    return join_summary(members, component_ids, ["group"]).selectExpr(
        "member AS doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Rows with the same id and text are deduplicated.
    """
    members = _assign_duplicate_groups(
        docs, document_key(), shingle_words, max_distance
    )
    canonical_keys = (
        members.groupBy("group")
        .agg(F.min("member").alias("member"))
        .selectExpr("member", "true AS stays")
    )
    keyed_docs = docs.select(
        document_key().alias("member"), F.struct("*").alias("document")
    )
    # Union and groupBy select the canonical rows and drop their exact duplicates, shuffling the text only once.
    grouped = keyed_docs.unionByName(canonical_keys, allowMissingColumns=True).groupBy(
        "member"
    )
    flagged_docs = grouped.agg(
        F.expr("any_value(document, true) AS document"),
        F.expr("bool_or(stays) AS stays"),
    )
    return flagged_docs.filter("stays").select("document.*")


def _assign_duplicate_groups(
    docs: DataFrame, member_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``member`` with its ``fingerprint`` and ``group``. Fingerprints are deduplicated for the search."""
    fingerprints = materialize(
        docs.select(member_key, simhash(F.col("text"), shingle_words)).toDF(
            "member", "fingerprint"
        )
    )
    assignments = fingerprints.join(
        _find_group_representatives(find_hamming_edges(fingerprints, max_distance)),
        "fingerprint",
        "left",
    )
    return materialize(
        assignments.selectExpr(
            "member", "fingerprint", "coalesce(head, fingerprint) AS group"
        )
    )


def _find_group_representatives(edges: DataFrame) -> DataFrame:
    """Map each connected fingerprint to its group's representative, ``head``. Representatives may be omitted.

    Most groups are a star graph or a few overlapping stars. Each fingerprint is therefore first contracted into its
    smallest neighbour, so iterative connected components runs only on the few edges left between those centres.
    """
    centres = materialize(
        edges.groupBy(F.expr("child AS node")).agg(F.min("parent").alias("centre"))
    )
    for endpoint in ("child", "parent"):
        joined = edges.join(
            centres.withColumnRenamed("node", endpoint), endpoint, "left"
        )
        edges = joined.withColumn(endpoint, F.coalesce("centre", endpoint)).drop(
            "centre"
        )
    centre_edges = materialize(edges.filter("child <> parent").distinct())
    components = connected_components(
        centre_edges, centre_edges.selectExpr("explode(array(child, parent)) AS node")
    )
    representatives = join_summary(
        components,
        components.groupBy("component").agg(F.min("node").alias("head")),
        ["component"],
    )
    roots = components.join(centres, "node", "left_anti").selectExpr(
        "node", "node AS centre"
    )
    assignments = centres.union(roots).join(
        representatives.selectExpr("node AS centre", "head"), "centre", "left"
    )
    return materialize(
        assignments.selectExpr("node AS fingerprint", "coalesce(head, centre) AS head")
    )


def _compute_simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.uint64).item()
