"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lowercased. Each text has one end token, which also serves as the context
of its first word. N-grams are keyed by a 64-bit hash and counted without pruning. Counts are pre-aggregated map-side,
so a frequent n-gram is shuffled once per task, and each filter block is then built by a single task.

Each block also stores exact unigram counts, for the baseline score and for detecting out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from stageloom.functions.names import quoted
from stageloom.llm.batches import (
    iter_chunk_slices,
    map_chunks,
    sizes_to_offsets,
    with_struct_fields,
)
from stageloom.llm.documents import sanitize_text
from stageloom.llm.frequency_filter import (
    LEVEL_COUNTS,
    FrequencyFilter,
    get_block_ids,
    build_block,
)
from stageloom.llm.packs import pack, pack_keys, pack_sizes, unpack, unpack_keys
from stageloom.llm.words import TokenizedTexts, extend
from stageloom.runtime import materialize

ORDER = 2
PRIOR_WEIGHT = 10.0
CONTEXT_SHARE = 0.5
MAX_BROADCAST_BYTES = 256 << 20

_BLOCK_SCHEMA = """block bigint, cells binary, tokens binary, token_counts binary,
    cell_count bigint, distinct_tokens bigint, token_total bigint"""
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_END_TOKEN_HASH = np.uint64(0x9E3779B97F4A7C15)
_NULL_NGRAM_KEY = 0
_EMPTY_BLOCK = np.zeros(1, np.uint64)
_TEXT_BYTES_PER_TASK = 8 << 20
_ROW_BYTES = 100
_NGRAMS_PER_BATCH = 4_000_000

_Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model: one materialized row per non-empty block, their total size, and training token counts."""

    blocks: DataFrame
    block_count: int
    byte_count: int
    order: int
    train_tokens: int
    distinct_tokens: int


class _Smoothing(NamedTuple):
    order: int
    mass: float
    prior_weight: float
    context_share: float


def fit_language_model(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count n-grams of up to ``order`` tokens in ``text``. Nulls are treated as empty, and duplicates are counted."""
    texts_df = docs.select(sanitize_text().alias("text"))
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_count = (
        docs.sparkSession.sparkContext.defaultParallelism
        + order * text_bytes // _TEXT_BYTES_PER_TASK
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            _compute_ngram_keys(batch["text"][rows], order)[0]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        )
        for ngrams in _coalesce_batches(chunks):
            yield _count_keys_by_block(ngrams[:, 0], True, block_count)
            yield _count_keys_by_block(ngrams[:, 1:], False, block_count)

    partial_counts_df = texts_df.mapInArrow(
        count_ngrams, "block bigint, is_single boolean, keys binary, counts binary"
    )
    blocks_df = materialize(
        partial_counts_df.groupBy("block").applyInArrow(_build_block_row, _BLOCK_SCHEMA)
    )
    sums = ("8 * cell_count + 16 * distinct_tokens", "token_total", "distinct_tokens")
    byte_count, train_tokens, distinct_tokens = blocks_df.selectExpr(
        *(f"coalesce(sum({x}), 0)" for x in sums)
    ).first()
    return LanguageModel(
        blocks_df, block_count, byte_count, order, train_tokens, distinct_tokens
    )


def with_model_scores(
    docs: DataFrame,
    model: LanguageModel,
    prior_weight: float = PRIOR_WEIGHT,
    context_share: float = CONTEXT_SHARE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the token count (``n_tokens``), in-vocabulary count (``n_known``) and two log10 probabilities of ``text``.

    ``base_score`` uses exact unigram counts with add-0.5 smoothing. ``score`` uses approximate counts from the filter.
    For each longer context, it interpolates the lower-order probability ``p`` with ``(count + prior_weight * p) /
    (context count + prior_weight)``, weighting the latter by ``context_share``. A null or empty text consists of just
    the end token. A model with no training tokens scores every text 0.

    Models of up to ``max_broadcast_bytes`` are broadcast. Larger models stay distributed and the n-grams are shuffled
    to the matching blocks, which gives the same result.
    """
    mass = model.train_tokens + 0.5 * (model.distinct_tokens + 1)
    smoothing = _Smoothing(model.order, mass, prior_weight, context_share)
    score_fn = (
        _score_by_broadcast
        if model.byte_count <= max_broadcast_bytes
        else _score_by_shuffle
    )
    return score_fn(docs, model, smoothing)


def _score_by_broadcast(
    docs: DataFrame, model: LanguageModel, smoothing: _Smoothing
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        _collect_model_arrays(model)
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        cells, offsets, tokens, token_counts = broadcast_model.value
        get_levels = FrequencyFilter(cells, offsets).levels
        return _scores(
            texts,
            get_levels,
            lambda keys: _lookup_values(tokens, token_counts, keys),
            smoothing,
        )

    return with_struct_fields(
        docs, map_chunks(score_texts, _SCORES_SCHEMA, sanitize_text())
    )


def _collect_model_arrays(model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Collect the filter cells, offsets, tokens and token counts, streaming blocks to keep only one copy in memory."""
    cell_counts = np.ones(model.block_count, np.int64)
    token_counts = np.zeros(model.block_count, np.int64)
    for block_id, *sizes in model.blocks.select(
        "block", "cell_count", "distinct_tokens"
    ).collect():
        cell_counts[block_id], token_counts[block_id] = sizes
    starts = {
        "cells": sizes_to_offsets(cell_counts),
        **dict.fromkeys(["tokens", "token_counts"], sizes_to_offsets(token_counts)),
    }
    arrays = {
        name: np.zeros(offsets[-1], np.uint64) for name, offsets in starts.items()
    }
    for row in model.blocks.toLocalIterator(prefetchPartitions=True):
        for name, array in arrays.items():
            block_values = np.frombuffer(row[name], np.uint64)
            array[starts[name][row.block] :][: len(block_values)] = block_values
    return arrays["cells"], starts["cells"], arrays["tokens"], arrays["token_counts"]


def _score_by_shuffle(
    docs: DataFrame, model: LanguageModel, smoothing: _Smoothing
) -> DataFrame:
    """Shuffle each document batch's distinct n-grams to their blocks for lookup, then score the batch.

    Keys are range-partitioned, so responses sorted by block align with the batch's sorted keys and can omit them.
    """
    block_count = model.block_count
    scores_field = StructField("scores", StructType.fromDDL(_SCORES_SCHEMA))

    def extract_chunks_and_keys(batch: pa.Table) -> tuple[list[pa.Array], np.ndarray]:
        texts = pc.coalesce(
            batch["repaired"], pc.struct_field(batch["document"], "text")
        ).combine_chunks()
        chunks = [texts[rows] for rows in iter_chunk_slices(texts)]
        keys, _ = np.unique(
            np.concatenate(
                [_compute_ngram_keys(chunk, smoothing.order)[0] for chunk in chunks]
            ),
            return_counts=True,
        )
        return chunks, keys

    def build_lookup_requests(batch: pa.Table) -> pa.Table:
        _, keys = extract_chunks_and_keys(batch)
        block_ids, sizes = np.unique(
            get_block_ids(keys, block_count), return_counts=True
        )
        batch_ids = np.full(len(block_ids), batch["parcel"][0].as_py())
        return pa.table(
            {"parcel": batch_ids, "block": block_ids, "keys": pack_keys(keys, sizes)}
        )

    def lookup_counts(requests: pa.Table, block: pa.Table) -> pa.Table:
        keys = unpack_keys(requests["keys"])
        sizes = pack_sizes(requests["keys"])
        levels = FrequencyFilter.of(
            [_stored(block["cells"]) if len(block) else _EMPTY_BLOCK]
        ).levels(keys)
        exact_counts = _lookup_values(
            _stored(block["tokens"]), _stored(block["token_counts"]), keys
        )
        packed_columns = {
            "levels": pack(levels, sizes),
            "exact": pack(exact_counts, sizes),
        }
        return pa.table(
            {"parcel": requests["parcel"], "block": requests["block"], **packed_columns}
        )

    def score_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        (chunks, keys), responses = extract_chunks_and_keys(batch), responses.sort_by(
            "block"
        )
        levels = unpack(responses["levels"], np.uint8)
        exact_counts = unpack(responses["exact"])
        if len(levels) != len(keys):
            raise ValueError(
                "the documents changed between two readings; store them before scoring"
            )
        get_levels = partial(_lookup_values, keys, levels)
        get_exact_counts = partial(_lookup_values, keys, exact_counts)
        scores = pa.concat_arrays(
            [
                _scores(chunk, get_levels, get_exact_counts, smoothing)
                for chunk in chunks
            ]
        )
        return batch.append_column("scores", scores)

    batched_df = _assign_document_batches(docs.drop(*scores_field.dataType.names))
    batches = batched_df.groupBy("parcel")
    requests_by_block = batches.applyInArrow(
        build_lookup_requests, "parcel bigint, block bigint, keys binary"
    ).groupBy("block")
    response_schema = "parcel bigint, block bigint, levels binary, exact binary"
    responses_df = requests_by_block.cogroup(
        model.blocks.groupBy("block")
    ).applyInArrow(lookup_counts, response_schema)
    scored_df = batches.cogroup(responses_df.groupBy("parcel")).applyInArrow(
        score_batch, StructType([*batched_df.schema, scores_field])
    )
    return scored_df.select("document.*", "scores.*")


def _assign_document_batches(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct and assign it a batch ID (``parcel``).

    The ``repaired`` column holds the sanitized text when the original is null or invalid UTF-8.

    Each partition is split into its own batches by row hash, which spreads out duplicate texts. The assignment is
    independent of row order, so it is deterministic across task retries and the rows need not be materialized first.
    """
    row_sizes_df = docs.select(
        F.spark_partition_id().alias("number"), F.octet_length("text").alias("size")
    )
    partition_sizes_df = row_sizes_df.groupBy("number").agg(
        F.expr(f"sum(bigint(coalesce(size, 0)) + {_ROW_BYTES}) AS size")
    )
    batches_per_partition = (
        1
        + (partition_sizes_df.agg(F.max("size")).first()[0] or 0)
        // _TEXT_BYTES_PER_TASK
    )
    hash_columns = [
        field.name
        for field in docs.schema
        if isinstance(field.dataType, StringType | NumericType | BinaryType)
    ]
    bucket = F.pmod(
        F.xxhash64(*map(quoted, hash_columns)), F.lit(batches_per_partition)
    )
    return docs.select(
        (F.spark_partition_id().cast("bigint") * batches_per_partition + bucket).alias(
            "parcel"
        ),
        F.struct("*").alias("document"),
        F.when(~F.is_valid_utf8("text").eqNullSafe(True), sanitize_text()).alias(
            "repaired"
        ),
    )


def _compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token (one row per token, shortest first) and the text offsets."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes(), words.offsets[1:], _END_TOKEN_HASH)
    offsets = words.offsets + np.arange(len(words.offsets))
    # The previous text's end token serves as the context of each text's first word.
    context_sizes = np.arange(1, len(tokens) + 1) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    columns = [tokens]
    for context_size in range(1, order):
        columns.append(
            np.where(
                context_sizes < context_size,
                _NULL_NGRAM_KEY,
                extend(np.roll(columns[-1], 1), tokens),
            )
        )
    return np.column_stack(columns), offsets


def _scores(
    texts: pa.Array,
    get_levels: _Lookup,
    get_exact_counts: _Lookup,
    smoothing: _Smoothing,
) -> pa.Array:
    ngrams, offsets = _compute_ngram_keys(texts, smoothing.order)
    encoded_columns = [pa.array(column).dictionary_encode() for column in ngrams.T]
    keys_and_indices = [
        (column.dictionary.to_numpy(), column.indices.to_numpy())
        for column in encoded_columns
    ]
    estimated_counts = [
        LEVEL_COUNTS[get_levels(keys)][indices] for keys, indices in keys_and_indices
    ]
    tokens, token_indices = keys_and_indices[0]
    exact_counts = get_exact_counts(tokens)[token_indices]
    counts = estimated_counts[0]
    probabilities = np.minimum((counts + 0.5) / smoothing.mass, 1)
    for context_size in range(1, smoothing.order):
        # An n-gram cannot be more frequent than its prefix or suffix, so capping it removes most false positives.
        context_counts = np.roll(counts, 1)
        counts = np.minimum(
            estimated_counts[context_size], np.minimum(counts, context_counts)
        )
        smoothed = (counts + smoothing.prior_weight * probabilities) / (
            context_counts + smoothing.prior_weight
        )
        probabilities += (
            (ngrams[:, context_size] != _NULL_NGRAM_KEY)
            * smoothing.context_share
            * (smoothed - probabilities)
        )
    token_metrics = {
        "n_tokens": np.ones(len(ngrams), np.int64),
        "n_known": (exact_counts > 0).astype(np.int64),
        "base_score": np.log10((exact_counts + 0.5) / smoothing.mass),
        "score": np.log10(probabilities),
    }
    return pa.StructArray.from_arrays(
        [np.add.reduceat(x, offsets[:-1]) for x in token_metrics.values()],
        list(token_metrics),
    )


def _lookup_values(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the value of each key, or 0 if it is missing. Keys are searched in sorted order for cache locality."""
    result = np.zeros(len(keys), values.dtype)
    sort_order = np.argsort(keys)
    if len(sorted_keys):
        positions = np.minimum(
            sorted_keys.searchsorted(keys[sort_order]), len(sorted_keys) - 1
        )
        result[sort_order] = values[positions] * (
            sorted_keys[positions] == keys[sort_order]
        )
    return result


def _coalesce_batches(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(array.size for array in buffer) >= _NGRAMS_PER_BATCH:
            batch, buffer = np.concatenate(buffer), []
            yield batch
    if buffer:
        yield np.concatenate(buffer)


def _count_keys_by_block(
    ngrams: np.ndarray, is_single: bool, block_count: int
) -> pa.RecordBatch:
    """Count the occurrences of each key, and pack the keys and counts into one row per block."""
    keys, counts = np.unique(ngrams[ngrams != _NULL_NGRAM_KEY], return_counts=True)
    block_ids, sizes = np.unique(get_block_ids(keys, block_count), return_counts=True)
    return pa.record_batch(
        {
            "block": block_ids,
            "is_single": np.full(len(block_ids), is_single),
            "keys": pack_keys(keys, sizes),
            "counts": pack(counts.astype(np.uint32), sizes),
        }
    )


def _build_block_row(tallies: pa.Table) -> pa.Table:
    tokens, token_counts = _merge_counts(tallies.filter(tallies["is_single"]))
    cells = build_block(*_merge_counts(tallies))
    return pa.table(
        {
            "block": tallies["block"][:1],
            "cells": [cells.tobytes()],
            "tokens": [tokens.tobytes()],
            "token_counts": [token_counts.tobytes()],
            "cell_count": [len(cells)],
            "distinct_tokens": [len(tokens)],
            "token_total": [int(token_counts.sum())],
        }
    )


def _merge_counts(tallies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse_indices = np.unique(unpack_keys(tallies["keys"]), return_inverse=True)
    return keys, np.bincount(
        inverse_indices, unpack(tallies["counts"], np.uint32)
    ).astype(np.uint64)


def _stored(arrays: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(array.as_buffer() for array in arrays), np.uint64)
