"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

One model is trained per shard of examples, in parallel, and the weights are averaged. The weight vector has a fixed
size, so scoring is a sparse dot product per document and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.llm.batches import (
    iter_chunk_slices,
    map_chunks,
    offsets_to_parent_indices,
)
from stageloom.llm.documents import sanitize_text
from stageloom.llm.words import TokenizedTexts, extend, hash_strings, mix_hashes
from stageloom.runtime import materialize

QUALITY_THRESHOLD = 0.5

_LONG_WORD_LENGTH = 12


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the quality classifier.

    ``max_examples`` caps the number of labelled rows; larger inputs are sampled by a hash of the id. Each task trains
    on about ``shard_examples`` rows. ``alpha`` and ``beta`` control the per-coordinate learning rate.
    """

    max_examples: int = 100_000
    shard_examples: int = 2000
    feature_bits: int = 20
    ngram_words: int = 2
    epochs: int = 8
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01


class _SparseFeatures(NamedTuple):
    """Feature matrix in CSR format: row ``i`` is the ``offsets[i]:offsets[i + 1]`` slice of ``indices`` and ``values``."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic regression model with one weight per hashed feature. Index 0 is the intercept."""

    weights: np.ndarray
    training: TrainingConfig

    def score(self, text: Column) -> Column:
        """Return the probability that a text has label 1. Null or empty text is scored by the intercept alone."""

        def score_batch(texts: pa.Array) -> pa.Array:
            indices, values, offsets = _extract_features(texts, self.training)
            return pa.array(
                _sigmoid(
                    np.bincount(
                        offsets_to_parent_indices(offsets),
                        self.weights[indices] * values,
                        len(texts),
                    )
                )
            )

        return map_chunks(score_batch, "double", sanitize_text(text))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from document ``text`` alone, joining on ``doc_id``.

    Null ids and labels other than 0 and 1 are ignored. Multiple labels for an id are averaged, and documents are
    deduplicated. With no training examples, all weights are zero and every score is 0.5.
    """
    targets = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality"))
    )
    matched_targets = materialize(
        targets.toDF("doc_id", "target").join(
            docs.select("doc_id").distinct(), "doc_id"
        )
    )
    sample = materialize(
        matched_targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            config.max_examples
        )
    )
    num_shards = max(1, -(-sample.count() // config.shard_examples))
    examples = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .distinct()
    )

    def fit(shard: pa.Table) -> pa.Table:
        return _fit_shard(
            shard.sort_by([("doc_id", "ascending"), ("text", "ascending")]), config
        )

    shards = examples.withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(num_shards))
    ).groupBy("shard")
    shard_weights = shards.applyInArrow(fit, "feature bigint, weight double")
    mean_weights = (
        shard_weights.groupBy("feature")
        .agg((F.sum("weight") / num_shards).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(1 << config.feature_bits, np.float32)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(weights, config)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add each row's quality ``score`` and ``predicted`` label, which is 1 if the score is at least 0.5, else 0."""
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep only the rows with a predicted label of 1, leaving their columns unchanged."""
    return docs.filter(model.score(F.col("text")) >= QUALITY_THRESHOLD)


def _fit_shard(shard: pa.Table, config: TrainingConfig) -> pa.Table:
    """Train on one shard with per-example FTRL updates and return the nonzero weights."""
    texts = shard["text"].combine_chunks()
    targets = shard["target"].to_numpy()
    rows = []
    for chunk in iter_chunk_slices(texts):
        indices, values, offsets = _extract_features(texts[chunk], config)
        rows += [
            (indices[start:end], values[start:end]) for start, end in pairwise(offsets)
        ]
    # Per-feature FTRL state: the gradient sum minus the proximal terms, and the L2 norm of past gradients.
    grad_sums, grad_norms = np.zeros((2, 1 << config.feature_bits))

    def compute_weights(sums: np.ndarray, norms: np.ndarray) -> np.ndarray:
        soft_thresholded = sums.clip(-config.l1, config.l1) - sums
        return soft_thresholded / ((config.beta + norms) / config.alpha + config.l2)

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for row_index in rng.permutation(len(rows)):
            indices, values = rows[row_index]
            prev_sums = grad_sums[indices]
            prev_norms = grad_norms[indices]
            weights = compute_weights(prev_sums, prev_norms)
            gradient = (
                _sigmoid((weights * values).sum()) - targets[row_index]
            ) * values
            grad_norms[indices] = new_norms = np.sqrt(prev_norms**2 + gradient**2)
            grad_sums[indices] = (
                prev_sums + gradient - (new_norms - prev_norms) / config.alpha * weights
            )
    weights = compute_weights(grad_sums, grad_norms)
    nonzero_indices = np.flatnonzero(weights)
    return pa.table({"feature": nonzero_indices, "weight": weights[nonzero_indices]})


def _extract_features(texts: pa.Array, config: TrainingConfig) -> _SparseFeatures:
    """Extract hashed word and word-shape n-grams, weighted by square root of relative frequency, plus an intercept."""
    words = TokenizedTexts.of(texts)
    bits = config.feature_bits
    doc_indices = offsets_to_parent_indices(words.offsets)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    is_repeat = np.zeros(len(doc_indices), bool)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    flat_indices = [np.arange(len(texts)) << bits]
    for tokens in (
        word_hashes,
        mix_hashes(2 * _encode_word_shapes(words.vocabulary)[words.codes] + is_repeat),
    ):
        ngrams = tokens
        for offset in range(config.ngram_words):
            ngrams = extend(ngrams[:-1], tokens[offset:]) if offset else ngrams
            features = np.maximum(ngrams >> (64 - bits), 1).view(np.int64)
            flat_indices.append(
                (doc_indices[offset:] << bits | features)[
                    doc_indices[offset:] == doc_indices[: len(ngrams)]
                ]
            )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = flat_indices >> bits
    indices = flat_indices & ((1 << bits) - 1)
    values = np.where(
        indices == 0, 1, np.sqrt(counts / np.bincount(rows, counts)[rows])
    )
    return _SparseFeatures(
        indices, values, np.searchsorted(rows, np.arange(len(texts) + 1))
    )


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's length, case and character classes as an integer. These generalize to unseen words."""
    shapes = (
        np.minimum(pc.utf8_length(vocabulary).to_numpy(), _LONG_WORD_LENGTH).astype(
            np.uint64
        )
        // 4
        + 1
    )
    prefixes = pc.utf8_slice_codeunits(vocabulary, 0, -1)
    flags = (
        pc.utf8_is_lower(vocabulary),
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_alpha(vocabulary),
        pc.utf8_is_alnum(vocabulary),
        pc.utf8_is_alpha(prefixes),
    )
    for flag in flags:
        shapes = 2 * shapes + flag.to_numpy(zero_copy_only=False)
    return shapes


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
