"""Test the frequency filter's error bounds and compare scores against an exact-count reference model."""

import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from stageloom.llm import language_model
from stageloom.llm.frequency_filter import (
    LEVEL_COUNTS,
    FrequencyFilter,
    get_block_ids,
    build_block,
)
from stageloom.llm.language_model import (
    CONTEXT_SHARE,
    PRIOR_WEIGHT,
    fit_language_model,
    with_model_scores,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    physical_plan,
    random_words,
    text,
    with_conflicting_columns,
)

PHRASES = [random_words(seed, 4) for seed in range(40)]


def random_phrase_words(seed):
    return [
        word for phrase in random.Random(seed).choices(PHRASES, k=25) for word in phrase
    ]


def padded(content):
    return [None, *(content or "").encode().lower().split(), None]


def reference_scores(training_texts, order):
    counts = Counter(
        tuple(tokens[end - size + 1 : end + 1])
        for tokens in map(padded, training_texts)
        for end in range(1, len(tokens))
        for size in range(1, min(order, end + 1) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def get_quantized_count(ngram):
        return counts[ngram] and 0.75 * 2 ** counts[ngram].bit_length() - 0.5

    def estimate_probability(ngram):
        if len(ngram) == 1:
            return (get_quantized_count(ngram) + 0.5) / smoothed_total
        backoff_prob = estimate_probability(ngram[1:])
        context_prob = (get_quantized_count(ngram) + PRIOR_WEIGHT * backoff_prob) / (
            get_quantized_count(ngram[:-1]) + PRIOR_WEIGHT
        )
        return CONTEXT_SHARE * context_prob + (1 - CONTEXT_SHARE) * backoff_prob

    def score_text(content):
        tokens = padded(content)
        ngrams = [
            tuple(tokens[max(0, end - order + 1) : end + 1])
            for end in range(1, len(tokens))
        ]
        base_score = sum(
            math.log10((counts[ngram[-1:]] + 0.5) / smoothed_total) for ngram in ngrams
        )
        model_score = sum(math.log10(estimate_probability(ngram)) for ngram in ngrams)
        n_known = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        return (
            len(ngrams),
            n_known,
            pytest.approx(base_score),
            pytest.approx(model_score, rel=0.02, abs=0.5),
        )

    return sum(unigram_counts), score_text


def test_frequency_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 200_000), dtype=np.uint64)
    counts = np.append(rng.zipf(2, len(keys) - 1), 2**45)
    block_ids = get_block_ids(keys, 7)
    frequency_filter = FrequencyFilter.of(
        [build_block(keys[block_ids == i], counts[block_ids == i]) for i in range(7)]
    )
    quantized_counts = np.array(
        [0.75 * 2 ** int(count).bit_length() - 0.5 for count in counts]
    )
    assert (LEVEL_COUNTS[frequency_filter.levels(keys)] >= quantized_counts).all()
    assert (
        LEVEL_COUNTS[frequency_filter.levels(keys)] > quantized_counts
    ).mean() < 0.015
    assert (frequency_filter.levels(absent_keys) > 0).mean() < 0.015
    assert frequency_filter.cells.nbytes < 3 * len(keys)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_edge_case_scores_match_reference_with_and_without_broadcast(
    spark, monkeypatch, order
):
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_TASK", 50_000)
    training_texts = [
        *EDGE_CASE_TEXTS[:9],
        "one",
        *(" ".join(random_phrase_words(seed)) for seed in range(100)),
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, " ".join(random_phrase_words(500)), text(0, 30_000)]
        ),
        (4, "one"),
        (None, "no id"),
    ]
    model = fit_language_model(documents(spark, training_texts), order)
    total_tokens, score_text = reference_scores(training_texts, order)
    docs_df = with_conflicting_columns(make_df(spark, rows), "score", "parcel")
    columns = ["n_tokens", "n_known", "base_score", "score"]
    broadcast_scores_df = with_model_scores(docs_df, model).select(
        "doc_id", "text", "parcel", *columns
    )
    assert model.train_tokens == total_tokens
    assert "Exchange" not in physical_plan(broadcast_scores_df)
    assert broadcast_scores_df.collect() == [
        (*row, "own parcel", *score_text(row[1])) for row in rows
    ]
    shuffle_scores_df = with_model_scores(docs_df, model, max_broadcast_bytes=0).select(
        broadcast_scores_df.columns
    )
    assert sorted(shuffle_scores_df.collect(), key=str) == sorted(
        broadcast_scores_df.collect(), key=str
    )


def test_non_broadcast_scoring_shuffles_texts_once_without_materializing(
    spark, tmp_path
):
    # The 0xFF byte is added deliberately to simulate text that is not valid UTF-8.
    corrupted_text_sql = (
        "string(binary('ka lo ' || id % 7) || if(id % 3 = 0, x'FF', x'')) AS text"
    )
    spark.range(50).selectExpr(
        "id AS doc_id", corrupted_text_sql, "map(id, id) AS extra"
    ).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    model = fit_language_model(docs_df)
    columns = ["doc_id", "extra", "n_known", "base_score", "score"]
    with mock.patch.object(language_model, "materialize", side_effect=AssertionError):
        shuffle_scores_df = with_model_scores(
            docs_df, model, max_broadcast_bytes=0
        ).select(columns)
    assert sorted(shuffle_scores_df.collect()) == sorted(
        with_model_scores(docs_df, model).select(columns).collect()
    )
    assert (
        physical_plan(shuffle_scores_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan parquet [doc_id")
        == 1
    )


def test_duplicate_texts_do_not_skew_batch_sizes(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_TASK", 20_000)
    docs_df = spark.range(0, 6000, 1, 3).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'the same', string(id)) AS text"
    )
    batch_sizes = [
        row["count"]
        for row in language_model._assign_document_batches(docs_df)
        .groupBy("parcel")
        .count()
        .collect()
    ]
    assert sum(batch_sizes) == 6000
    assert max(batch_sizes) < 300


def test_word_order_affects_scores_on_held_out_texts(spark):
    model = fit_language_model(
        documents(spark, (" ".join(random_phrase_words(seed)) for seed in range(300)))
    )
    words = random_phrase_words(999)
    original, reordered = with_model_scores(
        documents(spark, [" ".join(words), " ".join(sorted(words))]), model
    ).collect()
    assert original.base_score == pytest.approx(reordered.base_score)
    assert original.score > original.base_score > reordered.score


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 1000])
def test_empty_tables(spark, max_broadcast_bytes):
    model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, ["a b"])
    assert with_model_scores(
        docs_df, model, max_broadcast_bytes=max_broadcast_bytes
    ).collect() == [(0, "a b", 3, 0, 0, 0)]
    assert (
        with_model_scores(
            docs_df.limit(0), model, max_broadcast_bytes=max_broadcast_bytes
        ).collect()
        == []
    )
