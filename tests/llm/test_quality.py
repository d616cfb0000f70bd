"""Tests for the quality classifier's FTRL-Proximal updates and its accuracy on held-out documents."""

import math

import numpy as np
import pyarrow as pa
import pytest

from stageloom.llm import quality
from stageloom.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    fit_quality_model,
    with_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_df,
    random_words,
    text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def example(number):
    """Generate a synthetic document. Every third document uses one of three low-quality patterns."""
    words = random_words(number, 20 + number % 90)
    if number % 3:
        return " ".join(words)
    return [
        " ".join(words[:1] * len(words)),
        "!! ".join(words).upper(),
        " | ".join(words),
    ][number // 3 % 3]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, map(example, range(900)))


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(
        spark, ((doc_id, int(doc_id % 3 > 0)) for doc_id in range(600)), LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus, labels):
    return fit_quality_model(corpus, labels, TrainingConfig(shard_examples=200))


def test_classifies_held_out_documents_accurately(corpus, model):
    held_out = with_quality(corpus.filter("doc_id >= 600"), model).collect()
    assert sum(row.predicted == (row.doc_id % 3 > 0) for row in held_out) >= 0.99 * len(
        held_out
    )
    high_quality_ids = {row.doc_id for row in held_out if row.predicted}
    assert (
        collect_by_key(drop_low_quality(corpus.filter("doc_id >= 600"), model)).keys()
        == high_quality_ids
    )


def test_updates_match_reference_ftrl():
    config = TrainingConfig(feature_bits=8, epochs=2)
    texts = pa.array(map(example, range(12)))
    targets = [float(doc_id % 3 > 0) for doc_id in range(12)]
    indices, values, offsets = quality._extract_features(texts, config)
    z = [0.0] * 256
    n = [0.0] * 256
    rng = np.random.default_rng(0)

    def get_weight(i):
        if abs(z[i]) <= config.l1:
            return 0.0
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return -(z[i] - math.copysign(config.l1, z[i])) / denominator

    for row in [*rng.permutation(12), *rng.permutation(12)]:
        row_slice = slice(offsets[row], offsets[row + 1])
        x = dict(zip(indices[row_slice], values[row_slice], strict=True))
        error = 1 / (1 + math.exp(-sum(get_weight(i) * x[i] for i in x))) - targets[row]
        for i in x:
            g = error * x[i]
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / config.alpha * get_weight(i)
            n[i] += g * g
    fitted = quality._fit_shard(
        pa.table({"text": texts, "target": targets}), config
    ).to_pydict()
    assert dict(zip(*fitted.values(), strict=True)) == pytest.approx(
        {i: get_weight(i) for i in range(256) if get_weight(i)}
    )


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, corpus, labels, model
):
    invalid_labels_df = make_df(
        spark, [(None, 0), (700, None), (701, 7), (5000, 0)], LABEL_SCHEMA
    )
    docs_df = with_conflicting_columns(
        corpus.union(corpus).repartition(5), "target", "shard", "quality"
    )
    retrained_model = fit_quality_model(
        docs_df, labels.union(labels).union(invalid_labels_df), model.training
    )
    assert np.allclose(retrained_model.weights, model.weights, atol=1e-6)


def test_max_examples_limits_training_sample(corpus, labels, model):
    small_model = fit_quality_model(corpus, labels, TrainingConfig(max_examples=3))
    assert (
        0
        < np.count_nonzero(small_model.weights)
        < 3 * 4 * 110
        < np.count_nonzero(model.weights)
    )


def test_score_depends_only_on_full_text(spark, model):
    long_junk = text(0, 2000) + " | " + text(1, 400_000).replace(" ", " | ")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((None, content) for content in EDGE_CASE_TEXTS[::-1]),
        (1, long_junk),
    ]
    scored = with_quality(
        with_conflicting_columns(make_df(spark, rows), "score", "predicted"), model
    ).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(EDGE_CASE_TEXTS)
    assert scored[-1].predicted == 0


def test_scores_are_one_half_without_training_examples(spark, corpus, labels):
    for model in (
        fit_quality_model(corpus, labels.limit(0)),
        fit_quality_model(corpus.limit(0), labels),
    ):
        assert {
            row[2:]
            for row in with_quality(documents(spark, EDGE_CASE_TEXTS), model).collect()
        } == {(0.5, 1)}
    assert with_quality(corpus.limit(0), model).collect() == []
