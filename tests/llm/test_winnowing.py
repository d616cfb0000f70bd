"""Tests that winnowing matches a reference rolling hash and respects its guarantee and noise thresholds."""

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from stageloom.llm.winnowing import (
    fingerprint_digest,
    jaccard_similarity,
    shared_fingerprint_entries,
    winnow,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    physical_plan,
    text,
    with_conflicting_columns,
)


def reference_winnow(content, gram_words, window):
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42)
        for word in re.findall(r"(?a)\S+", (content or "").lower())
    ]
    rolling_hash, hashes = 0, []
    for pos, incoming in enumerate(word_hashes):
        outgoing = word_hashes[pos - gram_words] if pos >= gram_words else 0
        rolling_hash = (rolling_hash << 1 ^ incoming ^ outgoing << gram_words) % 2**64
        if pos >= min(gram_words, len(word_hashes)) - 1:
            hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    windows = (
        range(start, min(start + window, len(hashes)))
        for start in range(max(len(hashes) - window + 1, 1))
    )
    selected_positions = {
        min(positions, key=lambda pos: (hashes[pos] >> 31, -pos))
        for positions in windows
        if positions
    }
    return [(hashes[pos], pos) for pos in sorted(selected_positions)]


@pytest.mark.parametrize(("gram_words", "window"), [(5, 8), (1, 1), (3, 7)])
def test_fingerprints_match_reference_on_edge_case_long_and_duplicate_rows(
    spark, gram_words, window
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 30,
        text(0, 60_000),
        *(text(length, length) for length in range(20)),
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    actual = with_fingerprints(
        with_conflicting_columns(make_df(spark, rows), "fingerprint"),
        gram_words,
        window,
    ).collect()
    assert [row[:2] for row in actual] == rows
    for row in actual:
        assert list(map(tuple, row.fingerprint)) == reference_winnow(
            row.text, gram_words, window
        )


def test_breaks_ties_by_rightmost_position(spark):
    (row,) = with_fingerprints(documents(spark, ["same " * 14])).collect()
    assert [entry.position for entry in row.fingerprint] == [7, 8, 9]


@pytest.mark.parametrize(("shared_words", "is_found"), [(12, True), (4, False)])
def test_matches_long_shared_passages_and_ignores_short_ones(
    spark, shared_words, is_found
):
    def pad_shared_passage(side, seed):
        padding = " ".join(f"{side}{i}" for i in range(seed % 23))
        return f"{padding} {side} {text(seed, shared_words)} {side} {padding}"

    rows = (
        (seed, pad_shared_passage("x", seed), pad_shared_passage("y", seed))
        for seed in range(200)
    )
    pairs_df = make_df(spark, rows, "seed int, a string, b string")
    for seed, entries in pairs_df.select(
        "seed", shared_fingerprint_entries(winnow(F.col("a")), winnow(F.col("b")))
    ).collect():
        assert bool(entries) == is_found
        assert all(
            0 < entry.position - seed % 23 <= shared_words - 4 for entry in entries
        )


def test_shared_entries_match_reference_on_long_repetitive_and_null_texts(spark):
    pairs = [
        (text(1, 60_000), text(1, 30_000)),
        ("same " * 30, "same " * 5),
        (None, "one"),
        ("one", None),
    ]
    result_df = make_df(spark, pairs, "a string, b string").select(
        shared_fingerprint_entries(winnow(F.col("a")), winnow(F.col("b")))
    )
    for (left, right), (entries,) in zip(pairs, result_df.collect(), strict=True):
        hashes = {value for value, _ in reference_winnow(right, 5, 8)}
        assert list(map(tuple, entries)) == [
            entry for entry in reference_winnow(left, 5, 8) if entry[0] in hashes
        ]


def test_jaccard_similarity_and_fingerprint_digests(spark):
    full_text = text(1, 900)
    pairs = [
        (full_text, full_text.upper()),
        (None, " "),
        (full_text, text(2, 900)),
        (full_text, ""),
        (full_text, text(1, 450)),
    ]
    left = winnow(F.col("a"))
    right = winnow(F.col("b"))
    result_df = make_df(spark, pairs, "a string, b string").select(
        jaccard_similarity(left, right),
        fingerprint_digest(left) == fingerprint_digest(right),
    )
    assert result_df.collect() == [
        (1, True),
        (1, True),
        (0, False),
        (0, False),
        (pytest.approx(0.5, abs=0.05), False),
    ]


def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    plan = physical_plan(
        with_fingerprints(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert with_fingerprints(documents(spark, [])).collect() == []
