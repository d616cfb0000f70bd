"""Tests for license scanning with intact, corrupted and fragmented notices embedded in synthetic text."""

import random
import re
from unittest import mock

import pytest

from stageloom.llm import licenses
from stageloom.llm.license_templates import STANDARD_NOTICES
from stageloom.llm.licenses import ScanConfig, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    physical_plan,
    random_words,
    text,
    with_conflicting_columns,
)


def test_detects_standard_notices_at_correct_offsets_without_false_positives(spark):
    cases = [
        (name, notice, offset)
        for name, notice in STANDARD_NOTICES
        for offset in (0, 1, 30)
    ]
    texts = [
        f"{text(i, offset)}\n{notice.upper()}\n{text(-i, i % 4)}"
        for i, (_, notice, offset) in enumerate(cases)
    ]
    actual = sorted(map(tuple, scan_licenses(documents(spark, texts)).collect()))
    assert actual == [
        (i, name, 1.0, offset) for i, (name, _, offset) in enumerate(cases)
    ]


def test_corrupted_notices_match_iff_containment_meets_threshold(spark):
    rng = random.Random(0)
    templates = [
        [f"t{length}w{i}" for i in range(length)]
        for length in (3, 4, 6, 7, 11, 12, 20, 60)
    ]
    texts, expected = [], {}
    for doc_id in range(400):
        template, corruption_rate = rng.choice(templates), rng.choice([0.03, 0.1, 0.2])
        corrupted = [
            "other" if rng.random() < corruption_rate else word for word in template
        ]
        words = random_words(doc_id, doc_id % 7) + corrupted + random_words(0, 5)
        template_shingles = set(zip(template, template[1:], strict=False))
        containment = len(
            template_shingles & set(zip(words, words[1:], strict=False))
        ) / len(template_shingles)
        texts.append(" ".join(words))
        if containment >= 0.8:
            expected[doc_id, template[0]] = containment
    matches_df = scan_licenses(
        documents(spark, texts),
        [(template[0], " ".join(template)) for template in templates],
    )
    assert {
        (row.doc_id, row.license_id): row.containment for row in matches_df.collect()
    } == expected
    assert (
        50
        < sum(containment < 1 for containment in expected.values())
        < len(expected)
        < 350
    )


def test_band_count_meets_target_recall_at_minimum_similarity():
    config, sizes = ScanConfig(), range(2, 500)
    assert min(map(config.least_likeness, sizes)) == 0.5
    assert (
        0.75 ** config.bands(sizes)
        <= 1 - config.recall
        < 0.75 ** (config.bands(sizes) - 1)
    )
    with pytest.raises(ValueError, match="miss a match"):
        ScanConfig(containment=0.1).bands(sizes)


def test_handles_edge_case_long_and_duplicate_rows(spark):
    mit = "Released under the MIT License."
    reserved = "All rights reserved."
    modified_isc = dict(STANDARD_NOTICES)["ISC"].replace(
        "this software", "this fine old software"
    )
    fragmented_mit = f"Released under {text(1, 9)} under the {text(2, 9)} the MIT {text(3, 9)} MIT License"
    rows = [
        (20, f"{text(0, 100_000)} {mit}"),
        (None, mit),
        (21, fragmented_mit),
        (23, modified_isc),
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS), *[(22, f"{reserved} {mit} {reserved}")] * 2]
    matches = scan_licenses(
        with_conflicting_columns(
            make_df(spark, rows), "words", "license_id", "band", "template"
        )
    ).collect()
    assert sorted(
        ((row.doc_id, row.license_id, row.start_word) for row in matches), key=str
    ) == [
        (20, "MIT", 100_000),
        (22, "LicenseRef-All-Rights-Reserved", 0),
        (22, "MIT", 3),
        (23, "ISC", 0),
        (None, "MIT", 0),
    ]


def test_index_over_broadcast_limit_gives_same_matches_in_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "_MAX_INDEX_ROWS", 6000)
    docs_df = documents(
        spark,
        (f"{text(i, 9)} {notice}" for i, (_, notice) in enumerate(STANDARD_NOTICES)),
    )
    with mock.patch.object(
        licenses, "_matches", wraps=licenses._matches
    ) as matches_spy:
        actual = sorted(map(tuple, scan_licenses(docs_df).collect()))
    assert actual == [(i, name, 1.0, 9) for i, (name, _) in enumerate(STANDARD_NOTICES)]
    assert matches_spy.call_count > 1
    assert max(call.args[1].count() for call in matches_spy.call_args_list) < 6600


def test_plans_avoid_python_udfs_shuffling_windows_and_broadcasting_matches(spark):
    with mock.patch.object(
        licenses, "materialize", wraps=licenses.materialize
    ) as materialize_spy:
        matches_df = scan_licenses(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        )
    for df in (matches_df, *(call.args[0] for call in materialize_spy.call_args_list)):
        assert not re.search(
            r"Python|Arrow|Pandas|RDD|hashpartitioning\(band_key", physical_plan(df)
        )
    assert "Broadcast" not in physical_plan(matches_df)


def test_returns_no_matches_without_documents_or_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert scan_licenses(documents(spark, ["All rights reserved."]), []).collect() == []


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(documents(spark, []), [("MIT", "MIT")])
