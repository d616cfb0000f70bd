"""Test spaced-seed search against a brute-force sliding-window comparison of every benchmark item and document."""

import random

import pytest

from stageloom.llm import decontamination
from stageloom.llm.decontamination import (
    MatchConfig,
    find_benchmark_overlaps,
    build_contamination_report,
    drop_contaminated,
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

ITEM_SCHEMA = "item_id bigint, text string"


def reference_overlaps(docs, items):
    overlaps = set()
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            window_size, min_matches = (
                (13, 10) if len(item) >= 13 else (len(item), max(5, len(item)))
            )
            for offset in range(-len(item), len(doc)):
                positions = range(
                    max(0, -offset), min(len(item), len(doc) - offset) - window_size + 1
                )
                starts = [
                    i
                    for i in positions
                    if sum(
                        item[j] == doc[j + offset] for j in range(i, i + window_size)
                    )
                    >= min_matches
                ]
                if starts:
                    overlaps.add(
                        (
                            doc_id,
                            item_id,
                            starts[0] + offset,
                            starts[0],
                            starts[-1] + window_size - starts[0],
                        )
                    )
    return overlaps


@pytest.mark.parametrize("crowd", [decontamination._CROWD, 0])
def test_overlaps_match_brute_force_reference(spark, monkeypatch, crowd):
    monkeypatch.setattr(decontamination, "_CROWD", crowd)
    rng = random.Random(0)
    items = [
        random_words(seed, length)
        for seed, length in enumerate([4, 5, 9, 12, 13, 14, 25, 40])
    ] + [["la", "le"] * 9]
    docs = []
    for seed in range(150):
        item, mutation_rate = rng.choice(items), rng.choice([0, 0.1, 0.25, 0.4])
        passage = [
            "other" if rng.random() < mutation_rate else word
            for word in item[rng.choice([0, 0, 3]) :]
        ]
        docs.append(
            random_words(100 + seed, rng.choice([0, 2, 9]))
            + passage
            + random_words(500 + seed, rng.choice([0, 1, 9]))
        )
    benchmark_df = make_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    overlaps_df = find_benchmark_overlaps(
        documents(spark, map(" ".join, docs)), benchmark_df
    )
    expected = reference_overlaps(docs, items)
    assert sorted(map(tuple, overlaps_df.collect())) == sorted(expected)
    assert 40 < len({overlap[0] for overlap in expected}) < 120
    clean_docs = collect_by_key(
        drop_contaminated(documents(spark, map(" ".join, docs)), benchmark_df)
    )
    assert clean_docs.keys() == set(range(len(docs))) - {
        overlap[0] for overlap in expected
    }


def test_common_phrase_does_not_cause_join_explosion(spark):
    common_phrase = random_words(0, 8)

    def surround_phrase(prefix):
        return (
            [f"{prefix}x{i}" for i in range(9)]
            + common_phrase
            + [f"{prefix}y{i}" for i in range(9)]
        )

    items = [surround_phrase(f"item{item_id}") for item_id in range(60)]
    docs = [*(surround_phrase(f"doc{doc_id}") for doc_id in range(60)), items[7]]
    docs_df = documents(spark, map(" ".join, docs))
    benchmark_df = make_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    benchmark_seeds = decontamination._extract_benchmark_seeds(
        benchmark_df, MatchConfig()
    )
    hits_df, passages_df = decontamination._build_join_inputs(
        docs_df, benchmark_seeds, MatchConfig()
    )
    assert {row.doc_id for row in hits_df.join(passages_df, "key").collect()} == {60}
    assert find_benchmark_overlaps(docs_df, benchmark_df).collect() == [
        (60, 7, 0, 0, 26)
    ]


def test_long_shared_prompt_matches_every_item_containing_it(spark):
    prompt = random_words(0, 24)
    items = [prompt + random_words(1 + item_id, 10) for item_id in range(40)]
    docs = [
        ["before"] * 5 + prompt[-length:] + ["after"] * 5 for length in (6, 9, 10, 24)
    ] + [items[3][17:]]
    benchmark_df = make_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    overlaps = find_benchmark_overlaps(
        documents(spark, map(" ".join, docs)), benchmark_df
    ).collect()
    assert sorted(map(tuple, overlaps)) == sorted(reference_overlaps(docs, items))
    assert [sum(row.doc_id == doc_id for row in overlaps) for doc_id in range(5)] == [
        0,
        0,
        40,
        40,
        1,
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        MatchConfig(masks=("11111",))


def test_report_ignores_case_and_punctuation_and_scans_entire_document(spark):
    item = text(1, 20)
    benchmark_df = make_df(
        spark,
        [(7, item), (7, item), (3, item), (4, None), (5, ""), (None, text(2, 15))],
        ITEM_SCHEMA,
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"{text(3, 400_000)} {item.upper().replace(' ', ' - ')}!",
        text(2, 15),
        text(4, 300),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "seed", "item_id", "contaminated"
    )
    report = collect_by_key(
        build_contamination_report(
            docs_df, with_conflicting_columns(benchmark_df, "doc_id")
        )
    )
    assert len(report) == len(texts)
    assert {
        doc_id - len(EDGE_CASE_TEXTS): row[2:]
        for doc_id, row in report.items()
        if row.contaminated
    } == {
        0: (2, 3, 20),
        1: (1, None, 15),
    }
    assert report[0][1:] == (False, 0, None, 0)


def test_drop_contaminated_filters_by_text_regardless_of_doc_id(spark):
    leaked, clean = text(1, 20), text(2, 20)
    docs_df = with_conflicting_columns(
        make_df(
            spark, [(1, leaked), (1, clean), (1, clean), (None, leaked), (None, None)]
        ),
        "document",
    )
    clean_df = drop_contaminated(docs_df, make_df(spark, [(0, leaked)], ITEM_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=str) == [
        (1, clean),
        (1, clean),
        (None, None),
    ]


def test_empty_tables(spark):
    docs_df = documents(spark, [text(1, 20)])
    benchmark_df = make_df(spark, [(0, text(1, 20))], ITEM_SCHEMA)
    assert build_contamination_report(docs_df.limit(0), benchmark_df).collect() == []
    assert (
        drop_contaminated(docs_df, benchmark_df.limit(0)).collect() == docs_df.collect()
    )
