"""Tests that incrementally updated token counts match re-encoding the full edited text."""

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from stageloom.llm import count_tree
from stageloom.llm.count_tree import CountTree, PreTokenCountCache, read_ranks
from stageloom.llm.jobs import BYTE_RANKS_FILE, get_tokenizer_path
from stageloom.llm.token_counts import apply_edits, with_count_trees
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    physical_plan,
    text,
    with_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Text fragments that change token boundaries by merging with or splitting adjacent tokens.
FRAGMENTS = ["the", "ing", "ll", "  ", "12", "..", "日本", *"sl''  \n\u00a0\x1c.é🙂"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def count(ranks):
    encoding = tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda content: len(encoding.encode_ordinary(content or ""))


@pytest.mark.parametrize("leaf_chars", [0, 3, 16])
def test_counts_are_exact_after_every_edit(ranks, count, monkeypatch, leaf_chars):
    monkeypatch.setattr(count_tree, "_LEAF_CHARS", leaf_chars)
    rng = random.Random(leaf_chars)
    cache = PreTokenCountCache(ranks)
    for _ in range(150):
        content = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 3, 60])))
        tree = CountTree.over(cache.leaves(content))
        for _ in range(25):
            start = rng.randint(0, len(content))
            end = start + rng.choice([0, 0, 1, 2, 9, 300])
            replacement = "".join(
                rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 2, 30]))
            )
            expected = content[:start] + replacement + content[end:]
            content, _ = tree.edit(content, [(start, end, replacement)], cache)
            assert (content, tree.chars[1], tree.tokens[1]) == (
                expected,
                len(expected),
                count(expected),
            )
        internal_nodes = range(1, len(tree.tokens) // 2)
        assert all(
            tree.tokens[node] == tree.tokens[2 * node] + tree.tokens[2 * node + 1]
            for node in internal_nodes
        )


def test_stored_trees_limit_reencoding_to_edited_regions(spark, ranks, count, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, text(0, 200_000), "文章です。" * 20_000]),
        (4, "one"),
        (None, "<|endoftext|>"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows), "n_tokens", "count_tree")
    with_count_trees(docs_df, ranks).write.parquet(str(tmp_path / "t"))
    counted_df = spark.read.parquet(str(tmp_path / "t")).selectExpr(
        "*", "text AS before", "n_tokens AS tokens_before"
    )
    edited_df = apply_edits(
        counted_df, F.expr("array((50000, 50007, 'X'), (2, 3, ' new '))"), ranks
    )
    assert "Exchange" not in physical_plan(edited_df)
    actual = edited_df.drop("count_tree").collect()
    assert len(actual) == len(rows)
    for row in actual:
        after_first_edit = (
            (row.before or "")[:50_000] + "X" + (row.before or "")[50_007:]
        )
        assert row.text == f"{after_first_edit[:2]} new {after_first_edit[3:]}"
        assert (row.tokens_before, row.n_tokens) == (count(row.before), count(row.text))
        assert row.encoded_chars < 1500


def test_handles_edge_case_edits(spark, ranks, count):
    cases = [
        (None, "abcdef"),
        ([], "abcdef"),
        ([None, (None, 2, "x"), (1, None, "x")], "abcdef"),
        ([(1, 3, None)], "adef"),
        ([(4, 1, " ")], "abcd ef"),
        ([(-5, 99, ""), (7, 7, "new")], "new"),
        ([(3, 3, "1"), (3, 3, "2")], "abc21def"),
    ]
    schema = "text string, edits array<struct<a: int, b: int, c: string>>"
    docs_df = make_df(spark, (("abcdef", edits) for edits, _ in cases), schema)
    result_df = apply_edits(
        with_count_trees(docs_df, ranks), F.col("edits"), ranks
    ).select("text", "n_tokens")
    assert result_df.collect() == [(expected, count(expected)) for _, expected in cases]


def test_rebuilds_missing_or_stale_tree(spark, ranks, count):
    counted_df = with_count_trees(documents(spark, ["aaaa aaaa", "other"]), ranks)
    stale_df = counted_df.selectExpr(
        "'q z x j k' AS text", "if(doc_id = 0, count_tree, NULL) AS count_tree"
    )
    result_df = apply_edits(stale_df, F.lit(None), ranks).select(
        "n_tokens", "encoded_chars"
    )
    assert result_df.collect() == [(count("q z x j k"), 9)] * 2


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        apply_edits(
            with_count_trees(documents(spark, []), ranks), F.lit(None), ranks
        ).collect()
        == []
    )
