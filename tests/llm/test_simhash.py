"""Tests that SimHash grouping and vantage-point tree search match a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from stageloom.llm import vantage_tree
from stageloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from stageloom.llm.vantage_tree import find_hamming_edges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_df,
    random_words,
    text,
    with_conflicting_columns,
)


def reference_simhash(content):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), content or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_close_pairs(values, max_distance):
    points = np.array(values).astype(np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    ).tolist()


def generate_fingerprints(max_distance):
    """Generate random fingerprints, chains with steps at or just above ``max_distance``, and one dense cluster."""
    rng = random.Random(max_distance)

    def flip_bits(point, distance, bits=range(64)):
        return point ^ sum(1 << bit for bit in rng.sample(bits, distance))

    points = [rng.getrandbits(64) for _ in range(1500)]
    for _ in range(1500):
        points.append(
            flip_bits(rng.choice(points), max_distance + rng.choice([0, 0, 1]))
        )
    points += [
        flip_bits(points[0], rng.randint(1, 5), range(0, 64, 3)) for _ in range(1500)
    ]
    return np.array([*points, 0, 2**64 - 1], np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(4, 500), (4, 100_000), (7, 2000), (0, 1000)]
)
def test_hamming_edges_give_same_components_as_brute_force(
    spark, max_distance, shard_size
):
    points = generate_fingerprints(max_distance)
    edges = find_hamming_edges(
        make_df(spark, zip(points), "fingerprint bigint"), max_distance, shard_size
    ).collect()
    expected = [
        (points[i], points[j]) for i, j in find_close_pairs(points, max_distance)
    ]
    assert reference_components(points, edges) == reference_components(points, expected)
    assert len(edges) < 20 * len(points)


def test_vantage_point_trees_prune_most_comparisons():
    points = np.unique(
        np.random.default_rng(0).integers(0, 2**64, 100_000, dtype=np.uint64)
    )
    leaves = vantage_tree._iter_leaves(
        vantage_tree._Branch(points, points, ~np.uint64(0), 4), 4, 256
    )
    assert sum(len(leaf.points) ** 2 for leaf in leaves) < 0.05 * len(points) ** 2


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        text(1, 70_000),
        text(2, 50),
        text(2, 50).replace("k", "K"),
    ]
    words = random_words(3, 600)
    for step in range(40):
        words[15 * step] = "changed"
        texts.append(" ".join(words))
    actual = collect_by_key(
        find_near_duplicate_groups(
            with_conflicting_columns(
                documents(spark, texts), "fingerprint", "group", "member"
            )
        )
    )
    fingerprints = [reference_simhash(content) for content in texts]
    expected = reference_components(
        range(len(texts)), find_close_pairs(np.array(fingerprints, np.uint64), 4)
    )
    assert {i: row.fingerprint for i, row in actual.items()} == {
        i: f"{x:016x}" for i, x in enumerate(fingerprints)
    }
    assert {i: row.component_id for i, row in actual.items()} == expected
    assert any(
        (fingerprints[i] ^ fingerprints[root]).bit_count() > 4
        for i, root in expected.items()
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (text(seed, 30) for seed in range(3))
    docs_df = make_df(
        spark,
        [
            (5, text_a),
            (5, text_a),
            (None, text_a),
            (9, text_a),
            (None, text_b),
            (None, text_b),
            (5, text_c),
        ],
    )
    groups = sorted(
        (
            (row.doc_id, row.component_id)
            for row in find_near_duplicate_groups(docs_df).collect()
        ),
        key=str,
    )
    assert groups == [
        (5, 5),
        (5, 5),
        (5, 5),
        (9, 5),
        (None, 5),
        (None, None),
        (None, None),
    ]
    docs_df = with_conflicting_columns(docs_df, "member", "document")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:3] for row in deduplicated_df.collect()), key=str) == sorted(
        [
            (5, text_a, "own member"),
            (5, text_c, "own member"),
            (None, text_b, "own member"),
        ],
        key=str,
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
