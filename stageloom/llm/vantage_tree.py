"""Hamming-distance neighbour search over 64-bit fingerprints, using vantage-point trees.

Each tree node computes every fingerprint's distance to its vantage point and splits them at a radius. By the
triangle inequality, these distances differ between two fingerprints by at most their distance from each other.
The inner branch therefore includes an overlap of that width, so the two branches never need to be compared.

Unrelated fingerprints are all about 32 bits from any vantage point, which puts over a third of them in the overlap.
When this makes a split ineffective, the bits are partitioned across several trees. A close pair is much closer on
at least one of these bit subsets, so each tree needs only a one-bit overlap and no pair is missed.

Spark builds the upper levels, a few per shuffle, until every branch is a shard small enough for one task. The tasks
build the remaining levels. Sampling is used only to choose vantage points, so it affects cost but never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.llm.words import extend, mix_hashes
from stageloom.operators.frames import union_all
from stageloom.runtime import materialize

SHARD_SIZE = 32_768

_SHARD_COLUMNS = ["shard", "mask", "reach"]
_SAMPLE_SIZE = 2048
_MIN_SAMPLE_SIZE = 32
_LEAF_SIZE = 256
_VANTAGE_TRIALS = 8
# A split is accepted only if at most this fraction of the comparisons remains.
_MAX_SPLIT_COST_RATIO = 0.8
_DENSE_SLICES = 8
_COMPARISONS_PER_BATCH = 1 << 21


class _Branch(NamedTuple):
    """A subtree's fingerprints. Pairs that differ in at most ``reach`` of the bits in ``mask`` must share a leaf.

    Splits are chosen using ``guide``, which holds either a sample of the branch or all of it.
    """

    points: np.ndarray
    guide: np.ndarray
    mask: np.uint64
    reach: int


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return (``child``, ``parent``) edges with the same connected components as all pairs within ``max_distance`` bits.

    The input must have a non-null bigint ``fingerprint`` column; duplicates are dropped. No task holds much more than
    ``shard_size`` fingerprints, and the edge count of a near-duplicate group is linear in its size, not quadratic.
    """
    if not 0 <= max_distance < 64 or shard_size < _MIN_SAMPLE_SIZE:
        raise ValueError(
            f"max_distance must be from 0 to 63, and shard_size at least {_MIN_SAMPLE_SIZE}"
        )

    def partition_slice(rows: pa.Table) -> pa.Table:
        return _partition_slice(rows, max_distance, shard_size)

    def search_shard(rows: pa.Table) -> pa.Table:
        return _search_shard(rows, max_distance)

    root_exprs = [
        "0L AS shard",
        "-1L AS mask",
        f"{max_distance}L AS reach",
        "fingerprint",
    ]
    members = fingerprints.select("fingerprint").distinct().selectExpr(*root_exprs)
    finished_shards = []
    while True:
        members = materialize(members)
        sizes = materialize(members.groupBy("shard").agg(F.count("*").alias("size")))
        within_limit = F.col("size") <= shard_size
        if sizes.filter(~within_limit).isEmpty():
            shards = union_all([*finished_shards, members]).groupBy(*_SHARD_COLUMNS)
            return materialize(
                shards.applyInArrow(search_shard, "child bigint, parent bigint")
            )
        finished_shards.append(
            members.join(sizes.filter(within_limit), "shard", "left_semi")
        )
        slices = _slice_oversized_shards(
            members.join(sizes.filter(~within_limit), "shard"), shard_size
        )
        members = slices.groupBy(*_SHARD_COLUMNS, "slice").applyInArrow(
            partition_slice, members.schema
        )


def _slice_oversized_shards(members: DataFrame, shard_size: int) -> DataFrame:
    """Hash-partition oversized shards into task-sized slices, replicating each shard's sample to all its slices."""
    num_slices = f"ceil(size / {shard_size})"
    slice_id = f"pmod(xxhash64(fingerprint), {num_slices})"
    is_sampled = (
        f"pmod(xxhash64(shard, fingerprint), size) < {min(_SAMPLE_SIZE, shard_size)}"
    )
    replicated = members.selectExpr(
        "*",
        f"explode(if({is_sampled}, sequence(0, {num_slices} - 1), array({slice_id}))) AS slice",
    )
    return replicated.selectExpr(
        "*", f"{is_sampled} AS is_guide", f"slice = {slice_id} AS is_member"
    )


def _partition_slice(rows: pa.Table, max_distance: int, shard_size: int) -> pa.Table:
    """Partition one slice into child shards. All slices of a shard build the same subtree from their shared sample."""
    root = _build_branch(
        rows, rows.filter(rows["is_member"]), rows.filter(rows["is_guide"])
    )
    shard_id = _to_uint64(rows["shard"][:1])
    leaf_size = max(
        _MIN_SAMPLE_SIZE, len(root.guide) * shard_size // (2 * rows["size"][0].as_py())
    )
    leaves = list(_iter_leaves(root, max_distance, leaf_size))
    if len(leaves) == 1:
        # A dense cluster cannot be pruned, so hash it into buckets and create one shard per pair of buckets.
        bucket_ids = mix_hashes(root.points ^ shard_id) % _DENSE_SLICES
        bucket_pairs = combinations(range(_DENSE_SLICES), 2)
        leaves = [
            root._replace(points=root.points[np.isin(bucket_ids, pair)])
            for pair in bucket_pairs
        ]
    sizes = [len(leaf.points) for leaf in leaves]
    columns = {
        "shard": np.repeat(
            extend(shard_id + 1, np.arange(len(leaves), dtype=np.uint64)), sizes
        ),
        "mask": np.repeat([leaf.mask for leaf in leaves], sizes),
        "reach": np.repeat([leaf.reach for leaf in leaves], sizes),
        "fingerprint": np.concatenate([leaf.points for leaf in leaves]),
    }
    return pa.table({name: values.view(np.int64) for name, values in columns.items()})


def _search_shard(rows: pa.Table, max_distance: int) -> pa.Table:
    leaves = _iter_leaves(_build_branch(rows, rows, rows), max_distance, _LEAF_SIZE)
    edge_batches = [
        batch
        for leaf in leaves
        for batch in _iter_component_edges(leaf.points, max_distance)
    ]
    edges = np.unique(
        np.concatenate([np.empty((0, 2), np.uint64), *edge_batches]), axis=0
    ).view(np.int64)
    return pa.table({"child": edges[:, 0], "parent": edges[:, 1]})


def _build_branch(rows: pa.Table, members: pa.Table, sample: pa.Table) -> _Branch:
    mask = _to_uint64(rows["mask"])[0]
    overlap = rows["reach"][0].as_py()
    return _Branch(
        _to_uint64(members["fingerprint"]),
        np.sort(_to_uint64(sample["fingerprint"])),
        mask,
        overlap,
    )


def _iter_leaves(
    branch: _Branch, max_distance: int, leaf_size: int
) -> Iterator[_Branch]:
    """Yield a branch's leaves, splitting while it reduces cost and falling back to bit partitioning when it does not."""
    for leaf in _split_recursively(branch, leaf_size):
        trees = (
            _partition_bits(leaf, max_distance) if len(leaf.guide) > leaf_size else []
        )
        children = [
            child for tree in trees for child in _split_recursively(tree, leaf_size)
        ]
        if (
            children
            and sum(len(child.guide) ** 2 for child in children)
            <= _MAX_SPLIT_COST_RATIO * len(leaf.guide) ** 2
        ):
            for child in children:
                yield from _iter_leaves(child, max_distance, leaf_size)
        else:
            yield leaf


def _split_recursively(branch: _Branch, leaf_size: int) -> list[_Branch]:
    children = _split_branch(branch) if len(branch.guide) > leaf_size else []
    return [
        leaf for child in children for leaf in _split_recursively(child, leaf_size)
    ] or [branch]


def _split_branch(branch: _Branch) -> list[_Branch]:
    """Return the inner and outer branches for the best candidate vantage point and radius, or [] if the gain is small."""
    points, sample, mask, overlap = branch
    candidates = sample[:: -(-len(sample) // _VANTAGE_TRIALS)]
    distances = np.bitwise_count((candidates[:, None] ^ sample) & mask)
    cdf = np.array(
        [np.bincount(row, minlength=65 + overlap) for row in distances]
    ).cumsum(axis=1) / len(sample)
    cost_ratios = cdf[:, overlap:] ** 2 + (1 - cdf[:, :65]) ** 2
    best_index, radius = np.unravel_index(cost_ratios.argmin(), cost_ratios.shape)
    if cost_ratios[best_index, radius] > _MAX_SPLIT_COST_RATIO:
        return []
    point_dists = np.bitwise_count((points ^ candidates[best_index]) & mask)
    sample_dists = distances[best_index]
    return [
        _Branch(
            points[point_dists <= radius + overlap],
            sample[sample_dists <= radius + overlap],
            mask,
            overlap,
        ),
        _Branch(
            points[point_dists > radius], sample[sample_dists > radius], mask, overlap
        ),
    ]


def _partition_bits(branch: _Branch, max_distance: int) -> list[_Branch]:
    """Create trees over disjoint bit masks, so any pair within ``max_distance`` bits is within ``reach`` in some tree.

    Bits are assigned round-robin to ``max_distance + 1`` bands, highest variance first. Each tree covers two bands
    with a ``reach`` of 1; a leftover band gets its own tree with a ``reach`` of 0.
    """
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    bias = np.abs(((branch.guide[:, None] & bits) > 0).mean(axis=0) - 0.5)
    sorted_bits = bits[np.argsort(bias, kind="stable")]
    band_masks = np.array(
        [
            sorted_bits[band :: max_distance + 1].sum()
            for band in range(max_distance + 1)
        ]
    )
    mask_groups = (
        band_masks[start : start + 2] for start in range(0, len(band_masks), 2)
    )
    return [
        branch._replace(mask=masks.sum(), reach=len(masks) - 1) for masks in mask_groups
    ]


def _iter_component_edges(
    points: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """For each connected component in a leaf, yield edges to its smallest fingerprint from all its other members."""
    unvisited = np.sort(points[_count_neighbours(points, points, max_distance) > 1])
    while len(unvisited):
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            is_neighbour = _count_neighbours(unvisited, frontier, max_distance) > 0
            frontier = unvisited[is_neighbour]
            unvisited = unvisited[~is_neighbour]
            yield np.column_stack([frontier, np.full_like(frontier, root)])


def _count_neighbours(
    points: np.ndarray, candidates: np.ndarray, max_distance: int
) -> np.ndarray:
    batches = np.array_split(
        points, 1 + len(points) * len(candidates) // _COMPARISONS_PER_BATCH
    )
    return np.concatenate(
        [
            (np.bitwise_count(batch[:, None] ^ candidates) <= max_distance).sum(axis=1)
            for batch in batches
        ]
    )


def _to_uint64(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
