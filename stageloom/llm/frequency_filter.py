"""A log-frequency Bloom filter (Talbot and Osborne, 2007) that stores approximate counts in a few bits per hashed key.

Each count is quantised to its bit length, and the key is inserted once for each level up to that length. A lookup
probes the levels in order until the first miss. The level is therefore never underestimated, the probability of
overestimating it by ``d`` decays exponentially in ``d``, and the many rare keys need only one entry each.

The filter is partitioned into blocks that are built independently, each sized for its own keys. All bits of an entry
are stored in one 64-bit cell, so a probe takes a single memory access.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stageloom.llm.batches import sizes_to_offsets
from stageloom.llm.words import mix_hashes

LEVEL_COUNTS = np.array([0, *(0.75 * 2**level - 0.5 for level in range(1, 65))])
"""Estimated count for each level: the midpoint of the range of counts it represents."""

# These settings give a false positive rate of about 1% per probe.
_BITS_PER_ENTRY = 12
_NUM_HASHES = 5


def get_block_ids(keys: np.ndarray, block_count: int) -> np.ndarray:
    """Return the block ID of each key. Keys are range-partitioned, so sort order is preserved across blocks."""
    return _scale_to_range(keys, np.uint64(block_count))


def build_block(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the cell array of one block from distinct keys and their counts."""
    levels = np.frexp(counts)[1]
    cells = np.zeros(1 + levels.sum(dtype=np.int64) * _BITS_PER_ENTRY // 64, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(cells, *_entries(keys, level, np.uint64(len(cells))))
    return cells


class FrequencyFilter(NamedTuple):
    """A filter stored as concatenated blocks, where block ``i`` is ``cells[offsets[i]:offsets[i + 1]]``."""

    cells: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, blocks: Sequence[np.ndarray]) -> FrequencyFilter:
        """Concatenate blocks into a filter. A single block can be used on its own to look up that block's keys."""
        return cls(
            np.concatenate(blocks), sizes_to_offsets([len(cells) for cells in blocks])
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive levels that contain each key, or 0 if the key is absent."""
        block_ids = get_block_ids(keys, len(self.offsets) - 1)
        starts = self.offsets[block_ids]
        sizes = np.diff(self.offsets).view(np.uint64)[block_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, len(LEVEL_COUNTS)):
            cell_indices, masks = _entries(
                keys[active_indices], level, sizes[active_indices]
            )
            active_indices = active_indices[
                self.cells[starts[active_indices] + cell_indices] & masks == masks
            ]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels


def _entries(
    keys: np.ndarray, level: int, cell_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block-relative cell index and the bitmask of each key at the given level."""
    hashes = mix_hashes(keys + level)
    masks = np.zeros(len(keys), np.uint64)
    for hash_index in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> 6 * hash_index & 63)
    return _scale_to_range(hashes, cell_counts), masks


def _scale_to_range(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return ((hashes >> 32) * bounds >> 32).view(np.int64)
