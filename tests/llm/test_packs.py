"""Tests that packs round-trip losslessly in any order and compress better than plain arrays."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stageloom.llm.packs import pack, pack_keys, pack_sizes, unpack, unpack_keys

KEYS = st.integers(0, 2**64 - 1)


def flatten_runs(runs, dtype=np.uint64):
    values = np.array([value for run in runs for value in run], np.uint64).astype(dtype)
    return values, np.array([len(run) for run in runs], np.int64)


def reverse_packs(packs):
    return pa.chunked_array(
        [packs[i : i + 1] for i in reversed(range(len(packs)))], pa.binary()
    )


@pytest.mark.parametrize("dtype", [np.uint8, np.uint32, np.uint64])
@settings(deadline=None, database=None)
@given(runs=st.lists(st.lists(KEYS)))
def test_values_round_trip(dtype, runs):
    packs = reverse_packs(pack(*flatten_runs(runs, dtype)))
    values, sizes = flatten_runs(runs[::-1], dtype)
    assert unpack(packs, dtype).tolist() == values.tolist()
    assert pack_sizes(packs, dtype).tolist() == sizes.tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(KEYS, min_size=1)))
def test_keys_round_trip_even_if_unsorted(runs):
    assert (
        unpack_keys(reverse_packs(pack_keys(*flatten_runs(runs)))).tolist()
        == flatten_runs(runs[::-1])[0].tolist()
    )


def test_packing_sorted_keys_improves_shuffle_compression():
    keys = np.sort(
        np.random.default_rng(0).integers(0, 2**64, 1_000_000, dtype=np.uint64)
    )
    packed_bytes = b"".join(pack_keys(keys, np.full(1000, 1000)).to_pylist())
    assert len(pa.compress(packed_bytes, "lz4")) < 0.8 * len(
        pa.compress(keys.tobytes(), "lz4")
    )
