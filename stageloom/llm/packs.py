"""Pack sequences of unsigned integers into binary values that compress well in Spark shuffles.

Each pack uses a byte-stream-split layout: the lowest byte of every value, then the next byte, and so on. The high bytes
of small values thus form long runs of zeros. Sorted keys are delta-encoded to keep them small. Packing is lossless.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stageloom.llm.batches import sizes_to_offsets


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive segments of the given ``sizes`` and encode each as one binary value."""
    value_bytes = values.view(np.uint8).reshape(-1, values.itemsize)
    data = np.empty(values.nbytes, np.uint8)
    for byte_index, positions in enumerate(
        _iter_byte_positions(sizes, values.itemsize)
    ):
        data[positions] = value_bytes[:, byte_index]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def unpack(packs: pa.ChunkedArray, dtype: type = np.uint64) -> np.ndarray:
    """Decode all packs into a single flat array."""
    sizes = pack_sizes(packs, dtype)
    width = np.dtype(dtype).itemsize
    data = np.frombuffer(b"".join(packs.to_numpy()), np.uint8)
    value_bytes = np.empty((sizes.sum(), width), np.uint8)
    for byte_index, positions in enumerate(_iter_byte_positions(sizes, width)):
        value_bytes[:, byte_index] = data[positions]
    return value_bytes.ravel().view(dtype)


def pack_keys(keys: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Delta-encode 64-bit keys and :func:`pack` them. Segments must be non-empty, and compress well when sorted."""
    deltas = keys - np.roll(keys, 1)
    starts = sizes_to_offsets(sizes)[:-1]
    deltas[starts] = keys[starts]
    return pack(deltas, sizes)


def unpack_keys(packs: pa.ChunkedArray) -> np.ndarray:
    """Decode delta-encoded packs into a flat array of keys. The sums wrap around at 64 bits, as the deltas do."""
    deltas, sizes = unpack(packs), pack_sizes(packs)
    starts = sizes_to_offsets(sizes)[:-1]
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    return np.cumsum(deltas, out=deltas)


def pack_sizes(packs: pa.ChunkedArray, dtype: type = np.uint64) -> np.ndarray:
    """Return the number of values in each pack."""
    return pc.binary_length(packs).to_numpy() // np.dtype(dtype).itemsize


def _iter_byte_positions(sizes: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each byte index, yield the position of that byte of every value in the packed buffer."""
    strides = np.repeat(sizes.astype(np.int32), sizes)
    positions = np.repeat(sizes_to_offsets(sizes)[:-1] * (width - 1), sizes)
    positions += np.arange(len(positions))
    for _ in range(width):
        yield positions
        positions += strides
