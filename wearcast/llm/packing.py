"""Pack small numbers and flags into compact binary columns to reduce shuffle size.

Each function is vectorized over a whole column. ``sizes`` holds the number of items in each row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def pack_values(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize consecutive slices of an array as raw bytes, one row per slice."""
    offsets = (np.r_[0, np.cumsum(sizes)] * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def unpack_values(packed: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Deserialize a binary column into one flat array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def pack_ascending(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Delta-encode non-empty, ascending sequences of integers below 2^28 as base-128 varints."""
    starts = _start_offsets(sizes)
    deltas = np.diff(values, prepend=0)
    deltas[starts] = values[starts]
    deltas = deltas.astype(np.uint32)
    encoded = np.zeros((len(deltas), 4), np.uint8)
    mask = np.ones(encoded.shape, bool)
    for i in range(4):
        encoded[:, i] = (deltas & 127).astype(np.uint8) | (deltas > 127).view(
            np.uint8
        ) << 7
        mask[:, i] = (deltas > 0) | (i == 0)
        deltas >>= 7
    return pack_values(
        encoded[mask], np.add.reduceat(mask.ravel(), 4 * starts, dtype=np.int32)
    )


def unpack_ascending(packed: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """Decode the output of ``pack_ascending`` into a flat integer array."""
    encoded = unpack_values(packed, "u1")
    ends = np.flatnonzero(encoded < 128)
    lengths = np.diff(ends, prepend=-1)
    deltas = encoded[ends].astype(np.int64)
    for offset in range(1, lengths.max(initial=1)):
        deltas = np.where(
            lengths > offset, deltas << 7 | encoded[ends - offset] & 127, deltas
        )
    totals = np.cumsum(deltas)
    return totals - np.repeat((totals - deltas)[_start_offsets(sizes)], sizes)


def _bit_positions(sizes: np.ndarray) -> np.ndarray:
    padding = 8 * _start_offsets((sizes + 7) // 8) - _start_offsets(sizes)
    return np.arange(sizes.sum()) + np.repeat(padding, sizes)


def pack_flags(flags: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Bit-pack each row's flags, eight per byte."""
    lengths = (sizes + 7) // 8
    bits = np.zeros(8 * lengths.sum(), bool)
    bits[_bit_positions(sizes)] = flags
    return pack_values(np.packbits(bits), lengths)


def unpack_flags(packed: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """Decode the output of ``pack_flags`` into a flat boolean array."""
    return np.unpackbits(unpack_values(packed, "u1")).view(bool)[_bit_positions(sizes)]
