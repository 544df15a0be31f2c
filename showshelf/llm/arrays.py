"""Vectorised array utilities that the operators apply to one Arrow batch inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * _GOLDEN_GAMMA + second)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values[:0].sum().dtype)
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def find_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the ascending ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(keys.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of a byte array, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = combine_hashes(
        sizes.astype(np.uint64), chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )
    long_spans = np.flatnonzero(sizes > 8)
    n_extra = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra)
    offsets = 8 * concat_ranges(1, n_extra)
    extra = (
        chunks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        combine_hashes(mix64(extra), offsets.astype(np.uint64)),
        sizes_to_offsets(n_extra),
    )
    return hashes


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array."""
    _, offset_buffer, data = (large_values := values.cast(pa.large_binary())).buffers()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_values) + 1, 8 * large_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    data, offsets = bytes_and_offsets(strings)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the raw bytes of each segment of ``values`` as one Arrow binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as base-128 varints, with one binary value per segment."""
    remaining = values.astype(np.uint64)
    sizes = np.ones(len(remaining), np.uint8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << shift
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return binary_array(data, byte_offsets[offsets])


def unpack_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_varints`` into values and segment offsets."""
    data, byte_offsets = bytes_and_offsets(packed)
    last_bytes = np.flatnonzero(data < 128)
    sizes = np.diff(last_bytes, prepend=-1)
    values = data[last_bytes].astype(np.uint64)
    pending = np.flatnonzero(sizes > 1)
    for i in range(1, sizes.max(initial=0)):
        values[pending] = values[pending] << 7 | data[last_bytes[pending] - i] & 127
        pending = pending[sizes[pending] > i + 1]
    return values, np.searchsorted(last_bytes, byte_offsets)
