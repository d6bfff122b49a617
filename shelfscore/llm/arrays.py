"""Helpers for ragged arrays, which tasks store as flat values plus segment offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def batch_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges totalling at most `max_size`; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array."""
    values = values.cast(pa.binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each segment."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list; several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_keys(keys: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash each 64-bit key to `num_bits` bits."""
    return (keys.view(np.uint64) * _GOLDEN_RATIO_64 >> np.uint64(64 - num_bits)).view(
        np.int64
    )


class IntMap:
    """An immutable hash map with non-negative integer keys and values, and vectorized lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        """`keys` must be distinct 64-bit integers."""
        self._bits = (8 * len(keys) + 1).bit_length()
        self._keys = np.full((1 << self._bits) + len(keys) + 1, -1, np.int64)
        self._values = np.full(len(self._keys), -1, np.int32)
        slots = hash_keys(keys, self._bits)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = slots[~inserted] + 1

    @classmethod
    def of(cls, entries: dict[int, int]) -> IntMap:
        return cls(
            np.fromiter(entries, np.int64), np.fromiter(entries.values(), np.int32)
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each 64-bit key, or -1 if the key is missing."""
        slots = hash_keys(keys, self._bits)
        slot_keys = self._keys.take(slots)
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(pending):
            slots[pending] += 1
            slot_keys = self._keys.take(slots.take(pending))
            pending = pending.compress(
                (slot_keys != keys.take(pending)) & (slot_keys >= 0)
            )
        return self._values.take(slots)
