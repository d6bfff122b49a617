"""Word splitting and caching, so that expensive work runs once per distinct word, not per token."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscore.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    batch_ranges,
    hash_keys,
)

MAX_CACHE_BYTES = 48 << 20

_SLOT_BITS = 22
_COMPUTE_BATCH_SIZE = 1 << 18


def flatten_words(word_lists: pa.ListArray) -> tuple[pa.StringArray, np.ndarray]:
    """Flatten `word_lists`, dropping empty strings, and return the words and per-list offsets."""
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), lengths_to_offsets(is_non_empty)[offsets]


def split_on_whitespace(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the words and per-text offsets."""
    return flatten_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def split_at_word_starts(
    texts: pa.Array, is_word_start: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split `texts` before each byte flagged by `is_word_start`, preserving every byte.

    Returns the words and per-text offsets.
    """
    data, offsets = get_binary_buffers(texts)
    is_boundary = np.append(is_word_start(data), True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


class WordCache:
    """Caches the bytes that `compute_fn` returns for each word, up to `max_bytes` of memory.

    Each word hashes to two candidate slots. If both are occupied or the cache is full, the word is
    recomputed on every lookup. Frequent words, which matter most, are already cached by then.
    """

    def __init__(
        self,
        compute_fn: Callable[[pa.BinaryArray], pa.BinaryArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._compute, self._room = compute_fn, max_bytes
        # Empty slots point to entry 0, the empty string, which never matches a valid word.
        self._entries = np.zeros(1 << _SLOT_BITS, np.int32)
        self._count = 1
        self._words = _BinaryArrayBuffer()
        self._results = _BinaryArrayBuffer()

    def values(self, words: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results for `words` as a `dtype` array, plus per-word offsets.

        `words` must not contain empty strings.
        """
        words = words.cast(pa.binary())
        slots = _hash_words(words)
        entries = self._entries.take(slots)
        misses = self._differing(entries, words)
        entries[misses] = self._entries.take(slots.take(misses) ^ 1)
        misses = misses.take(self._differing(entries.take(misses), words.take(misses)))
        uncached_words = words.take(misses).dictionary_encode()
        entries[misses] = self._count + uncached_words.indices.to_numpy()
        self._learn(uncached_words.dictionary)
        data, offsets = get_binary_buffers(self._results.array().take(entries))
        return data.view(dtype), offsets // np.dtype(dtype).itemsize

    def _differing(self, entries: np.ndarray, words: pa.BinaryArray) -> np.ndarray:
        return np.flatnonzero(
            np.asarray(pc.not_equal(self._words.array().take(entries), words))
        )

    def _learn(self, words: pa.BinaryArray) -> None:
        """Compute and append results for `words`; later calls overwrite them if the cache is full."""
        has_capacity = self._room > 0
        for start, stop in batch_ranges(
            pc.binary_length(words).to_numpy(), _COMPUTE_BATCH_SIZE
        ):
            results = self._compute(words[start:stop])
            self._results.put(self._count + start, results)
            self._room -= results.nbytes
        if has_capacity:
            self._words.put(self._count, words)
            slots = _hash_words(words)
            entries = self._count + np.arange(len(words))
            slots ^= self._entries[slots] != 0
            is_free = self._entries[slots] == 0
            self._entries[slots[is_free]] = entries[is_free]
            self._count, self._room = (
                self._count + len(words),
                self._room - words.nbytes,
            )


class _BinaryArrayBuffer:
    """A growable list of byte strings with a zero-copy Arrow view. Starts with one empty string."""

    def __init__(self) -> None:
        self._data = np.zeros(0, np.uint8)
        self._offsets = np.zeros(2, np.int32)
        self._count = 1

    def put(self, start_index: int, values: pa.BinaryArray) -> None:
        """Replace all elements from `start_index` onward with `values`."""
        data, offsets = get_binary_buffers(values)
        byte_offset = int(self._offsets[start_index])
        self._data = _write_to_buffer(self._data, byte_offset, data)
        self._offsets = _write_to_buffer(
            self._offsets, start_index, byte_offset + offsets
        )
        self._count = start_index + len(values)

    def array(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at `start` and return the buffer, grown to twice the required size if too small."""
    stop = start + len(values)
    if stop > len(buffer):
        old_buffer = buffer
        buffer = np.empty(2 * stop, buffer.dtype)
        buffer[:start] = old_buffer[:start]
    buffer[start:stop] = values
    return buffer


def _hash_words(words: pa.BinaryArray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    data, offsets = get_binary_buffers(words)
    padded = np.pad(data, 8)
    lengths = np.diff(offsets)
    uint64_windows = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    excess_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    prefix = uint64_windows[offsets[:-1] + 8] << excess_bits >> excess_bits
    suffix = uint64_windows[offsets[1:]] >> excess_bits
    return hash_keys(
        hash_keys(prefix, 40) + suffix.view(np.int64) + lengths, _SLOT_BITS
    )
