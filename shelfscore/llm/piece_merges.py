"""Vectorised byte-pair encoding (BPE) of batches of words, using flat symbol arrays.

Each pass finds the best pair in every word with a segmented minimum, merges those pairs
simultaneously, and compacts the arrays. Only the leftmost best pair of a word is merged per pass,
because the new symbol may form a better pair than the next occurrence. This preserves the merge
order of a sequential encoder.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfscore.llm.arrays import (
    IntMap,
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from shelfscore.llm.vocabularies import SentencePieceVocabulary

# Vectorised merging is quadratic in segment length, so longer segments fall back to a heap.
MAX_VECTORISED_LENGTH = 256

_NO_PAIR = 1 << 30
_DELETED = -1


class PieceMerger:
    """Encodes words with BPE, using the vocabulary scores as merge priorities.

    A symbol is a piece id. An out-of-vocabulary character is represented by its code point plus
    the vocabulary size, and falls back to byte ids if it is never merged.
    """

    def __init__(self, vocabulary: SentencePieceVocabulary) -> None:
        pieces = vocabulary.pieces
        self._size = len(vocabulary.scores)
        self._byte_ids = vocabulary.byte_ids
        self._characters = IntMap.of(
            {ord(p): i for p, i in pieces.items() if len(p) == 1}
        )
        symbols = {c: self._size + ord(c) for piece in pieces for c in piece} | pieces
        self._merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: piece_id
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._merge_map = IntMap.of(self._merges)
        char_bigrams = (
            ord(a) << 32 | ord(b) for piece in pieces for a, b in pairwise(piece)
        )
        self._neighbours = IntMap.of(dict.fromkeys(char_bigrams, 1))
        # Append a sentinel rank so that a failed lookup (-1) indexes _NO_PAIR.
        self._ranks = np.append(
            np.unique(-vocabulary.scores, return_inverse=True)[1], _NO_PAIR
        )

    def encode(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the 32-bit token ids of each word. Words must be non-empty UTF-8."""
        data, offsets = get_binary_buffers(words)
        is_lead_byte = (data & 0xC0) != 0x80
        char_offsets = lengths_to_offsets(is_lead_byte)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        symbols = self._characters.get(code_points)
        symbols = np.where(symbols < 0, self._size + code_points, symbols)

        # Characters that are not adjacent in any piece can never merge, so split words between them.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get(code_points[:-1] << 32 | code_points[1:]) < 0
        )
        is_boundary[char_offsets[offsets]] = True
        merged = self._merge(symbols, np.flatnonzero(is_boundary))

        symbol_per_byte = merged[char_offsets[1:] - 1]
        is_unknown = symbol_per_byte >= self._size
        emit_mask = is_unknown | is_lead_byte & (symbol_per_byte != _DELETED)
        ids = np.where(is_unknown, self._byte_ids[data], symbol_per_byte)[
            emit_mask
        ].astype(np.int32)
        return to_binary_array(ids, lengths_to_offsets(emit_mask)[offsets])

    def _merge(self, symbols: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the merged symbol starting at each character position, or _DELETED if none does."""
        result = np.full(len(symbols), _DELETED)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        is_short = lengths <= MAX_VECTORISED_LENGTH
        for start, stop in zip(starts[~is_short], boundaries[1:][~is_short]):
            result[start:stop] = self._merge_by_heap(symbols[start:stop].tolist())
        positions = concat_ranges(starts[is_short], lengths[is_short])
        result[positions] = self._merge_in_passes(symbols[positions], lengths[is_short])
        return result

    def _merge_in_passes(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        result = np.full(len(symbols), _DELETED)
        source_positions = stale_positions = np.arange(len(symbols))
        merged_ids = np.empty(len(symbols), np.int32)
        offsets = lengths_to_offsets(lengths)
        while len(symbols):
            next_symbols = symbols.take(stale_positions + 1, mode="clip")
            merged_ids[stale_positions] = self._merge_map.get(
                symbols[stale_positions] << 32 | next_symbols
            )
            merged_ids[offsets[1:] - 1] = -1

            # Pack the position into the low bits so the minimum is the leftmost best-ranked pair.
            sort_keys = self._ranks[merged_ids] << 32 | np.arange(len(symbols))
            best_keys = np.minimum.reduceat(sort_keys, offsets[:-1])
            has_merge = best_keys >> 32 != _NO_PAIR
            merge_positions = best_keys[has_merge] & 0xFFFFFFFF
            symbols[merge_positions] = merged_ids[merge_positions]

            is_active = np.repeat(has_merge, lengths)
            result[source_positions[~is_active]] = symbols[~is_active]
            is_active[merge_positions + 1] = False
            symbols = symbols[is_active]
            source_positions = source_positions[is_active]
            merged_ids = merged_ids[is_active]
            index_in_word = merge_positions - offsets[:-1][has_merge]
            lengths = lengths[has_merge] - 1
            offsets = lengths_to_offsets(lengths)
            merge_positions = offsets[:-1] + index_in_word
            stale_positions = np.concatenate(
                [merge_positions[index_in_word > 0] - 1, merge_positions]
            )
        return result

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long segment in O(n log n) time, in the same order as `_merge_in_passes`."""
        end = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))

        def get_merged_id(left: int) -> int | None:
            if left < 0 or symbols[left] == _DELETED or next_index[left] == end:
                return None
            return self._merges.get(symbols[left] << 32 | symbols[next_index[left]])

        def get_heap_key(left: int) -> int | None:
            piece_id = get_merged_id(left)
            return None if piece_id is None else self._ranks.item(piece_id) << 32 | left

        heap = sorted(key for key in map(get_heap_key, range(end)) if key is not None)
        while heap:
            best_key = heapq.heappop(heap)
            left = best_key & 0xFFFFFFFF
            if get_heap_key(left) != best_key:
                continue
            right = next_index[left]
            symbols[left], symbols[right] = get_merged_id(left), _DELETED
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for key in (get_heap_key(prev_index[left]), get_heap_key(left)):
                if key is not None:
                    heapq.heappush(heap, key)
        return symbols
