"""Re-Pair compression of id sequences, with random-access decoding.

Frequent symbol pairs are repeatedly replaced by new symbols (Larsson and Moffat, "Off-line
dictionary-based compression", 2000). Each pass replaces many pairs at once. When two overlap, the
more frequent one takes priority, as it would if pairs were replaced one at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfscore.llm.arrays import (
    IntMap,
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    hash_keys,
)

# Storing a rule costs about three symbols, so replacing a rarer pair would not save space.
MIN_PAIR_FREQUENCY = 4

_MERGED = -1


@dataclass(frozen=True)
class Grammar:
    """A grammar in which symbol `s` is the id `terminals[s]`, or else rule `s - len(terminals)`.

    Attributes:
        terminals: The distinct ids.
        rules: The pair of earlier symbols that each rule expands to.
        rule_lengths: The number of ids in each rule's full expansion.
        sequence: The compressed sequence, which expands to the whole input.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in `[start, stop)`, expanding only the symbols that overlap that range."""
        lengths = np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.rule_lengths]
        )
        offsets = lengths_to_offsets(lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        symbols = self.sequence[first : np.searchsorted(offsets, stop)]
        unique_symbols, inverse = _factorize(symbols)
        expansions = to_binary_array(*self._expand(unique_symbols, lengths))
        ids = get_binary_buffers(expansions.take(inverse))[0].view(np.uint32)
        return ids[start - offsets[first] : stop - offsets[first]]

    def _expand(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(lengths[symbols])
        ids = np.empty(offsets[-1], np.uint32)
        positions = offsets[:-1]
        while len(symbols):
            is_terminal = symbols < len(self.terminals)
            ids[positions[is_terminal]] = self.terminals[symbols[is_terminal]]
            left, right = self.rules[symbols[~is_terminal] - len(self.terminals)].T
            positions = np.concatenate(
                [positions[~is_terminal], positions[~is_terminal] + lengths[left]]
            )
            symbols = np.concatenate([left, right], dtype=np.int64)
        return ids, offsets


def compress(ids: np.ndarray) -> Grammar:
    """Compress `ids` into a Re-Pair grammar.

    A new symbol overwrites the left symbol of its pair. `left_pos` and `right_pos` hold the
    positions of the remaining candidate pairs. A rare pair is dropped permanently, because any
    longer sequence containing it is at least as rare.
    """
    terminals, symbols = _factorize(ids)
    lengths = np.ones(len(terminals), np.int64)
    rules = [np.empty((0, 2), np.int32)]
    left_pos = np.arange(len(ids) - 1)
    right_pos = np.arange(1, len(ids))
    while len(left_pos):
        pairs, ranks = _rank_frequent_pairs(
            symbols.take(left_pos), symbols.take(right_pos), len(lengths)
        )
        frequent_idx = np.flatnonzero(ranks >= 0)
        left_pos = left_pos.take(frequent_idx)
        right_pos = right_pos.take(frequent_idx)
        ranks = ranks.take(frequent_idx)
        overlaps = right_pos[:-1] == left_pos[1:]
        selected = _select_non_overlapping_pairs(ranks, overlaps)
        is_rule = (
            np.bincount(ranks.compress(selected), minlength=len(pairs))
            >= MIN_PAIR_FREQUENCY
        )
        merge_idx = np.flatnonzero(selected & is_rule.take(ranks))

        symbols[left_pos.take(merge_idx)] = (
            len(lengths) - 1 + np.cumsum(is_rule)
        ).take(ranks.take(merge_idx))
        symbols[right_pos.take(merge_idx)] = _MERGED
        overlap_idx = merge_idx.compress(np.append(overlaps, False).take(merge_idx))
        left_pos[overlap_idx + 1] = left_pos.take(overlap_idx)
        left_pos = left_pos.compress(~selected)
        right_pos = right_pos.compress(~selected)
        rules.append(pairs[is_rule])
        lengths = np.concatenate([lengths, lengths[pairs[is_rule]].sum(axis=1)])
    sequence = symbols.compress(symbols != _MERGED)
    return Grammar(
        terminals, np.concatenate(rules), lengths[len(terminals) :], sequence
    )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the index of each input value among them."""
    present = np.zeros(int(values.max(initial=0)) + 1, bool)
    present[values] = True
    return np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1).take(
        values
    )


def _rank_frequent_pairs(
    left: np.ndarray, right: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs by ascending frequency, and each input pair's rank (-1 if rare)."""
    keys = left * np.int64(num_symbols) + right
    sorted_keys = np.sort(keys.astype(np.uint32) if num_symbols <= 1 << 16 else keys)
    shifted_keys = sorted_keys[MIN_PAIR_FREQUENCY - 1 :]
    repeated_keys = shifted_keys.compress(
        shifted_keys == sorted_keys[: len(shifted_keys)]
    ).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(repeated_keys, prepend=-1) != 0)
    frequent_keys = repeated_keys.take(run_starts)
    counts = np.diff(run_starts, append=len(repeated_keys))
    # Break ties by hash. Symbol order could give a repeated passage monotonic ranks, so that few of
    # its pairs would be selected per pass.
    frequent_keys = frequent_keys.take(
        np.argsort(counts << 24 | hash_keys(frequent_keys, 24))
    )
    pairs = np.column_stack(np.divmod(frequent_keys, num_symbols)).astype(np.int32)
    return pairs, IntMap(frequent_keys, np.arange(len(frequent_keys))).get(keys)


def _select_non_overlapping_pairs(
    ranks: np.ndarray, overlaps: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that no overlapping pair outranks, alternating in runs like aaaa."""
    selected = np.ones(len(ranks), bool)
    selected[1:] &= ~overlaps | (ranks[1:] >= ranks[:-1])
    selected[:-1] &= ~overlaps | (ranks[:-1] >= ranks[1:])
    tied_idx = np.flatnonzero(selected[1:] & selected[:-1] & overlaps) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(tied_idx, prepend=-1) > 1, tied_idx, 0)
    )
    selected[tied_idx[(tied_idx - run_starts) % 2 == 0]] = False
    return selected
