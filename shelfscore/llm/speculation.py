"""Vectorized byte-pair encoding that speculatively tokenizes words and verifies the result.

A token sequence is a word's encoding if and only if each token and each adjacent pair encodes to
itself (van Antwerpen and Neubeck, 2024). A pair can be checked from the merge history of its two
tokens, without applying any merges. The encoder therefore proposes tokens by greedy longest match,
verifies all pairs in bulk, and falls back to standard BPE only for words with an invalid pair.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from shelfscore.llm.arrays import IntMap, lengths_to_offsets, owners, concat_ranges

_NONE = -1


class SpeculativeEncoder:
    """BPE encoder for `merges` in rank order and a `vocabulary` covering all input characters.

    The last character of a word is looked up with `end_of_word_suffix` appended.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        merge_rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]
        self._left, self._right, self._merged = (
            np.array(merge_rules, np.int64).reshape(-1, 3).T
        )
        ranks = np.arange(len(merge_rules))
        self._made_at = np.full(max(vocabulary.values()) + 1, _NONE)
        self._made_at[self._merged] = ranks
        max_input_rank = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._merged] != ranks).any() or (
            max_input_rank >= ranks
        ).any():
            raise ValueError(
                "each token must be made by one merge, and before any that uses it"
            )
        self._ranks = IntMap(self._left << 32 | self._right, ranks)
        self._steps = {
            (a, b): (rank, merged) for rank, (a, b, merged) in enumerate(merge_rules)
        }

        characters = [token for token in vocabulary if len(token) == 1]
        self._inner = IntMap.of({ord(c): vocabulary[c] for c in characters})
        self._final = IntMap.of(
            {ord(c): vocabulary[c + end_of_word_suffix] for c in characters}
        )
        self._build_trie(
            merge_rules, self.are_compatible(self._left, self._right, ranks)
        )

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty `words`, returning the flattened token ids and per-word offsets."""
        symbols, offsets = self.symbols(words)
        tokens = self.propose(symbols, offsets)
        failed_words = self.failing_words(tokens, offsets)
        starts = offsets[failed_words]
        lengths = np.diff(offsets)[failed_words]
        positions = concat_ranges(starts, lengths)
        failed_symbols = symbols[positions].tolist()
        word_ranges = pairwise(lengths_to_offsets(lengths).tolist())
        tokens[positions] = [
            token for a, b in word_ranges for token in self.merge(failed_symbols[a:b])
        ]
        return tokens[tokens != _NONE], lengths_to_offsets(tokens != _NONE)[offsets]

    def symbols(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of each character in `words` and the `len(words) + 1` word offsets."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner.get(code_points)
        symbols[offsets[1:] - 1] = self._final.get(code_points[offsets[1:] - 1])
        return symbols.astype(np.int64), offsets

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match; return the token starting at each character, or -1."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        longest_match = symbols.copy()
        match_ends = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        nodes = symbols
        length = 1
        while len(starts):
            can_extend = starts + length < word_ends[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            nodes = self._children.get(nodes << 32 | symbols[starts + length]).astype(
                np.int64
            )
            starts = starts[nodes != _NONE]
            nodes = nodes[nodes != _NONE]
            length = length + 1
            is_token = self._token_at[nodes] != _NONE
            longest_match[starts[is_token]] = self._token_at[nodes[is_token]]
            match_ends[starts[is_token]] = starts[is_token] + length

        # Follow each word's chain of matches by pointer jumping, so long words take O(log n) steps.
        jumps = np.append(np.where(match_ends < word_ends, match_ends, _NONE), _NONE)
        token_starts = offsets[:-1]
        while len(next_starts := jumps[token_starts][jumps[token_starts] != _NONE]):
            jumps = jumps[jumps]
            token_starts = np.append(token_starts, next_starts)
        tokens = np.full(len(symbols), _NONE)
        tokens[token_starts] = longest_match[token_starts]
        return tokens

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words whose proposed `tokens` contain an incompatible pair."""
        word_idx = owners(offsets)[tokens != _NONE]
        tokens = tokens[tokens != _NONE]
        pair_idx = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        rank_limit = np.full(len(pair_idx), len(self._merged))
        return np.unique(
            word_idx[
                pair_idx[
                    ~self.are_compatible(
                        tokens[pair_idx], tokens[pair_idx + 1], rank_limit
                    )
                ]
            ]
        )

    def are_compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below `rank_limit` crosses its boundary.

        Walks the merge history backwards, always undoing the later of the two merges that produced
        the boundary tokens. No pair across the boundary may have a merge that applies before one
        of its tokens is merged into a larger one. On equal ranks, the leftmost merge applies first.
        """
        compatible, pair_idx = np.ones(len(left), bool), np.arange(len(left))
        while len(pair_idx):
            rank = self._ranks.get(left << 32 | right)
            compatible[pair_idx] = (rank == _NONE) | (rank >= rank_limit)
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            is_pending = compatible[pair_idx] & (
                np.maximum(left_rank, right_rank) != _NONE
            )
            pair_idx, left, right, rank_limit = (
                a[is_pending] for a in (pair_idx, left, right, rank_limit)
            )
        return compatible

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply standard BPE to one word's symbols in place, using the `propose` output format."""
        merge_table, n_symbols = self._steps, len(tokens)
        prev_pos = list(range(-1, n_symbols))
        next_pos = list(range(1, n_symbols + 1))
        heap = [
            (rule, pos)
            for pos, rule in enumerate(map(merge_table.get, pairwise(tokens)))
            if rule
        ]
        heapq.heapify(heap)
        # Sentinel for both ends: it follows the last symbol and, as index -1, precedes the first.
        tokens.append(_NONE)
        while heap:
            rule, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if merge_table.get((tokens[pos], tokens[right_pos])) is rule:
                tokens[pos], tokens[right_pos] = rule[1], _NONE
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                if rule := merge_table.get((tokens[prev_pos[pos]], tokens[pos])):
                    heapq.heappush(heap, (rule, prev_pos[pos]))
                if rule := merge_table.get((tokens[pos], tokens[next_pos[pos]])):
                    heapq.heappush(heap, (rule, pos))
        return tokens[:n_symbols]

    def _build_trie(
        self, merge_rules: list[tuple[int, int, int]], reachable_mask: np.ndarray
    ) -> None:
        """Build a trie of tokens that encode to themselves. A character's node id is its own id."""
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self._made_at == _NONE).tolist()
        }
        token_to_node = {token: token for token in token_symbols}
        children = {}
        vocab_size = len(self._made_at)
        for (left, right, merged), is_reachable in zip(merge_rules, reachable_mask):
            if is_reachable and left in token_symbols and right in token_symbols:
                node = token_to_node[left]
                for symbol in token_symbols[right]:
                    node = children.setdefault(
                        node << 32 | symbol, vocab_size + len(children)
                    )
                token_symbols[merged], token_to_node[merged] = (
                    token_symbols[left] + token_symbols[right],
                    node,
                )
        self._children = IntMap.of(children)
        self._token_at = np.full(vocab_size + len(children), _NONE)
        self._token_at[list(token_to_node.values())] = list(token_to_node)
