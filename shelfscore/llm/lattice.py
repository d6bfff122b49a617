"""Word probabilities under a unigram model of subword pieces, summed over all segmentations.

A word's segmentations are the paths through a lattice with a node at each byte boundary and an edge
for each matching piece. The forward algorithm sums their probabilities in log space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscore.llm.arrays import (
    IntMap,
    get_binary_buffers,
    lengths_to_offsets,
    batch_ranges,
)
from shelfscore.llm.vocabularies import SentencePieceVocabulary

BATCH_BYTES = 1 << 17

# Prior for the expected document length, in pieces.
_PRIOR_DOCUMENT_PIECES = 1000


@dataclass(frozen=True)
class UnigramModel:
    """A language model that samples pieces independently until an end-of-document token.

    Attributes:
        trie: Maps `node << 8 | byte` to the child trie node; the root is 0.
        piece_at: The index of the piece that ends at each trie node, or -1.
        log_probabilities: Natural log probability of each piece, then of the end-of-document token.
    """

    trie: IntMap
    piece_at: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, vocabulary: SentencePieceVocabulary) -> UnigramModel:
        """Build a model from the vocabulary's scores.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so
        they are converted to probabilities with Zipf's law. Bytes missing from the vocabulary get
        the lowest probability, so that every text can be segmented.
        """
        scores = vocabulary.scores[list(vocabulary.pieces.values())]
        if (scores == scores.round()).all():
            scores = -np.log(1 + np.argsort(np.argsort(-scores, kind="stable")))
        piece_scores = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), scores.min()
        )
        piece_scores |= zip((piece.encode() for piece in vocabulary.pieces), scores)
        transitions: dict[int, int] = {}
        end_nodes = []
        for piece in piece_scores:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            end_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, -1, np.int32)
        piece_at[end_nodes] = np.arange(len(end_nodes))
        log_probs = np.array(list(piece_scores.values()))
        log_probs = np.append(
            log_probs, np.logaddexp.reduce(log_probs) - np.log(_PRIOR_DOCUMENT_PIECES)
        )
        return cls(
            IntMap.of(transitions), piece_at, log_probs - np.logaddexp.reduce(log_probs)
        )

    def adapted(self, counts: np.ndarray, prior_weight: float) -> UnigramModel:
        """Re-estimate from `counts`, using this model as a prior worth `prior_weight` pieces."""
        smoothed_counts = counts + prior_weight * np.exp(self.log_probabilities)
        return replace(
            self, log_probabilities=np.log(smoothed_counts / smoothed_counts.sum())
        )

    def word_log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the natural log probability of each word, including its leading space."""
        batch_log_probs = [
            lattice.forward()[lattice.ends] for _, lattice in self._lattices(words)
        ]
        return np.concatenate([np.zeros(0), *batch_log_probs])

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece in `words`, given the word frequencies `counts`."""
        expected = np.zeros(len(self.log_probabilities))
        for batch_slice, lattice in self._lattices(words):
            expected += np.bincount(
                lattice.pieces, lattice.uses(counts[batch_slice]), len(expected)
            )
        return expected

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, _Lattice]]:
        for start, stop in batch_ranges(
            pc.binary_length(words).to_numpy(), BATCH_BYTES
        ):
            yield slice(start, stop), _Lattice(self, words[start:stop])


class _Lattice:
    """The lattices for a batch of words, with edges sorted by their start offset within the word."""

    def __init__(self, model: UnigramModel, words: pa.Array) -> None:
        # 0xFF is a sentinel byte: no piece extends into it, and it gives each word its own end node.
        padded_words = pc.binary_join_element_wise(
            b" ", words.cast(pa.binary()), b"\xff", b""
        )
        data, offsets = get_binary_buffers(padded_words)
        self._size = len(data)
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1

        positions = np.flatnonzero(data != 0xFF).astype(np.int32)
        nodes = np.zeros(len(positions), np.int64)
        length = 0
        edges = []
        while len(positions):
            nodes = model.trie.get(nodes << 8 | data.take(positions + length)).astype(
                np.int64
            )
            active_idx = np.flatnonzero(nodes >= 0)
            positions = positions.take(active_idx)
            nodes = nodes.take(active_idx)
            length = length + 1
            pieces = model.piece_at.take(nodes)
            match_idx = np.flatnonzero(pieces >= 0)
            edges.append(
                (
                    positions.take(match_idx),
                    positions.take(match_idx) + length,
                    pieces.take(match_idx),
                )
            )
        sources, targets, pieces = map(np.concatenate, zip(*edges))

        node_depths = np.arange(len(data)) - np.repeat(self.starts, np.diff(offsets))
        edge_depths = node_depths.astype(np.min_scalar_type(node_depths.max())).take(
            sources
        )
        order = np.argsort(edge_depths, kind="stable")
        self._sources = sources.take(order)
        self._targets = targets.take(order)
        self.pieces = pieces.take(order)
        self._weights = model.log_probabilities.take(self.pieces)
        self._depth_offsets = lengths_to_offsets(np.bincount(edge_depths))

    def forward(self) -> np.ndarray:
        """Return each node's forward log probability, summed over all paths from its word's start."""
        log_alpha = np.full(self._size, -np.inf)
        log_alpha[self.starts] = 0
        for start, stop in pairwise(self._depth_offsets):
            sources = self._sources[start:stop]
            targets = self._targets[start:stop]
            path_log_probs = log_alpha.take(sources) + self._weights[start:stop]
            log_alpha[targets] = np.logaddexp(log_alpha.take(targets), path_log_probs)
        return log_alpha

    def uses(self, counts: np.ndarray) -> np.ndarray:
        """Return each edge's expected count: its posterior probability times its word's count."""
        log_alpha = self.forward()
        edge_counts = np.exp(
            log_alpha[self._sources] + self._weights - log_alpha[self._targets]
        )
        node_counts = np.zeros(self._size)
        node_counts[self.ends] = counts
        for stop, start in pairwise(self._depth_offsets[::-1]):
            edge_counts[start:stop] *= node_counts.take(self._targets[start:stop])
            np.add.at(node_counts, self._sources[start:stop], edge_counts[start:stop])
        return edge_counts
