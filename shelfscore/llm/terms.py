"""Term extraction (words and stems) and selection of terms that discriminate between classes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfscore.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    to_list_array,
    lengths_to_offsets,
    owners,
)
from shelfscore.llm.tasks import map_slices
from shelfscore.llm.words import flatten_words
from shelfscore.operators.relational import aggregate

# A stem is a word prefix, written with a trailing `*`, that matches the word's inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)

TERM_COUNTS_SCHEMA = "terms array<long>, counts array<long>"

# (target lexicon hits per example, minimum term support) for each pass of lexicon learning.
_COVERAGE_PARAMS = ((1, 2), (8, 5))

_ASCII_TRANSLATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)
_UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…"


class TermCounts(NamedTuple):
    """A sparse document-term count matrix in COO format, sorted by `text`, then `term`."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


class TokenizedTexts:
    """A batch of texts split into lowercase words, with punctuation removed."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = get_binary_buffers(pc.utf8_lower(texts))
        normalized = to_binary_array(_ASCII_TRANSLATION_TABLE.take(data), offsets).view(
            pa.string()
        )
        words, self.offsets = flatten_words(pc.ascii_split_whitespace(normalized))
        encoded = words.dictionary_encode()
        self._word_at = encoded.indices.to_numpy()
        self._words = pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION)
        # A word shorter than n yields a shorter prefix, which cannot match a stem of length n.
        self._starts = {
            n: pc.utf8_slice_codeunits(self._words, 0, n) for n in STEM_LENGTHS
        }

    def matches(self, vocabulary: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened word position and term index of every `vocabulary` match."""
        word_ids = {
            term: n for n, term in enumerate(vocabulary) if not term.endswith("*")
        }
        stem_ids = {
            term[:-1]: n for n, term in enumerate(vocabulary) if term.endswith("*")
        }
        id_columns = [_lookup_ids(self._words, word_ids)]
        for length, prefixes in self._starts.items():
            id_columns.append(
                _lookup_ids(
                    prefixes, {s: n for s, n in stem_ids.items() if len(s) == length}
                )
            )
        term_ids = np.column_stack(id_columns)
        positions = np.flatnonzero((term_ids.max(axis=1) >= 0).take(self._word_at))
        term_ids = term_ids[self._word_at[positions]]
        return (
            np.repeat(positions, (term_ids >= 0).sum(axis=1)),
            term_ids[term_ids >= 0],
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def counts(self, vocabulary: Sequence[str]) -> TermCounts:
        positions, term_ids = self.matches(vocabulary)
        pairs, counts = np.unique(
            self.text_of(positions) << 32 | term_ids, return_counts=True
        )
        return TermCounts(pairs >> 32, pairs & 0xFFFFFFFF, counts)

    def masses(self, weights: np.ndarray) -> list[pa.Array | np.ndarray]:
        """Return each term, its document frequency, and the summed `weights` of its texts."""
        text_ids, word_ids = _distinct_pairs(owners(self.offsets), self._word_at)
        groups = [(self._words, text_ids, word_ids)]
        word_lengths = pc.utf8_length(self._words).to_numpy()
        for length, prefixes in self._starts.items():
            encoded = prefixes.dictionary_encode()
            is_long_enough = word_lengths[word_ids] >= length
            stems = pc.binary_join_element_wise(encoded.dictionary, "*", "")
            stem_ids = encoded.indices.to_numpy()[word_ids[is_long_enough]]
            groups.append((stems, *_distinct_pairs(text_ids[is_long_enough], stem_ids)))
        doc_freqs = np.concatenate(
            [np.bincount(term_ids, None, len(terms)) for terms, _, term_ids in groups]
        )
        weight_sums = np.hstack(
            [
                np.bincount(term_ids, weights[t], len(terms))
                for terms, t, term_ids in groups
            ]
        )
        terms = pa.concat_arrays([terms for terms, _, _ in groups])
        return [
            terms.filter(doc_freqs > 0),
            doc_freqs[doc_freqs > 0],
            weight_sums[doc_freqs > 0].astype(float),
        ]


def rank_predictive_terms(
    examples: DataFrame, min_precision: float
) -> dict[str, float]:
    """Map terms that predict `target` = 1 in multiple examples to their precision, best first."""
    partial_stats = map_slices(
        examples,
        lambda batch: TokenizedTexts(batch["text"]).masses(batch["target"].to_numpy()),
        "term string, texts long, mass double",
    )
    term_stats = aggregate(
        partial_stats, ["term"], "sum(texts) AS texts", "round(sum(mass), 6) AS mass"
    )
    candidates = term_stats.filter(
        f"mass >= 1.5 AND mass >= {min_precision} * texts"
    ).toArrow()
    rows = zip(*candidates.to_pydict().values())
    ranked = sorted(
        (-m * m / (n + 1), -len(term), term, m / (n + 1)) for term, n, m in rows
    )
    return {term: precision for _, _, term, precision in ranked}


def counts_to_arrays(counts: TermCounts, n_texts: int) -> list[pa.ListArray]:
    """Convert a sparse count matrix to list arrays of term ids and counts, one row per text."""
    offsets = lengths_to_offsets(np.bincount(counts.text, minlength=n_texts))
    return [to_list_array(counts.term, offsets), to_list_array(counts.count, offsets)]


def collect_term_counts(examples: pa.Table) -> TermCounts:
    """Rebuild the sparse matrix from the `terms` and `counts` columns of `counts_to_arrays`."""
    text_ids = owners(
        lengths_to_offsets(pc.list_value_length(examples["terms"]).to_numpy())
    )
    return TermCounts(
        text_ids,
        *(pc.list_flatten(examples[c]).to_numpy() for c in ("terms", "counts")),
    )


def learn_lexicon(examples: DataFrame) -> list[str]:
    """Select terms that cover the positive examples (`target` = 1) using greedy set cover.

    Each term is scored only on the examples that earlier terms do not yet cover well. This excludes
    harmless rare words that come from a heavily duplicated document.
    """
    precisions = rank_predictive_terms(examples, min_precision=0.7)
    terms = list(precisions)
    weights = np.array(list(precisions.values())) ** 4
    positive_counts = map_slices(
        examples.filter("target = 1"),
        lambda batch: counts_to_arrays(
            TokenizedTexts(batch["text"]).counts(terms), len(batch)
        ),
        TERM_COUNTS_SCHEMA,
    )
    counts = collect_term_counts(positive_counts.distinct().toArrow())
    lexicon = []
    hits = np.zeros(counts.text.max(initial=0) + 1)
    is_eligible = np.ones(len(terms), bool)
    prefixes = np.array([term.rstrip("*") for term in terms])
    for target_hits, min_support in _COVERAGE_PARAMS:
        remaining = counts
        while True:
            uncovered_mask = (hits[remaining.text] < target_hits) & is_eligible[
                remaining.term
            ]
            remaining = TermCounts(*(column[uncovered_mask] for column in remaining))
            gains = (
                np.bincount(remaining.term, np.minimum(remaining.count, 3), len(terms))
                * weights
            )
            gains[
                np.bincount(remaining.term, minlength=len(terms))
                < max(min_support, len(hits) // 500)
            ] = 0
            if not gains.any():
                break
            best_id = gains.argmax()
            lexicon.append(terms[best_id])
            hits[counts.text[counts.term == best_id]] += counts.count[
                counts.term == best_id
            ]
            is_eligible &= ~np.char.startswith(prefixes, prefixes[best_id])
            is_eligible &= ~np.char.startswith(prefixes[best_id], prefixes)
    return lexicon


def _lookup_ids(values: pa.Array, value_to_id: dict[str, int]) -> np.ndarray:
    """Return the id of each value, or -1 if it is not in `value_to_id`."""
    if not value_to_id:
        return np.full(len(values), -1)
    indices = pc.index_in(values, pa.array(list(value_to_id))).fill_null(-1).to_numpy()
    return np.array([*value_to_id.values(), -1])[indices]


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = pc.unique(pa.array(a << 32 | b)).to_numpy()
    return pairs >> 32, pairs & 0xFFFFFFFF
