"""Score documents by likelihood under a subword lattice model and a word-level baseline.

The lattice model is initialised with the pieces and scores of an existing vocabulary, and the
scores are then adapted to the training corpus. The probability of a text is the sum over all its
segmentations. The baseline is a word unigram model with additive smoothing over all corpus words.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended; a null or
empty text consists of only that token. Texts are not truncated. Every row is counted and scored,
even if its `doc_id` is null or duplicated, and extra columns are ignored. With no training rows,
the vocabulary scores are unchanged. Very long words are not truncated either, but are scored byte
by byte at about ten seconds per megabyte, roughly 40 times slower than ordinary text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, monotonically_increasing_id

from shelfscore.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)
from shelfscore.llm.lattice import UnigramModel
from shelfscore.llm.tasks import WorkerSingleton, map_slices, select_texts
from shelfscore.llm.vocabularies import SentencePieceVocabulary
from shelfscore.llm.words import WordCache, split_on_whitespace
from shelfscore.operators.relational import aggregate, lookup
from shelfscore.sources.scratch import stage


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model and corpus statistics returned by `fit`.

    Attributes:
        pieces: The subword lattice model.
        word_counts: Each training `word` and its `count`.
        documents: Number of training rows, which equals the number of end tokens.
        tokens: Total number of training tokens, including end tokens.
        distinct_tokens: Number of distinct training tokens, including the end token.
    """

    pieces: UnigramModel
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def fit(
    docs: DataFrame,
    vocabulary: SentencePieceVocabulary,
    steps: int = 2,
    prior_weight: float = 10_000,
) -> LanguageModel:
    """Count the words in `docs` and adapt the vocabulary scores to those counts.

    Runs `steps` iterations of expectation maximisation (EM), each scanning the distinct words once.
    The vocabulary scores are the initial estimate and act as a prior equivalent to `prior_weight`
    observed pieces. The set of pieces does not change.
    """

    def count_words(batch: pa.RecordBatch) -> list[pa.Array]:
        return pc.value_counts(split_on_whitespace(batch["text"])[0]).flatten()

    partial_counts = map_slices(
        select_texts(docs), count_words, "word string, count long"
    )
    word_counts = stage(
        aggregate(partial_counts, ["word"], "sum(count) AS count"), "words"
    )
    n_words, n_distinct = word_counts.selectExpr(
        "nvl(sum(count), 0)", "count(*)"
    ).first()
    n_docs = docs.count()
    model = prior = UnigramModel.of(vocabulary)
    for _ in range(steps):
        expected_counts = _compute_expected_counts(word_counts, model)
        expected_counts[-1] = n_docs
        model = prior.adapted(expected_counts, prior_weight)
    return LanguageModel(
        model, word_counts, n_docs, n_words + n_docs, n_distinct + (n_docs > 0)
    )


def score(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: float = 0.1,
    frequent_words: int = 1 << 18,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities.

    `score` comes from the lattice model and `base_score` from the word baseline. Counts for up to
    `frequent_words` words are broadcast to avoid shuffling hot keys; the remaining words are joined.
    """
    denominator = model.tokens + smoothing * (model.distinct_tokens + 1)
    frequent_counts = (
        model.word_counts.filter(col("count") > model.tokens / (32 * frequent_words))
        .orderBy(desc("count"), "word")
        .limit(frequent_words)
        .toArrow()
    )
    scorer = WorkerSingleton(
        docs.sparkSession,
        partial(_Scorer, model.pieces, frequent_counts, model.documents, smoothing),
    )
    schema = "doc_id long, n_tokens long, score double, known long, gain double, rare array<string>"
    scored = map_slices(
        select_texts(docs), lambda batch: scorer.get().columns(batch), schema
    )
    scored = stage(scored.withColumn("row", monotonically_increasing_id()), "scored")
    rare_words = scored.selectExpr("row", "explode(rare) AS word")
    rare_stats = aggregate(
        lookup(rare_words, model.word_counts, ["word"], "inner"),
        ["row"],
        "count(*) AS rare_known",
        f"sum(log10(1 + count / {smoothing}D)) AS rare_gain",
    )
    oov_log_prob = math.log10(smoothing / denominator)
    return scored.join(rare_stats, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "known + nvl(rare_known, 0) AS n_known",
        f"n_tokens * {oov_log_prob}D + gain + nvl(rare_gain, 0) AS base_score",
        "score",
    )


class _Scorer:
    """Computes map-side scores, leaving rare words to be resolved by a join.

    A token's gain is its baseline log probability minus that of an out-of-vocabulary token.
    """

    def __init__(
        self,
        pieces: UnigramModel,
        frequent_counts: pa.Table,
        n_docs: int,
        smoothing: float,
    ) -> None:
        def compute_log_probs(words: pa.BinaryArray) -> pa.BinaryArray:
            return to_binary_array(
                pieces.word_log_probabilities(words), np.arange(len(words) + 1)
            )

        self._lattices = WordCache(compute_log_probs)
        self._end = pieces.log_probabilities[-1]
        self._end_gain = math.log10(1 + n_docs / smoothing)
        self._frequent = frequent_counts["word"].combine_chunks()
        self._gains = np.append(
            np.log10(1 + frequent_counts["count"].to_numpy() / smoothing), 0
        )

    def columns(self, batch: pa.RecordBatch) -> list:
        words, offsets = split_on_whitespace(batch["text"])
        encoded = words.dictionary_encode()
        word_indices = encoded.indices.to_numpy()
        log_probs = self._lattices.values(encoded.dictionary, np.float64)[0].take(
            word_indices
        )
        frequent_indices = (
            pc.index_in(encoded.dictionary, self._frequent).fill_null(-1).to_numpy()
        )
        frequent_indices = frequent_indices.take(word_indices)
        rare_offsets = lengths_to_offsets(frequent_indices < 0)[offsets]
        return [
            batch["doc_id"],
            np.diff(offsets) + 1,
            (segment_sums(log_probs, offsets) + self._end) / math.log(10),
            np.diff(offsets - rare_offsets) + (self._end_gain > 0),
            segment_sums(self._gains[frequent_indices], offsets) + self._end_gain,
            to_list_array(words.filter(frequent_indices < 0), rare_offsets),
        ]


def _compute_expected_counts(word_counts: DataFrame, model: UnigramModel) -> np.ndarray:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.log_probabilities))
        for batch in batches:
            counts += model.expected_counts(batch["word"], batch["count"].to_numpy())
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts != 0]], ["piece", "uses"]
        )

    partial_counts = word_counts.mapInArrow(
        aggregate_partition, "piece long, uses double"
    )
    totals = aggregate(partial_counts, ["piece"], "sum(uses) AS uses").toArrow()
    expected_counts = np.zeros(len(model.log_probabilities))
    expected_counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return expected_counts
