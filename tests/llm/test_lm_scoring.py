import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscore.llm import lm_scoring, queries
from shelfscore.llm.lattice import UnigramModel
from shelfscore.llm.vocabularies import SentencePieceVocabulary, get_tokenizer_path
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_text

PIECES = [" ", "a", "b", " a", "ab", "ba", "aba", " ab", "\xe9"]
TINY_VOCABULARY = SentencePieceVocabulary(
    {piece: n for n, piece in enumerate(PIECES)},
    -1.5 - np.arange(9) / 3,
    np.arange(256),
    0,
    "?",
)
PIECES_BY_ID = list(
    dict.fromkeys([bytes([b]) for b in range(256)] + [p.encode() for p in PIECES])
)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES_BY_ID):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def tokens_of(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_base_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(counts[token] > 0 for token in tokens), pytest.approx(
            base_score
        )


def test_lattice_marginalizes_over_all_segmentations():
    model = UnigramModel.of(TINY_VOCABULARY)
    words = ["a", "ababa", "b\xe9z", "baabab"]
    counts = [1, 2, 3, 4]
    expected_log_probs = []
    expected_counts = np.zeros(len(model.log_probabilities))
    for word, count in zip(words, counts):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        path_probs = [math.exp(model.log_probabilities[path].sum()) for path in paths]
        expected_log_probs.append(math.log(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, count * prob / sum(path_probs))
    assert np.exp(model.log_probabilities).sum() == pytest.approx(1)
    assert model.word_log_probabilities(pa.array(words)) == pytest.approx(
        expected_log_probs
    )
    assert model.expected_counts(pa.array(words), np.array(counts)) == pytest.approx(
        expected_counts
    )


def test_unigram_model_preserves_probability_ratios():
    log_probs = UnigramModel.of(TINY_VOCABULARY).log_probabilities
    assert log_probs[PIECES_BY_ID.index(b"a")] - log_probs[
        PIECES_BY_ID.index(b"ab")
    ] == pytest.approx(1)


def test_scores_edge_case_docs_with_most_words_joined_rather_than_broadcast(spark):
    train_docs = EDGE_CASE_DOCS[1::2]
    model = lm_scoring.fit(documents(spark, train_docs), TINY_VOCABULARY, steps=1)
    actual = lm_scoring.score(
        documents(spark, EDGE_CASE_DOCS), model, frequent_words=5
    ).collect()
    texts = [text for _, text in EDGE_CASE_DOCS]
    for (doc_id, text), base_stats in zip(
        EDGE_CASE_DOCS, reference_base_scores([t for _, t in train_docs], texts)
    ):
        log_probs = model.pieces.word_log_probabilities(
            pa.array(tokens_of(text)[:-1], pa.binary())
        )
        score = (log_probs.sum() + model.pieces.log_probabilities[-1]) / math.log(10)
        actual.remove((doc_id, *base_stats, pytest.approx(score)))
    assert not actual


def test_fitting_raises_likelihood_of_unseen_text_but_not_noise(spark):
    vocabulary = SentencePieceVocabulary.read(get_tokenizer_path(queries.PIECE_MODEL))
    train_df = documents(spark, [(n, generate_text(n, 500)) for n in range(40)])
    models = UnigramModel.of(vocabulary), lm_scoring.fit(train_df, vocabulary).pieces

    def log_likelihood_gain(text):
        before, after = (
            m.word_log_probabilities(pa.array(text.split())).sum() for m in models
        )
        return after - before

    assert (
        log_likelihood_gain(generate_text(99, 500))
        > 0
        > log_likelihood_gain("%$ 9017 {}[] ~~#")
    )


def test_empty_tables(spark):
    model = lm_scoring.fit(documents(spark, []), TINY_VOCABULARY, steps=1)
    assert model.pieces.log_probabilities == pytest.approx(
        UnigramModel.of(TINY_VOCABULARY).log_probabilities
    )
    assert lm_scoring.score(documents(spark, []), model).count() == 0
    assert lm_scoring.score(documents(spark, [(1, "ab")]), model).first()[:4] == (
        1,
        2,
        0,
        0,
    )


def test_query_fits_on_training_folds_only(spark, data_dir):
    docs = pq.read_table(data_dir / "documents.parquet").sort_by("doc_id").to_pydict()
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in docs["doc_id"]
    ]
    train_texts = [
        text
        for text, is_held_out in zip(docs["text"], held_out_mask)
        if not is_held_out
    ]
    actual = sorted(queries.likelihood_scores(spark, data_dir).collect())
    assert [row.held_out for row in actual] == held_out_mask
    assert {row.train_tokens for row in actual} == {
        sum(len(tokens_of(text)) for text in train_texts)
    }
    base_stats = [(row.n_tokens, row.n_known, row.base_score) for row in actual]
    assert base_stats == list(reference_base_scores(train_texts, docs["text"]))
    assert all(-math.inf < row.score < 0 for row in actual)
