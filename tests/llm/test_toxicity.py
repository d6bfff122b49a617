import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from shelfscore.llm import queries, toxicity
from shelfscore.llm.corpus import held_out, read_table
from shelfscore.llm.label_model import fit_label_model
from shelfscore.llm.terms import TokenizedTexts
from shelfscore.llm.voters import LabelingFunctions
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_text, to_sorted_tuples


def generate_text_with_words(seed, words):
    """Generate a document with `words` shuffled in. The insults in this file are only test data."""
    all_words = [*generate_text(seed, 80).split(), *words]
    random.Random(seed).shuffle(all_words)
    return " ".join(all_words)


def test_labeling_function_votes():
    labeling_functions = LabelingFunctions(["zorb*"])
    texts = pa.array(
        [
            "You are an IDIOT, zorbish!",
            "Thanks, classy",
            f"{generate_text(1, 900)} trash",
        ]
    )
    votes, abuse_counts = labeling_functions.vote(texts, TokenizedTexts(texts))
    assert [
        {name for name, voted in zip(labeling_functions.polarities, row) if voted}
        for row in votes
    ] == [
        {"insults", "learned_0", "name_calling", "repeated_abuse", "dense_abuse"},
        {"courtesy", "no_abuse"},
        {"disgust", "incidental_abuse"},
    ]
    assert abuse_counts.tolist() == [2, 0, 1]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.3
    vote_rates = np.array([[0.02, 0.05, 0.1, 0.2, 0.7], [0.8, 0.7, 0.8, 0.6, 0.1]])
    votes = rng.random((len(y_true), 5)) < vote_rates[y_true.astype(int)]
    votes, polarities = np.column_stack([votes, votes[:, 3]]), np.array(
        [1, 1, 1, 1, -1, 1]
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        vote_patterns, counts, np.full(len(counts), np.nan), polarities
    )
    true_accuracies = [
        np.mean(y_true[voted] == (sign > 0)) for voted, sign in zip(votes.T, polarities)
    ]
    assert model.accuracies() == pytest.approx(true_accuracies, abs=0.04)
    assert model.correlations()[3, 5] > 0.99 and abs(model.correlations()[0, 1]) < 0.1
    model_pred = model.posterior(votes) > 0.5
    majority_pred = votes @ polarities > 0
    assert np.mean(model_pred == y_true) > np.mean(majority_pred == y_true)


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    known_insults = ["idiot", "stupid", "scum", "moron", "pathetic"]
    rows = [
        (
            n,
            generate_text_with_words(
                n, [known_insults[n % 5], "grobnak"] * (n % 4 == 0)
            ),
        )
        for n in range(400)
    ]
    model = toxicity.fit(documents(spark, rows))
    texts = [
        generate_text_with_words(999, words)
        for words in ([], ["grobnak"] * 2, ["scum", "grobnak"])
    ]
    clean_score, new_word_score, abusive_score = model.scores(pa.array(texts))
    assert (
        clean_score < 0.05 and new_word_score > 2 * clean_score and abusive_score > 0.9
    )


def test_learns_inflected_words_from_labels_without_overfitting_to_duplicates(spark):
    suffixes = ["a", "en", "ung", "ish", "o", "er", "lich"]
    injected_words = {
        n: [f"zorb{suffixes[n % 7]}"] * 2 * (n % 5 == 0) for n in range(1000, 1300)
    }
    rows = [
        (n, generate_text_with_words(n, words)) for n, words in injected_words.items()
    ]
    rows += [
        (n, generate_text_with_words(0, ["zorba", "zorben", "teapot"]))
        for n in range(2000, 2150, 5)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows]
    labels += [(1001, None), (None, 1), (1000, 0), (7777, 1)]
    docs = documents(spark, rows + EDGE_CASE_DOCS)
    model = toxicity.fit(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int"), 250
    )
    texts = [
        generate_text_with_words(5000, ["Zorbissimo,", "zorbful"]),
        generate_text_with_words(5001, ["teapot"] * 2),
    ]
    assert (model.scores(pa.array(texts)) >= 0.5).tolist() == [True, False]

    scores = toxicity.score(docs, model).collect()
    assert len(scores) == len(rows + EDGE_CASE_DOCS) and all(
        0 <= row.score <= 1 for row in scores
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    clean_rows = [row for row in rows if row[0] % 5] + EDGE_CASE_DOCS
    assert to_sorted_tuples(
        filtered_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(clean_rows)


def test_empty_table(spark):
    model = toxicity.fit(documents(spark, []))
    assert toxicity.score(documents(spark, []), model).count() == 0
    assert (model.scores(pa.array(["", None, "any text"])) < 0.5).all()


def test_posterior_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    y_true = rng.random(3000) < 0.4
    votes = rng.random((3000, 3)) < np.where(y_true, 0.8, 0.1)[:, None]
    votes = np.column_stack([votes, votes[:, 0] ^ (rng.random(3000) < 0.05)])
    model = fit_label_model(votes, np.ones(3000), y_true.astype(float), np.ones(4))
    assert model.dependencies() == [(0, 3)]

    def joint_weight(label, pattern):
        matches = votes[y_true == label] == pattern
        return (
            len(matches)
            * (matches[:, 0] & matches[:, 3]).mean()
            * matches[:, 1].mean()
            * matches[:, 2].mean()
        )

    vote_patterns = np.array(list(product([False, True], repeat=4)))
    expected = [
        joint_weight(True, p) / (joint_weight(True, p) + joint_weight(False, p))
        for p in vote_patterns
    ]
    assert model.posterior(vote_patterns) == pytest.approx(expected, abs=0.01)


def test_classifier_learns_weight_for_last_term_of_long_example(spark):
    shared_terms = [f"z{n}" for n in range(80)]
    rows = [(n, " ".join([*shared_terms, *["zzz"] * 3 * (n % 2)])) for n in range(60)]
    examples = documents(spark, rows).selectExpr(
        "doc_id", "text", "double(doc_id % 2) AS target"
    )
    classifier = toxicity._train_classifier(
        examples,
        toxicity.FeatureExtractor(LabelingFunctions([]), [*shared_terms, "zzz"]),
        60,
    )
    assert classifier.term_weights[80] > 1


def test_example_sampling_removes_only_near_duplicates(spark):
    shared_suffix = generate_text(1, 30, 10**9)
    shared_body = generate_text(2, 200)
    rows = [
        (n, f"{generate_text(n, 40, 10**9)} {shared_suffix}") for n in range(10, 50)
    ]
    rows += [(n, f"{shared_body} ending {n % 3}") for n in range(100, 130)]
    docs = documents(spark, rows).select("doc_id", "text")
    examples = toxicity._sample_examples(
        docs, docs.selectExpr("doc_id", "1D AS target"), 1000
    )
    assert sorted(row.doc_id for row in examples.collect()) == [*range(10, 50), 100]


@pytest.fixture(scope="module")
def large_sample(data_dir):
    """Return the sf0.1 path; smaller datasets have too few held-out toxic documents to evaluate."""
    return data_dir.with_name("sf0.1")


@pytest.fixture(scope="module")
def sample_scores(spark, large_sample):
    return sorted(queries.toxicity_scores(spark, large_sample).collect())


def test_query_precision_and_recall_on_held_out_labels(large_sample, sample_scores):
    table = pq.read_table(large_sample / "labels.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["toxic"]))
    for row in sample_scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
    confusion_matrix = Counter(
        (labels.get(r.doc_id), r.predicted) for r in sample_scores if r.held_out
    )
    tp = confusion_matrix[1, 1]
    fn = confusion_matrix[1, 0]
    fp = confusion_matrix[0, 1]
    assert tp > 50 and tp / (tp + fn) > 0.88 and tp / (tp + fp) > 0.93


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, large_sample, sample_scores, tmp_path
):
    flipped_label = when(held_out(5), 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_table(spark, large_sample, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, large_sample, "documents")
    swapped_df = docs.withColumns({"lang": docs.source, "source": docs.lang})
    swapped_df.write.parquet(str(tmp_path / "documents.parquet"))
    scores = [
        row.score for row in sorted(queries.toxicity_scores(spark, tmp_path).collect())
    ]
    assert scores == pytest.approx([row.score for row in sample_scores], abs=1e-9)
