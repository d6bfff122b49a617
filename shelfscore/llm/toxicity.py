"""Toxicity scoring with weak supervision.

Labeling functions (lexicons and patterns) vote on every document. A generative label model uses the
votes to estimate the functions' accuracies and correlations, and gives each document a posterior
label. A linear classifier is trained on the posteriors, so it also learns terms that no labeling
function covers. Labels are optional: when provided, they add lexicons and anchor the label model.

Scores depend only on the text, which is never truncated; null text is treated as empty. Labels that
are null or neither 0 nor 1 are ignored, and conflicting labels for an id resolve to toxic. Every row
is scored, even if its `doc_id` is null or duplicated, and extra columns are ignored. A model fitted
on an empty corpus classifies everything as clean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, split

from shelfscore.llm.arrays import to_list_array
from shelfscore.llm.label_model import LabelModel, fit_label_model
from shelfscore.llm.logistic import LinearClassifier, fit_classifier
from shelfscore.llm.sampling import draw
from shelfscore.llm.tasks import map_slices, select_texts
from shelfscore.llm.terms import (
    TERM_COUNTS_SCHEMA,
    TermCounts,
    TokenizedTexts,
    collect_term_counts,
    counts_to_arrays,
    learn_lexicon,
    rank_predictive_terms,
)
from shelfscore.llm.voters import LabelingFunctions
from shelfscore.operators.relational import aggregate, lookup
from shelfscore.sources.scratch import stage

TOXICITY_THRESHOLD = 0.5

# The first dense features, the intercept and text length, do not depend on the labeling functions.
_VOTE_FEATURE_OFFSET = 2

# Number of smallest hashes kept per MinHash sketch, used to estimate shingle overlap between examples.
_SKETCH_SIZE = 32


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts classifier features: votes, text length, abusive word count and term counts."""

    voters: LabelingFunctions
    vocabulary: list[str]

    @property
    def width(self) -> int:
        return _VOTE_FEATURE_OFFSET + 1 + len(self.voters.polarities)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, TermCounts]:
        tokenized = TokenizedTexts(texts)
        votes, abusive_counts = self.voters.vote(texts, tokenized)
        log_length = np.log1p(np.diff(tokenized.offsets) / 100)
        dense = np.column_stack(
            [np.ones(len(texts)), log_length, np.log1p(abusive_counts), votes]
        )
        return dense, tokenized.counts(self.vocabulary)


@dataclass(frozen=True)
class ToxicityModel:
    """The model returned by `fit`. The label model is kept for labeling function diagnostics."""

    features: FeatureExtractor
    label_model: LabelModel
    classifier: LinearClassifier

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.classifier.probabilities(*self.features.of(texts.fill_null("")))


def fit(
    docs: DataFrame, labels: DataFrame | None = None, max_examples: int = 30_000
) -> ToxicityModel:
    """Fit a model on `docs`, with optional `labels` (`doc_id`, `toxic`) for any subset of them.

    The label model is fitted on all documents. The lexicons are learned from at most `max_examples`
    labelled documents, and the classifier from at most `max_examples` of all documents. There is no
    other limit: examples are not truncated, and every term with enough support is used.
    """
    docs = select_texts(docs)
    if labels is None:
        labels = docs.selectExpr("doc_id", "0 AS toxic").limit(0)
    labels = aggregate(
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)"),
        ["doc_id"],
        "double(max(toxic)) AS target",
    )
    labels = stage(labels.join(docs.select("doc_id").distinct(), "doc_id"), "labels")
    labeling_functions = LabelingFunctions(
        learn_lexicon(_sample_examples(docs, labels, max_examples))
    )

    votes = stage(
        lookup(_compute_votes(docs, labeling_functions), labels, ["doc_id"]), "votes"
    )
    # Collects one row per observed vote combination, so the number of labeling functions bounds the size.
    vote_counts = (
        votes.groupBy("votes", "target")
        .count()
        .toArrow()
        .sort_by([("votes", "ascending")])
    )
    polarities = np.array(list(labeling_functions.polarities.values()))
    vote_matrix = (
        vote_counts["votes"].to_numpy()[:, None] >> np.arange(len(polarities)) & 1 == 1
    )
    gold_labels = vote_counts["target"].to_numpy()
    label_model = fit_label_model(
        vote_matrix, vote_counts["count"].to_numpy(), gold_labels, polarities
    )

    posteriors = np.where(
        np.isnan(gold_labels), label_model.posterior(vote_matrix), gold_labels
    )
    posteriors_df = docs.sparkSession.createDataFrame(
        vote_counts.append_column("posterior", [posteriors])
    )
    targets = lookup(votes, broadcast(posteriors_df), ["votes", "target"])
    examples = _sample_examples(
        docs, targets.selectExpr("doc_id", "posterior AS target"), max_examples
    )
    extractor = FeatureExtractor(
        labeling_functions, list(rank_predictive_terms(examples, min_precision=0.6))
    )
    return ToxicityModel(
        extractor, label_model, _train_classifier(examples, extractor, max_examples)
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each `doc_id` with its `score`, the probability that the text is toxic."""
    return map_slices(
        select_texts(docs),
        lambda batch: [batch["doc_id"], model.scores(batch["text"])],
        "doc_id long, score double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows that score below `threshold`. Preserves all columns and does not shuffle."""

    def filter_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return batch.filter(model.scores(batch["text"]) < threshold).columns

    # Spark cannot pass a column to Python if its name contains a dot.
    renamed = docs.toDF(
        *(c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns))
    )
    return map_slices(renamed, filter_batch, renamed.schema).toDF(*docs.columns)


def _sample_examples(docs: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` ids from `targets` by hash, and return their texts and `target`.

    Near-duplicates count as one example. They usually share their minimum shingle hash, so examples
    are bucketed by it. An example is dropped only if it also shares most of its shingles with the
    first example in its bucket.
    """
    sampled = stage(draw(targets, "doc_id", limit), "drawn")
    tokenized = docs.join(broadcast(sampled), "doc_id").withColumn(
        "words", split("text", " ")
    )
    shingles = "transform(words, (word, n) -> xxhash64(word, get(words, n + 1), get(words, n + 2)))"
    sketches = aggregate(
        tokenized.selectExpr(
            "doc_id",
            "target",
            f"{_minhash_sketch(f'array_distinct({shingles})')} AS own",
        ),
        ["own", "own[0] AS least_hash", f"target >= {TOXICITY_THRESHOLD} AS is_toxic"],
        "min(struct(doc_id, target)) AS example",
    )
    sketches = stage(sketches, "sketches", supersedes=sampled)
    bucket_keys = ["least_hash", "is_toxic"]
    representatives = aggregate(
        sketches,
        bucket_keys,
        "min(struct(example, own)).own AS lead",
        "count(*) AS size",
    )
    shared_hashes = f"array_intersect({_minhash_sketch('array_union(own, lead)')}, array_intersect(own, lead))"
    deduplicated = lookup(
        sketches, representatives.filter("size > 1"), bucket_keys
    ).filter(
        f"nvl(own = lead, true) OR 2 * size({shared_hashes}) <= greatest(size(own), size(lead))"
    )
    examples = stage(
        deduplicated.select("example.*").distinct(), "examples", supersedes=sketches
    )
    return docs.join(broadcast(examples), "doc_id")


def _minhash_sketch(hashes: str) -> str:
    return f"slice(sort_array({hashes}), 1, {_SKETCH_SIZE})"


def _compute_votes(docs: DataFrame, labeling_functions: LabelingFunctions) -> DataFrame:
    """Return each `doc_id` with its `votes`, a bitmask with one bit per labeling function."""

    def compute_batch_votes(batch: pa.RecordBatch) -> list:
        votes, _ = labeling_functions.vote(batch["text"], TokenizedTexts(batch["text"]))
        return [batch["doc_id"], votes @ (1 << np.arange(votes.shape[1]))]

    return map_slices(docs, compute_batch_votes, "doc_id long, votes long")


def _train_classifier(
    examples: DataFrame, extractor: FeatureExtractor, limit: int
) -> LinearClassifier:
    def extract_features(batch: pa.RecordBatch) -> list:
        dense, counts = extractor.of(batch["text"])
        dense_rows = to_list_array(
            dense.ravel(), extractor.width * np.arange(len(batch) + 1)
        )
        return [
            batch["doc_id"],
            batch["target"],
            dense_rows,
            *counts_to_arrays(counts, len(batch)),
        ]

    schema = f"doc_id long, target double, dense array<double>, {TERM_COUNTS_SCHEMA}"
    features_df = map_slices(examples, extract_features, schema).distinct()
    rows = features_df.orderBy("doc_id").limit(limit).toArrow()
    dense = pc.list_flatten(rows["dense"]).to_numpy().reshape(-1, extractor.width)
    counts = collect_term_counts(rows)
    targets = rows["target"].to_numpy()
    # Duplicate each example with its vote features masked, or the term weights would learn nothing.
    masked_dense = np.where(np.arange(extractor.width) < _VOTE_FEATURE_OFFSET, dense, 0)
    augmented_counts = TermCounts(
        *map(np.concatenate, zip(counts, counts._replace(text=counts.text + len(rows))))
    )
    # Always add the empty string as a clean example, so that even an empty corpus has one.
    dense = np.vstack([dense, masked_dense, extractor.of(pa.array([""]))[0]])
    targets = np.concatenate([targets, targets, [0]])
    return fit_classifier(dense, augmented_counts, len(extractor.vocabulary), targets)
