"""Queries that run each operator with production settings on a full corpus table in `sf_dir`.

Large outputs such as token ids are reported as hashes so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, length, lit

from shelfscore.llm import (
    bpe_codec,
    centroid_clustering,
    embedding_dedup,
    filter_audit,
    html_extraction,
    lm_scoring,
    packing,
    piece_codec,
    secrets,
    simhash,
    toxicity,
)
from shelfscore.llm.corpus import held_out, read_table
from shelfscore.llm.token_store import TokenStore
from shelfscore.llm.vocabularies import SentencePieceVocabulary, get_tokenizer_path
from shelfscore.operators.relational import aggregate
from shelfscore.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024
MIN_COSINE = 0.98
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5
CLUSTERING_PARAMS = {"k": 8, "rounds": 10, "dimensions": 64, "scale": 1024, "seed": 3}

# Failure condition of each audited filter: too short, repetitive, too much uppercase,
# contains symbols, or duplicate.
AUDITED_FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 2L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": filter_audit.IS_DUPLICATE,
}


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    extracted = html_extraction.extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate links, its group, and whether it is kept."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, sf_dir, "embeddings"), MIN_COSINE
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's cluster, distance, cluster and total inertia, and centroid hash."""
    clustering = centroid_clustering.fit_kmeans(
        read_table(spark, sf_dir, "embeddings"), **CLUSTERING_PARAMS
    )
    cluster_stats = clustering.summary().selectExpr(
        "cluster",
        "try_cast(inertia AS bigint) AS cluster_inertia",
        "try_cast(sum(inertia) OVER () AS bigint) AS inertia",
        "sha2(array_join(cast(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    joined = clustering.members.join(broadcast(cluster_stats), "cluster")
    return joined.select(*clustering.members.columns, *cluster_stats.columns[1:])


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per source what each ordering of the five filters removes, with losses by label."""
    docs = read_table(spark, sf_dir, "documents")
    label_aggs = "bool_or(quality = 1) AS is_good", "bool_or(toxic = 1) AS is_toxic"
    labels = aggregate(read_table(spark, sf_dir, "labels"), ["doc_id"], *label_aggs)
    masks = filter_audit.compute_failure_masks(docs, list(AUDITED_FILTERS.values()))
    loss_columns = {"good_lost": "is_good", "toxic_lost": "is_toxic"}
    return filter_audit.audit_filters(
        masks.join(labels, "doc_id", "left"), list(AUDITED_FILTERS), loss_columns
    )


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest `doc_id` in its duplicate group."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per document the counts and hash of base-rule matches, and all secret spans."""

    def format_spans_expr(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = tuple(rule.kind for rule in secrets.BASE_RULES)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return secrets.scan_secrets(docs, secrets.REPORT_RULES).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_expr(f'filter(secrets, s -> s.kind IN {kinds})')}, 256) AS base_sha256",
        f"{format_spans_expr('secrets')} AS spans",
    )


def likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probabilities under models trained with a 10% holdout."""
    docs = read_table(spark, sf_dir, "documents")
    vocabulary = SentencePieceVocabulary.read(get_tokenizer_path(PIECE_MODEL))
    model = lm_scoring.fit(docs.filter(~held_out(LANGUAGE_MODEL_FOLDS)), vocabulary)
    return lm_scoring.score(docs, model).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 20% of the labels held out."""
    docs = read_table(spark, sf_dir, "documents")
    return toxicity.score(docs, fit_toxicity_model(docs, sf_dir)).select(
        "doc_id",
        held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def fit_toxicity_model(docs: DataFrame, sf_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on `docs` using the corpus labels that are not held out."""
    labels = read_table(docs.sparkSession, sf_dir, "labels")
    return toxicity.fit(docs, labels.filter(~held_out(TOXICITY_FOLDS)))


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return piece_codec.round_trip(docs, get_tokenizer_path(PIECE_MODEL)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return bpe_codec.round_trip(docs, get_tokenizer_path(WORD_TOKENIZER)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to a token store and return each one's offset, length and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    store.write(
        read_table(spark, sf_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )
    return store.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = chunk_with_checksums(read_table(spark, sf_dir, "documents"))
    return packing.pack_pieces(chunks.drop("ids"), SEQUENCE_LENGTH)


def chunk_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk `docs` to fit the sequence length, adding a checksum of each `ids`."""
    chunks = packing.tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32", "ids")
