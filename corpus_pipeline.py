"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its result
is written to Parquet and read back, so losing an executor never recomputes an earlier stage. The
previous stage's output is then deleted, so at most two copies of the corpus are on disk.

Null and empty texts count as duplicates of each other, so the first is kept and packed as just the
end token ID. Deduplication keeps the smallest ID and one copy of a repeated row; rows with a null
ID get no special handling. Very long texts are evaluated in full and only chunked for packing.
Extra columns pass through to the last stage, and an empty corpus produces no chunks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfscore import build_session
from shelfscore.llm import packing, queries, secrets, simhash, toxicity
from shelfscore.llm.corpus import read_table
from shelfscore.sources.scratch import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents flagged by the toxicity classifier."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_HAMMING_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, keeping all documents."""
    return secrets.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their position in a training sequence and their token IDs."""
    packed_df = packing.pack_pieces(
        queries.chunk_with_checksums(docs), queries.SEQUENCE_LENGTH
    )
    return packed_df.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name, supersedes=docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument("--master", help="Spark master, such as 'local[8]'")
    options = parser.parse_args(argv)
    chunks_df = run(build_session(options.master), options.data)
    packing.build_sequences(chunks_df).write.parquet(options.output)


if __name__ == "__main__":
    main()
