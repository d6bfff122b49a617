"""Access to corpus tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{table_name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the holdout fold. Null ids are never held out."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> 0")
