"""Deterministic bounded sampling that is unaffected by partitioning or executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

# Oversample so that the hash prefilter is very unlikely to return fewer rows than requested.
_OVERSAMPLING_MARGIN = 4
_EXTRA_ROWS = 64


def draw(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to `limit` rows from `df`, taking those with the smallest hashes of `key`.

    A plain top-k sends k rows from every partition to a single task, whose input grows with the
    table. Hashes are uniform, so the row count gives a threshold for filtering out most rows first.
    """
    fraction = min((_OVERSAMPLING_MARGIN * limit + _EXTRA_ROWS) / max(df.count(), 1), 1)
    key_hash = xxhash64(key)
    candidates = df.filter(key_hash <= int(fraction * 2**64) - 2**63 - 1)
    return candidates.orderBy(key_hash, *df.columns).limit(limit)
