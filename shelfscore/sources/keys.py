"""Hash-based key uniqueness checks that avoid shuffling the full key values."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from shelfscore.columns import MARKET_COL, MARKET_PERIOD_KEY

# A year has 17 periods, so periods in any three consecutive years map to distinct bits of a long.
_PERIOD_BIT_SQL = """shiftleft(1L, CASE
    WHEN startswith(time_period, 'YTD') THEN 17 * try_cast(substr(time_period, 5, 4) AS int)
    WHEN startswith(time_period, 'Q') THEN 17 * try_cast(substr(time_period, 4, 4) AS int)
                                           + 12 + try_cast(substr(time_period, 2, 1) AS int)
    ELSE 17 * try_cast(substr(time_period, 1, 4) AS int)
         + try_cast(substr(time_period, 6, 2) AS int) END % 64)"""


def may_have_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Return False only if `df` is unique on `key_cols`. Confirm True by comparing full keys."""
    return all(
        _has_excess_rows(df, cols, min_keys_sql)
        for cols, min_keys_sql in _get_uniqueness_checks(key_cols)
    )


def count_by_market_if_unique(
    df: DataFrame, key_cols: Sequence[str]
) -> dict[str, int] | None:
    """Count rows per market while checking uniqueness on `key_cols`, which must include the market.

    Return None if there may be duplicate keys.
    """
    for cols, min_keys_sql in _get_uniqueness_checks(key_cols):
        key_hash = xxhash64(
            lit(0), *(column for column in cols if column != MARKET_COL)
        )
        agg_exprs = expr("count(*) AS size"), expr(f"{min_keys_sql} AS allowed")
        by_market = df.groupBy(MARKET_COL, key_hash).agg(*agg_exprs).groupBy(MARKET_COL)
        market_counts = by_market.agg(F.sum("size"), F.sum("allowed")).collect()
        if all(row_count == min_keys for _, row_count, min_keys in market_counts):
            return {market: row_count for market, row_count, _ in market_counts}
    return None


def _get_uniqueness_checks(
    key_cols: Sequence[str],
) -> Iterator[tuple[Sequence[str], str]]:
    """Yield (columns to hash, SQL lower bound on distinct keys per hash) pairs, cheapest first.

    Different hashes imply different keys. If the key includes a period, aggregating to one row per
    time series is usually enough: a series whose period bitmask has as many set bits as the series
    has rows contains no duplicate periods.
    """
    if set(MARKET_PERIOD_KEY) <= set(key_cols):
        series_cols = [
            column
            for column in key_cols
            if column not in ("time_granularity", "time_period")
        ]
        yield series_cols, f"nvl(bit_count(bit_or({_PERIOD_BIT_SQL})), 1)"
    yield key_cols, "1"


def _has_excess_rows(df: DataFrame, cols: Sequence[str], min_keys_sql: str) -> bool:
    """Return whether the row count for any hash of `cols` exceeds the aggregate `min_keys_sql`."""
    by_hash = df.groupBy(xxhash64(*cols))
    return (
        by_hash.agg(expr(f"count(*) - {min_keys_sql} AS surplus"))
        .filter("surplus > 0")
        .count()
        > 0
    )
