"""Generic DataFrame operations that tolerate data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from shelfscore.functions.numbers import money

# A narrow table of up to this many rows takes some tens of megabytes on each executor.
MAX_BROADCAST_ROWS = 500_000

# Name prefix of the struct columns created by `pack_struct`.
_STRUCT_PREFIX = "_pack_"


def aggregate(rows: DataFrame, keys: Iterable[str], *measures: str) -> DataFrame:
    """Group by the SQL expressions `keys` and compute the SQL expressions `measures`."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, measures))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    dfs_with_dtypes = [(df, dict(df.dtypes)) for df in dfs]
    all_dtypes = {
        column: dtype
        for _, dtypes in dfs_with_dtypes
        for column, dtype in dtypes.items()
    }
    # Aligning each schema once keeps the plan flat; `unionByName` would pad every intermediate union.
    aligned_dfs = (
        df.selectExpr(
            *(
                c if c in dtypes else f"cast(NULL AS {all_dtypes[c]}) AS {c}"
                for c in all_dtypes
            )
        )
        for df, dtypes in dfs_with_dtypes
    )
    return reduce(DataFrame.union, aligned_dfs)


def pack_struct(columns: Iterable[str], index: int = 0) -> str:
    """Return SQL that packs `columns` into a struct, which Spark copies whole, not field by field."""
    return f"struct({', '.join(columns)}) AS {_STRUCT_PREFIX}{index}"


def unpack_structs(rows: DataFrame) -> DataFrame:
    """Flatten every struct created by `pack_struct`, preserving column order."""
    return rows.selectExpr(
        *(f"{c}.*" if c.startswith(_STRUCT_PREFIX) else c for c in rows.columns)
    )


def widen_money(rows: DataFrame, but: str | None = None) -> DataFrame:
    """Cast all decimal columns, except those of type `but`, to the published money type.

    That type does not fit in a machine word and is slow to process, so the cast is applied last.
    """
    money_cols = {
        c for c, dtype in rows.dtypes if dtype.startswith("decimal") and dtype != but
    }
    return rows.selectExpr(
        *(f"{money(c)} AS {c}" if c in money_cols else c for c in rows.columns)
    )


def estimate_num_partitions(spark: SparkSession, row_count: int, per_task: int) -> int:
    """Return a partition count targeting `per_task` rows each, or down to a quarter to use all cores."""
    min_partitions = row_count / per_task
    return max(
        1,
        ceil(min_partitions),
        min(spark.sparkContext.defaultParallelism, int(4 * min_partitions)),
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a narrow `table` has few enough rows to broadcast."""
    return table.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count the rows of a narrow `table` and add a broadcast hint if it is small enough.

    Without the hint, Spark shuffles the other side of a join before detecting that this one is small.
    """
    return broadcast(table) if is_broadcastable(table) else table


def get_first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row of each group according to the SQL ordering `order_by`.

    Spark applies the row number limit within each input partition before the shuffle, so a skewed
    group sends only one row per partition to its final task.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        rows.selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `table` to `rows` on the join keys `on`, using null-safe equality.

    There is no broadcast hint: Spark broadcasts a table that it has measured to be small, and
    otherwise shuffles and splits skewed partitions. It can split them only if the join does not
    share its shuffle with an upstream or downstream aggregation. Null-safe equality guarantees
    this, because such a join partitions by its own derived keys.
    """
    key_aliases = {column: f"_{column}" for column in on}
    condition = expr(
        " AND ".join(f"{column} <=> {alias}" for column, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_without_broadcast(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run `lookup` as a sort-merge join, for large tables such as one row per SKU and warehouse.

    Low-cardinality values compress so well that Spark can mistake millions of rows for a small
    table and broadcast it, leaving every task to hold all of it in memory.
    """
    return lookup(rows, table.hint("merge"), on)
