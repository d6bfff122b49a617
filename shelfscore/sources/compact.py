"""Write money columns as decimals that fit in 64 bits, which are much faster to copy and sort."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import ArithmeticException
from pyspark.sql import DataFrame

from shelfscore.columns import MONEY_TYPE

COMPACT_MONEY_TYPE = "decimal(18,2)"


def get_metric_parquet_options(df: DataFrame) -> dict[str, object]:
    """Return Parquet write options for a table of amounts and ratios.

    Dictionary encoding is disabled for these high-cardinality columns: it slows the write and
    hides repeated values from zstd.
    """
    metric_cols = (
        column for column, dtype in df.dtypes if dtype in (COMPACT_MONEY_TYPE, "double")
    )
    return {
        "compression": "zstd",
        **{f"parquet.enable.dictionary#{c}": False for c in metric_cols},
    }


def write_with_compact_decimals[T](
    df: DataFrame, write_fn: Callable[[DataFrame], T]
) -> T:
    """Call `write_fn` with money columns downcast, retrying with the original types on overflow.

    Spark only raises on overflow in ANSI mode, so other sessions always write the original types.
    """
    money_cols = [column for column, dtype in df.dtypes if dtype == MONEY_TYPE]
    if money_cols and df.sparkSession.conf.get("spark.sql.ansi.enabled") == "true":
        cast_exprs = {
            c: f"cast({c} AS {COMPACT_MONEY_TYPE}) AS {c}" for c in money_cols
        }
        with suppress(ArithmeticException):
            return write_fn(df.selectExpr(*(cast_exprs.get(c, c) for c in df.columns)))
    return write_fn(df)
