"""Readers for the raw tables, each stored as a Parquet file or folder named `<table>.parquet`.

Spark cannot push `timestamp_ntz` filters down to Parquet. The two tables that jobs filter on such
a column are therefore best partitioned by its date, e.g. `order_date=2026-04-20`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfscore.columns import MARKET_COL
from shelfscore.functions.dates import DateRange
from shelfscore.functions.text import quoted
from shelfscore.session import memoize, run_concurrently
from shelfscore.sources.folders import Folder
from shelfscore.sources.schemas import SCHEMAS
from shelfscore.sources.scratch import create_scratch_folder

# Each table's optional date partition column, and the timestamp column it must be derived from.
DAY_PARTITION_COLUMNS = {
    "customer_orders": ("order_date", "order_created_date_lt"),
    "purchase_orders": ("fulfilled_date", "fulfilled_localtime_at"),
}


class SchemaMismatchError(ValueError):
    """Raised when an expected field is missing from a table or has the wrong type."""


def build_market_predicate(pattern: str | None) -> str:
    """Build a SQL predicate selecting markets whose id contains a match of `pattern`."""
    return "true" if pattern is None else f"{MARKET_COL} RLIKE {quoted(pattern)}"


def matcher(spark: SparkSession, pattern: str | None) -> Callable[[str], bool]:
    """Return a predicate that searches for `pattern` with Java regex, as Spark does. None matches all."""
    if pattern is None:
        return lambda text: True
    regex = getattr(spark._jvm, "java.util.regex.Pattern").compile(pattern)
    return cache(lambda text: regex.matcher(text).find())


class RawTables:
    """Reads the raw tables in `data_dir` with their declared schemas, for the selected markets.

    A DataFrame stored in `given` under a table's name overrides that table for batch reads.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, market_pattern: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self.market_pattern = market_pattern
        self.given: dict[str, DataFrame] = {}
        self._is_selected = matcher(spark, market_pattern)
        self._copies: dict[str, tuple[DateRange, str]] = {}
        self._markets = memoize(
            lambda: self.read("warehouses").select(MARKET_COL).distinct().collect()
        )

    def read(self, table: str, days: DateRange | None = None) -> DataFrame:
        """Read `table` for the selected markets, pruning any date partitions outside `days`."""
        return self.selected(self.read_all(table, days))

    def read_all(self, table: str, days: DateRange | None = None) -> DataFrame:
        """Like `read`, but without the market filter, for tables shared across markets."""
        if table in self.given:
            return self.given[table]
        copied_range, path = self._copies.get(table, (None, None))
        if not (days and copied_range and copied_range.covers(days)):
            path = self._path(table)
        df = self.spark.read.schema(SCHEMAS[table]).parquet(path)
        partition_col, _ = DAY_PARTITION_COLUMNS.get(table, (None, None))
        if partition_col is None or partition_col not in df.columns:
            return df
        return (df if days is None else df.filter(days.holds(partition_col))).drop(
            partition_col
        )

    def prepare_windows(self, table: str, days: DateRange) -> None:
        """Stage a date-partitioned copy of `days` for pruning, unless the source is date-partitioned."""
        partition_col, timestamp_col = DAY_PARTITION_COLUMNS[table]
        if not Folder(self.spark, self._path(table)).has_any(f"{partition_col}=*"):
            path = f"{create_scratch_folder(self.spark, table)}/rows"
            df = self.read(table).filter(days.holds(timestamp_col))
            rebalanced_df = df.selectExpr(
                "*", f"date({timestamp_col}) AS {partition_col}"
            ).hint("rebalance", partition_col)
            rebalanced_df.write.parquet(path, partitionBy=partition_col)
            self._copies[table] = days, path

    def markets(self) -> list[str]:
        """Return the sorted ids of the selected markets that have at least one warehouse."""
        return sorted(market for (market,) in self._markets())

    def selects(self, market: str) -> bool:
        """Return whether `market` matches the market filter."""
        return self._is_selected(market)

    def selected(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the selected markets."""
        return (
            df
            if self.market_pattern is None
            else df.filter(build_market_predicate(self.market_pattern))
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read `table` as a file stream, filtered to the selected markets."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        # By default, the file source ignores files more than a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob; a glob also matches a single file.
        recursive_reader = reader.option("recursiveFileLookup", True)
        return self.selected(
            recursive_reader.parquet(f"{self.folder}/{{{table}}}.parquet")
        )

    def check(self, tables: Iterable[str] = tuple(SCHEMAS)) -> None:
        """Raise SchemaMismatchError if any declared field is missing or has the wrong type.

        Spark reads a missing Parquet field as null, so without this check a renamed column would
        silently produce incorrect results.
        """
        results = run_concurrently(
            self.spark, *(partial(self._mismatches, table) for table in tables)
        )
        errors = [error for table_errors in results for error in table_errors]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _mismatches(self, table: str) -> list[str]:
        actual_schema = self.spark.read.parquet(self._path(table)).schema
        return list(
            _diff_schemas(table, StructType.fromDDL(SCHEMAS[table]), actual_schema)
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def _diff_schemas(path: str, expected: DataType, actual: DataType) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}"
            if field.name in actual.names:
                yield from _diff_schemas(
                    field_path, field.dataType, actual[field.name].dataType
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _diff_schemas(path, expected.elementType, actual.elementType)
    elif expected != actual:
        yield f"{path} is {actual.simpleString()}, expected {expected.simpleString()}"
