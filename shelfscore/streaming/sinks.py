"""Idempotent micro-batch sinks that handle duplicate, future-dated and late records exactly once.

A duplicate order can arrive at any time, so no watermark could expire streaming deduplication
state, and that state would grow with every order. These sinks deduplicate against a partitioned
table instead. Each batch reads only the keys in the partitions it touches. Replaying a batch is
idempotent, so writes do not need to be coordinated with the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from shelfscore.operators.relational import lookup, union_all
from shelfscore.sources.tables import StoredTable

# Each batch adds a folder to the partitions it touches. Partitions above this limit are compacted.
MAX_FOLDERS = 16

# A batch with more distinct hashes would touch most pages anyway, so it scans the partitions instead.
MAX_LOOKUP_KEYS = 2000

# For longer IN lists, only the min and max values are pushed down to Parquet's page index.
_MAX_IN_PUSHDOWN_VALUES = 10


@dataclass(frozen=True)
class DeduplicatedTable:
    """A table that deduplicates appends on the `identity` key. Each key must map to one partition.

    `contributions` converts its rows into increments for running totals. If partitions keep growing,
    sort the table by a column holding a hash of the key. A small batch then reads only the pages
    that may contain its hashes, regardless of partition size.
    """

    table: StoredTable
    identity: Sequence[str]
    contributions: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def append_unseen(self, rows: DataFrame, arrivals: DataFrame | None = None) -> None:
        """Append the `rows` with new keys. `arrivals` is an optional cheaper source of keys and partitions."""
        self.table.append(self.unseen(rows, arrivals))

    def unseen(self, rows: DataFrame, arrivals: DataFrame | None = None) -> DataFrame:
        """Return the `rows` whose key is not in the table yet."""
        if not self.table.version():
            return rows
        arrivals = rows if arrivals is None else arrivals
        key_cols = self.identity
        batch_keys_df = arrivals.selectExpr(*key_cols).distinct()
        duplicate_keys_df = lookup(
            self.candidates(arrivals), batch_keys_df, key_cols, "left_semi"
        )
        return lookup(rows, duplicate_keys_df.distinct(), key_cols, "left_anti")

    def candidates(self, arrivals: DataFrame) -> DataFrame:
        """Return a superset of the stored keys that also appear in `arrivals`."""
        existing_df = self.table.read(
            _get_partition_values(arrivals, self.table).__contains__
        )
        for column in self.table.sort_by[:1]:
            hashes = sorted(
                h
                for (h,) in arrivals.select(column).distinct().take(MAX_LOOKUP_KEYS + 1)
            )
            if 0 < len(hashes) <= MAX_LOOKUP_KEYS:
                existing_df = existing_df.filter(
                    _build_membership_predicate(column, hashes)
                )
        return existing_df.selectExpr(*self.identity)

    def tidy(self) -> None:
        """Compact the table to bound the number of folders per partition."""
        self.table.compact(MAX_FOLDERS)


@dataclass(frozen=True)
class RunningTotals:
    """Incrementally maintained aggregates over deduplicated tables, partitioned by period.

    The source tables are written first, and the totals record which source versions they include.
    If the job fails between the two writes, the next batch applies the missing increments.

    Attributes:
        totals: The aggregate table to maintain.
        ledgers: The source tables to aggregate.
        add_up: Aggregates the union of the increments and existing totals into new totals.
    """

    totals: StoredTable
    ledgers: Sequence[DeduplicatedTable]
    add_up: Callable[[DataFrame], DataFrame]

    def catch_up(self) -> None:
        """Merge new source rows into the totals, rewriting only the affected partitions."""
        sources = {
            f"ledger {index}": source for index, source in enumerate(self.ledgers)
        }
        processed_versions = self.totals.marks()
        df = union_all(
            source.contributions(
                source.table.read(added_after=int(processed_versions.get(mark, 0)))
            )
            for mark, source in sources.items()
        )
        affected_partitions = set()
        if processed_versions:
            affected_partitions = _get_partition_values(df, self.totals)
            df = union_all([df, self.totals.read(affected_partitions.__contains__)])
        latest_versions = {
            mark: str(source.table.version()) for mark, source in sources.items()
        }
        self.totals.replace_partitions(
            self.add_up(df), affected_partitions.__contains__, latest_versions
        )
        for source in self.ledgers:
            source.tidy()


@dataclass(frozen=True)
class FutureOrderBuffer:
    """Forwards orders to `process`, buffering those dated after `today` until they are due."""

    table: StoredTable
    today: date
    process: Callable[[DataFrame], None]

    def receive(self, orders_df: DataFrame) -> None:
        future_df = orders_df.filter(f"order_date > DATE'{self.today}'")
        if not future_df.isEmpty():
            self.table.append(future_df)
            self.table.compact(MAX_FOLDERS)
        self.process(orders_df.filter(f"order_date <= DATE'{self.today}'"))

    def admit_due(self) -> None:
        """Process and drop the buffered orders that are due. A failure midway only replays them."""
        if due_dates := {
            day for day in self.table.partitions() if day <= self.today.isoformat()
        }:
            self.process(self.table.read(due_dates.__contains__))
            self.table.drop_partitions(due_dates.__contains__)


def _get_partition_values(rows: DataFrame, table: StoredTable) -> set[str]:
    """Collect the distinct partition values of `rows`. The result is small: one per calendar period."""
    (column,) = table.partition_by
    return {
        value for (value,) in rows.selectExpr(f"string({column})").distinct().collect()
    }


def _build_membership_predicate(column: str, sorted_values: Sequence[int]) -> str:
    """Build an IN predicate as a binary search tree, for page skipping and cheap per-row evaluation."""
    if len(sorted_values) <= _MAX_IN_PUSHDOWN_VALUES:
        return f"{column} IN ({', '.join(f'{value}L' for value in sorted_values)})"
    mid = len(sorted_values) // 2
    lower, upper = (
        _build_membership_predicate(column, part)
        for part in (sorted_values[:mid], sorted_values[mid:])
    )
    pivot = f"{sorted_values[mid]}L"
    return f"({column} < {pivot} AND {lower} OR {column} >= {pivot} AND {upper})"
