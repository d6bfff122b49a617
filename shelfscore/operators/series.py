"""Roll-up series, and strategies for mapping fact rows to the series they contribute to.

A *cell* is one combination of market and dimension values. A *series* is a scorecard key without
its period: a market, an (owner type, level) pair, an owner, and a value of the level. Every cell
belongs to one series per pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfscore.columns import CATEGORY_LEVELS, FRONT_FACING_LEVELS, MARKET_COL
from shelfscore.functions.dates import Calendar
from shelfscore.operators.relational import (
    aggregate,
    lookup,
    estimate_num_partitions,
    union_all,
    unpack_structs,
)
from shelfscore.sources.scratch import release_staged, stage

# Maps each owner type (`division_type`) to the fact column that identifies the owner.
OWNER_COLUMNS = {
    "principal": "principal_supplier_id",
    "division": "supplier_id",
    "brand_owner": "brand_owner_name",
    "brand_name": "brand_name",
}

# The level (`supplier_level`) for an owner's total; the other levels are named after fact columns.
TOTAL_LEVEL = "supplier"
MASTER_LEVELS = (TOTAL_LEVEL, "brand_name", *CATEGORY_LEVELS)
ALL_LEVELS = (*MASTER_LEVELS, *FRONT_FACING_LEVELS)

# Skew threshold: an owner, group or cell with more fact rows than this is split across tasks.
SHARD_ROWS = 50_000

# Target input fact rows (each explodes into dozens of IDs) and output keys per task.
FACT_ROWS_PER_TASK = 150_000
KEYS_PER_TASK = 400_000

# Maximum values (keys x columns) per task, so that wide rows can still be sorted in memory.
VALUES_PER_TASK = 10_000_000

# Maximum IDs to count per task, measured before the IDs are replicated to their groups.
IDS_PER_TASK = 250_000


@dataclass(frozen=True)
class Scope:
    """The keys to compute. A narrower scope produces a subset of the rows at lower cost."""

    calendar: Calendar
    owners: tuple[str, ...] = tuple(OWNER_COLUMNS)
    levels: tuple[str, ...] = ALL_LEVELS
    split_by: tuple[str, ...] = ()

    @property
    def pairs(self) -> list[tuple[str, str]]:
        """The (owner type, level) pairs. A brand's total is its row at level 'brand_name'."""
        all_pairs = [(owner, level) for owner in self.owners for level in self.levels]
        return [pair for pair in all_pairs if pair != ("brand_name", TOTAL_LEVEL)]

    @property
    def dimensions(self) -> list[str]:
        """The fact columns that provide the owner and level values."""
        owner_cols = [OWNER_COLUMNS[owner] for owner, _ in self.pairs]
        return list(
            dict.fromkeys(
                [*owner_cols, *(level for level in self.levels if level != TOTAL_LEVEL)]
            )
        )

    @property
    def cell(self) -> list[str]:
        """The columns that identify a cell."""
        return [MARKET_COL, *self.split_by, *self.dimensions]

    @property
    def series(self) -> list[str]:
        """The columns that identify a series. `entity_key` is null for an owner's total."""
        return [MARKET_COL, *self.split_by, "pair", "brand_sup", "entity_key"]


class IndependentSeries:
    """Aggregates each series independently. Needs no precomputation, so it suits small workloads.

    Attributes:
        lot: The columns that identify a row's cell after `gather`.
        group: The columns that identify a series.
        shard: The grouping columns for aggregating IDs after `spread`.
        names: The columns in the output of `total` that `name` requires.
        market: The SQL expression for the market of a row returned by `total`.
    """

    market = MARKET_COL

    def __init__(self, scope: Scope) -> None:
        self.scope = scope
        self.lot = scope.cell
        self.group = self.shard = self.names = scope.series

    def gather(self, rows: DataFrame, ids: Sequence[str]) -> DataFrame:
        return rows

    def thin(
        self, ids: DataFrame, keys: Sequence[str], agg_exprs: Sequence[str]
    ) -> DataFrame:
        return ids

    def spread(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per series that its cell belongs to."""
        pairs = self.scope.pairs
        owners_sql = ", ".join(OWNER_COLUMNS[owner] for owner, _ in pairs)
        levels_sql = ", ".join(
            "NULL" if level == TOTAL_LEVEL else level for _, level in pairs
        )
        return rows.selectExpr(
            "*", f"explode(sequence(0, {len(pairs) - 1})) AS pair"
        ).selectExpr(
            "*",
            f"elt(pair + 1, {owners_sql}) AS brand_sup",
            f"elt(pair + 1, {levels_sql}) AS entity_key",
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        return rows

    def total(
        self,
        monthly_totals: DataFrame,
        agg_exprs: Sequence[str],
        ids: Sequence[str],
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate `monthly_totals` with `agg_exprs` and sum `counts`, per series and `period`."""
        rows = self.spread(monthly_totals)
        if counts is not None:
            rows = union_all([rows, counts])
            agg_exprs = [*agg_exprs, *_sum_exprs(counts, self.group)]
        period_rows = rows.selectExpr("*", "posexplode(periods) AS (place, period)")
        return aggregate(period_rows, [*self.group, "period"], *agg_exprs)

    def name(self, totals: DataFrame) -> DataFrame:
        return totals


class DeduplicatedSeries:
    """Deduplicates series with identical cells and aggregates them once, under a numeric group ID.

    Most series have duplicates, such as a supplier that is its own principal or a brand with only
    one category. Duplicates form one group (Lakshmanan, Pei and Han, "Quotient Cube", VLDB 2002).
    They are detected by a digest of their cells and verified by count: a group must have no more
    cells than each of its series. This costs a pass over the cells. In return, rows are replicated
    far fewer than 27 times, and each copy carries one numeric ID instead of three names.

    Cells also have a numeric key: a hash of their dimension values, checked for collisions. It is
    computed without a join, so rows are projected and pre-aggregated per cell before they are
    joined to the groups.

    An owner's groups share a partition key, `home`. A row is shuffled once per partition key, and
    exploded to its groups and periods only in the task that aggregates them. To limit skew, each
    group of a large owner gets its own partition key and a large group is salted into `shards`, so
    task size does not depend on owner size. Rows fan out after each shuffle, so partition counts
    are based on row counts rather than bytes.
    """

    lot = ("cell_key", "lot")
    group = ("home", "group_id")
    shard = (*group, "shard")
    names = ("names",)
    market = f"names[0].{MARKET_COL}"

    def __init__(
        self,
        scope: Scope,
        rows: DataFrame,
        fact_rows: str = "1",
        num_columns: int = 1,
        ids: str = "0",
    ) -> None:
        """Build the cell-to-group mapping. `rows` must contain every cell that will be looked up.

        `fact_rows` is the number of fact rows that each row represents, `num_columns` the number
        of output columns per key, and `ids` the number of IDs to count per fact row.
        """
        self.scope = scope
        spark = rows.sparkSession
        size_exprs = (
            f"sum({fact_rows}) AS cell_rows",
            f"sum({fact_rows} * {ids}) AS id_count",
        )
        cell_sizes = aggregate(rows, scope.cell, *size_exprs)
        cells = stage(
            cell_sizes.selectExpr("*", "monotonically_increasing_id() AS cell_id"),
            "cells",
        )
        cell_count, row_count, id_count = cells.selectExpr(
            "count(*)", "nvl(sum(cell_rows), 0)", "nvl(sum(id_count), 0)"
        ).first()
        num_partitions = estimate_num_partitions(
            spark, cell_count * len(scope.pairs), KEYS_PER_TASK
        )
        # Adjacent cells share most series, so range partitioning helps map-side aggregation.
        cell_series = IndependentSeries(scope).spread(
            cells.repartitionByRange(num_partitions, *scope.cell)
        )
        for seed in count():
            self._series = stage(
                _assign_series_partitions(scope, cell_series, seed), "series"
            )
            cell_groups = lookup(cell_series, self._series, scope.series)
            self._cell_key = f"{_hash_of(scope.cell, seed)} AS cell_key"
            self._homes = stage(
                _map_cells_to_partitions(
                    cell_groups, self.locate(cells), num_partitions
                ),
                "homes",
            )
            series_count, expected_memberships = self._series.selectExpr(
                "count(*)", "sum(group_cells)"
            ).first()
            has_key_collision, self._has_shards, actual_memberships = (
                self._homes.selectExpr(
                    "count(DISTINCT cell_key) < count(*)",
                    "max(array_max(homes.shards)) > 1",
                    "sum(size(flatten(homes.group_ids)))",
                ).first()
            )
            if not has_key_collision and actual_memberships == expected_memberships:
                break
            release_staged(self._homes, self._series)
        release_staged(cells)
        key_count = series_count * len(scope.calendar.periods)
        keys_per_task = min(KEYS_PER_TASK, VALUES_PER_TASK // num_columns)
        id_tasks = estimate_num_partitions(spark, id_count, IDS_PER_TASK)
        self._row_tasks = max(
            estimate_num_partitions(spark, row_count, FACT_ROWS_PER_TASK), id_tasks
        )
        self._key_tasks = max(
            estimate_num_partitions(spark, key_count, keys_per_task), self._row_tasks
        )
        # Fewer map tasks write larger shuffle blocks of monthly totals, which compress better.
        num_cores = spark.sparkContext.defaultParallelism
        self._month_tasks = max(min(self._key_tasks, num_cores), self._row_tasks)

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add the `cell_key` column to each row."""
        return rows.selectExpr("*", self._cell_key)

    def gather(self, rows: DataFrame, ids: Sequence[str]) -> DataFrame:
        """Repartition rows by cell, salting large cells into buckets (`lot`) by a hash of `ids`."""
        return self._in_lots(rows, ids).repartition(self._row_tasks, *self.lot)

    def _in_lots(self, rows: DataFrame, ids: Sequence[str]) -> DataFrame:
        skewed_cells = broadcast(
            self._homes.filter("lots > 1").selectExpr("cell_key", "lots")
        )
        salt_expr = f"pmod(xxhash64({', '.join(ids)}), nvl(lots, 1)) AS lot"
        return (
            self.locate(rows)
            .join(skewed_cells, "cell_key", "left")
            .selectExpr("*", salt_expr)
        )

    def _per_home(self, salted_rows: DataFrame) -> DataFrame:
        partition_map = self._homes.selectExpr(
            "cell_key", "explode(sequence(0, lots - 1)) AS lot", "homes"
        )
        joined = salted_rows.join(partition_map.hint("shuffle_hash"), list(self.lot))
        return joined.selectExpr("* EXCEPT (cell_key, lot, homes)", "inline(homes)")

    def thin(
        self, ids: DataFrame, keys: Sequence[str], agg_exprs: Sequence[str]
    ) -> DataFrame:
        """Pre-aggregate by cell, salt bucket and `keys`. This needs no shuffle after `gather`."""
        return aggregate(ids, [*self.lot, *keys], *agg_exprs)

    def spread(self, ids: DataFrame) -> DataFrame:
        """Explode each row from `gather` into one row per group of its cell, sharded by `id`."""
        return (
            self._per_home(ids)
            .selectExpr("* EXCEPT (shards)", "pmod(xxhash64(id), shards) AS shard")
            .repartition(self._row_tasks, "home", "shard")
            .selectExpr("* EXCEPT (group_ids)", "explode(group_ids) AS group_id")
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Co-locate each group's rows, using enough partitions to output one row per period."""
        return rows.repartition(self._key_tasks, "home")

    def total(
        self,
        monthly_totals: DataFrame,
        agg_exprs: Sequence[str],
        ids: Sequence[str],
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate to one row per group and `period`, with the group's series keys in `names`.

        Args:
            monthly_totals: Totals per cell and month, with the `periods` that each contributes to.
                The totals may be packed in structs.
            agg_exprs: The SQL aggregate expressions that combine these totals.
            ids: The columns used to salt the totals of a large cell.
            counts: Additional values to sum: per group, arrays aligned with its `periods`.
        """
        salted_rows = self._in_lots(monthly_totals, ids).repartition(
            self._month_tasks, *self.lot
        )
        cell_totals = self._per_home(
            self.thin(unpack_structs(salted_rows), ["periods"], agg_exprs)
        )
        parts = [cell_totals]
        if self._has_shards:
            skewed_totals = aggregate(
                cell_totals.filter("shards > 1"),
                ["home", "group_ids", "periods"],
                *agg_exprs,
            )
            parts = [cell_totals.filter("shards = 1"), skewed_totals]
        group_ids_expr = "array(group_id) AS group_ids"
        if counts is not None:
            parts.append(counts.selectExpr("* EXCEPT (group_id)", group_ids_expr))
            agg_exprs = [*agg_exprs, *_sum_exprs(counts, self.group)]
        # Union each group's series keys (at most one per pair) in as a separate row. Joining on
        # the group would shuffle the totals again.
        series_keys_expr = (
            f"collect_list(struct({', '.join(self.scope.series)})) AS own_names"
        )
        series_keys = aggregate(self.deal(self._series), self.group, series_keys_expr)
        parts.append(series_keys.selectExpr("home", group_ids_expr, "own_names"))
        rows = (
            self.deal(union_all(parts))
            .selectExpr("* EXCEPT (group_ids)", "explode_outer(group_ids) AS group_id")
            .selectExpr(
                "* EXCEPT (periods)", "posexplode_outer(periods) AS (place, period)"
            )
        )
        return (
            aggregate(rows, [*self.group, "period", "own_names"], *agg_exprs)
            .selectExpr(
                "*",
                "first(own_names, true) OVER (PARTITION BY group_id, home) AS names",
            )
            .filter("period IS NOT NULL")
            .drop("own_names")
        )

    def name(self, totals: DataFrame) -> DataFrame:
        """Explode each group's totals into one row per series in the group."""
        return totals.selectExpr("* EXCEPT (names)", "inline(names)")


def _assign_series_partitions(
    scope: Scope, cell_series: DataFrame, seed: int
) -> DataFrame:
    """Assign each series a `group_id`, with the group's partition key (`home`) and shard count.

    One series per group also holds the group's cell count in `group_cells`.
    """
    series = aggregate(
        cell_series,
        scope.series,
        f"bit_xor({_hash_of(['cell_id'], seed)}) AS digest",
        "count(*) AS cells",
        "min(cell_id) AS first_cell",
        "sum(cell_rows) AS size",
    )
    # The owner window holds one row per level value, and the duplicates window one per pair.
    owner_window = f"OVER (PARTITION BY brand_sup, pair, {', '.join((MARKET_COL, *scope.split_by))})"
    owner_expr = f"struct(sum(size) {owner_window} AS size, min(first_cell) {owner_window} AS home) AS owner"
    duplicates_window = "OVER (PARTITION BY first_cell, cells, digest)"
    num_pairs = len(scope.pairs)
    grouped_series = series.selectExpr("*", owner_expr).selectExpr(
        "*",
        f"max(if(owner.size <= {SHARD_ROWS}, owner, NULL)) {duplicates_window} AS host",
        f"first_cell * {num_pairs} + min(pair) {duplicates_window} AS group_id",
    )
    return grouped_series.selectExpr(
        *scope.series,
        "group_id",
        f"if(group_id % {num_pairs} = pair, cells, 0) AS group_cells",
        "nvl(host.home, -1 - group_id) AS home",
        f"ceil(size / {SHARD_ROWS}) AS shards",
    )


def _map_cells_to_partitions(
    cell_groups: DataFrame, cells: DataFrame, num_partitions: int
) -> DataFrame:
    """Map each `cell_key` to its salt bucket count (`lots`) and groups by partition key (`homes`)."""
    # A cell belongs to at most one group per pair, which bounds the collected arrays.
    repartitioned = cell_groups.repartition(num_partitions, "cell_id")
    groups = aggregate(
        repartitioned,
        ["cell_id", "home", "shards"],
        "collect_set(group_id) AS group_ids",
    )
    partition_map = aggregate(
        groups, ["cell_id"], "collect_list(struct(home, shards, group_ids)) AS homes"
    )
    bucket_counts = cells.selectExpr(
        "cell_id", "cell_key", f"ceil(cell_rows / {SHARD_ROWS}) AS lots"
    )
    return partition_map.join(bucket_counts.hint("shuffle_hash"), "cell_id").drop(
        "cell_id"
    )


def _sum_exprs(counts: DataFrame, group: Sequence[str]) -> list[str]:
    return [
        f"sum({c}[place]) AS {c}"
        for c in counts.columns
        if c not in (*group, "periods")
    ]


def _hash_of(columns: Sequence[str], seed: int) -> str:
    """Build a hash expression for `columns`, including null flags since Spark's hash skips nulls."""
    return f"xxhash64({seed}, {', '.join(f'{column}, {column} IS NULL' for column in columns)})"
