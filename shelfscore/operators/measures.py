"""Declarative metric table definitions: source fact tables, measures and output columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from shelfscore.columns import SCORECARD_KEY


class CentsExpr(str):
    """SQL expression for a column that is computed in cents and published as a monetary amount."""


@dataclass(frozen=True)
class DistinctMeasures:
    """Measures deduplicated by ID within each grouping key, across all rows and months.

    Attributes:
        id: SQL expression for the ID. Rows with a null ID are ignored.
        counts: Maps each distinct count to a predicate that at least one row of an ID must match.
        money: Amounts summed once per ID. All rows of an ID must have the same amount.
    """

    id: str
    counts: Mapping[str, str] = field(default_factory=dict)
    money: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [*self.counts, *self.money]


@dataclass(frozen=True)
class Measures:
    """Aggregations over one fact table, as mappings from measure name to SQL expression.

    Attributes:
        rows: Fact table with `month_start` and the scope's cell columns. Dimensions must be non-null.
        sums: Numeric values to sum. The result is null if there are no non-null values.
        money: Amounts with two decimal places to sum. They are summed as integer cents, which is
            exact and several times faster than high-precision decimals.
        maxima: Numeric values to aggregate with `max`.
        estimates: IDs to count with a sketch-based approximate distinct count.
        distinct: Exact measures over distinct IDs.
        whole_years: Whether year-to-date periods of prior years cover the full year.
        per_sku: Whether the rows are pre-aggregated by `sku` and month. Few SKUs share a cell, so
            aggregation is deferred until the dimensions are dropped. Not supported with `estimates`.
    """

    rows: DataFrame
    sums: Mapping[str, str] = field(default_factory=dict)
    money: Mapping[str, str] = field(default_factory=dict)
    maxima: Mapping[str, str] = field(default_factory=dict)
    estimates: Mapping[str, str] = field(default_factory=dict)
    distinct: Sequence[DistinctMeasures] = ()
    whole_years: bool = False
    per_sku: bool = False

    @property
    def is_empty(self) -> bool:
        return not (
            self.sums or self.money or self.maxima or self.estimates or self.distinct
        )

    @property
    def has_many_ids(self) -> bool:
        """Whether any measure counts high-cardinality IDs. All IDs but `sku` far outnumber the cells."""
        return bool(self.estimates) or any(
            distinct.id != "sku" for distinct in self.distinct
        )

    def keeping(self, names: set[str]) -> Measures:
        """Return a copy containing only the measures in `names`."""

        def prune(measures: Mapping[str, str]) -> dict[str, str]:
            return {name: expr for name, expr in measures.items() if name in names}

        distinct = [
            replace(d, counts=prune(d.counts), money=prune(d.money))
            for d in self.distinct
        ]
        return replace(
            self,
            sums=prune(self.sums),
            money=prune(self.money),
            maxima=prune(self.maxima),
            estimates=prune(self.estimates),
            distinct=[d for d in distinct if d.names],
        )


@dataclass(frozen=True)
class MetricTable:
    """Definition of a metric table, independent of the scope it is computed for.

    Attributes:
        name: Table name.
        measures: Measures of the primary fact table, whose rows determine the output keys.
        columns: Output columns, as SQL expressions over the aggregated measures and period
            labels. Monetary measures are still in cents at this stage.
        extras: Additional fact tables that contribute measures to existing keys but add no keys.
        covers: Optional SQL predicate on the key columns that restricts the output keys.
    """

    name: str
    measures: Measures
    columns: Mapping[str, str]
    extras: Sequence[Measures] = ()
    covers: str | None = None

    @property
    def flag(self) -> str:
        """Name of the boolean column that marks this table's keys in a combined rollup."""
        return f"in_{self.name}"

    def only(self, *columns: str) -> MetricTable:
        """Return a copy with the same keys, pruned to `columns` and the measures they reference.

        Columns that the table does not define are ignored.
        """
        selected = {
            name: expr for name, expr in self.columns.items() if name in columns
        }
        referenced = extract_identifiers(selected.values())
        extras = [
            pruned
            for extra in self.extras
            if not (pruned := extra.keeping(referenced)).is_empty
        ]
        return replace(
            self,
            measures=self.measures.keeping(referenced),
            columns=selected,
            extras=extras,
        )

    def rows_of(self, combined_rollup: DataFrame) -> DataFrame:
        """Select this table's rows and columns from a combined rollup."""
        return combined_rollup.filter(self.flag).selectExpr(
            *SCORECARD_KEY, *self.columns
        )


def extract_identifiers(expressions: Iterable[str]) -> set[str]:
    """Return all word tokens in the SQL expressions, a superset of the columns they reference."""
    return set(re.findall(r"\w+", " ".join(expressions)))


def passthrough_columns(*names: str) -> dict[str, str]:
    """Define measures or columns that pass through the input of the same name."""
    return {name: name for name in names}


def money_columns(*names: str) -> dict[str, str]:
    """Define columns that output the monetary measure of the same name."""
    return {name: CentsExpr(name) for name in names}


def zero_filled_money_columns(*names: str) -> dict[str, str]:
    """Define columns like `money_columns`, but with nulls replaced by 0."""
    return {name: CentsExpr(f"coalesce({name}, 0)") for name in names}
