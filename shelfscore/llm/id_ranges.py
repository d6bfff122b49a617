"""Range-partition a table by id, even when the id distribution is skewed."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    percentile_approx,
    split,
    when,
)

# The boundaries are embedded in the query plan, so their count is capped. Past it, ranges get larger.
MAX_RANGES = 100_000


@dataclass(frozen=True)
class IdRanges:
    """Id ranges with roughly equal row counts, each starting at an id present in the table.

    Unlike with `repartitionByRange`, the boundaries are literals, so a retried task gets the same
    rows, and computing them reads only the id column.
    """

    starts: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, id_col: str, rows_per_range: int) -> IdRanges:
        ids_df = df.select(col(id_col).cast("long").alias("id"))
        num_ranges = min(max(math.ceil(ids_df.count() / rows_per_range), 1), MAX_RANGES)
        fractions = _array_literal(
            [k / num_ranges for k in range(num_ranges)], "double"
        )
        quantiles = percentile_approx("id", fractions, max(10_000, 4 * num_ranges))
        return cls(tuple(sorted(set(ids_df.agg(quantiles).first()[0] or [0]))))

    def number(self, value: Column) -> Column:
        """Return the zero-based range index of the id `value` by binary search. Null maps to 0."""
        starts = _array_literal(self.starts, "long")
        steps = [1 << bit for bit in reversed(range(len(self.starts).bit_length()))]
        return aggregate(
            _array_literal(steps, "int"),
            lit(0),
            lambda idx, step: when(
                get(starts, idx + step) <= value, idx + step
            ).otherwise(idx),
        )

    def opens(self, value: Column) -> Column:
        """Return whether `value` is the first id of its range."""
        return get(_array_literal(self.starts, "long"), self.number(value)) == value


def _array_literal(values: list | tuple, element_type: str) -> Column:
    """Build an array literal from one string, since a JVM call per element would be slow."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
