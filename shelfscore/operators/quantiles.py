"""Compute exact ranks and percentiles within groups of any size.

Spark's built-in `percentile` and `percent_rank` shuffle all values of a group into one task. This
module does so only after checking that every group is small. Otherwise it splits values into narrow
range buckets: a value's rank is the row count of all lower buckets plus its rank within its bucket,
so each sort covers only the distinct values of one bucket. Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfscore.operators.relational import aggregate, lookup

# Maximum row count for a group to be sorted in a single task.
SMALL_GROUP = 100_000

# Log-scale buckets are 0.1% wide for any magnitude above 1e-12, so no data sampling is needed.
_BUCKET_EXPR = "floor(signum(value) * log1p(abs(cast(value AS double)) * 1e12) * 1000)"


def rank_distinct_values(values: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rank each distinct non-null `value` within its group.

    Returns the group columns, `value`, and the counts of rows in the group that are equal to it
    (`ties`), less than it (`below`) and non-null (`total`).
    """
    rank_fn = (
        _rank_with_buckets if _has_large_group(values, group) else _rank_with_window
    )
    return rank_fn(values, group)


def compute_percentiles(
    rows: DataFrame,
    group: Sequence[str],
    columns: Sequence[str],
    percents: Sequence[int],
    interpolated: bool = True,
) -> DataFrame:
    """Compute exact percentiles of `columns` per group, ignoring nulls.

    Returns one row per group with non-null values, and one column per input column and percent,
    e.g. `margin_p25`. If `interpolated`, the percentile is linearly interpolated between the two
    adjacent values. Otherwise it is the smallest value with at least that percentage of rows at or
    below it (nearest rank).
    """
    stack_args = ", ".join(
        f"{i}, cast({column} AS double)" for i, column in enumerate(columns)
    )
    unpivoted = rows.selectExpr(
        *group, f"stack({len(columns)}, {stack_args}) AS (column_no, value)"
    )
    percentile_fn = (
        _continuous_percentile_expr if interpolated else _discrete_percentile_expr
    )
    rank_fn = _rank_with_buckets if _has_large_group(rows, group) else _rank_with_window
    return aggregate(
        rank_fn(unpivoted, [*group, "column_no"]),
        group,
        *(
            f"{percentile_fn(f'column_no = {i}', percent)} AS {column}_p{percent}"
            for i, column in enumerate(columns)
            for percent in percents
        ),
    )


def _has_large_group(rows: DataFrame, group: Sequence[str]) -> bool:
    return (
        not aggregate(rows, group, "count(*) AS size")
        .filter(f"size > {SMALL_GROUP}")
        .isEmpty()
    )


def _rank_with_window(values: DataFrame, group: Sequence[str]) -> DataFrame:
    partition_keys = ", ".join(group)
    non_null = values.filter("value IS NOT NULL").repartition(*group)
    return aggregate(non_null, [*group, "value"], "count(*) AS ties").selectExpr(
        "*",
        f"sum(ties) OVER (PARTITION BY {partition_keys} ORDER BY value) - ties AS below",
        f"""sum(ties) OVER (PARTITION BY {partition_keys} ORDER BY value
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total""",
    )


def _rank_with_buckets(values: DataFrame, group: Sequence[str]) -> DataFrame:
    partition_keys = ", ".join(group)
    value_counts = aggregate(
        values.filter("value IS NOT NULL"), [*group, "value"], "count(*) AS ties"
    )
    bucketed = value_counts.selectExpr("*", f"{_BUCKET_EXPR} AS band")
    bucket_offsets = aggregate(
        bucketed, [*group, "band"], "sum(ties) AS size"
    ).selectExpr(
        *group,
        "band",
        f"sum(size) OVER (PARTITION BY {partition_keys} ORDER BY band) - size AS in_lower_bands",
        f"sum(size) OVER (PARTITION BY {partition_keys}) AS total",
    )
    rank_in_bucket = (
        f"sum(ties) OVER (PARTITION BY {partition_keys}, band ORDER BY value) - ties"
    )
    return lookup(bucketed, bucket_offsets, [*group, "band"], "inner").selectExpr(
        *group, "value", "ties", f"in_lower_bands + {rank_in_bucket} AS below", "total"
    )


def _discrete_percentile_expr(of_column: str, percent: int) -> str:
    return f"min(value) FILTER (WHERE {of_column} AND 100 * (below + ties) >= {percent} * total)"


def _continuous_percentile_expr(of_column: str, percent: int) -> str:
    position = f"{percent} * (total - 1)"
    lower = f"max(value) FILTER (WHERE {of_column} AND 100 * below <= {position})"
    upper = f"min(value) FILTER (WHERE {of_column} AND 100 * (below + ties - 1) >= {position})"
    fraction = f"max({position} % 100) FILTER (WHERE {of_column}) / 100"
    return f"{lower} + ({upper} - {lower}) * ({fraction})"
