"""Grid search for the cut-offs that bring each month's segment shares closest to their targets.

Cut-offs are integers, so each supplier can be bucketed by the highest importance and productivity
cut-offs that it passes. Each month's suppliers are counted into a 102 x 102 histogram, and
cumulative sums along both axes give the four segment sizes for all 10,201 cut-off pairs at once.
After the initial aggregation, the data size is independent of the number of suppliers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfscore.functions.numbers import safe_divide
from shelfscore.operators.analysis import DRIFT_TOLERANCE, SEGMENT_TARGETS
from shelfscore.operators.relational import (
    aggregate,
    get_first_per_group,
    lookup,
    union_all,
)
from shelfscore.settings import Settings
from shelfscore.sources.scratch import stage

MAX_CUTOFF = 100

# The highest cut-off that a supplier passes on each score, or _NO_BUCKET, which every supplier passes.
_SCORE_BUCKET_EXPRS = {
    "importance": "ceil(importance_score) - 1",
    "productivity": "floor(productivity_score)",
}
_NO_BUCKET = -1
_GRID_KEY = ("time_period", *_SCORE_BUCKET_EXPRS)

_SEGMENT_SIZE_EXPRS = {
    "Key Accounts": "clear_both",
    "Standard": "important - clear_both",
    "Niche": "productive - clear_both",
    "Long Tail": "supplier_count - important - productive + clear_both",
}


def review_cutoffs(
    suppliers: DataFrame,
    settings: Settings,
    targets: Mapping[str, float] = SEGMENT_TARGETS,
) -> DataFrame:
    """Return each period's best cut-off pair, its segment shares and the number of reassigned suppliers.

    A segment's gap is the absolute difference between its share and its target, in percentage
    points. Pairs are ranked in ascending order of maximum gap, total gap, distance from the cut-offs
    in `settings`, and finally cut-off value. Gaps are compared before division to keep them exact.
    """
    bucket_exprs = (
        f"int(least(greatest({v}, {_NO_BUCKET}), {MAX_CUTOFF})) AS {c}"
        for c, v in _SCORE_BUCKET_EXPRS.items()
    )
    bucket_counts = stage(
        aggregate(suppliers, ["time_period", *bucket_exprs], "count(*) AS suppliers"),
        "grid",
    )

    current_cutoffs = settings.importance_cutoff, settings.productivity_cutoff
    gap_exprs = [
        f"abs(100 * ({size}) - {targets[s]}BD * supplier_count)"
        for s, size in _SEGMENT_SIZE_EXPRS.items()
    ]
    candidates = _compute_cumulative_counts(bucket_counts).selectExpr(
        "*",
        f"greatest({', '.join(gap_exprs)}) AS largest",
        f"{' + '.join(gap_exprs)} AS summed",
        f"abs(importance - {current_cutoffs[0]}) + abs(productivity - {current_cutoffs[1]}) AS shift",
    )
    with_current_gap = candidates.selectExpr(
        "*",
        "max(if(shift = 0, largest, NULL)) OVER (PARTITION BY time_period) AS largest_today",
    )
    tolerance_expr = f"{DRIFT_TOLERANCE} * supplier_count"
    best_cutoffs = get_first_per_group(
        with_current_gap,
        ["time_period"],
        "largest, summed, shift, importance, productivity",
    )
    best_cutoffs = best_cutoffs.selectExpr(
        "time_period",
        "supplier_count",
        f"{safe_divide('largest_today', 'supplier_count')} AS current_gap",
        f"largest_today > {tolerance_expr} AS needs_review",
        "importance AS importance_cutoff",
        "productivity AS productivity_cutoff",
        f"{safe_divide('largest', 'supplier_count')} AS best_gap",
        f"largest <= {tolerance_expr} AS within_tolerance",
        *(
            f"100 * ({size}) / supplier_count AS {segment.lower().replace(' ', '_')}_pct"
            for segment, size in _SEGMENT_SIZE_EXPRS.items()
        ),
    )
    is_reassigned = " OR ".join(
        f"({c} >= {c}_cutoff) <> ({c} >= {current})"
        for c, current in zip(_SCORE_BUCKET_EXPRS, current_cutoffs)
    )
    moved_count_expr = f"sum(if({is_reassigned}, suppliers, 0)) AS moved_count"
    return aggregate(
        lookup(bucket_counts, best_cutoffs, ["time_period"]),
        best_cutoffs.columns,
        moved_count_expr,
    )


def _compute_cumulative_counts(bucket_counts: DataFrame) -> DataFrame:
    """For each cut-off pair, count the suppliers passing both, those passing each, and the total."""
    axis_expr = f"explode(sequence({_NO_BUCKET}, {MAX_CUTOFF}))"
    periods = bucket_counts.select("time_period").distinct()
    zero_grid = periods.selectExpr("*", f"{axis_expr} AS importance").selectExpr(
        "*", f"{axis_expr} AS productivity", "0L AS suppliers"
    )
    cells = union_all([zero_grid, bucket_counts]).repartition("time_period")
    grid = aggregate(cells, _GRID_KEY, "sum(suppliers) AS clear_both")
    for partition_col, order_col in (
        ("importance", "productivity"),
        ("productivity", "importance"),
    ):
        over_clause = f"OVER (PARTITION BY time_period, {partition_col} ORDER BY {order_col} DESC)"
        grid = grid.selectExpr(
            *_GRID_KEY, f"sum(clear_both) {over_clause} AS clear_both"
        )
    with_marginals = grid.selectExpr(
        "*",
        "max(clear_both) OVER (PARTITION BY time_period, importance) AS important",
        "max(clear_both) OVER (PARTITION BY time_period, productivity) AS productive",
        "max(clear_both) OVER (PARTITION BY time_period) AS supplier_count",
    )
    return with_marginals.filter(
        f"importance > {_NO_BUCKET} AND productivity > {_NO_BUCKET}"
    )
