"""Assigns owners to four segments by profit (importance) and customer metrics (productivity)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfscore.columns import SCORECARD_KEY, MARKET_PERIOD_KEY
from shelfscore.functions.numbers import interpolate, money
from shelfscore.operators.quantiles import compute_percentiles
from shelfscore.operators.ratios import RATIOS
from shelfscore.operators.relational import lookup
from shelfscore.operators.scoring import IS_RATED_TOTAL
from shelfscore.settings import Settings

# The metric columns that segmentation reads, in addition to the market's customer count.
SEGMENTATION_INPUTS = (
    "net_sales_eur",
    "net_sales_lc",
    "funding_lc",
    "cogs_lc",
    "rebate",
    "basket_lc",
    "total_orders",
    "total_customers",
)

_PEER_GROUP_KEY = (*MARKET_PERIOD_KEY, "division_type")
_NET_PROFIT = """coalesce(net_sales_lc, 0) + coalesce(funding_lc, 0)
                 - coalesce(cogs_lc, 0) + coalesce(rebate, 0)"""
SEGMENT_METRICS = {
    "net_profit_lc": money(_NET_PROFIT),
    "abv_lc": RATIOS["abv"],
    "frequency": RATIOS["frequency"],
    "penetration": RATIOS["penetration"],
}
SEGMENT_SCORE_COLUMNS = (
    "importance_score",
    "abv_score",
    "frequency_score",
    "penetration_score",
)


@dataclass(frozen=True)
class SegmentRules:
    """Weights and rules for deriving a segment from the segment metrics.

    Attributes:
        abv_points: Maximum points for average basket value.
        frequency_points: Maximum points for orders per customer.
        penetration_points: Maximum points for the share of the market's customers.
        scores_small_owners: Whether owners below the sales threshold can earn points.
        niche_from: SQL operator that compares productivity with the cut-off for the Niche segment.
    """

    abv_points: int
    frequency_points: int
    penetration_points: int
    scores_small_owners: bool
    niche_from: str

    def segment_of(self, productivity_expr: str, settings: Settings) -> str:
        """Return SQL that derives the segment from `importance_score` and `productivity_expr`."""
        is_important = f"importance_score > {settings.importance_cutoff}"
        cutoff = settings.productivity_cutoff
        return f"""CASE WHEN {is_important} AND {productivity_expr} >= {cutoff} THEN 'Key Accounts'
                        WHEN {is_important} THEN 'Standard'
                        WHEN {productivity_expr} {self.niche_from} {cutoff} THEN 'Niche'
                        ELSE 'Long Tail' END"""


PENETRATION_WEIGHTED_RULES = SegmentRules(30, 30, 40, False, ">=")
BASKET_WEIGHTED_RULES = SegmentRules(50, 30, 20, True, ">")


def supplier_segmentation(
    wide: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Assign a monthly and year-to-date segment to every supplier and brand owner.

    `keep` lists additional columns of the wide table to pass through.
    """
    owners = wide.filter(IS_RATED_TOTAL)
    return assign_segments(
        owners,
        PENETRATION_WEIGHTED_RULES,
        settings,
        ["supplier_name", "is_eligible", *keep],
    )


def assign_segments(
    owners: DataFrame, rules: SegmentRules, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Segment owners by scaling each metric between the 15th and 95th percentile of eligible peers."""
    metrics_df = _with_segment_metrics(owners, settings)
    bounds_df = compute_metric_bounds(owners, settings)
    can_score = "true" if rules.scores_small_owners else "is_eligible"
    weights = (100, rules.abv_points, rules.frequency_points, rules.penetration_points)
    points_df = lookup(metrics_df, bounds_df, _PEER_GROUP_KEY).selectExpr(
        *SCORECARD_KEY,
        *keep,
        *SEGMENT_METRICS,
        *(
            f"if({can_score}, {_points_expr(metric, max_points)}, 0D) AS {score}"
            for metric, score, max_points in zip(
                SEGMENT_METRICS, SEGMENT_SCORE_COLUMNS, weights
            )
        ),
    )
    scored_df = points_df.selectExpr(
        *SCORECARD_KEY,
        *keep,
        *SEGMENT_METRICS,
        *(f"round({score}, 9) AS {score}" for score in SEGMENT_SCORE_COLUMNS),
        f"round({' + '.join(SEGMENT_SCORE_COLUMNS[1:])}, 9) AS productivity_score",
    )
    return scored_df.selectExpr(
        "*", f"{rules.segment_of('productivity_score', settings)} AS segment"
    )


def compute_metric_bounds(owners: DataFrame, settings: Settings) -> DataFrame:
    """Compute each metric's 15th and 95th percentile among eligible owners in each peer group."""
    eligible_df = _with_segment_metrics(owners, settings).filter("is_eligible")
    return compute_percentiles(
        eligible_df, _PEER_GROUP_KEY, list(SEGMENT_METRICS), [15, 95]
    )


def _with_segment_metrics(owners: DataFrame, settings: Settings) -> DataFrame:
    return owners.selectExpr(
        "*",
        f"coalesce(net_sales_eur >= {settings.min_sales_eur}, false) AS is_eligible",
        *(f"{expr} AS {name}" for name, expr in SEGMENT_METRICS.items()),
    )


def _points_expr(metric: str, max_points: int) -> str:
    value = f"cast({metric} AS double)"
    low = f"{metric}_p15"
    high = f"{metric}_p95"
    return f"""CASE WHEN {value} >= {high} THEN {max_points}D
                    WHEN {value} > {low} THEN {interpolate(value, low, high, max_points)} ELSE 0D END"""
