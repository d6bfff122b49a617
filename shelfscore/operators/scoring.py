"""Scores suppliers on seven indicators against thresholds derived from their own market.

`totals` is any table on the scorecard key that has the columns a function needs: either the wide
table or a roll-up of owner totals only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscore.columns import SCORECARD_KEY, MARKET_COL
from shelfscore.functions.dates import MONTHLY, YTD
from shelfscore.functions.numbers import (
    strict_greatest,
    growth_rate,
    interpolate,
    strict_least,
    safe_divide,
)
from shelfscore.functions.text import translate
from shelfscore.operators.quantiles import compute_percentiles
from shelfscore.operators.ratios import FRONT_PROFIT, RATIOS
from shelfscore.operators.relational import aggregate, lookup
from shelfscore.operators.series import TOTAL_LEVEL
from shelfscore.operators.wide import IS_SUPPLIER
from shelfscore.settings import Settings

# Maximum points per indicator. Each group adds up to 100.
OPERATIONS_POINTS = {"fill_rate": 60, "otd": 40}
COMMERCIAL_POINTS = {
    "yoy": 10,
    "efficiency": 30,
    "gbd": 20,
    "back_margin": 25,
    "front_margin": 15,
}
POINTS = {**OPERATIONS_POINTS, **COMMERCIAL_POINTS}

# Linear interpolation bounds per indicator: (ratio for zero points, ratio for maximum points).
RAMPS = {
    "fill_rate": ("0D", "1D"),
    "otd": ("0D", "1D"),
    "yoy": ("0D", "yoy_max"),
    "efficiency": ("0.4D", "1D"),
    "back_margin": ("bm_start", "bm_end"),
    "front_margin": ("fm_start", "fm_end"),
}

THRESHOLD_COLUMNS = (
    "yoy_max",
    "bm_start",
    "bm_end",
    "fm_start",
    "fm_end",
    "gbd_target",
    "gbd_lower",
    "gbd_upper",
)
SCORE_COLUMNS = (
    *(f"score_{name}" for name in POINTS),
    "operations_score",
    "commercial_score",
    "total_score",
)

# Filter for the rows to score: monthly and year-to-date owner totals.
IS_RATED_TOTAL = (
    f"supplier_level = '{TOTAL_LEVEL}' AND time_granularity IN ('{MONTHLY}', '{YTD}')"
)

# The columns of `totals` that each step reads.
GROWTH_INPUTS = ("net_sales_eur", "net_sales_lc", "net_sales_ly_eur", "net_sales_ly_lc")
MARGIN_INPUTS = (
    "net_sales_eur",
    "net_sales_lc",
    "cogs_lc",
    "funding_lc",
    "front_margin_amt_lc",
    "rebate",
)
SCORING_INPUTS = (
    *GROWTH_INPUTS,
    *MARGIN_INPUTS,
    "fill_rate",
    "otd",
    "yoy_growth_eur",
    "weight_efficiency",
    "gpv_eur",
    "discount_lc",
)

_MARKET_MONTH_KEY = (MARKET_COL, "time_period")
_SCORED_RATIOS = tuple(f"ratio_{name}" for name in POINTS)


def market_yoy(totals: DataFrame, settings: Settings) -> DataFrame:
    """Compute year-on-year growth and the growth needed for maximum points, per market and month.

    Only peer group suppliers with prior-year sales are included.
    """
    markets_df = aggregate(
        _filter_peer_group(totals, settings).filter("net_sales_ly_eur > 0"),
        _MARKET_MONTH_KEY,
        "count(*) AS supplier_count",
        f"{growth_rate('sum(net_sales_lc)', 'sum(net_sales_ly_lc)')} AS market_yoy_lc",
    )
    yoy_max_expr = strict_least(strict_greatest("1.2D * market_yoy_lc", "0.2D"), "0.7D")
    return markets_df.selectExpr("*", f"{yoy_max_expr} AS yoy_max")


def scoring_params(totals: DataFrame, settings: Settings) -> DataFrame:
    """Compute quartile-based margin thresholds and discount targets per market and month."""
    margins_df = _compute_peer_margins(totals, settings)
    quartiles_df = compute_percentiles(
        margins_df, _MARKET_MONTH_KEY, ["back", "front"], [25, 75], interpolated=False
    )
    bounds_df = quartiles_df.selectExpr(
        *_MARKET_MONTH_KEY,
        "back_p25 AS back_start",
        f"{strict_greatest('front_p25', '0.12D')} AS front_start",
        "back_p75",
        "front_p75",
    )
    agg_exprs = []
    for margin, profit in (("back", "rebate"), ("front", FRONT_PROFIT)):
        not_null_filter = f"FILTER (WHERE {margin} IS NOT NULL)"
        agg_exprs += [
            f"avg({margin}) FILTER (WHERE {margin} BETWEEN {margin}_start AND {margin}_p75) AS {margin}_mean",
            f"{safe_divide(f'sum({profit}) {not_null_filter}', f'sum(net_sales_lc) {not_null_filter}')} AS {margin}_overall",
        ]
    markets_df = aggregate(
        lookup(margins_df, bounds_df, _MARKET_MONTH_KEY),
        bounds_df.columns,
        "bool_or(cogs_lc > 0) AS has_costs",
        *agg_exprs,
    )
    back_end = strict_greatest("(1.5D * back_mean + back_p75) / 2", "back_overall")
    front_end = strict_greatest(
        "(1.25D * front_mean + front_p75) / 2", "front_overall", "front_start + 0.08D"
    )
    targets_by_market = {
        market: f"{share}D" for market, share in settings.discount_targets.items()
    }
    target_expr = translate(
        MARKET_COL, targets_by_market, f"{settings.default_discount_target}D"
    )
    return markets_df.filter("has_costs").selectExpr(
        *_MARKET_MONTH_KEY,
        "back_start AS bm_start",
        f"{strict_least(back_end, '0.7D')} AS bm_end",
        "front_start AS fm_start",
        f"{strict_least(front_end, '0.7D')} AS fm_end",
        f"{target_expr} AS gbd_target",
        f"{target_expr} / 2 AS gbd_lower",
        f"{target_expr} * 2 AS gbd_upper",
    )


def margin_quartiles_approx(totals: DataFrame, settings: Settings) -> DataFrame:
    """Approximate margin quartiles with a mergeable sketch (relative rank error at most 1/10,000)."""
    unpivoted_df = _compute_peer_margins(totals, settings).selectExpr(
        *_MARKET_MONTH_KEY,
        "stack(2, 'back', back, 'front', front) AS (margin_kind, margin)",
    )
    quartiles_df = aggregate(
        unpivoted_df.filter("margin IS NOT NULL"),
        [*_MARKET_MONTH_KEY, "margin_kind"],
        "count(*) AS supplier_count",
        "percentile_approx(margin, array(0.25, 0.75), 10000) AS quartiles",
    )
    return quartiles_df.selectExpr(
        "* EXCEPT (quartiles)", "quartiles[0] AS p25", "quartiles[1] AS p75"
    )


def _filter_peer_group(totals: DataFrame, settings: Settings) -> DataFrame:
    """Filter to the monthly supplier totals used to derive a market's thresholds."""
    return totals.filter(
        f"""supplier_level = '{TOTAL_LEVEL}' AND time_granularity = '{MONTHLY}'
            AND division_type = 'division' AND net_sales_eur > {settings.min_sales_eur}"""
    )


def _compute_peer_margins(totals: DataFrame, settings: Settings) -> DataFrame:
    back_margin = RATIOS["back_margin"]
    front_margin = RATIOS["front_margin"]
    return _filter_peer_group(totals, settings).selectExpr(
        *_MARKET_MONTH_KEY,
        *MARGIN_INPUTS,
        f"if(rebate > 0, {back_margin}, NULL) AS back",
        f"if(cogs_lc > 0 AND {front_margin} > 0, {front_margin}, NULL) AS front",
    )


def supplier_ratios(
    totals: DataFrame, params: DataFrame, market_growth: DataFrame, settings: Settings
) -> DataFrame:
    """Return the seven scored ratios and their thresholds for suppliers above the minimum sales.

    Monthly rows use that month's thresholds; year-to-date rows use the market's latest ones.
    """
    eligible_df = totals.filter(
        f"{IS_RATED_TOTAL} AND {IS_SUPPLIER} AND net_sales_eur > {settings.min_sales_eur}"
    )
    # Growth is scored in euros, so that local inflation earns no points.
    ratio_exprs = {**{name: RATIOS[name] for name in POINTS}, "yoy": "yoy_growth_eur"}
    latest_month_df = aggregate(
        params, [MARKET_COL], "max(time_period) AS latest_month"
    )
    ratios_df = lookup(eligible_df, latest_month_df, [MARKET_COL]).selectExpr(
        *SCORECARD_KEY,
        "net_sales_eur",
        *(f"{expr} AS ratio_{name}" for name, expr in ratio_exprs.items()),
        f"if(time_granularity = '{YTD}', latest_month, time_period) AS judged_by",
    )
    for monthly_df in (market_growth, params):
        thresholds_df = monthly_df.withColumnRenamed("time_period", "judged_by")
        ratios_df = lookup(ratios_df, thresholds_df, [MARKET_COL, "judged_by"])
    return ratios_df.selectExpr(
        *SCORECARD_KEY, "net_sales_eur", *_SCORED_RATIOS, *THRESHOLD_COLUMNS
    )


def supplier_scoring(ratios: DataFrame) -> DataFrame:
    """Compute points per indicator, operations and commercial subtotals, and the mean of the two."""
    points_df = ratios.selectExpr(
        "*", *(f"{_points_expr(name)} AS {name}_points" for name in POINTS)
    )
    operations_expr = " + ".join(f"{name}_points" for name in OPERATIONS_POINTS)
    commercial_expr = " + ".join(f"{name}_points" for name in COMMERCIAL_POINTS)
    return points_df.selectExpr(
        *SCORECARD_KEY,
        *_SCORED_RATIOS,
        *THRESHOLD_COLUMNS,
        *(f"round({name}_points, 9) AS score_{name}" for name in POINTS),
        f"round({operations_expr}, 9) AS operations_score",
        f"round({commercial_expr}, 9) AS commercial_score",
        f"round(({operations_expr} + ({commercial_expr})) / 2, 9) AS total_score",
    )


def _points_expr(indicator: str) -> str:
    ratio = f"ratio_{indicator}"
    max_points = POINTS[indicator]
    if indicator == "gbd":
        # Points peak at the discount target, fall to half at the upper bound and are 0 out of bounds.
        below_target = interpolate(ratio, "gbd_lower", "gbd_target", max_points)
        above_target = f"{max_points} - {interpolate(ratio, 'gbd_target', 'gbd_upper', max_points // 2)}"
        cases = f"""WHEN {ratio} BETWEEN gbd_lower AND gbd_target THEN {below_target}
                    WHEN {ratio} BETWEEN gbd_target AND gbd_upper THEN {above_target} ELSE 0D"""
    else:
        low, high = RAMPS[indicator]
        cases = f"""WHEN {ratio} < {low} THEN 0D WHEN {ratio} >= {high} THEN {max_points}D
                    ELSE {interpolate(ratio, low, high, max_points)}"""
    return f"CASE WHEN {ratio} IS NULL OR {ratio} <= 0 THEN 0D {cases} END"
