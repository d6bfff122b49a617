"""Build the supplier master table for dashboards and the reports derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.columns import SCORECARD_KEY, MARKET_COL
from shelfscore.functions.numbers import safe_divide
from shelfscore.functions.text import quoted, translate
from shelfscore.operators.ratios import RATIOS
from shelfscore.operators.scoring import (
    COMMERCIAL_POINTS,
    IS_RATED_TOTAL,
    SCORE_COLUMNS,
    THRESHOLD_COLUMNS,
)
from shelfscore.operators.segmentation import SEGMENT_SCORE_COLUMNS
from shelfscore.operators.wide import IS_SUPPLIER
from shelfscore.settings import Settings

# Base measures retained in the master so dashboards can recompute any ratio under any filter.
BASE_MEASURES = (
    "net_sales_eur",
    "net_sales_lc",
    "net_sales_ly_eur",
    "net_sales_ly_lc",
    "cogs_lc",
    "front_margin_amt_lc",
    "rebate",
    "funding_lc",
    "discount_lc",
    "promo_sales_lc",
    "basket_lc",
    "total_orders",
    "total_customers",
    "market_customers",
    "weight_efficiency",
    "gpv_eur",
    "price_index_numerator",
    "price_index_weight",
    "on_time_orders",
    "non_cancelled_orders",
    "cancelled_orders",
    "received_qty",
    "demanded_qty",
    "listed_skus",
    "spoilage_value_eur",
    "retail_revenue_eur",
    "stock_value_eur",
    "cogs_monthly_eur",
    "days_in_month",
    "delivery_cost_eur",
    "delivery_cost_lc",
)
MASTER_INPUTS = (
    *BASE_MEASURES,
    "otd",
    "fill_rate",
    "price_index",
    "spoilage_rate",
    "yoy_growth_lc",
)

# Maps each commercial KPI to its radar chart axis label.
RADAR_AXES = {
    "yoy": "Growth YoY",
    "efficiency": "Efficiency",
    "gbd": "Gross Basket Discount",
    "back_margin": "Back Margin",
    "front_margin": "Front Margin",
}

# Maps each sales-weighted numerator column to its source score column.
WEIGHTED_SCORES = {
    f"wscore_num_{score.removeprefix('score_').removesuffix('_score')}": score
    for score in SCORE_COLUMNS
}

_RATIO_EXPRS = tuple(f"{expr} AS ratio_{name}" for name, expr in RATIOS.items())


def master_ratios(wide: DataFrame) -> DataFrame:
    """Compute the sixteen dashboard ratios per supplier for monthly and year-to-date periods."""
    return wide.filter(f"{IS_RATED_TOTAL} AND {IS_SUPPLIER}").selectExpr(
        *SCORECARD_KEY, *_RATIO_EXPRS
    )


def supplier_master(
    wide: DataFrame, scoring: DataFrame, segmentation: DataFrame, settings: Settings
) -> DataFrame:
    """Join base measures, ratios, scores and segment for each supplier and period.

    Scores cannot be averaged directly across suppliers, so each is also multiplied by the
    supplier's EUR net sales (`wscore_num_...`). For a sales-weighted average, divide the sum of
    that column by the sum of `wscore_denom`.
    """
    banners = {prefix: quoted(name) for prefix, name in settings.banners.items()}
    banner_expr = translate(f"left({MARKET_COL}, 2)", banners, quoted("Unknown"))
    suppliers = wide.filter(f"{IS_RATED_TOTAL} AND {IS_SUPPLIER}").selectExpr(
        *SCORECARD_KEY,
        "supplier_name",
        f"{banner_expr} AS banner",
        *BASE_MEASURES,
        *_RATIO_EXPRS,
    )
    scores = scoring.selectExpr(*SCORECARD_KEY, *SCORE_COLUMNS, *THRESHOLD_COLUMNS)
    segments = segmentation.selectExpr(
        *SCORECARD_KEY, "segment", *SEGMENT_SCORE_COLUMNS, "productivity_score"
    )
    return (
        suppliers.join(scores, list(SCORECARD_KEY), "left")
        .join(segments, list(SCORECARD_KEY), "left")
        .selectExpr(
            "*",
            *(
                f"{score} * net_sales_eur AS {name}"
                for name, score in WEIGHTED_SCORES.items()
            ),
            "net_sales_eur AS wscore_denom",
        )
    )


def radar_benchmarks(master: DataFrame) -> DataFrame:
    """Compute sales-weighted commercial scores as a percentage of the maximum points.

    Returns one row per radar axis at the supplier, segment, market and global levels.
    """
    base_keys = ["time_granularity", "time_period", "division_type"]
    rollup_keys = [MARKET_COL, "segment", "entity_key", "supplier_name"]
    scope_expr = f"""CASE WHEN grouping(entity_key) = 0 THEN 'Supplier'
                     WHEN grouping(segment) = 0 THEN 'Segment'
                     WHEN grouping({MARKET_COL}) = 0 THEN 'Entity' ELSE 'Global' END"""
    score_pct_exprs = [
        f"100 * {safe_divide(f'sum(wscore_num_{name})', 'sum(wscore_denom)')} / {max_points} AS {name}"
        for name, max_points in COMMERCIAL_POINTS.items()
    ]
    grouping_sets = [base_keys + rollup_keys[:depth] for depth in (0, 1, 2, 4)]
    benchmarks = master.groupingSets(grouping_sets, *base_keys, *rollup_keys).agg(
        F.expr(f"{scope_expr} AS benchmark_scope"), *map(F.expr, score_pct_exprs)
    )
    stack_args = ", ".join(
        f"{quoted(label)}, {name}" for name, label in RADAR_AXES.items()
    )
    return (
        benchmarks.selectExpr(
            "*",
            f"stack({len(RADAR_AXES)}, {stack_args}) AS (metric_name, metric_value)",
        )
        .filter("metric_value IS NOT NULL")
        .selectExpr(
            "benchmark_scope",
            *base_keys,
            MARKET_COL,
            "segment",
            "entity_key",
            "metric_name",
            f"coalesce(supplier_name, segment, {MARKET_COL}, 'Global') AS benchmark_label",
            "metric_value",
        )
    )


def top_suppliers(
    master: DataFrame, top_n: int = 25, min_sales_lc: int = 10000
) -> DataFrame:
    """Return the `top_n` suppliers by score per market and period with sales above `min_sales_lc`."""
    rank_expr = f"""row_number() OVER (PARTITION BY {MARKET_COL}, time_period ORDER BY
                round(total_score, 6) DESC, net_sales_lc DESC, division_type, entity_key)"""
    ranked = master.filter(
        f"net_sales_lc > {min_sales_lc} AND total_score IS NOT NULL"
    ).selectExpr(
        MARKET_COL,
        "time_period",
        f"{rank_expr} AS place",
        "division_type",
        "entity_key",
        "supplier_name",
        "net_sales_lc",
        "total_score",
        "operations_score",
        "commercial_score",
        "segment",
    )
    return ranked.filter(f"place <= {top_n}")
