"""The classic scorecard: fixed thresholds, monthly and quarterly periods, and full history.

This is the first version of the scorecard, retained because its scores are comparable across years.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfscore.columns import (
    CATEGORY_LEVELS,
    CURRENCIES,
    SCORECARD_KEY,
    MARKET_COL,
    MARKET_PERIOD_KEY,
    OWNER_LEVEL_KEY,
    PRODUCT_WAREHOUSE_KEY,
)
from shelfscore.functions.dates import MONTHLY, DateRange, month_start_expr
from shelfscore.functions.numbers import growth_rate, interpolate, money, safe_divide
from shelfscore.functions.text import fill_unknown, is_in
from shelfscore.operators.assortment import IS_MATURE, LIFE_CYCLE
from shelfscore.operators.facts import PLANNER
from shelfscore.operators.measures import (
    DistinctMeasures,
    Measures,
    MetricTable,
    money_columns,
    passthrough_columns,
    zero_filled_money_columns,
)
from shelfscore.operators.products import ProductLookup
from shelfscore.operators.relational import aggregate, lookup
from shelfscore.operators.segmentation import BASKET_WEIGHTED_RULES, assign_segments
from shelfscore.operators.series import TOTAL_LEVEL
from shelfscore.operators.supply import IS_SUPPLIER_FAULT, IS_NOT_CANCELLED, IS_ON_TIME
from shelfscore.settings import Settings

OWNER_TYPES = ("principal", "division", "brand_owner")
LEVELS = (TOTAL_LEVEL, *CATEGORY_LEVELS)

# Per KPI: (ratio for zero points, ratio for maximum points, maximum points).
OPERATIONS_RAMPS = {"fill_rate": (0, 1, 60), "otd": (0, 1, 40)}
COMMERCIAL_RAMPS = {
    "yoy": (0, 0.5, 10),
    "efficiency": (0.4, 1, 30),
    "promo": (0, 0.5, 20),
    "back_margin": (0, 0.15, 25),
    "front_margin": (0.15, 0.40, 15),
}

SALES_AMOUNTS = (
    "net_sales_eur",
    "net_sales_lc",
    "cogs_lc",
    "promo_sales_lc",
    "funding_lc",
)
SCORING_INPUTS = (*SALES_AMOUNTS, "rebate_lc", "fill_rate", "otd", "efficiency")
SEGMENTATION_INPUTS = (
    *SALES_AMOUNTS,
    "rebate_lc",
    "basket_lc",
    "order_count",
    "customer_count",
)

_EURO_AMOUNTS = ("cogs_eur", "funding_eur", "promo_sales_eur")
_REACH_COLUMNS = ("order_count", "customer_count", "skus_sold", "warehouses_sold")


def recent_suppliers(stock: DataFrame) -> DataFrame:
    """Return the latest month in which each supplier was booked for a SKU and warehouse."""
    last_booked = aggregate(
        stock.filter("supplier_id IS NOT NULL"),
        [MARKET_COL, "warehouse_id", "sku", "supplier_id"],
        "max(stock_month) AS last_month",
    )
    latest_month_expr = (
        f"max(last_month) OVER (PARTITION BY {', '.join(PRODUCT_WAREHOUSE_KEY)})"
    )
    return last_booked.selectExpr(
        "*", f"last_month = {latest_month_expr} AS is_current"
    )


def commercial_metrics(order_lines: DataFrame, rebate_fact: DataFrame) -> MetricTable:
    """Define the sales, reach, basket value and rebate metrics.

    `order_lines` must include amounts and dimensions. An order's full basket value is counted once
    per grouping key it appears in. Rebates are deduplicated across the suppliers of a SKU.
    """
    lines_with_month = order_lines.selectExpr(
        "*", f"{month_start_expr('order_date')} AS month_start"
    )
    order_measures = DistinctMeasures(
        "order_id", {"order_count": "true"}, passthrough_columns("basket_lc")
    )
    reach_measures = [
        DistinctMeasures("analytical_customer_id", {"customer_count": "true"}),
        DistinctMeasures("sku", {"skus_sold": "true"}),
        DistinctMeasures("warehouse_id", {"warehouses_sold": "true"}),
    ]
    rebate_measures = DistinctMeasures(
        "to_json(struct(sku, supplier_id, month_start))",
        money={
            "rebate_lc": "rebate",
            "net_purchases_lc": "calc_net_delivered - calc_net_return",
        },
    )
    return MetricTable(
        "commercial_summary",
        Measures(
            lines_with_month,
            money=passthrough_columns(*SALES_AMOUNTS),
            distinct=[order_measures, *reach_measures],
        ),
        {
            **passthrough_columns(*_REACH_COLUMNS),
            **zero_filled_money_columns(*SALES_AMOUNTS, "basket_lc"),
            **money_columns(*rebate_measures.money),
        },
        [Measures(rebate_fact, distinct=[rebate_measures])],
    )


def commercial_summary(commercial: DataFrame, market_totals: DataFrame) -> DataFrame:
    """Add a concatenated key and the market totals to the aggregated commercial metrics."""
    # Broadcast the totals: they have one row per market and period, regardless of order volume.
    return lookup(commercial, broadcast(market_totals), MARKET_PERIOD_KEY).selectExpr(
        *SCORECARD_KEY,
        f"lower(concat_ws('-', {', '.join(SCORECARD_KEY)})) AS unique_code",
        *(column for column in commercial.columns if column in _REACH_COLUMNS),
        "market_orders",
        "market_customers",
        *(
            column
            for column in commercial.columns
            if column not in (*SCORECARD_KEY, *_REACH_COLUMNS)
        ),
    )


def economic_metrics(order_lines: DataFrame, rebate_fact: DataFrame) -> MetricTable:
    """Extend the commercial metrics with quantities, discounts, EUR amounts and rebates net of allowances."""
    base_table = commercial_metrics(order_lines, rebate_fact)
    (order_measures, *reach_measures), (base_rebate_measures,) = (
        base_table.measures.distinct,
        base_table.extras,
    )
    sum_columns = ("quantity_sold", "discount_eur", "discount_lc")
    sales_measures = replace(
        base_table.measures,
        sums=passthrough_columns(*sum_columns),
        money=passthrough_columns(*SALES_AMOUNTS, *_EURO_AMOUNTS),
        distinct=[
            replace(
                order_measures, money=passthrough_columns("basket_lc", "basket_eur")
            ),
            *reach_measures,
        ],
    )
    rebate_amounts = {
        "rebate_lc": "rebate",
        "rebate_wo_allowance_lc": "rebate_wo_allowance",
    }
    columns = {
        **passthrough_columns(*_REACH_COLUMNS),
        **{column: f"coalesce({column}, 0)" for column in sum_columns},
        **zero_filled_money_columns(
            *sales_measures.money, "basket_lc", "basket_eur", *rebate_amounts
        ),
    }
    rebate_measures = replace(
        base_rebate_measures,
        distinct=[replace(base_rebate_measures.distinct[0], money=rebate_amounts)],
    )
    return MetricTable("supplier_economics", sales_measures, columns, [rebate_measures])


def supplier_economics(summary: DataFrame, settings: Settings) -> DataFrame:
    """Compute velocity, penetration, margins and EUR scores from owner-level `economic_metrics`."""

    def divide_or_zero(numerator: str, denominator: str) -> str:
        return f"coalesce({safe_divide(numerator, denominator)}, 0)"

    front_profit_exprs = {
        c: f"net_sales_{c} + funding_{c} - cogs_{c}" for c in CURRENCIES
    }
    net_profit_expr = f"{front_profit_exprs['lc']} + rebate_wo_allowance_lc"
    metric_exprs = {
        **passthrough_columns(
            "quantity_sold", *_EURO_AMOUNTS, "discount_eur", "discount_lc", "basket_eur"
        ),
        **passthrough_columns("rebate_wo_allowance_lc"),
        "velocity": safe_divide(
            "quantity_sold", "greatest(skus_sold * warehouses_sold, 1)"
        ),
        "basket_penetration": divide_or_zero("100 * order_count", "market_orders"),
        "abv_eur": divide_or_zero("basket_eur", "order_count"),
        **{
            f"sales_per_order_{c}": divide_or_zero(f"net_sales_{c}", "order_count")
            for c in CURRENCIES
        },
        **{
            f"front_margin_{c}": divide_or_zero(front_profit_exprs[c], f"net_sales_{c}")
            for c in CURRENCIES
        },
        "net_profit_wo_allowance_lc": money(net_profit_expr),
        "back_margin_lc": divide_or_zero("rebate_lc", "net_sales_lc"),
        "back_margin_wo_allowance_lc": divide_or_zero(
            "rebate_wo_allowance_lc", "net_sales_lc"
        ),
        "total_margin_wo_allowance_lc": divide_or_zero(net_profit_expr, "net_sales_lc"),
    }
    eur_inputs = summary.selectExpr(
        *SCORECARD_KEY,
        "market_customers",
        *(
            "basket_eur AS basket_lc" if c == "basket_lc" else c
            for c in SEGMENTATION_INPUTS
        ),
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items()),
    )
    return basket_led_segmentation(eur_inputs, settings, list(metric_exprs)).selectExpr(
        *SCORECARD_KEY,
        *metric_exprs,
        "abv_score AS abv_score_eur",
        "productivity_score AS productivity_score_eur",
    )


def weighted_availability(
    stock: DataFrame, products: ProductLookup, window: DateRange
) -> MetricTable:
    """Define availability as the share of open days in stock, weighted by forecast demand.

    A SKU's days are attributed to every supplier ever booked for it at the warehouse.
    """
    weight_columns = {
        "availability_num": "available_weight",
        "availability_den": "total_weight",
    }
    monthly_weights = aggregate(
        stock.filter(window.holds("stock_month")),
        [*PRODUCT_WAREHOUSE_KEY, f"{month_start_expr('stock_month')} AS month_start"],
        *(
            f"sum({weight_col} * forecast_qty) AS {name}"
            for name, weight_col in weight_columns.items()
        ),
    )
    suppliers = recent_suppliers(stock).selectExpr(
        *PRODUCT_WAREHOUSE_KEY, "supplier_id"
    )
    supplier_weights = lookup(
        monthly_weights, suppliers, PRODUCT_WAREHOUSE_KEY
    ).selectExpr("* EXCEPT (supplier_id)", *fill_unknown("supplier_id"))
    columns = {
        **passthrough_columns("availability_num"),
        "availability_den": "nullif(availability_den, 0)",
        "availability": safe_divide(*weight_columns),
    }
    measures = Measures(
        products.for_own_supplier(supplier_weights),
        sums=passthrough_columns(*weight_columns),
    )
    return MetricTable("weighted_availability", measures, columns)


def mover_classes(efficiency_fact: DataFrame) -> MetricTable:
    """Define listed SKU counts by sales velocity; the `la_` prefix means low availability.

    Low-availability zero and slow movers are excluded from the efficiency ratio.
    """
    qty_sold = "coalesce(avg_qty_sold, 0)"
    availability = "coalesce(new_availability, 0)"
    is_zero = f"{IS_MATURE} AND {qty_sold} = 0"
    is_slow = f"{IS_MATURE} AND {qty_sold} > 0 AND {qty_sold} < 1"
    class_conditions = {
        "sku_listed": "true",
        "zero_movers": f"{is_zero} AND {availability} = 1",
        "la_zero_movers": f"{is_zero} AND {availability} < 1",
        "slow_movers": f"{is_slow} AND {availability} >= 0.8",
        "la_slow_movers": f"{is_slow} AND {availability} < 0.8",
        "efficient_movers": f"{IS_MATURE} AND {qty_sold} >= 1",
        "new_efficient_movers": f"NOT {IS_MATURE} AND {qty_sold} >= 1",
    }
    columns = {
        **passthrough_columns(*class_conditions),
        "efficiency": safe_divide(
            "efficient_movers", "efficient_movers + slow_movers + zero_movers"
        ),
        "newness": safe_divide("new_efficient_movers", "sku_listed"),
    }
    measures = Measures(
        efficiency_fact.filter("is_listed"),
        distinct=[DistinctMeasures("sku", class_conditions)],
    )
    return MetricTable("mover_classes", measures, columns)


def assortment_weights(efficiency_fact: DataFrame) -> MetricTable:
    """Define listed SKU counts by age, new zero/slow movers, and sales-weighted efficiency and newness.

    The weighted ratios are additive: sum them over any keys and divide by the sum of `gpv_eur`.
    """
    mover_table = mover_classes(efficiency_fact)
    count_conditions = {
        **LIFE_CYCLE,
        "new_zero_movers": "sku_age < 30 AND coalesce(avg_qty_sold, 0) = 0",
        "new_slow_movers": "sku_age < 30 AND avg_qty_sold < 1",
    }
    measures = replace(
        mover_table.measures,
        sums=passthrough_columns("sold_items"),
        money=passthrough_columns("gpv_eur"),
        distinct=[
            DistinctMeasures(
                "sku", {**mover_table.measures.distinct[0].counts, **count_conditions}
            )
        ],
    )
    columns = {
        **passthrough_columns(*count_conditions, "sold_items"),
        **money_columns("gpv_eur"),
        "weight_efficiency": f"{mover_table.columns['efficiency']} * (gpv_eur / 100)",
        "weight_newness": f"{mover_table.columns['newness']} * (gpv_eur / 100)",
    }
    return MetricTable("assortment_weights", measures, columns).only(*columns)


def purchase_operations(purchase_fact: DataFrame) -> MetricTable:
    """Define on-time and cancelled purchase order counts, and quantities across all statuses."""
    order_conditions = {
        "on_time_orders": IS_ON_TIME,
        "non_cancelled_orders": IS_NOT_CANCELLED,
        "cancelled_orders": IS_SUPPLIER_FAULT,
    }
    quantities = passthrough_columns("received_qty", "demanded_qty")
    order_counts = DistinctMeasures("po_order_id", order_conditions)
    return MetricTable(
        "purchase_operations",
        Measures(purchase_fact, sums=quantities, distinct=[order_counts]),
        {
            **passthrough_columns(*order_conditions),
            **quantities,
            "unfulfilled_qty": "demanded_qty - received_qty",
        },
    )


def compliance_fill_rate(purchase_fact: DataFrame, settings: Settings) -> MetricTable:
    """Define the strict fill rate, on-time delivery rate and vendor-managed inventory status.

    Undelivered units count twice in the denominator, and supplier-fault cancellations count as
    late. Orders created by stores rather than planners indicate vendor-managed inventory.
    """
    is_planner_market = is_in(MARKET_COL, settings.planner_markets)
    is_compliant = f"(NOT {is_planner_market} OR created_by = '{PLANNER}')"
    otd_conditions = {
        "otd_num": f"{is_compliant} AND {IS_ON_TIME}",
        "otd_den": f"{is_compliant} AND ({IS_NOT_CANCELLED} OR {IS_SUPPLIER_FAULT})",
    }
    measures = Measures(
        purchase_fact,
        sums={
            "fill_num": f"if({is_compliant}, received_qty, 0)",
            "fill_den": f"if({is_compliant}, 2 * demanded_qty - received_qty, 0)",
        },
        maxima={
            "by_planner": f"{is_planner_market} AND created_by = '{PLANNER}'",
            "by_store": f"{is_planner_market} AND created_by = 'Store Ops'",
        },
        distinct=[DistinctMeasures("po_order_id", otd_conditions)],
    )
    columns = {
        **passthrough_columns(*measures.sums, *otd_conditions),
        "fill_rate": safe_divide("fill_num", "fill_den"),
        "otd": safe_divide("otd_num", "otd_den"),
        "vendor_managed": """CASE WHEN by_store AND by_planner THEN 'Partial'
                                  WHEN by_store THEN 'Yes' WHEN by_planner THEN 'No' END""",
    }
    return MetricTable("compliance_fill_rate", measures, columns)


def row_offset_growth(commercial: DataFrame) -> DataFrame:
    """Compute sales growth per key using a lag of 12 monthly or 4 quarterly rows."""
    return _with_yoy_growth(commercial).selectExpr(
        *SCORECARD_KEY,
        "base_period",
        *(
            f"{measure}_{currency}"
            for currency in CURRENCIES
            for measure in ("net_sales", "base_sales", "growth")
        ),
    )


def _with_yoy_growth(commercial: DataFrame) -> DataFrame:
    """Add the base period, base sales and year-over-year growth columns.

    The lag is row-based and only periods with sales have rows, so a gap shifts the base further back.
    """
    is_monthly = f"time_granularity = '{MONTHLY}'"
    quarter_sort_key = "concat(right(time_period, 4), left(time_period, 2))"
    window_spec = f"""(PARTITION BY {", ".join(OWNER_LEVEL_KEY[::-1])}, {MARKET_COL}, time_granularity
                  ORDER BY period_order)"""
    lag_columns = {"base_period": "time_period"}
    lag_columns.update(
        {f"base_sales_{currency}": f"net_sales_{currency}" for currency in CURRENCIES}
    )
    return (
        commercial.selectExpr(
            "*", f"if({is_monthly}, time_period, {quarter_sort_key}) AS period_order"
        )
        .selectExpr(
            "* EXCEPT (period_order)",
            *(
                f"if({is_monthly}, lag({c}, 12) OVER {window_spec}, lag({c}, 4) OVER {window_spec}) AS {name}"
                for name, c in lag_columns.items()
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{growth_rate(f'net_sales_{c}', f'base_sales_{c}')} AS growth_{c}"
                for c in CURRENCIES
            ),
        )
    )


def fixed_threshold_scores(metrics: DataFrame) -> DataFrame:
    """Score seven KPIs in integer points. `metrics` holds the scoring inputs for keys with sales."""
    nonzero_sales = "if(net_sales_lc = 0, 1, net_sales_lc)"
    nonzero_cogs = "if(cogs_lc = 0, 1, cogs_lc)"
    ratios = _with_yoy_growth(metrics).selectExpr(
        *SCORECARD_KEY,
        "fill_rate",
        "otd",
        "growth_lc AS yoy",
        "efficiency",
        f"{safe_divide('promo_sales_lc', 'net_sales_lc')} AS promo",
        f"{safe_divide('rebate_lc', 'net_sales_lc')} AS back_margin",
        f"{safe_divide(f'{nonzero_sales} + funding_lc - {nonzero_cogs}', nonzero_sales)} AS front_margin",
    )
    ramps = {**OPERATIONS_RAMPS, **COMMERCIAL_RAMPS}
    scores = ratios.selectExpr(
        *SCORECARD_KEY,
        *(
            f"{rounded_points_expr(name, *ramp)} AS score_{name}"
            for name, ramp in ramps.items()
        ),
    )
    operations_expr = " + ".join(f"score_{name}" for name in OPERATIONS_RAMPS)
    commercial_expr = " + ".join(f"score_{name}" for name in COMMERCIAL_RAMPS)
    return scores.selectExpr(
        "*",
        f"{operations_expr} AS operations_score",
        f"{commercial_expr} AS commercial_score",
        f"({operations_expr} + {commercial_expr}) / 2 AS total_score",
    )


def rounded_points_expr(value: str, low: float, high: float, max_points: int) -> str:
    """Return SQL for linearly interpolated points, rounded half up to two decimals, then to an integer.

    Double rounding means that fractions of .495 and above round up. The epsilon added to .505 stops
    floating-point error from rounding down a value that is exactly on that boundary.
    """
    interpolated = f"floor({interpolate(value, f'{low}D', f'{high}D', max_points)} + 0.50500000001D)"
    return f"""cast(CASE WHEN {value} >= {high}D THEN {max_points}
                         WHEN {value} > {low}D THEN {interpolated} ELSE 0 END AS int)"""


def basket_led_segmentation(
    summary: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Assign a segment to every owner with sales, giving basket value the highest weight."""
    owner_totals = summary.filter(
        f"supplier_level = '{TOTAL_LEVEL}'"
    ).withColumnsRenamed(
        {
            "rebate_lc": "rebate",
            "order_count": "total_orders",
            "customer_count": "total_customers",
        }
    )
    return assign_segments(owner_totals, BASKET_WEIGHTED_RULES, settings, keep)


def score_overview(
    scores: DataFrame, segmentation: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Enrich each score row with its owner's segment and its supply, price and payment metrics."""
    zero_filled_columns = ("price_index", "payment_days", "doh", "dpo")
    overview_metrics = metrics.selectExpr(
        *SCORECARD_KEY, "vendor_managed", "availability", *zero_filled_columns
    )
    owner_key = (*MARKET_PERIOD_KEY, "division_type", "brand_sup")
    segments = segmentation.selectExpr(*owner_key, "segment")
    # Join the segments first so that the metrics are shuffled only once.
    return (
        lookup(scores, segments, owner_key)
        .join(overview_metrics, list(SCORECARD_KEY), "left")
        .selectExpr(
            *SCORECARD_KEY,
            "operations_score",
            "commercial_score",
            "total_score",
            "segment",
            "vendor_managed",
            "availability",
            *(f"coalesce({column}, 0) AS {column}" for column in zero_filled_columns),
        )
    )
