"""Supplier KPI ratios, defined as SQL expressions over the wide table's columns.

Thresholds, scores, segments and dashboards all share these definitions, so a supplier whose ratio
determines a threshold is compared against exactly the same value.
"""

from shelfscore.functions.numbers import safe_divide
from shelfscore.operators.supply import days_on_hand_expr

FRONT_PROFIT = "front_margin_amt_lc + funding_lc"

RATIOS = {
    "otd": "otd",
    "fill_rate": "fill_rate",
    "price_index": "price_index",
    "spoilage": "spoilage_rate",
    "efficiency": safe_divide("weight_efficiency", "gpv_eur"),
    "yoy": "yoy_growth_lc",
    "back_margin": safe_divide("rebate", "net_sales_lc"),
    "front_margin": safe_divide(FRONT_PROFIT, "net_sales_lc"),
    "gbd": safe_divide("discount_lc", "net_sales_lc + discount_lc"),
    "promo": safe_divide("promo_sales_lc", "net_sales_lc"),
    "abv": safe_divide("basket_lc", "total_orders"),
    "frequency": safe_divide("total_orders", "total_customers"),
    "penetration": safe_divide("100 * total_customers", "market_customers"),
    "doh": days_on_hand_expr("days_in_month"),
    "delivery_cost": safe_divide("delivery_cost_lc", "net_sales_lc"),
    "net_profit": safe_divide(
        "net_sales_lc + funding_lc - cogs_lc + rebate", "net_sales_lc"
    ),
}
