"""Metric table definitions for purchasing, trading terms, stock, logistics and pricing."""

from pyspark.sql import DataFrame

from shelfscore.functions.dates import MONTHLY
from shelfscore.functions.numbers import safe_divide
from shelfscore.functions.text import is_in
from shelfscore.operators.facts import PURCHASE_AMOUNTS
from shelfscore.operators.measures import (
    CentsExpr,
    DistinctMeasures,
    Measures,
    MetricTable,
    money_columns,
    passthrough_columns,
)

# Purchase order cancellation reasons that are attributed to the supplier.
SUPPLIER_FAULT_REASONS = (
    "Supplier non fulfillment",
    "AUTO CANCELLED",
    "PO rejected on site (Quality issue)",
    "Stock not available",
)
IS_SUPPLIER_FAULT = is_in("cancel_reason", SUPPLIER_FAULT_REASONS)
IS_ON_TIME = "order_received_on_time = 1"
IS_NOT_CANCELLED = "cancel_reason IS NULL"


def purchase_order_metrics(fact: DataFrame) -> MetricTable:
    """Define metrics for fill rate, on-time delivery and supplier-caused cancellations."""
    order_conditions = {
        "po_orders": "true",
        "compliant_orders": "is_compliant",
        "on_time_orders": f"is_compliant AND {IS_ON_TIME}",
        "non_cancelled_orders": f"is_compliant AND {IS_NOT_CANCELLED}",
        "cancelled_orders": IS_SUPPLIER_FAULT,
    }
    is_fill_rate_eligible = "is_compliant AND order_status = 'done'"
    quantities = {
        "received_qty": f"if({is_fill_rate_eligible}, received_qty, 0)",
        "demanded_qty": f"if({is_fill_rate_eligible}, demanded_qty, 0)",
        "unfulfilled_qty": f"if({IS_SUPPLIER_FAULT}, demanded_qty, 0)",
        "received_qty_all": "received_qty",
        "demanded_qty_all": "demanded_qty",
    }
    columns = {
        **passthrough_columns(*order_conditions, *quantities),
        "fill_rate": safe_divide("received_qty", "demanded_qty"),
        "otd": safe_divide("on_time_orders", "non_cancelled_orders"),
    }
    order_counts = DistinctMeasures("po_order_id", order_conditions)
    measures = Measures(fact, sums=quantities, distinct=[order_counts])
    return MetricTable("purchase_order_metrics", measures, columns)


def rebate_metrics(fact: DataFrame) -> MetricTable:
    """Define metrics for rebates and net purchases in local currency."""
    amounts = passthrough_columns(*PURCHASE_AMOUNTS, "rebate", "rebate_wo_allowance")
    columns = {
        **money_columns(*amounts),
        "net_purchase": CentsExpr("calc_net_delivered - calc_net_return"),
    }
    return MetricTable(
        "rebate_metrics", Measures(fact, money=amounts, per_sku=True), columns
    )


def shrinkage_metrics(fact: DataFrame) -> MetricTable:
    """Define metrics for the value of expired stock and its share of retail revenue."""
    amounts = passthrough_columns(
        "spoilage_value_eur",
        "retail_revenue_eur",
        "spoilage_value_lc",
        "retail_revenue_lc",
    )
    spoilage_rate = safe_divide("spoilage_value_eur", "retail_revenue_eur")
    columns = {**money_columns(*amounts), "spoilage_rate": spoilage_rate}
    return MetricTable(
        "shrinkage_metrics", Measures(fact, money=amounts, per_sku=True), columns
    )


def delivery_cost_metrics(fact: DataFrame) -> MetricTable:
    """Define metrics for allocated distribution-centre cost."""
    costs = passthrough_columns("delivery_cost_eur", "delivery_cost_lc")
    return MetricTable(
        "delivery_cost_metrics", Measures(fact, sums=costs, per_sku=True), costs
    )


def price_index_metrics(fact: DataFrame) -> MetricTable:
    """Define the sales-weighted competitor price index, with its numerator and denominator."""
    measures = Measures(
        fact,
        sums={"price_index_numerator": "median_bp_index * sku_gpv_eur"},
        money={"price_index_weight": "sku_gpv_eur"},
    )
    columns = {
        **passthrough_columns("price_index_numerator"),
        **money_columns("price_index_weight"),
        "price_index": safe_divide("price_index_numerator", "price_index_weight / 100"),
    }
    return MetricTable("price_index_metrics", measures, columns)


def days_on_hand_expr(days_expr: str) -> str:
    """Build the days-on-hand expression: stock value / (monthly COGS / `days_expr`)."""
    return safe_divide("stock_value_eur", safe_divide("cogs_monthly_eur", days_expr))


def days_payable_metrics(fact: DataFrame) -> MetricTable:
    """Define metrics for days on hand (`doh`) and payment days net of days on hand (`dpo`)."""
    measures = Measures(
        fact,
        money=passthrough_columns("stock_value_eur", "cogs_monthly_eur"),
        maxima=passthrough_columns("payment_days", "days_in_month", "days_in_quarter"),
        per_sku=True,
    )
    doh = days_on_hand_expr(
        f"if(time_granularity = '{MONTHLY}', days_in_month, days_in_quarter / 3)"
    )
    columns = {
        **passthrough_columns("payment_days"),
        **money_columns(*measures.money),
        **passthrough_columns("days_in_month", "days_in_quarter"),
        "doh": doh,
        "dpo": f"payment_days - {doh}",
    }
    return MetricTable("days_payable_metrics", measures, columns)
