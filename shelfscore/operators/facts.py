"""Builds the nine monthly fact tables. Each row has a market, a month and the nine dimensions.

The `window` argument is the date range to load, which allows full or incremental rebuilds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfscore.columns import (
    CURRENCIES,
    PRODUCT_ATTRIBUTES,
    DIMENSIONS,
    MARKET_COL,
    PRODUCT_KEY,
    SUPPLIER_KEY,
)
from shelfscore.functions.dates import DateRange, month_start_expr, period_columns
from shelfscore.functions.numbers import money_sum, safe_divide
from shelfscore.functions.payment_terms import payment_days
from shelfscore.functions.text import fill_unknown, is_in, coalesce_unknown
from shelfscore.operators.orders import BASKET_VALUES, LINE_KEY, SALES_MEASURES
from shelfscore.operators.products import ProductLookup
from shelfscore.operators.relational import aggregate, lookup
from shelfscore.operators.sourcing import COMPLETION_TIMES
from shelfscore.settings import Settings

PLANNER = "Demand Planner"

# Front-margin terms are already included in the cost price, so they do not count as rebates.
IS_REBATE = "trading_term_type <> 'Frontmargin'"
PURCHASE_AMOUNTS = (
    "calc_gross_delivered",
    "calc_gross_return",
    "calc_net_delivered",
    "calc_net_return",
)


def financial_month_fact(order_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return order lines with dimensions, keeping basket values on one line per order and supplier.

    This avoids double counting orders when a basket column is summed by supplier. Amount columns
    missing from `order_lines` are omitted.
    """
    measures = (*SALES_MEASURES, "basket")
    amount_columns = [
        *(f"{measure}_{c}" for c in CURRENCIES for measure in measures),
        "gbv_eur",
    ]
    # Each window partition holds at most one order, which is a single source row.
    row_number_expr = (
        "row_number() OVER (PARTITION BY supplier_id, order_id ORDER BY sku, line_no)"
    )
    return order_lines.selectExpr("*", f"{row_number_expr} AS place").selectExpr(
        *LINE_KEY,
        *period_columns("order_date", settings.run_date),
        "warehouse_id",
        "analytical_customer_id",
        "sku",
        *DIMENSIONS,
        "quantity_sold",
        *(
            f"if(place = 1, {name}, 0) AS {name}" if name in BASKET_VALUES else name
            for name in amount_columns
            if name in order_lines.columns
        ),
    )


def rebate_month_fact(
    rebate_lines: DataFrame,
    products: ProductLookup,
    window: DateRange,
    settings: Settings,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rebates, deliveries and returns by SKU, booked supplier, month and `keep` columns.

    The full amounts are duplicated for every supplier mapped to the SKU in the product master.
    """
    rebate_wo_allowance_expr = (
        "if(trading_term_name <> 'Distribution Allowance', rebate, NULL)"
    )
    totals = aggregate(
        rebate_lines.filter(f"{IS_REBATE} AND {window.holds('rebate_month')}"),
        [
            MARKET_COL,
            *fill_unknown("sku"),
            f"{coalesce_unknown('supplier_id')} AS booked_supplier_id",
            f"{month_start_expr('rebate_month')} AS month",
            *keep,
        ],
        *(
            f"{money_sum(amount)} AS {amount}"
            for amount in (*PURCHASE_AMOUNTS, "rebate")
        ),
        f"{money_sum(rebate_wo_allowance_expr)} AS rebate_wo_allowance",
    )
    return products.per_supplier(totals).selectExpr(
        *PRODUCT_KEY,
        *period_columns("month", settings.run_date),
        "booked_supplier_id AS supplier_id",
        "principal_supplier_id",
        *PRODUCT_ATTRIBUTES,
        "supplier_id AS mapped_supplier_id",
        *PURCHASE_AMOUNTS,
        "rebate",
        "rebate_wo_allowance",
        *keep,
    )


def efficiency_month_fact(
    stock: DataFrame, products: ProductLookup, window: DateRange, settings: Settings
) -> DataFrame:
    """Enrich the store assortment report with product master dimensions, preserving its grain."""
    stock_in_window = stock.filter(window.holds("stock_month")).drop("supplier_id")
    return products.at_warehouse(stock_in_window).selectExpr(
        *PRODUCT_KEY,
        "warehouse_id",
        *period_columns("stock_month", settings.run_date),
        *DIMENSIONS,
        "is_listed",
        "sku_age",
        "sku_efficiency",
        "avg_qty_sold",
        "new_availability",
        "available_weight * forecast_qty AS availability_num",
        "total_weight * forecast_qty AS availability_den",
        "sold_items",
        "gpv_eur",
    )


def listed_sku_month_fact(
    stock: DataFrame, products: ProductLookup, window: DateRange, settings: Settings
) -> DataFrame:
    """Return one row per SKU, supplier and month for SKUs listed at any warehouse."""
    listed_skus = stock.filter(
        f"is_listed AND {window.holds('stock_month')}"
    ).selectExpr(*PRODUCT_KEY, f"{month_start_expr('stock_month')} AS month")
    return products.per_supplier(listed_skus.distinct()).selectExpr(
        *PRODUCT_KEY, *period_columns("month", settings.run_date), *DIMENSIONS
    )


def shrinkage_month_fact(
    stock: DataFrame, products: ProductLookup, window: DateRange, settings: Settings
) -> DataFrame:
    """Aggregate the cost of expired stock and the retail revenue by known SKU, supplier and month."""
    expired_qty_expr = """aggregate(stock_moves, 0L, (total, move) ->
        total + if(move.reason = 'Store Expired', coalesce(move.movement_qty, 0), 0))"""
    amount_exprs = {}
    for currency in CURRENCIES:
        amount_exprs[f"spoilage_value_{currency}"] = f"expired_qty * wac_{currency}"
        amount_exprs[f"retail_revenue_{currency}"] = (
            f"retail_revenue_{currency} * is_sales_considered"
        )
    dark_store_stock = stock.filter(f"is_dark_store AND {window.holds('stock_month')}")
    booked_totals = aggregate(
        dark_store_stock.selectExpr("*", f"{expired_qty_expr} AS expired_qty"),
        [
            *PRODUCT_KEY,
            "supplier_id AS booked_supplier_id",
            f"{month_start_expr('stock_month')} AS month",
        ],
        *(f"sum({expr}) AS {name}" for name, expr in amount_exprs.items()),
    )
    totals = aggregate(
        lookup(booked_totals, products.greatest_per_sku(), PRODUCT_KEY, "inner"),
        [
            *PRODUCT_KEY,
            "month",
            "coalesce(booked_supplier_id, supplier_id) AS supplier_id",
            "principal_supplier_id",
            *PRODUCT_ATTRIBUTES,
        ],
        *(f"{money_sum(name)} AS {name}" for name in amount_exprs),
    )
    return totals.selectExpr(
        *PRODUCT_KEY,
        *period_columns("month", settings.run_date),
        *DIMENSIONS,
        *amount_exprs,
    )


def delivery_cost_month_fact(
    transfers: DataFrame,
    warehouses: DataFrame,
    cost_sheet: DataFrame,
    products: ProductLookup,
    window: DateRange,
    settings: Settings,
) -> DataFrame:
    """Allocate distribution centre costs to each SKU and month by quantity shipped.

    `cost_sheet` must already be parsed. Rows for the same country and month are summed, because
    corrections are entered as additional rows.
    """
    distribution_centres = warehouses.filter("is_distribution_center").selectExpr(
        "warehouse_id AS src_warehouse_id",
        f"{coalesce_unknown('trim(country_name)')} AS country_name",
    )
    completed_transfers = transfers.selectExpr(
        "*", f"{month_start_expr(f'array_min({COMPLETION_TIMES})')} AS month"
    ).filter(window.holds("month"))
    country_month_key = (MARKET_COL, "country_name", "month")
    shipped_lines = lookup(
        completed_transfers, distribution_centres, ["src_warehouse_id"], "inner"
    ).selectExpr(*country_month_key, "inline(products)")
    sku_quantities = aggregate(
        shipped_lines,
        [*country_month_key, *fill_unknown("sku")],
        "coalesce(sum(quantity), 0) AS inbound_qty",
    )
    country_totals = aggregate(
        sku_quantities, country_month_key, "sum(inbound_qty) AS country_qty"
    )
    costs = aggregate(
        cost_sheet,
        ["country_name", "cost_month AS month"],
        *(f"sum(cost_{currency}) AS cost_{currency}" for currency in CURRENCIES),
    )
    with_costs = lookup(
        sku_quantities,
        lookup(country_totals, costs, ["country_name", "month"]),
        country_month_key,
    )
    share_expr = safe_divide("inbound_qty", "country_qty")
    allocation_basis = (
        share_expr if settings.dc_cost_is_monthly_total else "inbound_qty"
    )
    return products.per_supplier(with_costs).selectExpr(
        MARKET_COL,
        "country_name",
        "sku",
        *period_columns("month", settings.run_date),
        *DIMENSIONS,
        "inbound_qty",
        f"{share_expr} AS inbound_share",
        *(
            f"{allocation_basis} * cost_{currency} AS delivery_cost_{currency}"
            for currency in CURRENCIES
        ),
    )


def purchase_order_month_fact(
    purchase_orders: DataFrame,
    products: ProductLookup,
    window: DateRange,
    settings: Settings,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Aggregate demanded and received quantities by purchase order and SKU, with a compliance flag.

    `keep` lists additional purchase order columns to pass through.
    """
    status_columns = (
        "created_by",
        "order_status",
        "cancel_reason",
        "order_received_on_time",
    )
    deliveries = (
        purchase_orders.filter(window.through(settings.run_date).holds("create_date"))
        .selectExpr("* EXCEPT (products_purchased)", "inline(products_purchased)")
        .selectExpr(
            "*",
            "posexplode_outer(receiving.received_qty) AS (delivery_no, delivered_qty)",
        )
    )
    po_lines = aggregate(
        deliveries,
        [
            "po_order_id",
            MARKET_COL,
            "warehouse_id",
            "create_date",
            *fill_unknown("sku", "supplier_id"),
            *status_columns,
            *keep,
        ],
        "coalesce(sum(if(delivery_no > 0, 0, demanded_qty)), 0) AS demanded_qty",
        "coalesce(sum(delivered_qty), 0) AS received_qty",
    )
    is_planner_market = is_in(MARKET_COL, settings.planner_markets)
    return products.at_own_warehouse(
        po_lines, ("principal_supplier_id", *PRODUCT_ATTRIBUTES)
    ).selectExpr(
        "po_order_id",
        "sku",
        MARKET_COL,
        "warehouse_id",
        "create_date",
        *period_columns("create_date", settings.run_date),
        *DIMENSIONS,
        *status_columns,
        f"NOT {is_planner_market} OR created_by <=> '{PLANNER}' AS is_compliant",
        "demanded_qty",
        "received_qty",
        *keep,
    )


def price_index_month_fact(
    benchmarks: DataFrame,
    products: ProductLookup,
    window: DateRange,
    settings: Settings,
) -> DataFrame:
    """Return each month's distinct competitor price observations, repeated per supplier of the SKU."""
    observations = benchmarks.filter(
        window.through(settings.run_date).holds("stamp_week")
    ).selectExpr(
        *PRODUCT_KEY,
        f"{month_start_expr('stamp_week')} AS month",
        "median_bp_index",
        "sku_gpv_eur",
    )
    return products.per_supplier(observations.distinct()).selectExpr(
        *PRODUCT_KEY,
        *period_columns("month", settings.run_date),
        *DIMENSIONS,
        "median_bp_index",
        "sku_gpv_eur",
    )


def payment_term_days(accounts: DataFrame) -> DataFrame:
    """Parse each supplier account's payment term into a number of days."""
    return accounts.selectExpr(
        "account_id",
        *SUPPLIER_KEY,
        "payment_term",
        f"{payment_days('payment_term')} AS payment_days",
    )


def days_payable_month_fact(
    stock: DataFrame,
    accounts: DataFrame,
    products: ProductLookup,
    window: DateRange,
    settings: Settings,
) -> DataFrame:
    """Aggregate month-end stock value and COGS by SKU and booked supplier, and join payment days."""
    amount_columns = ("stock_value_eur", "cogs_monthly_eur")
    monthly_stock = aggregate(
        stock.filter(window.holds("stock_month")),
        [
            *PRODUCT_KEY,
            *fill_unknown("supplier_id"),
            f"{month_start_expr('stock_month')} AS month",
        ],
        *(f"sum({amount}) AS {amount}" for amount in amount_columns),
    )
    payment_terms = aggregate(
        payment_term_days(accounts), SUPPLIER_KEY, "max(payment_days) AS payment_days"
    )
    quarter_start = "trunc(month, 'quarter')"
    return products.for_own_supplier(
        lookup(monthly_stock, payment_terms, SUPPLIER_KEY)
    ).selectExpr(
        *PRODUCT_KEY,
        *period_columns("month", settings.run_date),
        *DIMENSIONS,
        *amount_columns,
        "day(last_day(month)) AS days_in_month",
        f"datediff(add_months({quarter_start}, 3), {quarter_start}) AS days_in_quarter",
        "payment_days",
    )
