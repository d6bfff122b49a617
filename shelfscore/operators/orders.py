"""Explode customer orders into order lines and compute their monetary measures."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from shelfscore.columns import COUNTRY_COL, CURRENCIES, DIMENSIONS, MARKET_COL
from shelfscore.functions.dates import DateRange, partition_month
from shelfscore.functions.numbers import money, safe_divide, divide_half_up
from shelfscore.operators.products import ProductLookup
from shelfscore.operators.relational import (
    aggregate,
    broadcast_if_small,
    lookup,
    widen_money,
)
from shelfscore.sources.schemas import ITEM_AMOUNT_FIELDS
from shelfscore.sources.scratch import stage

LINE_KEY = ("order_id", "line_no", MARKET_COL, "order_date")
SALES_MEASURES = ("net_sales", "cogs", "funding", "promo_sales", "discount")

# Order-level values, repeated on every line of the order.
BASKET_VALUES = {
    "basket_eur": "order_value_euro.total_amt_paid_net_eur",
    "basket_lc": "order_value_lc.total_amt_paid_net_lc",
    "gbv_eur": "order_value_euro.amt_gbv_eur",
}

_SALE_COLUMNS = ("warehouse_id", "analytical_customer_id", "sku", "quantity_sold")
_AMOUNT_COLUMNS = tuple(
    f"{measure}_{currency}" for currency in CURRENCIES for measure in SALES_MEASURES
)
LINE_AMOUNTS = (*_AMOUNT_COLUMNS, *BASKET_VALUES)

_LOOKUP_COLUMNS = (*DIMENSIONS, "supplier_name", "mapping_type")
_PRICE_FIELDS = (
    "unit_price_listed",
    "unit_price_paid",
    "unit_discount",
    "unit_cost",
    "total_amt_paid",
)
_QUANTITY_FIELDS = (
    "quantity_ordered",
    "quantity_delivered",
    "quantity_returned",
    "quantity_sold",
)
_ITEM_FIELDS = {
    **{quantity: quantity for quantity in _QUANTITY_FIELDS},
    **{f"{amount}_eur": f"value_euro.{amount}_eur" for amount in ITEM_AMOUNT_FIELDS},
    **{f"{amount}_lc": f"value_lc.{amount}_lc" for amount in ITEM_AMOUNT_FIELDS},
}


def completed_orders(orders: DataFrame, window: DateRange) -> DataFrame:
    """Filter to successful dark-store orders in `window` and add `order_date`. Does not deduplicate."""
    return orders.filter(
        f"is_dark_store AND is_successful AND {window.holds('order_created_date_lt')}"
    ).selectExpr("*", "cast(order_created_date_lt AS date) AS order_date")


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate by `order_id`, keeping the first record by file path and row index.

    Only IDs are shuffled to find duplicates. The full order rows are not shuffled unless the set
    of duplicated IDs is too large to broadcast.
    """
    with_position = orders.selectExpr(
        "*", "struct(_metadata.file_path, _metadata.row_index) AS copy"
    )
    id_counts = aggregate(
        with_position, ["order_id"], "min(copy) AS first_copy", "count(*) AS copies"
    )
    duplicates = broadcast_if_small(
        stage(id_counts.filter("copies > 1").drop("copies"), "copies")
    )
    deduped = lookup(with_position, duplicates, ["order_id"]).filter(
        "first_copy IS NULL OR first_copy = copy"
    )
    return deduped.drop("copy", "first_copy")


def _explode_items(
    orders: DataFrame,
    header_exprs: Sequence[str],
    fields: Mapping[str, str],
    from_files: bool = False,
) -> DataFrame:
    """Deduplicate orders and explode them into one row per item.

    Each row has the line key, `header_exprs`, `sku` and the item `fields`. Items pass through
    deduplication as one array per field, so Spark can prune unused fields from both the shuffle
    and the Parquet scan, which it cannot do for an array of structs.
    """
    projected = orders.selectExpr(
        "order_id",
        MARKET_COL,
        "order_date",
        *header_exprs,
        "order_items.sku AS skus",
        *(f"order_items.{field} AS {name}" for name, field in fields.items()),
    )
    deduped = (
        _deduplicate_orders(projected)
        if from_files
        else projected.dropDuplicates(["order_id"])
    )
    return deduped.selectExpr(
        "*", "posexplode_outer(skus) AS (position, sku)"
    ).selectExpr(
        f"* EXCEPT (skus, position, {', '.join(fields)})",
        "coalesce(position, 0) + 1 AS line_no",
        *(f"get({name}, position) AS {name}" for name in fields),
    )


def build_order_lines(
    orders: DataFrame, extra_columns: Sequence[str] = (), from_files: bool = False
) -> DataFrame:
    """Build order lines with all measures, plus the order's basket values and `extra_columns`.

    Set `from_files` when `orders` is selected directly from a file source. Duplicates are then
    detected eagerly, which avoids shuffling the items.
    """
    header_exprs = [
        "warehouse_id",
        "analytical_customer_id",
        "NOT is_cancelled AND order_status = 'sent' AS was_sent",
        *(f"{field} AS {name}" for name, field in BASKET_VALUES.items()),
        *extra_columns,
    ]
    items = _explode_items(orders, header_exprs, _ITEM_FIELDS, from_files)
    with_base_amounts = items.selectExpr(
        "*",
        *(
            f"{money(f'unit_price_paid_{c} * quantity_sold')} AS sold_{c}"
            for c in CURRENCIES
        ),
        *(
            f"total_amt_paid_{c} - total_amt_paid_net_{c} AS vat_{c}"
            for c in CURRENCIES
        ),
    )
    return with_base_amounts.selectExpr(
        *LINE_KEY,
        *_SALE_COLUMNS,
        "coalesce(quantity_returned > 0, false) AS is_returned",
        "coalesce(was_sent AND quantity_ordered <> quantity_delivered, false) AS is_partial",
        *(
            f"{expr} AS {name}_{currency}"
            for currency in CURRENCIES
            for name, expr in _sales_measure_exprs(currency).items()
        ),
        *BASKET_VALUES,
        *extra_columns,
    )


def _sales_measure_exprs(currency: str) -> dict[str, str]:
    price = f"unit_price_paid_{currency}"
    cost = f"unit_cost_{currency}"
    gross = f"total_amt_paid_{currency}"
    net = f"total_amt_paid_net_{currency}"
    discount = f"unit_discount_{currency}"
    sold = f"sold_{currency}"
    vat = f"vat_{currency}"
    return {
        "net_sales": net,
        "cogs": f"amt_cogs_{currency}",
        "funding": f"coalesce(supplier_funded_{currency}, 0)",
        "promo_sales": f"if({discount} > 0, {net}, 0)",
        "amount_ordered": f"{price} * quantity_ordered",
        "amount_delivered": f"{price} * quantity_delivered",
        "amount_sold": sold,
        "cogs_ordered": f"{cost} * quantity_ordered",
        "cogs_delivered": f"{cost} * quantity_delivered",
        "sold_net": f"if({price} > 0, {safe_divide(f'{sold} * {net}', gross)}, 0)",
        "discount": safe_divide(
            f"coalesce({discount} * quantity_sold, 0)", safe_divide(gross, net)
        ),
        "vat_amount": f"if({price} > 0, {divide_half_up(f'{sold} * {vat}', gross)}, {sold})",
        "vat_pct": f"if({net} = 0, 0, {divide_half_up(vat, net)})",
    }


def order_line_values(lines: DataFrame) -> DataFrame:
    """Drop the order-level basket values from order lines and widen the monetary columns."""
    return widen_money(lines.drop(*BASKET_VALUES))


def order_line_prices(orders: DataFrame) -> DataFrame:
    """Return unit prices and VAT per line, with the order's location, status and payment method."""
    order_columns = (
        "warehouse_id",
        "platform_vendor_id",
        "order_status",
        "payment_method",
    )
    fields = {**_ITEM_FIELDS, "pickup_issue": "pickup_issue"}
    amount_exprs = []
    for currency in CURRENCIES:
        gross = f"total_amt_paid_{currency}"
        net = f"total_amt_paid_net_{currency}"
        vat = divide_half_up(f"unit_price_paid_{currency} * ({gross} - {net})", gross)
        amount_exprs += [
            *(f"{price}_{currency}" for price in _PRICE_FIELDS),
            f"{vat} AS vat_unit_{currency}",
        ]
    lines = _explode_items(
        orders, [COUNTRY_COL, "currency_code", *order_columns], fields
    ).selectExpr(
        "order_id",
        "line_no",
        MARKET_COL,
        COUNTRY_COL,
        "currency_code",
        "order_date",
        *order_columns,
        "sku",
        *_QUANTITY_FIELDS,
        "pickup_issue",
        *amount_exprs,
    )
    return widen_money(lines)


def sales_lines(lines: DataFrame, amounts: Collection[str] = LINE_AMOUNTS) -> DataFrame:
    """Select the IDs, quantity sold and requested `amounts` from order lines."""
    return lines.selectExpr(
        *LINE_KEY, *_SALE_COLUMNS, *(name for name in LINE_AMOUNTS if name in amounts)
    )


def with_product_dimensions(
    lines: DataFrame, products: ProductLookup, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Enrich order lines with supplier, brand and categories without adding or dropping rows."""
    return products.at_warehouse(lines, _LOOKUP_COLUMNS).selectExpr(
        *LINE_KEY,
        *_SALE_COLUMNS,
        "is_returned",
        "is_partial",
        *LINE_AMOUNTS,
        *_LOOKUP_COLUMNS,
        *extra_columns,
    )


def order_lines(enriched_lines: DataFrame, run_date: date) -> DataFrame:
    """Prepare enriched lines for output: drop order-level values and add the partition column."""
    return enriched_lines.drop(*BASKET_VALUES).selectExpr(
        "*", partition_month("order_date", run_date)
    )
