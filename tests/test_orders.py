from datetime import date, datetime
from decimal import Decimal

import pytest

from shelfscore.functions.dates import DateRange
from shelfscore.operators.orders import (
    completed_orders,
    order_line_prices,
    build_order_lines,
)
from tests.support import collect_as_dict, make_raw_table


def order(order_id, items, **overrides):
    timestamps = {"order_created_date_lt": datetime(2026, 4, 20, 23, 59, 59)}
    flags = {"is_dark_store": True, "is_successful": True}
    return {
        "order_id": order_id,
        "order_items": items,
        **timestamps,
        **flags,
        **overrides,
    }


def item(sku, quantity, unit_price, gross, net, discount=None):
    amounts = {
        "unit_price_paid_eur": unit_price,
        "total_amt_paid_eur": gross,
        "total_amt_paid_net_eur": net,
        "unit_discount_eur": discount,
    }
    values = {
        name: Decimal(amount) for name, amount in amounts.items() if amount is not None
    }
    return {"sku": sku, "quantity_sold": quantity, "value_euro": values}


def make_order_lines(spark, orders):
    orders_df = make_raw_table(spark, "customer_orders", orders)
    return build_order_lines(
        completed_orders(orders_df, DateRange(None, date(2026, 4, 20)))
    )


def test_completed_orders_are_deduplicated_and_exploded_into_lines(spark):
    duplicate_order = order(1, [{"sku": "a"}, None, {"sku": "a"}])
    orders = [
        duplicate_order,
        duplicate_order,
        order(2, []),
        order(3, None),
        order(4, [], is_successful=None),
    ]
    orders.append(order(5, [], order_created_date_lt=datetime(2026, 4, 21)))
    assert collect_as_dict(
        make_order_lines(spark, orders), "(order_id, line_no)", "(sku, is_partial)"
    ) == {
        (1, 1): ("a", False),
        (1, 2): (None, False),
        (1, 3): ("a", False),
        (2, 1): (None, False),
        (3, 1): (None, False),
    }


def test_vat_and_discount_handle_zero_and_null_amounts(spark):
    items = [
        item("plain", 2, "6", "12", "10", discount="1.2"),
        item("half a cent", 1, "0.05", "10", "9"),
        item("free", 1, "0", "0", "0", discount="3"),
        item("unpaid", 1, "5", "0", "0"),
        item("unpriced", 1, None, "12", "10"),
    ]
    amounts_expr = (
        "(sold_net_eur, discount_eur, double(vat_amount_eur), double(vat_pct_eur))"
    )
    assert collect_as_dict(
        make_order_lines(spark, [order(1, items)]), "sku", amounts_expr
    ) == {
        "plain": pytest.approx((10, 2, 2, 0.2)),
        "half a cent": pytest.approx((0.045, 0, 0.01, 0.11)),
        "free": (0, None, 0, 0),
        "unpaid": (None, None, None, 0),
        "unpriced": (0, 0, None, 0.2),
    }


def test_vat_per_unit_rounds_half_away_from_zero(spark):
    items = [
        item("plain", 2, "6", "12", "10"),
        item("half a cent", 1, "0.05", "10", "9"),
        item("refund", 1, "-0.05", "-10", "-9"),
        item("free", 1, "5", "0", "0"),
        item("unpriced", 1, None, "12", "10"),
    ]
    orders_df = make_raw_table(
        spark, "customer_orders", [order(1, items, payment_method=" card")] * 2
    )
    prices_df = order_line_prices(
        completed_orders(orders_df, DateRange(None, date(2026, 4, 20)))
    )
    assert collect_as_dict(
        prices_df, "sku", "(line_no, string(vat_unit_eur), payment_method)"
    ) == {
        "plain": (1, "1.00", " card"),
        "half a cent": (2, "0.01", " card"),
        "refund": (3, "-0.01", " card"),
        "free": (4, None, " card"),
        "unpriced": (5, None, " card"),
    }
