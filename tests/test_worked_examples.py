"""Test the business rules on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from shelfscore.columns import DIMENSIONS, SCORECARD_KEY, MARKET_PERIOD_KEY
from shelfscore.functions.dates import Calendar, DateRange
from shelfscore.operators import (
    analysis,
    assortment,
    catalog,
    classic,
    facts,
    master,
    scoring,
    sourcing,
    supply,
)
from shelfscore.operators.orders import LINE_AMOUNTS
from shelfscore.operators.products import ProductLookup
from shelfscore.operators.rollup import roll_up
from shelfscore.operators.series import TOTAL_LEVEL, Scope
from shelfscore.settings import DEFAULT_SETTINGS, Settings
from tests.support import make_df, collect_as_dict, make_raw_table

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
DATE_RANGE = DateRange(JANUARY, date(2026, 4, 30))
DIVISION_SCOPE = Scope(
    Calendar.two_years(DEFAULT_SETTINGS.run_date), ("division",), (TOTAL_LEVEL,)
)
PERIOD_KEY = dict(
    zip(SCORECARD_KEY, ("M", "Monthly", "2026-01-01", "division", "supplier"))
)


def totals(spark, columns, rows):
    """Build January totals for suppliers numbered from 0; untyped `columns` default to double."""
    fields = [f"{c} string" for c in SCORECARD_KEY] + [
        c if " " in c else f"{c} double" for c in columns
    ]
    keyed_rows = [
        {**PERIOD_KEY, "brand_sup": str(i), "entity_key": str(i), **r}
        for i, r in enumerate(rows)
    ]
    return make_df(spark, ", ".join(dict.fromkeys(fields)), keyed_rows)


def make_fact_df(spark, schema, rows):
    """Build fact rows for market 'M' with all dimensions set to 's'; the month defaults to January."""
    default_month = (
        [] if "month_start" in schema else [f"DATE'{JANUARY}' AS month_start"]
    )
    constants = [
        "'M' AS global_entity_id",
        *default_month,
        *(f"'s' AS {c}" for c in DIMENSIONS),
    ]
    return make_df(spark, schema, rows).selectExpr("*", *constants)


def by_period(table, metrics_expr):
    return collect_as_dict(roll_up(DIVISION_SCOPE, table), "time_period", metrics_expr)


@pytest.fixture(scope="module")
def lookup(spark):
    """Map SKU 'a' to supplier '1' at store 'w' and to supplier '2' at store 'v'."""
    df = make_fact_df(
        spark, "warehouse_id string, supplier string", [("w", "1"), ("v", "2")]
    )
    return ProductLookup(
        df.drop("supplier_id").selectExpr(
            "*",
            "supplier AS supplier_id",
            "'a' AS sku",
            "'name' AS supplier_name",
            "'qc_catalog' AS mapping_type",
            "month_start AS updated_at",
        )
    )


def test_scoring_params(spark):
    # Back margins .02 .04 .06 .20: quartiles .02 and .06, interquartile mean .04, overall .08.
    # Front margins .10 .20 .30 .40: start threshold .12, P75 .30, mean from .12 to P75 .25, overall .25.
    defaults = {
        "net_sales_eur": 2000,
        "net_sales_lc": 100,
        "cogs_lc": 50,
        "funding_lc": 5,
    }
    margins = [(2, 5), (4, 15), (6, 25), (20, 35)]
    rows = [
        {**defaults, "rebate": back, "front_margin_amt_lc": front}
        for back, front in margins
    ]
    rows.append(
        {**defaults, "net_sales_eur": 1000, "rebate": 90, "front_margin_amt_lc": 90}
    )
    rows.append({**defaults, "global_entity_id": "KB_XB", "front_margin_amt_lc": 60})
    rows.append({**defaults, "global_entity_id": "no costs", "cogs_lc": 0, "rebate": 5})
    params_df = scoring.scoring_params(
        totals(spark, scoring.MARGIN_INPUTS, rows), DEFAULT_SETTINGS
    )
    assert collect_as_dict(
        params_df, "global_entity_id", f"({', '.join(params_df.columns[2:])})"
    ) == {
        "M": approx((0.02, 0.08, 0.12, 0.30625, 0.05, 0.025, 0.10)),
        "KB_XB": approx((None, None, 0.65, 0.70, 0.13, 0.065, 0.26)),
    }


def test_market_yoy(spark):
    markets = [
        ("M", 2000, 150, 1, 100),
        ("M", 2000, 350, 1, 300),
        ("M", 2000, 999, 0, 0),
    ]
    markets += [
        ("M", 1000, 999, 1, 1),
        ("flat", 2000, 90, 1, 100),
        ("boom", 2000, 300, 1, 100),
    ]
    rows = [
        dict(zip(("global_entity_id", *scoring.GROWTH_INPUTS), row)) for row in markets
    ]
    growth_df = scoring.market_yoy(
        totals(spark, scoring.GROWTH_INPUTS, rows), DEFAULT_SETTINGS
    )
    assert collect_as_dict(
        growth_df, "global_entity_id", "(supplier_count, market_yoy_lc, yoy_max)"
    ) == {
        "M": approx((2, 0.25, 0.3)),
        "flat": approx((1, -0.1, 0.2)),
        "boom": approx((1, 2, 0.7)),
    }


SUPPLIER_METRICS = {
    **{
        "net_sales_eur": 2000,
        "net_sales_lc": 400,
        "cogs_lc": 300,
        "front_margin_amt_lc": 100,
    },
    **{"funding_lc": 20, "rebate": 40, "discount_lc": 100, "promo_sales_lc": 160},
    **{"fill_rate": 0.9, "otd": 0.8, "yoy_growth_eur": 0.05, "yoy_growth_lc": 0.5},
    **{
        "weight_efficiency": 30,
        "gpv_eur": 50,
        "price_index": 101,
        "spoilage_rate": 0.02,
    },
    **{
        "basket_lc": 900,
        "total_orders": 30,
        "total_customers": 20,
        "market_customers": 80,
    },
    **{
        "stock_value_eur": 600,
        "cogs_monthly_eur": 310,
        "days_in_month": 31,
        "delivery_cost_lc": 4,
    },
}


def test_supplier_ratios_use_latest_monthly_thresholds_for_ytd(spark):
    ytd = {"time_granularity": "YTD", "time_period": "YTD-2025", "rebate": None}
    rows = [
        SUPPLIER_METRICS,
        SUPPLIER_METRICS | ytd,
        SUPPLIER_METRICS | {"net_sales_eur": 1000},
    ]
    months = [
        {"bm_start": 0.01, "yoy_max": 0.3},
        {"time_period": "2026-03-01", "bm_start": 0.03},
    ]
    thresholds_df = totals(spark, scoring.THRESHOLD_COLUMNS, months).drop(
        "time_granularity", *SCORECARD_KEY[3:]
    )
    growth_df = thresholds_df.select(
        "global_entity_id", "time_period", "yoy_max"
    ).dropna()
    ratios_df = scoring.supplier_ratios(
        totals(spark, SUPPLIER_METRICS, rows),
        thresholds_df.drop("yoy_max"),
        growth_df,
        DEFAULT_SETTINGS,
    )
    ratio_columns = ", ".join(f"ratio_{name}" for name in scoring.POINTS)
    assert collect_as_dict(
        ratios_df, "time_period", f"({ratio_columns}, bm_start, yoy_max)"
    ) == {
        "2026-01-01": approx((0.9, 0.8, 0.05, 0.6, 0.2, 0.1, 0.3, 0.01, 0.3)),
        "YTD-2025": approx((0.9, 0.8, 0.05, 0.6, 0.2, None, 0.3, 0.03, None)),
    }


def test_master_ratios(spark):
    ratios_df = master.master_ratios(
        totals(spark, SUPPLIER_METRICS, [SUPPLIER_METRICS])
    )
    actual = {
        c.removeprefix("ratio_"): v
        for c, v in ratios_df.drop(*SCORECARD_KEY).first().asDict().items()
    }
    assert actual == approx(
        {
            **{
                "otd": 0.8,
                "fill_rate": 0.9,
                "price_index": 101,
                "spoilage": 0.02,
                "yoy": 0.5,
            },
            **{"efficiency": 0.6, "back_margin": 0.1, "front_margin": 0.3, "gbd": 0.2},
            **{"promo": 0.4, "abv": 30, "frequency": 1.5, "penetration": 25, "doh": 60},
            **{"delivery_cost": 0.01, "net_profit": 0.4},
        }
    )


def test_radar_includes_unscored_sales_in_denominator(spark):
    fields = (
        "global_entity_id",
        "segment",
        "supplier_name",
        "wscore_num_yoy",
        "wscore_denom",
    )
    rows = [("M", "Niche", "A", 1000, 100), ("M", "Niche", "B", None, 100)]
    rows += [("M", "Standard", "C", 400, 200), ("N", "Long Tail", "D", 600, 600)]
    columns = ["segment string", "supplier_name string", "wscore_denom"]
    columns += [f"wscore_num_{axis}" for axis in master.RADAR_AXES]
    radar_df = master.radar_benchmarks(
        totals(spark, columns, [dict(zip(fields, r)) for r in rows])
    )
    growth_df = radar_df.filter("metric_name = 'Growth YoY'")
    assert collect_as_dict(growth_df, "benchmark_label", "metric_value") == approx(
        {"A": 100, "C": 20, "D": 10, "Niche": 50, "Standard": 20, "Long Tail": 10}
        | {"M": 35, "N": 10, "Global": 20}
    )
    assert radar_df.count() == 9


def test_top_suppliers_break_near_ties_by_sales(spark):
    scores = [(80.0000004, 20_000), (80, 30_000), (99, 10_000), (None, 50_000)]
    scores += [(90, 10_001), (1, 99_999)]
    columns = [
        *scoring.SCORE_COLUMNS,
        "net_sales_lc",
        "segment string",
        "supplier_name string",
    ]
    df = totals(
        spark,
        columns,
        [{"total_score": score, "net_sales_lc": sales} for score, sales in scores],
    )
    assert collect_as_dict(master.top_suppliers(df, 3), "place", "entity_key") == {
        1: "4",
        2: "1",
        3: "0",
    }


SHELF_SCHEMA = """sku string, warehouse_id string, month_start date, is_listed boolean, sku_age int,
    sku_efficiency string, avg_qty_sold double, new_availability double, gpv_eur int"""


@pytest.fixture(scope="module")
def shelves(spark):
    rows = [
        ("a", "w", JANUARY, True, 90, "efficient_sku", 1.0, 0.5, 100),
        ("b", "w", JANUARY, True, 200, "slow_mover", 0.5, 0.7996, 40),
        ("c", "w", JANUARY, True, 200, "zero_mover", None, 0.99, None),
        ("d", "w", JANUARY, True, 30, "zero_mover", 0.0, 1.0, 0),
        ("e", "w", JANUARY, True, 29, "slow_mover", 0.0, 1.0, 20),
        ("f", "w", JANUARY, False, 200, "efficient_sku", 9.0, 1.0, 40),
        ("g", "w", JANUARY, True, 89, "efficient_sku", 2.0, 1.0, 0),
        ("a", "v", FEBRUARY, True, 120, "zero_mover", 0.0, 1.0, 50),
        ("a", "u", FEBRUARY, True, 120, "zero_mover", 0.0, 1.0, 30),
    ]
    constants = ("1 AS sold_items", "1D AS availability_num", "2D AS availability_den")
    return make_fact_df(spark, SHELF_SCHEMA, rows).selectExpr("*", *constants)


def test_efficiency_metrics(shelves):
    # In January only 'a' and (after rounding) 'b' are classified, so half of the 200 GPV is efficient.
    metrics_expr = """(sku_listed, sku_mature, sku_probation, sku_new, efficient_movers,
        new_efficient_movers, new_slow_movers, new_zero_movers, int(gpv_eur), weight_efficiency)"""
    actual = by_period(assortment.efficiency_metrics(shelves), metrics_expr)
    assert actual["2026-01-01"] == (6, 3, 1, 2, 1, 1, 1, 0, 200, 100)
    assert actual["Q1-2026"] == (7, 4, 1, 2, 1, 1, 1, 0, 280, 100)


def test_predominant_efficiency(shelves):
    # SKU 'a' is a zero mover in two of three stores and is fully available only in February.
    stock_df = shelves.withColumnRenamed("month_start", "stock_month")
    classes_df = assortment.get_predominant_classes(stock_df, DATE_RANGE)
    table = assortment.predominant_efficiency(shelves, classes_df, DATE_RANGE)
    assert by_period(
        table, "(efficient_movers, slow_movers, zero_movers, sold_items)"
    ) == {
        "2026-01-01": (0, 1, 0, 7),
        "2026-02-01": (0, 0, 1, 2),
        "Q1-2026": (0, 1, 1, 9),
    }


def test_mover_classes(shelves):
    metrics_expr = """(sku_listed, zero_movers, la_zero_movers, slow_movers, la_slow_movers,
        efficient_movers, new_efficient_movers, efficiency, newness)"""
    actual = by_period(classic.mover_classes(shelves), metrics_expr)
    assert actual["2026-01-01"] == approx((6, 0, 1, 0, 1, 1, 1, 1, 1 / 6))
    assert actual["Q1-2026"] == approx((6, 1, 1, 0, 1, 1, 1, 0.5, 1 / 6))


def test_assortment_weights(shelves):
    metrics_expr = """(sku_mature, sku_probation, sku_new, new_zero_movers, new_slow_movers, sold_items,
        int(gpv_eur), weight_efficiency, weight_newness)"""
    actual = by_period(classic.assortment_weights(shelves), metrics_expr)
    assert actual["Q1-2026"] == approx((3, 1, 2, 1, 1, 8, 240, 120, 40))


@pytest.fixture(scope="module")
def purchases(spark):
    schema = """po_order_id int, created_by string, order_status string, cancel_reason string,
        order_received_on_time int, demanded_qty int, received_qty int"""
    rows = [
        (1, "Demand Planner", "done", None, 1, 10, 10),
        (1, "Demand Planner", "done", None, 1, 10, 5),
        (2, "Demand Planner", "done", None, 0, 20, 15),
        (3, "Demand Planner", "cancelled", "AUTO CANCELLED", 0, 5, 0),
        (4, "Demand Planner", "open", "", 0, 20, 0),
        (5, "Store Ops", "cancelled", "Stock not available", 1, 7, 1),
    ]
    return make_fact_df(spark, schema, rows).selectExpr(
        "*", "po_order_id < 5 AS is_compliant"
    )


def test_purchase_order_metrics(purchases):
    metrics_expr = """(po_orders, compliant_orders, on_time_orders, non_cancelled_orders,
        cancelled_orders, unfulfilled_qty, demanded_qty_all, received_qty_all, fill_rate, otd)"""
    actual = by_period(supply.purchase_order_metrics(purchases), metrics_expr)
    assert actual["YTD-2026"] == (5, 4, 1, 2, 2, 12, 72, 31, 0.75, 0.5)


@pytest.mark.parametrize(
    ("strict", "expected"),
    [(("M",), (30, 100, 1, 3, "Partial")), ((), (31, 113, 2, 4, None))],
)
def test_compliance_fill_rate(purchases, strict, expected):
    table = classic.compliance_fill_rate(purchases, Settings(planner_markets=strict))
    actual = by_period(table, "(fill_num, fill_den, otd_num, otd_den, vendor_managed)")
    assert actual["2026-01-01"] == expected


def make_stock_report(spark, *rows):
    defaults = {
        "sku": "a",
        "warehouse_id": "w",
        "stock_month": JANUARY,
        "is_dark_store": True,
    }
    return make_raw_table(spark, "sku_store_months", [defaults | row for row in rows])


def test_shrinkage(spark, lookup):
    movements = [
        ("Store Expired", 4),
        ("Store Expired", -1),
        ("store expired", 9),
        ("Damaged", 9),
    ]
    expired = {
        "stock_moves": [
            {"reason": reason, "movement_qty": qty} for reason, qty in movements
        ],
        "wac_eur": Decimal("2.5"),
        "retail_revenue_eur": Decimal(100),
        "is_sales_considered": 1,
    }
    sales_excluded = expired | {"stock_month": FEBRUARY, "is_sales_considered": 0}
    ignored = expired | {"sku": "unknown"}, expired | {"is_dark_store": False}
    stock_df = make_stock_report(spark, expired, expired, sales_excluded, *ignored)
    table = supply.shrinkage_metrics(
        facts.shrinkage_month_fact(stock_df, lookup, DATE_RANGE, DEFAULT_SETTINGS)
    )
    actual = by_period(table, "(brand_sup, double(spoilage_value_eur), spoilage_rate)")
    assert actual["2026-01-01"] == ("2", 15, 15 / 200)
    assert actual["2026-02-01"] == ("2", 7.5, None)
    assert actual["Q1-2026"] == ("2", 22.5, 22.5 / 200)


def test_days_payable(spark, lookup):
    january_row = {
        "supplier_id": "1",
        "stock_value_eur": Decimal(200),
        "cogs_monthly_eur": Decimal(310),
    }
    february_row = january_row | {
        "stock_month": FEBRUARY,
        "cogs_monthly_eur": Decimal(90),
    }
    stock_df = make_stock_report(spark, january_row, february_row)
    terms = [
        {"supplier_id": "1", "payment_term": term}
        for term in ("45 days", "15 days", None)
    ]
    accounts_df = make_raw_table(spark, "supplier_accounts", terms)
    fact_df = facts.days_payable_month_fact(
        stock_df, accounts_df, lookup, DATE_RANGE, DEFAULT_SETTINGS
    )
    actual = by_period(
        supply.days_payable_metrics(fact_df), "(int(stock_value_eur), doh, dpo)"
    )
    assert actual["2026-01-01"] == approx((200, 20, 25))
    assert actual["Q1-2026"] == approx((400, 30, 15))


def test_weighted_availability_is_attributed_to_all_historical_suppliers(spark, lookup):
    fields = (
        "supplier_id",
        "stock_month",
        "available_weight",
        "total_weight",
        "forecast_qty",
    )
    rows = [("1", JANUARY, 10.0, 30.0, 3.0), ("2", FEBRUARY, 30.0, 30.0, 1.0)]
    stock_df = make_stock_report(spark, *(dict(zip(fields, row)) for row in rows))
    rollup_df = roll_up(
        DIVISION_SCOPE, classic.weighted_availability(stock_df, lookup, DATE_RANGE)
    )
    actual = collect_as_dict(
        rollup_df, "(brand_sup, time_period)", "(availability_den, availability)"
    )
    assert actual["1", "Q1-2026"] == actual["2", "Q1-2026"] == (120, 0.5)


@pytest.fixture(scope="module")
def trade(spark):
    """Return three lines of two orders, a rebate duplicated for two mapped suppliers, and market totals."""
    schema = """order_id int, analytical_customer_id string, sku string, quantity_sold int,
        net_sales_lc int, cogs_lc int, funding_lc int, basket_lc int"""
    rows = [
        (1, "c", "a", 5, 4000, 3000, 0, 9000),
        (1, "c", "b", 2, 2000, None, 200, 9000),
    ]
    lines_df = make_fact_df(
        spark, schema, [*rows, (2, "c", "a", 1, 2000, 1200, 0, 3000)]
    ).drop("month_start")
    lines_df = lines_df.selectExpr(
        "*", "0 AS promo_sales_lc", "0 AS discount_lc", "'w' AS warehouse_id"
    )
    eur_exprs = [f"{c} / 2 AS {c[:-2]}eur" for c in LINE_AMOUNTS if c.endswith("_lc")]
    schema = """sku string, rebate int, rebate_wo_allowance int,
        calc_net_delivered int, calc_net_return int"""
    market_counts = {"market_orders": 8, "market_customers": 4}
    market_df = totals(spark, market_counts, [market_counts])
    return (
        lines_df.selectExpr("*", *eur_exprs, "DATE'2026-01-15' AS order_date"),
        make_fact_df(spark, schema, [("a", 800, 400, 700, 100)] * 2),
        market_df.select(*MARKET_PERIOD_KEY, "market_orders", "market_customers"),
    )


def test_commercial_summary_deduplicates_baskets_and_rebates(trade):
    lines_df, rebates_df, market_df = trade
    rollup_df = roll_up(
        DIVISION_SCOPE, classic.commercial_metrics(lines_df, rebates_df)
    )
    metrics_expr = """(order_count, customer_count, skus_sold, warehouses_sold, market_orders,
        int(net_sales_lc), int(cogs_lc), int(basket_lc), int(rebate_lc), int(net_purchases_lc))"""
    actual = collect_as_dict(
        classic.commercial_summary(rollup_df, market_df), "unique_code", metrics_expr
    )
    january = actual["m-monthly-2026-01-01-division-supplier-s-s"]
    assert january == (2, 1, 2, 1, 8, 8000, 4200, 12_000, 800, 600)


def test_supplier_economics(trade):
    lines_df, rebates_df, market_df = trade
    rollup_df = roll_up(DIVISION_SCOPE, classic.economic_metrics(lines_df, rebates_df))
    summary_df = classic.commercial_summary(
        rollup_df.filter("time_period = '2026-01-01'"), market_df
    )
    actual = (
        classic.supplier_economics(summary_df.checkpoint(), DEFAULT_SETTINGS)
        .drop(*SCORECARD_KEY)
        .first()
        .asDict()
    )
    assert {name: float(value) for name, value in actual.items()} == approx(
        {
            **{
                "quantity_sold": 8,
                "cogs_eur": 2100,
                "funding_eur": 100,
                "promo_sales_eur": 0,
            },
            **{
                "discount_eur": 0,
                "discount_lc": 0,
                "basket_eur": 6000,
                "abv_eur": 3000,
            },
            **{"rebate_wo_allowance_lc": 400, "velocity": 4, "basket_penetration": 25},
            **{"sales_per_order_eur": 2000, "sales_per_order_lc": 4000},
            **{"front_margin_eur": 0.5, "front_margin_lc": 0.5, "back_margin_lc": 0.1},
            **{"net_profit_wo_allowance_lc": 4400, "back_margin_wo_allowance_lc": 0.05},
            **{"total_margin_wo_allowance_lc": 0.55},
            **{"abv_score_eur": 50, "productivity_score_eur": 100},
        }
    )


def test_row_offset_growth_uses_earlier_base_when_period_is_missing(spark):
    quarterly_sales = {"Q3-2024": 100, "Q4-2024": 0, "Q2-2025": 1, "Q3-2025": 1}
    quarterly_sales |= {"Q4-2025": 150, "Q1-2026": 9}
    series_key = {"time_granularity": "Quarterly", "brand_sup": "s", "entity_key": "s"}
    rows = [
        series_key | {"time_period": quarter, "net_sales_lc": n}
        for quarter, n in quarterly_sales.items()
    ]
    growth_df = classic.row_offset_growth(
        totals(spark, ["net_sales_eur", "net_sales_lc"], rows)
    )
    with_base_df = growth_df.filter("base_period IS NOT NULL")
    actual = collect_as_dict(with_base_df, "time_period", "(base_period, growth_lc)")
    assert actual == {"Q4-2025": ("Q3-2024", 0.5), "Q1-2026": ("Q4-2024", None)}


def test_segment_migration(spark):
    # The previous weights gave basket value 40 points (now 30) and penetration 30 (now 40).
    fields = (
        "segment",
        "importance_score",
        "abv_score",
        "penetration_score",
        "net_profit_lc",
    )
    rows = [("Key Accounts", 50, 0, 40, 700), ("Standard", 50, 30, 0, 200)]
    rows += [("Niche", 15, 30, 40, 5), ("Niche", 0, 30, 40, 6)]
    columns = ["segment string", *fields[1:], "frequency_score"]
    principals_df = totals(
        spark, columns, [dict(zip(fields, row), frequency_score=0) for row in rows]
    )
    metrics_expr = (
        "(supplier_count, share_pct, int(net_profit_lc), int(key_account_gain_lc))"
    )
    migration_df = analysis.segment_migration(principals_df)
    assert collect_as_dict(
        migration_df, "(from_segment, to_segment)", metrics_expr
    ) == {
        ("Standard", "Key Accounts"): (1, 25, 700, 500),
        ("Key Accounts", "Standard"): (1, 25, 200, 500),
        ("Niche", "Niche"): (2, 50, 11, 500),
    }


def test_fallback_suppliers_use_batch_with_most_non_central_warehouses(spark):
    january_ts = datetime(2026, 1, 5)
    february_ts = datetime(2026, 2, 5)
    schema = """sku string, supplier_id string, warehouse_id string, updated_at timestamp_ntz,
        qty_received int"""
    rows = [
        ("a", "1", "w", january_ts, 1),
        ("a", "1", "v", january_ts, 2),
        ("a", "1", "w", february_ts, 50),
    ]
    rows += [("a", "1", "central", february_ts, 50)]
    rows += [("b", "1", "w", january_ts, 4), ("b", "2", "v", january_ts, None)]
    receipts_df = make_df(spark, schema, rows).selectExpr(
        "*", "'M' AS global_entity_id"
    )
    warehouses_df = make_raw_table(
        spark, "warehouses", [{"warehouse_id": "central", "is_central_site": True}]
    )
    best_suppliers_df = make_fact_df(
        spark, "sku string, best_supplier_id string", [("b", "9")]
    ).drop("supplier_id")
    fallback_df = sourcing.fallback_suppliers(
        receipts_df, warehouses_df, best_suppliers_df
    )
    assert collect_as_dict(
        fallback_df, "sku", "(supplier_id, warehouse_count, qty_received, updated_at)"
    ) == {
        "a": ("1", 2, 3, january_ts.date()),
        "b": ("9", 2, 4, january_ts.date()),
    }


def test_brand_owners_match_by_id_then_latest_brand_record(spark):
    fields = ("product_id", "brand_name", "brand_owner_name", "product_updated_at")
    pim_rows = [(1, "Fizz Up", "Alpha", datetime(2026, 1, 1)), (1, None, "Beta", None)]
    pim_rows += [
        (2, "FIZZ-UP", "Gamma", datetime(2026, 2, 1)),
        (3, "Plain", "Unbranded", None),
    ]
    catalog_rows = [(1, "Fizz Up"), (7, "fizz.up"), (None, "Fízz Up"), (3, "Plain")]
    products = [
        {"pim_product_id": product_id, "brand_name": brand}
        for product_id, brand in catalog_rows
    ]
    owners_df = catalog.brand_owners(
        make_raw_table(spark, "catalog_products", products),
        make_raw_table(
            spark, "pim_products", [dict(zip(fields, row)) for row in pim_rows]
        ),
    )
    assert collect_as_dict(
        owners_df, "raw_brand_name", "(brand_owner_name, matched_by)"
    ) == {
        "Fizz Up": ("beta", "id"),
        "fizz.up": ("gamma", "brand"),
        "Fízz Up": ("_unknown_", "none"),
        "Plain": ("_unknown_", "id"),
    }
