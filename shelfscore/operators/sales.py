"""Sales metric tables: margins, promotions, reach and year-on-year comparisons."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from shelfscore.columns import CURRENCIES, MARKET_COL, MARKET_PERIOD_KEY
from shelfscore.functions.dates import (
    YTD,
    Calendar,
    DateRange,
    month_end,
    month_start,
    explode_periods,
)
from shelfscore.functions.numbers import growth_rate, safe_divide
from shelfscore.operators.measures import (
    CentsExpr,
    DistinctMeasures,
    Measures,
    MetricTable,
    extract_identifiers,
    passthrough_columns,
    zero_filled_money_columns,
)
from shelfscore.operators.orders import LINE_AMOUNTS
from shelfscore.operators.relational import aggregate, lookup

# Maps each reach metric to the ID column whose distinct values it counts.
REACH_ID_COLUMNS = {
    "total_customers": "analytical_customer_id",
    "total_skus": "sku",
    "total_orders": "order_id",
    "total_warehouses": "warehouse_id",
}

# Sketches ignore empty strings, which are valid IDs here, so every ID is prefixed.
SKETCH_ID_EXPRS = {
    name: f"concat('#', {column})" for name, column in REACH_ID_COLUMNS.items()
}

# Sales, funding and rebate less the cost of goods, as a share of sales.
TOTAL_MARGIN = safe_divide(
    "net_sales_lc + funding_lc - cogs_lc + coalesce(rebate, 0)", "net_sales_lc"
)

# There are few market totals, so their sketches can be large: 0.4% standard error.
MARKET_SKETCH_BITS = 16

ROLLING_AMOUNTS = ("net_sales_eur", "net_sales_lc", "cogs_lc", "funding_lc")

_AMOUNTS = ("basket", "net_sales", "cogs", "promo_sales", "funding")


def sales_rollup(fact: DataFrame) -> MetricTable:
    """Define the order line count and net sales metrics."""
    measures = Measures(
        fact, sums={"line_count": "1L"}, money=passthrough_columns("net_sales_eur")
    )
    columns = {
        **passthrough_columns("line_count"),
        **zero_filled_money_columns("net_sales_eur"),
    }
    return MetricTable("sales_rollup", measures, columns)


def financial_prev_year(fact: DataFrame, run_date: date) -> MetricTable:
    """Define last year's sales aligned to this year's periods, up to each market's latest month."""
    this_year = DateRange(date(run_date.year, 1, 1), month_end(run_date))
    last_year = DateRange(
        date(run_date.year - 1, 1, 1), month_end(month_start(run_date, -12))
    )
    latest_month_df = aggregate(
        fact.filter(this_year.holds("month_start")),
        [MARKET_COL],
        "max(month_start) AS latest_month",
    )
    shifted_df = lookup(
        _shift_forward_one_year(fact, last_year), latest_month_df, [MARKET_COL], "inner"
    )
    amounts = {
        f"net_sales_ly_{currency}": f"net_sales_{currency}" for currency in CURRENCIES
    }
    measures = Measures(shifted_df.filter("month_start <= latest_month"), money=amounts)
    return MetricTable(
        "financial_prev_year", measures, zero_filled_money_columns(*amounts)
    )


def financial_metrics(fact: DataFrame, run_date: date) -> MetricTable:
    """Define exact reach, sales, margin, promotion and year-on-year growth in both currencies."""
    measures = Measures(
        fact,
        sums=passthrough_columns(
            "quantity_sold", *(f"discount_{currency}" for currency in CURRENCIES)
        ),
        money=passthrough_columns(
            "gbv_eur", *(f"{amount}_{c}" for c in CURRENCIES for amount in _AMOUNTS)
        ),
        distinct=[
            DistinctMeasures(column, {name: "true"})
            for name, column in REACH_ID_COLUMNS.items()
        ],
    )
    prev_year_measures = financial_prev_year(fact, run_date).measures
    return MetricTable(
        "financial_metrics", measures, _financial_column_exprs(), [prev_year_measures]
    )


def get_financial_inputs(columns: Collection[str] | None) -> set[str]:
    """Return the line amounts that `financial_metrics` needs for `columns` (all columns if None)."""
    selected_exprs = [
        expr
        for name, expr in _financial_column_exprs().items()
        if columns is None or name in columns
    ]
    return {
        name.replace("_ly_", "_") for name in extract_identifiers(selected_exprs)
    }.intersection(LINE_AMOUNTS)


def _financial_column_exprs() -> dict[str, str]:
    columns = {
        **passthrough_columns(*REACH_ID_COLUMNS),
        "quantity_sold": "coalesce(quantity_sold, 0)",
        **zero_filled_money_columns("gbv_eur"),
    }
    for currency in CURRENCIES:
        columns.update(_currency_column_exprs(currency))
    return columns


def _currency_column_exprs(currency: str) -> dict[str, str]:
    totals = {
        a: CentsExpr(f"coalesce({a}_{currency}, 0)")
        for a in (*_AMOUNTS, "net_sales_ly")
    }
    sales = totals["net_sales"]
    columns = {
        **{amount: totals[amount] for amount in _AMOUNTS},
        "discount": f"coalesce(discount_{currency}, 0)",
        "front_margin_amt": CentsExpr(f"net_sales_{currency} - cogs_{currency}"),
        "promo_share": f"coalesce({safe_divide(totals['promo_sales'], sales)}, 0)",
        "front_margin": safe_divide(
            f"{sales} + {totals['funding']} - {totals['cogs']}", sales
        ),
        "net_sales_ly": totals["net_sales_ly"],
        "yoy_growth": growth_rate(sales, totals["net_sales_ly"]),
    }
    return {f"{name}_{currency}": expr for name, expr in columns.items()}


def financial_reach_approx(fact: DataFrame) -> MetricTable:
    """Define exact net sales, with reach estimated by theta sketches.

    Only one sketch per cell is expanded across the keys, so the cost of that step does not grow
    with the number of order lines. The estimates do not depend on row order.
    """
    measures = Measures(
        fact, money=passthrough_columns("net_sales_eur"), estimates=SKETCH_ID_EXPRS
    )
    columns = {
        **zero_filled_money_columns("net_sales_eur"),
        **passthrough_columns(*REACH_ID_COLUMNS),
    }
    return MetricTable("financial_reach_approx", measures, columns)


def rolling_quarter_financials(
    fact: DataFrame, rebate_fact: DataFrame, calendar: Calendar
) -> MetricTable:
    """Define sales and total margin over a rolling calendar, with growth on the prior twelve months."""
    start = calendar.first_month
    prior_window = DateRange(month_start(start, -12), month_end(month_start(start, -1)))
    totals = zero_filled_money_columns(*ROLLING_AMOUNTS, "net_sales_ly_eur")
    rebate = CentsExpr("coalesce(earned_rebate, 0)")
    profit = f"{totals['net_sales_lc']} + {totals['funding_lc']} - {totals['cogs_lc']} + {rebate}"
    columns = {
        **totals,
        "rebate": rebate,
        "yoy_growth_eur": growth_rate(
            totals["net_sales_eur"], totals["net_sales_ly_eur"]
        ),
        "total_margin_lc": safe_divide(profit, totals["net_sales_lc"]),
    }
    extra_measures = [
        Measures(
            _shift_forward_one_year(fact, prior_window),
            money={"net_sales_ly_eur": "net_sales_eur"},
        ),
        Measures(rebate_fact, money={"earned_rebate": "rebate"}),
    ]
    measures = Measures(fact, money=passthrough_columns(*ROLLING_AMOUNTS))
    return MetricTable("rolling_quarter_financials", measures, columns, extra_measures)


def prev_year_margins(fact: DataFrame, window: DateRange) -> MetricTable:
    """Define prior-year sales, cost and front margin, aligned to the periods of `window`."""
    amounts, columns = {}, {}
    for currency in CURRENCIES:
        sales = f"net_sales_ly_{currency}"
        cogs = f"cogs_ly_{currency}"
        amounts.update({sales: f"net_sales_{currency}", cogs: f"cogs_{currency}"})
        columns.update(zero_filled_money_columns(sales, cogs))
        columns[f"front_margin_ly_{currency}"] = CentsExpr(
            f"coalesce({sales} - {cogs}, 0)"
        )
    prior_window = DateRange(
        month_start(window.start, -12), month_start(window.end, -12)
    )
    shifted_df = _shift_forward_one_year(fact, prior_window).filter(
        f"month_start >= DATE'{window.start}' AND month_start < DATE'{window.end}'"
    )
    return MetricTable(
        "prev_year_margins", Measures(shifted_df, money=amounts), columns
    )


def _shift_forward_one_year(fact: DataFrame, window: DateRange) -> DataFrame:
    """Filter the fact to `window` and shift `month_start` into the following year's periods."""
    return fact.filter(window.holds("month_start")).selectExpr(
        "* EXCEPT (month_start)", "add_months(month_start, 12) AS month_start"
    )


def market_customers(orders: DataFrame, months_per_year: int = 12) -> DataFrame:
    """Count distinct customers and orders exactly, per market and month, quarter and year.

    Yearly totals include only the first `months_per_year` months.
    """
    headers_df = orders.selectExpr(
        MARKET_COL, "order_date", "order_id", "analytical_customer_id"
    )
    exploded_df = headers_df.distinct().selectExpr("*", explode_periods("order_date"))
    return aggregate(
        exploded_df.filter(
            f"time_granularity <> '{YTD}' OR month(order_date) <= {months_per_year}"
        ),
        MARKET_PERIOD_KEY,
        "count(DISTINCT analytical_customer_id) AS market_customers",
        "count(*) AS market_orders",
    )


def market_customers_approx(orders: DataFrame) -> DataFrame:
    """Approximate `market_customers`, shuffling only monthly sketches rather than raw IDs."""
    id_exprs = {
        "market_customers": "concat('#', analytical_customer_id)",
        "market_orders": "order_id",
    }
    monthly_df = aggregate(
        orders,
        [MARKET_COL, "trunc(order_date, 'month') AS month"],
        *(
            f"theta_sketch_agg({expr}, {MARKET_SKETCH_BITS}) AS {name}"
            for name, expr in id_exprs.items()
        ),
    )
    return aggregate(
        monthly_df.selectExpr("*", explode_periods("month")),
        MARKET_PERIOD_KEY,
        *(
            f"theta_sketch_estimate(theta_union_agg({name}, {MARKET_SKETCH_BITS})) AS {name}"
            for name in id_exprs
        ),
    )
