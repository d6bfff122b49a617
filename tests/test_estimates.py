"""Compare approximate aggregates with exact results on groups large enough to trigger sketch sampling."""

from datetime import date

import numpy as np
import pytest

from shelfscore.columns import SCORECARD_KEY, MARKET_PERIOD_KEY
from shelfscore.functions.dates import Calendar
from shelfscore.operators import sales, scoring
from shelfscore.operators.rollup import roll_up
from shelfscore.operators.series import TOTAL_LEVEL, Scope
from shelfscore.plans import scorecard
from shelfscore.queries import metrics, ratings
from shelfscore.settings import DEFAULT_SETTINGS
from tests.support import assert_same_rows, collect_as_dict


@pytest.fixture
def run(card, monkeypatch):
    """Return a function that runs a query on the sample data with the shared product master."""
    monkeypatch.setattr(scorecard, "ProductPlan", lambda raw, settings: card.products)
    return lambda query: query(card.spark, card.raw.folder)


def test_approx_totals_are_exact_for_small_markets(run, expected):
    assert_same_rows(run(metrics.market_customers_approx), expected["market_customers"])


def test_approx_reach_is_within_two_percent_and_independent_of_row_order(spark):
    lines_df = spark.range(0, 120_000, 1, 4).selectExpr(
        "'M' AS global_entity_id",
        "add_months(DATE'2026-01-01', int(id div 40000)) AS month_start",
        "'s' AS supplier_id",
        "if(id % 2 = 0, 'even', 'odd') AS level_one",
        "id div 2 AS order_id",
        "string(id % 50000) AS analytical_customer_id",
        "'' AS sku",
        "string(NULL) AS warehouse_id",
        "cast(1 AS decimal(14,2)) AS net_sales_eur",
    )
    scope = Scope(
        Calendar.two_years(date(2026, 4, 20)), ("division",), (TOTAL_LEVEL, "level_one")
    )

    def compute_reach(df):
        reach_df = roll_up(scope, sales.financial_reach_approx(df))
        return collect_as_dict(
            reach_df,
            "(time_period, entity_key)",
            f"({', '.join(sales.REACH_ID_COLUMNS)})",
        )

    actual = compute_reach(lines_df)
    assert actual["Q1-2026", "s"] == pytest.approx((50_000, 1, 60_000, 0), rel=0.02)
    assert actual["YTD-2026", "odd"] == pytest.approx((25_000, 1, 60_000, 0), rel=0.02)
    assert actual["2026-02-01", "s"] == pytest.approx((40_000, 1, 20_000, 0), rel=0.02)
    assert (
        compute_reach(
            lines_df.union(lines_df.filter("order_id % 3 = 0")).repartition(3)
        )
        == actual
    )


def test_approx_market_totals_are_within_two_percent_and_ignore_duplicates(spark):
    orders_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "if(id < 5, 'anonymous', 'M') AS global_entity_id",
        "date_add(DATE'2025-11-01', int(id % 150)) AS order_date",
        "id AS order_id",
        "if(id < 5, NULL, string(id % 110017)) AS analytical_customer_id",
    )

    def collect_totals(df):
        return collect_as_dict(
            df, f"({', '.join(MARKET_PERIOD_KEY)})", "(market_customers, market_orders)"
        )

    exact = collect_totals(sales.market_customers(orders_df))
    estimated = collect_totals(sales.market_customers_approx(orders_df))
    assert estimated == {
        key: pytest.approx(tuple(value), rel=0.02) for key, value in exact.items()
    }
    assert (
        collect_totals(
            sales.market_customers_approx(orders_df.union(orders_df).repartition(3))
        )
        == estimated
    )


@pytest.mark.parametrize("size", [1, 2, 30_000])
def test_approx_margin_quartiles_are_observed_values_within_rank_error(spark, size):
    key_exprs = (
        "'M'",
        "'Monthly'",
        "'2026-01-01'",
        "'division'",
        "'supplier'",
        "id",
        "id",
    )
    totals_df = spark.range(0, size + 1, 1, 4).selectExpr(
        *(
            f"string({expr}) AS {column}"
            for column, expr in zip(SCORECARD_KEY, key_exprs)
        ),
        "2000 AS net_sales_eur",
        "1 AS net_sales_lc",
        "id AS rebate",
        "0 AS cogs_lc",
        "0 AS funding_lc",
        "1 AS front_margin_amt_lc",
    )
    (result,) = scoring.margin_quartiles_approx(totals_df, DEFAULT_SETTINGS).collect()
    assert (result.margin_kind, result.supplier_count) == ("back", size)
    for value, quantile in ((result.p25, 0.25), (result.p75, 0.75)):
        assert value == int(value)
        assert abs(value - np.ceil(quantile * size)) <= size / 1000
