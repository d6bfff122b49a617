"""Tests for non-default settings, which the SQL definitions do not cover."""

from datetime import date

import pyarrow.compute as pc
import pytest

from shelfscore import Settings
from tests.support import assert_same_rows, with_run_date


def test_monthly_delivery_cost_is_fully_allocated(card, expected):
    cost_sheet = expected["cost_sheet_load"].to_pandas()
    monthly_costs = cost_sheet.groupby(["country_name", "cost_month"]).cost_eur.sum()
    fact_df = card.varied(dc_cost_is_monthly_total=True).facts.build(
        "delivery_cost_month_fact"
    )
    group_keys = ["global_entity_id", "country_name", "month_start"]
    per_sku_df = fact_df.where("delivery_cost_eur IS NOT NULL").dropDuplicates(
        [*group_keys, "sku"]
    )
    totals = per_sku_df.groupBy(group_keys).sum("delivery_cost_eur").collect()
    assert len(totals) > 20
    for _, country, month, cost in totals:
        assert cost == pytest.approx(monthly_costs[country, month])


def test_like_for_like_prior_ytd_equals_q1_for_a_march_run(card):
    metrics = with_run_date(card, date(2026, 3, 31), like_for_like_years=True).metrics
    for df in (metrics.table("listed_sku_metrics"), metrics.market_customers()):
        ytd_df, quarter_df = (
            df.where(f"time_period = '{period}'").drop(
                "time_granularity", "time_period"
            )
            for period in ("YTD-2025", "Q1-2025")
        )
        assert_same_rows(ytd_df, quarter_df)


def test_product_master_is_reused_only_within_the_same_run_month(card):
    assert card.varied(run_date=date(2026, 4, 2)).products is card.products
    assert card.varied(run_date=date(2026, 2, 20)).products.window.end == date(
        2026, 1, 31
    )
