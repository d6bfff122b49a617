"""Build the metric tables and the wide table from the monthly facts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from shelfscore.columns import PRODUCT_ATTRIBUTES, SCORECARD_KEY
from shelfscore.functions.dates import MONTHLY, YTD, Calendar, DateRange, month_start
from shelfscore.operators import assortment, branches, sales, supply, wide
from shelfscore.operators.measures import MetricTable
from shelfscore.operators.rollup import roll_up, roll_up_together
from shelfscore.operators.series import MASTER_LEVELS, TOTAL_LEVEL, Scope
from shelfscore.plans.facts import FactPlan
from shelfscore.session import run_concurrently
from shelfscore.sources.scratch import stage

METRIC_TABLES = (
    "financial_metrics",
    "purchase_order_metrics",
    "rebate_metrics",
    "efficiency_metrics",
    "listed_sku_metrics",
    "shrinkage_metrics",
    "delivery_cost_metrics",
    "price_index_metrics",
    "days_payable_metrics",
)

# Columns of the sales-driven wide table, keyed by source table.
_SALES_DRIVEN_COLUMNS = {
    "rolling_quarter_financials": (
        "net_sales_eur",
        "net_sales_lc",
        "yoy_growth_eur",
        "total_margin_lc",
    ),
    "price_index_metrics": ("price_index",),
    "days_payable_metrics": ("payment_days", "doh", "dpo"),
    "rebate_metrics": ("rebate", "rebate_wo_allowance"),
    "efficiency_metrics": (
        "sku_listed",
        "sku_mature",
        "efficient_movers",
        "gpv_eur",
        "weight_efficiency",
    ),
    "listed_sku_metrics": ("listed_skus",),
    "shrinkage_metrics": ("spoilage_value_eur", "retail_revenue_eur", "spoilage_rate"),
    "delivery_cost_metrics": ("delivery_cost_eur", "delivery_cost_lc"),
}


class MetricPlan:
    """Defines the metric tables over a `FactPlan` and rolls them up, individually or combined.

    Attributes:
        scope: All keys for the previous and current year.
        rated_scope: Only the keys that are scored and segmented.
        rolling_scope: The keys of the rolling-quarter tables.
    """

    def __init__(self, fact_plan: FactPlan) -> None:
        self.facts = fact_plan
        self.settings = fact_plan.settings
        calendar = Calendar.two_years(self.settings.run_date)
        self.scope = Scope(calendar)
        self.rated_scope = Scope(
            replace(calendar, granularities=(MONTHLY, YTD)), levels=(TOTAL_LEVEL,)
        )
        rolling_calendar = Calendar.rolling_quarters(self.settings.run_date)
        self.rolling_scope = Scope(rolling_calendar, levels=MASTER_LEVELS)

    def define(
        self,
        name: str,
        columns: Sequence[str] | None = None,
        scope: Scope | None = None,
    ) -> MetricTable:
        """Define the metric table `name` over its facts, limited to `columns` and `scope` if given."""
        table = self._declare(name, columns, scope or self.scope)
        return table if columns is None else table.only(*columns)

    def define_all(
        self,
        names: Sequence[str] = METRIC_TABLES,
        columns: Sequence[str] | None = None,
        scope: Scope | None = None,
    ) -> list[MetricTable]:
        """Run `define` concurrently for each of the named tables."""
        jobs = (partial(self.define, name, columns, scope) for name in names)
        return run_concurrently(self.facts.raw.spark, *jobs)

    def table(self, name: str, scope: Scope | None = None) -> DataFrame:
        """Roll up a single metric table."""
        return roll_up(scope or self.scope, self.define(name))

    def combined(
        self,
        scope: Scope,
        names: Sequence[str],
        columns: Sequence[str] | None = None,
        read_once: bool = False,
    ) -> DataFrame:
        """Return one row per key found in any of the named tables, with the columns of all of them."""
        tables = self.define_all(names, columns, scope)
        return roll_up_together(scope, tables, read_once).drop(
            *(table.flag for table in tables)
        )

    def score_wide(
        self,
        scope: Scope | None = None,
        names: Sequence[str] = METRIC_TABLES,
        columns: Sequence[str] | None = None,
        read_once: bool = False,
    ) -> DataFrame:
        """Return the `combined` metrics enriched with owner names and market totals."""
        combined_df, market_totals = run_concurrently(
            self.facts.raw.spark,
            lambda: self.combined(scope or self.scope, names, columns, read_once),
            lambda: stage(self.market_customers(), "markets"),
        )
        return wide.score_wide(
            combined_df, self.facts.products.lookup.suppliers(), market_totals
        )

    def market_customers(self) -> DataFrame:
        orders_df = self.facts.order_headers(self.scope.calendar.days)
        num_months = (
            self.settings.run_date.month if self.settings.like_for_like_years else 12
        )
        return sales.market_customers(orders_df, num_months)

    def branch_sales(self) -> DataFrame:
        calendar = self.scope.calendar
        products = self.facts.products
        tree_df, fact_df = run_concurrently(
            self.facts.raw.spark,
            lambda: stage(branches.label_subtree_ranges(products.accounts), "tree"),
            lambda: self.facts.rows("financial_month_fact", calendar.days),
        )
        return branches.branch_sales(tree_df, fact_df, calendar)

    def prev_year_margins(self, window: DateRange) -> DataFrame:
        prev_year_window = DateRange(
            month_start(window.start, -12), month_start(window.end, -12)
        )
        fact_df = self.facts.rows(
            "financial_month_fact", prev_year_window.whole_months()
        )
        scope = Scope(Calendar.since(window.start, window.end), levels=MASTER_LEVELS)
        return roll_up(scope, sales.prev_year_margins(fact_df, window))

    def score_wide_sales_driven(self) -> DataFrame:
        tables = [
            t.only(*_SALES_DRIVEN_COLUMNS[t.name])
            for t in self.define_all(list(_SALES_DRIVEN_COLUMNS))
        ]
        with_sales_df = roll_up_together(
            self.rolling_scope, tables, read_once=True
        ).filter(tables[0].flag)
        return with_sales_df.selectExpr(
            *SCORECARD_KEY, *(column for table in tables for column in table.columns)
        )

    def _declare(
        self, name: str, columns: Sequence[str] | None, scope: Scope
    ) -> MetricTable:
        date_range = self.scope.calendar.days
        get_fact = partial(self.facts.rows, window=date_range)
        unused_cols = [
            column for column in PRODUCT_ATTRIBUTES if column not in scope.cell
        ]
        get_reusable_fact = partial(
            self.facts.reusable_rows, window=date_range, unused=unused_cols
        )
        run_date = self.settings.run_date
        rolling_calendar = self.rolling_scope.calendar
        use_full_years = not self.settings.like_for_like_years
        match name:
            case "sales_rollup":
                return sales.sales_rollup(get_fact("financial_month_fact"))
            case "financial_reach_approx":
                return sales.financial_reach_approx(get_fact("financial_month_fact"))
            case "financial_prev_year":
                lines_df = self.facts.sales(
                    date_range, ("net_sales_eur", "net_sales_lc")
                )
                return sales.financial_prev_year(lines_df, run_date)
            case "financial_metrics":
                lines_df = self.facts.sales(
                    date_range, sales.get_financial_inputs(columns), unused_cols
                )
                return sales.financial_metrics(lines_df, run_date)
            case "rolling_quarter_financials":
                yoy_window = DateRange(
                    month_start(rolling_calendar.first_month, -12),
                    rolling_calendar.days.end,
                )
                lines_df = self.facts.sales(yoy_window, sales.ROLLING_AMOUNTS)
                return sales.rolling_quarter_financials(
                    lines_df, get_fact("rebate_month_fact"), rolling_calendar
                )
            case "purchase_order_metrics":
                return supply.purchase_order_metrics(
                    get_reusable_fact("purchase_order_month_fact")
                )
            case "rebate_metrics":
                return supply.rebate_metrics(get_fact("rebate_month_fact"))
            case "efficiency_metrics":
                return assortment.efficiency_metrics(
                    get_reusable_fact("efficiency_month_fact"), use_full_years
                )
            case "predominant_efficiency":
                stock_df = self.facts.raw.read_all("sku_store_months")
                classes_df = assortment.get_predominant_classes(
                    stock_df, rolling_calendar.days
                )
                fact_df = get_fact(
                    "efficiency_month_fact", window=rolling_calendar.days
                )
                return assortment.predominant_efficiency(
                    fact_df, classes_df, rolling_calendar.days
                )
            case "listed_sku_metrics":
                return assortment.listed_sku_metrics(
                    get_reusable_fact("listed_sku_month_fact"), use_full_years
                )
            case "shrinkage_metrics":
                return supply.shrinkage_metrics(get_fact("shrinkage_month_fact"))
            case "delivery_cost_metrics":
                return supply.delivery_cost_metrics(
                    get_fact("delivery_cost_month_fact")
                )
            case "price_index_metrics":
                return supply.price_index_metrics(get_fact("price_index_month_fact"))
            case "days_payable_metrics":
                return supply.days_payable_metrics(get_fact("days_payable_month_fact"))
        raise KeyError(f"there is no metric table {name}")
