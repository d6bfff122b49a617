"""Build the classic scorecard tables from the monthly fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from shelfscore.functions.dates import Calendar
from shelfscore.operators import classic, sales, supply
from shelfscore.operators.measures import MetricTable
from shelfscore.operators.orders import LINE_AMOUNTS
from shelfscore.operators.rollup import roll_up, roll_up_together
from shelfscore.operators.series import TOTAL_LEVEL, Scope
from shelfscore.plans.facts import FactPlan
from shelfscore.session import run_concurrently
from shelfscore.sources.scratch import stage


class ClassicPlan:
    """Defines the classic metric tables over a `FactPlan`, and derives scores and segments."""

    def __init__(self, facts: FactPlan) -> None:
        self.facts = facts
        self.settings = facts.settings
        calendar = Calendar.since(self.settings.history_start, self.settings.run_date)
        self.scope = Scope(calendar, classic.OWNER_TYPES, classic.LEVELS)

    def define(self, name: str) -> MetricTable:
        """Return the definition of metric table `name`, bound to its fact data."""
        date_range = self.scope.calendar.days
        read_fact = partial(self.facts.rows, window=date_range)
        match name:
            case "commercial_summary":
                lines = self.facts.sales_lines(
                    date_range, (*classic.SALES_AMOUNTS, "basket_lc")
                )
                return classic.commercial_metrics(
                    stage(lines, "lines"), read_fact("rebate_month_fact")
                )
            case "supplier_economics":
                lines = self.facts.sales_lines(date_range, LINE_AMOUNTS)
                return classic.economic_metrics(
                    stage(lines, "lines"), read_fact("rebate_month_fact")
                )
            case "assortment_weights":
                return classic.assortment_weights(read_fact("efficiency_month_fact"))
            case "weighted_availability":
                stock = self.facts.raw.read("sku_store_months")
                return classic.weighted_availability(
                    stock, self.facts.products.lookup, date_range
                )
            case "mover_classes":
                return classic.mover_classes(read_fact("efficiency_month_fact"))
            case "purchase_operations":
                return classic.purchase_operations(
                    read_fact("purchase_order_month_fact")
                )
            case "compliance_fill_rate":
                purchases = read_fact("purchase_order_month_fact")
                return classic.compliance_fill_rate(purchases, self.settings)
            case "price_index_metrics":
                return supply.price_index_metrics(read_fact("price_index_month_fact"))
            case "days_payable_metrics":
                return supply.days_payable_metrics(read_fact("days_payable_month_fact"))
        raise KeyError(f"there is no classic metric table {name}")

    def define_all(self, names: Sequence[str]) -> list[MetricTable]:
        return run_concurrently(
            self.facts.raw.spark, *(partial(self.define, name) for name in names)
        )

    def table(self, name: str) -> DataFrame:
        """Roll up metric table `name` and return its rows."""
        return roll_up(self.scope, self.define(name))

    def market_totals(self) -> DataFrame:
        return sales.market_customers(
            self.facts.completed_orders(self.scope.calendar.days)
        )

    def commercial_summary(self) -> DataFrame:
        return classic.commercial_summary(
            self.table("commercial_summary"), self.market_totals()
        )

    def operations_by_creator(self) -> DataFrame:
        scope = replace(self.scope, split_by=("created_by",))
        return roll_up(scope, self.define("purchase_operations"))

    def row_offset_growth(self) -> DataFrame:
        commercial_table = self.define("commercial_summary").only(
            "net_sales_eur", "net_sales_lc"
        )
        return classic.row_offset_growth(roll_up(self.scope, commercial_table))

    def fixed_threshold_scores(self) -> DataFrame:
        table_names = ("commercial_summary", "compliance_fill_rate", "mover_classes")
        tables = [
            table.only(*classic.SCORING_INPUTS)
            for table in self.define_all(table_names)
        ]
        metrics_with_sales = roll_up_together(
            self.scope, tables, read_once=True
        ).filter(tables[0].flag)
        return classic.fixed_threshold_scores(metrics_with_sales)

    def basket_led_segmentation(self) -> DataFrame:
        commercial_table = self.define("commercial_summary").only(
            *classic.SEGMENTATION_INPUTS
        )
        return classic.basket_led_segmentation(
            self._owner_totals(commercial_table), self.settings
        )

    def supplier_economics(self) -> DataFrame:
        totals = self._owner_totals(self.define("supplier_economics"))
        return classic.supplier_economics(totals, self.settings)

    def _owner_totals(self, table: MetricTable) -> DataFrame:
        totals = roll_up(replace(self.scope, levels=(TOTAL_LEVEL,)), table)
        return stage(classic.commercial_summary(totals, self.market_totals()), "totals")
