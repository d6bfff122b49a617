"""Build order lines and the monthly fact tables from the transactional sources."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame

from shelfscore.columns import MARKET_COL
from shelfscore.functions.dates import DateRange, month_end
from shelfscore.operators import facts, orders
from shelfscore.operators.relational import widen_money
from shelfscore.plans.products import ProductPlan
from shelfscore.settings import Settings
from shelfscore.sources.cost_sheet import parse_cost_sheet
from shelfscore.sources.raw import RawTables
from shelfscore.sources.scratch import release_staged, stage


@dataclass(frozen=True)
class FactLayout:
    """A fact table's unique key, if any, and the date column that its loads filter on."""

    key: tuple[str, ...] = ()
    dated_by: str = "month_start"


_LINE_KEY = ("order_id", "line_no")
_SKU_SUPPLIER_MONTH_KEY = (MARKET_COL, "sku", "supplier_id", "month_start")

FACT_TABLES = {
    "order_lines": FactLayout(_LINE_KEY, "order_date"),
    "financial_month_fact": FactLayout(_LINE_KEY, "order_date"),
    "purchase_order_month_fact": FactLayout(("po_order_id", "sku"), "create_date"),
    "rebate_month_fact": FactLayout((*_SKU_SUPPLIER_MONTH_KEY, "mapped_supplier_id")),
    "efficiency_month_fact": FactLayout(),
    "listed_sku_month_fact": FactLayout(_SKU_SUPPLIER_MONTH_KEY),
    "shrinkage_month_fact": FactLayout(_SKU_SUPPLIER_MONTH_KEY),
    "delivery_cost_month_fact": FactLayout((*_SKU_SUPPLIER_MONTH_KEY, "country_name")),
    "price_index_month_fact": FactLayout(),
    "days_payable_month_fact": FactLayout(_SKU_SUPPLIER_MONTH_KEY),
}


class FactPlan:
    """Builds fact tables for a date window, by default all history up to the run date.

    `stored` holds facts that are already persisted; `rows` reads these instead of recomputing them.
    """

    def __init__(
        self, raw: RawTables, settings: Settings, products: ProductPlan
    ) -> None:
        self.raw = raw
        self.settings = settings
        self.products = products
        self.history = DateRange(None, month_end(settings.run_date))
        self.stored: dict[str, DataFrame] = {}
        self._shared: dict[tuple[DateRange, str], DataFrame] | None = None
        self._sharing = Lock()

    @contextmanager
    def sharing_lines(self) -> Iterator[None]:
        """Explode and enrich each window's orders once, and reuse them for both order-line facts.

        The staged lines are released on exit, so the facts must be written inside the context.
        """
        self._shared = {}
        try:
            yield
        finally:
            release_staged(*self._shared.values())
            self._shared = None

    def as_arrived(self) -> FactPlan:
        """Return a plan restricted to orders ingested by the run date."""
        return FactPlan(
            self.raw, replace(self.settings, only_arrived_orders=True), self.products
        )

    def completed_orders(self, window: DateRange | None = None) -> DataFrame:
        date_range = (window or self.history).through(self.settings.run_date)
        completed_df = orders.completed_orders(
            self.raw.read("customer_orders", date_range), date_range
        )
        if self.settings.only_arrived_orders:
            return completed_df.filter(
                DateRange(None, self.settings.run_date).holds("ingested_at")
            )
        return completed_df

    def order_headers(self, window: DateRange) -> DataFrame:
        """Return at least one row per completed order in `window`, using stored lines if available."""
        if "order_lines" in self.stored:
            return self.rows("order_lines", window)
        return self.completed_orders(window)

    def order_lines(self, completed_df: DataFrame) -> DataFrame:
        """Return the enriched lines of the given completed orders."""
        enriched_df = orders.with_product_dimensions(
            orders.build_order_lines(completed_df), self.products.lookup
        )
        return widen_money(orders.order_lines(enriched_df, self.settings.run_date))

    def sales_lines(
        self,
        window: DateRange,
        amount_cols: Collection[str],
        market_filter: str = "true",
    ) -> DataFrame:
        """Return order lines with their dimensions and only the amounts in `amount_cols`."""
        lines_df = self._valued_lines(window, market_filter)
        return self.products.lookup.at_warehouse(
            orders.sales_lines(lines_df, amount_cols)
        )

    def build(
        self,
        name: str,
        window: DateRange | None = None,
        market_filter: str = "true",
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Build the fact table `name` for `window`. Monthly facts cover whole months.

        `market_filter` is a SQL predicate that further restricts the selected markets on read. For
        order lines, purchases and rebates, `keep` lists extra source columns to pass through.
        """
        return widen_money(
            self._compute(name, window or self.history, market_filter, keep)
        )

    def rows(self, name: str, window: DateRange) -> DataFrame:
        """Return a fact's rows for the months of `window` as roll-up input, preferring stored data."""
        if name in self.stored:
            return self.stored[name].filter(
                window.whole_months().holds("partition_month")
            )
        if name == "financial_month_fact":
            lines_df = self._valued_lines(window.whole_months(), "true")
            enriched_df = orders.with_product_dimensions(lines_df, self.products.lookup)
            return facts.financial_month_fact(enriched_df, self.settings)
        return self._compute(name, window.whole_months())

    def reusable_rows(
        self, name: str, window: DateRange, unused: Sequence[str] = ()
    ) -> DataFrame:
        """Like `rows`, but materialized for repeated reads. The `unused` columns may be dropped."""
        fact_df = self.rows(name, window)
        return fact_df if name in self.stored else stage(fact_df.drop(*unused), "fact")

    def sales(
        self,
        window: DateRange,
        amount_cols: Collection[str],
        unused: Sequence[str] = (),
    ) -> DataFrame:
        """Like `reusable_rows`, for the given `amount_cols` of the financial fact."""
        if "financial_month_fact" in self.stored:
            return self.rows("financial_month_fact", window)
        lines_df = self.sales_lines(window.whole_months(), amount_cols)
        if orders.BASKET_VALUES.keys() & amount_cols:
            # The basket window function needs a shuffle. This one co-locates each cell's lines, so they
            # are pre-aggregated before later shuffles. Range partitioning splits large suppliers by order.
            lines_df = lines_df.repartitionByRange("supplier_id", "order_id")
        return stage(
            facts.financial_month_fact(lines_df, self.settings).drop(*unused), "sales"
        )

    def _valued_lines(self, window: DateRange, market_filter: str) -> DataFrame:
        completed_df = self.completed_orders(window).filter(market_filter)
        return orders.build_order_lines(
            completed_df, from_files="customer_orders" not in self.raw.given
        )

    def _placed_lines(
        self, window: DateRange, market_filter: str, keep: Sequence[str]
    ) -> DataFrame:
        if keep or self._shared is None:
            lines_df = orders.build_order_lines(
                self.completed_orders(window).filter(market_filter), keep
            )
            return orders.with_product_dimensions(lines_df, self.products.lookup, keep)
        with self._sharing:
            if (window, market_filter) not in self._shared:
                lines_df = self._valued_lines(window, market_filter)
                enriched_df = orders.with_product_dimensions(
                    lines_df, self.products.lookup
                )
                self._shared[window, market_filter] = stage(enriched_df, "lines")
            return self._shared[window, market_filter]

    def _compute(
        self,
        name: str,
        window: DateRange,
        market_filter: str = "true",
        keep: Sequence[str] = (),
    ) -> DataFrame:
        def read_source(table: str) -> DataFrame:
            return self.raw.read(table).filter(market_filter)

        products = self.products.lookup
        settings = self.settings
        date_range = window.through(self.history.end)
        common_args = (products, date_range.whole_months(), settings)
        match name:
            case "order_lines":
                lines_df = self._placed_lines(date_range, market_filter, keep)
                return orders.order_lines(lines_df, settings.run_date)
            case "financial_month_fact":
                return facts.financial_month_fact(
                    self._placed_lines(date_range, market_filter, keep), settings
                )
            case "purchase_order_month_fact":
                purchases = read_source("purchase_orders")
                return facts.purchase_order_month_fact(
                    purchases, products, date_range, settings, keep
                )
            case "rebate_month_fact":
                return facts.rebate_month_fact(
                    read_source("rebate_lines"), *common_args, keep
                )
            case "efficiency_month_fact":
                return facts.efficiency_month_fact(
                    read_source("sku_store_months"), *common_args
                )
            case "listed_sku_month_fact":
                return facts.listed_sku_month_fact(
                    read_source("sku_store_months"), *common_args
                )
            case "shrinkage_month_fact":
                return facts.shrinkage_month_fact(
                    read_source("sku_store_months"), *common_args
                )
            case "delivery_cost_month_fact":
                warehouses = self.raw.read_all("warehouses")
                costs = parse_cost_sheet(self.raw.read_all("dc_cost_sheet"))
                return facts.delivery_cost_month_fact(
                    read_source("store_transfers"), warehouses, costs, *common_args
                )
            case "price_index_month_fact":
                return facts.price_index_month_fact(
                    read_source("price_benchmarks"), *common_args
                )
            case "days_payable_month_fact":
                stock = read_source("sku_store_months")
                accounts = read_source("supplier_accounts")
                return facts.days_payable_month_fact(stock, accounts, *common_args)
        raise KeyError(f"{name} is not one of {', '.join(FACT_TABLES)}")
