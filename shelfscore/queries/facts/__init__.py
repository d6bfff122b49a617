"""Queries for order lines and the monthly fact tables.

Each fact query loads a table partitioned by `partition_month`. If `window` is given, only the
partitions for those months are overwritten; otherwise the full history is reloaded.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.functions.dates import DateRange
from shelfscore.operators import facts, orders
from shelfscore.plans.loads import load_fact
from shelfscore.plans.scorecard import Scorecard
from shelfscore.settings import DEFAULT_SETTINGS, Settings
from shelfscore.sources.cost_sheet import parse_cost_sheet

LoadWindow = DateRange | None


def cost_sheet_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse the manually entered cost sheet into dates and numbers, flagging malformed rows."""
    scorecard = Scorecard(spark, data_dir, settings)
    return parse_cost_sheet(scorecard.raw.read_all("dc_cost_sheet"))


def payment_term_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each supplier account's payment term in days."""
    scorecard = Scorecard(spark, data_dir, settings)
    return facts.payment_term_days(scorecard.raw.read("supplier_accounts"))


def order_line_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the line items of completed orders with their sales, cost, tax and discount amounts."""
    scorecard = Scorecard(spark, data_dir, settings)
    return orders.order_line_values(
        orders.build_order_lines(scorecard.facts.completed_orders())
    )


def order_line_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each line's per-unit list price, paid price and VAT, with storefront and payment method."""
    scorecard = Scorecard(spark, data_dir, settings)
    return orders.order_line_prices(scorecard.facts.completed_orders())


def order_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    window: LoadWindow = None,
) -> DataFrame:
    """Publish order lines enriched with supplier, brand and categories."""
    scorecard = Scorecard(spark, data_dir, settings)
    return load_fact(scorecard, "order_lines", window).read()


def financial_month_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    window: LoadWindow = None,
) -> DataFrame:
    """Publish order lines with period labels and one basket value per order and supplier."""
    scorecard = Scorecard(spark, data_dir, settings)
    return load_fact(scorecard, "financial_month_fact", window).read()


def rebate_month_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    window: LoadWindow = None,
) -> DataFrame:
    """Publish rebates, deliveries and returns per SKU, supplier and month."""
    scorecard = Scorecard(spark, data_dir, settings)
    return load_fact(scorecard, "rebate_month_fact", window).read()


def efficiency_month_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    window: LoadWindow = None,
) -> DataFrame:
    """Publish the store assortment report enriched with supplier, brand and categories."""
    scorecard = Scorecard(spark, data_dir, settings)
    return load_fact(scorecard, "efficiency_month_fact", window).read()


def listed_sku_month_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    window: LoadWindow = None,
) -> DataFrame:
    """Publish the listed SKUs per supplier and month."""
    scorecard = Scorecard(spark, data_dir, settings)
    return load_fact(scorecard, "listed_sku_month_fact", window).read()


def shrinkage_month_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    window: LoadWindow = None,
) -> DataFrame:
    """Publish expired stock and retail revenue per SKU, supplier and month."""
    scorecard = Scorecard(spark, data_dir, settings)
    return load_fact(scorecard, "shrinkage_month_fact", window).read()


def delivery_cost_month_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    window: LoadWindow = None,
) -> DataFrame:
    """Publish the distribution-centre cost per SKU and month."""
    scorecard = Scorecard(spark, data_dir, settings)
    return load_fact(scorecard, "delivery_cost_month_fact", window).read()


def purchase_order_month_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    window: LoadWindow = None,
) -> DataFrame:
    """Publish demanded and received quantities per purchase order and SKU."""
    scorecard = Scorecard(spark, data_dir, settings)
    return load_fact(scorecard, "purchase_order_month_fact", window).read()


def price_index_month_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    window: LoadWindow = None,
) -> DataFrame:
    """Publish monthly competitor price observations enriched with suppliers and categories."""
    scorecard = Scorecard(spark, data_dir, settings)
    return load_fact(scorecard, "price_index_month_fact", window).read()


def days_payable_month_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    window: LoadWindow = None,
) -> DataFrame:
    """Publish month-end stock and cost of goods with the supplier's payment term in days."""
    scorecard = Scorecard(spark, data_dir, settings)
    return load_fact(scorecard, "days_payable_month_fact", window).read()
