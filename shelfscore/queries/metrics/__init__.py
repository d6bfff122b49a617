"""Queries for the metric tables at the scorecard key grain, and the wide tables that join them."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.columns import SCORECARD_KEY
from shelfscore.functions.dates import DateRange
from shelfscore.operators import sales
from shelfscore.plans.metrics import METRIC_TABLES
from shelfscore.plans.scorecard import Scorecard
from shelfscore.settings import DEFAULT_SETTINGS, Settings

_SUMMARY_COLUMNS = (
    "sku_listed",
    "sku_mature",
    "efficient_movers",
    "new_efficient_movers",
    "new_slow_movers",
    "new_zero_movers",
    "sold_items",
    "gpv_eur",
    "net_sales_eur",
    "net_sales_lc",
    "total_margin_lc",
    "rebate",
    "fill_rate",
    "otd",
    "listed_skus",
    "spoilage_rate",
    "delivery_cost_eur",
    "price_index",
    "dpo",
    "market_customers",
)


def sales_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return order line counts and net sales per period, owner and level."""
    return Scorecard(spark, data_dir, settings).metrics.table("sales_rollup")


def account_branch_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sales per period for each supplier account and for all of its descendants."""
    return Scorecard(spark, data_dir, settings).metrics.branch_sales()


def financial_prev_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish prior-year sales under current-year period labels, for like-for-like comparison."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "financial_prev_year", scorecard.metrics.table("financial_prev_year")
    )


def financial_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish sales, margin, promotion metrics, exact distinct counts and year-on-year growth."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "financial_metrics", scorecard.metrics.table("financial_metrics")
    )


def financial_reach_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return net sales with approximate distinct counts of customers, SKUs, orders and warehouses."""
    return Scorecard(spark, data_dir, settings).metrics.table("financial_reach_approx")


def purchase_order_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish fill rate, on-time delivery and cancellations."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "purchase_order_metrics", scorecard.metrics.table("purchase_order_metrics")
    )


def rebate_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish rebates and net purchases."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "rebate_metrics", scorecard.metrics.table("rebate_metrics")
    )


def efficiency_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish SKU counts by lifecycle stage and the sales-weighted assortment efficiency."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "efficiency_metrics", scorecard.metrics.table("efficiency_metrics")
    )


def listed_sku_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the distinct count of listed SKUs."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "listed_sku_metrics", scorecard.metrics.table("listed_sku_metrics")
    )


def shrinkage_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the spoilage value and rate."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "shrinkage_metrics", scorecard.metrics.table("shrinkage_metrics")
    )


def delivery_cost_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the allocated distribution-centre cost."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "delivery_cost_metrics", scorecard.metrics.table("delivery_cost_metrics")
    )


def price_index_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the sales-weighted competitor price index."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "price_index_metrics", scorecard.metrics.table("price_index_metrics")
    )


def days_payable_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish days on hand and days payable (payment term days minus days on hand)."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "days_payable_metrics", scorecard.metrics.table("days_payable_metrics")
    )


def market_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish each market's exact customer and order counts per month, quarter and year."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish("market_customers", scorecard.metrics.market_customers())


def market_customers_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each market's approximate customer and order counts per month, quarter and year."""
    scorecard = Scorecard(spark, data_dir, settings)
    orders_df = scorecard.facts.completed_orders(scorecard.metrics.scope.calendar.days)
    return sales.market_customers_approx(orders_df)


def rolling_quarter_financials(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish sales and total margin since four quarters ago, compared with the prior four quarters."""
    scorecard = Scorecard(spark, data_dir, settings)
    financials_df = scorecard.metrics.table(
        "rolling_quarter_financials", scorecard.metrics.rolling_scope
    )
    return scorecard.publish("rolling_quarter_financials", financials_df)


def prev_year_margins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish prior-year sales, cost and margin for the window from last January to the run date."""
    scorecard = Scorecard(spark, data_dir, settings)
    window = DateRange(scorecard.metrics.scope.calendar.first_month, settings.run_date)
    return scorecard.publish(
        "prev_year_margins", scorecard.metrics.prev_year_margins(window)
    )


def predominant_efficiency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish SKU counts by each SKU's most frequent efficiency class across warehouses."""
    scorecard = Scorecard(spark, data_dir, settings)
    efficiency_df = scorecard.metrics.table(
        "predominant_efficiency", scorecard.metrics.rolling_scope
    )
    return scorecard.publish("predominant_efficiency", efficiency_df)


def score_wide(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish all nine metric tables as one wide table, keeping every key present in any of them."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish("score_wide", scorecard.metrics.score_wide(read_once=True))


def score_wide_sales_driven(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the rolling-quarter keys that have sales, enriched with the other metrics."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "score_wide_sales_driven", scorecard.metrics.score_wide_sales_driven()
    )


def score_wide_predominant(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the wide table with efficiency by predominant class and return its summary columns."""
    scorecard = Scorecard(spark, data_dir, settings)
    table_names = [name for name in METRIC_TABLES if name != "efficiency_metrics"]
    wide_df = scorecard.metrics.score_wide(
        names=[*table_names, "predominant_efficiency"], read_once=True
    )
    return scorecard.publish("score_wide_predominant", wide_df).selectExpr(
        *SCORECARD_KEY, *_SUMMARY_COLUMNS
    )
