"""End-to-end batch and streaming jobs, each returning its output tables' contents or a summary.

Most of these queries simulate a typical sequence of loads. To run a single load with custom
parameters, use the CLI or `shelfscore.plans`.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfscore.columns import SCORECARD_KEY, MARKET_COL
from shelfscore.functions.dates import MONTHLY, QUARTERLY, DateRange, month_start_expr
from shelfscore.functions.numbers import money_sum
from shelfscore.operators.relational import aggregate
from shelfscore.plans import countries, loads
from shelfscore.plans.runs import PipelineRun, row_counts, run_daily
from shelfscore.plans.scorecard import Scorecard
from shelfscore.settings import DEFAULT_SETTINGS, Settings
from shelfscore.streaming import orders as streams

PRIOR_REFRESH_DATES = (date(2025, 12, 20), date(2026, 2, 20))

INITIAL_LOAD_START = date(2025, 9, 1)
BACKFILL_START = date(2025, 2, 10)
BACKFILL_END = date(2025, 10, 31)
BACKFILL_MARKET_PATTERN = "KB_|XD"

FIRST_MARKETS, LATER_MARKETS = "^KB_", "^(ZP|MV)_"

COUNTRY_LOAD_FILTERS = {
    "market_pattern": "^(KB|ZP|RQ)_",
    "country_pattern": "xa|xc|xd|xe",
}

# One metric from each source of the supplier master, plus its scores and segment.
_MASTER_SUMMARY_COLUMNS = (
    "supplier_name",
    "net_sales_eur",
    "net_sales_ly_eur",
    "total_orders",
    "market_customers",
    "rebate",
    "demanded_qty",
    "gpv_eur",
    "listed_skus",
    "spoilage_value_eur",
    "delivery_cost_eur",
    "price_index_weight",
    "stock_value_eur",
    "operations_score",
    "commercial_score",
    "total_score",
    "segment",
)


def scorecard_daily_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the daily job and return per-market row counts for its 29 tables."""
    scorecard = Scorecard(spark, data_dir, settings)
    run_daily(scorecard)
    return row_counts(scorecard)


def scorecard_incremental_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run an initial load and an incremental refresh, then return a supplier master summary."""
    settings = replace(
        Scorecard(spark, data_dir, settings).settings, only_arrived_orders=True
    )
    for run_date in (PRIOR_REFRESH_DATES[-1], settings.run_date):
        scorecard = Scorecard(spark, data_dir, replace(settings, run_date=run_date))
        run_daily(scorecard, loads.LOOK_BACK_DAYS)
    return scorecard.stored("supplier_master").selectExpr(
        *SCORECARD_KEY, *_MASTER_SUMMARY_COLUMNS
    )


def country_scoped_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load four tables for a subset of markets and countries, and report coverage per country."""
    scorecard = Scorecard(spark, data_dir, replace(settings, **COUNTRY_LOAD_FILTERS))
    return countries.summarise_coverage(countries.load_countries(scorecard))


def order_lines_incremental_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the order lines, run two incremental refreshes and summarise the result by month."""
    scorecard = Scorecard(spark, data_dir, settings)
    for run_date in (*PRIOR_REFRESH_DATES, settings.run_date):
        table = loads.refresh_order_lines(
            scorecard.varied(run_date=run_date), stamped=True
        )
    return aggregate(
        table.read(),
        [
            MARKET_COL,
            f"{month_start_expr('order_date')} AS month_start",
            "partition_month",
            "loaded_on",
        ],
        "count(DISTINCT order_id) AS order_count",
        "count(*) AS line_count",
        f"{money_sum('net_sales_eur')} AS net_sales_eur",
    )


def purchase_order_fact_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load recent purchase order facts, backfill some markets and summarise by month and load tag."""
    scorecard = Scorecard(spark, data_dir, settings)
    table_name = "purchase_order_month_fact"
    loads.load_fact(
        scorecard,
        table_name,
        DateRange(INITIAL_LOAD_START, scorecard.facts.history.end),
        "initial",
    )
    backfill_scorecard = scorecard.varied(market_pattern=BACKFILL_MARKET_PATTERN)
    table = loads.backfill(
        backfill_scorecard,
        table_name,
        BACKFILL_START,
        BACKFILL_END,
        load_tag="backfill",
    )
    return aggregate(
        table.read(),
        [MARKET_COL, "month_start", "load_tag"],
        "count(*) AS row_count",
        "count(DISTINCT po_order_id) AS po_orders",
        "sum(demanded_qty) AS demanded_qty",
    )


def financial_metrics_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write financial metrics for one set of markets, append another and summarise the table."""
    scorecard = Scorecard(spark, data_dir, settings)
    loads.append_financial_metrics(scorecard.varied(market_pattern=FIRST_MARKETS))
    append_scorecard = scorecard.varied(market_pattern=LATER_MARKETS)
    return aggregate(
        loads.append_financial_metrics(append_scorecard, (MONTHLY, QUARTERLY)).read(),
        [MARKET_COL, "time_granularity", "division_type", "supplier_level"],
        "count(*) AS row_count",
        "count(DISTINCT time_period) AS period_count",
        f"{money_sum('net_sales_eur')} AS net_sales_eur",
    )


def order_lines_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream the available order files into the enriched order lines table."""
    scorecard = Scorecard(spark, data_dir, settings)
    streams.stream_order_lines(scorecard).awaitTermination()
    return scorecard.table(streams.ORDER_LINES_TABLE).read()


def supplier_sales_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream the available order files into monthly sales and margin per supplier."""
    scorecard = Scorecard(spark, data_dir, settings)
    streams.stream_supplier_sales(scorecard).awaitTermination()
    return scorecard.table(streams.SUPPLIER_SALES_TABLE).read()


def market_customers_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream the available order files into customer and order counts per market."""
    scorecard = Scorecard(spark, data_dir, settings)
    streams.stream_market_customers(scorecard).awaitTermination()
    period_labels = {label for _, label in scorecard.metrics.scope.calendar.periods}
    return scorecard.table(streams.MARKET_CUSTOMERS_TABLE).read(
        period_labels.__contains__
    )
