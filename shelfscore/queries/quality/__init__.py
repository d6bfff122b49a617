"""Data quality checks and reconciliations for the scorecard and its inputs."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.operators import quality, scoring
from shelfscore.plans.metrics import METRIC_TABLES
from shelfscore.plans.scorecard import Scorecard
from shelfscore.settings import DEFAULT_SETTINGS, Settings
from shelfscore.sources.scratch import stage


def table_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile six upstream tables: row, market and supplier counts, and date range."""
    scorecard = Scorecard(spark, data_dir, settings)
    fact_names = ("order_lines", "financial_month_fact", "rebate_month_fact")
    tables = {
        "product_master": scorecard.products.lookup.products,
        "supplier_hierarchy": scorecard.products.accounts,
        **{name: scorecard.facts.build(name) for name in fact_names},
        "financial_prev_year": scorecard.metrics.table("financial_prev_year"),
    }
    return quality.table_profile(tables, compared_with="financial_month_fact")


def market_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count orders, lines, customers, stores and countries per market and month."""
    scorecard = Scorecard(spark, data_dir, settings)
    return quality.market_coverage(scorecard.facts.completed_orders())


def negative_amounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report negative monthly rebates and negative order values per market."""
    scorecard = Scorecard(spark, data_dir, settings)
    rebates_df = scorecard.raw.read("rebate_lines")
    return quality.negative_amounts(
        scorecard.facts.completed_orders(), rebates_df, scorecard.facts.history
    )


def product_master_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report product master coverage, unknown values and category conflicts per market."""
    scorecard = Scorecard(spark, data_dir, settings)
    return quality.product_master_check(scorecard.products.lookup.products)


def mapping_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the share of each market's sales by supplier mapping source."""
    scorecard = Scorecard(spark, data_dir, settings)
    return quality.mapping_coverage(scorecard.facts.build("order_lines"))


def grain_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that the wide table covers every granularity, owner and level with unique keys."""
    metrics = Scorecard(spark, data_dir, settings).metrics
    wide_df = metrics.combined(
        metrics.scope, METRIC_TABLES, ["net_sales_eur"], read_once=True
    )
    return quality.grain_coverage(wide_df)


def ytd_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile year-to-date sales against the sum of the monthly rows for each key."""
    metrics = Scorecard(spark, data_dir, settings).metrics
    sales_df = metrics.combined(metrics.scope, ["financial_metrics"], ["net_sales_eur"])
    return quality.ytd_reconciliation(sales_df, settings.run_date)


def last_year_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the share of owner-level year-to-date rows that have a prior-year value."""
    scorecard = Scorecard(spark, data_dir, settings)
    scope = scorecard.metrics.rated_scope
    totals_df = scorecard.metrics.combined(
        scope, ["financial_metrics"], ["net_sales_ly_eur"]
    )
    return quality.last_year_coverage(totals_df)


def score_invariants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that scores are unique, non-null and in range, and report simple and weighted means."""
    scorecard = Scorecard(spark, data_dir, settings)
    ratios_df = stage(scorecard.ratings.supplier_ratios(), "ratios")
    return quality.score_invariants(scoring.supplier_scoring(ratios_df), ratios_df)


def name_match_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how many master rows have a readable supplier name matching the segment table."""
    scorecard = Scorecard(spark, data_dir, settings)
    return quality.name_match_rate(*scorecard.ratings.master_and_segments())
