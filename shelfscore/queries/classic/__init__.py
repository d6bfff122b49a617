"""Classic scorecard queries: fixed-threshold scoring by month and quarter over the full history."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.operators import classic
from shelfscore.plans.runs import run_classic
from shelfscore.plans.scorecard import Scorecard
from shelfscore.settings import DEFAULT_SETTINGS, Settings


def recent_suppliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest month in which each supplier was recorded for a SKU and warehouse."""
    scorecard = Scorecard(spark, data_dir, settings)
    return classic.recent_suppliers(scorecard.raw.read("sku_store_months"))


def commercial_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish sales, baskets, reach, rebates and net purchases per owner, category and period."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "commercial_summary", scorecard.classic.commercial_summary()
    )


def supplier_economics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish each owner's sales velocity, basket penetration, margins and euro scores."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "supplier_economics", scorecard.classic.supplier_economics()
    )


def weighted_availability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish in-stock availability, weighted by forecast demand."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "weighted_availability", scorecard.classic.table("weighted_availability")
    )


def mover_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish counts of zero, slow and efficient movers, with efficiency and newness."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish("mover_classes", scorecard.classic.table("mover_classes"))


def assortment_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish SKU counts by lifecycle stage, with sales-weighted efficiency and newness."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "assortment_weights", scorecard.classic.table("assortment_weights")
    )


def operations_by_creator(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish on-time and cancelled purchase orders and their quantities, grouped by creator."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "operations_by_creator", scorecard.classic.operations_by_creator()
    )


def compliance_fill_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the strict fill rate and on-time delivery, with a vendor-managed inventory flag."""
    return Scorecard(spark, data_dir, settings).classic.table("compliance_fill_rate")


def price_index_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the competitor price index over the full history."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "price_index_history", scorecard.classic.table("price_index_metrics")
    )


def days_payable_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish days on hand and days payable over the full history."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "days_payable_history", scorecard.classic.table("days_payable_metrics")
    )


def row_offset_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sales growth using a lag of 12 monthly or 4 quarterly rows within each series."""
    return Scorecard(spark, data_dir, settings).classic.row_offset_growth()


def fixed_threshold_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish integer scores on seven metrics for every owner and category level."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "fixed_threshold_scores", scorecard.classic.fixed_threshold_scores()
    )


def basket_led_segmentation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the segmentation that weights basket value highest and includes small owners."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "basket_led_segmentation", scorecard.classic.basket_led_segmentation()
    )


def score_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the classic scorecard end to end and return its overview table."""
    scorecard = Scorecard(spark, data_dir, settings)
    return run_classic(scorecard).tables["score_overview"]
