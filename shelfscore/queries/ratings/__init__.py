"""Queries for scores, segments, the supplier master and its downstream reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.functions.dates import MONTHLY
from shelfscore.operators import master, scoring
from shelfscore.plans.scorecard import Scorecard
from shelfscore.settings import DEFAULT_SETTINGS, Settings


def market_yoy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish each market's year-over-year growth by month and its threshold for full points."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "market_yoy", scoring.market_yoy(scorecard.ratings.growth_totals(), settings)
    )


def scoring_params(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the margin thresholds and discount targets of each market and month."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish("scoring_params", scorecard.ratings.scoring_params())


def margin_quartiles_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return approximate quartiles of the back and front margins used to derive the thresholds."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scoring.margin_quartiles_approx(scorecard.ratings.margin_totals(), settings)


def supplier_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the seven scored ratios and their thresholds for suppliers meeting minimum sales."""
    return Scorecard(spark, data_dir, settings).ratings.supplier_ratios()


def supplier_scoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish monthly and year-to-date scores for suppliers meeting minimum sales."""
    scorecard = Scorecard(spark, data_dir, settings)
    scores_df = scoring.supplier_scoring(scorecard.ratings.supplier_ratios())
    return scorecard.publish("supplier_scoring", scores_df)


def supplier_scoring_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish monthly scores for suppliers meeting minimum sales, for monthly-only reports."""
    scorecard = Scorecard(spark, data_dir, settings)
    scores_df = scoring.supplier_scoring(scorecard.ratings.supplier_ratios((MONTHLY,)))
    return scorecard.publish("supplier_scoring_monthly", scores_df)


def segment_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the percentile bounds used to score the metrics that determine an owner's segment."""
    return Scorecard(spark, data_dir, settings).ratings.segment_percentiles()


def supplier_segmentation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the segment of every supplier and brand owner."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish(
        "supplier_segmentation", scorecard.ratings.supplier_segmentation()
    )


def master_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the sixteen dashboard ratios for every supplier."""
    return Scorecard(spark, data_dir, settings).ratings.master_ratios()


def supplier_master(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish every supplier's amounts, ratios, scores and segment in one row per period."""
    scorecard = Scorecard(spark, data_dir, settings)
    return scorecard.publish("supplier_master", scorecard.ratings.supplier_master())


def radar_benchmarks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish commercial scores per supplier, segment and market, and across all markets."""
    scorecard = Scorecard(spark, data_dir, settings)
    benchmarks_df = master.radar_benchmarks(scorecard.ratings.supplier_master())
    return scorecard.publish_comparison("radar_benchmarks", benchmarks_df)


def top_suppliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top 25 suppliers by score per market and period, of those meeting minimum sales."""
    scorecard = Scorecard(spark, data_dir, settings)
    return master.top_suppliers(scorecard.ratings.supplier_master())
