"""Analysis queries for supplier segments and segmentation weights."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.operators import analysis
from shelfscore.operators.clustering import ClusteringResult, cluster_suppliers
from shelfscore.operators.cutoffs import review_cutoffs
from shelfscore.plans.scorecard import Scorecard
from shelfscore.settings import DEFAULT_SETTINGS, Settings
from shelfscore.sources.scratch import stage


def segment_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each market's supplier distribution across the four segments, with mean scores."""
    scorecard = Scorecard(spark, data_dir, settings)
    return analysis.segment_distribution(scorecard.ratings.supplier_segmentation())


def segment_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mean, dispersion and quartiles of six metrics per segment and month."""
    scorecard = Scorecard(spark, data_dir, settings)
    return analysis.segment_summary(
        stage(scorecard.ratings.sizeable_owners("division"), "divisions")
    )


def segment_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the suppliers and profit that change segment when weights go from 40-30-30 to 30-30-40."""
    scorecard = Scorecard(spark, data_dir, settings)
    return analysis.segment_migration(
        scorecard.ratings.sizeable_owners("principal"), settings
    )


def segment_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the months in which a segment's share is more than five percentage points off target."""
    scorecard = Scorecard(spark, data_dir, settings)
    return analysis.segment_drift(scorecard.ratings.sizeable_owners("principal"))


def segment_threshold_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the monthly thresholds that best fit the segment targets, and the suppliers reassigned."""
    scorecard = Scorecard(spark, data_dir, settings)
    return review_cutoffs(scorecard.ratings.sizeable_owners("principal"), settings)


def market_normalised_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return market-normalised margin, basket and frequency for principals meeting the sales threshold."""
    scorecard = Scorecard(spark, data_dir, settings)
    return analysis.market_normalised_features(_stage_principals(scorecard))


def weight_scheme_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank five productivity score weighting schemes by correlation with business outcomes."""
    scorecard = Scorecard(spark, data_dir, settings)
    return analysis.weight_scheme_correlation(
        scorecard.ratings.sizeable_owners("principal")
    )


def supplier_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the monthly k-means cluster and segment of each principal meeting the sales threshold.

    Also publishes two reports: `cluster_silhouettes` and `cluster_profiles`.
    """
    scorecard = Scorecard(spark, data_dir, settings)
    clustering = _run_clustering(scorecard)
    scorecard.publish_comparison("cluster_silhouettes", clustering.trials)
    scorecard.publish_comparison("cluster_profiles", clustering.profiles)
    return scorecard.publish_comparison("supplier_clusters", clustering.members)


def cluster_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the size, feature means and markets of each supplier cluster."""
    scorecard = Scorecard(spark, data_dir, settings)
    return _run_clustering(scorecard).profiles


def _stage_principals(scorecard: Scorecard) -> DataFrame:
    return stage(scorecard.ratings.sizeable_owners("principal"), "principals")


def _run_clustering(scorecard: Scorecard) -> ClusteringResult:
    principals_df = _stage_principals(scorecard)
    return cluster_suppliers(
        analysis.market_normalised_features(principals_df), principals_df
    )
