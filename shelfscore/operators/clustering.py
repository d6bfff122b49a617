"""Clusters suppliers with k-means to cross-check the rule-based segments."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from shelfscore.columns import MARKET_COL
from shelfscore.operators.relational import aggregate
from shelfscore.session import run_concurrently
from shelfscore.sources.scratch import stage

log = logging.getLogger(__name__)

FEATURES = (
    "margin_ratio",
    "profit_percentile",
    "penetration",
    "abv_ratio",
    "frequency_ratio",
)

_MEMBER_KEY = (MARKET_COL, "time_period", "entity_key")
_Z_SCORE_COLUMNS = tuple(f"z_{feature}" for feature in FEATURES)


@dataclass(frozen=True)
class ClusteringResult:
    """The best model's cluster assignments (`members`) and the silhouette score per k (`trials`)."""

    members: DataFrame
    trials: DataFrame

    @property
    def profiles(self) -> DataFrame:
        """Each cluster's size, mean standardised features and markets."""
        return aggregate(
            self.members,
            ["cluster_id"],
            "count(*) AS supplier_count",
            *(f"avg({z}) AS mean_{z}" for z in _Z_SCORE_COLUMNS),
            f"array_join(sort_array(collect_set({MARKET_COL})), ',') AS markets",
        )


@dataclass(frozen=True)
class _KMeansTrial:
    asked: int
    model: KMeansModel
    occupied: list[int]
    silhouette: float | None


def cluster_suppliers(
    features: DataFrame, principals: DataFrame, max_clusters: int = 8, seed: int = 42
) -> ClusteringResult:
    """Cluster supplier-months with k-means, selecting the k with the highest silhouette score.

    Args:
        features: The market-normalised features. Outliers and rows with null features are excluded.
        principals: The same supplier-months with their rule-based `segment`.
        max_clusters: The maximum number of clusters to try.
        seed: Random seed for centroid initialisation.
    """
    spark = features.sparkSession
    is_complete = " AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES)
    valid_features = features.filter(f"NOT is_outlier AND {is_complete}")
    segments = principals.selectExpr(*_MEMBER_KEY, "segment")
    scaled, distinct_count = _standardise_features(
        stage(valid_features.join(segments, list(_MEMBER_KEY)), "features")
    )
    vectors = VectorAssembler(
        inputCols=list(_Z_SCORE_COLUMNS), outputCol="features"
    ).transform(scaled)

    k_values = range(2, min(max_clusters, distinct_count - 1) + 1)
    trials = run_concurrently(
        spark, *(partial(_fit_kmeans, vectors, k, seed) for k in k_values)
    )
    scored_trials = [trial for trial in trials if trial.silhouette is not None]
    best_trial = max(scored_trials, key=lambda trial: trial.silhouette, default=None)
    if best_trial is None:
        cluster_exprs = [
            "0 AS cluster_id",
            "1 AS cluster_count",
            "cast(NULL AS double) AS silhouette",
        ]
    else:
        vectors = best_trial.model.transform(vectors)
        non_empty_ids = ", ".join(map(str, best_trial.occupied))
        cluster_exprs = [
            f"cast(array_position(array({non_empty_ids}), prediction) - 1 AS int) AS cluster_id",
            f"{len(best_trial.occupied)} AS cluster_count",
            f"{best_trial.silhouette!r}D AS silhouette",
        ]
    trials_df = spark.createDataFrame(
        [(trial.asked, trial.silhouette, trial is best_trial) for trial in trials],
        "cluster_count int, silhouette double, is_chosen boolean",
    )
    return ClusteringResult(
        vectors.selectExpr(*_MEMBER_KEY, "segment", *_Z_SCORE_COLUMNS, *cluster_exprs),
        trials_df,
    )


def _standardise_features(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the z-scored features and the number of distinct feature vectors."""
    stats = df.selectExpr(
        f"count(DISTINCT {', '.join(FEATURES)}) AS different",
        *(f"avg({f}) AS mean_{f}" for f in FEATURES),
        *(
            f"if(min({f}) < max({f}), stddev_samp({f}), NULL) AS spread_{f}"
            for f in FEATURES
        ),
    ).first()
    z_scores = [
        (
            f"({f} - ({stats[f'mean_{f}']!r}D)) / {stats[f'spread_{f}']!r}D AS z_{f}"
            if stats[f"spread_{f}"]
            else f"0D AS z_{f}"
        )
        for f in FEATURES
    ]
    return df.selectExpr(*_MEMBER_KEY, "segment", *z_scores), stats["different"]


def _fit_kmeans(vectors: DataFrame, count: int, seed: int) -> _KMeansTrial:
    model = KMeans(k=count, seed=seed, maxIter=200, tol=1e-3).fit(vectors)
    non_empty_clusters = [
        cluster_id for cluster_id, size in enumerate(model.summary.clusterSizes) if size
    ]
    silhouette = None
    if len(non_empty_clusters) > 1:
        silhouette = ClusteringEvaluator().evaluate(model.transform(vectors))
    log.info("%d clusters have a silhouette of %s", count, silhouette)
    return _KMeansTrial(count, model, non_empty_clusters, silhouette)
