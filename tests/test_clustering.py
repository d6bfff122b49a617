import numpy as np
import pytest

from shelfscore.operators.clustering import FEATURES, cluster_suppliers
from shelfscore.queries.analysis import cluster_profiles, supplier_clusters
from tests.support import make_df

SCHEMA = f"""global_entity_id string, time_period string, entity_key string, segment string,
    {" double, ".join(FEATURES)} double, is_outlier boolean"""
Z_SCORE_COLUMNS = [f"z_{feature}" for feature in FEATURES]


def run_clustering(spark, points, outliers=(), **options):
    flagged_points = [(*point, False) for point in points] + [
        (*point, True) for point in outliers
    ]
    df = make_df(
        spark,
        SCHEMA,
        [("M", "month", str(i), "Niche", *p) for i, p in enumerate(flagged_points)],
    )
    return cluster_suppliers(df.drop("segment"), df, **options)


def reference_silhouette(points, labels):
    distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    scores = []
    for row, label in zip(distances, labels):
        num_peers = (labels == label).sum() - 1
        intra_dist = row[labels == label].sum() / max(num_peers, 1)
        inter_dist = min(row[labels == k].mean() for k in set(labels) - {label})
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if num_peers else 0
        )
    return np.mean(scores)


def assert_valid_kmeans_clustering(members):
    points = members[Z_SCORE_COLUMNS].to_numpy()
    labels = members.cluster_id.to_numpy()
    num_clusters = members.cluster_count.iloc[0]
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == k].mean(axis=0) for k in range(num_clusters)]
    )
    nearest = ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98
    assert members.silhouette.iloc[0] == pytest.approx(
        reference_silhouette(points, labels), abs=1e-6
    )


def test_recovers_synthetic_clusters(spark):
    rng = np.random.default_rng(5)
    true_labels = np.repeat([0, 1, 2], 30)
    points = 10 * np.eye(5)[true_labels] + rng.normal(0, 0.3, (90, 5))
    points[:, 3:] = 0.1
    incomplete = (None, 1.0, 1.0, 1.0, 1.0)
    outlier = (500.0, 1.0, 1.0, 1.0, 1.0)
    clustering = run_clustering(
        spark, [*points.tolist(), incomplete], [outlier], max_clusters=4
    )

    members = clustering.members.toPandas()
    assert len(members) == 90
    assert (
        len(set(zip(true_labels[members.entity_key.astype(int)], members.cluster_id)))
        == 3
    )
    assert members[Z_SCORE_COLUMNS].std().tolist() == pytest.approx([1, 1, 1, 0, 0])
    assert_valid_kmeans_clustering(members)
    trials = [
        (trial.cluster_count, trial.is_chosen) for trial in clustering.trials.collect()
    ]
    assert trials == [(2, False), (3, True), (4, False)]
    assert [row.supplier_count for row in clustering.profiles.collect()] == [30, 30, 30]


@pytest.mark.parametrize("points", [[], [(1.0,) * 5], [(1.0,) * 5, (2.0,) * 5] * 3])
def test_fewer_than_three_distinct_points_form_one_cluster(spark, points):
    members = run_clustering(spark, points).members.collect()
    assert [row[-3:] for row in members] == [(0, 1, None)] * len(points)
