import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscore.llm import queries
from shelfscore.llm.centroid_clustering import fit_kmeans
from shelfscore.llm.va_file import (
    QuantizationGrid,
    DistanceTables,
    find_nearest_centroids,
)
from tests.llm.support import to_sorted_tuples

CONFLICTING_COLUMNS = (
    "vector",
    "cells",
    "cluster",
    "distance",
    "found",
    "candidates",
    "x",
    "with.dot",
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_arrow_table(rows):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(pa.float64())),
    }
    return pa.table(
        columns
        | {name: pa.array(["extra"] * len(rows), "str") for name in CONFLICTING_COLUMNS}
    )


def reference_kmeans(rows, k, rounds, dimensions, scale=1024, seed=0):
    """Return (vec_id, cluster, distance) rows and the centroids, using exact Python integer arithmetic."""
    valid_rows = [
        (vec_id, [math.floor(scale * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None and len(vector) == dimensions
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    ranked = sorted(
        valid_rows, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in ranked[:k]]

    def find_nearest(vector):
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, vector in valid_rows:
            clusters[find_nearest(vector)[0]].append(vector)
        means = [
            [sum(values) // len(cluster) for values in zip(*cluster)]
            for cluster in clusters
        ]
        centroids = [mean or previous for mean, previous in zip(means, centroids)]
    return [(vec_id, *find_nearest(vector)) for vec_id, vector in valid_rows], centroids


def assert_matches_reference(spark, rows, bits=7, **options):
    result = fit_kmeans(
        spark.createDataFrame(make_arrow_table(rows)).repartition(3),
        bits=bits,
        **options,
    )
    members, centroids = reference_kmeans(rows, **options)
    assert result.centroids.tolist() == centroids
    assert to_sorted_tuples(result.members.collect()) == to_sorted_tuples(members)
    return result


@pytest.mark.parametrize("bits", [2, 5, 8])
@pytest.mark.parametrize("spread", [2, 1000])
def test_intervals_bound_distances_and_never_prune_nearest_centroid(bits, spread):
    rng = np.random.default_rng(bits)
    vectors, centroids = np.split(rng.integers(0, spread, (2009, 13)), [2000])
    grid = QuantizationGrid.spanning(
        np.tile([spread // 10, spread // 2], (13, 1)), vectors.max(0), bits
    )
    codes = grid.encode(vectors)
    tables = DistanceTables(grid, centroids)
    assert codes.shape == (2000, math.ceil(13 * bits / 8))

    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    lower, upper = tables.intervals(grid.decode(codes))
    assert ((lower - distances).max(axis=1) <= (upper - distances).min(axis=1)).all()
    candidates = tables.candidates(grid.decode(codes))
    assert (
        find_nearest_centroids(vectors, candidates, centroids)
        == distances.argmin(axis=1)
    ).all()


def test_more_bits_fetch_fewer_vectors_for_the_same_result(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(rng.normal(size=(5, 12))[np.arange(900) % 5], 0.4)
    rows = list(enumerate(points.tolist()))
    options = {"k": 5, "rounds": 3, "dimensions": 12}
    coarse, fine = (
        assert_matches_reference(spark, rows, bits, **options) for bits in (2, 7)
    )
    assert coarse.fetched[0] == fine.fetched[0] == 900
    assert fine.fetched[-1] < coarse.fetched[-1] / 3


def test_handles_invalid_vectors_ties_duplicates_and_outliers(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    lattice = [[float(x), float(y)] for x in range(-3, 4) for y in range(-3, 4)]
    vectors = [
        *invalid_vectors,
        *lattice,
        *[[0.0, -0.0]] * 30,
        [-1e-9, 1e-9],
        [2e6, -0.3],
    ]
    rows = [*enumerate(vectors), (7, lattice[0]), (7, lattice[9]), (None, [0.5, 0.5])]
    result = assert_matches_reference(spark, rows, k=11, rounds=3, dimensions=2)
    sizes = [row.size for row in result.summary().collect()]
    assert len(sizes) == 11 and sum(sizes) == len(rows) - len(invalid_vectors)


def test_duplicate_initial_centroids_leave_empty_cluster_and_converge_early(spark):
    rows = [(1, [0.25]), (2, [0.25]), (None, [-0.75])]
    result = assert_matches_reference(spark, rows, k=8, rounds=10, dimensions=1)
    expected_summary = [(0, [256], 2, 0), (1, [256], 0, 0), (2, [-768], 1, 0)]
    assert (
        sorted(result.summary().collect()) == expected_summary
        and len(result.fetched) == 1
    )


def test_rejects_distances_that_overflow_64_bits(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        fit_kmeans(
            spark.createDataFrame(make_arrow_table([(1, [0.0]), (2, [1e30])])), 2, 1, 1
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [1.0])]])
def test_table_without_valid_vectors_returns_no_rows(spark, tmp_path, rows):
    pq.write_table(make_arrow_table(rows), tmp_path / "embeddings.parquet")
    assert queries.embedding_clusters(spark, tmp_path).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    embeddings = pq.read_table(data_dir / "embeddings.parquet").to_pydict()
    rows = zip(embeddings["vec_id"], embeddings["embedding"])
    members, centroids = reference_kmeans(rows, k=8, rounds=10, dimensions=64, seed=3)
    inertias = [
        sum(distance for _, cluster, distance in members if cluster == i)
        for i in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    result_df = queries.embedding_clusters(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert sorted(result_df.collect()) == sorted(expected)
