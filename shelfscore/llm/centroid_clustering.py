"""Exact integer k-means, using a vector approximation file (VA-file) to skip most full vectors.

Each round has a filter step and a refinement step. The filter bounds the distances using only the
VA-file. Per-cluster sums are updated incrementally across rounds, so a vector is refined only if
its distance bounds overlap or it has changed cluster. Vectors are never shuffled, and only the sums
are collected to the driver. Integer arithmetic makes the result independent of partitioning.

Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped.
Ties go to the first centroid, and an empty cluster keeps its centroid. Duplicate rows are counted
separately, and rows with a null id are chosen last as initial centroids. With fewer vectors than
clusters, each vector initializes one cluster; empty input returns no rows. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from shelfscore.llm.arrays import to_binary_array, get_binary_buffers
from shelfscore.llm.tasks import map_slices
from shelfscore.llm.va_file import (
    QuantizationGrid,
    DistanceTables,
    find_nearest_centroids,
)
from shelfscore.operators.relational import aggregate
from shelfscore.sources.scratch import stage

# Each extra bit roughly halves the number of overlapping distance bounds. With seven bits, a
# quarter of unclustered 64-dimensional vectors have an overlap, and far fewer clustered ones do.
QUANTIZATION_BITS = 7

# Fraction of values in each tail of a dimension that is ignored when spacing the grid cells.
_OUTLIER_FRACTION = 0.001

_MEMBERS_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class ClusteringResult:
    """The result of `fit_kmeans`.

    Attributes:
        members: One row per vector: `vec_id`, `cluster` and squared `distance` to the centroid.
        centroids: One row of scaled integer coordinates per cluster.
        fetched: The number of full vectors fetched in each executed round.
    """

    members: DataFrame
    centroids: np.ndarray
    fetched: Sequence[int]

    def summary(self) -> DataFrame:
        """Return each `cluster`'s `centroid`, `size` and `inertia` (sum of squared distances)."""
        centroid_rows = list(enumerate(self.centroids.tolist()))
        spark = self.members.sparkSession
        centroids_df = spark.createDataFrame(
            centroid_rows, "cluster int, centroid array<long>"
        )
        agg_exprs = "count(*) AS size", "sum(cast(distance AS decimal(28))) AS inertia"
        summary_df = centroids_df.join(
            aggregate(self.members, ["cluster"], *agg_exprs), "cluster", "left"
        )
        return summary_df.fillna(0, ["size", "inertia"])


def fit_kmeans(
    embeddings_df: DataFrame,
    k: int,
    rounds: int,
    dimensions: int,
    scale: int = 1024,
    seed: int = 0,
    bits: int = QUANTIZATION_BITS,
) -> ClusteringResult:
    """Run k-means on the `embedding` column, converting each component x to floor(`scale` * x).

    The initial centroids are the `k` vectors with the smallest SHA-256 of '<seed>:<vec_id>'. Each
    round updates every centroid to the floored mean of its vectors, stopping at convergence or
    after `rounds` rounds. `bits` affects only performance. Raises ValueError if `scale` could
    cause a distance to overflow.
    """
    points_df = _scale_vectors(embeddings_df, dimensions, scale)
    hash_order = expr(f"sha2(concat('{seed}:', vec_id), 256)").asc_nulls_last()
    initial_centroids = [
        row.vector for row in points_df.orderBy(hash_order, "vector").take(k)
    ]
    if not initial_centroids:
        empty_df = embeddings_df.sparkSession.createDataFrame([], _MEMBERS_SCHEMA)
        return ClusteringResult(empty_df, np.zeros((0, dimensions), np.int64), [])

    va_file = _VectorApproximationFile(points_df, bits)
    history = [np.array(initial_centroids) - va_file.origin]
    fetch_counts = []
    totals = np.zeros((len(initial_centroids), dimensions + 1), object)
    for _ in range(rounds):
        deltas, fetch_count = va_file.changes(history[-2:])
        totals += deltas
        fetch_counts.append(fetch_count)
        sums, sizes = totals[:, :-1], totals[:, -1:]
        new_centroids = np.where(
            sizes > 0, sums // np.maximum(sizes, 1), history[-1]
        ).astype(np.int64)
        if np.array_equal(new_centroids, history[-1]):
            break
        history.append(new_centroids)
    return ClusteringResult(
        va_file.members(history[-1]), history[-1] + va_file.origin, fetch_counts
    )


class _VectorApproximationFile:
    """A staged table of each vector's quantized approximation (`cells`) and its full `vector`.

    Vectors are stored as offsets from `origin`, the per-dimension minimum, to fit a narrow dtype.
    """

    def __init__(self, points_df: DataFrame, bits: int) -> None:
        self.origin, max_values, inlier_range = _compute_dimension_bounds(points_df)
        origin = self.origin
        dtype = np.min_scalar_type((max_values - self.origin).max())
        grid = QuantizationGrid.spanning(
            inlier_range - origin[:, None], max_values - origin, bits
        )

        def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            vectors = (
                batch["vector"].flatten().to_numpy().reshape(len(batch), -1) - origin
            )
            return [
                batch["vec_id"],
                _serialize_matrix(grid.encode(vectors)),
                _serialize_matrix(vectors.astype(dtype)),
            ]

        encoded_df = map_slices(
            points_df,
            encode_batch,
            "vec_id long, cells binary, vector binary",
            "vector",
        )
        self._rows = stage(encoded_df, "va-file")
        self._grid = grid
        self._dtype = dtype

    def changes(self, history: Sequence[np.ndarray]) -> tuple[np.ndarray, int]:
        """Return the deltas to each cluster's sums and size, and the number of vectors fetched.

        `history` holds the previous round's centroids, if any, followed by the current ones.
        """
        dtype = self._dtype
        shape = (len(history[-1]), len(self.origin) + 1)

        def accumulate_deltas(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            deltas, fetch_count = np.zeros(shape, np.int64), 0
            for batch in batches:
                vectors, (*previous, current) = _refine_assignments(
                    batch, dtype, history
                )
                contributions = np.column_stack(
                    [vectors, np.ones(len(batch), np.int64)]
                )
                reassigned = current != previous[0] if previous else slice(None)
                np.add.at(deltas, current[reassigned], contributions[reassigned])
                for old_clusters in previous:
                    np.subtract.at(
                        deltas, old_clusters[reassigned], contributions[reassigned]
                    )
                fetch_count += len(batch)
            values = np.append(deltas, fetch_count)
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

        candidates_df = self._filtered(history)
        to_refine_df = (
            candidates_df.filter("NOT is_settled")
            if len(history) > 1
            else candidates_df
        )
        deltas_df = to_refine_df.select("candidates", "vector").mapInArrow(
            accumulate_deltas, "place long, value long"
        )
        totals = np.zeros(np.prod(shape) + 1, object)
        exact_sum = "sum(cast(value AS decimal(28)))"
        for index, total in aggregate(deltas_df, ["place"], exact_sum).collect():
            totals[index] = int(total)
        return totals[:-1].reshape(shape), totals[-1]

    def members(self, centroids: np.ndarray) -> DataFrame:
        """Stage and return each vector's cluster and distance. The VA-file is unusable after."""
        dtype = self._dtype

        def assign_clusters(batch: pa.RecordBatch) -> list:
            vectors, (nearest,) = _refine_assignments(batch, dtype, [centroids])
            return [
                batch["vec_id"],
                nearest,
                ((vectors - centroids[nearest]) ** 2).sum(axis=1),
            ]

        members_df = map_slices(
            self._filtered([centroids]), assign_clusters, _MEMBERS_SCHEMA, "vector"
        )
        return stage(members_df, "members", supersedes=self._rows)

    def _filtered(self, history: Sequence[np.ndarray]) -> DataFrame:
        """Compute each vector's `candidates` for every centroid set, using only its `cells`.

        `is_settled` is true if the vector has the same single candidate in every set.
        """
        grid = self._grid

        @arrow_udf("candidates binary, is_settled boolean")
        def find_candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tables = [DistanceTables(grid, centroids) for centroids in history]
            for codes in batches:
                cells = grid.decode(_deserialize_matrix(codes, np.uint8))
                masks = [table.candidates(cells) for table in tables]
                is_settled = np.any(masks, axis=0).sum(axis=1) == 1
                fields = [
                    _serialize_matrix(np.packbits(np.hstack(masks), axis=1)),
                    pa.array(is_settled),
                ]
                yield pa.StructArray.from_arrays(fields, ["candidates", "is_settled"])

        # The UDF is deterministic, but unless marked otherwise Spark re-evaluates it in the filter.
        result_col = find_candidates.asNondeterministic()("cells").alias("found")
        return self._rows.select("vec_id", "vector", result_col).select(
            "vec_id", "vector", "found.*"
        )


def _refine_assignments(
    batch: pa.RecordBatch, dtype: np.dtype, history: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the full vectors in `batch` and their nearest centroids in each centroid set."""
    vectors = _deserialize_matrix(batch["vector"], dtype).astype(np.int64)
    flags = np.unpackbits(
        _deserialize_matrix(batch["candidates"], np.uint8), 1, sum(map(len, history))
    )
    candidates = np.hsplit(flags.astype(bool), len(history))
    return vectors, [
        find_nearest_centroids(vectors, *pair) for pair in zip(candidates, history)
    ]


def _scale_vectors(embeddings_df: DataFrame, dimensions: int, scale: int) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    valid_length_df = embeddings_df.select("vec_id", "embedding").filter(
        f"size(embedding) = {dimensions}"
    )
    return valid_length_df.filter(is_finite).selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


def _compute_dimension_bounds(
    points_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each dimension's minimum, maximum and approximate range excluding outliers."""
    stats_df = aggregate(
        points_df.selectExpr("posexplode(vector) AS (dimension, value)"),
        ["dimension"],
        "min(value)",
        "max(value)",
        f"percentile_approx(value, array({_OUTLIER_FRACTION}, {1 - _OUTLIER_FRACTION}), {int(4 / _OUTLIER_FRACTION)})",
    )
    _, min_values, max_values, inlier_range = zip(*sorted(stats_df.collect()))
    max_squared_distance = sum(
        (high - low + 1) ** 2 for low, high in zip(min_values, max_values)
    )
    if max_squared_distance >= 2**63 or max(map(abs, min_values + max_values)) >= 2**53:
        raise ValueError(
            "squared distances would not fit 64 bits; choose a smaller scale"
        )
    return np.array(min_values), np.array(max_values), np.array(inlier_range)


def _serialize_matrix(matrix: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _deserialize_matrix(rows: pa.Array, dtype: np.dtype) -> np.ndarray:
    return get_binary_buffers(rows)[0].view(dtype).reshape(len(rows), -1)
