"""Nearest-centroid search with the vector approximation file (VA-file) of Weber, Schek and Blott (1998).

Each dimension is quantized into a few cells, and a vector is approximated by its cell indices.
For a given set of centroids, lookup tables hold each cell's minimum and maximum contribution to the
distance. Summing these gives distance bounds per centroid without reading the original vector.

All arithmetic uses integers, so rounding errors cannot invalidate the bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class QuantizationGrid:
    """A grid where cell c of dimension d covers the range [`borders[d, c]`, `borders[d, c + 1]`)."""

    borders: np.ndarray
    bits: int

    @classmethod
    def spanning(
        cls, typical_ranges: np.ndarray, max_values: np.ndarray, bits: int
    ) -> QuantizationGrid:
        """Build a grid with equal-width cells over each dimension's typical range.

        Two extra cells extend down to 0 and up to the maximum, so an outlier only widens a sparsely
        populated cell.
        """
        if not 2 <= bits <= 8:
            raise ValueError("a cell number takes from 2 to 8 bits")
        inner_borders = (
            np.linspace(*typical_ranges.T, (1 << bits) - 1).round().astype(np.int64)
        )
        return cls(
            np.vstack([np.zeros_like(max_values), inner_borders, max_values + 1]).T,
            bits,
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Quantize and pack each vector into a row of bytes, using `bits` bits per dimension."""
        inner_borders = self.borders[:, 1:-1]
        cells = np.column_stack(
            [np.searchsorted(*pair, "right") for pair in zip(inner_borders, vectors.T)]
        )
        planes = [cells.astype(np.uint8) >> bit & 1 for bit in range(self.bits)]
        return np.packbits(np.hstack(planes), axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Unpack the output of `encode` into cell indices."""
        planes = np.unpackbits(codes, axis=1, count=self.bits * len(self.borders))
        return sum(
            plane << bit for bit, plane in enumerate(np.hsplit(planes, self.bits))
        )


class DistanceTables:
    """Lookup tables that bound the squared distances from quantized vectors to centroids.

    The vector's squared distance to a reference point, the median of the centroids, is subtracted
    from every distance. This preserves the nearest centroid and cancels the shared quantization
    error. The remainder is linear in each component, so its extremes lie at the cell borders.
    """

    def __init__(self, grid: QuantizationGrid, centroids: np.ndarray) -> None:
        reference_point = np.median(centroids, axis=0).astype(np.int64)[
            :, None, None, None
        ]
        endpoints = np.stack([grid.borders[:, :-1], grid.borders[:, 1:] - 1], axis=2)[
            ..., None
        ]
        endpoint_distances = (endpoints - centroids.T[:, None, None]) ** 2 - (
            endpoints - reference_point
        ) ** 2
        # Axes: dimension, cell, lower/upper bound, centroid.
        self._bounds = np.sort(endpoint_distances, axis=2)

    def intervals(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds, each indexed by vector and centroid."""
        bounds = sum(
            table.take(cell_indices, axis=0)
            for table, cell_indices in zip(self._bounds, cells.T)
        )
        return bounds[:, 0], bounds[:, 1]

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """Return a mask of centroids whose lower bound is at most the vector's smallest upper bound.

        The nearest centroids are always included.
        """
        lower, upper = self.intervals(cells)
        return lower <= upper.min(axis=1, keepdims=True)


def find_nearest_centroids(
    vectors: np.ndarray, candidates: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the index of each vector's nearest centroid, breaking ties by lowest index.

    Exact distances are computed only for vectors with more than one candidate.
    """
    distances = np.where(candidates, 0, np.iinfo(np.int64).max)
    needs_exact_distance = candidates & (candidates.sum(axis=1, keepdims=True) > 1)
    for i, centroid in enumerate(centroids):
        rows = np.flatnonzero(needs_exact_distance[:, i])
        distances[rows, i] = ((vectors[rows] - centroid) ** 2).sum(axis=1)
    return distances.argmin(axis=1)
