"""Vantage-point trees over 64-bit fingerprints, built and searched level by level.

Each node splits its fingerprints at their median Hamming distance from a vantage point. By the
triangle inequality, a query is at least as far from the other half as from that median. Each node
compares a single byte of the fingerprints, rotating through the bytes by level. Lower bounds from
different bytes add up along a path, which prunes far more than a single bound on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfscore.llm.arrays import lengths_to_offsets

LEAF_SIZE = 128
QUERY_BATCH_SIZE = 4096
COMPARISON_BATCH_SIZE = 1 << 20

# A node tries the next byte if a split leaves less than this fraction on one side, as with near-duplicates.
_SPLIT_BALANCE_THRESHOLD = 0.3


class VantagePointTree:
    """A complete binary tree of `depth` levels that partitions `points` evenly.

    Node 1 is the root, and node n has the inner child 2n and the outer child 2n + 1.
    """

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth, self.n_leaves = depth, 1 << depth
        self._vantage, self._shift, self._median = np.zeros(
            (3, self.n_leaves), np.int64
        )
        points = np.random.default_rng(0).permutation(np.sort(points))
        nodes = np.ones(len(points), np.int64)
        for level in range(depth):
            self._choose_splits(level, points, nodes)
            nodes = 2 * nodes + (self._beyond_median(points, nodes) > 0)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf that contains each point."""
        return self.reach(points, 0)[1]

    def reach(self, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and leaf indices for all leaves that may hold a match within `radius`."""
        indices = np.arange(len(points))
        nodes = np.ones_like(indices)
        remaining_radius = np.full_like(indices, radius)
        lower_bounds = np.zeros_like(
            indices
        )  # Each byte packs the distance lower bound for that byte.
        for _ in range(self.depth):
            margin = self._beyond_median(points[indices], nodes)
            shift = self._shift[nodes]
            sibling_bound = np.where(margin > 0, margin, 1 - margin)
            bound_increase = np.maximum(
                sibling_bound - (lower_bounds >> shift & 0xFF), 0
            )
            branching = np.flatnonzero(bound_increase <= remaining_radius)
            nodes = 2 * nodes + (margin > 0)
            nodes = np.append(nodes, nodes[branching] ^ 1)
            indices = np.append(indices, indices[branching])
            remaining_radius = np.append(
                remaining_radius, (remaining_radius - bound_increase)[branching]
            )
            lower_bounds = np.append(
                lower_bounds, (lower_bounds + (bound_increase << shift))[branching]
            )
        return indices, nodes - self.n_leaves

    def _beyond_median(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distance = _byte_hamming_distance(
            points, self._vantage[nodes], self._shift[nodes]
        )
        return distance - self._median[nodes]

    def _choose_splits(self, level: int, points: np.ndarray, nodes: np.ndarray) -> None:
        width = 1 << level
        node_offsets = nodes - width
        vantage = np.zeros(width, np.int64)
        vantage[node_offsets] = points
        best_balance = np.full(width, -1.0)
        for attempt in range(8):
            shift = 8 * ((level + attempt) % 8)
            distance = _byte_hamming_distance(points, vantage[node_offsets], shift)
            cum_counts = (
                np.bincount(9 * node_offsets + distance, minlength=9 * width)
                .reshape(-1, 9)
                .cumsum(1)
            )
            balance = np.minimum(
                cum_counts, cum_counts[:, -1:] - cum_counts
            ) / cum_counts[:, -1:].clip(1)
            improved = np.flatnonzero(
                (balance.max(1) > best_balance)
                & (best_balance < _SPLIT_BALANCE_THRESHOLD)
            )
            best_balance[improved] = balance[improved].max(1)
            self._vantage[width + improved], self._shift[width + improved] = (
                vantage[improved],
                shift,
            )
            self._median[width + improved] = balance[improved].argmax(1)
            if best_balance.min() >= _SPLIT_BALANCE_THRESHOLD:
                return


class VantagePointIndex:
    """An index for exact radius search over fingerprints by Hamming distance."""

    def __init__(self, points: np.ndarray) -> None:
        self._tree = VantagePointTree(points, (len(points) // LEAF_SIZE).bit_length())
        self._leaves = self._by_leaf(points, self._tree.home(points))

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield paired queries and indexed points within `radius`, in batches of bounded size."""
        for batch in _iter_chunks(queries, QUERY_BATCH_SIZE):
            indices, leaves = self._tree.reach(batch, radius)
            matches = [np.zeros((2, 0), np.int64)]
            n_matches = 0
            for leaf_points, leaf_queries in zip(
                self._leaves, self._by_leaf(batch[indices], leaves)
            ):
                for chunk in _iter_chunks(
                    leaf_queries, COMPARISON_BATCH_SIZE // (len(leaf_points) + 1) + 1
                ):
                    is_match = (
                        np.bitwise_count((chunk[:, None] ^ leaf_points).view(np.uint64))
                        <= radius
                    )
                    rows, columns = np.divmod(
                        np.flatnonzero(is_match), len(leaf_points)
                    )
                    matches.append(np.stack([chunk[rows], leaf_points[columns]]))
                    n_matches += len(rows)
                    if n_matches >= COMPARISON_BATCH_SIZE:
                        yield tuple(np.hstack(matches))
                        matches, n_matches = matches[:1], 0
            yield tuple(np.hstack(matches))

    def _by_leaf(self, points: np.ndarray, leaves: np.ndarray) -> list[np.ndarray]:
        offsets = lengths_to_offsets(np.bincount(leaves, minlength=self._tree.n_leaves))
        sort_keys = leaves.astype(np.min_scalar_type(self._tree.n_leaves))
        return np.split(points[np.argsort(sort_keys, kind="stable")], offsets[1:-1])


def _byte_hamming_distance(
    a: np.ndarray, b: np.ndarray, shift: np.ndarray | int
) -> np.ndarray:
    return np.bitwise_count(((a ^ b) >> shift).astype(np.uint8))


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
