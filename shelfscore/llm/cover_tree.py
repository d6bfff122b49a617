"""Cover trees over unit vectors, with a dual-tree traversal that finds all similar pairs.

Based on Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006). Distances are
Euclidean, which for unit vectors gives the same ranking as cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np

from shelfscore.llm.arrays import lengths_to_offsets, concat_ranges, batch_ranges

PAIR_BATCH_SIZE = 1 << 17

# In high dimensions, a node can have thousands of children. For nodes with at least this many, the
# children are pruned against all paired nodes in a single matrix product.
WIDE = 64

# Limit the points per tree: as unrelated points are added, more of them fall under wide nodes that
# cannot be pruned.
TREE_SIZE = 2048

IndexPairs = tuple[np.ndarray, np.ndarray]

# Start offsets and lengths of contiguous ranges of a forest's points.
IndexRanges = tuple[np.ndarray, np.ndarray]

# Bounds are padded by more than the rounding error, so borderline pairs are decided by their own
# cosine similarity.
TOLERANCE = 1e-6


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_cover(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Assign each point to a centre within `radius`, and return the centre indices and distances.

    Centres are more than `radius` apart. Each centre is the first point in its group, so point 0 is
    always a centre.
    """
    centres = np.arange(len(points))
    cosines = np.ones(len(points))
    uncovered = np.full(len(points), radius > TOLERANCE)
    for centre in range(len(points) - 1):
        if uncovered[centre]:
            remaining = slice(centre + 1, None)
            similarities = points[remaining] @ points[centre]
            in_radius = np.flatnonzero(
                uncovered[remaining] & (similarities >= 1 - radius**2 / 2)
            )
            centres[remaining][in_radius], cosines[remaining][in_radius] = (
                centre,
                similarities[in_radius],
            )
            uncovered[remaining][in_radius] = False
    return centres, distance(cosines)


class CoverTree:
    """A hierarchy of nested covers of `points`, with the radius halving at each level.

    Points are reordered so that node n holds `points[start[n] : start[n] + size[n]]`, with its
    centre first and all other points within `radius[n]` of it. `order` holds their original
    indices. Node 0 is the root, and each leaf holds a single point.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        nodes = [
            (
                0,
                len(points),
                distance(points @ points[0]).max() if len(points) > 1 else 0.0,
            )
        ]
        first_child = []
        for start, size, radius in nodes:
            first_child.append(len(nodes))
            if size > 1:
                # Skip levels at which the centre alone still covers the whole node.
                level = np.ceil(np.log2(max(radius, TOLERANCE))) - 1
                members = self.order[start : start + size]
                centres, distances = build_cover(points[members], 2**level)
                while not centres.any():
                    level -= 1
                    centres, distances = build_cover(points[members], 2**level)
                sort_order = np.argsort(centres, kind="stable")
                members[:] = members[sort_order]
                starts = np.flatnonzero(np.diff(centres[sort_order], prepend=-1))
                radii = np.maximum.reduceat(distances[sort_order], starts)
                nodes += zip(start + starts, np.diff(starts, append=size), radii)
        self.points = points[self.order]
        self.start, self.size, self.radius = map(np.array, zip(*nodes))
        self.first_child = np.array(first_child)
        self.n_children = np.diff(first_child, append=len(nodes))


class CoverForest:
    """A collection of cover trees, each holding at most `TREE_SIZE` nearby points.

    Points are indexed consecutively across all trees, and `order` holds their original indices.
    """

    def __init__(self, points: np.ndarray) -> None:
        partitions = list(_partition_points(points, np.arange(len(points))))
        self.trees = [CoverTree(points[indices]) for indices in partitions]
        self.starts = lengths_to_offsets([len(indices) for indices in partitions])
        self.order = np.concatenate(
            [indices[tree.order] for indices, tree in zip(partitions, self.trees)]
        )


def find_similar_ranges(
    left: CoverForest, right: CoverForest, min_cosine: float
) -> Iterator[tuple[IndexRanges, IndexRanges]]:
    """Yield pairs of index ranges in which every left point is similar to every right point.

    Each similar pair of points is covered exactly once. A self-join yields every pair in both
    orders and also pairs each point with itself.
    """
    if left is right:
        tree_pairs = combinations_with_replacement(zip(left.trees, left.starts), 2)
    else:
        tree_pairs = product(
            zip(left.trees, left.starts), zip(right.trees, right.starts)
        )
    for (left_tree, left_offset), (right_tree, right_offset) in tree_pairs:
        for a, b in find_similar_nodes(left_tree, right_tree, min_cosine):
            left_ranges = left_offset + left_tree.start[a], left_tree.size[a]
            right_ranges = right_offset + right_tree.start[b], right_tree.size[b]
            yield left_ranges, right_ranges
            if left is right and left_tree is not right_tree:
                yield right_ranges, left_ranges


def find_similar_nodes(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[IndexPairs]:
    """Yield pairs of nodes in which every left point is similar to every right point.

    Each similar pair of points is covered exactly once. The covering radii bound all distances
    between two nodes. A pair is pruned if its lower bound exceeds the distance threshold, and
    accepted if its upper bound is within it. Otherwise, the node with the larger radius is split.
    """
    max_distance = distance(min_cosine)
    roots = np.zeros(1, np.int64), np.zeros(1, np.int64)
    stack = [iter([roots])] if len(left.points) and len(right.points) else []
    while stack:
        if (pairs := next(stack[-1], None)) is None:
            stack.pop()
            continue
        a, b = pairs
        cosines = _cosine_similarities(
            left.points, left.start[a], right.points, right.start[b]
        )
        distances = distance(cosines)
        radius_sums = left.radius[a] + right.radius[b] + TOLERANCE
        candidates = np.flatnonzero(distances - radius_sums <= max_distance)
        a, b = a[candidates], b[candidates]
        is_leaf_pair = (left.size[a] == 1) & (right.size[b] == 1)
        is_match = np.where(
            is_leaf_pair,
            cosines[candidates] >= min_cosine,
            (distances + radius_sums)[candidates] <= max_distance,
        )
        if is_match.any():
            yield a[is_match], b[is_match]
        stack.append(
            _split(
                left,
                a[~is_leaf_pair & ~is_match],
                right,
                b[~is_leaf_pair & ~is_match],
                max_distance,
            )
        )


def _partition_points(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively bisect `rows` along the axis between two distant points, down to `TREE_SIZE`."""
    if len(rows) <= TREE_SIZE:
        yield rows
        return
    first = points[rows[0]]
    furthest = points[rows[np.argmin(points[rows] @ first)]]
    for half in np.array_split(rows[np.argsort(points[rows] @ (furthest - first))], 2):
        yield from _partition_points(points, half)


def _split(
    left: CoverTree, a: np.ndarray, right: CoverTree, b: np.ndarray, max_distance: float
) -> Iterator[IndexPairs]:
    split_left = (right.size[b] == 1) | (left.size[a] > 1) & (
        left.radius[a] >= right.radius[b]
    )
    yield from _children(left, a[split_left], right, b[split_left], max_distance)
    for children, left_nodes in _children(
        right, b[~split_left], left, a[~split_left], max_distance
    ):
        yield left_nodes, children


def _children(
    tree: CoverTree,
    nodes: np.ndarray,
    other_tree: CoverTree,
    other_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[IndexPairs]:
    """Pair each node's children with its counterpart in `other_nodes`, in bounded batches."""
    is_wide = tree.n_children[nodes] >= WIDE
    for node in np.unique(nodes[is_wide]):
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        # Balls of radii r and s intersect if cosine + (r + s)**2 / 2 >= 1: a single dot product.
        r = tree.radius[children]
        paired_nodes = other_nodes[nodes == node]
        child_terms = np.column_stack(
            [tree.points[tree.start[children]], r, r * r / 2, np.ones_like(r)]
        )
        for chunk in np.array_split(
            paired_nodes, len(paired_nodes) * len(children) // PAIR_BATCH_SIZE + 1
        ):
            s = other_tree.radius[chunk] + max_distance + TOLERANCE
            other_terms = [
                other_tree.points[other_tree.start[chunk]],
                s,
                np.ones_like(s),
                s * s / 2,
            ]
            intersects = np.column_stack(other_terms) @ child_terms.T >= 1
            rows, columns = np.divmod(np.flatnonzero(intersects), len(children))
            if len(rows):
                yield children[columns], chunk[rows]
    nodes, other_nodes, counts = (
        nodes[~is_wide],
        other_nodes[~is_wide],
        tree.n_children[nodes[~is_wide]],
    )
    for start, stop in batch_ranges(counts, PAIR_BATCH_SIZE):
        children = concat_ranges(
            tree.first_child[nodes[start:stop]], counts[start:stop]
        )
        yield children, np.repeat(other_nodes[start:stop], counts[start:stop])


def _cosine_similarities(
    left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the cosine of each (`left[a]`, `right[b]`) pair, using a matrix product if dense."""
    rows = np.bincount(a) > 0
    columns = np.bincount(b) > 0
    if rows.sum() * columns.sum() <= 16 * len(a):
        products = left[np.flatnonzero(rows)] @ right[np.flatnonzero(columns)].T
        return products[(rows.cumsum() - 1)[a], (columns.cumsum() - 1)[b]]
    chunks = np.array_split(
        np.arange(len(a)), len(a) * left.shape[1] // PAIR_BATCH_SIZE + 1
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", left[a[chunk]], right[b[chunk]]) for chunk in chunks]
    )
