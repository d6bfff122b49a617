"""Near-duplicate detection: link embeddings with equal labels and cosine at or above a threshold.

Identical vectors are deduplicated first. A coarse cover partitions each label's vectors into cells
of tens of megabytes. A vector is replicated to another cell, as a `visitor` row, only if it is
within the distance threshold of their boundary. A task builds cover trees once for each block of a
cell's members, then probes them with batches of visitors, each indexed in its own trees. It
therefore holds only one block and one batch in memory, regardless of label or cluster size.
Vectors in a cell's core, within half the distance threshold of its centre, are all linked without
comparison, so a very large group of near duplicates takes only linear time. The result is exact;
the amount of pruning depends on how clustered the vectors are.

Vectors that are null, zero, contain a null or non-finite component, or have a null label are never
linked, nor are vectors of different lengths. Every input row produces an output row and counts as a
separate vector, even if its `vec_id` is null or duplicated. Extra columns are ignored, and empty
input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, monotonically_increasing_id

from shelfscore.llm.arrays import lengths_to_offsets, concat_ranges
from shelfscore.llm.components import union_roots, assign_component_ids
from shelfscore.llm.cover_tree import (
    TOLERANCE,
    CoverForest,
    build_cover,
    distance,
    find_similar_ranges,
)
from shelfscore.llm.sampling import draw
from shelfscore.operators.relational import aggregate, lookup
from shelfscore.sources.scratch import stage

# Target size of a block's vectors as float64. Larger blocks reduce replication in the shuffle.
BLOCK_BYTES = 32 << 20

# Maximum sample size for selecting centres. The choice of centres does not affect the result.
MAX_CENTRES = 8192

_ROUTING_BATCH_SIZE = 256

_BLOCK_KEY = ["space", "cell", "block"]

_IS_VALID_EMBEDDING = """
    exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""


def find_near_duplicates(
    embeddings_df: DataFrame, min_cosine: float, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the link count and duplicate group of each row (`vec_id`, `embedding`, `label`).

    `n_links` is the number of other rows directly linked to the row, `component_id` is the minimum
    `vec_id` in its connected component, and `kept` is true if that is the row's own `vec_id`.
    """
    keyed_df = _with_blocking_key(embeddings_df)
    points_df = _deduplicate_points(keyed_df)
    blocks_df = _assign_blocks(points_df, min_cosine, block_bytes, within_cores=False)
    links_df = blocks_df.mapInArrow(
        partial(_emit_links, min_cosine), "node long, links long, linked_to long"
    )
    links_df = stage(links_df, "links")
    components_df = assign_component_ids(
        points_df, links_df.selectExpr("node AS a", "linked_to AS b")
    )
    link_counts_df = aggregate(links_df, ["node"], "sum(links) AS links")
    # Singletons need no lookup row. If duplicates are few, this avoids reshuffling the input.
    duplicates_df = points_df.join(link_counts_df, "node", "left").filter(
        "links > 0 OR copies > 1"
    )
    results_df = stage(duplicates_df.join(components_df, "node"), "outcomes")
    return (
        lookup(keyed_df, results_df, ["space", "embedding"])
        .selectExpr(
            "vec_id",
            "nvl(links, 0) + nvl(copies - 1, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def find_similar_pairs(
    embeddings_df: DataFrame, min_cosine: float, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return all linked pairs (`a`, `b`) of distinct vectors, each under its minimum `vec_id`."""
    points_df = _deduplicate_points(_with_blocking_key(embeddings_df))
    blocks_df = _assign_blocks(points_df, min_cosine, block_bytes, within_cores=True)
    pairs_df = blocks_df.mapInArrow(partial(_emit_pairs, min_cosine), "a long, b long")
    return pairs_df.selectExpr("if(b < a, b, a) AS a", "if(b < a, a, b) AS b")


def _with_blocking_key(embeddings_df: DataFrame) -> DataFrame:
    """Add the blocking key `space` (vector length and label), null for rows that cannot link."""
    return embeddings_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"if({_IS_VALID_EMBEDDING}, concat(size(embedding), ':', label), NULL) AS space",
    )


def _deduplicate_points(keyed_df: DataFrame) -> DataFrame:
    points_df = aggregate(
        keyed_df.filter("space IS NOT NULL"),
        ["space", "embedding"],
        "min(vec_id) AS first_id",
        "count(*) AS copies",
    )
    return stage(points_df.withColumn("node", monotonically_increasing_id()), "points")


def _assign_blocks(
    points_df: DataFrame, min_cosine: float, block_bytes: int, within_cores: bool
) -> DataFrame:
    """Partition points into blocks, sorting each block's members before its visitors.

    Each candidate pair is compared in exactly one block. Points are replicated between blocks of
    the same core only if `within_cores` is set.
    """
    rows_per_block = f"greatest(1, {block_bytes} div (8 * size(embedding)))"
    route = partial(
        _route_to_cells,
        _select_centres(points_df, min_cosine, rows_per_block),
        min_cosine,
    )
    routed_df = points_df.mapInArrow(
        route, f"{points_df.schema.toDDL()}, cell long, visitor boolean"
    )
    cell_stats_df = aggregate(
        routed_df.filter("NOT visitor"),
        ["space", "cell"],
        f"ceil(count(*) / min({rows_per_block})) AS blocks",
        "sum(copies) AS cell_rows",
        "min(node) AS cell_node",
    )
    home_block = "pmod(xxhash64(node), blocks)"
    all_blocks = "sequence(0, blocks - 1)"
    should_route = (
        f"n = {home_block} OR ({home_block} < n) = (({home_block} + n) % 2 = 0)"
    )
    target_blocks = f"""CASE
        WHEN visitor THEN {all_blocks}
        WHEN cell >= 0 OR {within_cores} THEN filter({all_blocks}, n -> {should_route})
        ELSE array({home_block}) END"""
    return (
        lookup(routed_df, stage(cell_stats_df, "cells"), ["space", "cell"], "inner")
        .withColumn("block", explode(expr(target_blocks)))
        .withColumn("visitor", expr(f"visitor OR block <> {home_block}"))
        .drop("blocks")
        .repartition(*_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY, "visitor")
    )


def _select_centres(
    points_df: DataFrame, min_cosine: float, rows_per_block: str
) -> dict[str, np.ndarray]:
    """Sample about one centre per block for each `space`, too far apart to share a cluster."""
    candidates_df = points_df.filter(f"pmod(xxhash64(embedding), {rows_per_block}) = 0")
    sample_df = draw(
        candidates_df.select("space", "embedding"), "embedding", MAX_CENTRES
    )
    centres = {}
    min_separation = 2 * distance(min_cosine) + 2 * TOLERANCE
    for space, rows in _group_by_space(sample_df.toArrow()):
        vectors = _normalize_vectors(rows)
        centres[space] = vectors[np.unique(build_cover(vectors, min_separation)[0])]
    return centres


def _route_to_cells(
    centres: dict[str, np.ndarray], min_cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for space, rows in _group_by_space(pa.Table.from_batches([batch])):
            for chunk in rows.to_batches(_ROUTING_BATCH_SIZE):
                if space in centres:
                    row_index, cell, home_cell = _assign_cells(
                        _normalize_vectors(chunk), centres[space], min_cosine
                    )
                else:
                    row_index, (cell, home_cell) = np.arange(len(chunk)), np.zeros(
                        (2, len(chunk)), np.int64
                    )
                routed = chunk.take(row_index).append_column("cell", pa.array(cell))
                yield routed.append_column("visitor", pa.array(home_cell != cell))


def _assign_cells(
    vectors: np.ndarray, centres: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the vector index, target cell and home cell for every cell a vector is routed to.

    Centre c has cell id c and core id -1 - c. Core members are not replicated to other cells: all
    their candidate matches are routed to the core, and distinct cores are too far apart to link.
    """
    max_distance = distance(min_cosine)
    cosines = vectors @ centres.T
    home_cell = cosines.argmax(axis=1)[:, None]
    home_cosine = cosines.max(axis=1)[:, None]
    in_core = distance(home_cosine) <= max_distance / 2 - TOLERANCE
    cell = np.arange(len(centres))
    near_boundary = (
        home_cosine - cosines
        <= max_distance * distance(centres[home_cell[:, 0]] @ centres.T) + TOLERANCE
    )
    # Each pair of cells needs replication in only one direction. Use parity to balance the load.
    should_route = (home_cell == cell) | (
        (home_cell < cell) == ((home_cell + cell) % 2 == 0)
    )
    route_to_core = np.where(
        in_core, home_cell == cell, distance(cosines) <= 1.5 * max_distance
    )
    row, column = np.nonzero(
        np.hstack([route_to_core[:, ::-1], near_boundary & should_route & ~in_core])
    )
    return np.stack(
        [
            row,
            column - len(centres),
            np.where(in_core, -1 - home_cell, home_cell)[row, 0],
        ]
    )


@dataclass
class _PointBatch:
    """A block's members or one batch of its visitors, with a lazily built cover forest."""

    rows: pa.Table

    @cached_property
    def forest(self) -> CoverForest:
        return CoverForest(_normalize_vectors(self.rows))

    def in_tree_order(self, column: str) -> pa.Array:
        return self.rows[column].combine_chunks().take(self.forest.order)


def _iter_block_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_PointBatch, _PointBatch]]:
    """Yield each block's members paired with themselves, then with each batch of visitors."""
    runs = (run for batch in batches for run in _runs(batch, [*_BLOCK_KEY, "visitor"]))
    for _, block in groupby(
        runs, lambda run: [run[key][0].as_py() for key in _BLOCK_KEY]
    ):
        members = None
        for is_visitor, chunks in groupby(block, lambda run: run["visitor"][0].as_py()):
            if not is_visitor:
                members = _PointBatch(pa.Table.from_batches(list(chunks)))
                yield members, members
            elif members:
                yield from (
                    (members, _PointBatch(pa.Table.from_batches([chunk])))
                    for chunk in chunks
                )


def _runs(batch: pa.RecordBatch, keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Split `batch` into runs of consecutive rows with equal values for `keys`."""
    key_changes = [
        np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
    ]
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.any(key_changes, axis=0)) + 1, len(batch)]
    ):
        if stop > start:
            yield batch.slice(start, stop - start)


def _emit_links(
    min_cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members, probe_batch in _iter_block_pairs(batches):
        rows = members.rows
        if probe_batch is members and rows["cell"][0].as_py() < 0:
            columns = (
                rows["node"],
                pc.subtract(rows["cell_rows"], rows["copies"]),
                rows["cell_node"],
            )
        else:
            columns = _count_links(members, probe_batch, min_cosine)
        yield from pa.table(list(columns), ["node", "links", "linked_to"]).to_batches()


def _count_links(
    left: _PointBatch, right: _PointBatch, min_cosine: float
) -> np.ndarray:
    """Return the linked points on both sides, with their link counts and local component roots.

    Links are counted per pair of tree nodes, so a dense cluster is never expanded into point pairs.
    """
    sides = [left] if left is right else [left, right]
    nodes, copies = (
        np.concatenate([side.in_tree_order(column) for side in sides])
        for column in ("node", "copies")
    )
    right_offset = len(nodes) - len(right.rows)
    row_offsets = lengths_to_offsets(copies)
    link_deltas, adjacency_deltas = np.zeros((2, len(nodes) + 1), np.int64)
    roots = np.arange(len(nodes))
    for (a, a_size), (b, b_size) in find_similar_ranges(
        left.forest, right.forest, min_cosine
    ):
        left_ranges = (a, a + a_size)
        right_ranges = (right_offset + b, right_offset + b + b_size)
        roots = union_roots(roots, left_ranges[0], right_ranges[0])
        for (start, stop), (other_start, other_stop) in [
            (left_ranges, right_ranges),
            (right_ranges, left_ranges),
        ][: len(sides)]:
            _add_to_ranges(
                link_deltas,
                start,
                stop,
                row_offsets[other_stop] - row_offsets[other_start],
            )
            _add_to_ranges(adjacency_deltas, start, stop - 1, 1)
    connected_to_next = np.flatnonzero(adjacency_deltas.cumsum())
    roots = union_roots(roots, connected_to_next, connected_to_next + 1)
    link_counts = link_deltas.cumsum()[:-1] - (copies if left is right else 0)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return np.stack([nodes, link_counts, min_nodes[roots]])[:, link_counts > 0]


def _emit_pairs(
    min_cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for left, right in _iter_block_pairs(batches):
        left_ids = left.in_tree_order("first_id")
        right_ids = right.in_tree_order("first_id")
        for (a, a_size), (b, b_size) in find_similar_ranges(
            left.forest, right.forest, min_cosine
        ):
            b = np.repeat(b, a_size)
            b_size = np.repeat(b_size, a_size)
            left_idx = np.repeat(concat_ranges(a, a_size), b_size)
            right_idx = concat_ranges(b, b_size)
            if left is right:
                left_idx, right_idx = (
                    left_idx[left_idx < right_idx],
                    right_idx[left_idx < right_idx],
                )
            yield pa.record_batch(
                [left_ids.take(left_idx), right_ids.take(right_idx)], ["a", "b"]
            )


def _add_to_ranges(
    deltas: np.ndarray, start: np.ndarray, stop: np.ndarray, amount: np.ndarray | int
) -> None:
    np.add.at(deltas, start, amount)
    np.subtract.at(deltas, stop, amount)


def _group_by_space(rows: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    indexed = pa.table({"space": rows["space"], "row": np.arange(len(rows))})
    groups = indexed.group_by("space", use_threads=False).aggregate([("row", "list")])
    for space, row_indices in zip(groups["space"], groups["row_list"]):
        yield space.as_py(), rows.take(row_indices.values)


def _normalize_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = np.stack(
        rows["embedding"].to_numpy(zero_copy_only=False), dtype=np.float64
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
