"""Distributed connected components, used to group near duplicates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscore.operators.relational import aggregate, lookup
from shelfscore.sources.scratch import release_staged, stage

LINKS_AT_ONCE = 1 << 20


def assign_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each `node` with its `component_id`, the minimum `first_id` in its component."""
    roots_df = lookup(
        nodes_df.select("node", "first_id"), find_component_roots(edges_df), ["node"]
    )
    roots_df = stage(
        roots_df.selectExpr("node", "first_id", "nvl(parent, node) AS root"), "placed"
    )
    component_ids_df = aggregate(roots_df, ["root"], "min(first_id) AS component_id")
    return lookup(roots_df, component_ids_df, ["root"]).select("node", "component_id")


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to its component's minimum node, as `parent`.

    The roots themselves are omitted. The algorithm follows Kiveris et al., "Connected components
    in MapReduce and beyond" (2014), alternating between edge contraction within each partition and
    pointer jumping. A node's children are never grouped into a single task, so a very large
    component does not become a hot key. Each step is staged to the shared scratch directory.
    """
    forest_df = edges_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    superseded = ()
    while True:
        partitioned_df = forest_df.repartition("node").sortWithinPartitions("node")
        forest_df = stage(
            partitioned_df.mapInArrow(_contract_edges, "node long, parent long"),
            "forest",
        )
        release_staged(*superseded)
        unconverged_df = stage(_find_unconverged_nodes(forest_df), "unsettled")
        if not unconverged_df.count():
            return forest_df
        joined_df = lookup(forest_df, unconverged_df, ["parent"])
        superseded = (forest_df, unconverged_df)
        forest_df = joined_df.selectExpr("node", "nvl(lowest, parent) AS parent")


def union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair in `a` and `b`, and return `roots`, the minimum index in each index's set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to star graphs, with one edge from each node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = nodes[
        union_roots(np.arange(len(nodes)), endpoints[: len(a)], endpoints[len(a) :])
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node into star graphs, keeping each node's edges in one chunk."""
    buffer = [np.zeros((2, 0), np.int64)]
    edge_count = 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += len(batch)
        if edge_count >= LINKS_AT_ONCE:
            edges = np.hstack(buffer)
            last_node_start = np.searchsorted(edges[0], edges[0, -1])
            yield pa.record_batch(
                [*stars(*edges[:, :last_node_start])], ["node", "parent"]
            )
            buffer = [edges[:, last_node_start:]]
            edge_count = 0
    yield pa.record_batch([*stars(*np.hstack(buffer))], ["node", "parent"])


def _find_unconverged_nodes(forest_df: DataFrame) -> DataFrame:
    """Return the minimum parent of each node with multiple parents or both a parent and a child."""
    endpoints_df = forest_df.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (id, above)"
    )
    return (
        aggregate(
            endpoints_df,
            ["id"],
            "min(above) AS lowest",
            "max(above) AS highest",
            "bool_or(above IS NULL) AS has_child",
        )
        .filter("lowest < highest OR lowest IS NOT NULL AND has_child")
        .selectExpr("id AS parent", "lowest")
    )
