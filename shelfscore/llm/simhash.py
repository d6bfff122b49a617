"""Near-duplicate detection using SimHash and an exact Hamming-distance search.

Fingerprints are deduplicated first, so identical copies cost only one point. The top levels of a
vantage-point tree then partition the fingerprints into shards, and each task builds a local tree
for its shard. Fingerprints near a shard boundary are also queried against the neighbouring shards.

A null text or one with no words has fingerprint zero and is matched like any other. Texts are read
in full, extra columns are ignored, and empty input produces no rows. Rows with a null or duplicate
`doc_id` also get a result; a component whose ids are all null has a null `component_id`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from shelfscore.llm.arrays import to_python_list
from shelfscore.llm.components import assign_component_ids, stars
from shelfscore.llm.tasks import map_slices, select_texts, coalesce_text
from shelfscore.llm.vantage_tree import (
    QUERY_BATCH_SIZE,
    VantagePointIndex,
    VantagePointTree,
)
from shelfscore.operators.relational import aggregate, get_first_per_group, lookup
from shelfscore.sources.scratch import stage

SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SHARD_SIZE = 1 << 21

# The sample only determines the shard boundaries; it does not affect the result.
MAX_SAMPLE_SIZE = 1 << 22
SAMPLE_PER_SHARD = 128

IndexPairs = tuple[np.ndarray, np.ndarray]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, a `text_hash` to distinguish duplicate ids, and the 64-bit `fingerprint`."""

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        texts = to_python_list(batch["text"].cast(pa.binary()))
        return [
            batch["doc_id"],
            batch["text_hash"],
            [simhash(t, shingle_words) for t in texts],
        ]

    hashed = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    return map_slices(
        hashed, fingerprint_batch, "doc_id long, text_hash long, fingerprint long"
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed integer.

    The text is split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a
    shingle counts, and a text with fewer than `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def find_similar_pairs(
    df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Find all `fingerprint` pairs `a` < `b` whose Hamming `distance` is at most `max_distance`."""
    nodes = stage(df.selectExpr("fingerprint AS node").dropna().distinct(), "distinct")
    return _search_pairs(
        nodes, max_distance, shard_size, lambda a, b: (a, b)
    ).selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "bit_count(a ^ b) AS distance"
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns the output of `compute_fingerprints` plus `component_id`, the smallest `doc_id` in
    each row's component.
    """
    fingerprints = stage(compute_fingerprints(docs, shingle_words), "fingerprints")
    nodes = stage(
        aggregate(fingerprints, ["fingerprint AS node"], "min(doc_id) AS first_id"),
        "distinct",
    )
    components = assign_component_ids(
        nodes, _search_pairs(nodes, max_distance, shard_size, stars)
    )
    return lookup(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows in a component share that id, one is kept per distinct text. Documents are
    anti-joined to a narrow table of keys to drop, so text is not shuffled while that table is
    small enough to broadcast.
    """
    key_stats = aggregate(
        near_duplicates(docs, shingle_words, max_distance),
        ["struct(doc_id, text_hash) AS key"],
        "bool_or(doc_id <=> component_id) AS stays",
        "count(*) AS copies",
    )
    duplicate_keys = stage(
        key_stats.filter("NOT stays OR copies > 1").drop("copies"), "exceptions"
    )
    join_key = struct(col("doc_id").cast("long"), xxhash64(coalesce_text()))
    join_key = join_key.cast(key_stats.schema["key"].dataType)
    keyed_docs = docs.select(struct("*").alias("row"), join_key.alias("key"))
    retained_docs = keyed_docs.join(duplicate_keys, "key", "left_anti")
    repeated_keys = duplicate_keys.filter("stays")
    if not repeated_keys.isEmpty():
        deduplicated = get_first_per_group(
            keyed_docs.join(repeated_keys, "key", "left_semi"), ["key"], "key"
        )
        retained_docs = retained_docs.unionByName(deduplicated)
    return retained_docs.select("row.*")


def _search_pairs(
    nodes: DataFrame, radius: int, shard_size: int, thin: Callable[..., IndexPairs]
) -> DataFrame:
    """Find pairs of distinct `nodes` within `radius`, reducing each task's pairs with `thin`."""
    n_nodes = nodes.count()
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    depth = max(
        n_nodes // shard_size, min(2 * parallelism - 1, n_nodes // SAMPLE_PER_SHARD)
    ).bit_length()
    sample_modulus = n_nodes // min(SAMPLE_PER_SHARD << depth, MAX_SAMPLE_SIZE) + 1
    sample = (
        nodes.filter(f"pmod(xxhash64(node), {sample_modulus}) = 0")
        .select("node")
        .limit(MAX_SAMPLE_SIZE)
    )
    routing_tree = VantagePointTree(sample.toArrow()["node"].to_numpy(), depth)
    return (
        nodes.select("node")
        .mapInArrow(
            partial(_route_to_shards, routing_tree, radius),
            "node long, shard int, visitor boolean",
        )
        .repartitionById(routing_tree.n_leaves, "shard")
        .sortWithinPartitions("visitor")
        .mapInArrow(partial(_search_shard, radius, thin), "a long, b long")
    )


def _route_to_shards(
    top: VantagePointTree, radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), QUERY_BATCH_SIZE):
            points = batch["node"].to_numpy()[start : start + QUERY_BATCH_SIZE]
            point_idx, shard = top.reach(points, radius)
            home_shard = top.home(points)[point_idx]
            # Each pair of shards needs querying in one direction only. Parity balances the load.
            should_send = (home_shard == shard) | (
                (home_shard < shard) == ((home_shard + shard) % 2 == 0)
            )
            columns = [points[point_idx], shard.astype(np.int32), home_shard != shard]
            yield pa.record_batch(columns, ["node", "shard", "visitor"]).filter(
                should_send
            )


def _search_shard(
    radius: int, thin: Callable[..., IndexPairs], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index a shard's own points, stream other shards' points against them, then self-join.

    The input must be sorted so that the shard's own points precede the `visitor` rows.
    """
    local_points, index = [], None
    for batch in batches:
        points = batch["node"].to_numpy()
        is_remote = batch["visitor"].to_numpy(zero_copy_only=False)
        local_points.append(points[~is_remote])
        if is_remote.any():
            index = index or VantagePointIndex(np.concatenate(local_points))
            for a, b in index.search(points[is_remote], radius):
                yield pa.record_batch([*thin(a, b)], ["a", "b"])
    if local_points:
        index = index or VantagePointIndex(np.concatenate(local_points))
        for a, b in index.search(np.concatenate(local_points), radius):
            yield pa.record_batch([*thin(a[a < b], b[a < b])], ["a", "b"])
