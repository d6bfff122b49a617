import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from shelfscore.llm import queries, simhash
from shelfscore.llm.vantage_tree import VantagePointIndex, VantagePointTree
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    reference_connected_components,
    to_sorted_tuples,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(count):
    """Generate distinct fingerprints, about a third in one cluster and the rest in small ones."""
    rng = np.random.default_rng(1)
    centres = rng.integers(-(2**63), 2**63, count // 4)
    points = np.where(rng.random(count) < 1 / 3, centres[0], rng.choice(centres, count))
    for _ in range(4):
        points ^= rng.integers(0, 2, count) << rng.integers(0, 64, count)
    return np.unique(points)


def reference_close_pairs(points, radius):
    within_radius = (
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= radius
    )
    return sorted(
        (points[a], points[b]) for a, b in zip(*np.nonzero(np.triu(within_radius, 1)))
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_index_search_matches_brute_force(radius):
    points = generate_clustered_fingerprints(2500)
    pairs = [
        pair
        for a, b in VantagePointIndex(points).search(points, radius)
        for pair in zip(a, b)
    ]
    assert sorted((a, b) for a, b in pairs if a < b) == reference_close_pairs(
        points, radius
    )


def test_deep_tree_prunes_most_leaves():
    points = np.random.default_rng(2).integers(-(2**63), 2**63, 200_000)
    tree = VantagePointTree(points, 14)
    assert len(tree.reach(points[:100], 3)[1]) / 100 < 0.02 * tree.n_leaves


def test_finds_cross_shard_pairs_exactly_once(spark):
    points = generate_clustered_fingerprints(2500)
    df = spark.createDataFrame(pa.table({"fingerprint": np.tile(points, 2)}))
    pairs = simhash.find_similar_pairs(df, 3, shard_size=100).select("a", "b").collect()
    assert sorted(map(tuple, pairs)) == reference_close_pairs(points, 3)


def test_edge_case_documents(spark):
    rows = simhash.near_duplicates(documents(spark, EDGE_CASE_DOCS)).collect()
    expected = [
        (i, reference_simhash(text), i if (text or "").strip() else 0)
        for i, text in EDGE_CASE_DOCS
    ]
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_document_per_group_and_all_columns(spark):
    long_text = generate_text(5, 4000)
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (9, long_text.upper()),
        (4, "said twice"),
        (4, "said twice"),
    ]
    docs = documents(spark, [*rows, (None, "without an id"), (11, None), (12, "")])
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id").collect()
    ) == to_sorted_tuples([(3,), (4,), (None,), (11,)])


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert to_sorted_tuples(
        queries.simhash_duplicates(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)
