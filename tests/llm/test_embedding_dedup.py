import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscore.llm import cover_tree, embedding_dedup, queries
from shelfscore.llm.cover_tree import (
    CoverForest,
    CoverTree,
    find_similar_nodes,
    find_similar_ranges,
)
from tests.llm.support import reference_connected_components, to_sorted_tuples

SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(count, dimensions):
    """Generate clustered vectors, including some exact and scaled duplicates.

    About a third fall in one cluster, and distances lie on both sides of the similarity threshold.
    """
    rng = np.random.default_rng(dimensions)
    centres = l2_normalize(rng.normal(size=(count // 6, dimensions)))
    cluster_ids = np.where(
        rng.random(count) < 1 / 3, 0, rng.integers(0, len(centres), count)
    )
    noise = (
        rng.normal(size=(count, dimensions))
        * rng.uniform(0, 0.25, (count, 1))
        / dimensions**0.5
    )
    vectors = (centres[cluster_ids] + noise).astype(np.float32)
    vectors[-20:-10], vectors[-10:] = vectors[:10], 4 * vectors[:10]
    return vectors


@pytest.fixture
def small_batches(spark):
    """Shrink Arrow batches so a block's own points, and those replicated to it, span several batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_cover_tree_levels_are_nested_with_halving_radii():
    tree = CoverTree(l2_normalize(generate_clustered_vectors(500, 3).astype(float)))
    for node in np.flatnonzero(tree.radius > 1e-5):
        members = tree.points[tree.start[node] :][: tree.size[node]]
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        assert (
            np.linalg.norm(members - members[0], axis=1).max()
            <= tree.radius[node] + 1e-7
        )
        assert tree.start[children[0]] == tree.start[node]
        assert tree.size[children].sum() == tree.size[node]
        assert (
            tree.radius[children].max()
            <= 2 ** np.ceil(np.log2(tree.radius[node])) / 2 + 1e-7
        )


def test_tight_cluster_matches_at_root_node():
    tree = CoverTree(
        l2_normalize(1 + np.random.default_rng(0).normal(size=(1000, 16)) / 100)
    )
    assert [(list(a), list(b)) for a, b in find_similar_nodes(tree, tree, 0.98)] == [
        ([0], [0])
    ]


@pytest.mark.parametrize("width", [3, 64])
@pytest.mark.parametrize("with_itself", [True, False])
def test_forest_join_yields_each_similar_pair_once(width, with_itself, monkeypatch):
    monkeypatch.setattr(cover_tree, "TREE_SIZE", 250)
    points = l2_normalize(generate_clustered_vectors(1500, width).astype(float))
    sides = (points, points) if with_itself else (points[:900], points[900:])
    left = CoverForest(sides[0])
    right = left if with_itself else CoverForest(sides[1])
    match_counts = np.zeros((len(sides[0]), len(sides[1])), int)
    for left_ranges, right_ranges in find_similar_ranges(left, right, 0.98):
        for a, a_size, b, b_size in zip(*left_ranges, *right_ranges):
            match_counts[
                np.ix_(left.order[a : a + a_size], right.order[b : b + b_size])
            ] += 1
    assert len(right.trees) > 1 and np.array_equal(
        match_counts, sides[0] @ sides[1].T >= 0.98
    )


@pytest.mark.parametrize(
    ("width", "block_size"), [(3, 50), (8, 4), (64, 50), (64, 2048)]
)
def test_similar_pairs_and_duplicate_groups_match_brute_force(
    spark, small_batches, width, block_size
):
    vectors = generate_clustered_vectors(600, width)
    block_bytes = 8 * width * block_size
    ids = np.arange(600)
    labels = np.arange(600) % 5 // 3
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    pairs = np.argwhere(np.triu(adjacency, 1)).tolist()
    roots = reference_connected_components(ids.tolist(), pairs)
    table = pa.table({"vec_id": ids, "embedding": list(vectors), "label": labels})
    df = spark.createDataFrame(table).selectExpr(
        "*", "1 AS node", "1 AS space", "1 AS kept"
    )

    actual = embedding_dedup.find_near_duplicates(df, 0.98, block_bytes).collect()
    expected = [
        (n, int(adjacency[n].sum()) - 1, roots[n], roots[n] == n) for n in roots
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    expected_pairs = [pair for pair in pairs if not set(pair) & set(ids[-20:-10])]
    actual_pairs = embedding_dedup.find_similar_pairs(df, 0.98, block_bytes).collect()
    assert to_sorted_tuples(actual_pairs) == to_sorted_tuples(expected_pairs)


def test_large_near_duplicate_group_skips_pairwise_block_comparison(spark):
    vectors = 1 + np.random.default_rng(0).normal(size=(2000, 16)) / 100
    table = pa.table(
        {"vec_id": range(2000), "embedding": list(vectors), "label": [1] * 2000}
    )
    df = spark.createDataFrame(table)
    points_df = embedding_dedup._deduplicate_points(
        embedding_dedup._with_blocking_key(df)
    )
    assigned_df = embedding_dedup._assign_blocks(
        points_df, 0.98, 8 * 16 * 50, within_cores=False
    )
    blocks = assigned_df.groupBy("cell", "block").count().collect()
    assert sum(block["count"] for block in blocks) == 2000 and len(blocks) == 40
    result_df = embedding_dedup.find_near_duplicates(df, 0.98, 8 * 16 * 50).drop(
        "vec_id"
    )
    assert to_sorted_tuples(result_df.distinct().collect()) == [
        (1999, 0, False),
        (1999, 0, True),
    ]


def test_single_block_label_is_not_replicated_and_matches_across_trees(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(np.tile(rng.normal(size=(2500, 64)), (2, 1)), 0.05)
    table = pa.table(
        {"vec_id": range(5000), "embedding": list(vectors), "label": [1] * 5000}
    )
    df = spark.createDataFrame(table)
    points_df = embedding_dedup._deduplicate_points(
        embedding_dedup._with_blocking_key(df)
    )
    assert (
        embedding_dedup._assign_blocks(
            points_df, 0.98, embedding_dedup.BLOCK_BYTES, False
        ).count()
        == 5000
    )
    actual = embedding_dedup.find_near_duplicates(df, 0.98).collect()
    assert sorted(actual) == [(n, 1, n % 2500, n < 2500) for n in range(5000)]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [
        (200, [1.0, 0.0], None),
        (201, [1.0, 0.0], None),
        (202, [1.0, 0.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1.0, 0.0], 1),
        (2, [3e38, 0.0], 1),
        (2, [3e38, 0.0], 1),
        (None, [1e-40, -0.0], 1),
    ]
    expected += [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    result_df = embedding_dedup.find_near_duplicates(
        spark.createDataFrame(rows, SCHEMA), 0.98
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_empty_table(spark):
    assert (
        embedding_dedup.find_near_duplicates(
            spark.createDataFrame([], SCHEMA), 0.98
        ).count()
        == 0
    )


def test_cosine_threshold_is_inclusive(spark):
    df = spark.createDataFrame(
        [(1, [1.0, 0.0, 0.0, 0.0], 1), (2, [1.0] * 4, 1)], SCHEMA
    )
    assert embedding_dedup.find_similar_pairs(df, 0.5).collect() == [(1, 2)]
    assert (
        embedding_dedup.find_similar_pairs(df, float(np.nextafter(0.5, 1))).collect()
        == []
    )


def test_query_matches_brute_force_on_sample_with_near_duplicates(
    spark, data_dir, tmp_path
):
    sample = pq.read_table(data_dir / "embeddings.parquet").to_pydict()
    vectors = np.array(sample["embedding"])
    labels = np.array(sample["label"])
    noisy_vectors = np.random.default_rng(0).normal(vectors, 0.025)
    vectors = np.vstack([vectors, noisy_vectors]).astype(np.float32)
    labels = np.tile(labels, 2)
    table = pa.table(
        {"vec_id": range(len(labels)), "embedding": list(vectors), "label": labels}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")

    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    pairs = np.argwhere(np.triu(adjacency, 1)).tolist()
    roots = reference_connected_components(range(len(labels)), pairs)
    expected = [
        (n, int(adjacency[n].sum()) - 1, roots[n], roots[n] == n) for n in roots
    ]
    assert sorted(queries.embedding_duplicates(spark, tmp_path).collect()) == expected
    assert 0 < len(pairs) < len(noisy_vectors)
