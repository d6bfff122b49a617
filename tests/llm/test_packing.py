import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from shelfscore.llm import packing, packing_plan, queries
from shelfscore.llm.configurations import solve_configuration_lp
from shelfscore.llm.vocabularies import get_tokenizer_path
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_text, to_sorted_tuples

TOKENIZER = get_tokenizer_path(queries.PACKING_TOKENIZER)


def count_sequences(layouts):
    return sum(layout.count for layout in layouts)


def get_validated_sequence_sizes(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence sizes."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert sorted(sizes) == list(range(len(sizes)))
    assert max(sizes.values()) <= capacity
    return list(sizes.values())


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**11)),
    st.integers(1, 40),
    st.sampled_from([0, 0.1, 0.25]),
)
def test_plan_packs_each_piece_exactly_once(histogram, groups, small_share):
    packed_counts = Counter()
    for lengths, count in packing_plan.plan_packing(histogram, 60, groups, small_share):
        assert 0 < sum(lengths) <= 60 and count > 0
        for length in lengths:
            packed_counts[length] += count
    assert packed_counts == Counter(histogram)


def test_sizes_are_rounded_up_within_equal_count_groups():
    queues = packing_plan.round_up_sizes([[90, 1], [80, 3], [70, 1], [60, 4]], groups=3)
    assert {size: list(queue) for size, queue in queues.items()} == {
        90: [[90, 1], [80, 2]],
        80: [[80, 1], [70, 1], [60, 1]],
        60: [[60, 3]],
    }


def test_configuration_lp_beats_best_fit_decreasing_on_its_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        count_sequences(
            packing_plan.best_fit_decreasing([], [*map(list, histogram.items())], 100)
        )
        == 1100
    )
    assert (
        count_sequences(
            packing_plan.plan_packing(histogram, 100, groups=5, small_share=0.2)
        )
        == 900
    )


def test_configuration_lp_finds_known_optimum():
    demand = np.array([97, 610, 395, 211])
    configurations, usage = solve_configuration_lp(
        np.array([45, 36, 31, 14]), demand, 100
    )
    assert usage.sum() == pytest.approx(452.25)
    assert usage @ configurations == pytest.approx(demand)


def optimal_bin_count(lengths, capacity):
    """Return the minimum number of bins by exhaustive search over all insertion orders."""

    @cache
    def solve(remaining):
        candidates = []
        for n, length in enumerate(remaining):
            bins, last_bin_load = solve(remaining[:n] + remaining[n + 1 :])
            fits = last_bin_load + length <= capacity
            candidates.append(
                (bins, last_bin_load + length) if fits else (bins + 1, length)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 60), max_size=10))
def test_small_plan_is_within_one_sequence_of_optimum(lengths):
    num_sequences = count_sequences(
        packing_plan.plan_packing(Counter(lengths), 60, groups=40, small_share=0.25)
    )
    assert 0 <= num_sequences - optimal_bin_count(lengths, 60) <= 1


def test_stalled_solver_logs_optimality_gap(monkeypatch, caplog):
    monkeypatch.setattr("shelfscore.llm.configurations._exchange", lambda *args: None)
    solve_configuration_lp(
        np.array([45, 36, 31, 14]), np.array([97, 610, 395, 211]), 100
    )
    assert "above the optimum" in caplog.text


def test_edge_case_docs_are_chunked_and_packed_without_loss(spark):
    docs = [*EDGE_CASE_DOCS, (60, " a" * 63), (61, " a" * 64)]
    docs += [(n, generate_text(n, n - 99)) for n in range(100, 140)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
        )
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            start = max(end - 64, 0)
            expected.append(
                (doc_id, piece, start, end - start, ids[start:end].tobytes())
            )

    packed_df = packing.pack_pieces(
        packing.tokenize_and_chunk(documents(spark, docs), TOKENIZER, 2, 64), 64
    )
    pieces = packed_df.collect()
    assert to_sorted_tuples(piece[:5] for piece in pieces) == to_sorted_tuples(expected)
    get_validated_sequence_sizes(pieces, 64)
    sequences = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed_df).collect()
    }
    for piece in pieces:
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 40, 1 + id * 7 % 100) AS length",
        *(f"'extra' AS {name}" for name in ("row", "rank", "size", "count", "offset")),
    )
    first, second = (
        packing.pack_pieces(pieces_df.repartition(n), 100).collect() for n in (1, 5)
    )
    assert to_sorted_tuples(first) == to_sorted_tuples(second)
    sizes = get_validated_sequence_sizes(first, 100)
    assert len(first) == 3000 and len(sizes) <= 1.1 * sum(sizes) / 100


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_length(spark, length):
    pieces_df = spark.createDataFrame(
        [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="no length"):
        packing.pack_pieces(pieces_df, 10)


def test_empty_table(spark):
    assert (
        packing.pack_pieces(
            queries.chunk_with_checksums(documents(spark, [])), 64
        ).count()
        == 0
    )


def test_pieces_with_duplicate_ids_are_tie_broken_by_content(spark):
    def pack_in_order(sort_expr):
        ordered_df = spark.range(50).orderBy(expr(sort_expr)).coalesce(1)
        null_id_df = ordered_df.selectExpr(
            "bigint(NULL) AS doc_id", "0 AS piece", "30 AS length", "id"
        )
        return to_sorted_tuples(packing.pack_pieces(null_id_df, 100).collect())

    assert pack_in_order("id") == pack_in_order("-id")


def test_query_preserves_all_tokens_and_packs_near_lower_bound(spark, data_dir):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    sizes = get_validated_sequence_sizes(pieces, 1024)
    assert len(sizes) <= 1.01 * sum(sizes) / 1024 + 1

    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids_by_doc = {}
    for doc in pq.read_table(data_dir / "documents.parquet").to_pylist():
        token_ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        ids_by_doc[doc["doc_id"]] = np.array([*token_ids, 2], "<u4")
    assert sum(sizes) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
