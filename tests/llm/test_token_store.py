import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from shelfscore.llm import queries
from shelfscore.llm.grammar import compress
from shelfscore.llm.id_ranges import IdRanges
from shelfscore.llm.token_store import TokenStore
from shelfscore.llm.vocabularies import get_tokenizer_path
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_text, to_sorted_tuples

TOKENIZER = get_tokenizer_path(queries.WORD_TOKENIZER)
DOCS = EDGE_CASE_DOCS + [((-3) ** n + 100, generate_text(n, 60)) for n in range(1, 39)]


def expected_rows(docs):
    docs = sorted(docs, key=lambda doc: (doc[0] is not None, doc[0], doc[1] or ""))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    token_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in docs
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    return [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(docs, starts, token_ids)
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = TokenStore(spark, tmp_path_factory.mktemp("tokens"))
    store.write(
        documents(spark, DOCS), TOKENIZER, 2, docs_per_shard=15, block_tokens=500
    )
    return store


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1), min_size=1),
    st.data(),
)
def test_grammar_decodes_any_slice_losslessly(phrases, data):
    ids = np.array([n for phrase in phrases for n in phrase * 9], np.uint32)
    grammar = compress(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_nests_rules_and_tracks_expanded_lengths():
    grammar = compress(np.tile(np.arange(64, dtype=np.uint32), 100))
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 300
    assert grammar.rule_lengths.max() >= 64


def test_grammar_supports_symbols_beyond_16_bits():
    ids = np.tile(np.random.default_rng(0).permutation(70_000).astype(np.uint32), 4)
    assert np.array_equal(compress(ids).decode(0, len(ids)), ids)


def test_read_returns_documents_with_offsets_in_id_order(store):
    assert (
        store.blocks().count() > store.blocks().select("shard").distinct().count() > 1
    )
    assert to_sorted_tuples(store.read().collect()) == to_sorted_tuples(
        expected_rows(DOCS)
    )


def test_reads_document_range(store):
    expected = [
        row for row in expected_rows(DOCS) if row[0] is not None and -200 <= row[0] <= 8
    ]
    assert to_sorted_tuples(
        store.read_documents(-200, 8).collect()
    ) == to_sorted_tuples(expected)


def test_reads_token_range(store):
    token_bytes = b"".join(row[3] for row in expected_rows(DOCS))
    parts = sorted(store.read_tokens(333, 4321).collect(), key=lambda row: row.start)
    assert parts[0].start == 333
    assert b"".join(part.ids for part in parts) == token_bytes[4 * 333 : 4 * 4321]


def test_short_token_range_prunes_other_shards(store):
    plan = store.read_tokens(0, 1)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(shard,0)" in plan


def test_reads_token_ranges_at_store_boundaries(store):
    total = sum(row[2] for row in expected_rows(DOCS))
    assert (
        sum(part.n_tokens for part in store.read_tokens(-5, total + 5).collect())
        == total
    )
    assert [part.start for part in store.read_tokens(total - 1, total).collect()] == [
        total - 1
    ]
    assert store.read_tokens(total, total + 5).count() == 0


def test_write_fails_if_store_exists(spark, store):
    with pytest.raises(AnalysisException):
        store.write(documents(spark, [(1, "new")]), TOKENIZER, 2)


def test_empty_table(spark, tmp_path):
    store = TokenStore(spark, tmp_path)
    store.write(documents(spark, []), TOKENIZER, 2)
    assert store.read().count() == 0


def test_id_ranges_are_balanced_for_skewed_ids(spark):
    df = spark.range(1000).selectExpr("id * id * id AS doc_id")
    ranges = IdRanges.of(df, "doc_id", 100)
    sizes = dict(df.groupBy(ranges.number(col("doc_id"))).count().collect())
    assert sorted(sizes) == list(range(10))
    assert all(95 <= size <= 105 for size in sizes.values())


def test_query_checksums_match_reference(spark, data_dir):
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    rows = expected_rows([(doc["doc_id"], doc["text"]) for doc in docs])
    expected = [(*row[:3], zlib.crc32(row[3])) for row in rows]
    assert to_sorted_tuples(
        queries.stored_tokens(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)
