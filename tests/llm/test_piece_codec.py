import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscore.llm import piece_codec, queries
from shelfscore.llm.vocabularies import SentencePieceVocabulary, get_tokenizer_path
from tests.llm.support import EDGE_CASE_DOCS, documents, to_sorted_tuples

MODEL_PATH = get_tokenizer_path(queries.PIECE_MODEL)
REFERENCE_PROCESSOR = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
CODEC = piece_codec.PieceCodec(SentencePieceVocabulary.read(MODEL_PATH))

FRAGMENTS = st.sampled_from(
    [" ", " " * 17, "▁", "\n", "\r", "th", "e", "ing", "=", "-", "."]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=4), max_size=25).map("".join)
TOKEN_IDS = st.integers(0, 300) | st.integers(0, 31_999)


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, max_size=5))
def test_encode_matches_sentencepiece(texts):
    assert CODEC.encode(pa.array(texts, pa.string())).to_pylist() == [
        *map(REFERENCE_PROCESSOR.encode, texts)
    ]


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "the", "international"])
@pytest.mark.parametrize("length", [255, 256, 257, 5000])
def test_encode_matches_sentencepiece_on_long_repeated_runs(unit, length):
    text = (unit * length)[:length]
    assert CODEC.encode(pa.array([text])).to_pylist() == [
        REFERENCE_PROCESSOR.encode(text)
    ]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(TOKEN_IDS, max_size=10), max_size=5))
def test_decode_matches_sentencepiece(id_lists):
    decoded = CODEC.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [
        REFERENCE_PROCESSOR.decode(ids) if ids else "" for ids in id_lists
    ]


def test_edge_case_docs_round_trip(spark):
    encoded_df = piece_codec.encode(documents(spark, EDGE_CASE_DOCS), MODEL_PATH)
    expected_ids = [
        (doc_id, REFERENCE_PROCESSOR.encode(text or ""))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert to_sorted_tuples(encoded_df.collect()) == to_sorted_tuples(expected_ids)
    expected_texts = [
        (doc_id, REFERENCE_PROCESSOR.decode(ids) if ids else "")
        for doc_id, ids in expected_ids
    ]
    assert to_sorted_tuples(
        piece_codec.decode(encoded_df, MODEL_PATH).collect()
    ) == to_sorted_tuples(expected_texts)


def test_decode_skips_null_lists_and_elements():
    id_lists = pa.array(
        [None, [None, *REFERENCE_PROCESSOR.encode("kept"), None]], pa.list_(pa.int32())
    )
    assert CODEC.decode(id_lists).to_pylist() == ["", "kept"]


def test_decode_rejects_out_of_vocabulary_id():
    with pytest.raises(ValueError):
        CODEC.decode(pa.array([[32_000]]))


def test_empty_table(spark):
    assert piece_codec.round_trip(documents(spark, []), MODEL_PATH).count() == 0


def test_query_digests_match_sentencepiece(spark, data_dir):
    def build_expected_row(doc):
        ids = REFERENCE_PROCESSOR.encode(doc["text"] or "")
        hash_inputs = ",".join(map(str, ids)), (
            REFERENCE_PROCESSOR.decode(ids) if ids else ""
        )
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
        )

    expected = map(
        build_expected_row, pq.read_table(data_dir / "documents.parquet").to_pylist()
    )
    assert to_sorted_tuples(
        queries.piece_round_trip(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)
