import hashlib
import json
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from shelfscore.llm import bpe_codec, queries
from shelfscore.llm.speculation import SpeculativeEncoder
from shelfscore.llm.vocabularies import get_tokenizer_path
from tests.llm.support import EDGE_CASE_DOCS, documents, to_sorted_tuples

FRAGMENTS = [
    *"ab.,!' \n\t\xa0́Σİ7",
    "'s",
    "'ll",
    "</w>",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(
    scope="module", params=[queries.WORD_TOKENIZER, queries.PACKING_TOKENIZER]
)
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe_codec.BpeCodec(Path(path).read_text(encoding="utf-8"))


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(12))
def test_verification_rejects_exactly_the_incorrect_proposals_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    rng.shuffle(tokens)
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    words = [
        "".join(word)
        for length in range(1, 10)
        for word in product("ab", repeat=length)
    ]
    model = models.BPE(vocabulary, merges)
    encoder = SpeculativeEncoder(vocabulary, merges)
    expected = [[token.id for token in model.tokenize(word)] for word in words]

    ids, offsets = encoder.encode(words)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    symbols, bounds = encoder.symbols(words)
    proposed = encoder.propose(symbols, bounds)
    proposals = [
        word_ids[word_ids >= 0].tolist()
        for word_ids in np.split(proposed, bounds[1:-1])
    ]
    incorrect_indices = [
        i for i, proposal in enumerate(proposals) if proposal != expected[i]
    ]
    assert encoder.failing_words(proposed, bounds).tolist() == incorrect_indices


def test_falls_back_to_merging_only_when_longest_match_is_incorrect(monkeypatch):
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4}
    encoder = SpeculativeEncoder(vocabulary, [("b", "c"), ("a", "b")])
    merge_calls = []
    original_merge = encoder.merge
    monkeypatch.setattr(
        encoder,
        "merge",
        lambda word: merge_calls.append(word.copy()) or original_merge(word),
    )
    assert encoder.encode(["abab", "abc", "bca"])[0].tolist() == [4, 4, 0, 3, 3, 0]
    assert merge_calls == [[0, 1, 2]]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_round_trip_matches_reference_for_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    actual = list(zip(ids.to_pylist(), codec.decode(ids).to_pylist()))
    assert actual == [reference_round_trip(library, text) for text in texts]


def test_encode_matches_reference_for_full_vocabulary_and_long_runs(codec, library):
    rng = random.Random(0)
    token_texts = [
        library.decode([n]).removesuffix("</w>")
        for n in range(library.get_vocab_size())
    ]
    long_runs = [
        "".join(rng.choices("etaoinshr", k=100_000)),
        "a" * 100_001,
        "=-" * 50_000,
    ]
    texts = [" ".join(token_texts), "".join(rng.sample(token_texts, 5000)), *long_runs]
    expected = [reference_round_trip(library, text)[0] for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_handles_edge_case_documents_and_empty_input(spark, path, library):
    expected = [
        (doc_id, *reference_round_trip(library, text))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    actual_df = bpe_codec.round_trip(documents(spark, EDGE_CASE_DOCS), path)
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(expected)
    assert bpe_codec.encode(documents(spark, []), path).collect() == []


def test_decode_matches_reference_for_arbitrary_ids(spark, path, library):
    rng = random.Random(1)
    id_lists = [None, [], [None, 70, -4, 10**6, 71], [library.get_vocab_size() - 1]]
    id_lists += [rng.choices(range(600), k=12) for _ in range(200)]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    filtered_id_lists = (
        [n for n in ids or () if n is not None and n >= 0] for ids in id_lists
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in filtered_id_lists
    ]
    assert sorted(bpe_codec.decode(encoded_df, path).collect()) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda config: config["model"].update(dropout=0.1), "dropout"),
        (lambda config: config.update(pre_tokenizer=None), "byte-level"),
        (lambda config: config["model"]["merges"].reverse(), "one merge"),
        (
            lambda config: config["pre_tokenizer"].update(add_prefix_space=True),
            "neighbours",
        ),
    ],
)
def test_rejects_unsupported_tokenizer_config(spark, tmp_path, change, complaint):
    config = json.loads(
        Path(get_tokenizer_path(queries.PACKING_TOKENIZER)).read_text("utf-8")
    )
    change(config)
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match=complaint):
        bpe_codec.encode(documents(spark, []), tmp_path / "changed.json")


def test_round_trip_query_digests_match_reference(spark, data_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc in pq.read_table(data_dir / "documents.parquet").to_pylist():
        ids, decoded = reference_round_trip(tokenizer, doc["text"])
        digest_inputs = (" ".join(map(str, ids)), decoded)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, data_dir).collect()) == sorted(expected)
