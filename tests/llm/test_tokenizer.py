from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from shelfscore.llm import queries
from shelfscore.llm.tokenizer import DocumentEncoder, load_document_encoder
from shelfscore.llm.vocabularies import get_tokenizer_path
from shelfscore.llm.words import WordCache

FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x1c\x85\xa0 　́.,!'1\xe9İ", "  ", "'s", "word", "<|endoftext|>"]
)
TEXTS = st.lists(FRAGMENTS | FRAGMENTS | st.text(max_size=3), max_size=20).map("".join)


@cache
def encoders(name):
    path = get_tokenizer_path(name)
    return DocumentEncoder(
        Path(path).read_text(encoding="utf-8"), 2
    ), Tokenizer.from_file(path)


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.PACKING_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_tokenization(name, texts):
    encoder, tokenizer = encoders(name)
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]


def test_rejects_tokenizer_with_cross_word_dependencies(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(str(tmp_path / "stripping.json"))
    with pytest.raises(ValueError, match="independently"):
        load_document_encoder(spark, str(tmp_path / "stripping.json"), 2)


def test_full_cache_recomputes_uncached_words():
    cache_misses = []

    def record_misses(words):
        cache_misses.extend(words.to_pylist())
        return words

    word_cache = WordCache(record_misses, max_bytes=1)
    for batch in (["a", "a"], ["b", "a"], ["b", "a"]):
        assert word_cache.values(pa.array(batch), np.uint8)[
            0
        ].tobytes().decode() == "".join(batch)
    assert cache_misses == [b"a", b"b", b"b"]
