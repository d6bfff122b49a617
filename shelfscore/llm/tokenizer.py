"""Tokenize text with a `tokenizers` file and a word cache, calling the library only on cache misses."""

from __future__ import annotations

import os
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from shelfscore.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    to_python_list,
    batch_ranges,
)
from shelfscore.llm.tasks import WorkerSingleton
from shelfscore.llm.words import MAX_CACHE_BYTES, WordCache, split_at_word_starts

# Non-ASCII characters that regular expressions may treat as whitespace.
_UNICODE_SPACES = [
    0x180E,
    *(code for code in range(0x80, 0x3001) if chr(code).isspace()),
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_SPACES
]

# Uncached words are encoded in chunks of this many bytes, which halves the library's cost per word.
_JOINED_BYTES = 2048

# Byte-level vocabularies represent a space with this character.
_SPACE_MARKER = "Ġ"

# Detects context-dependent tokenizers, which encode this text differently when it is split into words.
PROBE_TEXT = "It's  one of the\n\n  New York\t'll ÉTÉ é \xa0 x  12 345 etc., a.b c!?\r\n end.\n  "


def load_document_encoder(
    spark: SparkSession, path: str, end_id: int, cache_bytes: int = MAX_CACHE_BYTES
) -> WorkerSingleton[DocumentEncoder]:
    """Load and validate the tokenizer file at `path`, and return an encoder for use in Spark tasks."""
    encoder_factory = partial(
        DocumentEncoder, Path(path).read_text(encoding="utf-8"), end_id, cache_bytes
    )
    if not encoder_factory().is_exact_for(PROBE_TEXT):
        raise ValueError(
            f"{path} does not encode words independently of their neighbours"
        )
    return WorkerSingleton(spark, encoder_factory)


class DocumentEncoder:
    """Encodes each text to the same ids as the library, without special tokens, and appends `end_id`.

    A word starts at a run of whitespace or at punctuation that follows a letter. Tokenization must
    not depend on context across word boundaries, which holds for byte-level and end-of-word BPE.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, cache_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._words = WordCache(_WordEncoder(self._tokenizer).encode, cache_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets of each text."""
        words, text_offsets = split_at_word_starts(texts, starts_word)
        ids, word_offsets = self._words.values(words, np.uint32)
        offsets = word_offsets[text_offsets]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def is_exact_for(self, text: str) -> bool:
        """Check that encoding `text` whole, word by word, and with this encoder gives the same ids."""
        words = split_at_word_starts(pa.array([text]), starts_word)[0].cast(pa.string())
        expected_ids, per_word_ids = (
            _encode_batch(self._tokenizer, t)[0]
            for t in ([text], to_python_list(words))
        )
        actual_ids = self.encode(pa.array([text]))[0][:-1]
        return np.array_equal(expected_ids, per_word_ids) and np.array_equal(
            expected_ids, actual_ids
        )


class _WordEncoder:
    """Encodes plain words (a space followed by letters) in joined chunks, and others individually.

    The vocabulary marks either the last token of a plain word with a suffix, or the first with a
    space. When the marker count equals the word count, the markers give the word boundaries. Plain
    ASCII words need no normalisation except for case, so they go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        normalizer = tokenizer.normalizer
        self._lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self._suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_marked[list(vocabulary.values())] = [
            (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_SPACE_MARKER)
            )
            for token in vocabulary
        ]

    def encode(self, words: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = get_binary_buffers(words)
        strings = words.cast(pa.string())
        is_alpha = np.asarray(pc.utf8_is_alpha(pc.utf8_slice_codeunits(strings, 1)))
        is_plain = is_alpha & np.isin(
            data[offsets[:-1]], list(b" \n" if self._suffix else b" ")
        )
        is_plain_ascii = is_plain & pc.string_is_ascii(strings).to_numpy(
            zero_copy_only=False
        )
        groups = [
            np.flatnonzero(mask)
            for mask in (is_plain_ascii, is_plain & ~is_plain_ascii, ~is_plain)
        ]
        encoded = [
            self._encode_plain(strings.take(groups[0]), bare=True),
            self._encode_plain(strings.take(groups[1]), bare=False),
            to_binary_array(
                *_encode_batch(self._tokenizer, to_python_list(strings.take(groups[2])))
            ),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(groups), kind="stable")
        )

    def _encode_plain(self, words: pa.StringArray, bare: bool) -> pa.BinaryArray:
        data, offsets = get_binary_buffers(words)
        stops = [stop for _, stop in batch_ranges(np.diff(offsets), _JOINED_BYTES)]
        texts = to_binary_array(data, offsets[[0, *stops]]).cast(pa.string())
        if bare and self._lowers:
            texts = pc.ascii_lower(texts)
        if bare and not self._suffix:
            texts = pc.replace_substring(texts, " ", f" {_SPACE_MARKER}")
        ids, _ = _encode_batch(
            self._bare if bare else self._tokenizer, to_python_list(texts)
        )
        marker_positions = np.flatnonzero(self._is_marked.take(ids))
        if len(marker_positions) != len(words):
            return to_binary_array(
                *_encode_batch(self._tokenizer, to_python_list(words))
            )
        word_offsets = (
            np.append(0, marker_positions + 1)
            if self._suffix
            else np.append(marker_positions, len(ids))
        )
        return to_binary_array(ids, word_offsets)


def _encode_batch(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `texts` with the library, returning the concatenated ids and the offsets of each text."""
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    id_lists = [
        encoding.ids for batch in batched(texts, 8) for encoding in encode(list(batch))
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]), offsets


def _may_end_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether the character ending at each of the byte `positions` could be whitespace."""
    last_bytes = data[positions]
    maybe_whitespace = last_bytes <= 0x20
    multibyte_indices = np.flatnonzero(last_bytes >= 0x80)
    suffixes = (
        data[positions[multibyte_indices] - 1].astype(np.int32) << 8
        | last_bytes[multibyte_indices]
    )
    maybe_whitespace[multibyte_indices] = np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)
    return maybe_whitespace


def starts_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that start a whitespace run or are common punctuation after a letter."""
    is_start = (data == 0x20) | (data - np.uint8(0x09) <= 4)
    space_positions = np.flatnonzero(is_start)
    is_start[space_positions[_may_end_whitespace(data, space_positions - 1)]] = False
    punct_positions = np.flatnonzero(
        (data == ord(",")) | (data == ord(".")) | (data == ord("!"))
    )
    follows_letter = (data[punct_positions - 1] | 0x20) - np.uint8(ord("a")) < 26
    is_start[punct_positions[follows_letter]] = True
    return is_start
