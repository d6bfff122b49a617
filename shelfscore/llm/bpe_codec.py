"""Byte-level BPE encoding and decoding from a `tokenizers` file, matching that library's output.

The library is only used for normalization and pre-tokenization, so both implementations share the
same Unicode tables. Words are encoded by `speculation`, once per distinct word and Python worker.

Each operator maps rows one-to-one without a shuffle. A null text or list is treated as empty; null
list elements and out-of-vocabulary IDs are skipped. Ties between merges go to the leftmost. Rows
with a null or duplicate `doc_id` get no special handling, extra columns are ignored, empty input
produces no rows, and texts are never truncated.
"""

from __future__ import annotations

import json
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from shelfscore.llm.arrays import (
    IntMap,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_python_list,
)
from shelfscore.llm.speculation import SpeculativeEncoder
from shelfscore.llm.tasks import WorkerSingleton, map_slices, select_texts
from shelfscore.llm.tokenizer import PROBE_TEXT, starts_word
from shelfscore.llm.words import WordCache, split_at_word_starts

# Byte-level BPE maps printable bytes to themselves and the rest, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode `text` to `ids` per `doc_id`. Special tokens in the text are encoded; none are added."""
    codec = _load_codec(docs.sparkSession, tokenizer_path)
    return map_slices(
        select_texts(docs),
        lambda batch: [batch["doc_id"], codec.get().encode(batch["text"])],
        "doc_id long, ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` to `text` per `doc_id`, including special tokens."""
    codec = _load_codec(encoded_df.sparkSession, tokenizer_path)
    return map_slices(
        encoded_df.select(col("doc_id").cast("long"), "ids"),
        lambda batch: [batch["doc_id"], codec.get().decode(batch["ids"])],
        "doc_id long, text string",
        by="ids",
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode each document in one pass, returning `doc_id`, `ids` and `decoded`."""
    codec = _load_codec(docs.sparkSession, tokenizer_path)

    def round_trip_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = codec.get().encode(batch["text"])
        return [batch["doc_id"], ids, codec.get().decode(ids)]

    return map_slices(
        select_texts(docs),
        round_trip_batch,
        "doc_id long, ids array<int>, decoded string",
    )


class BpeCodec:
    """Encodes and decodes arrays of texts using a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer.to_str())
        _validate_tokenizer_config(config)
        model = config["model"]
        self._encoder = SpeculativeEncoder(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._runs = WordCache(self._encode_runs)

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_patterns = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._around_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})").split

        # Without a decoder, `tokenizers` joins the raw token strings with spaces.
        self._is_byte_level = config["decoder"] is not None
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        self._known = IntMap.of(
            {token_id: index for index, token_id in enumerate(id_to_token)}
        )
        self._surfaces = pa.array(map(self._surface, id_to_token.values()), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        runs, text_offsets = split_at_word_starts(texts, starts_word)
        ids, run_offsets = self._runs.values(runs, np.int32)
        return to_list_array(ids, run_offsets[text_offsets])

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to text. Invalid UTF-8 becomes replacement characters."""
        indices = self._known.get(
            id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        token_bytes = self._surfaces.take(indices[indices >= 0])
        tokens = to_list_array(token_bytes, lengths_to_offsets(indices >= 0)[offsets])
        joined = to_python_list(
            pc.binary_join(tokens, b"" if self._is_byte_level else b" ")
        )
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_runs(self, runs: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each space-delimited run, which may contain several words and added tokens."""
        words = []
        added_ids = []
        added_positions = []
        run_boundaries = [(0, 0)]
        for run in to_python_list(runs.cast(pa.string())):
            for segment in self._around_added(run):
                if segment in self._added:
                    added_ids.append(self._added[segment])
                    added_positions.append(len(words))
                else:
                    words += [word for word, _ in self._split(self._normalise(segment))]
            run_boundaries.append((len(words), len(added_ids)))
        ids, offsets = self._encoder.encode(words)
        ids = np.insert(ids, offsets[added_positions], added_ids).astype(np.int32)
        word_offsets, added_offsets = np.array(run_boundaries).T
        return to_binary_array(ids, offsets[word_offsets] + added_offsets)

    def _surface(self, token: str) -> bytes:
        if self._is_byte_level and token not in self._added:
            return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")
        return token.encode()


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    types = [
        component.get("type")
        for component in (model, last_step, config["decoder"] or last_step)
    ]
    if types != ["BPE", "ByteLevel", "ByteLevel"]:
        raise ValueError("the tokenizer is not a byte-level BPE")
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model[name]]
    for token in config["added_tokens"]:
        unsupported += [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token[name]]
    if unsupported:
        raise ValueError(
            f"the tokenizer uses {', '.join(unsupported)}, which is not supported"
        )


def _load_codec(spark: SparkSession, path: str) -> WorkerSingleton[BpeCodec]:
    """Return a per-worker codec, after checking on a probe text that splitting at spaces is safe."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    build_codec = partial(BpeCodec, tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = PROBE_TEXT + "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
    if build_codec().encode(pa.array([probe])).to_pylist() != [expected_ids]:
        raise ValueError(
            f"{path} does not encode words independently of their neighbours"
        )
    return WorkerSingleton(spark, build_codec)
