"""Vectorised SentencePiece encoding and decoding that matches the library's output.

Each operator maps one input row to one output row without a shuffle. Null texts and lists are
treated as empty, and null list elements are skipped. Rows with a null or duplicate `doc_id` are
processed normally, extra columns are ignored, and texts are never truncated.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscore.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    to_list_array,
    lengths_to_offsets,
    to_python_list,
)
from shelfscore.llm.piece_merges import PieceMerger
from shelfscore.llm.tasks import WorkerSingleton, map_slices, select_texts
from shelfscore.llm.vocabularies import SPACE_MARKER, SentencePieceVocabulary
from shelfscore.llm.words import WordCache, split_at_word_starts

# Detects unsupported models: those that normalise their input or are not BPE encode this differently.
_PROBE_TEXT = "  Unquestionably  ﬁne ＡＢ é\tnonsensewordlike 12345\r\n𠮷 "

_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode `text` and return `doc_id` and the token `ids`, without BOS or EOS ids."""
    codec = _load_codec(docs.sparkSession, model_path)
    return map_slices(
        select_texts(docs),
        lambda batch: [batch["doc_id"], codec.get().encode(batch["text"])],
        "doc_id long, ids array<int>",
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` and return `doc_id` and `text`. Out-of-vocabulary ids raise an error."""
    codec = _load_codec(encoded.sparkSession, model_path)
    return map_slices(
        encoded.select(col("doc_id").cast("long"), "ids"),
        lambda batch: [batch["doc_id"], codec.get().decode(batch["ids"])],
        "doc_id long, text string",
        by="ids",
    )


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode in a single pass, returning `doc_id`, `ids` and the `decoded` text."""
    codec = _load_codec(docs.sparkSession, model_path)

    def encode_and_decode(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = codec.get().encode(batch["text"])
        return [batch["doc_id"], ids, codec.get().decode(ids)]

    schema = "doc_id long, ids array<int>, decoded string"
    return map_slices(select_texts(docs), encode_and_decode, schema)


class PieceCodec:
    """Encodes and decodes arrays of texts with a BPE model that does not normalise its input."""

    def __init__(self, vocabulary: SentencePieceVocabulary) -> None:
        self._words = WordCache(PieceMerger(vocabulary).encode)
        surfaces = [b""] * len(vocabulary.scores)
        surfaces[vocabulary.unknown_id] = vocabulary.unknown_text.encode()
        for byte, piece_id in enumerate(vocabulary.byte_ids):
            surfaces[piece_id] = bytes([byte])
        stripped_surfaces = surfaces.copy()
        for piece, piece_id in vocabulary.pieces.items():
            surfaces[piece_id] = piece.encode()
            stripped_surfaces[piece_id] = piece.removeprefix(" ").encode()
        self._visible = np.array([bool(surface) for surface in surfaces])
        self._surfaces = pa.array(surfaces + stripped_surfaces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
        words, text_offsets = split_at_word_starts(prefixed, _find_space_run_starts)
        ids, word_offsets = self._words.values(words, np.int32)
        return to_list_array(ids, word_offsets[text_offsets])

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        flat_ids = id_lists.flatten()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if flat_ids.null_count:
            offsets = lengths_to_offsets(
                flat_ids.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        ids = flat_ids.drop_null().to_numpy().astype(np.int64)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._visible):
            raise ValueError("an id is not in the vocabulary")

        control_positions = np.flatnonzero(~self._visible[ids])

        # Strip the prefix space added by encoding from the first non-control piece of each text.
        visible_positions = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += len(self._visible)
        data, id_offsets = get_binary_buffers(self._surfaces.take(ids))
        if not len(control_positions):
            return _decode_utf8(to_binary_array(data, id_offsets[offsets]))

        # Split at control ids so that the bytes on either side are not decoded as one character.
        split_points = np.union1d(offsets, control_positions)
        segments = _decode_utf8(to_binary_array(data, id_offsets[split_points]))
        segment_offsets = pa.array(np.searchsorted(split_points, offsets), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(segment_offsets, segments), "")


def _load_codec(spark: SparkSession, model_path: str) -> WorkerSingleton[PieceCodec]:
    build_codec = partial(PieceCodec, SentencePieceVocabulary.read(model_path))
    expected_ids = sentencepiece.SentencePieceProcessor(model_file=model_path).encode(
        _PROBE_TEXT
    )
    if build_codec().encode(pa.array([_PROBE_TEXT])).to_pylist() != [expected_ids]:
        raise ValueError(
            f"{model_path} is not a BPE model that keeps its input unchanged"
        )
    return WorkerSingleton(spark, build_codec)


def _find_space_run_starts(data: np.ndarray) -> np.ndarray:
    is_start = data == ord(" ")
    is_start[1:] &= data[:-1] != ord(" ")
    return is_start


def _decode_utf8(raw: pa.BinaryArray) -> pa.StringArray:
    """Decode `raw` as UTF-8, emitting one replacement character per invalid byte."""
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in to_python_list(raw)
        )
        return pa.array([_UNDECODED_BYTE.sub("�", text) for text in escaped])
