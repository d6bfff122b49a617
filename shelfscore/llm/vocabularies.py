"""Load pretrained tokenizer files. They are read on the driver and broadcast to executors."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import sentencepiece

# SentencePiece represents a space with this character.
SPACE_MARKER = "▁"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of the file `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class SentencePieceVocabulary:
    """The vocabulary of a SentencePiece model with byte fallback.

    Attributes:
        pieces: Maps each regular piece, with space markers replaced by spaces, to its id.
        scores: The score of each id.
        byte_ids: The fallback token id for each of the 256 byte values.
        unknown_id: The id of the unknown token.
        unknown_text: The text that the unknown token decodes to.
    """

    pieces: dict[str, int]
    scores: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    unknown_text: str

    @classmethod
    def read(cls, path: str) -> SentencePieceVocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        special_token_checks = (model.is_byte, model.is_control, model.is_unknown)
        regular_ids = [
            i
            for i in ids
            if not any(is_special(i) for is_special in special_token_checks)
        ]
        return cls(
            pieces={
                model.id_to_piece(i).replace(SPACE_MARKER, " "): i for i in regular_ids
            },
            scores=np.array([model.get_score(i) for i in ids]),
            byte_ids=np.array(byte_ids, np.int32),
            unknown_id=model.unk_id(),
            unknown_text=model.decode([model.unk_id()]),
        )
