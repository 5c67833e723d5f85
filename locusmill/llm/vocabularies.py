"""Helpers for public tokenizer files. Only the driver reads the files; tasks receive them by broadcast."""

from __future__ import annotations

import os
from pathlib import Path

import sentencepiece

# SentencePiece's representation of a space.
SPACE_MARKER = "▁"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def text_pieces(model: bytes) -> list[str]:
    """Return a SentencePiece model's pieces with spaces restored, excluding byte, control and unknown tokens."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    reserved_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    return [piece.replace(SPACE_MARKER, " ") for piece in processor.id_to_piece(ids)]
