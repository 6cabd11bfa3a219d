"""Reading public tokenizer files and the pieces they hold."""

from __future__ import annotations

import os
import struct
from dataclasses import dataclass

#: The 32,000-piece tokenizer's file name in the tokenizer folder.
PIECE_MODEL = "piece_bpe_32k.model"
#: The lower-casing 49,000-piece tokenizer and the byte-level 50,000-piece tokenizer.
WORD_MODEL = "word_bpe_49k.json"
BYTE_MODEL = "byte_bpe_50k.json"

#: Kinds of piece in a tokenizer file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def read_model(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's bytes, from ``folder`` or the folder TOKENIZER_DIR names. The
    caller ships them to the tasks, so executors need no copy of the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: int


def _fields(data: bytes):
    """Number and value of each field of a protocol-buffer message."""
    at, end = 0, len(data)

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < end:
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
        elif wire == 5:
            yield number, struct.unpack("<f", data[at : at + 4])[0]
            at += 4
        elif wire == 1:
            yield number, struct.unpack("<d", data[at : at + 8])[0]
            at += 8
        elif wire == 2:
            size = varint()
            yield number, data[at : at + size]
            at += size
        else:
            raise ValueError(f"unexpected wire type {wire} in a tokenizer file")


def read_pieces(model: bytes) -> list[Piece]:
    """The pieces of a tokenizer file in id order."""
    pieces = []
    for number, value in _fields(model):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append(Piece(piece[1].decode(), piece.get(2, 0.0), piece.get(3, NORMAL)))
    return pieces
