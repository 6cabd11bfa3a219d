"""Token counts and unigram encoding, held against the sentencepiece library. All texts are
made up for the tests."""

from __future__ import annotations

import struct

import pytest
import sentencepiece

from halfstar.llm.token_counts import count_tokens
from halfstar.llm.unigram import UnigramModel, default_pieces, encode_documents
from halfstar.llm.vocabulary import PIECE_MODEL, read_model

TEXTS = [
    "", " ", "  ", "a  b", "  lead", "trail ", "one\ntwo three", "a▁b", "<s> no </s> special", "\x00\t",
    "日本語 テスト", "😀 ok", "x" * 3000, "the cat sat on the mat " * 50, "the cat sat on the mat",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "no id", 0), (3, "a  b", 0), (99, None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")


def test_counts_equal_the_library(docs):
    model = read_model(PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = sorted((tuple(r) for r in count_tokens(docs, model, limit=40).collect()), key=str)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    want = [(i, len(t.encode()), n := len(library.encode(t)), n > 40) for i, t in rows]
    assert got == sorted(want, key=str)


def test_counts_of_no_documents(docs):
    assert count_tokens(docs.limit(0), read_model(PIECE_MODEL), limit=1).count() == 0


def test_encoding_gives_every_text_back(docs):
    rows = encode_documents(docs, default_pieces()).collect()
    assert len(rows) == docs.count()
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows)


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _message(number: int, body: bytes) -> bytes:
    return _varint(number * 8 + 2) + _varint(len(body)) + body


def test_segmentation_is_as_likely_as_the_library_finds():
    pieces = default_pieces()
    model = b"".join(
        _message(1, _message(1, p.text.encode()) + b"\x15" + struct.pack("<f", p.score) + b"\x18" + _varint(p.kind))
        for p in pieces
    )
    model += _message(2, b"\x18\x01" + _varint(35 * 8) + b"\x01")  # a unigram model with byte fallback
    model += _message(3, _message(1, b"identity") + b"\x18\x01\x20\x00")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t for t in TEXTS if "▁" not in t]
    ids, sizes = UnigramModel(pieces).encode(texts)
    at = 0
    for text, size in zip(texts, sizes):
        own, at = ids[at : at + size].tolist(), at + size
        score = lambda tokens: sum(pieces[i].score for i in tokens)
        assert score(own) == pytest.approx(score(library.encode(text)), rel=1e-4), text[:40]
