"""Packing, held against the tokenizer library. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from halfstar.llm.packing import pack_documents, plan_packs
from halfstar.llm.vocabulary import WORD_MODEL, read_model
from halfstar.llm.word_ids import library_tokenizer

TEXTS = [
    "", None, " ", "a  b", "Don't STOP, Élan!", "x<|endoftext|>y <|startoftext|>", "İstanbul ΣΑΣ ſtraße été",
    "tab\tand\nline 1234", "日本語 テスト 😀", "\x1c odd　space", "x²½1_a-b(İ.)é́, l'été's; ¿qué? <|x|> end.", "word " * 700, "the cat sat", "the cat sat",
]


def pieces_of(spark, rows, size):
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    return pack_documents(docs, read_model(WORD_MODEL), end_id=2, size=size).collect()


def check(rows, pieces, size):
    """Every id lies in one piece, sequences have no holes, and none is padded."""
    tokenizer = library_tokenizer(read_model(WORD_MODEL))
    want = defaultdict(list)
    for doc_id, text, _ in rows:
        want[doc_id].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert own.keys() == want.keys()
    for doc_id, texts in want.items():
        assert sum(p.length for p in own[doc_id]) == sum(map(len, texts))
        if len(texts) == 1:
            at = 0
            for p in sorted(own[doc_id], key=lambda p: p.start):
                ids = np.array(texts[0][p.start : p.start + p.length], "<u4")
                assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(ids.tobytes()), len(texts[0]))
                at += p.length
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at == size or at < size and at.bit_count() == 1


@pytest.mark.parametrize("size", [16, 4096])
def test_pieces_hold_every_id_once_and_fill_their_sequences(spark, size):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", ""), (3, "again", "")]
    check(rows, pieces_of(spark, rows, size), size)


def test_equally_long_texts_spread_over_tasks(spark):
    rows = [(i, "one two three", "") for i in range(500)]
    check(rows, pieces_of(spark, rows, 64), 64)


def test_no_documents(spark):
    assert pieces_of(spark, [], 64) == []


def test_plans_cut_few_pieces_and_stay_small():
    lengths = defaultdict(int)
    draw = random.Random(5)
    for _ in range(200_000):
        lengths[min(4096, int(draw.lognormvariate(6, 1)) + 1)] += 1
    plan = plan_packs(lengths, 4096)
    cut_tokens = plan.gaps[-1, 0]
    assert len(plan.placed) < 100_000
    assert cut_tokens < 0.02 * sum(length * n for length, n in lengths.items())
