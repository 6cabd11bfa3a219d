"""Token alignment, held against the tokenizer libraries and a search of all pairs. All texts
are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from halfstar.llm import alignment
from halfstar.llm.batches import slices
from halfstar.llm.vocabulary import BYTE_MODEL, PIECE_MODEL, read_model
from halfstar.llm.word_ids import byte_characters, library_tokenizer

TEXTS = [
    None, "", " ", "a", "a  b", "  lead", "trail ", "one\ntwo \n three", "a\n  b", "a▁b", "x<|endoftext|>y <s> </s>",
    "\x00\t \x85 z", "日本語 テスト", "😀 ok naïve ", "Don't we'll 12345", "x" * 300, "the cat sat on the mat " * 20,
    "the cat sat on the mat", "unbelievable tokenization", "unbelievable tokenization　wide",
]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    at, out = 0, []
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def expected(rows):
    first = library_tokenizer(read_model(BYTE_MODEL))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=read_model(PIECE_MODEL))
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    found, counts = [], Counter()
    for doc_id, text in rows:
        a = first.encode(f" {text or ''}", add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            found.append((doc_id, [], [], [], ""))
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
        counts.update(links)
        ends = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups, start = [], 0
        for end in ends:
            sides = [",".join(str(i) for i, (s, _) in zip(ids, own) if start <= s < end) for ids, own in ((a, a_spans), (b, b_spans))]
            groups.append("|".join(sides))
            start = end
        found.append((doc_id, a, b, links, ";".join(groups)))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for doc_id, a, b, links, groups in found:
        n_best = sum(counts[x] == highest[x[1]] for x in links)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        n_groups = groups.count(";") + 1 if groups else 0
        yield doc_id, len(a), len(b), n_groups, len(links), n_best, sum(counts[x] for x in links), digest


@pytest.mark.parametrize("frequent", [1e-6, 0.005, 2.0])
def test_links_and_groups_equal_a_search_of_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_SHARE", frequent)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, "again")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_best long").repartition(3)
    got = alignment.align_documents(docs, read_model(BYTE_MODEL), read_model(PIECE_MODEL))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.select(columns).collect()), key=str) == sorted(expected(rows), key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, read_model(BYTE_MODEL), read_model(PIECE_MODEL)).count() == 0


def test_long_lists_of_links_are_worked_on_in_parts():
    """A batch of many rows may hold far more links than a task should copy at a time."""
    rows = pa.record_batch({"links": pa.array([[1] * 5, [], None, [2] * 5, [3] * 30, [4]], pa.list_(pa.int64()))})
    assert [part.num_rows for part in slices(rows, "links", 80)] == [4, 1, 1]
    assert pa.Table.from_batches(slices(rows, "links", 80)).column("links").to_pylist() == rows["links"].to_pylist()
