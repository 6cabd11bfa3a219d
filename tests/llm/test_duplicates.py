"""Repeated lines, near duplicates and benchmark passages, held against brute force. All
texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from halfstar.llm import decontamination, line_dedup, near_duplicates

R = random.Random(3)
VOCABULARY = ["".join(R.choice("abcdefgh") for _ in range(R.randint(2, 8))) for _ in range(400)]


def words(n: int) -> list[str]:
    return [R.choice(VOCABULARY) for _ in range(n)]


def changed(line: list[str], n: int) -> list[str]:
    line = list(line)
    for _ in range(n):
        line[R.randrange(len(line))] = R.choice(VOCABULARY)
    return line


@pytest.fixture(scope="module")
def documents():
    """Many edited copies of one text, small groups, and unrelated texts."""
    hot = [words(R.randint(5, 30)) for _ in range(4)]
    texts = ["\n".join(" ".join(changed(x, R.randint(0, 2))) for x in hot) for _ in range(60)]
    for _ in range(30):
        base = [words(R.randint(1, 25)) for _ in range(R.randint(1, 5))]
        texts += ["\n".join(" ".join(changed(x, R.choice([0, 0, 1]))) for x in base) for _ in range(R.randint(1, 3))]
    texts += [texts[0], texts[0], "", "", None, "\n\n", "one", "One "]
    R.shuffle(texts)
    return list(enumerate(texts))


def similar(a: set, b: set) -> bool:
    return len(a & b) >= 0.8 * len(a | b) - 1e-9


def test_repeated_lines_equal_brute_force(spark, documents):
    docs = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, removed_lines string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    seen: list[set] = []
    for i, text in documents:
        if text is None:
            assert got[i] is None
            continue
        kept = []
        for line in text.split("\n"):
            own = set(re.split(r"\s+", line.lower())) - {""}
            if not own or not any(similar(own, s) for s in seen):
                kept.append(line)
            if own:
                seen.append(own)
        assert got[i] == "\n".join(kept)


def test_a_line_finds_its_match_behind_likelier_candidates(spark, documents, monkeypatch):
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    want = sorted(line_dedup.repeated_lines(docs).collect())
    monkeypatch.setattr(line_dedup, "CANDIDATES", 1)
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", 0)
    assert sorted(line_dedup.repeated_lines(docs).collect()) == want


@pytest.mark.parametrize("small_bucket", [12, 2])
def test_classes_hold_every_link(spark, documents, monkeypatch, small_bucket):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    docs = spark.createDataFrame([*documents, (None, "no id")], "doc_id long, text string")
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(rows) == len(documents) + 1
    got = {r.doc_id: r.class_id for r in rows if r.doc_id is not None}
    root = {i: i for i, _ in documents}
    sets = {}
    for i, text in documents:
        split = (text or "").lower().split()
        sets[i] = {tuple(split[k : k + 5]) for k in range(max(1, len(split) - 4))}
    for i in sets:
        for j in range(i):
            if similar(sets[i], sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    assert got == root


def test_a_text_that_repeats_a_passage_is_found(spark):
    texts = []
    for _ in range(20):
        base = words(90)
        texts += [" ".join(base), " ".join(base[:10] * 60 + base[10:])]
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert all(r.class_id == r.doc_id // 2 * 2 for r in rows.collect())


def test_one_document_of_each_class_stays(spark, documents):
    docs = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, class_id int")
    kept = near_duplicates.drop_near_duplicates(docs)
    classes = near_duplicates.near_duplicate_classes(docs).select("class_id").distinct().count()
    assert kept.columns == docs.columns and kept.count() == classes


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.remove_repeated_lines(empty).count() == 0
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def edits(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for a in item:
        new = [row[0] + 1]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_passages_equal_brute_force(spark):
    items = [" ".join(words(n)) for n in (1, 8, 15, 30, 40)]
    texts: list[str | None] = [None, "", items[2].upper().replace(" ", "\n")]
    for _ in range(60):
        item = list(R.choice(items[1:]))
        for _ in range(R.randint(0, len(item) // 7)):
            item[R.randrange(len(item))] = R.choice(["", "x", "yz"])
        texts.append(" ".join([*words(R.randint(0, 20)), "".join(item), *words(R.randint(0, 20))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (1, items[1])], "item_id long, text string")
    for row in decontamination.find_passages(docs, benchmark).collect():
        text = decontamination.normalise(row.text or "")
        found = {p.item_id: p.edits for p in row.passages}
        assert len(found) == len(row.passages)
        for i, item in enumerate(items):
            fewest = edits(item, text)
            within = len(item) >= decontamination.Q and fewest <= decontamination.edit_budget(len(item))
            assert found.get(i) == (fewest if within else None)
