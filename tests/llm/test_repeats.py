"""Runs, held against a search of every stretch. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from halfstar.llm.repeats import collapse_repeats


def plain_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    """For each period, the longest stretches in which words that far apart are equal."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(shortest, 2 * period):
                    found.setdefault((start, at), period)
                start = at - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def texts() -> list[str | None]:
    draw = random.Random(3)
    made = [
        None, "", " \n", "a " * 11, "a " * 12, "a\tb\n" * 6, "a b " * 5 + "a", "one two three " * 9 + "end",
        "x\x1cy z\xa0w " * 12, "A a " * 8, "ab ba " * 7 + "ab",
    ]
    for letters in (2, 3, 5):
        made += [" ".join(draw.choices("abcde"[:letters], k=draw.randint(0, 90))) for _ in range(120)]
    a, b = "a", "a b"
    for _ in range(7):  # every stretch of Fibonacci words repeats in many ways
        a, b = b, f"{b} {a}"
    made.append(b)
    for _ in range(60):
        parts = [" ".join(draw.choices("abcdefgh", k=draw.randint(1, 9))) + " " for _ in range(4)]
        made.append("".join(draw.choice(parts) * draw.randint(1, 5) for _ in range(6)))
    return made


@pytest.mark.parametrize("shortest", [4, 12])
def test_runs_equal_a_plain_search(spark, shortest):
    rows = [(i % 50 or None, t, "clash") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(2)
    got = collapse_repeats(docs, shortest).collect()
    assert len(got) == len(rows)
    for row in got:
        words = [w.decode() for w in (row.text or "").encode().split()]
        runs = plain_runs(words, shortest)
        assert [tuple(r) for r in row.runs] == runs, row.text
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.n_words == len(words)


def test_long_text_of_one_word(spark):
    docs = spark.createDataFrame([("word " * 200_000,)], "text string")
    row = collapse_repeats(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 200_000, 1)] and row.collapsed == "word"


def test_no_documents(spark):
    assert collapse_repeats(spark.createDataFrame([], "text string")).count() == 0
