"""Stretches of text that repeat themselves over and over, such as a phrase written ten
times in a row.

A run is a stretch of words that repeats with its smallest period, at least twice, and
that no neighbouring word continues. If a run starts at i and has period p, the word
sequences starting at i and i + p agree to its end, and neither a word to the left nor
one to the right can be added: they are a maximal pair whose distance is no larger than
its length. So runs are read off the maximal pairs of a text. Those meet in the tree of
LCP intervals, the sets of positions that share their next words, which is climbed from
its leaves: where two sets join, each position of the smaller one is paired with its
neighbours in the larger one, unless both have the same word on their left.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from halfstar.llm.batches import add_columns
from halfstar.llm.word_hashes import mix

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _repeated_windows(codes: np.ndarray, texts: np.ndarray, width: int) -> np.ndarray:
    """Every position whose next ``width`` words occur again in the same text."""
    mixed = mix(codes.astype(np.uint64))
    last = len(codes) - width + 1
    hashes = mix(texts[:last].astype(np.uint64))
    for at in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + mixed[at : at + last]
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    return order[np.append(same, False) | np.append(False, same)]


def _sorted_suffixes(codes: np.ndarray, texts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions of ``_repeated_windows`` and those that end one, sorted by text and by
    all that follows them, and how many words each shares with the next one (0 where it is
    fewer than ``width``)."""
    order = _repeated_windows(codes, texts, width)
    if not len(order):
        return order, order
    order = np.union1d(order, order + width)
    words = np.column_stack([texts[order], codes[np.minimum(order[:, None] + np.arange(width), len(codes) - 1)]])
    by = np.lexsort(words.T[::-1])
    order, words = order[by], words[by]
    new = np.append(True, np.any(words[1:] != words[:-1], axis=1))
    group = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    rank = np.arange(len(codes), dtype=np.int32) + np.int32(len(order))  # all others differ from each other
    rank[order] = group
    levels = [rank.copy()]  # equal where the next width, 2 * width, 4 * width ... words are
    related = np.append(group[1:] == group[:-1], False)
    while len(tied := np.flatnonzero((same := np.append(group[1:] == group[:-1], False)) | np.append(False, same[:-1]))):
        at, old = order[tied], group[tied]
        following = rank[at + (width << len(levels) - 1)]
        by = np.lexsort((following, old))
        order[tied] = at = at[by]
        following = following[by]
        new = np.append(True, (old[1:] != old[:-1]) | (following[1:] != following[:-1]))
        group[tied] = np.maximum.accumulate(np.where(new, tied, 0))
        rank[at] = group[tied]
        levels.append(rank.copy())
    here, there = order[:-1][related[:-1]], order[1:][related[:-1]]
    depth = np.zeros(len(here), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        depth += np.where(levels[level][here + depth] == levels[level][there + depth], width << level, 0)
    for _ in range(width - 1):
        depth += codes[here + depth] == codes[there + depth]
    shared = np.zeros(len(order), np.int64)
    shared[related] = depth
    return order, shared


def find_runs(codes: np.ndarray, texts: np.ndarray, shortest: int) -> dict[tuple[int, int], int]:
    """All runs of at least ``shortest`` words: first word and end to period.

    ``codes`` numbers the words of several texts, with a number of its own before each
    text and after the last, and ``texts`` says which text each belongs to.
    """
    # A run of n words is a pair that shares n - period words, which is half of n or more.
    width = (shortest + 1) // 2
    runs: dict[tuple[int, int], int] = {}
    if len(codes) < width:
        return runs
    order, shared = _sorted_suffixes(codes, texts, width)
    codes = codes.tolist() if len(order) else []

    def join(some: list[int], more: list[int], depth: int) -> list[int]:
        """Both sorted sets as one, after pairing their neighbours."""
        if len(some) > len(more):
            some, more = more, some
        for at in some:
            i = bisect_left(more, at)
            for other in more[max(i - 1, 0) : i + 1]:
                start, period = min(at, other), abs(at - other)
                if period <= depth and period + depth >= shortest and codes[at - 1] != codes[other - 1]:
                    # Multiples of the period end in the same places.
                    stretch = (start, start + period + depth)
                    runs[stretch] = min(period, runs.get(stretch, period))
        if len(some) * 8 > len(more):
            return sorted(more + some)
        for at in some:
            insort(more, at)
        return more

    intervals: list[tuple[int, list[int]]] = []
    for at, depth in zip(order.tolist(), shared.tolist()):
        members = [at]
        while intervals and intervals[-1][0] >= depth:
            below, others = intervals.pop()
            members = join(members, others, below)
            if below == depth:
                break
        if depth:
            intervals.append((depth, members))
    return runs


def collapse_repeats(docs: DataFrame, shortest: int = 12, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` (start, length and period in words, by start,
    then period) and ``collapsed``: the text's words, joined by single spaces, without
    those that only repeat the first period of a run.

    Words are told apart by ASCII white space. A null or empty text has no runs and
    collapses to an empty one. Rows with equal ids are handled each by itself; input
    columns with the new names are replaced.
    """

    def make():
        def compute(texts: list[str]) -> list:
            index: dict[bytes, int] = defaultdict(lambda: len(index))
            words = [text.encode().split() for text in texts]
            sizes = np.array([len(w) for w in words])
            starts = np.cumsum(sizes + 1) - sizes  # of each text, after its separator
            codes = np.empty(int(sizes.sum()) + len(texts) + 1, np.int64)
            for own, start in zip(words, starts.tolist()):
                codes[start : start + len(own)] = np.fromiter(map(index.__getitem__, own), np.int64, len(own))
            separators = np.append(starts - 1, len(codes) - 1)
            codes[separators] = len(index) + np.arange(len(separators))
            owner = np.repeat(np.arange(len(texts) + 1), np.append(sizes + 1, 1))
            found = defaultdict(list)
            for (start, end), period in find_runs(codes, owner, shortest).items():
                text = int(owner[start])
                found[text].append((start - int(starts[text]), end - start, period))
            runs, collapsed = [], []
            for text, own in enumerate(words):
                mine = sorted(found.get(text, ()), key=lambda run: (run[0], run[2]))
                if mine:
                    keep = np.ones(len(own), bool)
                    for start, length, period in mine:
                        keep[start + period : start + length] = False
                    own = [own[i] for i in np.flatnonzero(keep).tolist()]
                runs.append([dict(zip(RUN.names, run)) for run in mine])
                collapsed.append(b" ".join(own).decode())
            return [pa.array(sizes, pa.int64()), runs, collapsed]

        return compute

    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(RUN)),
        T.StructField("collapsed", T.StringType()),
    ]
    return add_columns(docs, text_col, fields, make)
