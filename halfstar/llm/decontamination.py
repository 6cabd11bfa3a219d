"""Finding benchmark passages in documents, with small edits allowed.

By the q-gram lemma, a passage within k edits of an item of m characters shares at least
m - q + 1 - k * q of its q-grams, and all of them lie within k + 1 neighbouring diagonals
(place in the text minus place in the item). So q-grams are counted in bands of diagonals
that overlap by half; only bands that reach the bound are verified, by an alignment
confined to the band.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.llm.batches import add_columns
from halfstar.sources.tables import table_path

#: Length of a q-gram, and the edits allowed as a share of an item's characters.
Q, EDIT_SHARE = 8, 0.1
#: Benchmark characters that are searched for at a time; a larger benchmark is taken in
#: blocks of about this size, each against all documents.
BLOCK_CHARS = 2_000_000

_SIEVE_BITS = 20
_SPAN = 1 << 20  # more than the diagonals of one item can be numbered apart


def normalise(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def edit_budget(length: int) -> int:
    """Edits allowed for an item: its share, as far as the lemma still asks for a shared
    q-gram. Items shorter than a q-gram can't be searched for."""
    return max(0, min(int(length * EDIT_SHARE), (length - Q) // Q))


def _q_grams(codes: np.ndarray) -> np.ndarray:
    hashes = codes.astype(np.uint64) + np.uint64(1)
    size, factor = 1, 0x9E3779B97F4A7C15
    while size < Q:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor = factor * factor % 2**64
        size *= 2
    return hashes ^ (hashes >> np.uint64(31))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def banded_distance(item: str, text: str, low: int, high: int, budget: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, over alignments that stay on
    the diagonals from ``low`` to ``high``; and where that part ends. Gives up with some
    number over ``budget`` once all alignments need more."""
    a, b = _codes(item), _codes(text)
    width = high - low + 1
    far = len(a) + len(b) + 1
    places = np.arange(low, high + 1)  # column of each diagonal before the first row
    row = np.where((places >= 0) & (places <= len(b)), 0, far)
    slide = np.arange(width)
    for i, char in enumerate(a, 1):
        columns = places + i
        inside = (columns >= 0) & (columns <= len(b))
        match = np.zeros(width, bool)
        real = inside & (columns >= 1)
        match[real] = b[columns[real] - 1] == char
        new = np.minimum(row + ~match, np.append(row[1:], far) + 1)
        new = np.where(columns == 0, np.append(row[1:], far) + 1, new)
        new = np.where(inside, new, far)
        row = np.minimum.accumulate(new - slide) + slide  # characters that only the text has
        row = np.where(inside, row, far)
        if i % 8 == 0 and row.min() > budget:
            break
    best = int(row.argmin())
    return int(row[best]), int(places[best] + len(a))


@dataclass
class PassageIndex:
    """The q-grams of a block of benchmark items."""

    ids: list[int]
    texts: list[str]

    def __post_init__(self):
        self.texts = [normalise(t) for t in self.texts]
        self.budgets = np.array([edit_budget(len(t)) for t in self.texts], np.int64)
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.needed = lengths - Q + 1 - self.budgets * Q
        grams = [_q_grams(_codes(t)) if len(t) >= Q else np.zeros(0, np.uint64) for t in self.texts]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, int)])
        gram = np.concatenate(grams or [np.zeros(0, np.uint64)])
        order = np.argsort(gram, kind="stable")
        self.item, self.place = item[order], place[order]
        self.gram, self.first = np.unique(gram[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(gram)))
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[(self.gram & np.uint64((1 << _SIEVE_BITS) - 1)).astype(np.int64)] = True

    def search(self, texts: list[str]) -> list[list[dict]]:
        """For each text, the items it holds: the item's id, the fewest edits, and where the
        best match ends in the normalised text."""
        found: list[list[dict]] = [[] for _ in texts]
        texts = [normalise(t) for t in texts]
        if not len(self.gram) or not texts:
            return found
        gap = "\0" * Q
        data = _codes(gap.join([*texts, ""]))
        sizes = np.array([len(t) + Q for t in texts])
        starts = np.cumsum(sizes) - sizes
        if len(data) < Q:
            return found
        grams = _q_grams(data)
        at = np.flatnonzero(self.sieve[(grams & np.uint64((1 << _SIEVE_BITS) - 1)).astype(np.int64)])
        known = np.searchsorted(self.gram, grams[at])
        known[known == len(self.gram)] = 0
        real = self.gram[known] == grams[at]
        at, known = at[real], known[real]
        text = np.searchsorted(starts, at, side="right") - 1
        # An item can only be in a text that holds enough q-grams of any items.
        enough = np.bincount(text, minlength=len(texts)) >= max(1, self.needed[self.needed > 0].min(initial=1))
        at, known, text = at[enough[text]], known[enough[text]], text[enough[text]]
        times = self.count[known]
        where = np.repeat(self.first[known] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        item, place = self.item[where], self.place[where]
        text = np.repeat(text, times)
        diagonal = np.repeat(at, times) - starts[text] - place
        step = self.budgets[item] + 1
        band = (diagonal + _SPAN // 2 * step) // step
        pair = text * len(self.texts) + item
        # A repeated q-gram of the text counts once for each place in the item.
        order = np.lexsort((place, band, pair))
        pair, band, place = pair[order], band[order], place[order]
        new = (np.diff(pair, prepend=-1) != 0) | (np.diff(band, prepend=-1) != 0)
        counted = new | (np.diff(place, prepend=-1) != 0)
        heads = np.flatnonzero(new)
        if not len(heads):
            return found
        counts = np.add.reduceat(counted.astype(np.int64), heads)
        pair, band = pair[heads], band[heads]
        # Every run of k + 1 diagonals lies in two neighbouring strips, a band. A band whose
        # second strip is empty holds no more than the band before it or this strip alone.
        joined = np.append((pair[1:] == pair[:-1]) & (band[1:] == band[:-1] + 1), False)
        both = counts + np.where(joined, np.append(counts[1:], 0), 0)
        text_no, item_no = np.divmod(pair, len(self.texts))
        hit = np.flatnonzero(both >= np.maximum(1, self.needed[item_no]))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for i in hit:
            key = int(text_no[i]), int(item_no[i])
            if key not in best:
                place = texts[key[0]].find(self.texts[key[1]])
                best[key] = (0, place + len(self.texts[key[1]])) if place >= 0 else (_SPAN, 0)
            edits, _ = best[key]
            if edits:
                budget = int(self.budgets[key[1]])
                low = (int(band[i]) - _SPAN // 2) * (budget + 1)
                # An alignment may leave the diagonals of its shared q-grams by its edits.
                span = low - budget, low + 2 * budget + 1 + budget
                best[key] = min(best[key], banded_distance(self.texts[key[1]], texts[key[0]], *span, budget))
        for (t, i), (edits, end) in best.items():
            if edits <= self.budgets[i]:
                found[t].append({"item_id": self.ids[i], "edits": edits, "end": end})
        return found


MATCHES = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("edits", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
        ]
    )
)


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``passages``: the benchmark items that each whole text holds within the
    edit budget, with the fewest edits and the place where the match ends.

    ``benchmark`` holds ``item_id`` and ``text``. Case and white space don't matter. Items
    that are null or shorter than a q-gram can match nothing; a null text holds nothing; an
    item given twice is reported once. The benchmark reaches the tasks in blocks of bounded
    size, and documents are never shuffled.
    """
    items = benchmark.where(F.length("text") >= Q).select(F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    block = F.pmod(F.xxhash64("text"), F.lit(max(blocks, 1)))
    found = docs.withColumn("passages", F.array().cast(MATCHES))
    for n in range(blocks):
        rows = items.where(block == n).distinct().orderBy("item_id", "text").collect()
        index = docs.sparkSession.sparkContext.broadcast(
            PassageIndex([r.item_id for r in rows], [r.text for r in rows])
        )
        name = f"passages_of_block_{n}"
        found = add_columns(
            found, text_col, [T.StructField(name, MATCHES)], lambda index=index: lambda t: [index.value.search(t)]
        )
        found = found.withColumn("passages", F.concat("passages", name)).drop(name)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items: one row for each pair."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return find_passages(docs, benchmark).select("doc_id", F.inline("passages"))
