"""Fingerprints that stay alike when a document is edited.

A text's byte windows are ranked by entropy, as windows of unusual variety are the least
likely to occur elsewhere by chance. The highest-ranked window of each neighbourhood is a
feature. Features fill a chain of Bloom filters in text order, and two texts are compared
by the overlap of their filters' bits beyond what chance would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import slices, texts_of
from halfstar.sources.storage import written
from halfstar.sources.tables import table_path

#: Bytes in a window, and how far to each side a feature outranks all others.
WINDOW, REACH = 32, 16
#: One filter: its bits, the bits that each feature sets, and the features it takes.
FILTER_BITS, BITS_PER_FEATURE, FILTER_FEATURES = 2048, 4, 128

_FILTER_BYTES = FILTER_BITS // 8
_COUNTS = np.arange(WINDOW + 1)
_N_LOG_N = np.round(1024 * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(np.int64)
_GAIN = np.diff(_N_LOG_N, prepend=0)


def _entropy_rank(data: np.ndarray) -> np.ndarray:
    """Rank of every window by its entropy: equal entropies give equal ranks."""
    ahead = np.ones(len(data), np.uint8)  # how often a byte occurs in the window it opens
    behind = np.ones(len(data), np.uint8)  # ... and in the window it closes
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        ahead[:-lag] += same
        behind[lag:] += same
    first = int(_N_LOG_N[np.bincount(data[:WINDOW])].sum())
    steps = _GAIN[behind[WINDOW:]] - _GAIN[ahead[: len(data) - WINDOW]]
    return _N_LOG_N[WINDOW] - np.concatenate([[first], first + np.cumsum(steps)])


def _window_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every window, put together from halves."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    size, factor = 1, 0xD6E8FEB86659FD93
    while size < WINDOW:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor = factor * factor % 2**64
        size *= 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def _outranks(rank: np.ndarray) -> np.ndarray:
    """Which items have the first highest rank within REACH to either side."""
    pad = np.full(REACH, -1, rank.dtype)
    best = np.concatenate([pad, rank, pad])
    size = 1
    while size < REACH:  # the highest of REACH neighbours, by doubling
        best = np.maximum(best[:-size], best[size:])
        size *= 2
    n = len(rank)
    return (rank >= 0) & (rank > best[:n]) & (rank >= best[REACH + 1 : REACH + 1 + n])


def fingerprint(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's chain of filters, as rows of bytes. A text shorter than a window is
    filled up with zero bytes, so that every text has at least one feature."""
    padded = [t if len(t) >= WINDOW else t.ljust(WINDOW, b"\0") for t in texts]
    data = np.frombuffer(b"".join(padded), np.uint8)
    if not len(data):
        return []
    sizes = np.array([len(t) for t in padded])
    ends = np.cumsum(sizes)
    hashes = _window_hashes(data)
    rank = (_entropy_rank(data) << 40) | (hashes >> np.uint64(24)).astype(np.int64)
    # Windows that run into the next text don't count; they keep the texts apart, too.
    crossing = ends[:-1, None] - np.arange(1, WINDOW)
    rank[crossing.ravel()] = -1
    chosen = np.flatnonzero(_outranks(rank))
    text = np.searchsorted(ends, chosen, side="right")
    counts = np.bincount(text, minlength=len(texts))
    nth = np.arange(len(chosen)) - np.repeat(np.cumsum(counts) - counts, counts)
    chain = -(-counts // FILTER_FEATURES)
    first = np.cumsum(chain) - chain
    row = first[text] + nth // FILTER_FEATURES
    bits = np.zeros((int(chain.sum()), FILTER_BITS), bool)
    picked = hashes[chosen]
    for i in range(BITS_PER_FEATURE):
        bits[row, ((picked >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a : a + n] for a, n in zip(first, chain)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two fingerprints are, from 0 to 1: each filter of the fuller one is held
    against its best match in the other, and only overlap beyond chance counts."""
    a, b = a.view(np.uint64), b.view(np.uint64)
    set_a, set_b = np.bitwise_count(a).sum(1).astype(float), np.bitwise_count(b).sum(1).astype(float)
    if set_a.sum() < set_b.sum():
        a, b, set_a, set_b = b, a, set_b, set_a
    total = 0.0
    for row, bits in zip(a, set_a):
        shared = np.bitwise_count(row & b).sum(1)
        chance = bits * set_b / FILTER_BITS
        most = np.maximum(bits, set_b)
        total += bits * max(0.0, float(((shared - chance) / (most - chance)).max()))
    return min(1.0, total / float(set_a.sum()))


_FIELDS = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(texts: list[str], following: list[str], known: list[np.ndarray] | None = None) -> list[list]:
    """The columns of _FIELDS for texts and those that follow them."""
    import hashlib

    edited = []
    for text, after in zip(texts, following):
        half = len(text) // 2
        edited.append((text[: len(text) - half] + after[:half]).encode())
    prints = known or fingerprint([t.encode() for t in [*texts, *following]])
    own, after = prints[: len(texts)], prints[-len(texts) :]
    changed = fingerprint(edited)
    return [
        [len(t) for t in texts],
        [hashlib.sha256(t).hexdigest() for t in edited],
        [p.tobytes().hex() for p in own],
        [p.tobytes().hex() for p in changed],
        [likeness(a, b) for a, b in zip(own, changed)],
        [likeness(a, b) for a, b in zip(own, after)],
    ]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy, whose last half is replaced by the start
    of the next text in descending order of id (the last one's next is the first).

    Returns the id, ``n_chars``, ``edited_sha256``, both fingerprints, and how alike the
    text's fingerprint is to the edited one's (``near_edited``) and the next text's
    (``near_next``). A null text counts as empty; rows that repeat an id follow each other
    in the order of their texts, null ids come last. Other columns are ignored.

    Texts are shuffled once, into ranges of ids; only the pairs that meet at the edge of
    two ranges, at most one per range, are put together afterwards.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = [F.desc_nulls_last("id"), F.asc("text")]
    id_type = rows.schema["id"].dataType.simpleString()
    result = f"id {id_type}, {_FIELDS}"
    names = ["id", *(f.split()[0] for f in _FIELDS.split(", "))]

    def record(columns: list, schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def schema_for(id_field: pa.Field) -> pa.Schema:
        kinds = [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        edge = [pa.field("part", pa.int32()), pa.field("head", pa.string()), pa.field("tail", pa.string())]
        return pa.schema([id_field, *map(pa.field, names[1:], kinds), *edge])

    def inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, schema = TaskContext.get().partitionId(), None, None
        for batch in batches:
            for piece in slices(batch, "text"):
                ids, texts = piece.column("id").to_pylist(), texts_of(piece, "text")
                prints = fingerprint([t.encode() for t in texts])
                if held is None:
                    schema = schema_for(piece.schema.field("id"))
                    yield record([[None]] * len(names) + [[part], [texts[0]], [None]], schema)
                else:
                    ids, texts, prints = [held[0], *ids], [held[1], *texts], [held[2], *prints]
                held = ids[-1], texts[-1], prints[-1]
                if n := len(texts) - 1:
                    # Each fingerprint serves its own text and the one before.
                    columns = _compare(texts[:-1], texts[1:], prints[:-1] + prints[1:])
                    yield record([ids[:-1], *columns, *[[None] * n] * 3], schema)
        if held is not None:
            yield record([[held[0]], *[[None]] * len(names[1:]), [part], [None], [held[1]]], schema)

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = _compare(texts_of(batch, "tail"), texts_of(batch, "head"))
                schema = pa.schema(list(schema_for(batch.schema.field("id")))[: len(names)])
                yield record([batch.column("id").to_pylist(), *columns], schema)

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.repartitionByRange(n, F.desc_nulls_last("id")).sortWithinPartitions(*order)
    done = written(ranges.mapInArrow(inner, f"{result}, part int, head string, tail string"), "fingerprints")
    heads = done.where(F.col("head").isNotNull()).select("part", "head")
    parts = sorted(r.part for r in heads.select("part").collect())
    tails = done.where(F.col("tail").isNotNull()).select("id", "tail", F.col("part").alias("before"))
    if parts:
        link = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "before int, part int")
        joined = tails.join(link, "before").join(heads, "part").select("id", "tail", "head")
        last = joined.mapInArrow(edges, result)
        done = done.where(F.col("part").isNull()).select(*names).unionByName(last)
    return done.select(F.col("id").alias(id_col), *names[1:])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with a measure of how they follow an edit of half
    the text and how they tell neighbouring documents apart."""
    return compare_with_edits(spark.read.parquet(table_path(data_dir, "documents")))
