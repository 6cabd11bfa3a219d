"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join: a line is the set of its words, rarest first. Two lines can
only be similar if they share one of their rarest words (prefix filter), are about equally
long (length filter), and have enough words left after the shared one (positional filter).
A bitmap of each set bounds the difference of the pairs that remain, and the join ends in
their true Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import slices, texts_of
from halfstar.llm.word_hashes import hash_words, mix
from halfstar.sources.storage import written
from halfstar.sources.tables import table_path

#: Jaccard similarity from which the later of two lines is removed.
SIMILARITY = 0.8
#: Counters of word frequencies. Any order of words gives a right join; this one, in which
#: words may share a counter, gives nearly the fastest and has a fixed size.
COUNTERS, COUNTER_SLICES = 1 << 18, 64
#: Candidates that a word's list gives a line at once, the likeliest first.
CANDIDATES = 3
#: Tables of up to so many short rows are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000
#: Text bytes hashed at a time: few enough for the arrays to stay in a core's cache.
HASH_BYTES = 1 << 18
#: Buckets of words that the second search for candidates is narrowed to.
WORD_BUCKETS = 1 << 20

#: Share of two sets' sizes that they must have in common.
_OVERLAP = SIMILARITY / (1 + SIMILARITY)
#: More lines than a document can have.
_LINES = 1 << 31
_POSTING = np.dtype(
    [("word", "u4"), ("size", "u4"), ("left", "u4"), ("line", "i4"), ("doc", "i8"), ("low", "u8"), ("high", "u8")]
)


def word_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often the words of each counter occur in the corpus."""
    size = COUNTERS // COUNTER_SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, text_col, HASH_BYTES):
                words, *_ = hash_words(texts_of(part, text_col))
                total += np.bincount((words % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        parts = [p.tobytes() for p in total.reshape(COUNTER_SLICES, size)]
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_SLICES), pa.int32()), pa.array(parts)], names=["part", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(c, np.int64) for c in group.column("counts").to_pylist()], axis=0)
        return pa.table({"part": group.column("part")[:1], "counts": pa.array([total.tobytes()])})

    counted = docs.select(text_col).mapInArrow(count, "part int, counts binary").groupBy("part")
    rows = sorted(counted.applyInArrow(add, "part int, counts binary").collect())  # COUNTER_SLICES rows
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in rows])


def line_sets(texts: list[str], frequency: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """One row for each line that has words: the text's number, the line's, a 128-bit key of
    its word set, the set's size and bitmap, and the rarest words that a similar line must
    share one of."""
    counts = np.array([t.count("\n") + 1 for t in texts], np.int64)
    words, line, _ = hash_words(texts)
    rarity = frequency[(words % np.uint64(COUNTERS)).astype(np.int64)]
    # Rarity first, by powers of two to an eighth, then the word itself, so that every line
    # sorts its words alike. One number for line, rarity and word sorts fastest.
    rarity = (8 * np.log2(np.maximum(rarity, 1))).astype(np.uint64)
    rank = (rarity << np.uint64(32)) | (words >> np.uint64(32))
    order = np.lexsort((rank, line)) if len(texts) and line[-1:].sum() >= 1 << 22 else np.argsort(
        (line.astype(np.uint64) << np.uint64(42)) | (rank & np.uint64((1 << 42) - 1))
    )
    words, line, rank = words[order], line[order], rank[order]
    new = np.ones(len(words), bool)
    new[1:] = (line[1:] != line[:-1]) | (words[1:] != words[:-1])
    words, line = words[new], line[new]
    first = np.flatnonzero(np.diff(line, prepend=-1))
    size = np.diff(np.append(first, len(line)))
    bit = np.uint64(1) << (words & np.uint64(63))
    upper = (words >> np.uint64(6)) & np.uint64(1) == 1
    reduce = lambda f, x: f.reduceat(x, first) if len(first) else x[:0]
    # Sets of up to three words are similar to no other set.
    prefix = np.where(size > 3, size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1, 0)
    inside = np.arange(len(line)) - np.repeat(first, size) < np.repeat(prefix, size)
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32)),
        pa.array((words[inside] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
    )
    at = line[first]
    text = np.repeat(np.arange(len(texts)), counts)[at]
    return {
        "text": text,
        "line": (at - (np.cumsum(counts) - counts)[text]).astype(np.int32),
        "key_a": reduce(np.add, words).view(np.int64),
        "key_b": reduce(np.add, mix(words + np.uint64(1))).view(np.int64),
        "size": size.astype(np.int32),
        "low": reduce(np.bitwise_xor, np.where(upper, np.uint64(0), bit)).view(np.int64),
        "high": reduce(np.bitwise_xor, np.where(upper, bit, np.uint64(0))).view(np.int64),
        "prefix": lists,
    }


def _postings(parts: int, buckets=None):
    """Deal each line's prefix words to partitions, packed into one record for each. With
    ``buckets``, a broadcast mask, only the words in these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("prefix")
            sizes = np.diff(lists.offsets.to_numpy())
            out = np.empty(int(sizes.sum()), _POSTING)
            out["word"] = lists.flatten().to_numpy().view(np.uint32)
            for name in ("doc", "line", "size", "low", "high"):
                out[name] = np.repeat(batch.column(name).to_numpy(), sizes).astype(_POSTING[name])
            place = np.arange(len(out)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            out["left"] = out["size"] - place  # the word itself and those after it
            if buckets is not None:
                out = out[buckets.value[out["word"] % WORD_BUCKETS]]
            part = out["word"] % parts
            order = np.argsort(part, kind="stable")
            out, part = out[order], part[order]
            first = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
            packed = [out[a:b].tobytes() for a, b in zip(first, [*first[1:], len(out)])]
            yield pa.RecordBatch.from_arrays([pa.array(part[first].astype(np.int32)), pa.array(packed, pa.binary())], names=["part", "postings"])

    return run


def _line_keys(doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    return mix(mix(doc.astype(np.int64).view(np.uint64)) + line.astype(np.uint64))


def candidate_pairs(
    postings: np.ndarray, keep: int | None, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of postings that pass all filters, the later line first, and whether the later
    line has more candidates here than the ``keep`` likeliest ones given (None: all are).
    With ``wanted``, later lines are only those with these keys."""
    postings = postings[np.lexsort((postings["line"], postings["doc"], postings["size"], postings["word"]))]
    word, size = postings["word"].astype(np.uint64) << np.uint64(32), postings["size"].astype(np.uint64)
    key = word | size
    most = np.floor(postings["size"] / SIMILARITY + 1e-9).astype(np.uint64)
    until = np.searchsorted(key, word | most, side="right")
    times = until - np.arange(len(postings)) - 1
    ends = np.cumsum(times)
    later, earlier, apart = [], [], []
    start = 0
    while start < len(postings):  # a few million pairs at a time
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + 4_000_000)))
        n = times[start:stop]
        a = np.repeat(np.arange(start, stop), n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        total = postings["size"][a].astype(np.int64) + postings["size"][b]
        needed = np.ceil(_OVERLAP * total - 1e-9).astype(np.int64)
        good = np.minimum(postings["left"][a], postings["left"][b]) >= needed
        a, b, spare = a[good], b[good], (total - 2 * needed)[good]
        differ = np.bitwise_count(postings["low"][a] ^ postings["low"][b]).astype(np.int64)
        differ += np.bitwise_count(postings["high"][a] ^ postings["high"][b])
        good = differ <= spare
        a, b, differ = a[good], b[good], differ[good]
        after = (postings["doc"][a] > postings["doc"][b]) | (
            (postings["doc"][a] == postings["doc"][b]) & (postings["line"][a] > postings["line"][b])
        )
        a, b = np.where(after, a, b), np.where(after, b, a)
        if wanted is not None:
            good = np.isin(_line_keys(postings["doc"][a], postings["line"][a]), wanted)
            a, b, differ = a[good], b[good], differ[good]
        later.append(a)
        earlier.append(b)
        apart.append(differ)
        start = stop
    a, b, differ = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (later, earlier, apart))
    more = np.zeros(len(a), bool)
    if keep is not None and len(a):
        order = np.lexsort((postings["line"][b], postings["doc"][b], differ, a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        n = np.diff(np.append(first, len(a)))
        nth = np.arange(len(a)) - np.repeat(first, n)
        more = np.repeat(n > keep, n)[nth < keep]
        a, b = a[nth < keep], b[nth < keep]
    return postings[a], postings[b], more


def _match(keep: int | None, wanted=None):
    def run(group: pa.Table) -> pa.Table:
        postings = np.concatenate([np.frombuffer(p, _POSTING) for p in group.column("postings").to_pylist()])
        later, earlier, more = candidate_pairs(postings, keep, wanted and wanted.value)
        columns = [later["doc"], later["line"], earlier["doc"], earlier["line"], more]
        return pa.table([pa.array(c) for c in columns], names=["doc", "line", "other_doc", "other_line", "more"])

    return run


def _similar_lines(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The lines (``doc``, ``line``) of ``pairs`` that are similar to their partner."""
    refs = pairs.select("doc", "line").union(pairs.select("other_doc", "other_line")).distinct()
    refs = written(refs, "candidate-lines")
    refs = F.broadcast(refs) if refs.count() <= BROADCAST_ROWS else refs

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", HASH_BYTES):
                words, _, line = hash_words(texts_of(part, "text"))
                ends = np.searchsorted(line, np.arange(part.num_rows + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("line"), sets], names=["doc", "line", "words"])

    lines = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "text")).join(refs, ["doc", "line"])
    sets = lines.mapInArrow(hashed, "doc long, line int, words array<long>")
    sets = written(sets.select("doc", "line", F.array_distinct("words").alias("words")), "line-words")
    other = sets.select(F.col("doc").alias("other_doc"), F.col("line").alias("other_line"), F.col("words").alias("other_words"))
    shared = F.size(F.array_intersect("words", "other_words"))
    return (
        pairs.join(sets, ["doc", "line"])
        .join(other, ["other_doc", "other_line"])
        .where(shared >= SIMILARITY * (F.size("words") + F.size("other_words") - shared) - 1e-9)
        .select("doc", "line")
        .distinct()
    )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines with an equal or similar line before them, in the order of document ids (whole
    numbers) and lines: ``doc``, ``line`` (from 0).

    Words are told apart by ASCII white space; case, order and repeated words don't matter. Lines
    without words repeat nothing, nor do lines of documents without an id. Rows that repeat
    an id count as one document.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    docs = docs.where("doc is not null and text is not null")
    frequency = spark.sparkContext.broadcast(word_frequencies(docs))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", HASH_BYTES):
                columns = line_sets(texts_of(part, "text"), frequency.value)
                doc = part.column("doc").take(pa.array(columns.pop("text")))
                arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
                yield pa.RecordBatch.from_arrays([doc, *arrays], names=["doc", *columns])

    key = ["key_a", "key_b"]
    lines = docs.mapInArrow(
        sets, "doc long, line int, key_a long, key_b long, size int, low long, high long, prefix array<int>"
    )
    lines = written(lines, "line-sets")
    # Equal sets have equal attributes, so these can be grouped by; and a place as one
    # number, unlike a struct, lets Spark aggregate by hash instead of sorting.
    place = F.expr(f"cast(doc as decimal(20, 0)) * {_LINES} + line").cast("decimal(38, 0)")
    distinct = lines.groupBy(*key, "size", "low", "high", "prefix").agg(
        F.min("doc").alias("doc"), F.min(place).alias("place"), F.count("*").alias("n")
    )
    line = F.expr(f"cast(place - cast(doc as decimal(20, 0)) * {_LINES} as int)")
    distinct = written(distinct.withColumn("line", line).drop("place"), "distinct-lines")
    again = distinct.where("n > 1").select(*key, F.col("doc").alias("first_doc"), F.col("line").alias("first_line"))
    copies = lines.select("doc", "line", *key).join(again, key)
    copies = copies.where("doc != first_doc or line != first_line").select("doc", "line")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    joinable = distinct.select("doc", "line", "size", "low", "high", "prefix").where(F.size("prefix") > 0)
    dealt = joinable.mapInArrow(_postings(parts), "part int, postings binary")
    pair = "doc long, line int, other_doc long, other_line int, more boolean"
    found = written(dealt.groupBy("part").applyInArrow(_match(CANDIDATES), pair), "candidates")
    pairs = written(found.drop("more").distinct(), "candidate-pairs")
    similar = written(_similar_lines(docs, pairs), "similar-lines")
    # A line whose likeliest candidates all failed is held against every other one.
    open_lines = found.where("more").select("doc", "line").distinct().join(similar, ["doc", "line"], "left_anti")
    open_lines = written(open_lines, "open-lines")
    n_open = open_lines.count()
    if n_open:
        wanted = None
        if n_open <= BROADCAST_ROWS:
            keys = open_lines.toPandas()
            wanted = spark.sparkContext.broadcast(_line_keys(keys["doc"].to_numpy(), keys["line"].to_numpy()))
        words = joinable.join(open_lines, ["doc", "line"], "left_semi").select(F.explode("prefix").alias("word"))
        buckets = words.select(F.pmod("word", F.lit(WORD_BUCKETS)).alias("bucket")).distinct().toPandas()
        mask = np.zeros(WORD_BUCKETS, bool)
        mask[buckets["bucket"].to_numpy()] = True
        narrowed = _postings(parts, spark.sparkContext.broadcast(mask))
        dealt = joinable.mapInArrow(narrowed, "part int, postings binary")
        every = dealt.groupBy("part").applyInArrow(_match(None, wanted), pair).drop("more")
        rest = every.join(open_lines, ["doc", "line"], "left_semi").distinct()
        rest = written(rest.join(pairs, rest.columns, "left_anti"), "candidate-pairs")
        similar = similar.unionByName(_similar_lines(docs, rest))
    return copies.unionByName(similar).distinct()


def _without_lines(text: str, removed: str) -> Column:
    """The text without the lines whose numbers ``removed`` lists, put together from the
    stretches between them."""
    after = F.sort_array(removed)

    def kept(lines: Column) -> Column:
        starts, ends = F.concat(F.array(F.lit(-1)), after), F.concat(after, F.array(F.size(lines)))
        own = F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 2, end - start - 1))
        return F.array_join(F.flatten(own), "\n")

    return F.transform(F.array(F.split(text, "\n")), kept)[0]


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, and with ``removed_lines``, their
    number. Other columns stay as they are; one with that name is replaced. A text that
    loses all its lines becomes empty; a null text stays null."""
    removed = repeated_lines(docs, id_col, text_col).groupBy("doc").agg(F.collect_set("line").alias("_removed"))
    removed = written(removed, "removed-lines")
    size = removed.agg(F.count("*") + F.coalesce(F.sum(F.size("_removed")), F.lit(0))).first()[0]
    removed = F.broadcast(removed) if size <= BROADCAST_ROWS else removed
    rows = docs.drop("removed_lines")
    joined = rows.join(removed.withColumnRenamed("doc", "_doc"), rows[id_col].cast("long") == F.col("_doc"), "left")
    text = F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(_without_lines(text_col, "_removed"))
    return joined.select(
        *[text.alias(c) if c == text_col else rows[f"`{c}`"] for c in rows.columns],
        F.coalesce(F.size("_removed"), F.lit(0)).alias("removed_lines"),
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeated_lines(docs)
