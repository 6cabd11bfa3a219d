"""Near duplicates among documents by weighted minwise hashing.

A document is a set of five-word shingles weighted by how often they occur. Each shingle
sends a Poisson stream of arrivals, as fast as its weight, to random registers; a register
keeps the shingle that arrived first. Two documents agree in a register with their
probability Jaccard similarity. Streams end as soon as they can't be first anywhere.
Bands of registers make buckets, and pairs that meet in a bucket are verified on their
whole shingle sets. The similarity of these sets, without weights, says what a near duplicate
is; so texts that repeat shingles are also sketched with each shingle counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import slices, texts_of
from halfstar.llm.components import connected_components
from halfstar.llm.shingles import shingles
from halfstar.llm.word_hashes import mix
from halfstar.sources.storage import written
from halfstar.sources.tables import table_path

#: Similarity from which two documents are near duplicates.
SIMILARITY = 0.8
#: Registers of a document, how many of them make a band, and in how many orders they are
#: cut into bands. Bands of eight keep documents apart that only share a long passage, and
#: a pair at the similarity still misses all 64 bands about once in thousands.
REGISTERS, BAND_ROWS, ORDERS = 128, 8, 4
BANDS = ORDERS * REGISTERS // BAND_ROWS
#: Ids of documents with a possible partner are broadcast up to this number (8 MB).
BROADCAST_IDS = 1_000_000
#: Rounds in which all members of a bucket are compared with one of them. Those still in
#: different classes are then compared with each other: pair by pair in buckets of up to
#: SMALL_BUCKET members, else in blocks of about BLOCK.
LEADER_ROUNDS, SMALL_BUCKET, BLOCK = 2, 12, 128


_ORDER = np.concatenate([np.random.default_rng(n).permutation(REGISTERS) for n in range(ORDERS)])


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """The shingle that arrives first in each register, for every text."""
    first = np.full(n_texts * REGISTERS, np.inf)
    winner = np.zeros(n_texts * REGISTERS, np.uint64)
    clock = np.zeros(len(text))
    state = shingle.copy()
    while len(text):
        state = state + np.uint64(0x9E3779B97F4A7C15)
        draw = mix(state)
        clock = clock - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weight
        slot = text * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        earlier = clock < first[slot]
        np.minimum.at(first, slot[earlier], clock[earlier])
        won = clock == first[slot]
        winner[slot[won]] = shingle[won]
        going = clock < first.reshape(n_texts, REGISTERS).max(1)[text]
        text, shingle, weight, clock, state = (x[going] for x in (text, shingle, weight, clock, state))
    return winner.reshape(n_texts, REGISTERS)


def buckets(signature: np.ndarray) -> np.ndarray:
    """One number per band; only equal bands at the same place give equal numbers."""
    bands = signature[:, _ORDER].reshape(len(signature), BANDS, BAND_ROWS)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_ROWS):
        total = mix(total * np.uint64(0xD6E8FEB86659FD93) + bands[:, :, k])
    return total.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            text, shingle, weight, keys = shingles(texts_of(part, "text"))
            numbers = buckets(signatures(text, shingle, weight, part.num_rows))
            # Where no shingle repeats, both sketches are the same.
            repeats = np.unique(text[weight > 1])
            own = np.isin(text, repeats)
            once = np.searchsorted(repeats, text[own]), shingle[own], np.ones(own.sum())
            numbers = np.concatenate([numbers, buckets(signatures(*once, len(repeats)))])
            owner = np.concatenate([np.arange(part.num_rows), repeats])
            edges = np.cumsum([0, *np.bincount(owner, minlength=part.num_rows) * BANDS]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(numbers[np.argsort(owner, kind="stable")].ravel()))
            columns = [part.column("id"), pa.array(keys[:, 0]), pa.array(keys[:, 1]), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "words_a", "words_b", "buckets"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            text, shingle, *_ = shingles(texts_of(part, "text"))
            edges = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(shingle.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("id"), lists], names=["id", "shingles"])


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the Jaccard similarity of their shingle sets."""

    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))

    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", shared)
    similarity = F.col("shared") / (F.size("of_a") + F.size("of_b") - F.col("shared"))
    return both.select(*pairs.columns, similarity.alias("similarity"))


def _links_in_block(block: pa.Table) -> pa.Table:
    """All similar pairs of different classes among a bounded number of documents, from the
    matrix of how many shingles each two share."""
    sizes = np.diff(block.column("shingles").combine_chunks().offsets.to_numpy())
    flat = block.column("shingles").combine_chunks().flatten().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1  # a shingle of one document is shared by none
    row, column = row[times[column] > 1], rank[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        has = np.zeros((len(sizes), 4096), np.float32)
        has[row[part], column[part] - low] = 1
        shared += has @ has.T
    classes = block.column("class").to_numpy()
    similar = shared >= SIMILARITY * (sizes[:, None] + sizes[None] - shared) - 1e-3
    a, b = np.nonzero(similar & (classes[:, None] > classes[None]))
    nodes = block.column("node").combine_chunks()
    return pa.table({"a": nodes.take(pa.array(a)), "b": nodes.take(pa.array(b))})


def _last_links(member: DataFrame, sets: DataFrame) -> DataFrame:
    """All links between members of one bucket that are in different classes.

    Small buckets give their pairs. The members of larger ones are dealt into blocks, and
    two blocks are compared at once, so that no task holds more than two blocks and
    no pair is written unless it is a link.
    """
    small = member.where(F.col("n") <= SMALL_BUCKET)
    other = small.select("bucket", F.col("node").alias("b"), F.col("class").alias("b_class"))
    pairs = small.join(other, "bucket").where("class < b_class").select(F.col("node").alias("a"), "b").distinct()
    links = _measured(written(pairs, "pairs"), sets).where(F.col("similarity") >= SIMILARITY).select("a", "b")

    # Members of the largest class need no comparison with each other. So only the others,
    # mostly few, go to every block; the largest class meets the others' blocks alone.
    large = member.where(F.col("n") > SMALL_BUCKET)
    main = large.groupBy("bucket", "class").agg(F.count("*").alias("of_class")).groupBy("bucket").agg(
        F.max_by("class", "of_class").alias("main"), F.max("of_class").alias("n_main")
    )
    others, mains = F.ceil((F.col("n") - F.col("n_main")) / BLOCK), F.ceil(F.col("n_main") / BLOCK)
    spread, in_main = F.xxhash64("node"), F.col("class") == F.col("main")
    large = large.join(main, "bucket").select(
        "bucket",
        "node",
        "class",
        F.when(in_main, others + F.pmod(spread, mains)).otherwise(F.pmod(spread, others)).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), others - 1 + F.when(in_main, 0).otherwise(mains))).alias("with"),
    )
    large = large.join(sets.withColumnRenamed("id", "node"), "node").select(
        "bucket", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"), "node", "class", "shingles"
    )
    kind = member.schema["node"].dataType.simpleString()
    found = large.groupBy("bucket", "i", "j").applyInArrow(_links_in_block, f"a {kind}, b {kind}")
    return links.unionByName(found)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id and ``class_id``: the smallest id among the documents that are
    linked to it by near duplicates of near duplicates.

    Texts with equal words are one class, also when they are empty or null, and are compared
    with others once. Documents with a null id get a class but give none. Other columns are
    ignored.

    A large group is never expanded into all its pairs: a bucket's members are compared with
    one of them, and only members that are still in different classes with each other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = ["words_a", "words_b"]
    schema = f"id {rows.schema['id'].dataType.simpleString()}, words_a long, words_b long, buckets array<long>"
    sketches = written(rows.mapInArrow(_sketch, schema), "sketches")
    distinct = written(
        sketches.groupBy(*words).agg(F.min("id").alias("node"), F.first("buckets").alias("buckets")), "distinct-texts"
    )
    member = distinct.where("node is not null").select("node", F.explode(F.array_distinct("buckets")).alias("bucket"))
    shared = written(member.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    member = written(member.join(shared, "bucket"), "bucket-members")

    nodes = written(member.select(F.col("node").alias("id")).distinct(), "possible-duplicates")
    few = nodes.count() <= BROADCAST_IDS
    wanted = rows.join(F.broadcast(nodes) if few else nodes, "id", "left_semi")
    sets = written(wanted.mapInArrow(_shingle_sets, schema.split(",")[0] + ", shingles array<long>"), "shingle-sets")
    sets = sets.dropDuplicates(["id"]) if sets.count() > nodes.count() else sets

    links = None
    for turn in range(LEADER_ROUNDS):
        # Another member leads each time: first the smallest id, then by hash.
        order = F.struct(F.xxhash64("node", F.lit(turn)) if turn else F.lit(0).cast("long"), "node")
        leader = written(member.groupBy("bucket").agg(F.min(order).getField("node").alias("b")), "leaders")
        pairs = member.join(leader, "bucket").where("node != b").select(F.col("node").alias("a"), "b").distinct()
        found = _measured(written(pairs, "pairs"), sets).where(F.col("similarity") >= SIMILARITY).select("a", "b")
        links = connected_components(found if links is None else links.unionByName(found))
        # What is left are buckets whose members are in more than one class.
        classes = links.select(F.col("a").alias("node"), F.col("b").alias("class"))
        member = member.select("bucket", "node").join(classes, "node", "left")
        member = written(member.withColumn("class", F.coalesce("class", "node")), "bucket-members")
        split = member.groupBy("bucket").agg(
            F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high")
        )
        split = written(split.where("low != high").select("bucket", "n"), "split-buckets")
        member = written(member.join(split, "bucket"), "bucket-members")
    links = connected_components(links.unionByName(_last_links(member, sets)))

    classes = links.select(F.col("a").alias("node"), F.col("b").alias("class"))
    named = distinct.select(*words, "node").join(classes, "node", "left")
    named = written(named.select(*words, F.coalesce("class", "node").alias("class_id")), "classes-of-texts")
    return sketches.select("id", *words).join(named, words).select(F.col("id").alias(id_col), "class_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate class: that with the smallest id.
    Documents with a null id stay."""
    classes = written(near_duplicate_classes(docs, id_col, text_col).where(F.col(id_col) != F.col("class_id")), "dropped")
    dropped = classes.select(id_col)
    return docs.join(F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped, id_col, "left_anti").select(
        *[f"`{c}`" for c in docs.columns]
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(table_path(data_dir, "documents")))
