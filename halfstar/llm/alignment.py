"""Aligning the tokens that two tokenizers give the same texts.

Both tokenizers write a text as one space and the text itself, so their tokens can be laid
side by side over the same bytes. Where a token of each ends at the same byte, the tokens
up to there form a group; tokens whose bytes overlap are linked. Each task works on Arrow
arrays of many texts at once: token lengths are summed up to ends, one hash join finds the
ends that both sides share, and the links are counted before Spark adds the counts up.
"""

from __future__ import annotations

import gc
import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.llm.batches import add_columns, release_memory, slices
from halfstar.llm.vocabulary import BYTE, BYTE_MODEL, PIECE_MODEL, read_model, read_pieces
from halfstar.llm.word_ids import WordIds, byte_characters, library_tokenizer, words_of
from halfstar.sources.storage import written
from halfstar.sources.tables import table_path

#: A pair of ids is frequent when it makes up at least this share of all links, so at most a
#: million pairs can be, whatever the corpus. Only these are broadcast.
FREQUENT_SHARE = 1e-6
#: A pair of ids as one number: the first id times this plus the second.
_SECOND_IDS = 1 << 31
#: Partial counts a task gathers before it adds them up and may hand them on.
_FLUSH_AT = 1_000_000
#: Words a process remembers for each tokenizer.
_MOST_WORDS = 150_000


def byte_level_tokens(model: bytes) -> tuple[WordIds, pa.BinaryArray]:
    """Encoder of words with a leading space, and each token's bytes, for a byte-level
    tokenizer. Special tokens are not looked for: their strings are ordinary text."""
    vocabulary = json.loads(model)
    spelt = {token: i for token, i in vocabulary["model"]["vocab"].items()}
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    surfaces = [b""] * (max([*spelt.values(), *(t["id"] for t in vocabulary["added_tokens"])]) + 1)
    special = {t["id"] for t in vocabulary["added_tokens"]}
    for token, i in spelt.items():
        if i not in special:
            surfaces[i] = bytes(byte_of[c] for c in token)

    tokenizer = library_tokenizer(model)
    tokenizer.encode_special_tokens = True
    merges, characters = tokenizer.model, dict(enumerate(byte_characters()))

    def encode(word: str) -> list[int]:
        if word.isalpha():
            return [t.id for t in merges.tokenize(f" {word}".encode().decode("latin-1").translate(characters))]
        return tokenizer.encode(f" {word}", add_special_tokens=False).ids

    return WordIds(encode, _MOST_WORDS), pa.array(surfaces, pa.binary())


def piece_tokens(model: bytes) -> tuple[WordIds, pa.BinaryArray]:
    """The same for a tokenizer that marks white space and puts one space before a text."""
    import sentencepiece

    pieces = read_pieces(model)
    mark = next(i for i, p in enumerate(pieces) if p.text == "▁")
    surfaces = [bytes([int(p.text[3:5], 16)]) if p.kind == BYTE else p.text.replace("▁", " ").encode() for p in pieces]
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return WordIds(lambda word: processor.encode(word) if word else [mark], _MOST_WORDS), pa.array(surfaces, pa.binary())


@lru_cache(maxsize=1)
def _sides(first: bytes, second: bytes) -> list[tuple[WordIds, pa.BinaryArray]]:
    """Both tokenizers. A process keeps the words it knows for its later tasks."""
    return [byte_level_tokens(first), piece_tokens(second)]


def _forget_sides() -> None:
    """Free both tokenizers and their words, for tasks that only count links."""
    if _sides.cache_info().currsize:
        _sides.cache_clear()
        gc.collect()
        release_memory()


def _lists(ids: list[bytes]) -> pa.ListArray:
    sizes = np.array([len(x) // 4 for x in ids])
    values = pa.array(np.frombuffer(b"".join(ids), np.int32))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), values)


def _joined(lists: pa.ListArray, values: pa.Array, separator: bytes | str) -> pa.Array:
    """Each list's ids written as ``values`` and joined."""
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, values.take(lists.values)), separator)


def align(texts: list[str], sides: list[tuple[WordIds, pa.BinaryArray]]) -> dict[str, pa.Array]:
    """Per text: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``groups`` as text, and ``links``
    in order, each a pair of ids as one number. A text that is empty, or that one side's
    tokens don't give back, has no tokens."""
    words = [words_of(text) if text else [] for text in texts]
    encoded = [_lists([ids.join(own) for own in words]) for ids, _ in sides]
    exact = pa.array([f" {text}".encode() if text else None for text in texts], pa.binary())
    good = pc.and_(*[pc.equal(_joined(ids, surfaces, b""), exact) for ids, (_, surfaces) in zip(encoded, sides)])
    if not pc.all(good.fill_null(False)).as_py():
        keep = good.fill_null(False).to_pylist()
        encoded = [_lists([ids.join(own) if ok else b"" for own, ok in zip(words, keep)]) for ids, _ in sides]

    # Both sides cover the same bytes of each text, so an end within all texts laid end to
    # end stands for a text and an end in it.
    tables = []
    for name, ids, (_, surfaces) in zip("ab", encoded, sides):
        flat = pc.list_flatten(ids)
        ends = pc.cumulative_sum(pc.binary_length(surfaces).cast(pa.int64()).take(flat))
        tables.append(pa.table({"end": ends, name: flat, f"text_{name}": pc.list_parent_indices(ids)}))
    both = tables[0].join(tables[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    # A token covers all stretches up to its end, which is where the join has put it.
    has_a, has_b = (pc.is_valid(both[name]).to_numpy() for name in "ab")
    first, second = (pc.fill_null_backward(both[name]).to_numpy().astype(np.int64) for name in "ab")
    text = pc.coalesce(both["text_a"], both["text_b"]).to_numpy()
    shared = has_a & has_b

    def per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(texts))

    def bounds(sizes: np.ndarray) -> pa.Array:
        return pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))

    groups = []
    for ids, has in zip(encoded, (has_a, has_b)):
        grouped = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(has)[shared]).astype(np.int32)), pc.list_flatten(ids))
        groups.append(_joined(grouped, _numbers(int(grouped.values.to_numpy().max(initial=0))), ","))
    n_groups = per_text(text[shared])
    written_groups = pa.ListArray.from_arrays(bounds(n_groups), pc.binary_join_element_wise(*groups, "|"))
    return {
        "n_a": pc.list_value_length(encoded[0]).cast(pa.int64()),
        "n_b": pc.list_value_length(encoded[1]).cast(pa.int64()),
        "n_groups": pa.array(n_groups),
        "groups": pc.binary_join(written_groups, ";"),
        "links": pa.ListArray.from_arrays(bounds(per_text(text)), pa.array(first * _SECOND_IDS + second)),
    }


_decimals: list[pa.Array] = [pa.array([], pa.string())]


def _numbers(most: int) -> pa.Array:
    """The decimal text of 0, 1, 2 and so on."""
    if len(_decimals[0]) <= most:
        _decimals[0] = pa.array(range(most + 1)).cast(pa.string())
    return _decimals[0]


def _counted(links: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids: counted in Arrow by each task,
    added up by Spark."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_sides()
        waiting, size = [], 0

        def partial() -> pa.RecordBatch:
            table = pa.concat_tables(waiting).group_by("pair", use_threads=False).aggregate([("n", "sum")])
            return table.select(["pair", "n_sum"]).rename_columns(["pair", "n"]).combine_chunks().to_batches()[0]

        for batch in batches:
            for part in slices(batch, "links"):
                found = pc.value_counts(pc.list_flatten(part.column("links")))
                if len(found):
                    waiting.append(pa.table({"pair": found.field("values"), "n": found.field("counts")}))
                    size += len(found)
                if size >= _FLUSH_AT:
                    merged = partial()
                    waiting, size = [pa.Table.from_batches([merged])], merged.num_rows
                    if size >= _FLUSH_AT // 2:
                        yield merged
                        waiting, size = [], 0
        if waiting:
            yield partial()

    return links.select("links").mapInArrow(counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_documents(docs: DataFrame, first: bytes, second: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` without texts, with how the tokens of two tokenizers line up in each.

    ``first`` is a byte-level tokenizer's file, ``second`` that of one with pieces and byte
    fallback. New columns: ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most frequent one of its second id in the corpus, ties
    included), ``count_sum`` (over the links, how often their pair is linked in the corpus)
    and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``. Null and empty
    texts, and those that a tokenizer doesn't give back, have no tokens: zeros and an empty
    digest. Input columns with the new names are replaced.
    """
    spark = docs.sparkSession
    models = spark.sparkContext.broadcast((first, second))

    def make():
        sides = _sides(*models.value)

        def compute(texts: list[str]) -> list:
            found = align(texts, sides)
            groups = found.pop("groups").to_pylist()
            links = found.pop("links")
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            return [*found.values(), pc.list_value_length(links).cast(pa.int64()), pa.array(digests), links]

        return compute

    names = ["n_a", "n_b", "n_groups", "n_links"]
    fields = [T.StructField(name, T.LongType()) for name in names]
    fields += [T.StructField("groups_sha256", T.StringType()), T.StructField("links", T.ArrayType(T.LongType()))]
    kept = docs.drop("n_best", "count_sum", "row_key")
    aligned = add_columns(kept, text_col, fields, make, slice_bytes=1 << 20).drop(text_col)
    aligned = written(aligned.withColumn("row_key", F.monotonically_increasing_id()), "aligned")

    pairs = _counted(aligned).withColumn("second", F.col("pair") % _SECOND_IDS)
    best = F.max("n").over(Window.partitionBy("second"))  # no more rows than the first tokenizer has ids
    pairs = written(pairs.withColumn("best", F.col("n") == best).drop("second"), "link-counts")
    total = pairs.agg(F.sum("n")).first()[0] or 0
    frequent = pairs.where(F.col("n") >= total * FREQUENT_SHARE).sort("pair").toArrow()
    known = spark.sparkContext.broadcast([frequent[name].to_numpy() for name in ("pair", "n", "best")])

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text the sums over its frequent pairs, and a row for each other pair."""
        _forget_sides()
        pair, n, best = known.value
        for part in (part for batch in batches for part in slices(batch, "links")):
            links = part.column("links")
            own = pc.list_flatten(links).to_numpy()
            row = pc.list_parent_indices(links).to_numpy()
            at = np.minimum(np.searchsorted(pair, own), max(len(pair) - 1, 0))
            hit = pair[at] == own if len(pair) else np.zeros(len(own), bool)
            at, keys = at[hit], part.column("row_key").to_numpy()
            sums = np.zeros(part.num_rows, np.int64)
            np.add.at(sums, row[hit], n[at])
            n_best = np.bincount(row[hit], weights=best[at], minlength=part.num_rows).astype(np.int64)
            rare, times = np.unique(np.column_stack([row[~hit], own[~hit]]), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(keys, keys[rare[:, 0]])),
                    pa.concat_arrays([pa.nulls(len(keys), pa.int64()), pa.array(rare[:, 1])]),
                    pa.array(np.append(np.zeros(len(keys), np.int64), times)),
                    pa.array(np.append(n_best, np.zeros(len(rare), np.int64))),
                    pa.array(np.append(sums, np.zeros(len(rare), np.int64))),
                ],
                names=["row_key", "pair", "times", "n_best", "count_sum"],
            )

    open_ = aligned.select("row_key", "links").mapInArrow(
        rated, "row_key long, pair long, times long, n_best long, count_sum long"
    )
    sums = (
        open_.join(pairs, "pair", "left")
        .groupBy("row_key")
        .agg(
            F.sum(F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("count_sum") + F.col("times") * F.coalesce("n", F.lit(0))).alias("count_sum"),
        )
    )
    return aligned.drop("links").join(sums, "row_key").drop("row_key")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the 32,000-piece tokenizer of the folder TOKENIZER_DIR line up
    in every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return align_documents(docs, read_model(BYTE_MODEL), read_model(PIECE_MODEL))
