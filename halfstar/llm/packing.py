"""Packing documents into training sequences of one size without padding.

Documents are encoded and cut into pieces no longer than a sequence. Only the histogram
of piece lengths is planned: lengths are placed longest first, always into the sequences
that hold least so far, and sequences filled alike are counted as one group. Pieces that
fit nowhere are cut to fill the gaps that are left. The plan is then joined back to the
pieces by their rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.llm.batches import arrow_type, slices, texts_of
from halfstar.llm.vocabulary import WORD_MODEL, read_model
from halfstar.llm.word_ids import WordIds, byte_characters, library_tokenizer
from halfstar.sources.storage import written
from halfstar.sources.tables import table_path

_BYTES_PER_ID = 4
#: Pieces of one length are told apart by rank; no corpus has more pieces than this.
_MOST_RANKS = 1 << 48
_LETTERS_OR_OTHERS = re.compile(r"[^\W\d_]+|[\W\d_]+")


@dataclass(frozen=True)
class PackPlan:
    """Where pieces go. ``placed`` has one row per run of equally long pieces that go to a
    run of equally filled sequences: length, first rank, first sequence, offset there and
    copies per sequence; copies are 0 where the pieces are cut, and the offset is then
    their place in the stream of cut pieces. ``gaps`` has the room that this stream fills:
    its start in the stream, room per sequence, first sequence and offset there."""

    placed: np.ndarray
    gaps: np.ndarray


def plan_packs(lengths: dict[int, int], size: int) -> PackPlan:
    """Plan sequences of ``size`` tokens for ``lengths`` (piece length to number of pieces).

    There are as many sequences as the tokens fill, and what remains goes to sequences
    whose sizes are powers of two, so nothing is padded. The plan's size depends on
    ``size`` alone: a length splits at most one group of equally filled sequences.
    """
    total = sum(length * n for length, n in lengths.items())
    whole = total // size
    groups = [(0, 0, whole)] if whole else []  # tokens held, first sequence, sequences
    placed, stream = [], 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left and groups and groups[0][0] + length <= size:
            held, first, count = heapq.heappop(groups)
            copies, taken = 1, min(count, left)
            if taken < count:
                heapq.heappush(groups, (held, first + taken, count - taken))
            else:
                # As many at once as leave the group no fuller than the next one.
                level = groups[0][0] if groups else size
                copies = max(1, min((level - held) // length, left // count))
            placed.append((length, rank, first, held, copies))
            rank, left = rank + taken * copies, left - taken * copies
            heapq.heappush(groups, (held + copies * length, first, taken))
        if left:
            placed.append((length, rank, 0, stream, 0))
            stream += left * length
    gaps, at = [], 0
    for held, first, count in sorted(groups):
        if held < size:
            gaps.append((at, size - held, first, held))
            at += (size - held) * count
    rest = total - whole * size
    for bit in range(rest.bit_length() - 1, -1, -1):
        if rest >> bit & 1:
            gaps.append((at, 1 << bit, whole, 0))
            at, whole = at + (1 << bit), whole + 1
    return PackPlan(np.array(placed, np.int64).reshape(-1, 5), np.array(gaps, np.int64).reshape(-1, 4))


@lru_cache(maxsize=1)
def word_encoder(model: bytes) -> WordIds:
    """Ids of words under a byte-level tokenizer that lower-cases words and never joins
    letters with other characters, contractions aside. Latin letters go straight to the
    merges; everything else, special tokens included, takes the library's whole way. A
    process keeps the words it knows for its later tasks."""
    tokenizer = library_tokenizer(model)
    merges, characters = tokenizer.model, dict(enumerate(byte_characters()))

    def encode(word: str) -> Iterable[int]:
        lowered = word.lower()
        if lowered.isalpha() and max(lowered) < "ɐ":
            spelt = lowered.encode().decode("latin-1").translate(characters)
            return [token.id for token in merges.tokenize(spelt)]
        if word and max(word) < "ɐ" and "'" not in word and "<|" not in word:
            parts = _LETTERS_OR_OTHERS.findall(word)
            if len(parts) > 1:
                return memoryview(words.join(parts)).cast("I")
        return tokenizer.encode(word, add_special_tokens=False).ids

    words = WordIds(encode)
    return words


def encoded_pieces(rows: DataFrame, model: bytes, end_id: int, size: int) -> DataFrame:
    """The tokens of ``rows`` (id, text), one row per piece of at most ``size``: ``start``,
    ``length``, ``ids_crc32``, ``doc_tokens``, the ids of pieces shorter than ``size``, and
    the piece's rank among equally long ones of the same task."""
    new = "start long, length long, ids_crc32 long, doc_tokens long, ids binary, task_rank long"
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(new)])
    types = [arrow_type(f.dataType) for f in schema[1:]]
    end = end_id.to_bytes(_BYTES_PER_ID, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ranks = word_encoder(model), defaultdict(int)
        for batch in batches:
            for part in slices(batch, "text"):
                owners, pieces = [], []
                for row, text in enumerate(texts_of(part, "text")):
                    ids = words.join(text.split(" ")) + end
                    n = len(ids) // _BYTES_PER_ID
                    for start in range(0, n, size):
                        own = ids[start * _BYTES_PER_ID : (start + size) * _BYTES_PER_ID]
                        length = len(own) // _BYTES_PER_ID
                        owners.append(row)
                        pieces.append((start, length, zlib.crc32(own), n, own if length < size else None, ranks[length]))
                        ranks[length] += 1
                new = [pa.array(column, kind) for column, kind in zip(zip(*pieces), types)]
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owners)), *new], names=schema.names)

    return rows.select("id", "text").mapInArrow(run, schema).withColumn("task", F.spark_partition_id())


def pack_documents(
    docs: DataFrame, model: bytes, end_id: int, size: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack the tokens of every document, each closed by ``end_id``, into sequences of
    ``size`` tokens; at most ``size.bit_length()`` last ones are shorter, each a power of two.

    One row per piece: ``id_col``, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A null or
    empty text is just its end token. Rows with equal or null ids are packed each by itself;
    other columns are ignored. No documents give no pieces.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = written(encoded_pieces(rows, model, end_id, size), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = written(counts, "piece-lengths")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first_ranks = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_packs(histogram, size)
    shared = spark.sparkContext.broadcast(plan)
    cut_lengths = np.unique(plan.placed[plan.placed[:, 4] == 0, 0]).tolist()

    new = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    schema = T.StructType([T.StructField(id_col, rows.schema["id"].dataType), *T.StructType.fromDDL(new)])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, at, nth in _with_plan(batches, shared.value):
            length, _, sequence, offset, copies = shared.value.placed[at].T
            whole = copies > 0
            copies = np.maximum(copies, 1)
            new = [sequence + nth // copies, offset + nth % copies * length]
            columns = [batch.column(c) for c in ("id", "start", "length", "ids_crc32", "doc_tokens")]
            out = pa.RecordBatch.from_arrays([*columns, *map(pa.array, new)], names=schema.names)
            yield out.filter(pa.array(whole))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gaps = shared.value.gaps
        for batch, at, nth in _with_plan(batches, shared.value):
            length, _, _, offset, copies = shared.value.placed[at].T
            out = []
            for row, place in zip(batch.filter(pa.array(copies == 0)).to_pylist(), (offset + nth * length)[copies == 0].tolist()):
                done = 0
                while done < row["length"]:
                    start, room, sequence, held = gaps[np.searchsorted(gaps[:, 0], place + done, side="right") - 1].tolist()
                    sequence, used = sequence + (place + done - start) // room, (place + done - start) % room
                    n = min(row["length"] - done, room - used)
                    ids = row["ids"][done * _BYTES_PER_ID : (done + n) * _BYTES_PER_ID]
                    out.append((row["id"], row["start"] + done, n, zlib.crc32(ids), row["doc_tokens"], sequence, held + used))
                    done += n
            columns = zip(*out) if out else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, arrow_type(f.dataType)) for c, f in zip(columns, schema)], names=schema.names)

    def ranked(df: DataFrame) -> DataFrame:
        joined = df.join(first_ranks, ["length", "task"])
        return joined.withColumn("rank", F.col("first_rank") + F.col("task_rank")).drop("task", "first_rank", "task_rank")

    return ranked(pieces.drop("ids")).mapInArrow(placed, schema).unionByName(
        ranked(pieces.where(F.col("length").isin(cut_lengths))).mapInArrow(cut, schema)
    )


def _with_plan(batches: Iterator[pa.RecordBatch], plan: PackPlan) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch with the plan's row for each of its pieces, and the piece's number there."""
    order = np.lexsort((plan.placed[:, 1], plan.placed[:, 0]))
    keys = plan.placed[order, 0] * _MOST_RANKS + plan.placed[order, 1]
    for batch in batches:
        rank = batch.column("rank").to_numpy()
        own = batch.column("length").to_numpy() * _MOST_RANKS + rank
        at = order[np.searchsorted(keys, own, side="right") - 1]
        yield batch, at, rank - plan.placed[at, 1]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 4,096 tokens, in the 49,000-piece vocabulary
    of the folder TOKENIZER_DIR; token 2 closes a document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(docs, read_model(WORD_MODEL), end_id=2)
