"""Token counts of documents without encoding any document.

A byte-pair tokenizer that marks white space never merges across the start of a
white-space run, so a text's token count is the sum over its pre-tokens. Pieces are
counted once per distinct pre-token of the corpus and joined to each document's
pre-token frequencies; token ids are never materialised.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.llm.batches import arrow_type, slices, texts_of
from halfstar.llm.vocabulary import PIECE_MODEL, read_model
from halfstar.sources.storage import written
from halfstar.sources.tables import table_path

#: A pre-token is frequent when it makes up at least this share of all occurrences, so
#: at most a million can be, whatever the corpus size. Only these are broadcast.
FREQUENT_SHARE = 1e-6
#: Distinct pre-tokens a task counts before it hands its partial counts on.
FLUSH_AT = 400_000

_MARK = "▁"  # the tokenizer's white-space marker, which it reads as a space
_BOUNDARY = re.compile("(?<=[^ ]) ")


def pre_tokens(text: str) -> list[str]:
    """Split before every run of spaces, dropping the run's first space.

    The tokenizer puts one space before a text, so each item encodes alone to the
    same pieces as in place. An empty text has no pre-tokens; an empty item is a
    single closing space.
    """
    if not text:
        return []
    if _MARK in text:
        text = text.replace(_MARK, " ")
    if text[0] == " " or "  " in text:
        return _BOUNDARY.split(text)
    return text.split(" ")


def _piece_counter(model: bytes):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def count(tokens: list[str]) -> list[int]:
        ids = processor.encode(tokens, num_threads=1)
        return [len(x) if t else 1 for t, x in zip(tokens, ids)]

    return count


def piece_table(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Every distinct pre-token with its frequency in the corpus and its piece count."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                names=["pre_token", "occurrences"],
            )
            found.clear()
            return out

        for batch in batches:
            for part in slices(batch, text_col):
                for text in texts_of(part, text_col):
                    found.update(pre_tokens(text))
                if len(found) >= FLUSH_AT:
                    yield flush()
        yield flush()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _piece_counter(model)
        for batch in batches:
            n = pa.array(count(batch.column("pre_token").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, n], names=[*batch.schema.names, "n_pieces"])

    counted = (
        docs.select(text_col)
        .mapInArrow(frequencies, "pre_token string, occurrences long")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return counted.mapInArrow(pieces, "pre_token string, occurrences long, n_pieces long")


def count_tokens(
    docs: DataFrame,
    model: bytes,
    limit: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token count of every row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens).

    ``model`` holds a tokenizer file whose pieces never span a space after other
    characters. Each input row gives one output row, also where ids repeat or are null;
    a null text counts as empty. Other columns are ignored.

    Frequent pre-tokens (a bounded number) are summed in place from a broadcast; the
    others are joined by pre-token, where by definition none is hot.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = written(piece_table(rows, model), "piece-counts")
    total = pieces.agg(F.sum("occurrences")).first()[0] or 0
    frequent = pieces.where(F.col("occurrences") >= total * FREQUENT_SHARE)
    known = spark.sparkContext.broadcast(
        {r.pre_token: r.n_pieces for r in frequent.select("pre_token", "n_pieces").collect()}
    )

    id_type = rows.schema["id"].dataType
    schema = T.StructType(
        [
            T.StructField("row_key", T.LongType()),
            T.StructField("pre_token", T.StringType()),
            T.StructField("times", T.LongType()),
            T.StructField("id", id_type),
            T.StructField("n_bytes", T.LongType()),
        ]
    )

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per row: its other pre-tokens with their frequencies, and one closing record
        that stands for the pieces of its frequent ones."""
        in_place = known.value
        for batch in batches:
            for part in slices(batch, "text"):
                keys, tokens, times, row_at, sizes = [], [], [], [], []
                for key, text in zip(part.column("row_key").to_pylist(), texts_of(part, "text")):
                    summed = 0
                    before = len(tokens)
                    for token, n in Counter(pre_tokens(text)).items():
                        n_pieces = in_place.get(token)
                        if n_pieces is None:
                            tokens.append(token)
                            times.append(n)
                        else:
                            summed += n * n_pieces
                    # No pre-token has a space after another character, so this one is new.
                    tokens.append(f"{key} +")
                    times.append(summed)
                    keys += [key] * (len(tokens) - before)
                    row_at.append(len(tokens) - 1)
                    sizes.append(len(text.encode()))
                ids, n_bytes = [None] * len(tokens), [None] * len(tokens)
                for at, one, size in zip(row_at, part.column("id").to_pylist(), sizes):
                    ids[at], n_bytes[at] = one, size
                columns = [keys, tokens, times, ids, n_bytes]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, arrow_type(f.dataType)) for c, f in zip(columns, schema)],
                    names=schema.names,
                )

    return (
        rows.withColumn("row_key", F.monotonically_increasing_id())
        .mapInArrow(profile, schema)
        .join(pieces.select("pre_token", "n_pieces"), "pre_token", "left")
        .groupBy("row_key")
        .agg(
            F.max("id").alias(id_col),
            F.max("n_bytes").alias("n_bytes"),
            F.sum(F.col("times") * F.coalesce("n_pieces", F.lit(1))).alias("n_tokens"),
        )
        .drop("row_key")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents exceed a 4,096-token context: the size and token count of every
    document under the 32,000-piece tokenizer in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return count_tokens(docs, read_model(PIECE_MODEL), limit=4096)
