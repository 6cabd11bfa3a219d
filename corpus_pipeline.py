"""From raw documents to training data: drop toxic documents, lines that repeat earlier
ones, near duplicates and documents that leak benchmark passages, then encode the rest.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the one before
kept. Its result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import decontamination, line_dedup, near_duplicates, toxicity, unigram
from halfstar.sources.storage import written
from halfstar.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier doesn't take for toxic in their language. A fixed
    quarter of the labels is left for measuring it."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~toxicity.held_out())
    model = toxicity.fit(docs, labels)
    return toxicity.score_documents(docs, model).where(~toxicity.is_toxic(model)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier line. One that has nothing
    of its own stays as an empty text."""
    kept = line_dedup.remove_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontamination.find_passages(docs, benchmark).where(F.size("passages") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids, checked by decoding them again."""
    return unigram.encode_documents(docs.select("doc_id", "text"), unigram.default_pieces()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
