"""Positions and ranks without a single-task window over the whole input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.sources.storage import checkpointed


def ordered_position(df: DataFrame, order: list[Column], out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in the total order ``order``.

    Rows are range-partitioned and sorted by ``order``; each partition's row count
    gives its offset, and rows are numbered within their partition. The
    partitioned rows are checkpointed first so the counts and the numbering see
    the same partitions.
    """
    n_parts = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    parted = checkpointed(df.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id()))
    counts = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_pid").orderBy(*order)
    return (
        parted.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_off") + F.row_number().over(local)).cast("long"))
        .drop("_pid", "_off")
    )


def top_with_ties(df: DataFrame, value: str, k: int, out: str = "rank") -> DataFrame:
    """Rows whose ``rank`` (1 + the number of rows with a larger ``value``) is at most k.

    The k-th largest value comes from a distributed top-k; only rows at or above
    it are ranked. Null values never rank.
    """
    if k <= 0:
        return df.withColumn(out, F.lit(None).cast("long")).limit(0)
    top = df.where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).first()[0]
    if top is None:
        return df.withColumn(out, F.lit(None).cast("long")).limit(0)
    head = df.where(F.col(value) >= F.lit(top))
    return head.withColumn(out, F.rank().over(Window.orderBy(F.col(value).desc())).cast("long"))
