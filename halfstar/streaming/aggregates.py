"""Running aggregates maintained by streams: per-movie stats over the rating log,
and hourly feed activity with and without a lateness bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.feed import with_rated_at
from halfstar.sources.tables import RATING_FEED_SCHEMA, RATINGS_SCHEMA
from halfstar.streaming.runner import run_available, stream_table


def batch_folder(path: str, batch_id: int) -> str:
    """Folder of one micro-batch's full result. Only a replay of the same batch
    writes it again, replacing what that batch's earlier attempt left."""
    return f"{path}/batch={batch_id}"


def _write_each_batch(path: str):
    """A batch writer keeping each micro-batch's complete result in its own folder;
    readers take the newest batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write


def item_stats_stream(spark: SparkSession, ratings_path: str, result_path: str, checkpoint_path: str) -> None:
    """Keep per-movie count, sum and mean of the streamed rating log. No row is
    dropped as late: the aggregate state holds one entry per movie."""
    ratings = stream_table(spark, ratings_path, RATINGS_SCHEMA)
    stats = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("sum_rating"),
        F.avg("rating").alias("mean_rating"),
    )
    query = (
        stats.writeStream.outputMode("complete")
        .foreachBatch(_write_each_batch(result_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def hourly_feed_stream(spark: SparkSession, ingest_sink: str, result_path: str, checkpoint_path: str) -> None:
    """Hourly activity by rating time over accepted, deduplicated messages.

    State holds (hour, movie) counts and sums, which makes the distinct-movie
    count exact; each batch folds them into one row per hour. Messages count
    however late they arrive.
    """
    from halfstar.streaming.feed_ingest import ACCEPTED, INGEST_STRUCT

    accepted = (
        stream_table(spark, ingest_sink, INGEST_STRUCT)
        .where(F.col("status") == ACCEPTED)
        .withColumn("rated_ts", F.timestamp_seconds("rated_at"))
    )
    per_item = accepted.groupBy(F.window("rated_ts", "1 hour").alias("w"), "item_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s")
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy(F.col("w.start").alias("window_start")).agg(
            F.sum("c").alias("n_messages"),
            F.count(F.lit(1)).alias("n_items"),
            (F.sum("s") / F.sum("c")).alias("mean_rating"),
        )
        hours.write.mode("overwrite").parquet(batch_folder(result_path, batch_id))

    query = (
        per_item.writeStream.outputMode("complete")
        .foreachBatch(fold)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


LATENESS_ALLOWANCE = "1 day"


def watermarked_feed_stream(
    spark: SparkSession, feed_path: str, sink_path: str, checkpoint_path: str, files_per_batch: int | None = None
) -> None:
    """Hourly counts by rating time with bounded state.

    The watermark trails the newest rating time by one day: a message whose
    rating time is older than that when it arrives is dropped, and an hour's
    row is emitted (appended) once the watermark passes its end, after which
    its state is freed. Retries of a message within the allowance count once.
    """
    feed = with_rated_at(stream_table(spark, feed_path, RATING_FEED_SCHEMA, files_per_batch))
    usable = feed.where(F.col("rating").isNotNull() & F.col("rated_ts").isNotNull())
    counts = (
        usable.withWatermark("rated_ts", LATENESS_ALLOWANCE)
        .dropDuplicatesWithinWatermark(["msg_id"])
        .groupBy(F.window("rated_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_messages"), F.avg("rating").alias("mean_rating"))
        .select(F.col("w.start").alias("window_start"), "n_messages", "mean_rating")
    )
    query = (
        counts.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
