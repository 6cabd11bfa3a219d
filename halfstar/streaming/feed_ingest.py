"""Append the live feed to the rating log, once per message.

A streaming aggregation keyed by ``msg_id`` keeps, in the state store, each
message's earliest delivery and the micro-batch time at which the message was
first seen. In update mode every batch emits the messages it touched; those
first seen in this very batch are new and are written, the rest are retries or
repeats and are dropped. Rows arrive in arrival order, so a message's earliest
delivery is in the first batch that contains it.

Each batch writes its own folder ``batch=<id>`` (overwritten when a batch is
replayed after a failure), split by ``status`` into accepted messages (with a
rating and a parseable time) and quarantined ones. Together with the checkpoint
this appends every message exactly once. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.sources.feed import with_rated_at
from halfstar.sources.tables import RATING_FEED_SCHEMA
from halfstar.streaming.runner import run_available, stream_table

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
MESSAGE_FIELDS = ["received_at", "user_id", "item_id", "rating", "rated_at", "rated_at_text"]

INGEST_STRUCT = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
        T.StructField("rated_at_text", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def _write_new_messages(sink_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen")).select("msg_id", *[f"d.{c}" for c in MESSAGE_FIELDS])
        status = F.when(F.col("rating").isNotNull() & F.col("rated_at").isNotNull(), F.lit(ACCEPTED)).otherwise(
            F.lit(QUARANTINED)
        )
        (
            new.withColumn("status", status)
            .write.mode("overwrite")
            .partitionBy("status")
            .parquet(f"{sink_path}/batch={batch_id}")
        )

    return write


def ingest_feed_stream(spark: SparkSession, feed_path: str, sink_path: str, checkpoint_path: str) -> None:
    """Run the ingest over everything available in ``feed_path``."""
    feed = with_rated_at(stream_table(spark, feed_path, RATING_FEED_SCHEMA)).drop("rated_ts")
    # The batch's timestamp: the same for every row of a micro-batch, and the same
    # again when a batch is replayed from the checkpoint.
    feed = feed.withColumn("_seen", F.current_timestamp())
    per_message = feed.groupBy("msg_id").agg(
        F.min(F.struct(*MESSAGE_FIELDS)).alias("d"),
        F.min("_seen").alias("first_seen"),
        F.max("_seen").alias("last_seen"),
    )
    query = (
        per_message.writeStream.outputMode("update")
        .foreachBatch(_write_new_messages(sink_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def accepted_rows(spark: SparkSession, sink_path: str) -> DataFrame:
    return (
        spark.read.schema(INGEST_STRUCT)
        .parquet(sink_path)
        .where(F.col("status") == ACCEPTED)
        .select("msg_id", "received_at", "user_id", "item_id", "rating", "rated_at")
    )


def quarantined_rows(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.schema(INGEST_STRUCT).parquet(sink_path).where(F.col("status") == QUARANTINED).drop("status")
