"""Streaming jobs over the rating log and the live feed. Each keeps its
checkpoint and output under the job's work folder, so a rerun resumes from the
saved progress instead of starting over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources import tables
from halfstar.sources.storage import workspace
from halfstar.sources.versions import complete_versions, newest_batch
from halfstar.streaming.aggregates import hourly_feed_stream, item_stats_stream, watermarked_feed_stream
from halfstar.streaming.feed_ingest import accepted_rows, ingest_feed_stream, quarantined_rows
from halfstar.streaming.scoring import monitor_stream, scoring_stream


def _paths(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    root = workspace(spark, data_dir, job)
    return f"{root}/output", f"{root}/checkpoint"


def ingested_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed ingest up to the end of the feed and return the accepted messages."""
    sink, checkpoint = _paths(spark, data_dir, "feed_ingest")
    ingest_feed_stream(spark, tables.table_path(data_dir, "rating_feed"), sink, checkpoint)
    return accepted_rows(spark, sink)


def ingest_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the live feed to the log, one row per message, quarantining unusable ones."""
    return ingested_feed(spark, data_dir)


def feed_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages the feed ingest quarantined, per UTC day of arrival and reason: a
    missing rating, or else a rating time that can't be read."""
    ingested_feed(spark, data_dir)
    sink, _ = _paths(spark, data_dir, "feed_ingest")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    reason = F.when(F.col("rating").isNull(), "no_rating").otherwise("unparseable_time")
    rows = quarantined_rows(spark, sink).select(day.alias("day"), reason.alias("reason"))
    return rows.groupBy("day", "reason").agg(F.count("*").alias("n_messages"))


def stream_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie count, sum and mean kept by a stream over the rating log."""
    result, checkpoint = _paths(spark, data_dir, "item_stats")
    item_stats_stream(spark, tables.table_path(data_dir, "ratings"), result, checkpoint)
    return newest_batch(spark, result)


def stream_feed_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly activity of accepted feed messages by rating time, late ones included."""
    ingested_feed(spark, data_dir)
    sink, _ = _paths(spark, data_dir, "feed_ingest")
    result, checkpoint = _paths(spark, data_dir, "feed_hourly")
    hourly_feed_stream(spark, sink, result, checkpoint)
    return newest_batch(spark, result)


def stream_feed_watermarked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly feed counts with a one-day lateness allowance and bounded state."""
    sink, checkpoint = _paths(spark, data_dir, "feed_watermarked")
    watermarked_feed_stream(spark, tables.table_path(data_dir, "rating_feed"), sink, checkpoint)
    return spark.read.parquet(sink)


def final_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved final model, fitting and saving it first when none exists."""
    from halfstar.plans.modeling import fit_final_model, load_model_rows

    path = workspace(spark, data_dir, "final_model")
    if not complete_versions(spark, path):
        fit_final_model(spark, data_dir)
    return load_model_rows(spark, path)


def scored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    ingested_feed(spark, data_dir)
    ingest_sink, _ = _paths(spark, data_dir, "feed_ingest")
    sink, checkpoint = _paths(spark, data_dir, "feed_scoring")
    model = final_model_rows(spark, data_dir)
    scoring_stream(spark, ingest_sink, tables.movies(spark, data_dir), model, sink, checkpoint)
    return spark.read.parquet(sink)


def stream_feed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted feed message scored by the saved final model as it arrives."""
    return scored_feed(spark, data_dir).select("msg_id", "user_id", "item_id", "rating", "prediction")


def stream_rmse_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily RMSE of the live model's clamped predictions on the feed."""
    scored_feed(spark, data_dir)
    scored_sink, _ = _paths(spark, data_dir, "feed_scoring")
    result, checkpoint = _paths(spark, data_dir, "rmse_monitor")
    monitor_stream(spark, scored_sink, result, checkpoint)
    return newest_batch(spark, result)
