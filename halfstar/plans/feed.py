"""Batch views of the live feed: time parsing, delivery health, lateness and
which messages the model can score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources import tables
from halfstar.sources.feed import first_deliveries, lateness_band, utc_day, with_rated_at
from halfstar.functions.text import parse_utc_text


def parse_feed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery with its client rating time parsed as a UTC instant."""
    feed = tables.rating_feed(spark, data_dir)
    return feed.select("msg_id", "received_at", "rated_at_text", parse_utc_text("rated_at_text").alias("rated_at"))


def delivery_stats(feed: DataFrame) -> DataFrame:
    """Per UTC day of arrival: deliveries, messages first seen, and repeated deliveries."""
    day = utc_day("received_at")
    deliveries = feed.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n_deliveries"))
    firsts = feed.groupBy("msg_id").agg(F.min("received_at").alias("first"))
    new = firsts.groupBy(utc_day("first").alias("day")).agg(F.count(F.lit(1)).alias("n_new_messages"))
    # Every delivery that is not its message's first one is a repeat.
    return deliveries.join(new, "day", "left").select(
        "day",
        "n_deliveries",
        F.coalesce("n_new_messages", F.lit(0)).alias("n_new_messages"),
        (F.col("n_deliveries") - F.coalesce("n_new_messages", F.lit(0))).alias("n_repeats"),
    )


def feed_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily deliveries, new messages and repeats of the live feed."""
    return delivery_stats(tables.rating_feed(spark, data_dir))


def late_feed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per band of lateness between rating time and first arrival."""
    first = with_rated_at(first_deliveries(tables.rating_feed(spark, data_dir)))
    return first.groupBy(lateness_band(F.col("received_at"), F.col("rated_ts")).alias("band")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )


def scorable(first: DataFrame, ratings: DataFrame) -> DataFrame:
    """First deliveries whose user and movie both occur in the rating log."""
    users = ratings.select("user_id").distinct()
    items = ratings.select("item_id").distinct()
    return first.join(users, "user_id", "left_semi").join(items, "item_id", "left_semi").select(
        "msg_id", "user_id", "item_id"
    )


def scorable_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages whose user and movie the rating log already knows."""
    return scorable(first_deliveries(tables.rating_feed(spark, data_dir)), tables.ratings(spark, data_dir))
