"""The live rating feed: messages as delivered, with retries and repeats.

Each ``msg_id`` counts once, by its earliest delivery. The client's rating time
is text in one of a few accepted forms, read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.text import parse_utc_text

FEED_FIELDS = ["received_at", "user_id", "item_id", "rating", "rated_at_text"]


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per msg_id: its earliest delivery (exact copies are interchangeable)."""
    first = F.min(F.struct(*FEED_FIELDS))
    return feed.groupBy("msg_id").agg(first.alias("_f")).select("msg_id", *[F.col(f"_f.{c}").alias(c) for c in FEED_FIELDS])


def with_rated_at(feed: DataFrame) -> DataFrame:
    """Add ``rated_ts`` (the parsed UTC instant) and ``rated_at`` (epoch seconds)."""
    ts = parse_utc_text("rated_at_text")
    return feed.withColumn("rated_ts", ts).withColumn("rated_at", F.unix_seconds(F.col("rated_ts")))


def accepted(first: DataFrame) -> Column:
    """A first delivery is accepted when it has a rating and a parseable time."""
    return F.col("rating").isNotNull() & F.col("rated_ts").isNotNull()


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_seconds(col)
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / F.lit(86400)).cast("int"))


# Lateness bands between the rating time and the arrival time, in seconds.
LATENESS_BANDS = (
    (0, "ahead"),
    (120, "0-2m"),
    (3600, "2m-1h"),
    (86400, "1h-1d"),
    (2592000, "1d-30d"),
)
LATEST_BAND = "30d+"
UNPARSED_BAND = "unparsed"


def lateness_band(received: Column, rated: Column) -> Column:
    seconds = (F.unix_micros(received) - F.unix_micros(rated)) / F.lit(1_000_000)
    band = F.when(rated.isNull(), F.lit(UNPARSED_BAND))
    for limit, label in LATENESS_BANDS:
        band = band.when(seconds < F.lit(limit), F.lit(label))
    return band.otherwise(F.lit(LATEST_BAND))
