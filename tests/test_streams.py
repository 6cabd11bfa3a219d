"""Streaming jobs: results equal the batch aggregation, and a rerun from the saved
progress counts nothing twice."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from halfstar.plans import streams
from halfstar.sources import tables
from halfstar.sources.versions import newest_batch
from halfstar.streaming.aggregates import item_stats_stream
from halfstar.streaming.feed_ingest import accepted_rows, ingest_feed_stream
from halfstar.plans.reference_sql import INGEST_RATING_FEED
from tests.compare import assert_same_rows


def test_item_stats_equal_batch_and_survive_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = tables.table_path(small_dir, "ratings")
    item_stats_stream(spark, path, f"{work}/out", f"{work}/ck")
    first = newest_batch(spark, f"{work}/out").collect()
    item_stats_stream(spark, path, f"{work}/out", f"{work}/ck")
    again = newest_batch(spark, f"{work}/out").collect()
    batch = tables.ratings(spark, small_dir).groupBy("item_id").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("sum_rating"), F.avg("rating").alias("mean_rating")
    )
    assert_same_rows([tuple(r) for r in first], [tuple(r) for r in batch.collect()])
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in first])


def test_feed_ingest_once_per_message_across_restarts(spark, small_dir):
    import duckdb

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = tables.table_path(small_dir, "rating_feed")
    ingest_feed_stream(spark, path, f"{work}/sink", f"{work}/ck")
    ingest_feed_stream(spark, path, f"{work}/sink", f"{work}/ck")
    got = accepted_rows(spark, f"{work}/sink")
    assert got.count() == got.select("msg_id").distinct().count()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW rating_feed AS SELECT * FROM read_parquet('{path}')")
    assert_same_rows([tuple(r) for r in got.collect()], con.execute(INGEST_RATING_FEED).fetchall())


def _feed_file(spark, folder, name, rows):
    import datetime as dt

    schema = "msg_id bigint, received_at timestamp, user_id bigint, item_id bigint, rating double, rated_at_text string"
    data = [(m, dt.datetime(2015, 7, d, 12, 0, 0), 1, 2, r, t) for m, d, r, t in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_watermark_drops_messages_later_than_a_day(spark):
    """Four arrival-ordered files of made-up messages. The last one brings a
    message rated on 1 July after ratings of 3 July were seen: it is more than a
    day late and is dropped. (With a deduplication before the aggregation, a
    batch filters late rows by the watermark of the batch before it.)"""
    import glob
    import os
    import shutil

    from halfstar.streaming.aggregates import watermarked_feed_stream

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging = f"{work}/staging"
    _feed_file(spark, staging, "a", [(1, 1, 4.0, "2015-07-01 10:00:00"), (2, 1, 2.0, "2015-07-01 10:30:00")])
    _feed_file(spark, staging, "b", [(3, 3, 5.0, "2015-07-03 09:00:00"), (3, 3, 5.0, "2015-07-03 09:00:00")])
    _feed_file(spark, staging, "c", [(5, 4, 3.0, "2015-07-03 20:00:00")])
    _feed_file(spark, staging, "d", [(4, 4, 1.0, "2015-07-01 11:00:00")])
    feed = f"{work}/feed"
    os.makedirs(feed)
    for i, name in enumerate("abcd"):
        source = glob.glob(f"{staging}/{name}/*.parquet")[0]
        target = f"{feed}/part-{i}.parquet"
        shutil.copy(source, target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    watermarked_feed_stream(spark, feed, f"{work}/out", f"{work}/ck", files_per_batch=1)
    got = {(r["window_start"].day, r["window_start"].hour): (r["n_messages"], r["mean_rating"])
           for r in spark.read.parquet(f"{work}/out").collect()}
    # 1 July 10:00 holds messages 1 and 2 and is closed; message 4 never counts.
    # The hours of 3 July are still open when the stream stops.
    assert got == {(1, 10): (2, 3.0)}


def test_quarantined_and_accepted_messages_add_up(spark, small_dir):
    quarantined = streams.feed_ingest_quarantine(spark, small_dir)
    assert {r.reason for r in quarantined.collect()} <= {"no_rating", "unparseable_time"}
    n = quarantined.agg({"n_messages": "sum"}).first()[0] + streams.ingest_rating_feed(spark, small_dir).count()
    assert n == tables.rating_feed(spark, small_dir).select("msg_id").distinct().count()
