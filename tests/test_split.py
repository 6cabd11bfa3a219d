"""Laws of the stratified holdout and the coverage splits."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from halfstar.operators import split
from halfstar.operators.split import hash_start, holdout_flags
from halfstar.operators.catalog import enrich
from halfstar.plans.context import Analysis, split_inner, split_outer

RATINGS = "user_id bigint, item_id bigint, rating double, rated_at bigint"


def rows_of(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_exact_quota_per_stratum(spark):
    rows = [(u, i, float(1 + (u * i) % 9) / 2, 1000 * u + i) for u in range(40) for i in range(25)]
    flagged = holdout_flags(spark.createDataFrame(rows, RATINGS), 0.1, 7)
    for r in flagged.groupBy("stratum").agg(F.count("*").alias("n"), F.count_if("held").alias("h")).collect():
        assert r["h"] == math.ceil(r["n"] * 0.1)


def test_same_split_whatever_the_partitioning(spark):
    rows = [(u, i, float(1 + (u + i) % 10) / 2, None if (u + i) % 13 == 0 else 900 + u * i) for u in range(30) for i in range(20)]
    df = spark.createDataFrame(rows, RATINGS)
    cols = ["user_id", "item_id", "rating", "rated_at", "held"]
    one = rows_of(holdout_flags(df.coalesce(1), 0.1, 1), cols)
    many = rows_of(holdout_flags(df.repartition(7).orderBy(F.rand(3)), 0.1, 1), cols)
    assert one == many


def test_all_equal_ratings_make_one_stratum(spark):
    rows = [(u, 1, 3.0, u) for u in range(50)]
    flagged = holdout_flags(spark.createDataFrame(rows, RATINGS), 0.1, 1)
    assert {r["stratum"] for r in flagged.collect()} == {0}
    assert flagged.where("held").count() == 5


def test_copies_straddling_the_quota(spark):
    """Forty identical rows (made up for the test) in one stratum: exactly four are held."""
    rows = [(7, 7, 4.0, 123)] * 40
    flagged = holdout_flags(spark.createDataFrame(rows, RATINGS), 0.1, 1)
    assert flagged.count() == 40 and flagged.where("held").count() == 4


def test_stored_starts_of_hashes_give_the_same_holdout(spark, monkeypatch):
    """Made-up ratings, with many copies and few hashes, so that starts alone don't decide."""
    monkeypatch.setattr(split, "BOUNDARY_ROWS", 3)
    rows = [(u % 9, i % 4, float(1 + (u + i) % 10) / 2, None if u % 3 else i % 2) for u in range(40) for i in range(20)]
    rows += [(u, i, float(1 + u % 10) / 2, u * i) for u in range(30) for i in range(10)]
    df = spark.createDataFrame(rows, RATINGS)
    stored = df.withColumn("_start", hash_start(5))
    assert stored.schema["_start"].dataType.simpleString() == "int"
    flagged = holdout_flags(stored, 0.2, 5)
    assert flagged.columns == [*df.columns, "stratum", "held"]
    assert rows_of(flagged, flagged.columns) == rows_of(holdout_flags(df, 0.2, 5), flagged.columns)


def test_outer_split_keeps_every_row_and_covers_validation(spark):
    rows = [(u, i, float(1 + (u * 3 + i) % 10) / 2, 5000 + u * 31 + i) for u in range(25) for i in range(12) if (u + i) % 3]
    rows += [(100, 50, 4.0, 1), (101, 51, 2.0, 2), (101, 51, 2.0, 2)]
    rows = [r + ("T", "G") for r in rows]
    joined = spark.createDataFrame(rows, RATINGS + ", title string, genres string")
    out = split_outer(joined).cache()
    assert rows_of(out.drop("split"), joined.columns) == rows_of(joined, joined.columns)
    dev = out.where("split = 'development'")
    val = out.where("split = 'validation'")
    assert val.join(dev.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(dev.select("item_id").distinct(), "item_id", "left_anti").count() == 0
    # Rows whose user or movie occurs only once are never lost: they go to development.
    assert dev.where("user_id = 100").count() == 1


def test_inner_split_drops_uncovered_test_rows(spark):
    rows = [(u, i, float(1 + (u + 2 * i) % 10) / 2, 100 + u * 17 + i, "T", "G") for u in range(20) for i in range(10)]
    rows.append((999, 1, 3.0, 1, "T", "G"))
    dev = spark.createDataFrame(rows, RATINGS + ", title string, genres string")
    out = split_inner(dev).cache()
    train = out.where("split = 'train'")
    test = out.where("split = 'test'")
    assert test.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert test.join(train.select("item_id").distinct(), "item_id", "left_anti").count() == 0
    assert out.count() <= dev.count()


def test_written_splits_hold_numbers_and_get_their_texts_back(spark):
    """A made-up catalog in which one movie has two entries, one repeated entry and one
    without texts; some ratings name an unknown movie or none."""
    rows = [(u, i or None, float(1 + (u + i) % 10) / 2, 100 + u * 17 + i) for u in range(30) for i in range(7)]
    ratings = spark.createDataFrame(rows, RATINGS)
    titles = [(1, "A (1999)", "X"), (1, "B (2001)", None), (2, "C", "Y"), (2, "C", "Y"), (3, None, None), (4, "D (1980)", "X")]
    movies = spark.createDataFrame(titles, "item_id bigint, title string, genres string")
    a = Analysis(spark, ratings=ratings, movies=movies)
    joined = enrich(ratings, movies)
    assert rows_of(a.outer, joined.columns) == rows_of(joined, joined.columns)
    assert rows_of(a.development_ratings, ["user_id", "item_id"]) == rows_of(a.development, ["user_id", "item_id"])
    for table in (a.outer_ratings, a.inner_ratings):
        assert table.columns == ["user_id", "item_id", "rating", "rated_at", "entry", "split"]
    assert {r.entry for r in a.outer_ratings.where("item_id > 1").select("entry").distinct().collect()} == {0, None}
    again = Analysis(spark, outer=a.outer)  # as from a saved snapshot
    assert rows_of(again.development, joined.columns) == rows_of(a.development, joined.columns)
    for rows_read, table in ((again.outer_ratings, "/split-"), (a.development_plan, "/hashed-ratings-")):
        assert any(table in f for f in rows_read.inputFiles())  # numbers, written once
    assert rows_of(a.development_plan, joined.columns) == rows_of(a.development, joined.columns)
    years = {(r.title, r.release_year) for r in a.train.unionByName(a.test).select("title", "release_year").collect()}
    assert years == {("A (1999)", 1999), ("B (2001)", 2001), ("C", None), ("D (1980)", 1980), (None, None)}


def test_splits_are_read_from_the_hashed_ratings(spark):
    """Development and train are flagged as they are read: neither is written a second time."""
    rows = [(u, i, float(1 + (u * i) % 10) / 2, 100 + u * 17 + i) for u in range(60) for i in range(12)]
    ratings = spark.createDataFrame(rows + rows[:50], RATINGS)
    movies = spark.createDataFrame([(i, f"M{i} (1999)", "X") for i in range(10)], "item_id bigint, title string, genres string")
    a = Analysis(spark, ratings=ratings, movies=movies)
    train = a.train_ratings
    assert not any("/split-" in f for f in [*train.inputFiles(), *a.outer_ratings.inputFiles()])
    whole = split_outer(enrich(ratings, movies))
    assert rows_of(a.outer_ratings, ["user_id", "item_id", "rated_at", "split"]) == rows_of(whole, ["user_id", "item_id", "rated_at", "split"])
    expected = split_inner(whole.where("split = 'development'")).where("split = 'train'")
    assert rows_of(train, ratings.columns) == rows_of(expected, ratings.columns)
    assert rows_of(a.inner.where("split = 'train'"), ratings.columns) == rows_of(train, ratings.columns)
