"""Analytics over the whole rating log: popularity, activity, volume over time,
genres and release years, data quality, and approximate summaries that avoid
exact counting where an estimate is enough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import utc_date
from halfstar.operators.catalog import enrich, genre_tokens, with_features
from halfstar.operators.quality import dedupe, latest_per_pair, quality_counts
from halfstar.sources import tables
from halfstar.sources.catalog_lines import parse_catalog_lines as parse_lines


def item_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: rows, distinct raters, mean rating and catalog title."""
    stats = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
    return stats.join(movies.select("item_id", "title"), "item_id", "left").select(
        "item_id", "title", "n_ratings", "n_users", "mean_rating"
    )


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume, raters and mean per movie over the whole log, with its title."""
    return item_popularity(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def volume_by_month(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month 'YYYY-MM' (null for a null time): ratings, raters,
    mean rating and the share of ratings that are not whole stars."""
    day = utc_date("rated_at")
    month = F.when(day.isNotNull(), F.format_string("%04d-%02d", F.year(day), F.month(day)))
    return ratings.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.avg(F.when(F.col("rating") != F.floor("rating"), 1.0).otherwise(0.0)).alias("half_star_share"),
    )


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters, mean and half-star share per calendar month of the log."""
    return volume_by_month(tables.ratings(spark, data_dir))


def release_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies, ratings and mean rating per release year over the joined log."""
    joined = with_features(enrich(tables.ratings(spark, data_dir), tables.movies(spark, data_dir)))
    return joined.groupBy("release_year").agg(
        F.count_distinct("item_id").alias("n_movies"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
    )


def genre_means(joined: DataFrame) -> DataFrame:
    """Ratings and mean rating per single genre name. Sums are taken per whole
    genre string first, so the explode runs on a table the size of the catalog."""
    combos = joined.groupBy("genres").agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    return (
        genre_tokens(combos, "genres", "genre")
        .groupBy("genre")
        .agg(F.sum("c").alias("n_ratings"), (F.sum("s") / F.sum("c")).alias("mean_rating"))
    )


def genre_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per genre name over the joined log."""
    return genre_means(enrich(tables.ratings(spark, data_dir), tables.movies(spark, data_dir)))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, distinct movies, mean rating, first and last rating time."""
    return tables.ratings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts: missing times, repeated rows and pairs, unknown movies, bad stars."""
    return quality_counts(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rating rows with the number of identical copies of each."""
    return dedupe(tables.ratings(spark, data_dir))


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current rating of each movie."""
    return latest_per_pair(tables.ratings(spark, data_dir))


def orphans(ratings: DataFrame, movies: DataFrame, edition: DataFrame) -> DataFrame:
    """Rated movies missing from the catalog, and whether the new edition has them."""
    known = movies.select("item_id").distinct()
    missing = ratings.join(known, "item_id", "left_anti").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users")
    )
    supplied = edition.where(F.col("item_id").isNotNull()).select("item_id").distinct().withColumn("in_edition", F.lit(True))
    return missing.join(supplied, "item_id", "left").select(
        "item_id", "n_ratings", "n_users", F.coalesce("in_edition", F.lit(False)).alias("in_edition")
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies missing from the catalog, flagged when the new edition supplies them."""
    return orphans(
        tables.ratings(spark, data_dir),
        tables.movies(spark, data_dir),
        parse_lines(tables.movie_lines(spark, data_dir)),
    )


# Size of the HyperLogLog sketches (log2 of the register count): 2^16 registers
# give a relative standard error of about 0.4%, so an estimate stays well
# within 2% of the exact count.
DISTINCT_LG_K = 16
# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users and movies of the log from HyperLogLog sketches.

    The sketches are compact binary buffers merged across tasks, so the pass
    costs about as much as a count, however many distinct values there are.
    """
    return tables.ratings(spark, data_dir).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", DISTINCT_LG_K)).cast("long").alias("n_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", DISTINCT_LG_K)).cast("long").alias("n_items"),
    )


def approx_rated_at_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of rating time from a mergeable quantile sketch."""
    q = F.percentile_approx("rated_at", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return tables.ratings(spark, data_dir).agg(q.alias("q")).select(
        F.col("q")[0].cast("long").alias("q1"),
        F.col("q")[1].cast("long").alias("median"),
        F.col("q")[2].cast("long").alias("q3"),
    )


HEAVY_SHARE = 0.01


def heavy_hitters(ratings: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Movies holding at least ``share`` of all rows.

    A frequent-items sketch (Karp, Schenker and Papadimitriou) finds at most
    1/share candidates in one pass without counting every movie; a second pass
    counts only those candidates, exactly, together with the total row count.
    """
    # Half the share as support: the sketch keeps every movie above that, with room
    # to spare for the merge of per-partition counters.
    found = ratings.stat.freqItems(["item_id"], share / 2).first()[0] or []
    candidates = [int(c) for c in found if c is not None]
    key = F.when(F.col("item_id").isin(*candidates), F.col("item_id")) if candidates else F.lit(None).cast("long")
    counts = ratings.groupBy(key.alias("item_id")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(_whole())
    return (
        counts.withColumn("_total", total)
        .where(F.col("item_id").isNotNull() & (F.col("n") >= F.lit(share) * F.col("_total")))
        .select("item_id", "n")
    )


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies holding at least 1% of all rating rows."""
    return heavy_hitters(tables.ratings(spark, data_dir))
