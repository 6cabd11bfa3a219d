"""Profiles of development: structure, summaries, counts, top titles, genres and
the rating histogram. Every profile is an aggregation; what reaches the driver
is bounded by the number of columns or quantiles asked for, never by the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.catalog import genre_tokens
from halfstar.operators.quantiles import exact_quantiles_many
from halfstar.operators.ranking import ordered_position, top_with_ties
from halfstar.plans.context import Analysis

SUMMARY_COLUMNS = ("user_id", "item_id", "rating", "rated_at")
HISTOGRAM_WIDTH = 0.25


def structure(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type and the row count."""
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("n").alias("n_rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def summary(df: DataFrame, columns=SUMMARY_COLUMNS) -> DataFrame:
    """Per numeric column: min, exact interpolated quartiles, mean, max and missing count."""
    spark = df.sparkSession
    found = exact_quantiles_many(df, list(columns), [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        (q1, q2, q3), info = found[c]
        rows.append((c, info["min"], q1, q2, info["mean"], q3, info["max"], info["n_null"]))
    return spark.createDataFrame(
        rows,
        "column_name string, min double, q1 double, median double, mean double, q3 double, max double, "
        "n_missing bigint",
    )


def distinct_with_null(column: str):
    """Distinct values, counting null as one more value when it occurs."""
    return F.count_distinct(column) + F.max(F.when(F.col(column).isNull(), 1).otherwise(0))


def counts_by(df: DataFrame, key: str, out: str | None = None) -> DataFrame:
    """Rows per exact value of ``key`` with their popularity position: larger n
    first, then the key ascending by code point, a null key last."""
    out = out or key
    grouped = df.groupBy(F.col(key).alias(out)).agg(F.count(F.lit(1)).alias("n"))
    return ordered_position(grouped, [F.col("n").desc(), F.col(out).asc_nulls_last()])


def genre_counts(df: DataFrame) -> DataFrame:
    """Rows per single genre name; a rating counts once per name of its genre list.
    Counting per whole genre string first keeps the explode on a small table."""
    combos = df.groupBy("genres").agg(F.count(F.lit(1)).alias("c"))
    names = genre_tokens(combos, "genres", "genre").groupBy("genre").agg(F.sum("c").alias("n"))
    return ordered_position(names, [F.col("n").desc(), F.col("genre").asc_nulls_last()])


def histogram(df: DataFrame, column: str = "rating", width: float = HISTOGRAM_WIDTH) -> DataFrame:
    """Bins centred on multiples of ``width`` and closed on the right, from the
    lowest to the highest occupied centre, empty bins included."""
    index = F.ceil(F.col(column) / F.lit(width) - F.lit(0.5)).cast("long")
    counts = df.where(F.col(column).isNotNull()).groupBy(index.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("b").alias("lo"), F.max("b").alias("hi"))
    bins = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("b"))
    return (
        bins.join(counts, "b", "left")
        .select((F.col("b") * F.lit(width)).alias("bin_center"), F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    )


def table_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development's columns in order with their types and its row count."""
    return structure(Analysis(spark, data_dir).development_plan)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles, mean, maximum and missing count of development's numeric columns."""
    return summary(Analysis(spark, data_dir).development_ratings)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct movies and users of development."""
    dev = Analysis(spark, data_dir).development_plan
    return dev.agg(distinct_with_null("item_id").alias("n_items"), distinct_with_null("user_id").alias("n_users"))


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings per exact title, in popularity order."""
    return counts_by(Analysis(spark, data_dir).development_plan, "title")


def genre_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings per whole genre string, as the genre factor sees it."""
    return counts_by(Analysis(spark, data_dir).development_plan, "genres")


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings per single genre name."""
    return genre_counts(Analysis(spark, data_dir).development_plan)


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most rated development titles, every title tied at the cutoff kept."""
    dev = Analysis(spark, data_dir).development_plan
    counts = dev.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    return top_with_ties(counts, "n", 10).select("title", "n", "rank")


def rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest development rating."""
    dev = Analysis(spark, data_dir).development_plan
    return dev.agg(F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings in bins of width 0.25, empty bins included."""
    return histogram(Analysis(spark, data_dir).development_plan)


def explore_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long table with every development profile: section, label, value.

    Sections: structure (type per column), summary (statistic per column),
    distinct (movies, users), top_titles, genres (ratings per genre name) and
    histogram (ratings per bin centre).
    """
    a = Analysis(spark, data_dir)
    dev, ratings = a.development, a.development_ratings
    parts = [
        structure(dev).select(
            F.lit("structure").alias("section"), "column_name", F.lit("n_rows").alias("metric"),
            F.col("n_rows").cast("double").alias("value"), F.col("data_type").alias("detail"),
        ),
        summary(ratings).select(
            F.lit("summary").alias("section"), "column_name",
            F.explode(F.map_from_arrays(
                F.array(*[F.lit(m) for m in ("min", "q1", "median", "mean", "q3", "max", "n_missing")]),
                F.array("min", "q1", "median", "mean", "q3", "max", F.col("n_missing").cast("double")),
            )).alias("metric", "value"),
            F.lit(None).cast("string").alias("detail"),
        ),
        ratings.agg(distinct_with_null("item_id").alias("i"), distinct_with_null("user_id").alias("u")).select(
            F.lit("distinct").alias("section"), F.lit(None).cast("string").alias("column_name"),
            F.explode(F.map_from_arrays(F.array(F.lit("n_items"), F.lit("n_users")),
                                        F.array(F.col("i").cast("double"), F.col("u").cast("double")))).alias("metric", "value"),
            F.lit(None).cast("string").alias("detail"),
        ),
        top_with_ties(dev.groupBy("title").agg(F.count(F.lit(1)).alias("n")), "n", 10).select(
            F.lit("top_titles").alias("section"), F.col("title").alias("column_name"), F.lit("n").alias("metric"),
            F.col("n").cast("double").alias("value"), F.col("rank").cast("string").alias("detail"),
        ),
        genre_counts(dev).select(
            F.lit("genres").alias("section"), F.col("genre").alias("column_name"), F.lit("n").alias("metric"),
            F.col("n").cast("double").alias("value"), F.col("position").cast("string").alias("detail"),
        ),
        histogram(ratings).select(
            F.lit("histogram").alias("section"), F.col("bin_center").cast("string").alias("column_name"),
            F.lit("n").alias("metric"), F.col("n").cast("double").alias("value"), F.lit(None).cast("string").alias("detail"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
