"""Typed readers for the rating service's tables.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet`` (a file or a folder of
files). Schemas are explicit, so a scan never infers types and reads only the
columns a plan asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

MOVIE_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

RATING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RATING_FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at_text", T.StringType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "movie_lines": MOVIE_LINES_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "rating_feed": RATING_FEED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log, spread over all cores when its files split into fewer tasks."""
    from halfstar.sources.storage import spread

    return spread(read_table(spark, data_dir, "ratings"))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_lines")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_feed")
