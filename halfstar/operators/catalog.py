"""Catalog joins and genre tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.columns import epoch_month, release_year, split_tokens

# Largest catalog (in rows) that is broadcast to every task: at about 100 bytes
# per movie this is some 200 MB, far below what executors hold.
BROADCAST_CATALOG_ROWS = 2_000_000


def _with_catalog(ratings: DataFrame, side: DataFrame, keys: list[str], broadcast_rows: int) -> DataFrame:
    """Left-join ratings to a catalog table.

    The catalog does not grow with the ratings, so it is counted and broadcast when it has
    at most ``broadcast_rows`` rows; the ratings are then never shuffled for this join. A
    larger catalog is joined by a shuffle on the keys, where adaptive execution splits the
    partition of a movie holding a large share of the ratings.
    """
    if side.count() <= broadcast_rows:
        side = F.broadcast(side)
    return ratings.join(side, keys, "left")


def enrich(ratings: DataFrame, movies: DataFrame, broadcast_rows: int = BROADCAST_CATALOG_ROWS) -> DataFrame:
    """Left-join ratings to the catalog on ``item_id``: every rating kept once,
    null title and genres for movies missing from the catalog."""
    side = movies.select("item_id", "title", "genres")
    return _with_catalog(ratings, side, ["item_id"], broadcast_rows).select(
        "user_id", "item_id", "rating", "rated_at", "title", "genres"
    )


def entry_key() -> Column:
    return F.xxhash64("title", "genres")


def _numbered(titled: DataFrame) -> DataFrame:
    """Add ``entry``, which tells the catalog entries of one movie apart, should it have
    several. It is 0 for an only entry, so it takes hardly any space beside the ratings."""
    movie = Window.partitionBy("item_id")
    keyed = titled.withColumn("entry", entry_key())
    only = F.min("entry").over(movie) == F.max("entry").over(movie)
    return keyed.withColumn("entry", F.when(only, F.lit(0).cast("long")).otherwise(F.col("entry")))


def with_entry(ratings: DataFrame, movies: DataFrame, broadcast_rows: int = BROADCAST_CATALOG_ROWS) -> DataFrame:
    """The rows of ``enrich`` with ``entry``, the key of the catalog entry, in place of its
    texts; ``with_texts`` puts these back. Null for movies missing from the catalog."""
    side = _numbered(movies).select("item_id", "entry")
    return _with_catalog(ratings, side, ["item_id"], broadcast_rows).select(
        "user_id", "item_id", "rating", "rated_at", "entry"
    )


def catalog_entries(titled: DataFrame) -> DataFrame:
    """The distinct catalog entries of ``titled`` (a catalog, or ratings joined to one) by
    ``item_id`` and ``entry``, each with its release year."""
    entries = titled.select("item_id", "title", "genres").distinct()
    return _numbered(entries).withColumn("release_year", release_year("title"))


def without_texts(titled: DataFrame, entries: DataFrame, broadcast_rows: int = BROADCAST_CATALOG_ROWS) -> DataFrame:
    """Ratings with the ``entry`` of their title and genres in place of these."""
    side = entries.select("item_id", entry_key().alias("_key"), "entry")
    keyed = titled.withColumn("_key", entry_key()).drop("title", "genres")
    return _with_catalog(keyed, side, ["item_id", "_key"], broadcast_rows).drop("_key")


def with_texts(ratings: DataFrame, entries: DataFrame, broadcast_rows: int = BROADCAST_CATALOG_ROWS) -> DataFrame:
    """Ratings with the title, genres and release year of their catalog entry."""
    return _with_catalog(ratings, entries, ["item_id", "entry"], broadcast_rows)


def with_features(df: DataFrame) -> DataFrame:
    """Add ``release_year`` (from the title) and ``rating_month`` (UTC, from ``rated_at``)."""
    return df.withColumn("release_year", release_year("title")).withColumn(
        "rating_month", epoch_month("rated_at")
    )


def genre_tokens(df: DataFrame, column: str = "genres", out: str = "genre", position: str | None = None) -> DataFrame:
    """One row per '|'-separated name of ``column``. Names are kept exactly; an empty
    string gives one empty name and null gives one null name."""
    exploded = df.select(
        *[c for c in df.columns if c != column],
        F.posexplode_outer(split_tokens(column)).alias("_pos", out),
    )
    if position:
        exploded = exploded.withColumn(position, (F.coalesce(F.col("_pos"), F.lit(0)) + 1).cast("int"))
    return exploded.drop("_pos")
