"""Raw catalog editions: lines ``id::title::genres`` as written.

A line is split at its first two ``::`` only, so a title with a single colon
stays whole, extra ``::`` stay in the genres, and missing fields are empty
strings. A CSV reader cannot do this: it merges quoted titles and drops extra
fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.sources.storage import written


def parse_catalog_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per input line: line_no, item_id (null unless the trimmed id is a
    base-10 integer), title and genres exactly as written."""
    text = F.regexp_replace(F.col(line), r"\r\z", "")
    parts = F.split(text, "::", 3)

    def field(i: int):
        return F.coalesce(F.get(parts, i), F.lit(""))

    raw_id = F.regexp_replace(field(0), r"^\s+|\s+$", "")
    item_id = F.when(raw_id.rlike(r"^[+-]?[0-9]+\z"), raw_id.try_cast("bigint"))
    return lines.select(
        "line_no",
        item_id.alias("item_id"),
        field(1).alias("title"),
        field(2).alias("genres"),
    )


def edition_winners(parsed: DataFrame) -> DataFrame:
    """Per valid item_id, the line with the largest line_no (the newest entry)."""
    newest = F.max_by(F.struct("title", "genres"), "line_no")
    return (
        parsed.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(newest.alias("_w"))
        .select("item_id", F.col("_w.title").alias("title"), F.col("_w.genres").alias("genres"))
    )


def merge_catalog(movies: DataFrame, parsed: DataFrame) -> DataFrame:
    """Typed catalog with the edition merged in: edition rows win, other movies stay."""
    winners = edition_winners(parsed)
    kept = movies.select("item_id", "title", "genres").join(winners.select("item_id"), "item_id", "left_anti")
    return winners.unionByName(kept)


def classify_changes(movies: DataFrame, parsed: DataFrame) -> DataFrame:
    """What the edition does to each movie: 'new', 'kept', 'changed' or 'same'."""
    winners = edition_winners(parsed).select(
        "item_id", F.col("title").alias("e_title"), F.col("genres").alias("e_genres"), F.lit(True).alias("_e")
    )
    current = movies.select("item_id", "title", "genres", F.lit(True).alias("_m"))
    both = current.join(winners, "item_id", "full_outer")
    differs = ~(F.col("title").eqNullSafe(F.col("e_title")) & F.col("genres").eqNullSafe(F.col("e_genres")))
    change = (
        F.when(F.col("_m").isNull(), F.lit("new"))
        .when(F.col("_e").isNull(), F.lit("kept"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select("item_id", change.alias("change"))


def refresh(movies: DataFrame, lines: DataFrame, catalog_path: str, quarantine_path: str) -> DataFrame:
    """Merge an edition into the catalog and save both outputs.

    The merged catalog is appended to ``catalog_path`` as a new version
    (partition ``version``); readers take the newest version, so the previous
    catalog is replaced only once the new one is committed. Lines without a
    valid id are appended to ``quarantine_path`` the same way.
    """
    from halfstar.sources.versions import append_version, read_version

    parsed = written(parse_catalog_lines(lines), "catalog-lines")
    merged = merge_catalog(movies, parsed)
    version = append_version(merged, catalog_path)
    append_version(
        lines.join(parsed.where(F.col("item_id").isNull()).select("line_no"), "line_no").select("line_no", "line"),
        quarantine_path,
    )
    return read_version(movies.sparkSession, catalog_path, version)
