"""Edge cases of the column functions, profiles and top-k."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from halfstar.functions.columns import clamp, epoch_month, release_year, score_band
from halfstar.operators.catalog import genre_tokens
from halfstar.operators.quantiles import exact_quantiles
from halfstar.operators.ranking import ordered_position, top_with_ties
from halfstar.plans.profiling import histogram


def one_column(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"x {type_name}")


def test_release_year(spark):
    titles = ["Heat (1995)", "No year", "X (1995) ", "Span (2007-2010)", None, "1995)", "Mañana (1990)"]
    got = [r[0] for r in one_column(spark, titles, "string").select(release_year("x")).collect()]
    assert got == [1995, None, None, 2010, None, 1995, 1990]


def test_rating_month_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in one_column(spark, [946684800, 946684799, None], "bigint").select(epoch_month("x")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [1, 12, None]


def test_clamp_keeps_null(spark):
    got = [r[0] for r in one_column(spark, [-0.5117, 6.02, None, 3.0], "double").select(clamp("x")).collect()]
    assert got == [0.5, 5.0, None, 3.0]


def test_score_bands(spark):
    got = [r[0] for r in one_column(spark, [0.9, 0.8655, 0.865, 0.8649, 0.8648, None], "double").select(score_band("x")).collect()]
    assert got == ["5 points", "10 points", "15 points", "20 points", "25 points", None]


def test_genre_tokens(spark):
    df = spark.createDataFrame([(1, "Action|Crime"), (2, ""), (3, None), (4, "a||b"), (5, "(no genres listed)")], "item_id bigint, genres string")
    got = sorted((r["item_id"], r["position"], r["genre"]) for r in genre_tokens(df, "genres", "genre", "position").collect())
    assert got == [(1, 1, "Action"), (1, 2, "Crime"), (2, 1, ""), (3, 1, None), (4, 1, "a"), (4, 2, ""), (4, 3, "b"), (5, 1, "(no genres listed)")]


def test_exact_quartiles(spark):
    qs, info = exact_quantiles(one_column(spark, [1.0, 2.0, 4.0, 5.0, None], "double"), "x", [0.25, 0.5, 0.75])
    assert qs == [1.75, 3.0, 4.25] and info["n_null"] == 1


def test_exact_quartiles_by_bucket_refinement(spark):
    """Many distinct values force the bucket path; the result equals a sort."""
    values = [float((i * 7919) % 10007) for i in range(3000)]
    qs, _ = exact_quantiles(one_column(spark, values, "double"), "x", [0.25, 0.5, 0.75], max_values=50, buckets=16)
    ordered = sorted(values)

    def interp(f):
        p = 1 + (len(ordered) - 1) * f
        lo = int(p)
        return ordered[lo - 1] + (p - lo) * (ordered[min(lo, len(ordered) - 1)] - ordered[lo - 1])

    assert qs == pytest.approx([interp(0.25), interp(0.5), interp(0.75)])


def test_histogram_bins(spark):
    rows = histogram(one_column(spark, [0.5, 0.625, 0.626, 5.0], "double"), "x").collect()
    bins = {r["bin_center"]: r["n"] for r in rows}
    assert len(bins) == 19 and bins[0.5] == 2 and bins[0.75] == 1 and bins[5.0] == 1 and bins[1.0] == 0


def test_top_with_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 3), ("c", 3), ("d", 1)], "title string, n bigint")
    got = sorted((r["title"], r["rank"]) for r in top_with_ties(df, "n", 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]


def test_ordered_position(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 5), ("d", 1)], "k string, n bigint")
    got = sorted((r["position"], r["k"]) for r in ordered_position(df, [F.col("n").desc(), F.col("k").asc_nulls_last()], partitions=3).collect())
    assert got == [(1, "c"), (2, "a"), (3, "b"), (4, None), (5, "d")]


def test_quantiles_of_several_columns(spark):
    """Shared passes give the same quartiles as one column at a time, on both paths."""
    from halfstar.operators.quantiles import exact_quantiles_many

    rows = [(float(i % 7), float((i * 7919) % 10007), None if i % 5 == 0 else i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a double, b double, c bigint")
    many = exact_quantiles_many(df, ["a", "b", "c"], [0.25, 0.5, 0.75], max_values=50, buckets=16)
    for c in ("a", "b", "c"):
        one, info = exact_quantiles(df, c, [0.25, 0.5, 0.75])
        assert many[c][0] == pytest.approx(one)
        assert many[c][1]["n_null"] == info["n_null"]
