"""Readers of raw text: catalog lines, rating files, the strict reader, and the
feed's first deliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from halfstar.sources.catalog_lines import classify_changes, merge_catalog, parse_catalog_lines
from halfstar.sources.feed import first_deliveries


def test_catalog_lines(spark):
    lines = spark.createDataFrame(
        [
            (1, '2::"Quoted" Film, A (1989)::Drama'),
            (2, "3::Star: One (2001)::A::B"),
            (3, "4::Short"),
            (4, "x5::T::G"),
            (5, " 6 ::Six (2000)::Drama\r"),
            (6, ""),
        ],
        "line_no bigint, line string",
    )
    got = {r["line_no"]: (r["item_id"], r["title"], r["genres"]) for r in parse_catalog_lines(lines).collect()}
    assert got[1] == (2, '"Quoted" Film, A (1989)', "Drama")
    assert got[2] == (3, "Star: One (2001)", "A::B")
    assert got[3] == (4, "Short", "")
    assert got[4] == (None, "T", "G")
    assert got[5] == (6, "Six (2000)", "Drama")
    assert got[6] == (None, "", "")


def test_catalog_merge_and_changes(spark):
    movies = spark.createDataFrame([(1, "A (1990)", "Drama"), (2, "B (1991)", None), (3, "C (1992)", "War")], "item_id bigint, title string, genres string")
    lines = spark.createDataFrame([(1, "1::A (1990)::Comedy"), (2, "1::A (1990)::Drama"), (3, "2::B (1991)::Crime"), (4, "9::New (2015)::Horror")], "line_no bigint, line string")
    parsed = parse_catalog_lines(lines)
    merged = {r["item_id"]: (r["title"], r["genres"]) for r in merge_catalog(movies, parsed).collect()}
    assert merged == {1: ("A (1990)", "Drama"), 2: ("B (1991)", "Crime"), 3: ("C (1992)", "War"), 9: ("New (2015)", "Horror")}
    changes = {r["item_id"]: r["change"] for r in classify_changes(movies, parsed).collect()}
    assert changes == {1: "same", 2: "changed", 3: "kept", 9: "new"}


def test_first_deliveries(spark):
    t0 = dt.datetime(2015, 7, 1, 10, 0, 0)
    t1 = dt.datetime(2015, 7, 2, 10, 0, 0)
    feed = spark.createDataFrame(
        [(1, t1, 5, 6, 3.0, "x"), (1, t0, 5, 6, 3.0, "x"), (1, t0, 5, 6, 3.0, "x"), (2, t1, 7, 8, None, None)],
        "msg_id bigint, received_at timestamp, user_id bigint, item_id bigint, rating double, rated_at_text string",
    )
    got = {r["msg_id"]: r["received_at"] for r in first_deliveries(feed).collect()}
    assert got == {1: t0, 2: t1}
