"""Results that must not depend on an interrupted write, a selected column or the size of
a group of copies. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from halfstar.operators import split
from halfstar.sources import versions


def test_copies_beyond_the_ranking_limit_get_their_exact_quota(spark, monkeypatch):
    monkeypatch.setattr(split, "BOUNDARY_ROWS", 10)
    rows = spark.createDataFrame([(1, 2, 4.0, 5)] * 40, "user_id long, item_id long, rating double, rated_at long")
    flagged = split.holdout_flags(rows, 0.1, 1)
    assert flagged.where("held").count() == 4


def test_unfinished_versions_are_not_read(spark, tmp_path):
    path = str(tmp_path / "table")
    assert versions.complete_versions(spark, path) == []
    versions.append_version(spark.range(3), path)
    (tmp_path / "table" / "version=99990101").mkdir()
    partial = tmp_path / "table" / "version=99990102"
    spark.range(50).write.parquet(str(partial))
    (partial / "_SUCCESS").rename(partial / "_unfinished")
    assert versions.newest_version(spark, path).count() == 3
