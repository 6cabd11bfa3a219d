"""Jobs over the odd copy of the tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import duckdb
import pytest

from halfstar.plans import modeling, ratings_log, reference_sql
from tests.compare import assert_same_rows

TABLES = ("ratings", "movies", "movie_lines", "rating_lines", "rating_feed")


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize(
    "name, job",
    [
        ("validate_ratings", ratings_log.validate_ratings),
        ("dedupe_ratings", ratings_log.dedupe_ratings),
        ("latest_rating_per_pair", ratings_log.latest_rating_per_pair),
        ("genre_mean_ratings", ratings_log.genre_mean_ratings),
        ("prepare_holdout", modeling.prepare_holdout),
    ],
)
def test_odd_tables_match_reference_sql(spark, odd_dir, duck, name, job):
    expected = duck.execute(reference_sql.QUERIES[name]).fetchall()
    assert_same_rows([tuple(r) for r in job(spark, odd_dir).collect()], expected)
