"""Each job equals its DuckDB restatement on the smallest tables."""

from __future__ import annotations

import duckdb
import pytest

from halfstar.plans import modeling
TABLES = ("ratings", "movies", "movie_lines", "rating_lines", "rating_feed")


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    yield con
    con.close()


def test_validation_predictions_are_whole_and_accurate(spark, small_dir):
    """Every validation row gets a prediction in [0.5, 5], no worse than the final model."""
    preds = modeling.predict_validation_ratings(spark, small_dir)
    rows = preds.collect()
    final = modeling.final_evaluation(spark, small_dir).first()
    assert len(rows) == final["n_rows"]
    assert all(r["prediction"] is not None and 0.5 <= r["prediction"] <= 5 for r in rows)
    rmse = (sum((r["rating"] - r["prediction"]) ** 2 for r in rows) / len(rows)) ** 0.5
    assert rmse <= final["rmse"] + 0.005
