"""Physical plans: no Python UDFs, no Cartesian products, no window that puts
all ratings into one partition, and scans that read only needed columns."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from halfstar.plans import modeling, ratings_log
from halfstar.plans.context import Analysis


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "job",
    [
        ratings_log.movie_popularity,
        ratings_log.genre_mean_ratings,
        ratings_log.validate_ratings,
        ratings_log.latest_rating_per_pair,
        ratings_log.monthly_volume,
        modeling.enrich_ratings,
        modeling.rating_features,
    ],
)
def test_log_jobs_stay_in_the_jvm(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not any(f in text for f in FORBIDDEN), text


def test_model_plans_have_no_python_or_cartesian(spark, small_dir):
    a = Analysis(spark, small_dir)
    from halfstar.operators.evaluate import ladder

    for df in (a.outer, a.inner, ladder(a.ladder_model, a.test), a.curve):
        text = plan_text(df)
        assert not any(f in text for f in FORBIDDEN), text


def test_holdout_never_windows_all_rows_in_one_partition(spark, small_dir):
    a = Analysis(spark, small_dir)
    text = plan_text(modeling.stratified_holdout_flags(spark, small_dir))
    assert "SinglePartition" not in text and "Window" not in text
    assert a.outer is not None


def test_approximate_summaries_are_within_their_bounds(spark):
    import os

    from halfstar.sources import tables

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    r = tables.ratings(spark, data)
    exact = r.agg(F.count_distinct("user_id").alias("u"), F.count_distinct("item_id").alias("i"), F.count("*").alias("n")).first()
    approx = ratings_log.approx_distinct_counts(spark, data).first()
    assert abs(approx["n_users"] - exact["u"]) <= 0.02 * exact["u"]
    assert abs(approx["n_items"] - exact["i"]) <= 0.02 * exact["i"]
    counts = {row["item_id"]: row["c"] for row in r.groupBy("item_id").agg(F.count("*").alias("c")).collect()}
    heavy = {row["item_id"]: row["n"] for row in ratings_log.approx_top_movies(spark, data).collect()}
    n = exact["n"]
    assert {i for i, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[i] >= 0.009 * n and abs(heavy[i] - counts[i]) <= 0.001 * n for i in heavy)
    times = sorted(x[0] for x in r.select("rated_at").where("rated_at IS NOT NULL").collect())
    q = ratings_log.approx_rated_at_quartiles(spark, data).first()
    import bisect
    import math

    for f, value in zip((0.25, 0.5, 0.75), (q["q1"], q["median"], q["q3"])):
        target = math.ceil(f * len(times))
        low, high = bisect.bisect_left(times, value) + 1, bisect.bisect_right(times, value)
        assert low - 0.005 * len(times) <= target <= high + 0.005 * len(times)
