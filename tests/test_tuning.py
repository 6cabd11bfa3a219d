"""Errors at many penalties against separate fits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from halfstar.operators.effects import fit_effects
from halfstar.operators.tuning import fit_penalties
from halfstar.plans.context import Analysis
from halfstar.sources.storage import gathered

SCHEMA = "item_id long, user_id long, genres string, release_year int, rating_month int, rating double, part int"


@pytest.mark.parametrize(
    "fits, scored", [([[0]], {1: 0, 2: 0}), ([[1, 2], [0, 2], [0, 1]], {0: 0, 1: 1, 2: 2})], ids=["test", "folds"]
)
def test_errors_equal_separate_fits(spark, fits, scored):
    """Made-up ratings with null levels, repeated rows, an unseen movie and one user with so
    many ratings that they span several Arrow batches."""
    pick = random.Random(3)
    rows = []
    for _ in range(1500):
        i, u = pick.randrange(40), pick.choice([None, 7, 7, *range(120)])
        month, rating = pick.choice([None, 1, 2, 3]), pick.randrange(1, 11) / 2
        rows.append((i or None, u, None if i % 7 == 0 else f"g{i % 5}", 1990 + i % 9, month, rating, pick.randrange(3)))
    rows += [(99, 1, "new", 2030, 9, 3.0, 1)] * 3
    df = spark.createDataFrame(rows, SCHEMA).cache()
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        grid = fit_penalties(df, [0.0, 4.75], fits, scored)
        found = {(r.part, r.penalty): r for r in grid.errors.collect()}
        effects = {(r.factor, r.level): (r.effect, r.n) for r in grid.model(4.75, len(fits) - 1).effect_rows().collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(found) == 2 * len(scored)
    for part, fit in scored.items():
        for penalty in (0.0, 4.75):
            model = fit_effects(df.where(F.col("part").isin(fits[fit])), penalty=penalty)
            error = F.col("rating") - F.col("prediction")
            want = model.predict(df.where(F.col("part") == part)).agg(
                F.sum(error * error).alias("sse"), F.count(error).alias("n"), F.count_if(error.isNull()).alias("missing")
            ).first()
            got = found[part, penalty]
            assert (got.n_scored, got.n_missing) == (want.n, want.missing)
            assert got.sse == pytest.approx(want.sse, rel=1e-9)
    alone = fit_effects(df.where(F.col("part").isin(fits[-1])), penalty=4.75).effect_rows().collect()
    assert effects.keys() == {(r.factor, r.level) for r in alone}
    for r in alone:
        assert effects[r.factor, r.level] == (pytest.approx(r.effect, abs=1e-9), r.n)


def test_final_models_fit_together_equal_separate_ones(spark):
    """Made-up ratings of a small catalog."""
    rows = [(u, i, float(1 + (u * 3 + i) % 10) / 2, 10**9 + u * 10**6 + i) for u in range(30) for i in range(8) if (u + i) % 3]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at long")
    movies = spark.createDataFrame([(i, f"M ({1990 + i % 3})", f"g{i % 2}") for i in range(7)], "item_id long, title string, genres string")
    a = Analysis(spark, ratings=ratings, movies=movies)
    alone = {(r.factor, r.level): r for r in a.final_model(2.0).effect_rows().collect()}
    a.fit_final_models(0.5, 2.0)
    together = a.final_model(2.0).effect_rows().collect()
    assert len(together) == len(alone)
    ladder = {(r.factor, r.level): r.effect for r in a.ladder_model.effect_rows().collect()}
    train = {(r.factor, r.level): r.effect for r in fit_effects(a.train).effect_rows().collect()}
    assert ladder == pytest.approx(train, abs=1e-9)
    for r in together:
        same = alone[r.factor, r.level]
        assert (r.effect, r.n) == (pytest.approx(same.effect, abs=1e-9), same.n)


def test_sums_per_level_are_left_once_per_core(spark):
    """However many pieces the ratings lie in, they leave no more partial sums than cores."""
    many = spark.range(1000).repartition(100)
    few = gathered(many)
    assert few.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert few.count() == 1000
