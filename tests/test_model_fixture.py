"""The additive model on a tiny table whose effects were computed by hand with
exact fractions (mean 3.2)."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from halfstar.functions.columns import clamp
from halfstar.operators.catalog import enrich, with_features
from halfstar.operators.effects import FACTORS, ITEM, MONTH, USER, YEAR, fit_effect_grid, fit_effects
from halfstar.operators.evaluate import ladder, rmse_summary, sweep_curve

JAN, FEB = 946684800, 949363200
MOVIES = [
    (1, "Alpha (1995)", "Action|Crime"),
    (2, "Beta (1995)", "Drama"),
    (3, "Gamma (2001)", "Drama"),
    (4, "Delta (2001)", "Comedy|Drama"),
]
TRAIN = [
    (1, 1, 5.0, JAN), (1, 2, 5.0, FEB), (2, 1, 4.5, JAN), (2, 3, 2.0, FEB), (2, 4, 1.0, JAN),
    (3, 2, 2.0, JAN), (3, 3, 0.5, FEB), (3, 1, 3.0, FEB), (4, 3, 5.0, JAN), (4, 4, 4.0, FEB),
]
TEST = [(4, 1, 5.0, JAN), (3, 4, 0.5, JAN), (1, 3, 3.5, FEB), (2, 2, 3.0, FEB)]
RATINGS = "user_id bigint, item_id bigint, rating double, rated_at bigint"


@pytest.fixture(scope="module")
def tables(spark):
    movies = spark.createDataFrame(MOVIES, "item_id bigint, title string, genres string")
    train = with_features(enrich(spark.createDataFrame(TRAIN, RATINGS), movies))
    test = with_features(enrich(spark.createDataFrame(TEST, RATINGS), movies))
    return train, test


def effects(model, name):
    table = next(t for t in model.tables if t.factor.name == name)
    return {r["_k"]: r["effect"] for r in table.df.collect()}


@pytest.mark.parametrize(
    "penalty, items, users, genres, years, months, preds, rmse, clamped",
    [
        (
            0.0,
            [0.966667, 0.3, -0.7, -0.7],
            [1.166667, -0.555556, -1.555556, 2.0],
            {"Action|Crime": 0.314815, "Comedy|Drama": -0.722222, "Drama": 0.1},
            {1995: 0.037778, 2001: -0.037778},
            {1: 0.004296, 2: -0.004296},
            [6.523556, 0.188741, 3.724593, 3.077926],
            0.786546,
            0.118864,
        ),
        (
            1.0,
            [0.725, 0.2, -0.525, -0.466667],
            [0.891667, -0.458333, -1.125, 1.197222],
            {"Action|Crime": 0.354167, "Comedy|Drama": -0.401852, "Drama": 0.049074},
            {1995: 0.114892, 2001: -0.114660},
            {1: 0.045743, 2: -0.045705},
            [5.637024, 1.137564, 3.455376, 3.059928],
            0.452181,
            0.320964,
        ),
    ],
)
def test_effects_predictions_and_rmse(tables, penalty, items, users, genres, years, months, preds, rmse, clamped):
    train, test = tables
    model = fit_effects(train, FACTORS, penalty)
    assert model.mean == pytest.approx(3.2)
    assert [effects(model, "item")[i] for i in (1, 2, 3, 4)] == pytest.approx(items, abs=1e-6)
    assert [effects(model, "user")[u] for u in (1, 2, 3, 4)] == pytest.approx(users, abs=1e-6)
    assert effects(model, "genres") == pytest.approx(genres, abs=1e-6)
    assert effects(model, "year") == pytest.approx(years, abs=1e-6)
    assert effects(model, "month") == pytest.approx(months, abs=1e-6)
    scored = model.predict(test).withColumn("clamped", clamp("prediction"))
    by_row = {(r["user_id"], r["item_id"]): r["prediction"] for r in scored.collect()}
    assert [by_row[(4, 1)], by_row[(3, 4)], by_row[(1, 3)], by_row[(2, 2)]] == pytest.approx(preds, abs=1e-6)
    assert rmse_summary(scored).first()["rmse"] == pytest.approx(rmse, abs=1e-6)
    assert rmse_summary(scored, prediction="clamped").first()["rmse"] == pytest.approx(clamped, abs=1e-6)


def test_month_residual_without_genres(tables):
    """Leaving the genre effect out of the month stage's residual."""
    train, test = tables
    model = fit_effects(train, FACTORS, 1.0, residual_terms={MONTH.name: [ITEM.name, USER.name, YEAR.name]})
    assert effects(model, "month") == pytest.approx({1: 0.113182, 2: -0.029115}, abs=1e-6)
    scored = model.predict(test).withColumn("clamped", clamp("prediction"))
    assert rmse_summary(scored, prediction="clamped").first()["rmse"] == pytest.approx(0.354848, abs=1e-6)


def test_grid_equals_separate_fits(tables):
    train, test = tables
    penalties = [0.0, 0.25, 1.0, 4.75]
    curve = {r["penalty"]: r["rmse"] for r in sweep_curve(fit_effect_grid(train, penalties), test).collect()}
    for p in penalties:
        single = rmse_summary(fit_effects(train, FACTORS, p).predict(test)).first()["rmse"]
        assert curve[p] == pytest.approx(single, rel=1e-9)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 26])
def test_fits_of_some_rows_equal_separate_fits(spark, broadcast_bytes):
    """Made-up ratings with repeats and nulls; each fit has its own rows and penalty."""
    draw = random.Random(8)
    movies = {i: (draw.choice(["A", "B", None]), draw.choice([1990, 1991])) for i in range(9)}
    rows = [(item := draw.randrange(9), draw.randrange(12), *movies[item], draw.choice([1, 2, None]), draw.randint(1, 10) / 2, draw.randrange(4)) for _ in range(300)]
    schema = "item_id long, user_id long, genres string, release_year int, rating_month int, rating double, part int"
    df = spark.createDataFrame(rows + rows[:30], schema)
    within = [F.col("part") < 1, F.col("part") < 3, F.col("part") != 2]
    penalties = [4.75, 0.0, 2.0]
    grid = fit_effect_grid(df, penalties, within=within, broadcast_bytes=broadcast_bytes)
    for i, (rows_of, penalty) in enumerate(zip(within, penalties)):
        alone = fit_effects(df.where(rows_of), FACTORS, penalty)
        assert grid.means[i] == pytest.approx(alone.mean)
        for together, single in zip(grid.tables, alone.tables):
            got = {r["_k"]: r[f"e{i}"] for r in together.df.collect() if r[f"e{i}"] is not None}
            assert got == pytest.approx(effects(alone, single.factor.name))


def test_ladder_first_steps(tables):
    train, test = tables
    rows = {r["step"]: r for r in ladder(fit_effects(train, FACTORS, 0.0), test).collect()}
    mean_only = (sum((r[2] - 3.2) ** 2 for r in TEST) / len(TEST)) ** 0.5
    assert rows[1]["rmse"] == pytest.approx(mean_only)
    assert rows[6]["rmse"] == pytest.approx(0.786546, abs=1e-6)
    assert all(r["n_missing"] == 0 and r["n_rows"] == 4 for r in rows.values())


def test_unseen_level_gives_null_prediction(spark, tables):
    """A test row in March meets no month effect: null prediction, null RMSE, one missing."""
    train, _ = tables
    movies = spark.createDataFrame(MOVIES, "item_id bigint, title string, genres string")
    march = with_features(enrich(spark.createDataFrame([(1, 3, 4.0, 951868800)], RATINGS), movies))
    summary = rmse_summary(fit_effects(train, FACTORS, 1.0).predict(march)).first()
    assert summary["rmse"] is None and summary["n_missing"] == 1


def test_null_level_is_its_own_group(spark):
    rows = [(1, 1, 4.0, JAN), (2, 2, 2.0, JAN), (3, 1, 5.0, JAN)]
    movies = spark.createDataFrame([(1, "No year", "A"), (2, "B (1990)", "A")], "item_id bigint, title string, genres string")
    fit = with_features(enrich(spark.createDataFrame(rows, RATINGS), movies))
    model = fit_effects(fit, (YEAR,), 0.0)
    year = effects(model, "year")
    assert set(year) == {None, 1990}
    pred = model.predict(fit.where(F.col("item_id") == 1)).select("prediction").collect()
    assert all(r[0] is not None for r in pred)


def test_negative_penalty_rejected(tables):
    with pytest.raises(ValueError):
        fit_effects(tables[0], FACTORS, -1.0)


def test_ratings_are_narrow_when_they_are_shuffled(tables):
    """However many penalties are fit, no shuffled row carries an effect or a sum for each."""
    train, test = tables
    grid = fit_effect_grid(train, [i / 4 for i in range(41)], broadcast_bytes=0)
    scored = grid.predictions(test.select("rating", *[f.column for f in FACTORS]))
    ratings = [t for t in grid.tables if t.factor in (ITEM, USER)]
    for df in (scored.select("rating"), *[t.df for t in ratings]):
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        assert all(int(n) < 20 for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan))
