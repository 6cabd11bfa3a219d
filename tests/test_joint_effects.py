"""The joint fit, held against a direct solution of the normal equations on made-up ratings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from halfstar.operators.joint_effects import fit_joint_effects

SCHEMA = "item_id long, user_id long, genres string, release_year int, rating_month int, rating double"


def made_up_rows():
    draw = random.Random(4)
    movies = {i: (draw.choice(["A", "A|B", None]), draw.choice([1990, 1991, None])) for i in range(1, 25)}
    rows = []
    for _ in range(1500):
        item = 1 if draw.random() < 0.3 else draw.randint(1, 24)  # one movie holds a third
        user = 1 if draw.random() < 0.3 else draw.randint(2, 150)
        rows.append((item, user, *movies[item], draw.choice([*range(1, 13), None]), draw.randint(1, 10) / 2))
    return rows + rows[:40]


def loss(rows, effects, mean, penalty):
    errors = [r[5] - mean - sum(effects[k, r[k]] for k in range(5)) for r in rows]
    return sum(e * e for e in errors) + penalty * sum(b * b for b in effects.values())


@pytest.mark.parametrize("penalty", [4.75, 0.5])
def test_loss_is_close_to_the_minimum(spark, penalty):
    rows = made_up_rows()
    mean = sum(r[5] for r in rows) / len(rows)
    model = fit_joint_effects(spark.createDataFrame(rows, SCHEMA).repartition(5), penalty, mean)
    columns = {"item": 0, "user": 1, "genres": 2, "year": 3, "month": 4}
    got = {(columns[t.factor.name], r["_k"]): r["effect"] for t in model.tables for r in t.df.collect()}

    levels = sorted({(k, r[k]) for r in rows for k in range(5)}, key=str)
    assert sorted(got, key=str) == levels
    design = np.zeros((len(rows), len(levels)))
    place = {level: i for i, level in enumerate(levels)}
    for i, r in enumerate(rows):
        design[i, [place[k, r[k]] for k in range(5)]] = 1
    above = np.array([r[5] - mean for r in rows])
    best = np.linalg.solve(design.T @ design + penalty * np.eye(len(levels)), design.T @ above)
    least = loss(rows, dict(zip(levels, best)), mean, penalty)
    assert least <= loss(rows, got, mean, penalty) <= 1.0002 * least
    assert sum(r["n"] for r in model.tables[1].df.collect()) == len(rows)


def test_penalty_must_be_positive(spark):
    with pytest.raises(ValueError):
        fit_joint_effects(spark.createDataFrame(made_up_rows(), SCHEMA), 0.0, 3.0)


def test_catalog_entries_give_the_same_fit(spark):
    """Made-up ratings that name their catalog entry, one of them an unknown movie's."""
    rows = [(u * i % 9, u, 0, 1 + (u + i) % 12, (1 + (u * u + i) % 10) / 2) for u in range(40) for i in range(6)]
    ratings = spark.createDataFrame(rows, "item_id long, user_id long, entry long, rating_month int, rating double")
    titles = [(i, 0, "A" if i % 2 else None, 1990 + i % 3) for i in range(8)]
    entries = spark.createDataFrame(titles, "item_id long, entry long, genres string, release_year int")
    short = fit_joint_effects(ratings, 2.0, entries=entries)
    full = fit_joint_effects(ratings.join(entries, ["item_id", "entry"], "left"), 2.0)
    assert short.mean == full.mean == pytest.approx(sum(r[4] for r in rows) / len(rows))
    one, other = ({(r.factor, r.level): (r.effect, r.n) for r in m.effect_rows().collect()} for m in (short, full))
    assert one.keys() == other.keys()
    assert all(one[k] == pytest.approx(other[k], abs=1e-6) for k in one)
